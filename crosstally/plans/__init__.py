"""Named queries over a data folder, grouped by subject.

Each query is a function of ``(spark, data_dir)`` that returns a DataFrame; all other parameters have defaults. A query
that persists tables writes them to ``output`` (by default a new folder in the cluster's shared folder) and reads its
result back from there. A streaming query stops once it has processed all available data, unless ``every`` sets a
trigger interval such as ``"1 minute"``, in which case it keeps running.

The ``.sql`` file next to each query is a reference implementation in DuckDB SQL, and the tests compare their results.
"""
