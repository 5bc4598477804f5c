"""Start a streaming query that writes to an output folder."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from crosstally.sinks.store import TableStore


def start_stream(
    stream_df: DataFrame,
    apply_batch: Callable[[DataFrame, TableStore], None],
    output: str,
    every: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Apply each micro-batch to the store in ``output``, which also holds the streaming checkpoint.

    If ``every`` is a trigger interval such as ``"1 minute"``, the query runs until stopped. Otherwise it processes
    all available data and terminates. Restarting with the same folder resumes from the checkpoint.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(
            lambda batch_df, _: apply_batch(
                batch_df, TableStore(batch_df.sparkSession, output)
            )
        )
        .option("checkpointLocation", f"{output}/_progress")
        .trigger(**trigger)
        .start()
    )
