"""Compare results as multisets of rows."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from crosstally.plans.sql import build_statement
from crosstally.sources.tables import SCHEMAS


def to_tuples(result):
    """Convert a DataFrame or a list of rows to plain tuples, with timestamps as epoch seconds."""
    return [
        tuple(map(_to_hashable, row))
        for row in (result.collect() if isinstance(result, DataFrame) else result)
    ]


def assert_same_rows(actual, expected):
    actual = Counter(to_tuples(actual))
    expected = Counter(to_tuples(expected))
    extra = list((actual - expected).items())
    missing = list((expected - actual).items())
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:5]}\n{len(missing)} lacking: {missing[:5]}"


def run_sql(name, data_dir, query="SELECT * FROM result"):
    """Return the column names and rows of ``query`` over ``data_dir``, with the named statement as the CTE ``result``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        relation = connection.sql(f"WITH result AS ({build_statement(name)}) {query}")
        return relation.columns, relation.fetchall()


def assert_matches_sql(result, name, data_dir):
    columns, rows = run_sql(name, data_dir)
    assert result.columns == columns
    assert_same_rows(result, rows)


def _to_hashable(value):
    if isinstance(value, datetime):
        return value.timestamp()
    return tuple(value) if isinstance(value, list) else value
