"""Helpers for adding result columns to DataFrames with arbitrary column names."""

import uuid
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import from_arrow_type

from crosstally.llm.arrays import slices_by_bytes


def named(name: str) -> Column:
    """Return the column with this exact name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def text_bytes(name: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(name).cast("string"), lit("")).cast("binary")


def text_udf(
    func: Callable[..., pa.Array], return_type: pa.DataType
) -> Callable[..., Column]:
    """Wrap ``func`` as an Arrow UDF, batching its input to a few megabytes of the first argument, a text column."""

    def apply_in_batches(*columns):
        results = [
            func(*(column[batch] for column in columns))
            for batch in slices_by_bytes(columns[0])
        ]
        return pa.concat_arrays([pa.array([], return_type), *results])

    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a filter on its result.
    return arrow_udf(
        apply_in_batches, from_arrow_type(return_type)
    ).asNondeterministic()


def temp_column_name() -> str:
    """Return a unique name for a temporary column."""
    return f"result_{uuid.uuid4().hex}"


def with_struct_fields(
    df: DataFrame, struct_col: Column, fields: Iterable[str]
) -> DataFrame:
    """Add ``fields`` of ``struct_col`` as top-level columns, replacing existing columns with the same names."""
    name = temp_column_name()
    return (
        df.withColumn(name, struct_col)
        .withColumns({field: col(name)[field] for field in fields})
        .drop(name)
    )
