"""Source for secondary hours stored as a wide table, with an alias column and one column per day."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, shiftrightunsigned, xxhash64


def to_sheet_rows(df: DataFrame, file_id: int) -> DataFrame:
    """Convert a wide table to the rows of a single sheet, using its column names as the header row.

    Columns may have any type, and duplicate column names are allowed.
    """
    columns = [f"column_{index}" for index in range(len(df.columns))]
    header_df = df.sparkSession.range(1, 2).select(
        col("id").alias("row_no"), lit(df.columns).alias("cells")
    )
    cells = array(*(col(column).cast("string") for column in columns))
    # Rows are unordered, so derive the row number from a hash of the cells to keep it deterministic on task retries.
    body_df = df.toDF(*columns).select(
        shiftrightunsigned(xxhash64(cells), 2) + 2, cells
    )
    return header_df.union(body_df).select(
        lit(file_id).cast("bigint").alias("file_id"), "row_no", "cells"
    )
