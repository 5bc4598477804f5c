"""Readers for the input tables, each stored as ``<name>.parquet`` (a file or a folder) in one data folder."""

from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from crosstally.layout import Layout
from crosstally.operators.mapping import clean_mapping
from crosstally.operators.sheets import PrimarySheets, SecondarySheets
from crosstally.validation import InputError, require_columns

# Cap the micro-batch size so that a stream interrupted during a backlog reprocesses at most this much data.
BYTES_PER_BATCH = 256 * 2**30

_SHEET_ROW_SCHEMA = {
    "file_id": "bigint",
    "row_no": "bigint",
    "unit_id": "bigint",
    "cells": "array<string>",
}
_BOOKING_FIELDS = {
    "work_date": "date",
    "booked_hours": "double",
    "recorded_at": "timestamp",
}

SCHEMAS = {
    "primary_rows": _SHEET_ROW_SCHEMA,
    "secondary_rows": _SHEET_ROW_SCHEMA,
    "identity_map": {
        "ord": "bigint",
        "email": "string",
        "alias": "string",
        "project": "string",
    },
    "uploads": {
        "file_id": "bigint",
        "side": "string",
        "unit_id": "bigint",
        "period_start": "date",
        "file_path": "string",
        "received_at": "timestamp",
    },
    "request_files": {
        "request_id": "bigint",
        "received_at": "timestamp",
        "primary_xlsx": "binary",
        "secondary_csv": "string",
        "mapping_csv": "string",
    },
    "primary_entries": {
        "entry_id": "bigint",
        "email": "string",
        "full_name": "string",
        **_BOOKING_FIELDS,
    },
    "secondary_entries": {"entry_id": "bigint", "alias": "string", **_BOOKING_FIELDS},
}


class SourceTables:
    """The input tables in a data folder, each loaded lazily on first access."""

    def __init__(self, spark: SparkSession, folder: str, layout: Layout):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.layout = layout

    def read(self, name: str) -> DataFrame:
        """Read a table and cast it to its declared schema. Raise ``InputError`` if it or a column is missing."""
        try:
            df = self.spark.read.parquet(f"{self.folder}/{name}.parquet")
        except AnalysisException as error:
            if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise InputError(
                    f"Input {name} is absent from {self.folder}."
                ) from error
            raise
        require_columns(name, df, SCHEMAS[name])
        return df.selectExpr(
            *(
                f"CAST({column} AS {dtype}) AS {column}"
                for column, dtype in SCHEMAS[name].items()
            )
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream with its declared schema. Files added to its folder arrive as new rows."""
        limit = (
            {"maxFilesPerTrigger": files_per_batch}
            if files_per_batch
            else {"maxBytesPerTrigger": BYTES_PER_BATCH}
        )
        reader = self.spark.readStream.schema(get_schema_ddl(name)).options(**limit)
        # The file source requires a directory or a glob. Using a glob lets the path be a single file as well.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    @cached_property
    def primary(self) -> PrimarySheets:
        """The primary system's sheets."""
        rows_df = self.read("primary_rows")
        return PrimarySheets(rows_df, self.layout, row_count=rows_df.count())

    @cached_property
    def secondary(self) -> SecondarySheets:
        """The secondary system's sheets."""
        rows_df = self.read("secondary_rows")
        return SecondarySheets(rows_df, self.layout, row_count=rows_df.count())

    @cached_property
    def mapping(self) -> DataFrame:
        """The master mapping, with missing values normalized to null."""
        return clean_mapping(self.read("identity_map"), self.layout)

    @cached_property
    def uploads(self) -> DataFrame:
        """The upload log of sheet files."""
        return self.read("uploads")

    @cached_property
    def requests(self) -> DataFrame:
        """The comparison requests with their raw file contents."""
        return repartition_small_scan(self.read("request_files"), "request_id")

    @property
    def sides(self) -> tuple[PrimarySheets, SecondarySheets]:
        """The primary and secondary sheets."""
        return self.primary, self.secondary

    @property
    def inputs(self) -> tuple[PrimarySheets, SecondarySheets, DataFrame]:
        """The reconciliation inputs: primary sheets, secondary sheets and mapping."""
        return self.primary, self.secondary, self.mapping


def get_schema_ddl(name: str) -> str:
    """Return a table's declared schema as a DDL string."""
    return ", ".join(f"{column} {dtype}" for column, dtype in SCHEMAS[name].items())


def repartition_small_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan across all cores if it has too few partitions to use half of them.

    Parsing costs far more than reading, so the shuffle pays off for small inputs. Large inputs are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *keys)
        if df.rdd.getNumPartitions() * 2 < parallelism
        else df
    )
