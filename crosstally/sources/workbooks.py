"""Decode workbooks into sheet rows. Spark has no .xlsx data source, so each file is unzipped in a Python task."""

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

from crosstally.sources import xlsx
from crosstally.sources.xlsx import DECODING_ERRORS, Workbook

_ROWS_PER_BATCH = 4096
_DECODED_FIELDS = {
    "row_no": pa.int64(),
    "cells": pa.list_(pa.string()),
    "error": pa.string(),
}

# Pickle the decoder by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)


def decode_workbooks(files_df: DataFrame) -> DataFrame:
    """Decode the first worksheet of each file (``file_id``, binary ``content``) into ``row_no`` and ``cells``.

    A file that cannot be fully decoded produces a single row instead, with only ``file_id`` and ``error`` set.
    """
    schema = pa.schema(
        {"file_id": to_arrow_type(files_df.schema["file_id"].dataType)}
        | _DECODED_FIELDS
    )

    def decode_file(file_id: int, content: bytes | None) -> list[pa.RecordBatch]:
        """Decode a whole file, buffering its rows as Arrow batches, which use little more memory than the text."""
        error_message, batches = "the file is absent", []
        if content is not None:
            try:
                sheet_rows = Workbook(content).first_tab()
                records = (
                    {"file_id": file_id, "row_no": row_no, "cells": cells}
                    for row_no, cells in sheet_rows
                )
                while chunk := list(islice(records, _ROWS_PER_BATCH)):
                    batches.append(pa.RecordBatch.from_pylist(chunk, schema))
                return batches
            except DECODING_ERRORS as error:
                error_message = f"{type(error).__name__}: {error}"
        return [
            pa.RecordBatch.from_pylist(
                [{"file_id": file_id, "error": error_message}], schema
            )
        ]

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_id, content in zip(batch["file_id"], batch["content"]):
                yield from decode_file(file_id.as_py(), content.as_py())

    return files_df.select("file_id", "content").mapInArrow(
        decode_partition, from_arrow_schema(schema)
    )


def get_decoded_rows(decoded_df: DataFrame) -> DataFrame:
    """Return the successfully decoded sheet rows from the output of ``decode_workbooks``."""
    return decoded_df.where(col("error").isNull()).drop("error")


def get_decode_failures(decoded_df: DataFrame) -> DataFrame:
    """Return ``file_id`` and ``reason`` for each failed file in the output of ``decode_workbooks``."""
    return decoded_df.where(col("error").isNotNull()).select(
        "file_id", col("error").alias("reason")
    )
