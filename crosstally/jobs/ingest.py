"""Ingest raw files into tables.

Load ``files`` from a directory with ``sources.folders.read_files``, or from the requests table with
``sources.requests.sent_files``. Invalid files are recorded in the ``quarantine`` table.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from crosstally.functions.hours import micros_to_hours
from crosstally.layout import Layout
from crosstally.operators.sheets import SecondarySheets
from crosstally.sinks.store import TableStore, replace
from crosstally.sources import csv_files
from crosstally.sources.folders import FileSet
from crosstally.sources.workbooks import (
    decode_workbooks,
    get_decoded_rows,
    get_decode_failures,
)
from crosstally.workspace import checkpoint


def ingest_workbooks(files: FileSet, output: str) -> TableStore:
    """Ingest the first worksheet of each .xlsx workbook into ``sheet_rows``, preserving row and column positions."""
    decoded_df = checkpoint(decode_workbooks(files.contents))
    return _ingest_files(
        files,
        output,
        "sheet_rows",
        get_decoded_rows(decoded_df),
        get_decode_failures(decoded_df),
    )


def ingest_wide_csv(files: FileSet, layout: Layout, output: str) -> TableStore:
    """Unpivot wide person-by-date CSV sheets, whose headers may differ, into a single long-format ``hours`` table."""
    sheets = SecondarySheets(checkpoint(csv_files.csv_rows(files.contents)), layout)
    numeric_cells_df = sheets.dated_cells(sheets.lines()).where(
        col("micros").isNotNull()
    )
    record_no = col("row_no") - sheets.header_row
    hours_df = numeric_cells_df.select(
        "file_id",
        record_no.alias("record_no"),
        "col_no",
        "alias",
        "work_date",
        micros_to_hours("micros").alias("hours"),
    )
    return _ingest_files(
        files,
        output,
        "hours",
        hours_df,
        csv_files.unusable_sheet_files(files.contents, sheets),
    )


def ingest_mapping_files(files: FileSet, layout: Layout, output: str) -> TableStore:
    """Ingest mapping CSV files, whose headers may differ, into a single ``mapping_lines`` table."""
    parsed_df = checkpoint(csv_files.parse_mappings(files.contents, layout))
    lines_df = csv_files.mapping_lines(parsed_df)
    invalid_files_df = csv_files.unusable_mapping_files(parsed_df)
    return _ingest_files(files, output, "mapping_lines", lines_df, invalid_files_df)


def _ingest_files(
    files: FileSet,
    output: str,
    table_name: str,
    rows_df: DataFrame,
    invalid_files_df: DataFrame,
) -> TableStore:
    store = TableStore(rows_df.sparkSession, output)
    quarantine_df = files.paths.join(files.identified(invalid_files_df), "file_id")
    store.commit(
        **{table_name: replace(files.identified(rows_df))},
        quarantine=replace(quarantine_df)
    )
    return store
