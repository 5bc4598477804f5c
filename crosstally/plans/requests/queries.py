"""Queries over comparison requests, each of which contains its three raw input files."""

from pyspark.sql import DataFrame, SparkSession

from crosstally.jobs.ingest import (
    ingest_mapping_files,
    ingest_wide_csv,
    ingest_workbooks,
)
from crosstally.jobs.requests import process_requests, export_workbooks
from crosstally.layout import Layout
from crosstally.plans.defaults import LAYOUT, resolve_output_folder
from crosstally.sinks.store import TableStore
from crosstally.sources.folders import FileSet, read_files
from crosstally.sources.tables import SourceTables
from crosstally.streaming.requests import serve_requests


def compare_requests(
    spark: SparkSession,
    data_dir: str,
    layout: Layout = LAYOUT,
    output: str | None = None,
) -> DataFrame:
    """Write a report for each valid request and return the combined detail rows."""
    output_dir = resolve_output_folder(spark, output, "compare_requests")
    return process_requests(
        SourceTables(spark, data_dir, layout).requests, layout, output_dir
    ).read("detail")


def report_workbooks(
    spark: SparkSession,
    data_dir: str,
    layout: Layout = LAYOUT,
    output: str | None = None,
) -> DataFrame:
    """Export one styled workbook per valid request, with a comparison tab, a summary tab and two charts."""
    output_dir = resolve_output_folder(spark, output, "report_workbooks")
    return export_workbooks(
        SourceTables(spark, data_dir, layout).requests, layout, output_dir
    ).read("workbooks")


def stream_request_reports(
    spark: SparkSession,
    data_dir: str,
    layout: Layout = LAYOUT,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Process the available requests as a stream and return the summaries of all valid requests."""
    output_dir = resolve_output_folder(spark, output, "stream_request_reports")
    serve_requests(
        SourceTables(spark, data_dir, layout).stream("request_files"),
        layout,
        output_dir,
        every,
    ).awaitTermination()
    return TableStore(spark, output_dir).read("summary")


def _read_with_request_id(store: TableStore, table: str) -> DataFrame:
    return store.read(table).withColumnRenamed("file_id", "request_id")
