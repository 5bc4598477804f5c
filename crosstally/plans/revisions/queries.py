"""Queries for resubmitted, duplicate and pending sheets."""

from pyspark.sql import DataFrame, SparkSession
from crosstally.layout import Layout
from crosstally.operators.duplicates import exact_copies, find_near_duplicates
from crosstally.operators.sheets import union_by_side
from crosstally.plans.defaults import LAYOUT, resolve_output_folder
from crosstally.sinks.store import TableStore
from crosstally.sources.tables import SourceTables
from crosstally.streaming.uploads import (
    track_pairing,
    track_unit_totals,
    read_unit_totals,
)


def duplicate_uploads(
    spark: SparkSession, data_dir: str, layout: Layout = LAYOUT
) -> DataFrame:
    """Return sheet files that are exact duplicates of another. Their hours are double-counted in the report."""
    return union_by_side(exact_copies, SourceTables(spark, data_dir, layout).sides)


def near_duplicate_sheets(
    spark: SparkSession,
    data_dir: str,
    layout: Layout = LAYOUT,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Return pairs of near-duplicate primary sheets, regardless of path, banner or month."""
    return find_near_duplicates(
        SourceTables(spark, data_dir, layout).primary, min_similarity
    )


def stream_unit_totals(
    spark: SparkSession,
    data_dir: str,
    layout: Layout = LAYOUT,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Process the available uploads as a stream and return each unit's monthly hours from its current sheets."""
    uploads = SourceTables(spark, data_dir, layout).stream("uploads")
    output_dir = resolve_output_folder(spark, output, "stream_unit_totals")
    track_unit_totals(
        uploads, lambda: SourceTables(spark, data_dir, layout).inputs, output_dir, every
    ).awaitTermination()
    return read_unit_totals(TableStore(spark, output_dir))


def stream_upload_pairing(
    spark: SparkSession,
    data_dir: str,
    layout: Layout = LAYOUT,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Process the available uploads as a stream and return whether each unit-month is ready or missing a side."""
    output_dir = resolve_output_folder(spark, output, "stream_upload_pairing")
    track_pairing(
        SourceTables(spark, data_dir, layout).stream("uploads"), output_dir, every
    ).awaitTermination()
    return TableStore(spark, output_dir).read("pairing")
