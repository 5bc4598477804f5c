"""Queries over the primary and secondary feeds of individual bookings."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from crosstally.jobs.cases import register, update_case_register
from crosstally.layout import Layout
from crosstally.operators.entries import (
    compute_post_close_adjustments,
    deduplicate_bookings,
    reconcile_bookings,
)
from crosstally.operators.reconcile import detail_rows
from crosstally.plans.defaults import LAYOUT, resolve_output_folder
from crosstally.sinks.store import TableStore
from crosstally.sources.tables import SourceTables
from crosstally.streaming.entries import (
    read_daily_differences,
    read_due_alerts,
    track_differences,
    track_unmatched,
)
from crosstally.validation import require_rows

_FEED_TABLES = ("primary_entries", "secondary_entries")


def reconcile_entries(
    spark: SparkSession, data_dir: str, layout: Layout = LAYOUT
) -> DataFrame:
    """Return the detail per person, day and project, computed from bookings instead of sheets."""
    tables = SourceTables(spark, data_dir, layout)
    feeds = {name: tables.read(name) for name in _FEED_TABLES}
    require_rows(**feeds, identity_map=tables.mapping)
    return detail_rows(
        reconcile_bookings(
            *(deduplicate_bookings(feed, layout) for feed in feeds.values()),
            tables.mapping
        )
    )


def post_close_adjustments(
    spark: SparkSession, data_dir: str, layout: Layout = LAYOUT, close_day: int = 6
) -> DataFrame:
    """Return each person's monthly difference as of the close, and how late-arriving bookings changed it."""
    tables = SourceTables(spark, data_dir, layout)
    feeds = (deduplicate_bookings(tables.read(name), layout) for name in _FEED_TABLES)
    return compute_post_close_adjustments(*feeds, tables.mapping, close_day)


def track_discrepancy_cases(
    spark: SparkSession,
    data_dir: str,
    layout: Layout = LAYOUT,
    output: str | None = None,
    until: date = date.max,
) -> DataFrame:
    """Track discrepancies across weekly reviews: when each was first seen and how long it stayed open."""
    tables = SourceTables(spark, data_dir, layout)
    folder = resolve_output_folder(spark, output, "track_discrepancy_cases")
    return register(
        update_case_register(
            *map(tables.read, _FEED_TABLES), tables.mapping, layout, folder, until
        )
    )


def stream_reconcile_entries(
    spark: SparkSession,
    data_dir: str,
    layout: Layout = LAYOUT,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream both feeds and return the daily differences per person and project."""
    tables = SourceTables(spark, data_dir, layout)
    folder = resolve_output_folder(spark, output, "stream_reconcile_entries")
    track_differences(
        *map(tables.stream, _FEED_TABLES), tables.mapping, layout, folder, every
    ).awaitTermination()
    return read_daily_differences(TableStore(spark, folder))


def stream_unmatched_entries(
    spark: SparkSession,
    data_dir: str,
    layout: Layout = LAYOUT,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream both feeds and return the primary bookings with no secondary match within seven days."""
    tables = SourceTables(spark, data_dir, layout)
    folder = resolve_output_folder(spark, output, "stream_unmatched_entries")
    track_unmatched(
        *map(tables.stream, _FEED_TABLES), tables.mapping, layout, folder, every
    ).awaitTermination()
    return read_due_alerts(TableStore(spark, folder))
