"""Queries that produce all or part of the reconciliation report."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from crosstally.jobs.backfill import backfill_summaries
from crosstally.jobs.corrections import export_corrections
from crosstally.layout import Layout
from crosstally.operators.detail_views import preview_stages
from crosstally.operators.normalize import (
    compute_primary_daily_hours,
    compute_secondary_daily_hours,
)
from crosstally.operators.reconcile import reconcile_sheets
from crosstally.plans.defaults import LAYOUT, resolve_output_folder
from crosstally.sinks.store import TableStore
from crosstally.sources.tables import SourceTables


def stage_preview(
    spark: SparkSession, data_dir: str, layout: Layout = LAYOUT, rows: int = 30
) -> DataFrame:
    """Return the first rows of each side's daily hours, for inspection before a full run."""
    primary, secondary, mapping = SourceTables(spark, data_dir, layout).inputs
    return preview_stages(
        rows,
        primary=compute_primary_daily_hours(primary, mapping),
        secondary=compute_secondary_daily_hours(secondary, mapping),
    )


def export_correction_sheets(
    spark: SparkSession,
    data_dir: str,
    layout: Layout = LAYOUT,
    output: str | None = None,
) -> DataFrame:
    """Export correction sheets for the secondary system and return all correction lines with their status."""
    output_dir = resolve_output_folder(spark, output, "export_correction_sheets")
    store = export_corrections(
        *SourceTables(spark, data_dir, layout).inputs, output_dir
    )
    return store.read("ready").unionByName(store.read("withheld"))


def backfill_monthly_summaries(
    spark: SparkSession,
    data_dir: str,
    layout: Layout = LAYOUT,
    output: str | None = None,
    first_month: date = date.min,
    last_month: date = date.max,
    redo: bool = False,
) -> DataFrame:
    """Backfill one summary per historical month. A rerun with the same output only processes missing months."""
    inputs = SourceTables(spark, data_dir, layout).inputs
    output_dir = resolve_output_folder(spark, output, "backfill_monthly_summaries")
    return backfill_summaries(*inputs, output_dir, first_month, last_month, redo).read(
        "summaries"
    )
