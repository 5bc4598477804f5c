"""Queries for investigating mismatches and finding patterns in them."""

from pyspark.sql import DataFrame, SparkSession

from crosstally.layout import Layout
from crosstally.operators import accounting, detail_views, person_days
from crosstally.operators.reconcile import hours_comparison_columns, reconcile_sheets
from crosstally.plans.defaults import LAYOUT, SHARED_EMAIL
from crosstally.sources.tables import SourceTables


def mismatch_rows(
    spark: SparkSession, data_dir: str, layout: Layout = LAYOUT
) -> DataFrame:
    """Return the mismatched detail rows and their mismatch kind, for review."""
    return detail_views.find_mismatches(_load_detail(spark, data_dir, layout))


def one_sided_days(
    spark: SparkSession, data_dir: str, layout: Layout = LAYOUT
) -> DataFrame:
    """Return the dates on which a person has hours in only one of the two systems."""
    return detail_views.find_one_sided_days(_load_detail(spark, data_dir, layout))


def distinct_values(
    spark: SparkSession, data_dir: str, layout: Layout = LAYOUT
) -> DataFrame:
    """Return the distinct emails, names, projects and dates in a reconciliation, with their row counts."""
    return detail_views.value_counts(_load_detail(spark, data_dir, layout))


def project_month_rollup(
    spark: SparkSession, data_dir: str, layout: Layout = LAYOUT
) -> DataFrame:
    """Roll up hours and mismatches by project and month, with project subtotals and a grand total."""
    return detail_views.roll_up_projects(_load_detail(spark, data_dir, layout))


def approx_headcount(
    spark: SparkSession, data_dir: str, layout: Layout = LAYOUT
) -> DataFrame:
    """Estimate how many people worked and how many had a mismatch, per project and month, per month and overall."""
    return detail_views.estimate_headcounts(_load_detail(spark, data_dir, layout))


def approx_delta_quantiles(
    spark: SparkSession, data_dir: str, layout: Layout = LAYOUT
) -> DataFrame:
    """Estimate quantiles of the size of daily differences per project, to help choose thresholds."""
    return detail_views.estimate_delta_quantiles(_load_detail(spark, data_dir, layout))


def employee_drilldown(
    spark: SparkSession,
    data_dir: str,
    layout: Layout = LAYOUT,
    email: str = SHARED_EMAIL,
) -> DataFrame:
    """Trace one email's hours back to their source cells in both systems, to help resolve disputes."""
    return accounting.trace_email(*SourceTables(spark, data_dir, layout).inputs, email)


def hours_waterfall(
    spark: SparkSession, data_dir: str, layout: Layout = LAYOUT
) -> DataFrame:
    """Return how many of the sheets' dated hours reach the summary, and which rules drop the rest."""
    return accounting.build_hours_waterfall(
        *SourceTables(spark, data_dir, layout).inputs
    )


def off_roster_hours(
    spark: SparkSession, data_dir: str, layout: Layout = LAYOUT
) -> DataFrame:
    """Return the secondary hours of mapped people who are not on any primary sheet. The report excludes these."""
    return accounting.sum_off_roster_hours(
        *SourceTables(spark, data_dir, layout).inputs
    )


def fanout_inflation(
    spark: SparkSession, data_dir: str, layout: Layout = LAYOUT
) -> DataFrame:
    """Measure how much join fan-out from repeated mapping lines and name variants inflates each person's totals."""
    return accounting.find_inflated_totals(
        *SourceTables(spark, data_dir, layout).inputs
    )


def reconcile_person_day(
    spark: SparkSession, data_dir: str, layout: Layout = LAYOUT
) -> DataFrame:
    """Compare each person's daily hours in both systems across all projects, without double counting."""
    return _load_person_days(spark, data_dir, layout).select(
        "email", "work_date", *hours_comparison_columns()
    )


def weekly_netting(
    spark: SparkSession, data_dir: str, layout: Layout = LAYOUT
) -> DataFrame:
    """Net the daily differences by week, to separate those that cancel out from those that remain."""
    return person_days.net_by_week(_load_person_days(spark, data_dir, layout))


def mismatch_streaks(
    spark: SparkSession, data_dir: str, layout: Layout = LAYOUT, min_days: int = 3
) -> DataFrame:
    """Find each person's streaks of consecutive mismatched working days, such as a week that was never entered."""
    return person_days.find_streaks(
        _load_person_days(spark, data_dir, layout), min_days
    )


def running_balance(
    spark: SparkSession, data_dir: str, layout: Layout = LAYOUT
) -> DataFrame:
    """Return each person's cumulative difference by day, and the date since which it has been outstanding."""
    return person_days.compute_running_balance(
        _load_person_days(spark, data_dir, layout)
    )


def shifted_day_pairs(
    spark: SparkSession, data_dir: str, layout: Layout = LAYOUT, max_shift: int = 3
) -> DataFrame:
    """Find hours probably booked on the wrong day: equal and opposite differences a few days apart."""
    return person_days.pair_shifted_days(
        _load_person_days(spark, data_dir, layout), max_shift
    )


def mismatch_causes(
    spark: SparkSession, data_dir: str, layout: Layout = LAYOUT, max_shift: int = 3
) -> DataFrame:
    """Classify each daily difference by likely cause, so that only the unexplained ones need review."""
    return person_days.classify_mismatches(
        _load_person_days(spark, data_dir, layout), max_shift
    )


def _load_detail(spark: SparkSession, data_dir: str, layout: Layout) -> DataFrame:
    return reconcile_sheets(*SourceTables(spark, data_dir, layout).inputs)


def _load_person_days(spark: SparkSession, data_dir: str, layout: Layout) -> DataFrame:
    return person_days.compare_person_days(
        *SourceTables(spark, data_dir, layout).inputs
    )
