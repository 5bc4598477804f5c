"""Worklists and summaries derived from the reconciliation detail, the monthly rows that ``reconcile`` returns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    asc_nulls_last,
    bit_count,
    bit_or,
    col,
    count,
    count_distinct,
    greatest,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    row_number,
    when,
)

from crosstally.functions.hours import micros_to_hours
from crosstally.functions.months import has_day, worked_days_mask
from crosstally.operators.joins import join_lookup, union_all
from crosstally.operators.months import unpack_days
from crosstally.operators.normalize import filter_has_email
from crosstally.operators.reconcile import (
    MICROS_COLUMNS,
    DETAIL_KEYS,
    total_micros_aggregates,
    hours_comparison_columns,
    unpack_daily_detail,
    is_mismatch,
    mismatch_kind,
    with_monthly_metrics,
)
from crosstally.workspace import checkpoint

# 2^14 registers give headcounts a standard error below 1%; small groups are counted exactly.
_HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def find_mismatches(detail: DataFrame) -> DataFrame:
    """Return the daily rows that the report highlights, with the ``kind`` of mismatch."""
    return _unpack_mismatched_days(detail).select(
        *DETAIL_KEYS, *hours_comparison_columns(), mismatch_kind().alias("kind")
    )


def find_one_sided_days(detail: DataFrame) -> DataFrame:
    """Return the days that the summary lists as worked in only one system, with full dates and per-email totals."""
    monthly_rows = checkpoint(
        filter_has_email(detail).select(
            "email",
            "work_month",
            "days",
            *MICROS_COLUMNS,
            worked_days_mask("primary_micros").alias("primary_days"),
            worked_days_mask("secondary_micros").alias("secondary_days"),
        )
    )
    day_masks = monthly_rows.groupBy("email", "work_month").agg(
        bit_or("primary_days").alias("worked_in_primary"),
        bit_or("primary_days").bitwiseXOR(bit_or("secondary_days")).alias("one_sided"),
    )
    affected_months = join_lookup(
        monthly_rows,
        day_masks.where(col("one_sided") != 0),
        ["email", "work_month"],
        "inner",
    )
    daily_rows = unpack_daily_detail(
        affected_months.withColumn("days", col("days").bitwiseAND(col("one_sided")))
    )
    only_in = when(has_day("worked_in_primary", col("day_index")), "primary").otherwise(
        "secondary"
    )
    daily_totals = daily_rows.groupBy(
        "email", "work_date", only_in.alias("only_in")
    ).agg(*total_micros_aggregates())
    return daily_totals.select(
        "email", "work_date", "only_in", *hours_comparison_columns()
    ).drop("delta")


def value_counts(detail: DataFrame) -> DataFrame:
    """Count the daily rows for each distinct email, name, project and date, including nulls."""
    fields = ["email", "full_name", "project"]
    monthly_rows = checkpoint(detail.select(*fields, "work_month", "days"))
    field_counts = monthly_rows.withColumn("n_rows", bit_count("days")).unpivot(
        "n_rows", fields, "field", "field_value"
    )
    mask_counts = monthly_rows.groupBy("work_month", "days").agg(
        count("*").alias("n_rows")
    )
    date_counts = unpack_days(mask_counts, arrays=()).select(
        "n_rows",
        lit("work_date").alias("field"),
        col("work_date").cast("string").alias("field_value"),
    )
    return (
        field_counts.unionByName(date_counts)
        .groupBy("field", "field_value")
        .agg(F.sum("n_rows").alias("n_rows"))
    )


def roll_up_projects(detail: DataFrame) -> DataFrame:
    """Roll up hours, rows, mismatches and headcount per project and month, per project, and overall."""
    person_totals = (
        with_monthly_metrics(detail)
        .groupBy("project", "work_month", "email")
        .agg(
            F.sum(bit_count("days")).alias("n_rows"),
            F.sum("mismatch_rows").alias("mismatch_rows"),
            *total_micros_aggregates(),
        )
    )
    grain = when(grouping("project") == 1, "all").when(
        grouping("work_month") == 1, "project"
    )
    rollup = person_totals.rollup("project", "work_month").agg(
        grain.otherwise("project_month").alias("grain"),
        count_distinct("email").alias("n_people"),
        F.sum("n_rows").alias("n_rows"),
        F.sum("mismatch_rows").alias("mismatch_rows"),
        *total_micros_aggregates(),
    )
    return rollup.select(
        "grain",
        "project",
        "work_month",
        "n_people",
        "n_rows",
        "mismatch_rows",
        *hours_comparison_columns(),
    )


def estimate_headcounts(detail: DataFrame) -> DataFrame:
    """Estimate how many people worked and how many had a mismatch, per project and month, per month, and overall.

    The coarser grains merge the HyperLogLog sketches of the finest grain, so emails are never shuffled.
    """
    conditions = {
        "people_working": greatest(*(array_max(side) for side in MICROS_COLUMNS)) > 0,
        "people_mismatched": is_mismatch(),
    }

    def build_email_sketch(condition: Column) -> Column:
        return hll_sketch_agg(when(condition, col("email")), _HLL_LG_CONFIG_K)

    sketches = (
        filter_has_email(detail)
        .groupBy("work_month", "project")
        .agg(
            F.sum(bit_count("days")).alias("n_rows"),
            *(
                build_email_sketch(condition).alias(name)
                for name, condition in conditions.items()
            ),
        )
    )
    grain = when(grouping("work_month") == 1, "all").when(
        grouping("project") == 1, "month"
    )
    rollup = sketches.rollup("work_month", "project").agg(
        grain.otherwise("project_month").alias("grain"),
        F.sum("n_rows").alias("n_rows"),
        *(hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in conditions),
    )
    return rollup.select("grain", "project", "work_month", "n_rows", *conditions)


def estimate_delta_quantiles(detail: DataFrame) -> DataFrame:
    """Return each project's mismatch count, with approximate quantiles and the exact maximum of the absolute delta."""
    abs_delta = micros_to_hours(F.abs("delta_micros"))
    quantiles = percentile_approx(
        abs_delta, list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        _unpack_mismatched_days(detail)
        .groupBy("project")
        .agg(
            count("*").alias("n_rows"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
            F.max(abs_delta).alias("max_size"),
        )
    )


def preview_stages(row_count: int, **stages: DataFrame) -> DataFrame:
    """Return the first ``row_count`` rows of each stage's daily hours, in report order.

    Each task keeps at most ``row_count`` rows.
    """
    columns = ["email", "work_date", "project", "full_name", "hours"]

    def preview_stage(stage: str, df: DataFrame) -> DataFrame:
        present_cols = [column for column in columns if column in df.columns]
        return (
            df.select(present_cols)
            .orderBy(*map(asc_nulls_last, present_cols))
            .limit(row_count)
            .withColumn("stage", lit(stage))
        )

    previews = union_all(preview_stage(stage, df) for stage, df in stages.items())
    line_no = row_number().over(
        Window.partitionBy("stage").orderBy(*map(asc_nulls_last, columns))
    )
    return previews.select("stage", line_no.alias("line_no"), *columns)


def _unpack_mismatched_days(detail: DataFrame) -> DataFrame:
    """Return the mismatched daily rows. Months whose two arrays are equal are filtered out before unpacking."""
    return unpack_daily_detail(detail.where(is_mismatch())).where(is_mismatch())
