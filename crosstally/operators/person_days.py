"""Compare each person's daily hours across all projects and detect patterns in the time series.

Unlike the reconciliation detail, this comparison counts every hour once per person, regardless of how many mapping
lines or names they have. Each email has at most one row per calendar day, so windows partitioned by email stay small
for any input.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_min,
    array_remove,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_from_unix_date,
    datediff,
    expr,
    first,
    lit,
    size,
    struct,
    transform,
    trunc,
    unix_date,
    when,
    zip_with,
)

from crosstally.functions.hours import MICROS_PER_HOUR, micros_to_hours, sum_micros
from crosstally.functions.months import zero_hours_array
from crosstally.operators.joins import join_lookup, union_all
from crosstally.operators.mapping import get_alias_links
from crosstally.operators.months import pack_days, sum_months
from crosstally.operators.normalize import primary_days, sum_by_alias
from crosstally.operators.reconcile import (
    MICROS_COLUMNS,
    hours_comparison_columns,
    unpack_daily_detail,
    is_mismatch,
)
from crosstally.operators.sheets import PrimarySheets, SecondarySheets


def compare_person_days(
    primary: PrimarySheets, secondary: SecondarySheets, mapping: DataFrame
) -> DataFrame:
    """Return one row per email and day recorded on either side, for emails with at least one primary day.

    Each row has both sides' micro-hours, ``delta_micros``, and the month-level metrics ``active_days`` and
    ``has_both_sides``. The data is partitioned by email before the monthly rows are unpacked, so the operators below
    do not shuffle daily rows.
    """
    inactive_flags = zip_with(
        *MICROS_COLUMNS, lambda primary, secondary: (primary == 0) & (secondary == 0)
    )
    monthly_metrics = {
        "active_days": size(array_remove(inactive_flags, True)),
        "has_both_sides": (col("primary_micros") != zero_hours_array())
        & (col("secondary_micros") != zero_hours_array()),
    }
    days = unpack_daily_detail(
        compare_person_months(primary, secondary, mapping).withColumns(monthly_metrics)
    )
    return days.select(
        "email",
        "work_month",
        "work_date",
        *MICROS_COLUMNS,
        "delta_micros",
        *monthly_metrics,
    )


def compare_person_months(
    primary: PrimarySheets, secondary: SecondarySheets, mapping: DataFrame
) -> DataFrame:
    """Return the comparison behind ``compare_person_days``, packed as one row per email and month."""
    mapped_secondary = join_lookup(
        sum_by_alias(secondary), get_alias_links(mapping), "alias", "inner"
    )
    monthly_dfs = [
        pack_days(primary_days(primary), ["email"]).withColumnRenamed(
            "micros", "primary_micros"
        ),
        sum_months(mapped_secondary, ["email"]).withColumnRenamed(
            "micros", "secondary_micros"
        ),
    ]
    return (
        union_all(monthly_dfs)
        .repartition("email")
        .groupBy("email", "work_month")
        .agg(
            bit_or("days").alias("days"),
            *(first(name, ignorenulls=True).alias(name) for name in MICROS_COLUMNS),
        )
        .withColumn(
            "primary_months", count("primary_micros").over(Window.partitionBy("email"))
        )
        .where(col("primary_months") > 0)
        .withColumns(
            {name: coalesce(name, zero_hours_array()) for name in MICROS_COLUMNS}
        )
    )


def is_active() -> Column:
    """Return whether either side has nonzero hours on a day."""
    return (col("primary_micros") != 0) | (col("secondary_micros") != 0)


def net_by_week(days: DataFrame) -> DataFrame:
    """Aggregate by week, Monday to Sunday. A week is ``netted`` if its daily differences cancel out."""
    weeks = days.groupBy("email", trunc("work_date", "week").alias("week_start")).agg(
        *(sum_micros(name).alias(name) for name in MICROS_COLUMNS),
        micros_to_hours(sum_micros(F.abs("delta_micros"))).alias("gross_delta"),
        count_if(is_mismatch()).cast("int").alias("mismatch_days"),
    )
    status = (
        when(col("mismatch_days") == 0, "matched")
        .when(is_mismatch(), "open")
        .otherwise("netted")
    )
    return weeks.select(
        "email",
        "week_start",
        *hours_comparison_columns(),
        "gross_delta",
        "mismatch_days",
        status.alias("status"),
    )


def find_streaks(days: DataFrame, min_days: int) -> DataFrame:
    """Find runs of at least ``min_days`` mismatched active days. Inactive days neither extend nor end a run."""
    cumulative_matches = _cumulative(count_if(~is_mismatch()))
    runs = (
        days.where(is_active())
        .withColumn("run", cumulative_matches)
        .where(is_mismatch())
    )
    return (
        runs.groupBy("email", "run")
        .agg(
            F.min("work_date").alias("start_date"),
            F.max("work_date").alias("end_date"),
            count("*").cast("int").alias("n_days"),
            micros_to_hours(sum_micros("delta_micros")).alias("delta"),
        )
        .where(col("n_days") >= min_days)
        .drop("run")
    )


def compute_running_balance(days: DataFrame) -> DataFrame:
    """Compute each day's cumulative difference and the date on which it last became nonzero."""
    balance = col("balance_micros")
    starts_from_zero = balance == col("delta_micros")
    return days.withColumn("balance_micros", _cumulative(F.sum("delta_micros"))).select(
        "email",
        "work_date",
        micros_to_hours("delta_micros").alias("delta"),
        micros_to_hours(balance).alias("balance"),
        when(
            balance != 0, _cumulative(F.max(when(starts_from_zero, col("work_date"))))
        ).alias("open_since"),
    )


def pair_shifted_days(days: DataFrame, max_shift: int) -> DataFrame:
    """Pair days at most ``max_shift`` days apart that have offsetting differences and are each other's best match.

    A day's best match is the nearest day with an equal and opposite difference. Ties go to the earlier day.
    """
    paired = _with_mutual_matches(days.where(is_mismatch()), lit(True), max_shift)
    return paired.where("partner IS NOT NULL AND delta_micros > 0").select(
        "email",
        col("work_date").alias("primary_date"),
        col("partner").alias("secondary_date"),
        micros_to_hours("delta_micros").alias("hours"),
        datediff("partner", "work_date").alias("shift_days"),
    )


def classify_mismatches(days: DataFrame, max_shift: int) -> DataFrame:
    """Label each mismatched day with the first ``cause`` that applies.

    * ``month_missing``: one side has no hours for this person in the whole month.
    * ``wrong_day``: the day is paired as in ``pair_shifted_days``, excluding ``month_missing`` days.
    * ``day_missing``: one side has no hours on this day.
    * ``counted_twice`` and ``decimal_slip``: one side has two or ten times the hours of the other.
    * ``steady_gap``: the same difference recurs on most active days of the month, as with a deducted break.
    * ``rounding``: the difference is at most a quarter of an hour.
    * ``unexplained``: none of the above.
    """
    primary = col("primary_micros")
    secondary = col("secondary_micros")
    delta = col("delta_micros")
    same_delta_count = count("*").over(Window.partitionBy("email", "work_month", delta))

    def differs_by_factor(factor: int) -> Column:
        return (primary == secondary * factor) | (secondary == primary * factor)

    cause = (
        when(~col("has_both_sides"), "month_missing")
        .when(col("partner").isNotNull(), "wrong_day")
        .when((primary == 0) | (secondary == 0), "day_missing")
        .when(differs_by_factor(2), "counted_twice")
        .when(differs_by_factor(10), "decimal_slip")
        .when(expr("equal_days > 1 AND equal_days * 2 > active_days"), "steady_gap")
        .when(F.abs(delta) <= MICROS_PER_HOUR // 4, "rounding")
        .otherwise("unexplained")
    )
    mismatches = days.where(is_mismatch())
    mismatches = _with_mutual_matches(
        mismatches.withColumn("equal_days", same_delta_count),
        col("has_both_sides"),
        max_shift,
    )
    return mismatches.select(
        "email", "work_date", *hours_comparison_columns(), cause.alias("cause")
    )


def _with_mutual_matches(
    mismatches: DataFrame, is_eligible: Column, max_shift: int
) -> DataFrame:
    """Add ``partner``: the date of the day's best match if the match is mutual, otherwise null."""
    day = col("day")
    best_match = col("choice")
    delta = when(is_eligible, col("delta_micros"))
    shift_window = (
        Window.partitionBy("email").orderBy("day").rangeBetween(-max_shift, max_shift)
    )
    offsetting_days = F.filter("neighbours", lambda other: other["delta"] == -delta)
    sort_keys = transform(
        offsetting_days, lambda other: array(F.abs(other["day"] - day), other["day"])
    )
    is_mutual = best_match.isNotNull() & array_contains(
        "choices", array(best_match, day)
    )
    return (
        mismatches.withColumn("day", unix_date("work_date"))
        .withColumn(
            "neighbours",
            collect_list(struct(day, delta.alias("delta"))).over(shift_window),
        )
        .withColumn("choice", array_min(sort_keys)[1])
        .withColumn("choices", collect_list(array(day, best_match)).over(shift_window))
        .withColumn("partner", when(is_mutual, date_from_unix_date(best_match)))
    )


def _cumulative(aggregate: Column) -> Column:
    return aggregate.over(
        Window.partitionBy("email")
        .orderBy("work_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
