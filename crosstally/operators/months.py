"""Monthly rows, the packed format used to pass hours between operators.

A monthly row holds one person's month: ``work_month`` is the first day of the month, ``days`` is a bitmask of the
days with a record (even of 0 hours), and ``micros`` is an array of 31 daily values in micro-hours. Days are packed
in the task that reads them and unpacked in the last step, so joins and shuffles move one row, and one copy of the
email and name, per month instead of per day. The aggregates have fixed-size buffers and are combined map-side, so
even a person with a third of all rows does not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    date_add,
    day,
    explode,
    expr,
    forall,
    get,
    isnotnull,
    lit,
    when,
    zip_with,
)

from crosstally.functions.dates import month_of
from crosstally.functions.hours import TOTAL_TYPE, SPLIT_BASE, split_high_low
from crosstally.functions.months import (
    MAX_DAYS_IN_MONTH,
    day_indexes,
    has_day,
    day_bitmask,
)


def month_position_columns(date: Column) -> dict[str, Column]:
    """Return the ``work_month`` and zero-based ``day_index`` columns for a date."""
    return {"work_month": month_of(date), "day_index": day(date) - 1}


def pack_days(days: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """Sum rows of ``work_month``, ``day_index`` and ``micros`` into monthly rows. Null micros do not count as a record."""

    def sum_per_day(column: str) -> Column:
        sums = (
            f"coalesce(sum({column}) FILTER (WHERE day_index = {index}), 0L)"
            for index in range(MAX_DAYS_IN_MONTH)
        )
        return expr(f"array({', '.join(sums)})")

    days = days.withColumns(dict(zip(("upper", "lower"), split_high_low("micros"))))
    recorded_day_bit = when(col("micros").isNotNull(), day_bitmask(col("day_index")))
    months = days.groupBy(*keys, "work_month").agg(
        coalesce(bit_or(recorded_day_bit), lit(0)).alias("days"),
        sum_per_day("lower").alias("micros"),
        sum_per_day("upper").alias("uppers"),
        *aggregates,
    )
    # Decimal arithmetic is expensive, so use it only for months with a nonzero high part.
    recombined = zip_with(
        "uppers", "micros", lambda high, low: high.cast(TOTAL_TYPE) * SPLIT_BASE + low
    )
    is_high_zero = col("uppers") == expr(f"array_repeat(0L, {MAX_DAYS_IN_MONTH})")
    micros = when(is_high_zero, col("micros").cast(f"array<{TOTAL_TYPE}>")).otherwise(
        recombined
    )
    return months.withColumn("micros", micros).drop("uppers")


def sum_months(
    months: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Sum monthly rows element-wise into one row per key and month."""
    sums = (f"sum(micros[{index}])" for index in range(MAX_DAYS_IN_MONTH))
    return months.groupBy(*keys, "work_month").agg(
        bit_or("days").alias("days"),
        expr(f"array({', '.join(sums)})").alias("micros"),
        *aggregates,
    )


def filter_nonempty_months(months: DataFrame) -> DataFrame:
    """Keep the monthly rows that have at least one recorded day."""
    return months.where(col("days") != 0)


def downcast_arrays(months: DataFrame, *arrays: str) -> DataFrame:
    """Move each array whose values all fit in 64 bits to ``narrow_<name>``, for cheaper storage and shuffles.

    Wide decimals take three times the space, and each value has to be converted during serialization. Arrays that
    are already downcast are left unchanged.
    """
    for name in arrays:
        if (narrow_name := f"narrow_{name}") not in months.columns:
            fits_bigint = forall(narrow_name, isnotnull)
            months = months.withColumn(narrow_name, col(name).try_cast("array<bigint>"))
            months = months.withColumns(
                {
                    narrow_name: when(fits_bigint, col(narrow_name)),
                    name: when(~fits_bigint, col(name)),
                }
            )
    return months


def upcast_arrays(months: DataFrame, *arrays: str) -> DataFrame:
    """Reverse ``downcast_arrays``. Arrays without a ``narrow_<name>`` column are left unchanged."""
    for name in arrays:
        if (narrow_name := f"narrow_{name}") in months.columns:
            months = months.withColumn(
                name, coalesce(name, col(narrow_name).cast(f"array<{TOTAL_TYPE}>"))
            ).drop(narrow_name)
    return months


def unpack_days(months: DataFrame, arrays: Sequence[str] = ("micros",)) -> DataFrame:
    """Explode to one row per day in ``days``, adding ``work_date`` and replacing each of ``arrays`` with its daily value."""
    index = col("day_index")
    days = months.withColumn("day_index", explode(day_indexes())).where(
        has_day("days", index)
    )
    daily_values = {name: get(name, index) for name in arrays}
    return days.withColumns(
        {"work_date": date_add("work_month", index), **daily_values}
    )
