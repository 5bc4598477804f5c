"""Process hours that arrive as feeds of individual bookings instead of sheets.

Bookings are additive, so a correction is a new entry. Rows that share an ``entry_id`` are duplicate deliveries of the
same booking.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, coalesce, col, count, date_add, lit, when

from crosstally.functions.dates import month_of, utc_date
from crosstally.functions.hours import micros_to_hours, sum_cell_micros, to_micros
from crosstally.functions.text import null_if_missing
from crosstally.layout import Layout
from crosstally.operators.joins import join_lookup, union_all
from crosstally.operators.mapping import get_alias_links
from crosstally.operators.months import pack_days, month_position_columns
from crosstally.operators.normalize import named, filter_has_email
from crosstally.operators.reconcile import reconcile

_IDENTITY_COLUMNS = ("email", "full_name", "alias")


def deliveries(entries: DataFrame, layout: Layout) -> DataFrame:
    """Normalize feed rows: set missing identities to null and add ``micros``, which is null for invalid hours."""
    identity_cols = [name for name in _IDENTITY_COLUMNS if name in entries.columns]
    normalized_cols = {
        name: null_if_missing(col(name), layout.missing_tokens)
        for name in identity_cols
    }
    return entries.withColumns(
        {**normalized_cols, "micros": to_micros(col("booked_hours"))}
    )


def deduplicate_bookings(entries: DataFrame, layout: Layout) -> DataFrame:
    """Drop duplicate deliveries of each booking and normalize the remaining rows with ``deliveries``."""
    return deliveries(entries.distinct(), layout)


def is_countable() -> Column:
    """Return whether a booking has a work date and valid hours."""
    return col("work_date").isNotNull() & col("micros").isNotNull()


def aggregate_by_email(
    primary: DataFrame,
    secondary: DataFrame,
    mapping: DataFrame,
    keys: Sequence[Column],
    *aggregates: Column
) -> DataFrame:
    """Aggregate the countable bookings of each ``side`` by identity and ``keys``, and resolve aliases to ``email``.

    The aggregates of an alias are repeated for each email that it maps to.
    """

    def aggregate_feed(feed: DataFrame, identity_col: str, side: str) -> DataFrame:
        return (
            feed.where(is_countable())
            .groupBy(identity_col, *keys)
            .agg(*aggregates)
            .withColumn("side", lit(side))
        )

    mapped_secondary = join_lookup(
        aggregate_feed(secondary, "alias", "secondary"),
        get_alias_links(mapping),
        "alias",
        "inner",
    )
    return union_all(
        [
            aggregate_feed(filter_has_email(primary), "email", "primary"),
            mapped_secondary.drop("alias"),
        ]
    )


def reconcile_bookings(
    primary: DataFrame, secondary: DataFrame, mapping: DataFrame
) -> DataFrame:
    """Reconcile two feeds into monthly detail rows. Invalid primary hours count as 0, like a blank cell."""
    position_cols = month_position_columns(col("work_date"))
    primary_days = named(primary).withColumns(
        {**position_cols, "micros": coalesce("micros", lit(0))}
    )
    return reconcile(
        pack_days(
            primary_days, ["email", "full_name"], F.min("entry_id").alias("position")
        ),
        pack_days(
            secondary.where(is_countable()).withColumns(position_cols), ["alias"]
        ),
        mapping,
    )


def compute_post_close_adjustments(
    primary: DataFrame, secondary: DataFrame, mapping: DataFrame, close_day: int
) -> DataFrame:
    """Compute each person's monthly delta at month-end close and after late bookings.

    A month closes at 00:00 UTC on day ``close_day`` of the following month.
    """
    month = month_of("work_date")
    recorded_after_close = utc_date("recorded_at") >= date_add(
        add_months(month, 1), close_day - 1
    )
    keys = [month.alias("work_month"), recorded_after_close.alias("is_late")]
    aggregates = sum_cell_micros("micros").alias("micros"), count("*").alias(
        "n_entries"
    )
    side_totals = aggregate_by_email(primary, secondary, mapping, keys, *aggregates)
    micros = col("micros")
    is_primary = col("side") == "primary"
    delta = when(is_primary, micros).otherwise(-micros)

    def sum_where(condition: Column, value: Column) -> Column:
        return coalesce(F.sum(when(condition, value)), lit(0))

    is_late = col("is_late")
    return side_totals.groupBy("email", "work_month").agg(
        micros_to_hours(sum_where(~is_late, delta)).alias("delta_at_close"),
        micros_to_hours(sum_where(is_late & is_primary, micros)).alias("late_primary"),
        micros_to_hours(sum_where(is_late & ~is_primary, micros)).alias(
            "late_secondary"
        ),
        sum_where(is_late, col("n_entries")).alias("late_entries"),
        micros_to_hours(F.sum(delta)).alias("delta_final"),
    )
