"""Track discrepancies between the two booking feeds across weekly reviews.

A review runs every Monday at 00:00 UTC and covers the bookings recorded before then. A case is a sequence of
consecutive reviews in which the hours for one email and work date differ.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    datediff,
    expr,
    lit,
    max_by,
    min_by,
    next_day,
    when,
)

from crosstally.functions.dates import utc_date
from crosstally.functions.hours import micros_to_hours, sum_cell_micros
from crosstally.operators.entries import aggregate_by_email

_PERSON_DAY_KEYS = ("email", "work_date")


def first_review_date() -> Column:
    """Return the date of the first review that includes a booking."""
    return next_day(utc_date("recorded_at"), "Monday")


def get_last_review_date(
    primary: DataFrame, secondary: DataFrame, mapping: DataFrame
) -> date | None:
    """Return the date of the first review that includes all countable bookings, or None if there are none."""
    latest_reviews = aggregate_by_email(
        primary, secondary, mapping, [], F.max(first_review_date()).alias("review")
    )
    return latest_reviews.agg(F.max("review")).first()[0]


def find_cases(
    primary: DataFrame, secondary: DataFrame, mapping: DataFrame
) -> DataFrame:
    """Derive cases from the bookings, numbered per email and work date. Open cases have a null ``settled_on``.

    Only reviews with new bookings are evaluated. Bookings are pre-aggregated, so the window has one row per review
    regardless of how many bookings a shared email has.
    """
    keys = [col("work_date"), first_review_date().alias("review")]
    side_totals = aggregate_by_email(
        primary, secondary, mapping, keys, sum_cell_micros("micros").alias("micros")
    )
    net_changes = side_totals.groupBy(*_PERSON_DAY_KEYS, "review").agg(
        expr("sum(if(side = 'primary', micros, -micros))").alias("moved")
    )

    running_window = Window.partitionBy(*_PERSON_DAY_KEYS).orderBy("review")
    delta = col("delta")
    reviews = net_changes.where("moved <> 0").withColumn(
        "delta", F.sum("moved").over(running_window)
    )
    numbered = reviews.withColumn(
        "case_no", count_if(delta == col("moved")).over(running_window).cast("int")
    )
    return numbered.groupBy(*_PERSON_DAY_KEYS, "case_no").agg(
        F.min("review").alias("opened_on"),
        F.max(when(delta == 0, col("review"))).alias("settled_on"),
        micros_to_hours(min_by(delta, "review")).alias("opening_delta"),
        micros_to_hours(max_by(delta, when(delta != 0, col("review")))).alias(
            "last_delta"
        ),
    )


def with_case_age(cases: DataFrame, review_date: date | None) -> DataFrame:
    """Add ``age_days``: the days from opening to settlement, or to ``review_date`` for open cases."""
    return cases.withColumn(
        "age_days", datediff(coalesce("settled_on", lit(review_date)), "opened_on")
    )
