"""Incrementally maintain a register of discrepancies between the two feeds across weekly reviews.

``cases`` is partitioned by the week of the work date. ``reviewed`` stores each week's delivery count as of the latest
``review``. The feeds are append-only, so a week needs recomputing if and only if its count has changed. The mapping
is assumed to be static; if it changes, use a new output directory.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from crosstally.layout import Layout
from crosstally.operators.cases import (
    find_cases,
    first_review_date,
    get_last_review_date,
    with_case_age,
)
from crosstally.operators.entries import deduplicate_bookings, deliveries
from crosstally.operators.joins import union_all
from crosstally.sinks.store import TableStore, partition_by_week, replace
from crosstally.workspace import checkpoint


def update_case_register(
    primary_df: DataFrame,
    secondary_df: DataFrame,
    mapping_df: DataFrame,
    layout: Layout,
    output: str,
    until: date = date.max,
) -> TableStore:
    """Advance the register to the last Monday on or before ``until``, capped at the review that covers all the data.

    The review date never moves backwards. A late-arriving booking is still assigned to the review that should have
    included it, so the result does not depend on delivery order or on the number of runs.
    """
    store = TableStore(mapping_df.sparkSession, output)
    partitioning = partition_by_week("work_date")
    max_review_date = get_last_review_date(
        deliveries(primary_df, layout), deliveries(secondary_df, layout), mapping_df
    )
    target_review_date = max_review_date and min(
        max_review_date, until - timedelta(until.weekday())
    )
    review_date = lit(
        max(
            filter(None, [target_review_date, _get_last_review_date(store)]),
            default=None,
        )
    ).cast("date")
    feeds_as_of_review = [
        feed.where(first_review_date() <= review_date)
        for feed in (primary_df, secondary_df)
    ]

    weekly_counts_df = (
        union_all(feeds_as_of_review)
        .groupBy(partitioning.value.alias("work_date"))
        .agg(count("*").alias("deliveries"))
    )
    weekly_counts_df = checkpoint(weekly_counts_df.withColumn("review", review_date))
    changed_weeks = partitioning.values_in(
        store.unseen("reviewed", weekly_counts_df, ["work_date", "deliveries"])
    )
    cases_df = find_cases(
        *(
            deduplicate_bookings(
                feed.where(partitioning.value.isin(changed_weeks)), layout
            )
            for feed in feeds_as_of_review
        ),
        mapping_df
    )
    store.commit(
        cases=replace(cases_df, partitioning, only=changed_weeks),
        reviewed=replace(weekly_counts_df),
    )
    return store


def register(store: TableStore) -> DataFrame:
    """Return all open and settled cases, with their age as of the latest review."""
    return with_case_age(store.read("cases"), _get_last_review_date(store))


def _get_last_review_date(store: TableStore) -> date | None:
    return (
        store.read("reviewed").agg(F.max("review")).first()[0]
        if "reviewed" in store
        else None
    )
