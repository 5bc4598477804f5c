"""Compute the corrections needed for the secondary system's hours to match the primary system's."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    day,
    forall,
    last_day,
    min_by,
    transform,
    when,
    zip_with,
)

from crosstally.functions.hours import micros_to_hours, format_exact_hours
from crosstally.functions.months import month_total
from crosstally.operators.reconcile import MICROS_COLUMNS, is_mismatch

STATUS_READY = "ready"


def build_correction_lines(person_months: DataFrame, mapping: DataFrame) -> DataFrame:
    """Build one correction line for each row of ``compare_person_months`` that differs on at least one day.

    ``cells`` holds each calendar day's delta as an exact string, or null. ``status`` flags lines that must not be
    loaded: ``no_primary`` would only zero out the month, and ``no_own_alias`` would either match nobody or also
    affect other people.
    """
    deltas = F.slice(
        zip_with(*MICROS_COLUMNS, lambda primary, secondary: primary - secondary),
        1,
        day(last_day("work_month")),
    )
    status = (
        when(forall("primary_micros", lambda micros: micros == 0), "no_primary")
        .when(col("alias").isNull(), "no_own_alias")
        .otherwise(STATUS_READY)
    )
    mismatched_months = person_months.where(is_mismatch()).withColumn("deltas", deltas)
    return mismatched_months.join(
        get_unambiguous_aliases(mapping), "email", "left"
    ).select(
        "email",
        "work_month",
        "alias",
        status.alias("status"),
        transform(
            "deltas", lambda delta: when(delta != 0, format_exact_hours(delta))
        ).alias("cells"),
        micros_to_hours(month_total("deltas")).alias("net_hours"),
    )


def get_unambiguous_aliases(mapping: DataFrame) -> DataFrame:
    """Return each email's first ``alias`` that is not mapped to any other email."""
    by_alias = mapping.dropna(subset=["email", "alias"]).groupBy("alias")
    alias_emails = by_alias.agg(
        F.min("email").alias("email"),
        F.max("email").alias("last_email"),
        F.min("ord").alias("ord"),
    )
    return (
        alias_emails.where("email = last_email")
        .groupBy("email")
        .agg(min_by("alias", "ord").alias("alias"))
    )
