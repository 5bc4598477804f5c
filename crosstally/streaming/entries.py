"""Streaming jobs over the primary and secondary feeds of individual bookings.

All tables are partitioned by the week of ``work_date``. Redeliveries, corrections and matching entries all share
the date of the original booking, so a micro-batch reads and rewrites only the weeks it contains. The
``differences`` and ``seen`` tables are also bucketed by a hash of the person.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    exists,
    floor,
    isnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from crosstally.functions.dates import MICROSECONDS_PER_HOUR, utc_date
from crosstally.functions.hours import sum_cell_micros
from crosstally.layout import Layout
from crosstally.operators.entries import deduplicate_bookings, is_countable
from crosstally.operators.joins import with_exists_flag, join_lookup, union_all
from crosstally.operators.mapping import (
    get_alias_links,
    get_alias_targets,
    get_email_projects,
)
from crosstally.operators.normalize import filter_has_email
from crosstally.operators.reconcile import (
    total_micros_aggregates,
    hours_comparison_columns,
)
from crosstally.sinks.store import (
    TableStore,
    append,
    partition_by_hash,
    partition_by_week,
    replace,
)
from crosstally.streaming.runner import start_stream
from crosstally.workspace import checkpoint

_ALERT_COLUMNS = ("entry_id", "email", "work_date", "booked_hours", "recorded_at")
_BUCKETS_PER_WEEK = 8


def track_differences(
    primary: DataFrame,
    secondary: DataFrame,
    mapping: DataFrame,
    layout: Layout,
    output: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the ``differences`` table: both feeds' hours per email, day and project.

    ``seen`` records processed bookings indefinitely for deduplication. Bookings that cannot be counted are written
    to ``quarantine`` as undated, unusable or unmapped.
    """
    target_dfs = [
        get_email_projects(mapping).withColumns(
            {"side": lit("primary"), "person": col("email")}
        ),
        get_alias_targets(mapping)
        .withColumnRenamed("alias", "person")
        .withColumn("side", lit("secondary")),
    ]
    booking_keys = ["side", "entry_id"]
    person_keys = ["side", "person"]
    day_keys = ["email", "work_date", "project"]
    lookup_df = checkpoint(union_all(target_dfs))
    mapped_people_df = checkpoint(
        lookup_df.select(*person_keys, lit(True).alias("is_mapped")).distinct()
    )
    seen_partitioning = partition_by_hash("person", _BUCKETS_PER_WEEK).within(
        partition_by_week("filed_under")
    )
    diff_partitioning = partition_by_hash("email", _BUCKETS_PER_WEEK).within(
        partition_by_week("work_date")
    )

    def apply_batch(batch_df: DataFrame, store: TableStore) -> None:
        partition_date = coalesce("work_date", utc_date("recorded_at"))
        bookings_df = deduplicate_bookings(batch_df, layout).withColumns(
            {"filed_under": partition_date, "person": coalesce("email", "alias")}
        )
        seen_partitions = seen_partitioning.values_in(bookings_df)
        new_df = join_lookup(
            store.unseen("seen", bookings_df, booking_keys, seen_partitions),
            mapped_people_df,
            person_keys,
            match_nulls=True,
        )
        quarantine_reason = (
            when(col("work_date").isNull(), "undated")
            .when(col("micros").isNull(), "unusable")
            .when(col("is_mapped").isNull(), "unmapped")
        )
        new_df = checkpoint(new_df.withColumn("reason", quarantine_reason))

        sums_df = (
            new_df.where(isnull("reason"))
            .groupBy(*person_keys, "work_date")
            .agg(sum_cell_micros("micros").alias("micros"))
        )
        micros = col("micros") * col("copies")
        side_columns = (
            when(col("side") == side, micros).alias(f"{side}_micros")
            for side in ("primary", "secondary")
        )
        deltas_df = checkpoint(
            join_lookup(
                sums_df, lookup_df, person_keys, "inner", match_nulls=True
            ).select(*day_keys, *side_columns)
        )
        diff_partitions = diff_partitioning.values_in(deltas_df)
        existing_df = with_exists_flag(
            store.read("differences", diff_partitions, like=deltas_df),
            deltas_df,
            "email",
            "is_changed",
        )
        updated_df = (
            union_all([deltas_df, existing_df.where("is_changed")])
            .groupBy(*day_keys)
            .agg(*total_micros_aggregates())
        )
        merged_df = updated_df.unionByName(
            existing_df.where("NOT is_changed").drop("is_changed")
        )
        store.commit(
            differences=replace(merged_df, diff_partitioning, only=diff_partitions),
            seen=store.extended(
                "seen",
                new_df.select(*booking_keys, "person", "filed_under"),
                seen_partitioning,
                seen_partitions,
            ),
            quarantine=append(
                new_df.where(col("reason").isNotNull()).select(
                    *batch_df.columns, "reason"
                )
            ),
        )

    return start_stream(_union_feeds(primary, secondary), apply_batch, output, every)


def read_daily_differences(store: TableStore) -> DataFrame:
    """Read the table maintained by ``track_differences``, converted to hours."""
    return store.read("differences").select(
        "email", "work_date", "project", *hours_comparison_columns()
    )


def track_unmatched(
    primary: DataFrame,
    secondary: DataFrame,
    mapping: DataFrame,
    layout: Layout,
    output: str,
    every: str | None = None,
    wait_hours: int = 168,
) -> StreamingQuery:
    """Maintain ``alerts``: primary bookings with no secondary booking for that person and day within ``wait_hours``.

    An alert becomes due when the wait expires, and is retracted if a matching booking is delivered late.

    Joining individual bookings would be quadratic for a shared email. Instead, ``cover`` stores the time interval
    covered by secondary bookings, per email, day and tumbling window of ``wait_hours``. Bookings in the same window
    are close enough that their intervals always merge without gaps.
    """
    wait_micros = wait_hours * MICROSECONDS_PER_HOUR
    day_keys = ["email", "work_date"]

    def apply_batch(batch_df: DataFrame, store: TableStore) -> None:
        bookings_df = checkpoint(
            deduplicate_bookings(batch_df, layout).where(
                is_countable() & (col("micros") > 0)
            )
        )
        partitioning = partition_by_week("work_date")
        affected_weeks = partitioning.values_in(bookings_df)

        event_time = unix_micros("recorded_at")
        intervals_df = (
            bookings_df.where(col("alias").isNotNull())
            .groupBy(
                "alias", "work_date", floor(event_time / wait_micros).alias("period")
            )
            .agg(
                (F.min(event_time) - wait_micros).alias("since"),
                (F.max(event_time) + wait_micros).alias("until"),
            )
        )
        intervals_df = join_lookup(
            intervals_df, get_alias_links(mapping), "alias", "inner"
        ).drop("alias")
        coverage_df = checkpoint(
            intervals_df.unionByName(
                store.read("cover", affected_weeks, like=intervals_df)
            )
            .groupBy(*day_keys, "period")
            .agg(F.min("since").alias("since"), F.max("until").alias("until"))
        )

        incoming_df = filter_has_email(bookings_df).select(
            *_ALERT_COLUMNS, timestamp_micros(event_time + wait_micros).alias("due_at")
        )
        pending_df = incoming_df.unionByName(
            store.read("alerts", affected_weeks, like=incoming_df)
        ).distinct()
        daily_coverage_df = coverage_df.groupBy(*day_keys).agg(
            collect_list(struct("since", "until")).alias("spans")
        )
        is_matched = exists(
            "spans", lambda span: event_time.between(span["since"], span["until"])
        )
        alerts_df = (
            join_lookup(pending_df, daily_coverage_df, day_keys)
            .where(~is_matched.eqNullSafe(True))
            .select(incoming_df.columns)
        )
        store.commit(
            alerts=replace(alerts_df, partitioning, only=affected_weeks),
            cover=replace(coverage_df, partitioning, only=affected_weeks),
        )

    return start_stream(_union_feeds(primary, secondary), apply_batch, output, every)


def read_due_alerts(store: TableStore, as_of: datetime | None = None) -> DataFrame:
    """Read the alerts due before ``as_of``. If it is omitted, treat the feeds as complete and return all alerts."""
    alerts_df = store.read("alerts")
    return (
        alerts_df if as_of is None else alerts_df.where(col("due_at") < lit(as_of))
    ).select(*_ALERT_COLUMNS)


def _union_feeds(primary: DataFrame, secondary: DataFrame) -> DataFrame:
    return union_all(
        [
            primary.withColumn("side", lit("primary")),
            secondary.withColumn("side", lit("secondary")),
        ]
    )
