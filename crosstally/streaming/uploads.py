"""Streaming jobs over the upload log of sheet files."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    greatest,
    inline,
    lit,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from crosstally.functions.dates import MICROSECONDS_PER_HOUR
from crosstally.functions.hours import sum_cell_micros
from crosstally.operators.joins import join_lookup, union_all
from crosstally.operators.normalize import named
from crosstally.operators.reconcile import (
    MICROS_COLUMNS,
    total_micros_aggregates,
    hours_comparison_columns,
)
from crosstally.operators.revisions import current_revisions, judge_uploads
from crosstally.operators.sheets import (
    PrimarySheets,
    SecondarySheets,
    Sheets,
    union_by_side,
    filter_by_file_ids,
    materialize_file_metadata,
)
from crosstally.sinks.store import (
    TableStore,
    partition_by_hash,
    partition_by_month,
    replace,
)
from crosstally.streaming.runner import start_stream
from crosstally.workspace import checkpoint

InputReader = Callable[[], tuple[PrimarySheets, SecondarySheets, DataFrame]]

_PATH_BUCKETS = 64


def track_pairing(
    uploads: DataFrame, output: str, every: str | None = None, grace_hours: int = 168
) -> StreamingQuery:
    """Maintain ``pairing``: which sides arrived per unit and declared month, and whether within the grace period.

    The streaming state is one small row per unit and month.
    """
    keys = ["unit_id", "period_start"]

    def first_received_at(side: str) -> Column:
        return F.min(when(col("side") == side, col("received_at"))).alias(
            f"first_{side}_at"
        )

    primary_at = col("first_primary_at")
    secondary_at = col("first_secondary_at")
    gap_micros = F.abs(unix_micros(primary_at) - unix_micros(secondary_at))
    status = (
        when(secondary_at.isNull(), "only_primary")
        .when(primary_at.isNull(), "only_secondary")
        .when(gap_micros <= grace_hours * MICROSECONDS_PER_HOUR, "ready")
        .otherwise("ready_late")
    )
    pairing_df = (
        uploads.where(
            col("period_start").isNotNull() & col("side").isin("primary", "secondary")
        )
        .groupBy(*keys)
        .agg(
            first_received_at("primary"),
            first_received_at("secondary"),
            count("*").alias("n_files"),
        )
        .withColumns(
            {
                "ready_at": when(
                    gap_micros.isNotNull(), greatest(primary_at, secondary_at)
                ),
                "status": status,
            }
        )
    )

    def upsert(updates_df: DataFrame, store: TableStore) -> None:
        updates_df = checkpoint(updates_df)
        partitioning = partition_by_month("period_start")
        affected_months = partitioning.values_in(updates_df)
        unchanged_df = store.read("pairing", affected_months, like=updates_df).join(
            updates_df, keys, "left_anti"
        )
        store.commit(
            pairing=replace(
                updates_df.unionByName(unchanged_df), partitioning, only=affected_months
            )
        )

    return start_stream(pairing_df, upsert, output, every, mode="update")


def track_unit_totals(
    uploads: DataFrame, read_inputs: InputReader, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the ``totals`` table: each unit's monthly hours from the current revisions of its sheets.

    ``read_inputs`` returns both sides' sheets and the mapping. It is called for every micro-batch to pick up the
    rows of newly uploaded files. ``files`` stores each upload's contribution so that a later revision can retract
    it exactly. That table is bucketed by a hash of the path, and each batch reads only the affected buckets.
    """

    def apply_batch(batch_df: DataFrame, store: TableStore) -> None:
        path_partitioning = partition_by_hash("file_path", _PATH_BUCKETS)
        buckets = path_partitioning.values_in(batch_df)
        new_df = checkpoint(
            _with_monthly_hours(
                store.unseen("files", batch_df, ["file_id"], buckets), *read_inputs()
            )
        )
        paths_df = new_df.select("file_path").distinct()
        existing_df = join_lookup(
            store.read("files", buckets, like=new_df),
            paths_df,
            "file_path",
            "left_semi",
        )
        deltas_df = checkpoint(
            union_all(
                [
                    _signed_contributions(existing_df.unionByName(new_df), sign=1),
                    _signed_contributions(existing_df, sign=-1),
                ]
            )
        )
        month_partitioning = partition_by_month("work_month")
        affected_months = month_partitioning.values_in(deltas_df)
        totals_df = (
            deltas_df.unionByName(store.read("totals", affected_months, like=deltas_df))
            .groupBy("unit_id", "work_month")
            .agg(F.sum("n_files").alias("n_files"), *total_micros_aggregates())
            .where(col("n_files") > 0)
        )
        files_update = store.extended("files", new_df, path_partitioning, buckets)
        store.commit(
            files=files_update,
            totals=replace(totals_df, month_partitioning, only=affected_months),
        )

    return start_stream(uploads, apply_batch, output, every)


def read_unit_totals(store: TableStore) -> DataFrame:
    """Read the totals maintained by ``track_unit_totals``, converted to hours."""
    return store.read("totals").select(
        "unit_id", "work_month", *hours_comparison_columns()
    )


def _with_monthly_hours(
    uploads: DataFrame,
    primary: PrimarySheets,
    secondary: SecondarySheets,
    mapping: DataFrame,
) -> DataFrame:
    """Validate the uploads and add ``months``, each file's monthly totals over its identified people."""
    primary, secondary = materialize_file_metadata(
        *filter_by_file_ids(uploads, primary, secondary)
    )
    identified_lines = {
        primary.side: named(primary.lines()),
        secondary.side: join_lookup(
            secondary.lines(), mapping.select("alias").distinct(), "alias", "left_semi"
        ),
    }

    def sum_by_month(sheets: Sheets) -> DataFrame:
        by_month = sheets.dated_cells(identified_lines[sheets.side]).groupBy(
            "file_id", "work_month"
        )
        return by_month.agg(
            sum_cell_micros("micros").alias(f"{sheets.side}_micros")
        ).dropna()

    by_file = union_by_side(sum_by_month, (primary, secondary)).groupBy(
        "file_id", "side"
    )
    months_df = by_file.agg(
        collect_list(struct("work_month", *MICROS_COLUMNS)).alias("months")
    )
    return judge_uploads(uploads, (primary, secondary)).join(
        months_df, ["file_id", "side"], "left"
    )


def _signed_contributions(files_df: DataFrame, sign: int) -> DataFrame:
    months_df = current_revisions(files_df).select(
        "unit_id", lit(sign).alias("n_files"), inline("months")
    )
    return months_df.withColumns(
        {column: col(column) * sign for column in MICROS_COLUMNS}
    )
