"""Backfill historical summaries, reconciling each month independently."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_overlap, explode, lit

from crosstally.operators.months import downcast_arrays
from crosstally.operators.normalize import (
    build_roster,
    sum_by_alias,
    sum_by_project,
    sum_primary,
)
from crosstally.operators.reconcile import join_monthly_hours
from crosstally.operators.sheets import (
    PrimarySheets,
    SecondarySheets,
    Sheets,
    materialize_file_metadata,
)
from crosstally.operators.summary import summarize
from crosstally.sinks.store import TableStore, partition_by_month, replace
from crosstally.workspace import checkpoint, checkpoint_all

MONTHS_PER_COMMIT = 4


def backfill_summaries(
    primary: PrimarySheets,
    secondary: SecondarySheets,
    mapping_df: DataFrame,
    output: str,
    first_month: date = date.min,
    last_month: date = date.max,
    redo: bool = False,
    months_per_commit: int = MONTHS_PER_COMMIT,
) -> TableStore:
    """Write the ``summaries`` table, with one partition per month in the range.

    Completed months are skipped, so an interrupted run resumes where it left off. ``redo`` overwrites the
    partitions in the range and leaves the others unchanged. Cells are parsed once for all months.
    """
    store = TableStore(mapping_df.sparkSession, output)
    partitioning = partition_by_month("work_month")
    primary, secondary = materialize_file_metadata(primary, secondary)

    source_months = set(
        partitioning.values_in(
            primary.files.select(explode("months").alias("work_month")).dropna()
        )
    )
    completed_months = store.partitions("summaries")
    range_start, range_end = (
        day.replace(day=1).isoformat() for day in (first_month, last_month)
    )
    pending_months = sorted(
        month
        for month in (
            source_months | completed_months
            if redo
            else source_months - completed_months
        )
        if range_start <= month <= range_end
    )
    if not pending_months and "summaries" in store:
        return store

    monthly_totals = _checkpoint_monthly_totals(
        _filter_sheets_by_months(primary, pending_months),
        _filter_sheets_by_months(secondary, pending_months),
        mapping_df,
    )
    for offset in range(0, max(len(pending_months), 1), months_per_commit):
        batch_months = pending_months[offset : offset + months_per_commit]
        by_name_df, by_project_df = (
            df.where(partitioning.value.isin(batch_months)) for df in monthly_totals
        )
        detail_df = join_monthly_hours(
            by_name_df,
            by_project_df,
            mapping_df,
            build_roster(by_name_df, ["work_month"]),
        )
        store.commit(
            summaries=replace(
                summarize(detail_df, ["work_month"]), partitioning, only=batch_months
            )
        )
    return store


def _checkpoint_monthly_totals(
    primary: PrimarySheets, secondary: SecondarySheets, mapping_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Checkpoint the monthly primary totals by name and secondary totals by project, with their arrays downcast."""
    by_name_df, by_alias_df = checkpoint_all(
        downcast_arrays(sum_primary(primary.parsed()), "micros"),
        downcast_arrays(sum_by_alias(secondary.parsed()), "micros"),
    )
    by_project_df = sum_by_project(by_alias_df, mapping_df, summed_by_alias=True)
    return by_name_df, checkpoint(downcast_arrays(by_project_df, "micros"))


def _filter_sheets_by_months(sheets: Sheets, months: Collection[str]) -> Sheets:
    """Return the sheets that have a date column in any of the given months."""
    target_months = lit(list(months)).cast("array<date>")
    return sheets.with_files(
        sheets.files.where(arrays_overlap("months", target_months))
    )
