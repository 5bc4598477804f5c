"""Process comparison requests into report tables or workbooks."""

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, pmod, xxhash64

from crosstally.functions.dates import utc_date
from crosstally.jobs.report import report_tables
from crosstally.layout import Layout
from crosstally.operators.reconcile import detail_rows
from crosstally.sinks.store import (
    Partitioning,
    TableStore,
    append,
    partition_by_week,
    replace,
)
from crosstally.sinks.workbooks import (
    DEFAULT_SYSTEM_NAMES,
    save_workbooks,
    with_file_names,
    render_workbooks_for_keys,
)
from crosstally.sources.requests import PER_REQUEST, compare
from crosstally.workspace import new_scratch_path

REQUESTS_PER_COMMIT = 1_000_000


def process_requests(
    requests_df: DataFrame,
    layout: Layout,
    output: str,
    requests_per_commit: int = REQUESTS_PER_COMMIT,
) -> TableStore:
    """Write a report for each request that has not already been processed into ``output``.

    Results are committed in batches, so an interrupted run loses at most one batch and the next run resumes from there.
    """
    store = TableStore(requests_df.sparkSession, output)
    pending_df = get_pending_requests(requests_df, store)
    pending_count = pending_df.count()
    if pending_count or "status" not in store:
        for batch_df in _split_into_batches(
            pending_df, math.ceil(pending_count / requests_per_commit)
        ):
            process_batch(batch_df, layout, store)
    return store


def get_pending_requests(requests_df: DataFrame, store: TableStore) -> DataFrame:
    """Return the requests with no stored status. Only the status partitions for their receipt weeks are scanned."""
    if "status" not in store:
        return requests_df
    return store.unseen(
        "status",
        requests_df,
        PER_REQUEST,
        _receipt_week_partitioning().values_in(requests_df),
    )


def process_batch(requests_df: DataFrame, layout: Layout, store: TableStore) -> None:
    """Append the batch's results to ``status``, the four report tables and ``quarantine`` in a single commit."""
    comparison = compare(requests_df, layout)
    tables = report_tables(comparison.detail, PER_REQUEST)
    tables["detail"] = detail_rows(
        comparison.detail.sortWithinPartitions("request_id"), PER_REQUEST
    )
    tables["quarantine"] = comparison.rejected
    status_write = store.extended(
        "status",
        comparison.status,
        _receipt_week_partitioning(),
        _receipt_week_partitioning().values_in(comparison.status),
    )
    store.commit(
        status=status_write, **{name: append(df) for name, df in tables.items()}
    )


def read_request_report(
    store: TableStore, request_id: int, table: str = "detail"
) -> DataFrame:
    """Read one request's rows from a table. Detail files are sorted by ``request_id``, so the scan skips most data."""
    return store.read(table).where(col("request_id") == request_id)


def export_workbooks(
    requests_df: DataFrame,
    layout: Layout,
    output: str,
    systems: tuple[str, str] = DEFAULT_SYSTEM_NAMES,
) -> TableStore:
    """Write a styled workbook for each valid request, both to the ``workbooks`` table and as a file under ``xlsx/``."""
    comparison = compare(requests_df, layout)
    workbooks_df = render_workbooks_for_keys(
        comparison.valid, comparison.detail, systems
    )
    store = TableStore(requests_df.sparkSession, output)
    store.commit(
        workbooks=replace(
            with_file_names(workbooks_df, concat(lit("request-"), "request_id"))
        ),
        quarantine=replace(comparison.rejected),
    )
    save_workbooks(store)
    return store


def _receipt_week_partitioning() -> Partitioning:
    return partition_by_week(utc_date("received_at"))


def _split_into_batches(
    requests_df: DataFrame, num_batches: int
) -> Iterator[DataFrame]:
    """Hash-partition the requests into batches. They are staged once so that each batch scans only its own files."""
    if num_batches <= 1:
        yield requests_df
        return
    spark = requests_df.sparkSession
    staging_dir = new_scratch_path(spark, "pending-requests")
    batched_df = requests_df.withColumn(
        "batch", pmod(xxhash64("request_id"), lit(num_batches))
    )
    batched_df.hint("rebalance", "batch").write.partitionBy("batch").parquet(
        staging_dir
    )
    staged_df = spark.read.schema(batched_df.schema).parquet(staging_dir)
    for batch_id in range(num_batches):
        yield staged_df.where(col("batch") == batch_id).drop("batch")
