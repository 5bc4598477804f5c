"""Streaming job that processes comparison requests as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from crosstally.jobs.requests import process_batch, get_pending_requests
from crosstally.layout import Layout
from crosstally.sinks.store import TableStore
from crosstally.sources.tables import repartition_small_scan
from crosstally.streaming.runner import start_stream


def serve_requests(
    requests: DataFrame, layout: Layout, output: str, every: str | None = None
) -> StreamingQuery:
    """Process each request exactly once, writing to the same tables as the batch job. Quarantine invalid requests."""

    def apply_batch(batch_df: DataFrame, store: TableStore) -> None:
        process_batch(
            get_pending_requests(repartition_small_scan(batch_df, "request_id"), store),
            layout,
            store,
        )

    return start_stream(requests, apply_batch, output, every)
