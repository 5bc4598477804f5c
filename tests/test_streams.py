"""Check that streams produce the same tables regardless of arrival order, micro-batch boundaries and restarts."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from crosstally.plans.catalog import discover_queries
from crosstally.sinks.store import TableStore
from crosstally.sources.tables import SourceTables
from crosstally.streaming.entries import (
    read_due_alerts,
    track_differences,
    track_unmatched,
)
from tests.support.build import (
    LAYOUT,
    parse_utc,
    make_mapping_rows,
    make_primary_sheet,
    make_request,
    read_table_rows,
    make_upload,
    write_tables,
)
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.example import (
    ANA,
    APRIL_1,
    DI,
    MAPPING_ROWS,
    MARCH_1,
    PRIMARY,
    SECONDARY,
)
from tests.support.reads import folders_read
from tests.support.stops import stop_at_commit

FEEDS = ["primary_entries", "secondary_entries"]


def remove_last_checkpoint_commit(output_dir):
    """Simulate a crash between the table commit and the checkpoint commit, so the last micro-batch is replayed."""
    commits_dir = output_dir / "_progress" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("name", "streamed"),
    [
        ("stream_upload_pairing", ["uploads"]),
        ("stream_unit_totals", ["uploads"]),
        ("stream_reconcile_entries", FEEDS),
        ("stream_unmatched_entries", FEEDS),
    ],
)
def test_out_of_order_batches_and_restarts_do_not_change_results(
    spark, awkward_dir, tmp_path, name, streamed
):
    query = discover_queries()[name]
    output_dir = tmp_path / "out"
    static_tables = {
        table: read_table_rows(awkward_dir, table)
        for table in ("primary_rows", "secondary_rows", "identity_map")
    }
    source_dir = write_tables(tmp_path / "in", **static_tables)
    streamed_tables = {table: read_table_rows(awkward_dir, table) for table in streamed}
    for rows in streamed_tables.values():
        random.Random(1).shuffle(rows)

    write_tables(
        source_dir, **{table: rows[::2] for table, rows in streamed_tables.items()}
    )
    query(spark, source_dir, output=output_dir)
    remove_last_checkpoint_commit(output_dir)
    write_tables(
        source_dir, **{table: rows[1::2] for table, rows in streamed_tables.items()}
    )
    with stop_at_commit(3), pytest.raises(StreamingQueryException):
        query(spark, source_dir, output=output_dir)
    assert_matches_sql(query(spark, source_dir, output=output_dir), name, awkward_dir)


def arriving_request(number):
    return {
        "request_files": [
            make_request(
                number, PRIMARY, SECONDARY, MAPPING_ROWS, f"2024-0{4 + number % 2}-02"
            )
        ]
    }


def arriving_upload(number):
    sheet = make_primary_sheet(number, ["2024-03-01"], [["Ana Ito", ANA, "8"]])
    return {
        "primary_rows": sheet,
        "uploads": [make_upload(number, "primary", f"path {number % 2}", "2024-04-02")],
    }


def arriving_bookings(number):
    entry_fields = ([MARCH_1, APRIL_1][number % 2], 8.0, parse_utc("2024-04-02"))
    return {
        "primary_entries": [(number, ANA, None, *entry_fields)],
        "secondary_entries": [],
    }


@pytest.mark.parametrize(
    ("name", "arriving", "looked_up"),
    [
        ("stream_request_reports", arriving_request, ["status"]),
        ("stream_unit_totals", arriving_upload, ["files", "totals"]),
        ("stream_reconcile_entries", arriving_bookings, ["seen", "differences"]),
    ],
)
def test_micro_batch_reads_one_directory_per_table_regardless_of_history(
    spark, tmp_path, name, arriving, looked_up
):
    source_dir = write_tables(
        tmp_path / "in", secondary_rows=[], identity_map=make_mapping_rows(MAPPING_ROWS)
    )
    dir_counts = []
    for batch_number in range(1, 7):
        with folders_read() as reads:
            discover_queries()[name](
                spark,
                write_tables(source_dir, **arriving(batch_number)),
                output=tmp_path / "out",
            )
        # Ignore reads after the batch commits, since they only load the query result.
        dir_counts.append(
            {
                table: len(dirs)
                for (table, commit), dirs in reads.items()
                if commit == batch_number
            }
        )
    assert dir_counts[2:] == [dict.fromkeys(looked_up, 1)] * 4


def test_alert_becomes_due_after_deadline_and_is_retracted_by_late_data(
    spark, tmp_path
):
    primary_entry = (1, ANA, "Ana Ito", MARCH_1, 8.0, parse_utc("2024-03-01 18:00"))
    entry_after_deadline = (
        1,
        "Ito, Ana",
        MARCH_1,
        8.0,
        parse_utc("2024-03-08 18:00:00.000001"),
    )
    entry_at_deadline = (2, "Ito, Ana", MARCH_1, 1.0, parse_utc("2024-03-08 18:00"))
    feeds = {
        "primary_entries": [primary_entry],
        "secondary_entries": [entry_after_deadline],
    }
    tables = SourceTables(
        spark,
        write_tables(
            tmp_path / "in", **feeds, identity_map=make_mapping_rows(MAPPING_ROWS)
        ),
        LAYOUT,
    )
    output_dir = tmp_path / "out"

    query = track_unmatched(
        *map(tables.stream, FEEDS),
        tables.mapping,
        LAYOUT,
        output_dir,
        every="200 milliseconds",
    )
    try:
        query.processAllAvailable()
        assert read_due_alerts(
            TableStore(spark, output_dir), as_of=parse_utc("2024-03-05")
        ).isEmpty()
        assert (
            read_due_alerts(
                TableStore(spark, output_dir), as_of=parse_utc("2024-03-09")
            ).count()
            == 1
        )
        write_tables(
            tables.folder,
            primary_entries=[primary_entry],
            secondary_entries=[entry_at_deadline],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert read_due_alerts(TableStore(spark, output_dir)).isEmpty()


def test_invalid_and_unmapped_entries_are_quarantined_once(spark, tmp_path):
    noon = parse_utc("2024-03-01 12:00")
    primary = [
        (1, ANA, None, None, 8.0, noon),
        (2, ANA, None, MARCH_1, float("nan"), noon),
        (3, DI, None, MARCH_1, 8.0, noon),
    ]
    source_dir = write_tables(
        tmp_path / "in", identity_map=make_mapping_rows(MAPPING_ROWS)
    )
    for _ in range(2):
        write_tables(
            source_dir,
            primary_entries=primary,
            secondary_entries=[(1, "Doe, Cy", MARCH_1, 8.0, noon)],
        )
    tables = SourceTables(spark, source_dir, LAYOUT)
    feeds = (tables.stream(feed, files_per_batch=1) for feed in FEEDS)
    track_differences(
        *feeds, tables.mapping, LAYOUT, tmp_path / "out"
    ).awaitTermination()

    store = TableStore(spark, tmp_path / "out")
    assert store.version == 2
    assert_same_rows(
        store.read("quarantine").select("side", "entry_id", "reason"),
        [
            ("primary", 1, "undated"),
            ("primary", 2, "unusable"),
            ("primary", 3, "unmapped"),
            ("secondary", 1, "unmapped"),
        ],
    )
