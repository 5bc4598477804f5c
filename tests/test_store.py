"""Check that TableStore commits are atomic and never delete existing files."""

from datetime import date

import pytest

from crosstally.sinks.store import TableStore, append, partition_by_month, replace
from tests.support.compare import assert_same_rows
from tests.support.stops import SimulatedCrash, stop_at_commit

MARCH, APRIL = date(2024, 3, 5), date(2024, 4, 5)


@pytest.fixture
def days(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "day date, hours int")


def test_table_overwrite_append_and_partition_overwrite(spark, days, tmp_path):
    store = TableStore(spark, tmp_path)
    month_partition = partition_by_month("day")
    store.commit(
        hours=replace(days((MARCH, 1), (APRIL, 2)), month_partition),
        log=append(days((MARCH, 1))),
    )
    store.commit(
        hours=append(days((APRIL, 3)), month_partition), log=append(days((MARCH, 1)))
    )
    assert_same_rows(
        store.read("hours", ["2024-04-01", "2024-05-01"]), [(APRIL, 2), (APRIL, 3)]
    )

    store.commit(hours=replace(days(), month_partition, only=["2024-04-01"]))
    reopened_store = TableStore(spark, tmp_path)
    assert_same_rows(reopened_store.read("hours"), [(MARCH, 1)])
    assert_same_rows(reopened_store.read("log"), [(MARCH, 1)] * 2)
    assert reopened_store.partitions("hours") == {"2024-03-01", "2024-04-01"}
    assert reopened_store.read("hours", ["2024-04-01"]).dtypes == [
        ("day", "date"),
        ("hours", "int"),
    ]


def test_appends_are_compacted_without_losing_rows(spark, days, tmp_path, monkeypatch):
    monkeypatch.setattr("crosstally.sinks.store.COMMITS_PER_MERGE", 3)
    store = TableStore(spark, tmp_path)
    rows = [(APRIL, 1)] + [(MARCH, hours) for hours in range(2, 11)]
    dir_counts = []
    for row in rows:
        store.commit(
            log=append(days(row)), hours=append(days(row), partition_by_month("day"))
        )
        dir_counts.append(
            len({path.rpartition("/")[0] for path in store.read("log").inputFiles()})
        )
    assert dir_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert_same_rows(store.read("log"), rows)
    assert_same_rows(store.read("hours"), rows)
    assert_same_rows(store.read("hours", ["2024-04-01"]), rows[:1])


def test_interrupted_commit_leaves_tables_unchanged(spark, days, tmp_path):
    TableStore(spark, tmp_path).commit(first=replace(days((MARCH, 1))))
    with stop_at_commit(2), pytest.raises(SimulatedCrash):
        TableStore(spark, tmp_path).commit(
            first=replace(days((MARCH, 2))), second=replace(days((MARCH, 2)))
        )
    store = TableStore(spark, tmp_path)
    assert_same_rows(store.read("first"), [(MARCH, 1)])
    with pytest.raises(LookupError, match="second"):
        store.read("second")


def test_overwrite_preserves_reader_snapshots_and_unmanaged_files(
    spark, days, tmp_path
):
    (tmp_path / "hours").mkdir()
    (tmp_path / "hours" / "notes.txt").write_text("keep")
    store = TableStore(spark, tmp_path)
    store.commit(hours=replace(days((MARCH, 1))))
    snapshot_df = store.read("hours")
    store.commit(hours=replace(days((MARCH, 2))))
    assert_same_rows(snapshot_df, [(MARCH, 1)])
    assert_same_rows(store.read("hours"), [(MARCH, 2)])
    assert (tmp_path / "hours" / "notes.txt").read_text() == "keep"


def test_stale_writer_fails_on_commit_conflict(spark, days, tmp_path):
    stale_store = TableStore(spark, tmp_path)
    TableStore(spark, tmp_path).commit(hours=append(days((MARCH, 1))))
    with pytest.raises(RuntimeError, match="Another run"):
        stale_store.commit(hours=append(days((MARCH, 2))))
    assert_same_rows(TableStore(spark, tmp_path).read("hours"), [(MARCH, 1)])
