"""Test physical plans and partition balance under key skew."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import (
    col,
    desc,
    format_string,
    lit,
    sign,
    spark_partition_id,
    when,
)

from crosstally.operators import duplicates, sheets
from crosstally.operators.joins import join_lookup, pair_up
from crosstally.operators.mapping import LINES_PER_LANE
from crosstally.operators.name_matching import generate_candidate_pairs
from crosstally.operators.normalize import compute_primary_daily_hours
from crosstally.operators.ranking import with_row_number
from crosstally.operators.reconcile import detail_rows, reconcile_sheets
from crosstally.operators.sheets import STRIPE_ROWS, SecondarySheets, filter_by_file_ids
from crosstally.plans.catalog import discover_queries
from crosstally.sources.tables import SourceTables
from crosstally.workspace import get_shared_folder
from tests.support.build import (
    LAYOUT,
    inputs,
    make_primary_sheet,
    make_secondary_sheet,
    write_tables,
)
from tests.support.compare import assert_same_rows
from tests.support.example import ANA, BO, DI


@pytest.fixture
def whole_plan(spark, monkeypatch, capsys):
    """Disable checkpointing and return a function that gets a DataFrame's full physical plan, including scans."""
    monkeypatch.setattr(type(spark.range(1)), "checkpoint", lambda rows: rows)

    def get_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


def largest_share(rows):
    """Return the fraction of rows in the largest partition."""
    partition_sizes = [
        size for _, size in rows.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("most_broadcast_ids", [2, 3])
def test_file_id_filter_is_pushed_down_to_scan(
    spark, tmp_path, whole_plan, monkeypatch, most_broadcast_ids
):
    monkeypatch.setattr(sheets, "MOST_BROADCAST_IDS", most_broadcast_ids)
    rows = [
        row
        for file_id in range(20)
        for row in make_primary_sheet(file_id, ["2024-03-01"], [["Ana Ito", ANA, "8"]])
    ]
    tables = SourceTables(spark, write_tables(tmp_path, primary_rows=rows), LAYOUT)
    (primary,) = filter_by_file_ids(
        spark.range(5, 10, 2).toDF("file_id"), tables.primary
    )
    assert_same_rows(primary.lines().select("file_id"), [(5,), (7,), (9,)])
    assert_same_rows(primary.body.select("file_id"), [(5,), (7,), (9,)])

    plan = whole_plan(primary.lines())
    assert "GreaterThanOrEqual(file_id,5), LessThanOrEqual(file_id,9)" in plan
    assert ("Broadcast" in plan) == (most_broadcast_ids == 3)


def test_duplicate_mapping_rows_are_spread_across_partitions(spark, many_partitions):
    num_copies = 80 * LINES_PER_LANE + 7
    people = [["Ana Ito", ANA, "8"], ["Bo Ray", BO, "7"], ["Di Wu", DI, "6"]]
    secondary = make_secondary_sheet(
        2, ["Name", "01-Mar", "02-Mar"], [["Ito, Ana", "1", "2"]]
    )
    mapping_rows = [(ANA, "Ito, Ana", "Atlas")] * num_copies + [
        (ANA, None, None),
        (BO, "Ray, Bo", "Atlas"),
    ]
    primary, secondary, mapping = inputs(
        spark, make_primary_sheet(1, ["2024-03-01"], people), secondary, mapping_rows
    )
    unskewed_rows = [(ANA, None, 8, 1), (BO, "Atlas", 7, 1), (None, None, 6, 1)]

    daily_df = compute_primary_daily_hours(primary, mapping)
    assert_same_rows(
        daily_df.groupBy("email", "project", "hours").count(),
        [(ANA, "Atlas", 8, num_copies), *unskewed_rows],
    )
    assert largest_share(daily_df) < 0.3

    detail_df = detail_rows(reconcile_sheets(primary, secondary, mapping))
    expected = [
        (ANA, "Atlas", 8 - num_copies, num_copies),
        (ANA, "Atlas", -2 * num_copies, 1),
        *unskewed_rows,
    ]
    assert_same_rows(detail_df.groupBy("email", "project", "delta").count(), expected)
    assert largest_share(detail_df) < 0.3


def test_large_file_rows_are_spread_across_partitions(spark, many_partitions):
    cells_col = when(col("id") == 1, lit(["Name", "01-Mar"])).otherwise(
        lit(["Ito, Ana", "8"])
    )
    raw_df = spark.range(1, 64 * STRIPE_ROWS).withColumns(
        {"file_id": sign("id").cast("bigint"), "cells": cells_col}
    )
    lines_df = SecondarySheets(raw_df.withColumnRenamed("id", "row_no"), LAYOUT).lines()
    assert lines_df.count() == raw_df.count() - 1
    assert largest_share(lines_df) < 0.3


def test_candidate_pairs_for_numbered_names_are_bounded_and_balanced(spark):
    names_df = spark.range(4000).select(format_string("contract worker %04d", "id"))
    candidates_df = generate_candidate_pairs(
        names_df.toDF("sought"), names_df.toDF("known")
    )
    partition_sizes = [
        size
        for _, size in candidates_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        max(partition_sizes) < 0.2 * sum(partition_sizes)
        and sum(partition_sizes) < 20_000_000
    )


def test_near_duplicate_comparisons_are_spread_across_partitions(spark, monkeypatch):
    date_headers = [f"2024-03-{day:02}" for day in range(1, 21)]
    rows = [
        row
        for n in range(2000)
        for row in make_primary_sheet(
            n, date_headers, [["Ana Ito", ANA, *"8" * 19, f"1.{n:04}"]]
        )
    ]
    joined_dfs = []
    monkeypatch.setattr(
        duplicates,
        "pair_up",
        lambda *args: joined_dfs.append(pair_up(*args)) or joined_dfs[-1],
    )
    assert (
        duplicates.find_near_duplicates(inputs(spark, rows, [], [])[0], 0.8).count()
        == 2000 * 1999 // 2
    )
    assert max(map(largest_share, joined_dfs)) < 0.3


def test_lookup_join_splits_hot_key_without_recommended_settings(new_untuned):
    untuned_spark = new_untuned()
    aqe_settings = {
        "skewJoin.skewedPartitionThresholdInBytes": "64k",
        "advisoryPartitionSizeInBytes": "64k",
    }
    for key, value in aqe_settings.items():
        untuned_spark.conf.set(f"spark.sql.adaptive.{key}", value)
    untuned_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = untuned_spark.range(300_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, id, 0) AS key", "xxhash64(id) AS load"
    )
    joined_df = join_lookup(skewed_df, skewed_df.groupBy("key").count(), "key").select(
        spark_partition_id().alias("task"), "*"
    )
    assert joined_df.toPandas()["task"].value_counts(normalize=True).max() < 0.3


def test_row_numbering_of_large_group_is_spread_across_partitions(
    spark, many_partitions
):
    numbered_df = with_row_number(spark.range(20_000), [desc("id")], "place")
    assert numbered_df.where("place + id <> 20000").isEmpty()
    assert largest_share(numbered_df) < 0.3


def test_cluster_requires_shared_checkpoint_dir():
    def make_cluster_session(conf):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda path: None,
        )
        return SimpleNamespace(sparkContext=context, conf=conf)

    assert (
        get_shared_folder(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_cluster_session({}))
