"""Check that the work and memory each step needs stay proportional to its input."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit, spark_partition_id
from crosstally.models import alias_matcher
from crosstally.operators import name_matching
from crosstally.operators.clusters import connected_components
from crosstally.operators.joins import pair_up
from crosstally.operators.months import pack_days
from crosstally.operators.person_days import compare_person_days, classify_mismatches
from crosstally.plans.catalog import discover_queries
from crosstally.sinks import workbooks
from tests.support import build, example
from tests.support.build import inputs, make_primary_sheet
from tests.support.compare import assert_same_rows
from tests.support.example import BO, DI


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_exploded_join_keys_are_not_broadcast(new_untuned):
    keys_df = (
        new_untuned()
        .range(10)
        .selectExpr("explode(sequence(id * 100, id * 100 + 99)) AS key")
    )
    pairs_df = pair_up(
        keys_df.selectExpr("key", "key AS one"),
        keys_df.selectExpr("key", "key AS other"),
        "key",
    )
    assert len(pairs_df.collect()) == 1000
    assert "Broadcast" not in get_executed_plan(pairs_df)


def test_connected_components_size_estimate_does_not_grow_per_iteration(spark):
    components_df = connected_components(
        spark.range(16).selectExpr("id AS a", "id + 1 AS b")
    )
    assert_same_rows(components_df, [(node, 0) for node in range(1, 17)])
    assert (
        components_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        < 10**6
    )


def test_blocking_keys_for_small_input_are_spread_across_partitions(new_untuned):
    names_df = (
        new_untuned()
        .range(400)
        .select(format_string("worker %d", "id").alias("sought"))
    )
    keys_df = name_matching._with_gap_keys(
        names_df.distinct(), "sought", shifts=(-1, 0, 1)
    )
    partition_sizes = [
        size for _, size in keys_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.3 * sum(partition_sizes)


@pytest.mark.parametrize("further_names", [0, 20])
def test_common_given_name_does_not_cause_cross_join(spark, further_names):
    # Synthetic people with two names each. The last one matches on two different names and is not the first email in any block.
    surnames = [f"Ito{i:02}{i:02}{i:02}" for i in range(60)]
    people = [
        (surname, f"{given_name} {surname}")
        for surname in surnames
        for given_name in ("Ana", "Brigitte")
    ]
    people += [("a", "Cy Okafor"), ("z", "Ana Lindqvist"), ("z", "Dominique Okafor")]
    people += [("z", f"Worker {i}") for i in range(further_names)]
    people = spark.createDataFrame(people, "email string, full_name string").withColumn(
        "unit_id", lit(1)
    )
    aliases = [(f"{surname}, Ana", "unmapped", 2) for surname in [*surnames, "Okafor"]]
    features_df = alias_matcher._build_match_features(
        spark.createDataFrame(aliases, "alias string, origin string, unit_id int"),
        people,
    )
    features_by_pair = {
        (row.alias, row.email): (row.given_name_anywhere, row.surname_anywhere)
        for row in features_df.collect()
    }
    assert len(features_by_pair) < 3 * len(aliases)
    assert features_by_pair["Okafor, Ana", "z"] == (1 / 61, 1 / 2)
    assert all(
        features_by_pair[f"{surname}, Ana", surname] == (1 / 61, 1)
        for surname in surnames
    )


def test_classify_mismatches_filters_before_sorting(spark):
    days_df = compare_person_days(
        *inputs(spark, example.PRIMARY, example.SECONDARY, example.MAPPING_ROWS)
    )
    plan_after_explode = get_executed_plan(
        classify_mismatches(days_df, max_shift=3)
    ).partition("Generate")[0]
    assert plan_after_explode.index("Filter") > plan_after_explode.rindex("Sort")


def test_pack_days_avoids_decimal_arithmetic_for_small_sums(spark, configure):
    configure({"spark.sql.debug.maxToStringFields": "200"})
    rows = [
        ("small", 0, 8),
        ("small", 0, -9),
        ("small", 30, 7),
        ("large", 30, -1),
        *[("large", 0, 10**18 - 1)] * 20,
    ]
    days_df = spark.createDataFrame(rows, "alias string, day_index int, micros long")
    months_df = pack_days(
        days_df.withColumn("work_month", lit(date(2024, 3, 1))), ["alias"]
    )
    assert get_executed_plan(months_df).count("* 1000000000") == 1
    expected = {
        "small": [-1, *[0] * 29, 7],
        "large": [20 * (10**18 - 1), *[0] * 29, -1],
    }
    assert {row.alias: row.micros for row in months_df.collect()} == expected


def test_workbook_text_is_escaped_only_when_needed(spark, monkeypatch):
    def render_cell_texts(*texts):
        cells_df = spark.createDataFrame(zip(texts), "text string").select(
            workbooks._text_cell(col("text"))
        )
        return [
            cell.partition('"preserve">')[2].removesuffix("</t></is></c>")
            for (cell,) in cells_df.collect()
        ]

    assert render_cell_texts("&", "<", ">", "\r", "\0") == [
        "&amp;",
        "&lt;",
        "&gt;",
        "&#13;",
        "\N{REPLACEMENT CHARACTER}",
    ]
    monkeypatch.setattr(F, "regexp_replace", lambda *args: lit("escaped"))
    assert render_cell_texts("Ana Ito", "R&D") == ["Ana Ito", "escaped"]
