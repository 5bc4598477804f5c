"""Test that the detail query minimizes shuffle count and row width, and keeps task sizes balanced."""

import re

import pytest
from pyspark.sql.functions import get, month

from crosstally.operators import joins
from crosstally.operators.mapping import LINES_PER_LANE
from crosstally.operators.normalize import sum_by_alias, sum_by_project
from crosstally.operators.reconcile import detail_rows, reconcile_sheets
from tests.support import example
from tests.support.build import inputs, make_primary_sheet, make_secondary_sheet
from tests.support.compare import assert_same_rows
from tests.support.example import ANA, BO, DI
from tests.test_growth import get_executed_plan
from tests.test_scale import largest_share


def test_reconciliation_uses_three_shuffles_of_narrow_arrays(spark, capsys):
    reconcile_sheets(
        *inputs(spark, example.PRIMARY, example.SECONDARY, example.MAPPING_ROWS)
    ).explain("formatted")
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput (.*(?:primary|secondary)_micros.*)",
        capsys.readouterr().out,
    )
    assert len(shuffle_inputs) == 3
    assert all("narrow_" in columns for columns in shuffle_inputs)


def test_large_monthly_join_is_split_into_small_tasks(spark, configure, monkeypatch):
    configure({"spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 50, raising=False)
    sheet = make_primary_sheet(
        1, ["2024-03-01"], [[f"Worker {i}", ANA, "8"] for i in range(1000)]
    )
    assert (
        largest_share(reconcile_sheets(*inputs(spark, sheet, [], example.MAPPING_ROWS)))
        < 0.1
    )


def test_only_multi_alias_groups_are_shuffled_by_project(spark):
    plan = get_executed_plan(
        reconcile_sheets(
            *inputs(spark, example.PRIMARY, example.SECONDARY, example.MAPPING_ROWS)
        )
    )
    above_exchange, below_exchange = re.split(
        r"Exchange hashpartitioning\(email#\d+, project#\d+, work_month", plan
    )
    assert "partial_sum" not in above_exchange
    assert re.findall("LeftSemi|LeftAnti", below_exchange) == ["LeftSemi", "LeftAnti"]


def test_roster_join_reuses_existing_partitioning(spark):
    plan = get_executed_plan(
        reconcile_sheets(
            *inputs(spark, example.PRIMARY, example.SECONDARY, example.MAPPING_ROWS)
        )
    )
    assert plan.partition("Union")[0].count("Exchange") == 2


def test_skewed_email_is_repartitioned_by_project(spark):
    mappings = [(ANA, "Ito, Ana", f"Project {i}") for i in range(LINES_PER_LANE + 1)]
    plan = get_executed_plan(
        reconcile_sheets(*inputs(spark, example.PRIMARY, example.SECONDARY, mappings))
    )
    (partition_keys,) = re.findall(
        r"Exchange hashpartitioning\((.*)\), REPARTITION_BY_COL", plan
    )
    assert "project" in partition_keys


def test_duplicate_alias_month_rows_are_summed(spark):
    sheet = make_secondary_sheet(1, ["Name", "01-Mar"], [["Ito, Ana", "2"]])
    _, secondary, mapping = inputs(spark, [], sheet, [(ANA, "Ito, Ana", "Atlas")])
    monthly_df = sum_by_alias(secondary)
    assert_same_rows(
        sum_by_project(monthly_df.union(monthly_df), mapping).select(get("micros", 0)),
        [(4_000_000,)],
    )


def test_full_aggregation_preserves_row_width_for_task_sizing(spark):
    _, secondary, mapping = inputs(spark, [], example.SECONDARY, example.MAPPING_ROWS)
    assert "narrow_" not in get_executed_plan(
        sum_by_project(sum_by_alias(secondary), mapping)
    )


@pytest.mark.parametrize("lines_per_lane", [1, LINES_PER_LANE])
def test_mapping_edge_cases_are_independent_of_partitioning(
    spark, monkeypatch, lines_per_lane
):
    monkeypatch.setattr("crosstally.operators.reconcile.LINES_PER_LANE", lines_per_lane)
    # Synthetic edge cases: duplicates, two aliases for one project, and a null in each column. Bo's sum needs 65 bits.
    mappings = [
        *[(ANA, "Ito, Ana", "Atlas")] * 2,
        (ANA, None, "Atlas"),
        (ANA, None, "Borealis"),
        (ANA, "Ito, Ana", None),
    ]
    mappings += [*[(BO, "Ray, Bo", "Atlas")] * 2, (None, "Wu, Di", "Atlas")]
    primary = make_primary_sheet(
        1,
        ["2024-03-01"],
        [["Ana Ito", ANA, "8"], ["Bo Ray", BO, None], ["Di Wu", DI, "6"]],
    )
    bookings = [
        ["Ito, Ana", "1"],
        [None, "3", "4"],
        ["Wu, Di", "5"],
        *[["Ray, Bo", None, "900000000000"]] * 10,
    ]
    secondary = make_secondary_sheet(2, ["Name", "01-Mar", "01-Apr"], bookings)
    detail = detail_rows(reconcile_sheets(*inputs(spark, primary, secondary, mappings)))
    assert_same_rows(
        detail.select(
            month("work_date"), "email", "project", "hours_primary", "hours_secondary"
        ),
        [
            *[(3, ANA, "Atlas", 8, 5)] * 3,
            *[(3, BO, "Atlas", 0, 0)] * 2,
            (3, ANA, "Borealis", 8, 3),
            (3, ANA, None, 8, 0),
            (3, None, None, 6, 0),
            (4, ANA, "Atlas", 0, 4),
            (4, ANA, "Borealis", 0, 4),
            (4, BO, "Atlas", 0, 18_000_000_000_000),
        ],
    )
