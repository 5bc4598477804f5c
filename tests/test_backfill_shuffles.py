"""Test that a backfill shuffles parsed numbers rather than strings and aggregates hours only where needed."""

import re

from pyspark.sql.functions import month

from crosstally.jobs.backfill import backfill_summaries
from tests.support import example
from tests.support.build import inputs, make_primary_sheet, make_secondary_sheet
from tests.support.compare import assert_same_rows
from tests.support.example import ANA, BO
from tests.support.plans import watching_plans


def test_backfill_parses_before_shuffle_and_aggregates_only_multi_alias_groups(
    spark, tmp_path
):
    sheets = inputs(spark, example.PRIMARY, example.SECONDARY, example.MAPPING_ROWS)
    with watching_plans(spark) as capture_plans:
        _, plans = capture_plans(
            lambda: backfill_summaries(*sheets, tmp_path).read("summaries")
        )
    shuffle_inputs = re.findall(
        r"Exchange hashpartitioning\(file_id#\w+, stripe.*\n(.*)", plans
    )
    assert sum("cell_micros" in columns for columns in shuffle_inputs) == 2
    assert re.findall(
        "LeftSemi|LeftAnti", plans.partition("partial_sum(micros")[2]
    ) == ["LeftSemi", "LeftAnti"]


def test_backfill_counts_duplicate_rows_and_null_aliases(spark, tmp_path):
    # Synthetic edge cases: every row duplicated, a null name, email and alias, and a numeric-looking alias.
    people = [
        ["Ana Ito", ANA, "8", None],
        [None, BO, "1", "1"],
        ["Nobody", None, "1"],
        [],
    ]
    primary = make_primary_sheet(1, ["2024-03-31", "2024-04-01"], people) * 2
    bookings = [["1", "007", "2", "5"], ["3", None], ["4", "Ray, Bo"], []]
    secondary = (
        make_secondary_sheet(2, ["31-Mar", "Name", "01-Apr", "01-May"], bookings) * 2
    )
    mappings = [
        (ANA, "007", "Atlas"),
        (ANA, None, "Atlas"),
        (BO, "Ray, Bo", "Atlas"),
        (None, "007", "Atlas"),
    ]
    summaries = backfill_summaries(
        *inputs(spark, primary, secondary, mappings), tmp_path
    ).read("summaries")
    totals = summaries.select(
        month("work_month"),
        "email",
        "total_primary",
        "total_secondary",
        "days_only_secondary",
    )
    assert_same_rows(totals, [(3, ANA, 32, 16, []), (4, ANA, 0, 8, ["01"])])


def test_backfill_handles_empty_input(spark, tmp_path):
    assert (
        backfill_summaries(*inputs(spark, [], [], []), tmp_path)
        .read("summaries")
        .isEmpty()
    )
