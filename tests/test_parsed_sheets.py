"""Check that parsing cells to numbers before the header join gives the same sums as aggregating the raw sheets."""

import re
from crosstally.operators.months import unpack_days
from crosstally.operators.normalize import sum_by_alias, sum_primary
from tests.support.build import inputs, make_primary_sheet, make_secondary_sheet
from tests.support.compare import assert_same_rows
from tests.support.example import ANA, BO


def test_parsed_rows_keep_text_only_in_candidate_alias_columns(spark):
    rows = make_secondary_sheet(
        1, ["Name", "01-Mar", "02-Mar", "03-Mar"], [["Ito, Ana", "1", "2", "3"]]
    )
    rows += make_secondary_sheet(2, ["01-Mar", "02-Mar", "Name"], [])
    parsed_df = inputs(spark, [], rows, [])[1].parsed().lines()
    assert parsed_df.first().cells == ["Ito, Ana", None, "2"]


def test_parsed_secondary_sheets_find_any_alias_in_any_column(spark):
    # Synthetic edge cases: numeric-looking aliases, missing aliases, short rows, long rows and duplicate rows.
    body_rows = [
        ["007", "1", "PTO"],
        ["7", None, " 2e0 ", "9"],
        [None, "3"],
        ["n/a", "0.5", ""],
        ["Short"],
        [],
    ]
    rows = make_secondary_sheet(1, ["Name", "01-Mar", "02-Mar"], body_rows) * 2
    rows += make_secondary_sheet(
        2, ["01-Mar", "Note", "Name"], [["10", "4", "007"], ["20"]]
    )
    rows += make_secondary_sheet(3, ["Person", "01-Mar"], [["007", "100"]])
    _, secondary, _ = inputs(spark, [], rows, [])
    for sheets in (secondary, secondary.parsed()):
        days_df = unpack_days(sum_by_alias(sheets)).select(
            "alias", "day_index", "micros"
        )
        assert_same_rows(
            days_df,
            [("007", 0, 12_000_000), ("7", 1, 4_000_000), (None, 0, 27_000_000)],
        )


def test_parsed_primary_sums_match_raw_sums(spark):
    # Synthetic edge cases across three sheets: one with a duplicate date, one with an unparseable cell and one with no header.
    body_rows = [
        ["Ana Ito", ANA, "7.5 H", None, "1e1", "9"],
        ["Bo Ray", BO],
        [None, ANA, "1"],
        ["Nobody", None, "1"],
        [],
    ]
    rows = (
        make_primary_sheet(1, ["2024-03-31", "2024-04-01", "2024-03-31"], body_rows) * 2
    )
    rows += make_primary_sheet(
        2, ["2024-03-31"], [["Ana Ito", ANA, "PTO"], ["Bo Ray", BO, "1e999"]]
    )
    rows += make_primary_sheet(3, None, [["B. Ray", BO, "8"]])
    primary, _, _ = inputs(spark, rows, [], [])
    expected = sum_primary(primary).collect()
    assert len(expected) == 5
    assert_same_rows(sum_primary(primary.parsed()), expected)


def test_parsed_sums_are_empty_for_empty_input(spark):
    primary, secondary, _ = inputs(spark, [], [], [])
    assert sum_primary(primary.parsed()).isEmpty()
    assert sum_by_alias(secondary.parsed()).isEmpty()
