"""Test the individual reconciliation rules."""

from dataclasses import replace
from datetime import date

import pytest

from crosstally.operators.accounting import build_hours_waterfall, trace_email
from crosstally.operators.person_days import (
    compare_person_days,
    classify_mismatches,
    net_by_week,
    compute_running_balance,
)
from crosstally.operators.reconcile import detail_rows, reconcile_sheets
from crosstally.operators.sheets import SecondarySheets
from crosstally.plans.analysis.queries import mismatch_causes
from crosstally.sources.wide_tables import to_sheet_rows
from tests.support import example
from tests.support.build import LAYOUT, inputs, make_primary_sheet, make_secondary_sheet
from tests.support.compare import assert_same_rows
from tests.support.example import ANA, MARCH_1

ANA_MAPPING_ROW = (ANA, "Ito, Ana", "Atlas")


def reconcile_single_day(
    spark,
    primary_rows,
    secondary_rows,
    mapping_rows=(ANA_MAPPING_ROW,),
    layout=LAYOUT,
    more_primary=(),
):
    """Return the reconciliation detail for a primary and a secondary sheet that cover only 1 March."""
    primary = make_primary_sheet(5, ["2024-03-01"], primary_rows) + list(more_primary)
    return reconcile_sheets(
        *inputs(
            spark,
            primary,
            make_secondary_sheet(6, ["Name", "01-Mar"], secondary_rows),
            mapping_rows,
            layout,
        )
    )


def ana(
    primary_hours, secondary_hours, name="Ana Ito", alias="Ito, Ana", project="Atlas"
):
    return (
        MARCH_1,
        ANA,
        name,
        alias,
        project,
        primary_hours,
        secondary_hours,
        primary_hours - secondary_hours,
    )


def test_accepts_mixed_type_wide_table_as_secondary_source(spark):
    rows = [
        (8, "Ito, Ana", 6.5, "1", 1.5, 17),
        (5, "Ray, Bo", None, None, None, 5),
        (3, "Ray, B.", 2.0, "PTO", float("nan"), 5),
        (6, "Doe, Cy", None, "8 H", float("inf"), 6),
        (4, None, None, None, None, 4),
    ]
    wide_df = spark.createDataFrame(
        rows, "a int, b string, c double, d string, e double, f int"
    )
    wide_df = wide_df.toDF(
        " 2024-03-01", "Name", "02-Mar", "3/3/2024", "02-Mar", "Total.`all`"
    )
    primary, _, mapping = inputs(
        spark, example.PRIMARY, example.SECONDARY, example.MAPPING_ROWS
    )
    detail = reconcile_sheets(
        primary, SecondarySheets(to_sheet_rows(wide_df, 2), LAYOUT), mapping
    )
    assert_same_rows(detail_rows(detail), example.EXPECTED_DETAIL)
    assert (
        SecondarySheets(to_sheet_rows(wide_df.drop("Name"), 2), LAYOUT)
        .files.first()
        .problem
        == "no_name_column"
    )


def test_classify_mismatches_assigns_first_matching_cause(spark):
    cases = [
        ("2024-03-01", "8", "0", "wrong_day"),
        ("2024-03-04", "0", "8", "wrong_day"),
        ("2024-03-08", "8", "0", "day_missing"),
        ("2024-03-11", "6", "12", "counted_twice"),
        ("2024-03-12", "75", "7.5", "decimal_slip"),
        ("2024-03-13", "7.75", "8", "rounding"),
        ("2024-03-14", "7", "8", "unexplained"),
        ("2024-03-15", "8", "8", None),
        ("2024-04-01", "8", "7.75", "steady_gap"),
        ("2024-04-02", "9", "8.75", "steady_gap"),
        ("2024-04-03", "4", "4", None),
        ("2024-05-02", "8", "PTO", "month_missing"),
    ]
    date_headers, primary_hours, secondary_hours, _ = zip(*cases)
    primary = make_primary_sheet(1, date_headers, [["Ana Ito", ANA, *primary_hours]])
    secondary = make_secondary_sheet(
        2, ["Name", *date_headers], [["Ito, Ana", *secondary_hours]]
    )
    causes_df = classify_mismatches(
        compare_person_days(*inputs(spark, primary, secondary, [ANA_MAPPING_ROW])),
        max_shift=3,
    )
    expected = [
        (date.fromisoformat(date_header), cause)
        for date_header, *_, cause in cases
        if cause
    ]
    assert_same_rows(causes_df.select("work_date", "cause"), expected)


def test_wrong_day_deltas_sum_to_zero_per_person(spark, data_root):
    wrong_day_df = mismatch_causes(spark, str(data_root / "sf0.01")).where(
        "cause = 'wrong_day'"
    )
    totals_df = (
        wrong_day_df.selectExpr("email", "CAST(delta AS DECIMAL(38,6)) AS delta")
        .groupBy("email")
        .sum("delta")
    )
    assert {total for _, total in totals_df.collect()} == {0}


@pytest.mark.parametrize("unused_aliases", [0, 200])
def test_trace_email_finds_source_cells_with_few_or_many_aliases(spark, unused_aliases):
    mapping_rows = example.MAPPING_ROWS + [
        (example.BO, f"Alias {i}", "Atlas") for i in range(unused_aliases)
    ]
    sources = inputs(spark, example.PRIMARY, example.SECONDARY, mapping_rows)
    cells_df = trace_email(*sources, example.BO).select(
        "file_id", "row_no", "col_no", "cell"
    )
    assert_same_rows(
        cells_df, [(1, 24, 6, "8 H"), (2, 3, 2, "5"), (2, 4, 2, "3"), (2, 4, 3, "2")]
    )
    assert trace_email(*sources, "nobody@example.com").isEmpty()


def test_each_name_variant_joins_to_same_secondary_hours(spark):
    detail = reconcile_single_day(
        spark, [["Ana Ito", ANA, "3"], ["A. Ito", ANA, "5"]], [["Ito, Ana", "8"]]
    )
    assert_same_rows(detail_rows(detail), [ana(3, 8), ana(5, 8)])


def test_duplicate_mapping_row_duplicates_primary_rows_and_multiplies_secondary_hours(
    spark,
):
    detail = reconcile_single_day(
        spark, [["Ana Ito", ANA, "8"]], [["Ito, Ana", "8"]], [ANA_MAPPING_ROW] * 2
    )
    assert_same_rows(detail_rows(detail), [ana(8, 16)] * 2)


def test_alias_join_is_null_safe(spark):
    detail = reconcile_single_day(
        spark,
        [["Ana Ito", ANA, "8"]],
        [[None, "2"], ["N/A", "3"]],
        [(ANA, "", "Atlas")],
    )
    assert_same_rows(detail_rows(detail), [ana(8, 5, alias=None)])


def test_fractional_hours_sum_exactly(spark):
    detail = reconcile_single_day(
        spark, [["Ana Ito", ANA, "0.1"], ["Ana Ito", ANA, "0.2"]], [["Ito, Ana", "0.3"]]
    )
    assert_same_rows(detail_rows(detail), [ana(0.3, 0.3)])


def test_name_lookup_includes_undated_sheets_and_excludes_rejected_sheets(spark):
    rejected_sheet = make_primary_sheet(
        1, ["2024-03-01"], [["Rejected", ANA, "1"], [None, None, "1", "PTO"]]
    )
    undated_sheet = make_primary_sheet(2, None, [[None, ANA], ["Undated", ANA, "1"]])
    detail = reconcile_single_day(
        spark,
        [["Ana Ito", ANA, "8"]],
        [["Ito, Ana", "8 H"]],
        more_primary=rejected_sheet + undated_sheet,
    )
    assert_same_rows(detail_rows(detail), [ana(8, 0, name="Undated")])


def test_reconciles_sheets_with_custom_layout(spark):
    layout = replace(
        LAYOUT,
        year=2023,
        date_formats=("dd.MM.yyyy",),
        header_row=1,
        first_body_row=2,
        email_column=1,
        name_column=2,
        first_hours_column=3,
        hours_unit="(h)",
        alias_header="Worker",
    )
    primary = make_secondary_sheet(
        1, [None, None, "01.03.2023"], [[ANA, "Ana Ito", "7.5(h)"]]
    )
    secondary = make_secondary_sheet(2, ["1-Mar", "Worker"], [["8", "Ito, Ana"]])
    detail = reconcile_sheets(
        *inputs(spark, primary, secondary, [ANA_MAPPING_ROW], layout)
    )
    assert_same_rows(detail_rows(detail), [(date(2023, 3, 1), *ana(7.5, 8)[1:])])
