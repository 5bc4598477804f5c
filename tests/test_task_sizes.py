"""Test that task sizes stay bounded as the number of sheet rows grows."""

import pytest

from crosstally.operators import joins
from crosstally.operators.normalize import compute_primary_daily_hours
from crosstally.sources.tables import SourceTables
from tests.support.build import LAYOUT, inputs, make_primary_sheet, write_tables
from tests.support.compare import assert_same_rows
from tests.support.example import ANA, BO
from tests.test_scale import largest_share


@pytest.mark.parametrize("files", [300, 900])
def test_task_size_stays_bounded_as_primary_sheets_grow(
    spark, configure, tmp_path, monkeypatch, files
):
    configure({"spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 50, raising=False)
    rows = [
        row
        for n in range(files)
        for row in make_primary_sheet(n, ["2024-03-01"], [[f"Worker {n}", ANA, "8"]])
    ]
    primary = SourceTables(
        spark, write_tables(tmp_path, primary_rows=rows), LAYOUT
    ).primary
    *_, mapping = inputs(spark, [], [], [(ANA, "Ito, Ana", "Atlas")])
    assert largest_share(primary.lines()) * files <= 50
    assert largest_share(compute_primary_daily_hours(primary, mapping)) * files <= 50


def test_daily_hours_for_skewed_email_are_spread_across_partitions(
    spark, many_partitions
):
    sheet = make_primary_sheet(
        1, ["2024-03-01"], [[f"Worker {n}", ANA, "8"] for n in range(3000)]
    )
    primary, _, mapping = inputs(
        spark, sheet, [], [(ANA, "Ito, Ana", "Atlas"), (ANA, None, None)]
    )
    daily_df = compute_primary_daily_hours(primary, mapping)
    expected = [(ANA, "Atlas", 8, 3000), (ANA, None, 8, 3000)]
    assert_same_rows(daily_df.groupBy("email", "project", "hours").count(), expected)
    assert largest_share(daily_df) < 0.2


def test_daily_hours_beyond_64_bits_stay_exact(spark):
    person_rows = [
        ["Bo Ray", BO, "900000000000", "0.1"],
        *[["Ana Ito", ANA, "-900000000000", "0.1"]] * 20,
    ]
    sheet = make_primary_sheet(1, ["2024-03-01", "2024-03-02"], person_rows)
    primary, _, mapping = inputs(spark, sheet, [], [(ANA, "Ito, Ana", "Atlas")])
    hours_df = compute_primary_daily_hours(primary, mapping).select("email", "hours")
    assert_same_rows(
        hours_df,
        [(ANA, -18_000_000_000_000), (ANA, 2), (None, 900_000_000_000), (None, 0.1)],
    )
