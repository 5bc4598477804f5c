"""Test batch job output and behaviour when a job is interrupted, resumed or rerun."""

import csv
import random
from datetime import date, datetime

import pytest
from crosstally.jobs.backfill import backfill_summaries
from crosstally.plans.entries.queries import reconcile_entries
from crosstally.validation import InputError
from tests.support import build, example
from tests.support.build import inputs, make_primary_sheet, make_secondary_sheet
from tests.support.example import ANA, APRIL_1, BO, MARCH_1
from tests.support.stops import SimulatedCrash, stop_at_commit

INVALID_HOURS_SHEET = make_primary_sheet(
    8, ["2024-03-01"], [["Ana Ito", ANA, "1"], ["Bo Ray", BO, "8H", "PTO"]]
)
MISSING_NAME_HEADER_SHEET = make_secondary_sheet(
    9, ["Worker", "01-Mar"], [["Ito, Ana", "1"]]
)


@pytest.fixture
def with_rejects(spark):
    return inputs(
        spark,
        example.PRIMARY + INVALID_HOURS_SHEET,
        example.SECONDARY + MISSING_NAME_HEADER_SHEET,
        example.MAPPING_ROWS,
    )


def read_records_in_filename_order(output_dir):
    paths = sorted(max(output_dir.iterdir()).glob("*.csv"))
    assert len(paths) > 1
    records = []
    for path in paths:
        with path.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def report_sort_key(row):
    work_date = datetime.strptime(row["work_date"], "%d-%b-%Y")
    return not row["email"], row["email"], work_date, not row["project"], row["project"]


def test_feed_with_missing_columns_raises_input_error(spark, tmp_path):
    spark.range(1).toDF("entry_id").write.parquet(
        str(tmp_path / "primary_entries.parquet")
    )
    with pytest.raises(
        InputError, match="primary_entries lacks the columns email, full_name"
    ):
        reconcile_entries(spark, tmp_path)


def test_backfill_resumes_and_reprocesses_selected_months(spark, tmp_path):
    def build_inputs(hours):
        date_headers = ["2024-03-01", "2024-04-01", "2024-05-01"]
        primary = make_primary_sheet(1, date_headers, [["Ana Ito", ANA, *[hours] * 3]])
        return inputs(spark, primary, example.SECONDARY, example.MAPPING_ROWS)

    def read_monthly_totals(store):
        return {
            row.work_month.month: row.total_primary
            for row in store.read("summaries").collect()
        }

    with stop_at_commit(2), pytest.raises(SimulatedCrash):
        backfill_summaries(*build_inputs("1"), tmp_path, months_per_commit=1)
    assert read_monthly_totals(backfill_summaries(*build_inputs("2"), tmp_path)) == {
        3: 1,
        4: 2,
        5: 2,
    }
    assert backfill_summaries(*build_inputs("3"), tmp_path).version == 2
    reprocessed_store = backfill_summaries(
        *build_inputs("4"), tmp_path, date(2024, 4, 1), date(2024, 4, 1), redo=True
    )
    assert read_monthly_totals(reprocessed_store) == {3: 1, 4: 4, 5: 2}
