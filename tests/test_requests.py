"""Test request processing from raw files to reports against the pure-Python reference implementation."""

import io
import zipfile
from itertools import groupby
from pathlib import Path
from xml.etree import ElementTree

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from crosstally.jobs import requests as request_jobs
from crosstally.plans.requests import queries
from crosstally.sinks.store import TableStore
from crosstally.sinks.xlsx import SUMMARY_TAB, pack_workbook
from tests.support import build, example, plain
from tests.support.build import LAYOUT
from tests.support.compare import assert_same_rows
from tests.support.stops import SimulatedCrash, stop_at_commit


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def sent(folder):
    """Return the sample requests as tuples, sorted by arrival time."""
    rows = (
        tuple(row.values())
        for row in pq.read_table(f"{folder}/request_files.parquet").to_pylist()
    )
    return sorted(rows, key=lambda row: (row[1], row[0]))


@pytest.fixture(scope="module")
def details(sent):
    return {
        request_id: plain.detail(*files)
        for request_id, _, *files in sent
        if plain.status(*files)[0] == "ok"
    }


@pytest.fixture(scope="module")
def summaries(sent, details):
    return {
        request_id: list(plain.summary(details[request_id], mapping))
        for request_id, *_, mapping in sent
        if request_id in details
    }


def build_example_request(request_id):
    return build.make_request(
        request_id, example.PRIMARY, example.SECONDARY, example.MAPPING_ROWS
    )


def parse_workbook_parts(workbook):
    archive = zipfile.ZipFile(io.BytesIO(workbook))
    return {
        name: ElementTree.fromstring(archive.read(name)) for name in archive.namelist()
    }


def get_sheet_names(parts):
    return [sheet.get("name") for sheet in parts["xl/workbook.xml"].find("{*}sheets")]


def test_requests_are_reconciled_independently(
    spark, folder, sent, details, summaries, tmp_path
):
    expected = [
        (request_id, *plain.in_doubles(row))
        for request_id, rows in details.items()
        for row in rows
    ]
    assert_same_rows(queries.compare_requests(spark, folder, output=tmp_path), expected)

    store = TableStore(spark, tmp_path)
    assert_same_rows(
        store.read("quarantine").select("request_id"),
        [row[:1] for row in sent if row[0] not in details],
    )
    expected_points = [
        (request_id, "difference", "hour_difference", position, row[0], row[6])
        for request_id, rows in summaries.items()
        for position, row in enumerate(sorted(rows), 1)
    ]
    assert_same_rows(store.read("difference_series"), expected_points)
    assert store.read("hours_series").count() == 2 * len(expected_points)


def test_interrupted_run_resumes_without_reprocessing_requests(spark, tmp_path):
    requests_df = build.table(
        spark,
        "request_files",
        [build_example_request(request_id) for request_id in range(6)],
    )
    with stop_at_commit(2), pytest.raises(SimulatedCrash):
        request_jobs.process_requests(
            requests_df, LAYOUT, tmp_path, requests_per_commit=3
        )
    assert 0 < TableStore(spark, tmp_path).read("status").count() < 6

    request_jobs.process_requests(requests_df, LAYOUT, tmp_path)
    store = request_jobs.process_requests(requests_df, LAYOUT, tmp_path)
    assert store.version == 2
    assert_same_rows(
        store.read("detail"),
        [
            (request_id, *row)
            for request_id in range(6)
            for row in example.EXPECTED_DETAIL
        ],
    )
    assert_same_rows(
        request_jobs.read_request_report(store, 4, "summary"),
        [(4, *row) for row in example.EXPECTED_SUMMARY],
    )


def test_streamed_requests_are_reported_exactly_once_after_restart_and_redelivery(
    spark, sent, summaries, tmp_path
):
    source_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    queries.stream_request_reports(
        spark,
        build.write_tables(source_dir, request_files=sent[40:]),
        output=output_dir,
    )
    result_df = queries.stream_request_reports(
        spark,
        build.write_tables(source_dir, request_files=sent[:50]),
        output=output_dir,
    )
    assert_same_rows(
        result_df,
        [(request_id, *row) for request_id, rows in summaries.items() for row in rows],
    )
    assert TableStore(spark, output_dir).read("quarantine").count() == len(sent) - len(
        summaries
    )


def test_exports_report_workbook_for_each_valid_request(
    spark, folder, details, summaries, tmp_path
):
    workbooks = queries.report_workbooks(spark, folder, output=tmp_path).collect()
    assert sorted(row.request_id for row in workbooks) == sorted(details)
    for row in workbooks:
        assert (
            next(Path(tmp_path).glob(f"xlsx/*/{row.file_name}")).read_bytes()
            == row.workbook
        )
        _, *comparison_rows = plain.tab(row.workbook, 0).values()
        expected = [
            (str(work_date), *rest)
            for work_date, *rest in map(plain.in_doubles, details[row.request_id])
        ]
        assert_same_rows(
            [(*cells[:5], *map(float, cells[5:])) for cells in comparison_rows],
            expected,
        )
        sort_keys = [
            (cells[1] is None, cells[1] or "", cells[0]) for cells in comparison_rows
        ]
        assert sort_keys == sorted(sort_keys)
        _, *summary_rows = plain.tab(row.workbook, 1).values()
        assert [(cells[0], cells[2], float(cells[6])) for cells in summary_rows] == [
            (person[0], str(person[2]), person[6])
            for person in sorted(summaries[row.request_id])
        ]


def test_long_summary_is_split_across_sheets_with_separate_charts():
    parts = parse_workbook_parts(
        pack_workbook(
            [(SUMMARY_TAB, iter(["<row/>"] * 5))], ("A", "B"), rows_per_tab=3
        ).workbook
    )
    assert get_sheet_names(parts) == [
        "Comparison Report",
        "Summary",
        "Summary 2",
        "Charts",
    ]
    assert (
        parts["xl/charts/chart4.xml"].findtext(".//{*}val//{*}f")
        == "'Summary 2'!$G$2:$G$3"
    )


def test_valid_request_without_dates_exports_header_only_workbook(spark, tmp_path):
    undated_sheet = build.make_primary_sheet(1, ["Total"], [["Di Wu", example.DI, "8"]])
    requests_df = build.table(
        spark,
        "request_files",
        [build.make_request(3, undated_sheet, example.SECONDARY, example.MAPPING_ROWS)],
    )
    (workbook_row,) = (
        request_jobs.export_workbooks(requests_df, LAYOUT, tmp_path)
        .read("workbooks")
        .collect()
    )
    assert workbook_row[:3] == (3, 0, 0)
    assert list(
        plain.tab(next(tmp_path.glob("xlsx/*/request-3.xlsx")).read_bytes())
    ) == [1]


def test_workbook_write_error_fails_job(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        TableStore, "uri", lambda store, child: f"unknown://store/{child}"
    )
    with pytest.raises(Py4JJavaError, match="Unrecognized filesystem"):
        request_jobs.export_workbooks(
            build.table(spark, "request_files", [build_example_request(1)]),
            LAYOUT,
            tmp_path,
        )
