"""Tests for workbook decoding, standalone file comparison and the CLI."""

import pytest

from crosstally import cli
from crosstally.jobs.files import compare_files
from crosstally.plans.requests import queries
from crosstally.sinks.store import TableStore
from crosstally.sources import xlsx
from crosstally.sources.workbooks import decode_workbooks
from crosstally.sources.xlsx import Workbook
from crosstally.validation import InputError
from tests.support import build, example, plain
from tests.support.build import LAYOUT, MAPPING_HEADER, to_csv_text, workbook
from tests.support.compare import assert_same_rows


def first_tab(*args, **kwargs):
    return dict(Workbook(workbook(*args, **kwargs)).first_tab())


def write_files(folder, files):
    for name, content in files.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content if isinstance(content, bytes) else content.encode())
    return str(folder)


def write_example_files(folder):
    files = {
        "primary.xlsx": build.make_workbook(example.PRIMARY),
        "secondary/a.csv": to_csv_text(row[3] for row in example.SECONDARY[:3]),
        "secondary/b b.xlsx": build.make_workbook(
            example.SECONDARY[:1] + example.SECONDARY[3:]
        ),
        "mapping/1.csv": to_csv_text([MAPPING_HEADER, *example.MAPPING_ROWS[:2]]),
        "mapping/2.csv": to_csv_text(
            row[::-1] for row in [MAPPING_HEADER, *example.MAPPING_ROWS[2:]]
        ),
    }
    write_files(folder, files)
    return [str(folder / name) for name in ("primary.xlsx", "secondary", "mapping")]


def read_quarantine_reasons(spark, output):
    return {
        row.path.rpartition("/")[2]: row.reason
        for row in TableStore(spark, output).read("quarantine").collect()
    }


@pytest.mark.parametrize("streamed", [False, True])
def test_decodes_all_cell_types(monkeypatch, streamed):
    if streamed:
        monkeypatch.setattr(xlsx, "_LARGEST_PART_PARSED_AT_ONCE", 0)
    shared_strings = '<si><t xml:space="preserve"> N/A </t></si>'
    shared_strings += (
        "<si><r><t>An</t></r><r><t>a_x000D_</t></r><rPh><t>x</t></rPh></si>"
    )
    cells = (
        '<c r="B3" t="s"><v>0</v></c><c t="s"><v>1</v></c><c t="inlineStr"><is><r><t>B</t></r><r><t>o</t></r></is></c>'
        '<c t="str"><f>A1&amp;" H"</f><v>8 H</v></c><c t="e"><v>#N/A</v></c><c t="b"><v>1</v></c><c t="b"><v>0</v></c>'
        '<c><v>7.50</v></c><c t="d"><v>2024-03-01T08:00:00</v></c><c t="inlineStr"><is><t/></is></c><c r="AA3"/>'
    )
    expected = [
        None,
        " N/A ",
        "Ana\r",
        "Bo",
        "8 H",
        "#N/A",
        "TRUE",
        "FALSE",
        "7.50",
        "2024-03-01",
    ]
    rows = f'<row r="1"><c/></row><row r="3">{cells}</row><row><c r="AB4"><v>0</v></c></row>'
    assert first_tab(rows, shared_strings) == {3: expected, 4: [None] * 27 + ["0"]}


@pytest.mark.parametrize(
    ("code", "text"),
    [
        (14, "2024-03-01"),
        (22, "2024-03-01"),
        (r"dd\-mmm\-yyyy", "2024-03-01"),
        ("[$-409]MMM", "2024-03-01"),
        (2, "45352.5"),
        ('0.00" days"', "45352.5"),
        (r"0\d;[Red]0", "45352.5"),
        ("[h]:mm", "45352.5"),
        ("General", "45352.5"),
    ],
)
def test_converts_numbers_to_dates_only_for_date_formats(code, text):
    assert first_tab('<row><c s="1"><v>45352.5</v></c></row>', formats=[code]) == {
        1: [text]
    }


def test_supports_1900_and_1904_date_systems():
    row = (
        "<row>"
        + "".join(f'<c s="1"><v>{serial}</v></c>' for serial in (59, 61, 43890, -1))
        + "</row>"
    )
    assert first_tab(row, formats=[14]) == {
        1: ["1900-02-28", "1900-03-01", "2020-02-29", "-1"]
    }
    assert first_tab(row, formats=[14], from_1904=True)[1][2] == "2024-03-01"


def test_corrupt_workbook_returns_error_without_partial_rows(spark):
    # These workbooks are intentionally corrupt.
    valid_row = "<row><c><v>1</v></c></row>"
    invalid_rows = [
        "<row><c>",
        '<row><c t="s"><v>9</v></c></row>',
        '<row r="1"/>',
        '<row><c r="ZZZZZZ2"/></row>',
    ]
    contents = [
        None,
        b"",
        b"<html/>",
        workbook(valid_row)[:300],
        *(workbook(valid_row + row) for row in invalid_rows),
    ]
    files_df = spark.createDataFrame(
        list(enumerate(contents)), "file_id long, content binary"
    )
    decoded = decode_workbooks(files_df).collect()
    assert sorted(row.file_id for row in decoded) == list(range(len(contents)))
    assert all(row.error and row.cells is None for row in decoded)


def test_cli_compares_standalone_files(spark, tmp_path, capsys):
    output = tmp_path / "out put"
    write_files(tmp_path, {"secondary/c.csv": "Worker,01-Mar\nx,8"})
    cli.main(["compare", *write_example_files(tmp_path), str(output), "--year", "2024"])
    assert "difference_series" in capsys.readouterr().out
    assert_same_rows(TableStore(spark, output).read("detail"), example.EXPECTED_DETAIL)
    assert_same_rows(
        TableStore(spark, output).read("summary"), example.EXPECTED_SUMMARY
    )
    assert read_quarantine_reasons(spark, output) == {"c.csv": "no_name_column"}
    (report_path,) = output.glob("xlsx/*/comparison_report.xlsx")
    assert len(plain.tab(report_path.read_bytes())) == 1 + len(example.EXPECTED_DETAIL)


def test_large_report_is_split_across_workbooks_without_data_loss(
    spark, tmp_path, monkeypatch
):
    paths = write_example_files(tmp_path)

    def export_workbooks(output):
        compare_files(spark, *paths, LAYOUT, output)
        return [path.read_bytes() for path in sorted(output.glob("xlsx/*/*.xlsx"))]

    def read_rows(workbooks, sheet_index):
        return [
            cells
            for content in workbooks
            for _, cells in sorted(plain.tab(content, sheet_index).items())[1:]
        ]

    unsplit = export_workbooks(tmp_path / "whole")
    monkeypatch.setattr("crosstally.jobs.files.ROWS_PER_WORKBOOK", 7)
    split = export_workbooks(tmp_path / "parts")
    assert (len(unsplit), len(split)) == (1, 3)
    assert read_rows(split, 0) == read_rows(unsplit, 0) and len(
        read_rows(split, 0)
    ) == len(example.EXPECTED_DETAIL)
    assert read_rows(split, 1) == read_rows(unsplit, 1) and len(
        read_rows(split, 1)
    ) == len(example.EXPECTED_SUMMARY)


def test_cli_compares_wide_table_without_writing_workbook(spark, tmp_path, capsys):
    primary, _, mapping = write_example_files(tmp_path)
    header, *body = (row[3] for row in example.SECONDARY)
    table_path = str(tmp_path / "wide.parquet")
    output = tmp_path / "out"
    spark.createDataFrame(body, header).write.parquet(table_path)
    cli.main(
        [
            "compare",
            primary,
            table_path,
            mapping,
            str(output),
            "--year",
            "2024",
            "--no-workbook",
        ]
    )
    assert "Workbook" not in capsys.readouterr().out and not (output / "xlsx").exists()
    assert_same_rows(TableStore(spark, output).read("detail"), example.EXPECTED_DETAIL)


def test_error_messages_identify_invalid_files(spark, tmp_path):
    primary, secondary, mapping = write_example_files(tmp_path)
    with pytest.raises(InputError, match="nowhere is absent"):
        compare_files(
            spark, primary, secondary, tmp_path / "nowhere", LAYOUT, tmp_path / "out"
        )
    with pytest.raises(InputError, match="a.csv cannot be used: no_email_column"):
        compare_files(
            spark, primary, secondary, f"{secondary}/a.csv", LAYOUT, tmp_path / "out"
        )
    write_files(
        tmp_path,
        {
            "primary.xlsx": build.make_workbook(
                build.make_primary_sheet(1, [], [["Ana Ito", None, "PTO"]])
            )
        },
    )
    with pytest.raises(
        InputError,
        match="No primary sheet is accepted. .*primary.xlsx has bad_hours in row 22",
    ):
        compare_files(spark, primary, secondary, mapping, LAYOUT, tmp_path / "out")
    write_files(tmp_path, {"primary.xlsx": "no workbook"})
    with pytest.raises(SystemExit, match="primary.xlsx cannot be used"):
        cli.main(["compare", primary, secondary, mapping, str(tmp_path / "out")])
    assert not (tmp_path / "out").exists()


def test_cli_passes_parameters_to_named_query(spark, tmp_path):
    tables = {"primary_rows": example.PRIMARY, "secondary_rows": example.SECONDARY}
    folder = build.write_tables(
        tmp_path, **tables, identity_map=build.make_mapping_rows(example.MAPPING_ROWS)
    )
    cli.main(
        [
            "employee_drilldown",
            folder,
            "--email",
            example.CY,
            "--year",
            "2023",
            "--save",
            f"{folder}/result",
        ]
    )
    result = spark.read.parquet(f"{folder}/result").selectExpr(
        "side", "year(work_date)", "hours"
    )
    assert_same_rows(
        result, [("primary", 2024, 6), ("primary", 2024, 1), ("secondary", 2023, 6)]
    )
