"""Test input builders. All names and email addresses in the tests are fictional."""

import csv
import io
import itertools
import os
import time
import zipfile
from datetime import UTC, date, datetime
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from crosstally.layout import Layout
from crosstally.operators.mapping import clean_mapping
from crosstally.operators.sheets import PrimarySheets, SecondarySheets
from crosstally.sources.tables import SCHEMAS

LAYOUT = Layout(year=2024)
MAPPING_HEADER = [
    "emailAddress",
    LAYOUT.mapping_alias_header,
    LAYOUT.mapping_project_header,
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "array<string>": pa.list_(pa.string()),
    "date": pa.date32(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/package/2006/relationships"
)
_file_counter = itertools.count()


def parse_utc(text):
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def to_arrow_table(name, rows):
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in SCHEMAS[name].items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def table(spark, name, rows):
    return spark.createDataFrame(to_arrow_table(name, rows))


def write_tables(folder, **tables):
    """Append a Parquet file to each named table. Streaming sources pick up the files in call order."""
    for name, rows in tables.items():
        part_no = next(_file_counter)
        path = Path(folder) / f"{name}.parquet" / f"part-{part_no:05}.parquet"
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(to_arrow_table(name, rows), path)
        os.utime(path, (time.time(), time.time() + part_no / 100))
    return str(folder)


def read_table_rows(folder, name):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    ]


def make_primary_sheet(file_id, labels, people, unit_id=1):
    """Build the rows of a primary sheet. Each entry in ``people`` holds a name, an email and the hours cells."""
    rows = [
        (3, ["Banner", None, None, "Nobody", "banner@example.com", "unread"]),
        (21, [None] * 5 + ["Mon"]),
    ]
    if labels is not None:
        rows.append((20, [None] * 5 + list(labels)))
    rows += [
        (22 + index, ["id", None, "task", *person])
        for index, person in enumerate(people)
    ]
    return [(file_id, row_no, unit_id, cells) for row_no, cells in sorted(rows)]


def make_secondary_sheet(file_id, header, people, unit_id=1):
    return [
        (file_id, row_no, unit_id, list(cells))
        for row_no, cells in enumerate([header, *people], 1)
    ]


def make_mapping_rows(mappings):
    return [(ordinal, *mapping) for ordinal, mapping in enumerate(mappings, 1)]


def make_upload(file_id, side, path, received_at, unit_id=1, period=date(2024, 3, 1)):
    return (file_id, side, unit_id, period, path, parse_utc(received_at))


def inputs(spark, primary_rows, secondary_rows, mappings, layout=LAYOUT):
    """Build the operator inputs: primary sheets, secondary sheets and the cleaned mapping."""
    return (
        PrimarySheets(table(spark, "primary_rows", primary_rows), layout),
        SecondarySheets(table(spark, "secondary_rows", secondary_rows), layout),
        clean_mapping(
            table(spark, "identity_map", make_mapping_rows(mappings)), layout
        ),
    )


def to_csv_text(records, **dialect):
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(records)
    return buffer.getvalue()


def workbook(sheet_data, shared_strings="", formats=(), from_1904=False):
    """Build an .xlsx file with ``sheet_data`` as its first sheet, stored in sheet2.xml. Style n uses ``formats[n - 1]``."""

    def build_relationships_xml(*targets):
        relationships = "".join(
            f'<Relationship Id="r{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for rel_id, (rel_type, target) in enumerate(targets)
        )
        return f'<Relationships xmlns="{_PACKAGE_RELATIONSHIPS_NS}">{relationships}</Relationships>'

    def build_worksheet_xml(rows_xml):
        return f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'

    format_ids = [
        code if isinstance(code, int) else 164 + index
        for index, code in enumerate(formats)
    ]
    custom_formats = "".join(
        f'<numFmt numFmtId="{format_id}" formatCode="{escape(code, {chr(34): "&quot;"})}"/>'
        for format_id, code in zip(format_ids, formats)
        if isinstance(code, str)
    )
    styles = "".join(f'<xf numFmtId="{format_id}"/>' for format_id in [0, *format_ids])
    parts = {
        "_rels/.rels": build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("styles", "styles.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><workbookPr date1904="{int(from_1904)}"/>'
        '<sheets><sheet name="Hours" sheetId="2" r:id="r1"/><sheet name="Notes" sheetId="1" r:id="r0"/></sheets>'
        "</workbook>",
        "xl/worksheets/sheet1.xml": build_worksheet_xml("<row><c><v>1</v></c></row>"),
        "xl/worksheets/sheet2.xml": build_worksheet_xml(sheet_data),
        "xl/styles.xml": f'<styleSheet xmlns="{_SPREADSHEET_NS}"><numFmts>{custom_formats}</numFmts>'
        f"<cellXfs>{styles}</cellXfs></styleSheet>",
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def make_workbook(sheet_rows):
    """Build a workbook from sheet rows, writing the cells as inline strings."""

    def build_cell_xml(text):
        return (
            "<c/>"
            if text is None
            else f'<c t="inlineStr"><is><t>{escape(text)}</t></is></c>'
        )

    rows = (
        f'<row r="{row_no}">{"".join(map(build_cell_xml, cells))}</row>'
        for _, row_no, _, cells in sheet_rows
    )
    return workbook("".join(rows))


def make_request(
    request_id, primary_rows, secondary_rows, mappings, received_at="2024-04-02"
):
    secondary_csv = to_csv_text(cells for *_, cells in secondary_rows)
    return (
        request_id,
        parse_utc(received_at),
        make_workbook(primary_rows),
        secondary_csv,
        to_csv_text([MAPPING_HEADER, *mappings]),
    )
