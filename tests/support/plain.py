"""Minimal pure-Python reference implementation of the rules for processing a single request's files."""

import csv
import io
import re
import zipfile
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from html import unescape

from tests.support.build import LAYOUT


def cell(cells, index):
    return (
        cells[index]
        if index < len(cells) and cells[index] not in LAYOUT.missing_tokens
        else None
    )


def number(text):
    if text is None or not re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text.strip()
    ):
        return None
    value = Decimal(text.strip())
    return (
        value.quantize(Decimal("0.000001"), ROUND_HALF_UP)
        if value.copy_abs() < 10**12
        else None
    )


def parse_primary_hours(text):
    return Decimal(0) if text is None else number(text.replace(" H", ""))


def parse_date_label(label, year=None):
    label = (label or "").strip()
    if year and re.fullmatch(r"\d\d?-[A-Za-z]{3}", label):
        label = f"{label}-{year}"
    for date_format in ("%Y-%m-%d", "%Y-%m-%d %H:%M:%S", "%m/%d/%Y", "%d-%b-%Y"):
        try:
            return datetime.strptime(label, date_format).date()
        except ValueError:
            continue
    return None


def parse_csv_records(text):
    return [
        record
        for record in csv.reader(
            io.StringIO((text or "").removeprefix("\ufeff"), newline="")
        )
        if record
    ]


def tab(content, index=0):
    """Return a worksheet's cells by row number, or None for non-ZIP content. Every cell must have an A1 reference."""
    if not zipfile.is_zipfile(io.BytesIO(content or b"")):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = defaultdict(
        str, {name: archive.read(name).decode() for name in archive.namelist()}
    )

    def extract_text(xml):
        return unescape(
            "".join(re.findall(r"<[tv](?: [^>]*)?>(.*?)</[tv]>", xml, re.S))
        )

    rel_id = re.findall(r'<sheet [^>]*r:id="(\w+)"', parts["xl/workbook.xml"])[index]
    target = re.search(
        rf'Id="{rel_id}"[^>]*Target="([^"]+)"', parts["xl/_rels/workbook.xml.rels"]
    )[1]
    shared_strings = [
        extract_text(item)
        for item in re.findall(r"<si>(.*?)</si>", parts["xl/sharedStrings.xml"], re.S)
    ]
    date_formats = [
        "14",
        *re.findall(r'numFmtId="(\d+)" formatCode="[^"]*yy', parts["xl/styles.xml"]),
    ]
    styles = re.findall(
        r'<xf numFmtId="(\d+)"', parts["xl/styles.xml"].partition("<cellXfs")[2]
    )
    epoch = (
        date(1904, 1, 1)
        if 'date1904="1"' in parts["xl/workbook.xml"]
        else date(1899, 12, 30)
    )

    rows = defaultdict(list)
    cell_matches = re.findall(
        r'<c r="([A-Z]+)(\d+)"([^>/]*)>(.*?)</c>', parts[f"xl/{target}"], re.S
    )
    for letters, row_no, attributes, xml in cell_matches:
        text = extract_text(xml)
        style = re.search(r' s="(\d+)"', attributes)
        if ' t="s"' in attributes:
            text = shared_strings[int(text)]
        elif (
            style and " t=" not in attributes and styles[int(style[1])] in date_formats
        ):
            text = str(epoch + timedelta(int(float(text))))
        if text:
            column_no = sum(
                (ord(letter) - 64) * 26**power
                for power, letter in enumerate(reversed(letters))
            )
            cells = rows[int(row_no)]
            cells += [None] * (column_no - 1 - len(cells)) + [text]
    return dict(rows)


def mapping_lines(text):
    header, *body = parse_csv_records(text) or [[]]
    header = [name.strip() for name in header]
    required_columns = [
        next((name for name in header if "email" in name.lower()), None)
    ]
    required_columns += [LAYOUT.mapping_alias_header, LAYOUT.mapping_project_header]
    if not set(required_columns) <= set(header):
        return []
    return [
        tuple(cell(record, header.index(name)) for name in required_columns)
        for record in body
    ]


def parse_secondary_cells(text):
    """Return (record number, column number, alias, date, hours) for each numeric cell in a date column."""
    header, *body = parse_csv_records(text) or [[]]
    days = (
        [parse_date_label(label, LAYOUT.year) for label in header]
        if "Name" in header
        else []
    )
    return [
        (record_no, index + 1, cell(record, header.index("Name")), day, hours)
        for record_no, record in enumerate(body, 1)
        for index, day in enumerate(days)
        if day and (hours := number(cell(record, index))) is not None
    ]


def status(workbook, secondary_csv, mapping_csv):
    """Return a request's first validation error (or "ok") and, for "bad_hours", the number of unparseable cells."""
    sheet = tab(workbook)
    secondary = parse_csv_records(secondary_csv) or [[]]
    mapping = parse_csv_records(mapping_csv) or [[]]
    body = [cells for row_no, cells in (sheet or {}).items() if row_no >= 22]
    bad_cell_count = sum(
        parse_primary_hours(cell(cells, index)) is None
        for cells in body
        for index in range(5, len(cells))
    )
    error_checks = {
        "missing_file": None in (workbook, secondary_csv, mapping_csv),
        "no_email_column": not any("email" in name.lower() for name in mapping[0]),
        "empty_mapping": len(mapping) < 2,
        "bad_workbook": sheet is None,
        "empty_primary": not body,
        "bad_hours": bad_cell_count,
        "empty_secondary": len(secondary) < 2,
        "no_name_column": "Name" not in secondary[0],
        "missing_mapping_column": not mapping_lines(mapping_csv),
    }
    status_code = next(
        (error for error, failed in error_checks.items() if failed), "ok"
    )
    return status_code, bad_cell_count if status_code == "bad_hours" else 0


def detail(workbook, secondary_csv, mapping_csv):
    """Compute the detail rows for a valid request, with hours as decimals."""
    sheet = tab(workbook)
    mappings = mapping_lines(mapping_csv)
    days = {
        index: day
        for index, label in enumerate(sheet.get(20, []))
        if index >= 5 and (day := parse_date_label(label))
    }
    names = {}
    primary = defaultdict(Decimal)
    secondary = defaultdict(Decimal)
    for row_no, cells in sorted(sheet.items()):
        name, email = cell(cells, 3), cell(cells, 4)
        if row_no >= 22 and name and email:
            names.setdefault(email, name)
            for index, day in days.items():
                primary[email, name, day] += parse_primary_hours(cell(cells, index))
    for _, _, sheet_alias, day, hours in parse_secondary_cells(secondary_csv):
        for email, alias, project in mappings:
            if alias == sheet_alias and email and project:
                secondary[email, day, project] += hours

    aliases = {email: alias for email, alias, _ in reversed(mappings) if alias}
    rows, unmatched_secondary = [], dict(secondary)
    for (email, name, day), hours in primary.items():
        projects = [
            project for mapped_email, _, project in mappings if mapped_email == email
        ]
        if not projects:
            rows.append((day, None, name, None, None, hours, 0))
        for project in projects:
            unmatched_secondary.pop((email, day, project), None)
            rows.append(
                (
                    day,
                    email,
                    names[email],
                    aliases.get(email),
                    project,
                    hours,
                    secondary[email, day, project],
                )
            )
    for (email, day, project), hours in unmatched_secondary.items():
        if email in names:
            rows.append(
                (day, email, names[email], aliases.get(email), project, 0, hours)
            )
    return [(*row, row[-2] - row[-1]) for row in rows]


def summary(detail_rows, mapping_csv):
    teams = {
        email: project for email, _, project in reversed(mapping_lines(mapping_csv))
    }
    for email in {row[1] for row in detail_rows} - {None}:
        rows = [row for row in detail_rows if row[1] == email]
        primary, secondary = (
            {row[0] for row in rows if row[index] > 0} for index in (5, 6)
        )
        unmatched_days = (
            sorted(f"{day:%d}" for day in days)
            for days in (primary - secondary, secondary - primary)
        )
        totals = (
            round(float(sum(row[index] for row in rows)) * 100) / 100
            for index in (5, 6, 7)
        )
        yield (email, rows[0][2], *unmatched_days, *totals, teams[email])


def in_doubles(row):
    return tuple(float(value) if isinstance(value, Decimal) else value for value in row)
