"""Generate random edge-case tables for tests.

Values come from small pools so that duplicates, missing values and malformed values often occur together.
All names are fictional, and the malformed labels and cells are intentional.
"""

import random
from datetime import date, timedelta

from tests.support.build import (
    parse_utc,
    make_mapping_rows,
    make_primary_sheet,
    make_secondary_sheet,
    make_upload,
    write_tables,
)

MISSING_VALUES = [None, "", "N/A", "nan"]
EMAILS = [f"p{i}@example.com" for i in range(14)]
EMAILS += [
    "agency.pool@staff.example",
    "P1@example.com",
    " p2@example.com",
    "zoë@example.com",
]
EMAILS += [
    "zoe\u0308@example.com",
    "\U0001f600@example.com",
    "Ａ@example.com",
    " ",
    "Total",
    "NULL ",
]
NAMES = ["Ana Ito", "ana  ito", "Ann Ito", "Bo Ray", "Bo Roy", "Zoë Wu", "Zoe\u0308 Wu"]
NAMES += ['Cy "C" Doe', " Di, Jr ", "Total"]
ALIASES = [
    "Ito, Ana",
    "Ray, Bo",
    "Wu, Zoë",
    'Doe, Cy "C"',
    "Pool, Agency",
    "Two\r\nLines",
    "back\\slash",
    " ",
    "Total",
]
ALIASES += [f"Worker {i}" for i in range(8)]
UNKNOWN_ALIASES = [
    "ITO, Ana",
    "Ito,\u00a0Ana",
    "Ito, An",
    "Rey, Bo",
    "Bo Ray",
    "Wu, Zoe\u0308",
]
UNKNOWN_ALIASES += ["Jr, Di,", "p1@example.com"]
PROJECTS = ["Atlas", "Borealis, phase 2", "R&D <all>"]
DATE_LABELS = [
    "2024-11-28",
    "11/29/2024",
    "30-NOV-2024",
    "2024-12-01 23:59:59",
    "\u00a02-Dec-2024\t",
    "12/3/2024",
]
DATE_LABELS += [
    "2024-12-04",
    "2024-12-05",
    "2024-12-31",
    "1/1/2025",
    "2024-02-29",
    "10/7/2024",
]
MAY_LABELS = [f"2024-05-0{day}" for day in range(1, 6)]
EDGE_CASE_LABELS = [
    "29-Nov",
    "1-dec",
    "29-Feb",
    "31-Sep",
    "07-Xyz",
    "2023-02-29",
    "2024-12-02 24:00:00",
    "2024-12-2",
]
EDGE_CASE_LABELS += ["Total", " Total ", " ", "Name", *MISSING_VALUES]
NUMERIC_CELLS = [
    "8",
    "8",
    "8",
    "4",
    "4",
    "0",
    "-4",
    "7.5",
    "0.1",
    "0.2",
    ".3",
    "8.",
    "+8",
    "8e0",
    "\t4\u00a0",
    "1.015",
]
NUMERIC_CELLS += ["0.125", "30", "0.0000005", "-0.004", "1E-9"]
NON_NUMERIC_CELLS = [
    "PTO",
    "8H",
    "8 h",
    "7,5",
    "8d",
    "inf",
    " ",
    "1e12",
    "٨",
    "8:00",
    ".",
]


def write_edge_case_tables(output_dir, seed):
    chance = random.Random(seed)
    primary, secondary, uploads = [], [], []
    for file_id in [-3, *range(1, 60), 2**62]:
        side = chance.choice(["primary", "secondary"])
        rows = primary if side == "primary" else secondary
        if rows and chance.random() < 0.25:
            rows += _copy_sheet(chance, rows, file_id)
        elif chance.random() < 0.95:
            rows += (
                _random_primary_sheet if side == "primary" else _random_secondary_sheet
            )(chance, file_id)
        if chance.random() < 0.95:
            uploads.append(_random_upload(chance, file_id, side))
    for file_id, rows in _near_duplicate_sheets(chance).items():
        primary += rows
        uploads.append(
            make_upload(
                file_id,
                "primary",
                f"team/{file_id % 4}",
                "2024-12-09",
                unit_id=file_id % 2,
            )
        )
    primary += make_primary_sheet(
        80,
        MAY_LABELS,
        [["Eve Old", "eve@example.com", *"12345"], ["Twin", "a@example.com", *"88888"]],
    )
    primary += make_primary_sheet(81, MAY_LABELS, [["Twin", "b@example.com", *"88888"]])
    secondary += make_secondary_sheet(
        82, ["Name", *MAY_LABELS], [["New, Eve", *"12345"], ["Twin, A", *"88888"]]
    )
    primary += [(83, 20, 1, []), *make_primary_sheet(84, None, [])]
    uploads += [
        make_upload(83, "primary", "blank header", "2024-12-09"),
        make_upload(84, "primary", "banner only", "2024-12-09"),
    ]
    mappings = [
        (
            _random_value_or_missing(chance, EMAILS[3:]),
            _random_value_or_missing(chance, ALIASES),
            _random_value_or_missing(chance, PROJECTS),
        )
        for _ in range(22)
    ]
    mappings += [
        mappings[2],
        (EMAILS[14], "Pool, Agency", "Atlas"),
        (EMAILS[14], None, "Atlas"),
    ]
    mappings += [("gone@example.com", ALIASES[1], "Atlas")]
    tables = {
        "primary_rows": primary,
        "secondary_rows": secondary,
        "identity_map": make_mapping_rows(mappings),
        "uploads": uploads,
        "primary_entries": _random_entries(chance, EMAILS, NAMES),
        "secondary_entries": _random_entries(chance, ALIASES + UNKNOWN_ALIASES[:2]),
    }
    return write_tables(
        output_dir,
        **{name: chance.sample(rows, len(rows)) for name, rows in tables.items()},
    )


def _random_value_or_missing(chance, values, missing_rate=0.12):
    return chance.choice(MISSING_VALUES if chance.random() < missing_rate else values)


def _random_labels(chance):
    labels = chance.choices(
        DATE_LABELS, k=chance.choice([0, 5, 7, 7, 9])
    ) + chance.choices(EDGE_CASE_LABELS, k=2)
    return chance.sample(labels, len(labels))


def _random_cells(chance, labels, values):
    return [
        _random_value_or_missing(chance, values, 0.25)
        for _ in range(len(labels) + chance.choice([-2, 0, 0, 0, 2]))
    ]


def _random_primary_sheet(chance, file_id):
    labels = _random_labels(chance)
    values = (
        NUMERIC_CELLS
        + ["8 H", "4 H", " 4 H H"]
        + (NON_NUMERIC_CELLS + [" H"] if chance.random() < 0.2 else [])
    )
    data_rows = [
        [
            *(
                ["Total", None]
                if chance.random() < 0.15
                else [
                    _random_value_or_missing(chance, NAMES),
                    _random_value_or_missing(chance, EMAILS),
                ]
            )
        ]
        + _random_cells(chance, labels, values)
        for _ in range(chance.choice([0, 3, 6, 6, 9]))
    ]
    return make_primary_sheet(
        file_id,
        labels if chance.random() < 0.9 else None,
        data_rows,
        chance.randint(1, 3),
    )


def _near_duplicate_sheets(chance):
    """Return near-duplicate sheets of one team's hours by file ID: reordered, reformatted or with fewer people."""
    team = [
        [chance.choice(NAMES), email, *chance.choices(["8", "4", "7.5", "-4"], k=5)]
        for email in EMAILS[5:15]
    ]
    reformatted = [
        [name, email, *(f"{hours} H" for hours in cells)]
        for name, email, *cells in team
    ]
    versions = [team, team[::-1] + team[:1], reformatted, team[:8], team[:8], team[:7]]
    return {
        file_id: make_primary_sheet(file_id, DATE_LABELS[:5], data_rows)
        for file_id, data_rows in enumerate(versions, 70)
    }


def _random_secondary_sheet(chance, file_id):
    labels = _random_labels(chance)
    alias_index = chance.choice([0, 0, 1, 2])

    def make_row(alias, cells):
        return cells[:alias_index] + [alias] + cells[alias_index:]

    aliases = ALIASES * 2 + UNKNOWN_ALIASES
    values = NUMERIC_CELLS * 3 + NON_NUMERIC_CELLS + ["8 H"]
    num_rows = chance.choice([0, 4, 8, 8])
    data_rows = [
        make_row(
            _random_value_or_missing(chance, aliases),
            _random_cells(chance, labels, values),
        )
        for _ in range(num_rows)
    ]
    rows = make_secondary_sheet(
        file_id,
        make_row(chance.choice(["Name"] * 7 + ["Name "]), labels),
        data_rows,
        chance.randint(1, 3),
    )
    return rows[1:] + [(file_id, 5000, 4, [])] if chance.random() < 0.1 else rows


def _copy_sheet(chance, rows, file_id):
    source_file_id = chance.choice(rows)[0]
    copied_rows = [(file_id, *row[1:]) for row in rows if row[0] == source_file_id]
    return copied_rows if chance.random() < 0.5 else copied_rows[:-1]


def _random_upload(chance, file_id, side):
    timestamps = [
        "2024-11-30 23:59:59",
        "2024-12-01",
        "2024-12-08",
        "2024-12-08 00:00:01",
        "2025-01-02",
    ]
    received_at = parse_utc(chance.choice(timestamps))
    period = chance.choice([date(2024, month, 1) for month in range(6, 13)] + [None])
    logged_side = (
        side if chance.random() < 0.95 else chance.choice(["primary", "other"])
    )
    return (
        file_id,
        logged_side,
        chance.randint(1, 3),
        period,
        f"{side}/{chance.randint(1, 12)}",
        received_at,
    )


def _random_entries(chance, *identity_pools):
    hours = [
        8.0,
        8.0,
        4.0,
        0.1,
        0.2,
        -4.0,
        0.0,
        1e-9,
        1e12,
        7.0000005,
        None,
        float("nan"),
        float("inf"),
    ]
    days = [
        date(2025, 1, 30),
        date(2025, 1, 31),
        date(2025, 2, 1),
        date(2025, 2, 3),
    ] * 3 + [None]
    entries = [
        (
            entry_id,
            *(_random_value_or_missing(chance, values) for values in identity_pools),
            chance.choice(days),
            chance.choice(hours),
            parse_utc("2025-02-06")
            + timedelta(
                days=chance.choice([-7, -3, 0, 7, 14, 30]),
                microseconds=chance.choice([-1, 0, 1]),
            ),
        )
        for entry_id in range(400)
    ]
    return entries + chance.choices(entries, k=60)
