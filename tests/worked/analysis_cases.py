"""Test data for discrepancy analysis. ``EXAMPLE_TABLES`` yields the detail rows listed in ``tests.support.example``."""

from datetime import date

from tests.support import example
from tests.support.build import make_primary_sheet, make_secondary_sheet
from tests.support.example import ANA, BO, CY, DI
from tests.worked import EXAMPLE_TABLES, build_sheet_tables


def build_ana_tables(*daily_hours):
    """Build input tables for Ana from ``(date, primary hours, secondary hours)`` tuples."""
    date_labels, primary_hours, secondary_hours = (
        [str(value) for value in column] for column in zip(*daily_hours)
    )
    return build_sheet_tables(
        make_primary_sheet(1, date_labels, [["Ana", ANA, *primary_hours]]),
        make_secondary_sheet(2, ["Name", *date_labels], [["A", *secondary_hours]]),
        [(ANA, "A", "P")],
    )


def team(project, hours_by_email):
    person_rows = [
        [email.upper(), email, hours] for email, hours in hours_by_email.items()
    ]
    return person_rows, [(email, email, project) for email in hours_by_email]


EMPTY_DETAIL_TABLES = build_sheet_tables(
    make_primary_sheet(1, ["Total"], [["Di", DI, "8"]]),
    example.SECONDARY,
    example.MAPPING_ROWS,
)
DETAIL_VIEWS = [
    "mismatch_rows",
    "one_sided_days",
    "distinct_values",
    "project_month_rollup",
    "fanout_inflation",
]
LARGE_TEAM = team(
    "P", {"f": "1", "e": "-1", "d": "2", "c": "-2", "b": "2", "a": "-8", "g": "0.004"}
)
NULL_TEAM = team(None, {"n": "3"})
