"""Test cases with synthetic data and expected rows calculated by hand from each query's rules."""

from datetime import date
from typing import NamedTuple

from tests.support import example
from tests.support.build import make_mapping_rows


class QueryCase(NamedTuple):
    """Input tables and expected output rows for a named query."""

    query: str
    point: str
    tables: dict[str, list]
    rows: list[tuple]


def build_sheet_tables(primary=(), secondary=(), lines=(), uploads=()):
    mapping = make_mapping_rows(lines)
    return {
        "primary_rows": primary,
        "secondary_rows": secondary,
        "identity_map": mapping,
        "uploads": uploads,
    }


def march(day):
    return date(2024, 3, day)


def april(day):
    return date(2024, 4, day)


EXAMPLE_TABLES = build_sheet_tables(
    example.PRIMARY, example.SECONDARY, example.MAPPING_ROWS
)
