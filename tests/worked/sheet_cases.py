"""Test data for sheet parsing and validation."""

from datetime import date

from tests.support.build import make_primary_sheet, make_secondary_sheet
from tests.support.example import ANA, BO, CY, DI
from tests.worked import build_sheet_tables

FIRST, SECOND = "2024-03-01", "2024-03-02"
REJECTED_PRIMARY = make_primary_sheet(
    8, [FIRST, "Total"], [["Ana", ANA, "30", "1"], [None, None, None, None, "PTO"]]
)
REJECTED_SECONDARY = make_secondary_sheet(
    9, ["name", "01-Mar", "Total"], [["A", "30", "1"]]
)
