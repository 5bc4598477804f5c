"""Test data for resubmitted, duplicated and pending sheets."""

from tests.support.build import make_primary_sheet
from tests.support.example import BO, DI

FIRST, SECOND = "2024-03-01", "2024-03-02"
WEEK_DATES = [f"2024-03-0{day}" for day in range(1, 6)]
