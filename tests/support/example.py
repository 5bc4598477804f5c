"""A small fictional dataset with hand-calculated expected results.

Ana has several rows, one with a null name. Bo has two mapping rows. Cy's mapping row has no project. Di is unmapped.
Eli is missing from the primary sheet, and "Nobody" is an unknown alias.
"""

from datetime import date

from tests.support.build import make_primary_sheet, make_secondary_sheet

ANA, BO, CY, DI, ELI = (
    f"{name}@example.com" for name in ("ana", "bo", "cy", "di", "eli")
)
MARCH_1 = date(2024, 3, 1)
MARCH_2 = date(2024, 3, 2)
MARCH_3 = date(2024, 3, 3)
APRIL_1 = date(2024, 4, 1)

MAPPING_ROWS = [
    (ANA, "Ito, Ana", "Atlas"),
    (BO, "Ray, Bo", "Atlas"),
    (BO, "Ray, B.", "Borealis"),
    (CY, "Doe, Cy", ""),
    (ELI, "Fox, Eli", "Borealis"),
]
PRIMARY = make_primary_sheet(
    1,
    ["2024-03-01", "2024-03-02", "2024-04-01", "Total"],
    [
        ["Ana Ito", ANA, "8 H", "4 H", "2 H", "14 H"],
        ["Ana Ito", ANA, None, "3.5 H", None, "3.5 H"],
        ["Bo Ray", BO, "8 H", None, None, "8 H"],
        ["Cy Doe", CY, "6", None, "1", "7"],
        ["Di Wu", DI, "5 H"],
        [None, ANA, "9 H", None, None, "9 H"],
        ["Total", None, "36 H", "7.5 H", "3 H", "46.5 H"],
    ],
)
SECONDARY = make_secondary_sheet(
    2,
    ["Name", "01-Mar", "02-Mar", "03-Mar", "Total"],
    [
        ["Ito, Ana", "8", "8", "1", "17"],
        ["Ray, Bo", "5", None, None, "5"],
        ["Ray, B.", "3", "2", "PTO", "5"],
        ["Doe, Cy", "6", None, None, "6"],
        ["Fox, Eli", "8", "8", None, "16"],
        ["Nobody", "4", None, None, "4"],
    ],
)

EXPECTED_DETAIL = [
    (MARCH_1, ANA, "Ana Ito", "Ito, Ana", "Atlas", 8, 8, 0),
    (MARCH_2, ANA, "Ana Ito", "Ito, Ana", "Atlas", 7.5, 8, -0.5),
    (MARCH_3, ANA, "Ana Ito", "Ito, Ana", "Atlas", 0, 1, -1),
    (APRIL_1, ANA, "Ana Ito", "Ito, Ana", "Atlas", 2, 0, 2),
    (MARCH_1, BO, "Bo Ray", "Ray, Bo", "Atlas", 8, 5, 3),
    (MARCH_1, BO, "Bo Ray", "Ray, Bo", "Borealis", 8, 3, 5),
    (MARCH_2, BO, "Bo Ray", "Ray, Bo", "Atlas", 0, 0, 0),
    (MARCH_2, BO, "Bo Ray", "Ray, Bo", "Borealis", 0, 2, -2),
    (APRIL_1, BO, "Bo Ray", "Ray, Bo", "Atlas", 0, 0, 0),
    (APRIL_1, BO, "Bo Ray", "Ray, Bo", "Borealis", 0, 0, 0),
    (MARCH_1, CY, "Cy Doe", "Doe, Cy", None, 6, 0, 6),
    (MARCH_2, CY, "Cy Doe", "Doe, Cy", None, 0, 0, 0),
    (APRIL_1, CY, "Cy Doe", "Doe, Cy", None, 1, 0, 1),
    (MARCH_1, None, "Di Wu", None, None, 5, 0, 5),
    (MARCH_2, None, "Di Wu", None, None, 0, 0, 0),
    (APRIL_1, None, "Di Wu", None, None, 0, 0, 0),
]
EXPECTED_SUMMARY = [
    (ANA, "Ana Ito", ["01"], ["03"], 17.5, 17, 0.5, "Atlas"),
    (BO, "Bo Ray", [], ["02"], 16, 10, 6, "Atlas"),
    (CY, "Cy Doe", ["01", "01"], [], 7, 0, 7, None),
]
