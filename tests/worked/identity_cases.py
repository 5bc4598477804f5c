"""Test cases for identity resolution and mapping validation queries."""

from tests.support.build import make_primary_sheet, make_secondary_sheet
from tests.support.example import ANA, BO, CY, DI, ELI
from tests.worked import QueryCase, april, march, build_sheet_tables

FIRST_DAY = "2024-03-01"
REJECTED_PRIMARY = make_primary_sheet(
    1, [FIRST_DAY], [["Rejected", ANA, "PTO"], ["Eli", ELI, "8"]]
)
TEN_DAYS = [f"2024-0{month}-0{day}" for month in (3, 4) for day in range(1, 6)]

CASES = [
    QueryCase(
        "identity_lookup",
        "names and aliases skip missing values but teams do not",
        build_sheet_tables(
            make_primary_sheet(3, [FIRST_DAY], [["Later", ANA], ["Di", DI]])
            + make_primary_sheet(
                2,
                None,
                [["NA", ANA], ["Second", ANA], ["Another", ANA], [None, f"{ANA} "]],
            )
            + REJECTED_PRIMARY,
            lines=[
                (ANA, None, ""),
                (ANA, "Z", "P"),
                (ANA, "A", "P"),
                (BO, "B", "Q"),
                (None, "X", "P"),
            ],
        ),
        [
            (ANA, "Second", "Z", None, 3),
            (BO, None, "B", "Q", 1),
            (DI, "Di", None, "N/A", 0),
            (f"{ANA} ", None, None, "N/A", 0),
        ],
    ),
    QueryCase(
        "unmapped_primary_people",
        "nameless rows count, and the first similar line is named",
        build_sheet_tables(
            REJECTED_PRIMARY
            + make_primary_sheet(
                2,
                [FIRST_DAY, "Total"],
                [[None, BO, "1", "9"], ["Bo", BO, "2"], ["Ana", ANA, "8"], ["X", None]],
            )
            + make_primary_sheet(3, None, [["B.", BO, "4"], [None, DI, "4"]]),
            lines=[(ANA, None, None), (BO.upper(), "B", "P"), (f" {BO}", "B", "P")],
        ),
        [(BO, "Bo", 2, 3, BO.upper()), (DI, None, 1, 0, None)],
    ),
    QueryCase(
        "unmapped_secondary_names",
        "zeros count, and an incomplete line makes an alias known",
        build_sheet_tables(
            secondary=make_secondary_sheet(
                1,
                ["Name", "01-Mar", "02-Mar", "09-Mar"],
                [
                    ["a", "0", "2", "PTO"],
                    ["A", "8"],
                    ["Total", "8"],
                    [None, "8"],
                    ["Idle", "PTO"],
                ],
            )
            + make_secondary_sheet(2, ["Name", "02-Mar"], [["a", "3"], ["a", "3"]])
            + make_secondary_sheet(3, ["Name", "02-Mar"], [["a"]]),
            lines=[(None, "A", None)],
        ),
        [("a", 2, 2, march(1), march(2), 8)],
    ),
    QueryCase(
        "audit_mapping",
        "every problem of every line",
        build_sheet_tables(
            REJECTED_PRIMARY
            + make_primary_sheet(2, None, [[None, ANA], ["Nobody", None]]),
            make_secondary_sheet(3, ["Name"], [["B"], ["C"], [None]]),
            [
                (ANA, "A", "P"),
                (BO, "B", "P"),
                (BO, "B", "P"),
                (CY, "C", "P"),
                (DI, "C", "P"),
                (ELI, "", "P"),
            ]
            + [(None, "B", "NA"), ("", "B", None)],
        ),
        [
            (2, "repeated_email", BO, "B", "P"),
            (3, "repeated_email", BO, "B", "P"),
            (3, "repeated_line", BO, "B", "P"),
            (4, "shared_alias", CY, "C", "P"),
            (5, "shared_alias", DI, "C", "P"),
            (6, "no_alias", ELI, None, "P"),
            (6, "unused", ELI, None, "P"),
            (7, "no_email", None, "B", None),
            (7, "no_project", None, "B", None),
            (8, "no_email", None, "B", None),
            (8, "no_project", None, "B", None),
            (8, "repeated_line", None, "B", None),
        ],
    ),
    QueryCase(
        "name_variants",
        "numbered by first appearance",
        build_sheet_tables(
            REJECTED_PRIMARY
            + make_primary_sheet(
                3, [FIRST_DAY], [["Ana", ANA], ["Zoë  Ito", ANA], ["Bo", BO]]
            )
            + make_primary_sheet(
                2, None, [[None, BO], ["Zoë  Ito", ANA], ["ZOË ITO ", ANA], ["Bo", BO]]
            )
        ),
        [
            (ANA, "Zoë  Ito", 1, 2, True),
            (ANA, "ZOË ITO ", 2, 1, True),
            (ANA, "Ana", 3, 1, False),
        ],
    ),
    QueryCase(
        "match_aliases_by_hours",
        "five worked days that nobody else has",
        build_sheet_tables(
            make_primary_sheet(
                1,
                TEN_DAYS,
                [
                    ["Ana", ANA, *"1234512345"],
                    ["Bo", BO, *"2222288888"],
                    ["Cy", CY, *"3333033333"],
                    ["Di", DI, *"4444488888"],
                ],
            ),
            make_secondary_sheet(
                2,
                ["Name", *TEN_DAYS],
                [
                    ["Both", *"1234512345"],
                    ["Torn", *"2222233333"],
                    ["Vague", *"3333088888"],
                    ["Known", *"44444"],
                ],
            ),
            [(ELI, "Known", "P")],
        ),
        [
            ("Both", ANA, 2, 10, False),
            ("Torn", BO, 1, 5, True),
            ("Torn", CY, 1, 5, True),
        ],
    ),
    QueryCase(
        "reconcile_by_cluster",
        "a chain is one cluster, and no cell counts twice",
        build_sheet_tables(
            REJECTED_PRIMARY
            + make_primary_sheet(
                2,
                [FIRST_DAY, "2024-04-01"],
                [
                    ["Ana", ANA, "1"],
                    ["Cy", CY, "2"],
                    [None, BO, "4"],
                    ["Eli", ELI, "8"],
                ],
            ),
            make_secondary_sheet(
                3,
                ["Name", FIRST_DAY],
                [["A", "0.5"], ["B", "1"], ["D", "7"], [None, "8"], ["X", "8"]],
            ),
            [
                (None, "D", None),
                (CY, "B", "P"),
                (ANA, "A", "P"),
                (BO, "A", None),
                (BO, "B", "Q"),
                (DI, None, "P"),
            ],
        ),
        [(1, march(1), 0, 7, -7), (2, march(1), 3, 1.5, 1.5), (2, april(1), 0, 0, 0)],
    ),
    QueryCase(
        "reconcile_folded_identities",
        "lines that become equal each count, and accents matter",
        build_sheet_tables(
            make_primary_sheet(
                1,
                [FIRST_DAY],
                [["Ana", ANA.upper(), "3"], ["Ana", f" {ANA}", "5"], ["Bo", BO, "8"]],
            ),
            make_secondary_sheet(
                2,
                ["Name", FIRST_DAY],
                [["ITO,\tZOË", "8"], ["Ito, Zoe", "1"], [" ", "3"]],
            ),
            [(ANA, "Ito, Zoë", "P"), (BO.title(), None, "P"), (BO, None, "P")],
        ),
        [(ANA, "Ana", 8, 8, 0, 0), (BO, "Bo", 16, 12, 4, 2)],
    ),
]
