"""Test cases for queries over feeds of individual time entries."""

import math

from tests.support.build import parse_utc, make_mapping_rows
from tests.support.example import ANA, BO, CY, DI
from tests.worked import QueryCase, april, march

NOON = parse_utc("2024-03-10 12:00")


def build_feed_tables(primary_entries, secondary_entries, mapping_rows):
    return {
        "primary_entries": primary_entries,
        "secondary_entries": secondary_entries,
        "identity_map": make_mapping_rows(mapping_rows),
    }


MIXED_FEEDS = build_feed_tables(
    [
        (1, ANA, "Undated", None, 8.0, NOON),
        *[(2, ANA, "Ana", march(1), 0.1, NOON)] * 2,
        (3, ANA, "Ana", march(1), 0.2, NOON),
        (4, ANA, "Ana", march(2), math.nan, NOON),
        (5, BO, None, march(1), 4.0, NOON),
        (6, DI, "Di", march(1), 5.0, NOON),
    ],
    [
        *[(1, "A", march(1), 0.3, NOON)] * 2,
        (2, "A", march(3), -1.0, NOON),
        (3, "A", march(4), math.inf, NOON),
        (4, "N/A", march(1), 3.0, NOON),
        (5, "X", march(1), 8.0, NOON),
    ],
    [(ANA, "A", "P"), (ANA, "A", None), (BO, None, "Q"), (BO, "", "Q")],
)

CASES = [
    QueryCase(
        "reconcile_entries",
        "redeliveries count once, and an undated entry gives the name",
        MIXED_FEEDS,
        [
            (march(1), ANA, "Undated", "A", "P", 0.3, 0.3, 0),
            (march(1), ANA, "Undated", "A", None, 0.3, 0, 0.3),
            (march(2), ANA, "Undated", "A", "P", 0, 0, 0),
            (march(2), ANA, "Undated", "A", None, 0, 0, 0),
            (march(3), ANA, "Undated", "A", "P", 0, -1, 1),
            (march(1), None, "Di", None, None, 5, 0, 5),
        ],
    ),
    QueryCase(
        "stream_reconcile_entries",
        "names do not matter, and unusable hours give no row",
        MIXED_FEEDS,
        [
            (ANA, march(1), "P", 0.3, 0.3, 0),
            (ANA, march(1), None, 0.3, 0, 0.3),
            (ANA, march(3), "P", 0, -1, 1),
            (BO, march(1), "Q", 8, 6, 2),
        ],
    ),
    QueryCase(
        "post_close_adjustments",
        "00:00 on the sixth is late",
        build_feed_tables(
            [
                (1, ANA, None, march(1), 8.0, parse_utc("2024-04-05 23:59:59.999999")),
                *[(2, ANA, None, march(31), -1.0, parse_utc("2024-04-06"))] * 2,
                (3, DI, None, april(1), 2.0, parse_utc("2024-04-06")),
                (4, CY, None, march(1), math.nan, parse_utc("2024-04-06")),
            ],
            [
                (1, "A", march(2), 3.0, NOON),
                (2, "A", march(2), 4.0, parse_utc("2024-06-01")),
                (3, None, march(2), 9.0, NOON),
            ],
            [(ANA, "A", "P"), (ANA, "A", "Q"), (BO, "A", None), (CY, None, "P")],
        ),
        [
            (ANA, march(1), 5, -1, 4, 2, 0),
            (BO, march(1), -3, 0, 4, 1, -7),
            (DI, april(1), 2, 0, 0, 0, 2),
        ],
    ),
]
