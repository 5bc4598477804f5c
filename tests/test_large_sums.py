"""Check that sums of valid hours stay exact beyond the 64-bit range, with ANSI mode on or off."""

import pytest

from crosstally.plans.catalog import discover_queries
from tests.support import example
from tests.support.build import (
    parse_utc,
    make_mapping_rows,
    make_primary_sheet,
    make_request,
    make_secondary_sheet,
    write_tables,
)
from tests.support.compare import assert_same_rows
from tests.support.example import ANA, BO, MARCH_1

QUERIES = discover_queries()
MOST, TENFOLD = 999_999_999_999, 9_999_999_999_990

# Ana has ten maximum-value cells on each side. Bo has one such cell and ten duplicate mapping rows.
PRIMARY = make_primary_sheet(
    1, ["2024-03-01"], [["Ana", ANA, str(MOST)]] * 10 + [["Bo", BO, "0"]]
)
SECONDARY = make_secondary_sheet(
    2,
    ["Name", "01-Mar"],
    [["A", str(MOST)]] * 10 + [["A", "0.000001"], ["B", str(MOST)]],
)
LINES = [(ANA, "A", "P")] + [(BO, "B", "P")] * 10
DETAIL = [(MARCH_1, ANA, "Ana", "A", "P", TENFOLD, TENFOLD, -0.000001)]
DETAIL += [(MARCH_1, BO, "Bo", "B", "P", 0, TENFOLD, -TENFOLD)] * 10
SUMMARY = [
    (ANA, "Ana", [], [], TENFOLD, TENFOLD, 0, "P"),
    (BO, "Bo", [], ["01"], 0, 10 * TENFOLD, -10 * TENFOLD, "P"),
]


@pytest.fixture(params=["true", "false"])
def folder(request, configure, tmp_path):
    configure({"spark.sql.ansi.enabled": request.param})
    return tmp_path


@pytest.mark.parametrize(
    ("query", "large", "sound"),
    [
        ("compare_requests", DETAIL, example.EXPECTED_DETAIL),
        ("stream_request_reports", SUMMARY, example.EXPECTED_SUMMARY),
    ],
)
def test_request_with_large_sums_does_not_block_other_requests(
    spark, folder, query, large, sound
):
    requests = [
        make_request(1, PRIMARY, SECONDARY, LINES),
        make_request(2, example.PRIMARY, example.SECONDARY, example.MAPPING_ROWS),
    ]
    expected = [(1, *row) for row in large] + [(2, *row) for row in sound]
    assert_same_rows(
        QUERIES[query](spark, write_tables(folder, request_files=requests)), expected
    )


def test_streamed_entries_sum_without_overflow(spark, folder):
    entry_fields = (MARCH_1, float(MOST), parse_utc("2024-03-01"))
    primary = [(entry_id, ANA, "Ana", *entry_fields) for entry_id in range(10)]
    secondary = [
        (entry_id, alias, *entry_fields) for entry_id, alias in enumerate("AAAAAAAAAAB")
    ]
    secondary.append((11, "A", MARCH_1, 0.000001, parse_utc("2024-03-01")))
    write_tables(
        folder,
        primary_entries=primary,
        secondary_entries=secondary,
        identity_map=make_mapping_rows(LINES),
    )
    expected = [
        (ANA, MARCH_1, "P", TENFOLD, TENFOLD, -0.000001),
        (BO, MARCH_1, "P", 0, TENFOLD, -TENFOLD),
    ]
    assert_same_rows(QUERIES["stream_reconcile_entries"](spark, folder), expected)
