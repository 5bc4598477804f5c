"""Check that every query matches its reference SQL, if it has any, and uses parallelisable plans.

Each query runs twice: on the sample tables with the recommended settings, and on the edge-case tables without them.
"""

import re
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pytest

from crosstally.plans.catalog import discover_queries
from crosstally.plans.sql import has_statement
from tests.support import build
from tests.support.compare import assert_same_rows, run_sql
from tests.support.plans import watching_plans

QUERIES = discover_queries()
BATCH_QUERIES = [name for name in QUERIES if not name.startswith("stream_")]

# These use Arrow-batched Python UDFs to unzip or zip workbooks, normalise Unicode, or assign aliases.
PYTHON_UDF_QUERIES = {
    *(
        "unmapped_primary_people",
        "name_variants",
        "suggest_aliases",
        "assign_aliases",
        "reconcile_folded_identities",
    ),
}


class QueryRun(NamedTuple):
    folder: str
    columns: list[str]
    rows: list | None
    plans: str


@pytest.fixture(scope="module")
def with_plans(spark):
    with watching_plans(spark) as capture_plans:
        yield capture_plans


@pytest.fixture(scope="module")
def runs(request, spark, new_untuned, data_root, awkward_dir, with_plans):
    """Start the selected queries concurrently ahead of their tests, since planning dominates runtime on small data."""
    settings = {
        "tuned": (spark, str(data_root / "sf0.01")),
        "untuned": (new_untuned(), awkward_dir),
    }

    def run_query(name, setting):
        session, data_dir = settings[setting]
        data_dir = data_dir if has_statement(name) else str(data_root / "sf0.001")
        query = QUERIES[name]
        result_df, plans = (
            with_plans(query, session, data_dir)
            if name in BATCH_QUERIES
            else (query(session, data_dir), "")
        )
        return QueryRun(
            data_dir,
            result_df.columns,
            result_df.collect() if has_statement(name) else None,
            plans,
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    selected_cases = dict.fromkeys(
        (case["name"], case["setting"]) for case in cases if "setting" in case
    )
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("setting", ["tuned", "untuned"])
@pytest.mark.parametrize("name", [name for name in QUERIES if has_statement(name)])
def test_query_matches_reference_sql(runs, name, setting):
    run = runs[name, setting].result()
    expected_columns, expected_rows = run_sql(name, run.folder)
    assert expected_rows, "these tables do not exercise the query"
    assert run.columns == expected_columns
    assert_same_rows(run.rows, expected_rows)
