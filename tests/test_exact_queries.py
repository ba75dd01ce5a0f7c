"""Check every deterministic query against its reference SQL or a brute-force implementation."""

from __future__ import annotations

import pytest

from tests.support import brute_force
from tests.support.compare import assert_same_rows, run_duckdb_query
from tests.support.runs import AWKWARD, EMPTY, SHARED, Run
from waybill.queries import (
    audits_sql,
    operations,
    operations_sql,
    sending_sql,
    sessions_sql,
    streams_sql,
    verification_sql,
    wire_sql,
)
from waybill.queries.catalog import all_queries

QUERIES = list(all_queries().values())
SQL_STATEMENTS = {
    name.lower(): sql
    for module in (
        streams_sql,
        sending_sql,
        wire_sql,
        sessions_sql,
        verification_sql,
        audits_sql,
        operations_sql,
    )
    for name, sql in vars(module).items()
    if name.isupper()
}


def build_query_runs(has_reference) -> list[Run]:
    return [
        Run(query, dataset)
        for query in QUERIES
        if has_reference(query.__name__)
        for dataset in (AWKWARD, SHARED)
    ]


@pytest.mark.parametrize(
    "run", build_query_runs(lambda name: hasattr(brute_force, name))
)
def test_matches_brute_force(run, results):
    expected = list(getattr(brute_force, run.query.__name__)(results.folder(run)))
    assert (
        expected or run.tables != AWKWARD
    ), "the made-up tables should give every query something to find"
    assert_same_rows(results[run], expected)


@pytest.mark.parametrize("run", build_query_runs(SQL_STATEMENTS.__contains__))
def test_matches_reference_sql(run, results):
    columns, expected = run_duckdb_query(
        SQL_STATEMENTS[run.query.__name__], results.folder(run)
    )
    assert (
        expected or run.tables != AWKWARD
    ), "the made-up tables should give every query something to find"
    assert results[run].column_names == columns
    assert_same_rows(results[run], expected)


@pytest.mark.parametrize("run", [Run(query, EMPTY) for query in QUERIES])
def test_empty_input_returns_empty_result(run, results):
    assert results[run].num_rows == (
        15 if run.query is operations.gap_window_sweep else 0
    )
