"""Helpers for comparing query results as multisets of rows."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa

from waybill.sources.tables import TABLE_SCHEMAS, get_table_location

# Whitespace, escaping and key order are unspecified in these columns, so compare them as parsed JSON.
_JSON_COLUMNS = ("value_json", "batch_json")


def run_duckdb_query(sql: str, folder: str) -> tuple[list[str], list[dict]]:
    """Run a DuckDB query over the tables in ``folder`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{get_table_location(folder, name)}'"
            )
        result = connection.sql(sql)
        return list(result.columns), [
            dict(zip(result.columns, row)) for row in result.fetchall()
        ]


def assert_same_rows(actual: pa.Table, expected: Iterable[dict]) -> None:
    """Assert that the rows match, ignoring row order and any extra columns in ``expected``."""
    actual_counts, expected_counts = (
        _count_rows(rows, actual.column_names)
        for rows in (actual.to_pylist(), expected)
    )
    unexpected = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    if unexpected or missing:
        raise AssertionError(
            f"of {expected_counts.total()} rows of {actual.column_names}\n"
            f"{missing.total()} are missing, such as {_format_sample_rows(missing)}\n"
            f"{unexpected.total()} are unexpected, such as {_format_sample_rows(unexpected)}"
        )


def _count_rows(rows: Iterable[dict], columns: Sequence[str]) -> Counter:
    return Counter(
        tuple(_normalize_value(name, row[name]) for name in columns) for row in rows
    )


def _normalize_value(column_name: str, value):
    if column_name in _JSON_COLUMNS:
        return json.dumps(
            json.loads(value) if isinstance(value, str) else value, sort_keys=True
        )
    return round(value, 6) if isinstance(value, float) else value


def _format_sample_rows(rows: Counter) -> list[str]:
    return sorted(repr(row)[:240] for row in rows)[:3]
