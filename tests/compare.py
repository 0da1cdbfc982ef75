"""Result comparison helpers that ignore row order, allow a small float tolerance and treat NaNs as equal."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from deskwatch.plans.catalog import PLANS
from deskwatch.plans.duckdb_sql import load_duckdb_sql

TABLES = (
    "envelopes",
    "envelope_replays",
    "snapshot_records",
    "trade_records",
    "instrument_records",
    "instrument_json",
)


def run_sql(
    statement: str, data_dir: str | Path, tables: Iterable[str] = TABLES
) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in tables:
            path = Path(data_dir, f"{name}.parquet")
            conn.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(name)
        return conn.sql(statement).to_arrow_table()


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def collect_rows(result: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Collect the rows as nested tuples, with timestamps as naive UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return [
        _normalize_value(row)
        for row in (result.to_pylist() if isinstance(result, pa.Table) else result)
    ]


def _flatten_values(value) -> list:
    return (
        [leaf for element in value for leaf in _flatten_values(element)]
        if isinstance(value, tuple)
        else [value]
    )


def _sort_key(row: tuple) -> tuple:
    """Return a key that sorts by non-float values first, so rounding differences cannot misalign rows."""
    leaves = _flatten_values(row)
    float_keys = [
        (1, 0.0) if math.isnan(leaf) else (0, leaf)
        for leaf in leaves
        if isinstance(leaf, float)
    ]
    return [
        "" if isinstance(leaf, float) else repr(leaf) for leaf in leaves
    ], float_keys


def _values_equal(left, right) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-10) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual, expected) -> None:
    actual, expected = (
        sorted(collect_rows(result), key=_sort_key) for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _values_equal(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}, of {len(actual)} and {len(expected)} rows"
    assert len(actual) == len(
        expected
    ), f"unmatched: {(actual[len(expected):] + expected[len(actual):])[:3]}"


def assert_matches_sql(result: DataFrame, plan_name: str, data_dir: str | Path) -> int:
    """Assert that the columns and rows match the plan's reference SQL, and return the row count."""
    expected = run_sql(load_duckdb_sql(PLANS[plan_name]), data_dir)
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)
    return len(expected)
