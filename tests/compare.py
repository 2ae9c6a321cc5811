"""Helpers for comparing Spark results with the reference SQL definitions run in DuckDB."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from shelfwatch.definitions import render_sql
from shelfwatch.periods import TimeWindow
from shelfwatch.sources.schemas import SCHEMAS


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB over the tables in a folder."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def run_reference_query(
    folder: str, name: str, window: TimeWindow | None = None
) -> pa.Table:
    """Run a query's reference SQL over the given window, or over its default windows."""
    windows_sql = (
        window
        and f"SELECT TIMESTAMP '{window.start}' AS date_from, TIMESTAMP '{window.end}' AS date_to"
    )
    return run_sql(folder, render_sql(name, windows_sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floats are compared with a tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _columns(actual) == _columns(expected)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for name in expected.column_names:
        if pa.types.is_floating(expected[name].type):
            matches = np.isclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                rtol=1e-11,
                atol=1e-9,
                equal_nan=True,
            )
            matches &= (
                actual[name].is_null().to_numpy() == expected[name].is_null().to_numpy()
            )
        elif actual[name].equals(expected[name]):
            continue
        else:
            matches = np.array(
                [
                    a == b
                    for a, b in zip(
                        actual[name].to_pylist(),
                        expected[name].to_pylist(),
                        strict=True,
                    )
                ]
            )
        mismatches = np.flatnonzero(~matches)[:3]
        assert (
            not mismatches.size
        ), f"{name}: {actual.take(mismatches).to_pylist()} instead of {expected.take(mismatches).to_pylist()}"


def _columns(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]


def _sort_rows(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


class ParallelCheckRunner:
    """Runs one check per selected case of a parametrised test, concurrently in a thread pool.

    On small data a query mostly waits for Spark to plan its stages, which leaves nearly all cores idle.
    """

    def __init__(
        self, request: pytest.FixtureRequest, test_name: str, check: Callable[..., None]
    ) -> None:
        selected = [
            item for item in request.session.items if item.originalname == test_name
        ]
        self._pool = ThreadPoolExecutor(max_workers=6)
        self._outcomes = {
            item.nodeid: self._pool.submit(check, **item.callspec.params)
            for item in selected
        }

    def wait_for(self, request: pytest.FixtureRequest) -> None:
        """Wait for the requesting test's check to finish, and re-raise any exception."""
        self._outcomes[request.node.nodeid].result()

    def close(self) -> None:
        self._pool.shutdown(cancel_futures=True)
