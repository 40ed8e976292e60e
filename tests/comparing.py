"""Compare Spark results with DuckDB's."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable, Mapping, Sequence

import duckdb
import pytest
from pyspark.sql import DataFrame

from tillhouse.tables import (
    BRONZE,
    FILE_ARCHIVE,
    INGESTION_LOG,
    INGESTION_STATE,
    STAR_TABLES,
)

STORED_TABLES = (BRONZE, FILE_ARCHIVE, INGESTION_LOG, INGESTION_STATE, *STAR_TABLES)

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect(config={"threads": 2})
    for table in STORED_TABLES:
        path = f"{data_dir}/{table.name}.parquet"
        file_glob = f"{path}/*.parquet" if os.path.isdir(path) else path
        connection.read_parquet(file_glob).create_view(table.name)
    return connection


def parametrize_queries(sql_by_query: Mapping[Callable, str]) -> pytest.MarkDecorator:
    """Parametrize a test over each ``query`` and its equivalent SQL ``statement``."""
    names = [query.__name__ for query in sql_by_query]
    return pytest.mark.parametrize(
        ("query", "statement"), list(sql_by_query.items()), ids=names
    )


def assert_matches(
    actual_df: DataFrame, expected: duckdb.DuckDBPyRelation, ordered=False
) -> None:
    """Assert that schemas and rows match, allowing for floating-point error in sums."""
    expected_types = [_SPARK_TYPES[str(dtype)] for dtype in expected.types]
    assert actual_df.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(actual_df.collect(), expected.fetchall(), ordered)


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], ordered=False
):
    actual, expected = list(actual), list(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_equal, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-8)
    return actual == expected
