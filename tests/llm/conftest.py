"""Shared corpus fixtures for the text operator tests."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame

from tests.llm.corpus import DOCUMENTS_SCHEMA, make_edge_case_rows, table
from tillhouse.llm.queries import read_table


@pytest.fixture(scope="session")
def sample_docs(spark, sample_dir) -> DataFrame:
    return read_table(spark, sample_dir, "documents")


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    return table(spark, make_edge_case_rows(), DOCUMENTS_SCHEMA)


@pytest.fixture(scope="session")
def empty_docs(spark) -> DataFrame:
    return table(spark, [], DOCUMENTS_SCHEMA)


@pytest.fixture(params=["sample", "odd", "empty"])
def docs(request) -> DataFrame:
    """Provide each corpus that all operators must handle. Edge cases use large-table code paths."""
    if request.param == "odd":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_docs")
