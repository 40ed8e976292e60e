"""Helpers for normalizing columns and conforming DataFrames to a target schema."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def normalize_names(df: DataFrame) -> DataFrame:
    """Trim and lowercase column names."""
    names = [name.strip().lower() for name in df.columns]
    return df if names == df.columns else df.toDF(*names)


def cast_void_columns(
    df: DataFrame, schema: Mapping[str, str] | None = None
) -> DataFrame:
    """Cast void columns, which can't be stored, to their type in ``schema`` (default: string)."""
    void_cols = [name for name, dtype in df.dtypes if dtype == "void"]
    if not void_cols:
        return df
    dtypes = schema or {}
    return df.withColumns(
        {name: F.lit(None).cast(dtypes.get(name, "string")) for name in void_cols}
    )


def fill_nulls(df: DataFrame, columns: Iterable[str], placeholder: str) -> DataFrame:
    """Fill nulls with 0 in numeric columns and ``placeholder`` in others. Skip missing columns."""
    target_cols = set(columns)
    fill_values = {
        field.name: 0 if isinstance(field.dataType, NumericType) else placeholder
        for field in df.schema
        if field.name in target_cols
    }
    return df.fillna(fill_values) if fill_values else df


def conform_to_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Select, order and cast columns to match ``schema``, adding missing columns as nulls."""
    if df.dtypes == list(schema.items()):
        return df
    quoted_cols = {name: f"`{name}`" for name in df.columns}
    return df.selectExpr(
        *[
            f"CAST({quoted_cols.get(name, 'NULL')} AS {dtype}) `{name}`"
            for name, dtype in schema.items()
        ]
    )


def align_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select ``names`` with their existing types, adding missing columns as null strings."""
    dtypes = dict(df.dtypes)
    return conform_to_schema(df, {name: dtypes.get(name, "string") for name in names})


def existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the ``names`` that are columns of ``df``, in the order given."""
    columns = set(df.columns)
    return [name for name in names if name in columns]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
