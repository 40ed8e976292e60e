"""Standardise bronze rows: one rule per column, all applied in one projection."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.contacts import extract_fixed_width_digits
from tillhouse.functions.dates import to_date_key, order_timestamp, timestamp_literal
from tillhouse.functions.numbers import usable_price
from tillhouse.operators.rules import AGE_RANGE, RATING_RANGE
from tillhouse.tables import BRONZE
from tillhouse.toolkit.columns import (
    normalize_names,
    existing_columns,
    cast_void_columns,
)

Cleaner = Callable[[Column], Column]

UNKNOWN_CUSTOMER = "Unknown_Customer"

# Per-column mappings from the shops' source values to canonical warehouse values.
VALUE_MAPPINGS = {
    "gender": {"U": "Unknown"},
    "income": {"Med": "Medium"},
    "payment_method": {"GPay": "Other"},
}


def _fill_null(default: str, *null_values: str) -> Cleaner:
    return lambda value: F.when(
        value.isNull() | value.isin(list(null_values)), default
    ).otherwise(value)


def _fill_blank(default: str) -> Cleaner:
    def clean(value: Column) -> Column:
        text = value.cast("string")
        return F.when(F.trim(text) != "", text).otherwise(default)

    return clean


def _map_values(name: str, if_null: str | None = None) -> Cleaner:
    def clean(value: Column) -> Column:
        replacements = [
            F.when(value == old, new) for old, new in VALUE_MAPPINGS[name].items()
        ]
        return F.coalesce(*replacements, value, F.lit(if_null))

    return clean


def _replace_out_of_range(bounds: tuple[int, int], otherwise: int | None) -> Cleaner:
    return lambda value: F.when(value.between(*bounds), value).otherwise(otherwise)


# Cleaning rules with the warehouse's default values and field widths, in source column order.
CLEANERS: dict[str, Cleaner] = {
    "customer_id": _fill_blank(UNKNOWN_CUSTOMER),
    "phone": lambda phone: extract_fixed_width_digits(phone, 10),
    "zipcode": lambda zipcode: extract_fixed_width_digits(zipcode, 6),
    "age": _replace_out_of_range(AGE_RANGE, otherwise=None),
    "gender": _map_values("gender", if_null="Unknown"),
    "income": _map_values("income"),
    "customer_segment": _fill_null("Unknown"),
    "amount": usable_price,
    "product_category": _fill_null("Misc", ""),
    "product_brand": _fill_null("Unknown Brand"),
    "feedback": _fill_null("No Feedback"),
    "payment_method": _map_values("payment_method"),
    "ratings": _replace_out_of_range(RATING_RANGE, otherwise=0),
    "products": _fill_blank("Unknown_Product"),
}


def clean_column(name: str) -> Column:
    """Return the cleaning expression for the bronze column ``name``."""
    return CLEANERS[name](F.col(name))


def parse_order_dates(df: DataFrame) -> DataFrame:
    """Derive ``date_raw``, ``transaction_ts`` and ``date_id`` from the ``date`` column.

    If that column is missing, ``transaction_ts`` is null and ``date_raw`` is not added.
    """
    if "date" in df.columns:
        df = df.withColumn("date_raw", F.trim(F.col("date").cast("string")))
        timestamp = order_timestamp(F.col("date_raw"))
    else:
        timestamp = timestamp_literal(None)
    parsed = df.withColumn("transaction_ts", timestamp)
    return parsed.withColumn("date_id", to_date_key(F.col("transaction_ts")))


def standardize_columns(bronze: DataFrame) -> DataFrame:
    """Normalise column names and cast void columns, leaving values unchanged."""
    return cast_void_columns(normalize_names(bronze), BRONZE.columns)


def clean(bronze: DataFrame) -> DataFrame:
    """Apply the cleaning rules without dropping rows. Rules for missing columns are skipped."""
    df = standardize_columns(bronze)
    df = df.withColumns(
        {name: clean_column(name) for name in existing_columns(df, CLEANERS)}
    )
    return parse_order_dates(df)
