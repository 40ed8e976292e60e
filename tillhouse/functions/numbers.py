"""Numeric parsing for raw source strings."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark casts also accept 'NaN', 'Infinity', '1d' and hexadecimal, so validate with a regex first.
_DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+(?:\.[0-9]*)? *\z"
_MAX_DOUBLE = sys.float_info.max


def parse_finite_number(text: Column, minimum: float = -_MAX_DOUBLE) -> Column:
    """Parse ``text`` as a double; null if malformed, infinite or below ``minimum``."""
    number = text.try_cast("double")
    return F.when(
        text.rlike(_DECIMAL_PATTERN) & number.between(minimum, _MAX_DOUBLE), number
    )


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse the integer part of ``text``; null if malformed or out of range for ``data_type``."""
    return F.when(
        text.rlike(_INTEGER_PATTERN),
        F.substring_index(text, ".", 1).try_cast(data_type),
    )


def parse_signed_price(text: Column) -> Column:
    """Parse a raw price, allowing comma thousands separators and negative values."""
    return parse_finite_number(F.replace(text.cast("string"), F.lit(",")))


def usable_price(text: Column) -> Column:
    """Parse a raw price; null if malformed or negative."""
    return parse_finite_number(F.replace(text.cast("string"), F.lit(",")), minimum=0.0)


def order_total(text: Column) -> Column:
    """Parse an order total to two decimals. Refunds stay negative; values with commas are null."""
    return F.round(parse_finite_number(text.cast("string")), 2)


def percentage(part: Column, total: Column) -> Column:
    """Return the percentage to two decimals, using integer arithmetic to round ties exactly."""
    return F.call_function("div", part * 20_000 + total, total * 2) / 100
