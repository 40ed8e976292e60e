"""Normalization of phone numbers, postal codes and email addresses."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def extract_digits(text: Column) -> Column:
    return F.regexp_replace(text.cast("string"), "[^0-9]+", "")


def extract_fixed_width_digits(text: Column, width: int) -> Column:
    """Extract the digits of ``text``, left-padded with zeros or truncated to ``width``."""
    return F.lpad(extract_digits(text), width, "0")


def email_key(email: Column) -> Column:
    """Return ``email`` trimmed and ASCII-lowercased as a match key, or null if it has no ``@``."""
    return F.when(
        email.contains("@"),
        F.translate(F.trim(email), ascii_uppercase, ascii_lowercase),
    )


def phone_key(phone: Column) -> Column:
    """Return the digits of ``phone`` as a match key, or null if not ten digits or all zeros."""
    return F.regexp_substr(extract_digits(phone), F.lit(r"\A(?!0{10})[0-9]{10}\z"))
