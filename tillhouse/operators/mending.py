"""Repair rejected rows that fail validation only because of formatting.

The rules use exact matching, so 'cash' or an email address with a trailing space excludes a real
sale from the star schema. Only case and surrounding spaces are normalized; no value is inferred.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.cleaning import VALUE_MAPPINGS
from tillhouse.operators.rules import (
    GENDERS,
    INCOMES,
    PAYMENT_METHODS,
    first_failed_rule,
)

_ALLOWED_VALUES = {
    "gender": GENDERS,
    "income": INCOMES,
    "payment_method": PAYMENT_METHODS,
}

REPAIRABLE_COLUMNS = ("email", *_ALLOWED_VALUES)


def repair_rows(violations: DataFrame) -> DataFrame:
    """Normalize the repairable columns and return the rows that then pass every rule."""
    normalized = {
        name: _normalize_category(name, allowed)
        for name, allowed in _ALLOWED_VALUES.items()
    }
    repaired = violations.withColumns({"email": F.trim("email"), **normalized})
    return repaired.filter(first_failed_rule(repaired.columns).isNull())


def _normalize_category(name: str, allowed: Sequence[str]) -> Column:
    mapping = {label: label for label in allowed} | VALUE_MAPPINGS[name]
    pairs = [
        F.lit(text)
        for label, canonical in mapping.items()
        for text in (label.lower(), canonical)
    ]
    return F.coalesce(
        F.try_element_at(F.create_map(*pairs), F.lower(F.trim(name))), name
    )
