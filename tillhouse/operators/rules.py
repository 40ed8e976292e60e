"""Business rules that a transaction must pass to be loaded into the star schema."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values accepted by the business. Ranges are inclusive.
AGE_RANGE = (10, 100)
RATING_RANGE = (1, 5)
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
GENDERS = ("Male", "Female", "Unknown")
INCOMES = ("Low", "Medium", "High")
PAYMENT_METHODS = ("Credit Card", "Debit Card", "Cash", "PayPal", "Other")


@dataclass(frozen=True)
class Rule:
    column: str
    accepts: Callable[[Column], Column]

    def broken(self) -> Column:
        """Return true where the rule fails. Null input yields null and is not a violation."""
        return ~self.accepts(F.col(self.column))


# Keyed by error reason, in evaluation order.
RULES = {
    "invalid_age": Rule("age", lambda age: age.between(*AGE_RANGE)),
    "negative_amounts": Rule("amount", lambda amount: amount >= 0),
    "invalid_ratings": Rule("ratings", lambda rating: rating.between(*RATING_RANGE)),
    "invalid_email": Rule("email", lambda email: email.rlike(rf"\A{EMAIL_PATTERN}\z")),
    "invalid_gender": Rule("gender", lambda gender: gender.isin(*GENDERS)),
    "invalid_income": Rule("income", lambda income: income.isin(*INCOMES)),
    "invalid_payment": Rule(
        "payment_method", lambda method: method.isin(*PAYMENT_METHODS)
    ),
}

RULED_COLUMNS = tuple(rule.column for rule in RULES.values())


def first_failed_rule(columns: Collection[str]) -> Column:
    """Return the name of a row's first failed rule, or null. Only rules on ``columns`` apply."""
    checks = [
        F.when(rule.broken(), name)
        for name, rule in RULES.items()
        if rule.column in columns
    ]
    return F.coalesce(*checks, F.lit(None).cast("string"))
