"""The five append-only dimensions. Existing members keep their surrogate keys and attributes."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import utc_now
from tillhouse.tables import (
    CUSTOMERS,
    DATES,
    PAYMENTS,
    PRODUCT_COLUMNS,
    PRODUCTS,
    SHIPPING,
    Table,
)
from tillhouse.toolkit.columns import conform_to_schema, fill_nulls, existing_columns
from tillhouse.toolkit.ordering import first_per_key, number_rows
from tillhouse.toolkit.scratch import materialize
from tillhouse.toolkit.sieve import apply_bloom_filter

# Default value for null string attributes.
UNKNOWN = "unknown"

# Lookback period for the date dimension when a load has no transaction dates.
DEFAULT_CALENDAR_SPAN = timedelta(days=5 * 365)


@dataclass(frozen=True)
class Dimension:
    """A dimension table, its keys, and the function that extracts its members from silver rows."""

    name: str
    table: Table
    key: str
    fact_key: str
    natural_key: tuple[str, ...]
    members_in: Callable[[DataFrame], DataFrame]

    def can_load(self, silver: DataFrame) -> bool:
        """Return whether ``silver`` has the natural key columns. The date dimension needs none."""
        return self.table is DATES or set(self.natural_key) <= set(silver.columns)

    def new_members(self, silver: DataFrame, existing: DataFrame) -> DataFrame:
        """Return the members missing from ``existing``, with new surrogate keys.

        Keys are assigned in natural key order, continuing from the current maximum.
        """
        key_columns = list(self.natural_key)
        new_rows = self._unseen(silver, existing.select(key_columns))
        max_key = existing.selectExpr(f"coalesce(max({self.key}), 0)").scalar()
        numbered = number_rows(new_rows, key_columns, self.key)
        keyed = numbered.withColumn(self.key, F.col(self.key) + max_key)
        return conform_to_schema(keyed, self.table.columns)

    def keys(self, existing: DataFrame) -> DataFrame:
        """Map each natural key to its surrogate key, using the smallest if there are duplicates."""
        return existing.groupBy(*self.natural_key).agg(
            F.min(self.key).alias(self.fact_key)
        )

    def _unseen(self, silver: DataFrame, existing_keys: DataFrame) -> DataFrame:
        """Return the members whose natural key is not in ``existing_keys``.

        Customer rows are wide, so ids are anti-joined first to avoid shuffling existing customers.
        """
        if self.table is not CUSTOMERS:
            return self.members_in(silver).join(
                existing_keys, existing_keys.columns, "left_anti"
            )
        [join_key] = self.natural_key
        member_id = F.coalesce(F.col(join_key).cast("string"), F.lit(UNKNOWN))
        ids = silver.select(member_id.alias(join_key)).distinct()
        new_ids = materialize(ids.join(existing_keys, join_key, "left_anti"), "new-ids")
        return self.members_in(apply_bloom_filter(silver, new_ids, member_id)).join(
            new_ids, join_key, "semi"
        )


def _extract_customers(silver: DataFrame) -> DataFrame:
    """Return each customer's attributes from their latest transaction."""
    attributes = {
        name: dtype
        for name, dtype in CUSTOMERS.columns.items()
        if name != "customer_key"
    }
    latest = first_per_key(
        silver.select(
            "transaction_date", "transaction_id", *existing_columns(silver, attributes)
        ),
        ["customer_id"],
        [F.desc_nulls_last("transaction_date"), F.desc("transaction_id")],
    )
    return fill_nulls(conform_to_schema(latest, attributes), attributes, UNKNOWN)


def _extract_products(silver: DataFrame) -> DataFrame:
    return silver.select(*PRODUCT_COLUMNS).fillna(UNKNOWN).distinct()


def _extract_payments(silver: DataFrame) -> DataFrame:
    payments = silver.filter("payment_method IS NOT NULL")
    return payments.select("payment_method", "order_status").fillna(UNKNOWN).distinct()


def _extract_shipping_methods(silver: DataFrame) -> DataFrame:
    return silver.select("shipping_method").dropna().distinct()


def _generate_dates(silver: DataFrame) -> DataFrame:
    """Generate one row per day from the earliest transaction date to the latest.

    The row count is bounded because years are limited to four digits.
    """
    today = utc_now().date()
    transaction_date = F.col("transaction_date").cast("date")
    date_range = silver.agg(
        F.coalesce(F.min(transaction_date), F.lit(today - DEFAULT_CALENDAR_SPAN)).alias(
            "first_day"
        ),
        F.coalesce(F.max(transaction_date), F.lit(today)).alias("last_day"),
    )
    offsets = date_range.selectExpr(
        "first_day", "explode(sequence(0, datediff(last_day, first_day))) n"
    )
    return offsets.selectExpr("date_add(first_day, n) AS date").selectExpr(
        "date",
        "year(date) AS year",
        "month(date) AS month",
        "day(date) AS day",
        "dayofweek(date) AS day_of_week",
    )


CUSTOMER = Dimension(
    name="customer",
    table=CUSTOMERS,
    key="customer_key",
    fact_key="customer_key",
    natural_key=("customer_id",),
    members_in=_extract_customers,
)
PRODUCT = Dimension(
    name="product",
    table=PRODUCTS,
    key="product_key",
    fact_key="product_key",
    natural_key=PRODUCT_COLUMNS,
    members_in=_extract_products,
)
PAYMENT = Dimension(
    name="payment",
    table=PAYMENTS,
    key="payment_id",
    fact_key="payment_id",
    natural_key=("payment_method", "order_status"),
    members_in=_extract_payments,
)
SHIPPING_METHOD = Dimension(
    name="shipping",
    table=SHIPPING,
    key="shipping_id",
    fact_key="shipping_id",
    natural_key=("shipping_method",),
    members_in=_extract_shipping_methods,
)
DATE = Dimension(
    name="date",
    table=DATES,
    key="date_key",
    fact_key="date_id",
    natural_key=("date",),
    members_in=_generate_dates,
)

# Join customers last: only that join may shuffle, and by then keys replace the other text columns.
DIMENSIONS = (PRODUCT, PAYMENT, SHIPPING_METHOD, DATE, CUSTOMER)
