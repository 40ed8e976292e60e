"""Shared storage locations and DataFrame access to the star schema."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.sources.parquet_store import ParquetStore, DryRunStore, read_table
from tillhouse.sources.store import TableStore
from tillhouse.tables import (
    CUSTOMERS,
    DATES,
    FACTS,
    PAYMENTS,
    PRODUCTS,
    SHIPPING,
    STAR_TABLES,
    Table,
)
from tillhouse.toolkit.scratch import materialize, scratch_folder
from tillhouse.toolkit.skew import join_lookup

_AGGREGATE_EXPRS = {
    "orders": "count(*)",
    "orders_with_status": "count(order_status)",
    "sales": "sum(total_amount)",
    "spend": "sum(amount)",
    "rated_orders": "count(ratings)",
    "rating_points": "sum(ratings)",
    "last_purchase": "max(transaction_date)",
}


@dataclass(frozen=True)
class Warehouse:
    """Storage locations for tables, quarantined data and data quality reports."""

    tables: TableStore
    quarantine: TableStore
    report_dir: str

    @property
    def spark(self) -> SparkSession:
        return self.tables.spark

    @classmethod
    def at(
        cls, spark: SparkSession, root: str, store: TableStore | None = None
    ) -> Warehouse:
        """Create a warehouse under ``root``, optionally with a separate ``store`` for tables."""
        return cls(
            tables=store or ParquetStore(spark, f"{root}/tables"),
            quarantine=ParquetStore(spark, f"{root}/quarantine"),
            report_dir=f"{root}/quality",
        )

    @classmethod
    def trial(cls, spark: SparkSession, data_dir: str, *tables: Table) -> Warehouse:
        """Create a dry-run warehouse in scratch space, seeded with ``tables`` from ``data_dir``."""
        store = DryRunStore(ParquetStore(spark, data_dir), tables)
        return cls.at(spark, scratch_folder(spark, "warehouse").path, store)


class Star:
    """The fact table and its five dimensions. Each is opened lazily and memoized."""

    def __init__(self, read_fn: Callable[[Table], DataFrame]):
        self.table = cache(read_fn)
        self._kept_totals: dict[tuple[str, ...], DataFrame] = {}

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> Star:
        return cls(lambda table: read_table(spark, data_dir, table))

    @classmethod
    def in_store(cls, store: TableStore) -> Star:
        return cls(
            lambda table: (
                store.read(table) if table is FACTS else store.read_sized(table)
            )
        )

    @property
    def facts(self) -> DataFrame:
        return self.table(FACTS)

    @property
    def customers(self) -> DataFrame:
        return self.table(CUSTOMERS)

    @property
    def products(self) -> DataFrame:
        return self.table(PRODUCTS)

    @property
    def payments(self) -> DataFrame:
        return self.table(PAYMENTS)

    @property
    def shipping(self) -> DataFrame:
        return self.table(SHIPPING)

    @property
    def calendar(self) -> DataFrame:
        """The date dimension, with its key renamed to match the fact table's foreign key."""
        return self.table(DATES).withColumnRenamed("date_key", "date_id")

    def totals_by(self, *grain: str) -> DataFrame:
        """Aggregate the fact table by the ``grain`` columns.

        Pre-aggregating keeps hot keys from skewing a subsequent dimension join.
        """
        if grain in self._kept_totals:
            return self._kept_totals[grain]
        agg_exprs = [
            F.expr(f"{expr} AS {name}") for name, expr in _AGGREGATE_EXPRS.items()
        ]
        return self.facts.groupBy(*grain).agg(*agg_exprs)

    def keep_totals_by(self, *grain: str) -> None:
        """Materialize the aggregates at ``grain`` so later uses share one fact table scan."""
        self._kept_totals[grain] = materialize(self.totals_by(*grain), "totals")

    def facts_with_customer(self, *attributes: str, where: str = "true") -> DataFrame:
        """Filter the facts by ``where`` and inner join the given customer attributes."""
        customers_df = self.customers.select("customer_key", *attributes)
        return join_lookup(self.facts.filter(where), customers_df, ["customer_key"])

    def facts_with_product(self, *attributes: str, where: str = "true") -> DataFrame:
        """Filter the facts by ``where`` and inner join the given product attributes."""
        products_df = self.products.select("product_key", *attributes)
        return join_lookup(self.facts.filter(where), products_df, ["product_key"])

    def register_views(self) -> None:
        """Register the six star schema tables as temporary views under their table names."""
        for table in STAR_TABLES:
            self.table(table).createOrReplaceTempView(table.name)
