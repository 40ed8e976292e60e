"""Keyed merge-on-read tables maintained by streaming queries.

Each micro-batch appends only the keys it changed, so its cost scales with the batch rather than
the table. ``read`` merges each key's rows into one. Between batches the stream compacts recent
appends to limit the number of rows per key, and ``compact`` does the same for the whole table.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.audits.values import quality_issue_conditions
from tillhouse.functions.segments import loyalty_by_orders
from tillhouse.operators.cleaning import clean
from tillhouse.operators.screening import get_latest_versions, version_order
from tillhouse.sources.store import TableStore
from tillhouse.streaming import runner
from tillhouse.tables import (
    BRONZE,
    CATEGORY_SALES,
    CUSTOMER_LOYALTY,
    DAILY_QUALITY,
    FACTS,
    LATEST_TRANSACTIONS,
    PRODUCTS,
    Table,
)
from tillhouse.toolkit.ordering import first_per_key
from tillhouse.toolkit.skew import join_lookup

# Alert when more than 1 in N of a day's rows have a data quality issue.
ALERT_RATE_DENOMINATOR = 10


class LiveTable(ABC):
    """A ``table`` updated incrementally from the rows appended to its ``source``."""

    source: Table
    table: Table

    def start(
        self,
        stream_df: DataFrame,
        store: TableStore,
        checkpoint_dir: str,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start a streaming query that updates the table from ``stream_df``."""

        def process_batch(batch_df: DataFrame, batch_id: str) -> None:
            self._save(batch_df, store, batch_id)
            store.consolidate(self.table, self._fold)

        return runner.start(
            self._follow(stream_df), process_batch, checkpoint_dir, trigger_interval
        )

    def compact(self, store: TableStore) -> None:
        """Rewrite the table with one row per key for faster reads. The stream must be stopped."""
        store.replace(self.table, self.read(store))

    def read(self, store: TableStore) -> DataFrame:
        """Return the current row for each key."""
        return self._fold(store.read(self.table))

    @abstractmethod
    def _fold(self, df: DataFrame) -> DataFrame:
        """Merge rows into one per key. Must be associative, as results may be merged again."""

    def _follow(self, stream_df: DataFrame) -> DataFrame:
        """Transform the source stream before its micro-batches are written."""
        return stream_df

    @abstractmethod
    def _save(self, batch_df: DataFrame, store: TableStore, batch_id: str) -> None:
        """Append one micro-batch's changes. A batch may be replayed after a failure."""


class RunningTotals(LiveTable):
    """A stateful streaming aggregation. Spark keeps totals in its state store and emits updates.

    ``counter`` names a monotonically increasing count column. It identifies the latest row for
    each key, so writing a batch twice is safe.
    """

    key: str
    counter: str

    def _fold(self, df: DataFrame) -> DataFrame:
        return first_per_key(df, [self.key], [F.desc(self.counter)])

    def _save(self, batch_df: DataFrame, store: TableStore, batch_id: str) -> None:
        # Don't skip replayed batches: Spark only commits a batch's state if its rows are consumed.
        store.append(self.table, batch_df)


class DailyQuality(RunningTotals):
    """Quality issue counts for raw bronze rows by ingestion day. State is one row per day."""

    source, table = BRONZE, DAILY_QUALITY
    key, counter = "ingestion_day", "row_count"

    def _follow(self, stream_df: DataFrame) -> DataFrame:
        issue_conditions = quality_issue_conditions()
        counts_df = stream_df.groupBy(
            F.to_date("ingestion_time").alias("ingestion_day")
        ).agg(
            F.count("*").alias("row_count"),
            *[
                F.count_if(condition).alias(name)
                for name, condition in issue_conditions.items()
            ],
            F.count_if(F.greatest(*issue_conditions.values())).alias("flawed_rows"),
        )
        return counts_df.withColumn(
            "alert", F.col("flawed_rows") * ALERT_RATE_DENOMINATOR > F.col("row_count")
        )


class CustomerLoyalty(RunningTotals):
    """Order count, total spend and loyalty segment per customer.

    The state is one small row per customer, so a large customer base needs the RocksDB state store.
    """

    source, table = FACTS, CUSTOMER_LOYALTY
    key, counter = "customer_key", "total_orders"

    def _follow(self, stream_df: DataFrame) -> DataFrame:
        total_orders = F.count("*")
        total_spend = F.sum("amount")
        return stream_df.groupBy("customer_key").agg(
            total_orders.alias("total_orders"),
            total_spend.alias("total_spend"),
            F.max("transaction_date").alias("last_purchase"),
            loyalty_by_orders(total_orders, total_spend).alias("loyalty_segment"),
        )


class CategorySales(LiveTable):
    """Orders and sales by day and product category, summed from per-batch partial aggregates.

    The product dimension is reloaded for each batch to pick up products added since startup.
    """

    source, table = FACTS, CATEGORY_SALES
    keys = ("transaction_date", "product_category")

    def _fold(self, df: DataFrame) -> DataFrame:
        agg_exprs = [F.sum(name).alias(name) for name in ("order_count", "total_sales")]
        return df.groupBy(*self.keys).agg(*agg_exprs)

    def _save(self, batch_df: DataFrame, store: TableStore, batch_id: str) -> None:
        categories_df = store.read(PRODUCTS).select("product_key", "product_category")
        totals_df = (
            join_lookup(
                batch_df.filter("transaction_date IS NOT NULL"),
                categories_df,
                ["product_key"],
            )
            .groupBy(*self.keys)
            .agg(
                F.count("*").alias("order_count"),
                F.sum("total_amount").alias("total_sales"),
            )
        )
        store.append(self.table, totals_df, batch_id)


class LatestVersions(LiveTable):
    """The latest version and bronze row count of each transaction.

    The state is as large as the data, so it lives in the table with no copy in a state store.
    """

    source, table = BRONZE, LATEST_TRANSACTIONS

    def _fold(self, df: DataFrame) -> DataFrame:
        """Keep the latest version of each transaction and sum its ``rows_seen``.

        Each write adds at most one row per transaction, so window partitions stay small.
        """
        window = Window.partitionBy("transaction_id")
        window_cols = {
            "rank": F.row_number().over(window.orderBy(*version_order(df))),
            "rows_seen": F.sum("rows_seen").over(window),
        }
        return df.withColumns(window_cols).filter("rank = 1").drop("rank")

    def _save(self, batch_df: DataFrame, store: TableStore, batch_id: str) -> None:
        counts_df = batch_df.groupBy("transaction_id").agg(
            F.count("*").alias("rows_seen")
        )
        store.append(
            self.table,
            get_latest_versions(clean(batch_df)).join(counts_df, "transaction_id"),
            batch_id,
        )


LIVE_TABLES = (LatestVersions(), DailyQuality(), CategorySales(), CustomerLoyalty())
