"""Storage interface that jobs use to read and write tables."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.tables import Table
from tillhouse.toolkit.columns import conform_to_schema

log = logging.getLogger(__name__)

Transform = Callable[[DataFrame], DataFrame]


def month_partition(table: Table) -> Column:
    """Return the partition value for a month-partitioned table: ``yyyy-MM`` or ``undated``."""
    return F.coalesce(
        F.substring(F.col(table.months_by).cast("string"), 1, 7), F.lit("undated")
    )


class TableStore(ABC):
    """Table storage with atomic writes.

    Writes with a ``batch_id`` are idempotent: a table commits each ID once, so a job retried after
    a failure skips the writes it already committed. Each table supports one writer at a time.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def read(self, table: Table) -> DataFrame:
        """Read the table, returning an empty DataFrame if it doesn't exist."""
        df = self.find(table)
        return (
            conform_to_schema(self.spark.range(0).limit(0), table.columns)
            if df is None
            else df
        )

    def read_sized(self, table: Table) -> DataFrame:
        """Read the table with accurate size statistics for join planning."""
        return self.read(table)

    def exists(self, table: Table) -> bool:
        return self.find(table) is not None

    def append(self, table: Table, df: DataFrame, batch_id: str | None = None) -> None:
        """Append ``df``, creating the table if needed."""
        self._write_once(table, df, batch_id, replace=False)

    def replace(self, table: Table, df: DataFrame, batch_id: str | None = None) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self._write_once(table, df, batch_id, replace=True)

    def revise_months(
        self, table: Table, months: Collection[str], transform: Transform
    ) -> None:
        """Apply ``transform``, which must only modify ``months`` and not change any row's month."""
        self.replace(table, transform(self.read(table)))

    def consolidate(self, table: Table, merge_fn: Transform | None = None) -> None:
        """Incrementally compact small appends. Cheap enough to call after every append.

        ``merge_fn`` is applied to the rewritten rows. Stores may leave this as a no-op.
        """

    def compact(self, table: Table) -> None:
        """Rewrite the whole table to compact small files, without changing its data."""
        self.replace(table, self.read(table).hint("rebalance"))

    def superseded(self, table: Table) -> list[str]:
        """List the directories that still contain rows removed from the table by later writes."""
        return []

    def _write_once(
        self, table: Table, df: DataFrame, batch_id: str | None, replace: bool
    ) -> None:
        if batch_id is not None and self.has_batch(table, batch_id):
            log.info("%s already holds batch %s", table.name, batch_id)
            return
        self._write(
            table,
            conform_to_schema(df, table.columns),
            batch_id or uuid4().hex,
            replace,
        )
        log.info("%s %s", "Replaced" if replace else "Appended to", table.name)

    @abstractmethod
    def has_batch(self, table: Table, batch_id: str) -> bool:
        """Return whether ``batch_id`` has been committed to the table."""

    @abstractmethod
    def find(self, table: Table) -> DataFrame | None:
        """Read the table, returning None if it doesn't exist."""

    @abstractmethod
    def _write(self, table: Table, df: DataFrame, batch_id: str, replace: bool) -> None:
        """Commit the data and its batch ID atomically."""
