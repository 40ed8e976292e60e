"""Table store backed by Parquet directories."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterable, Mapping
from math import log2
from typing import NamedTuple
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tillhouse.sources.store import Transform, TableStore, month_partition
from tillhouse.tables import Table
from tillhouse.toolkit.columns import conform_to_schema
from tillhouse.toolkit.folder import Folder, literal_path
from tillhouse.toolkit.scratch import scratch_folder
from tillhouse.toolkit.skew import estimate_size_in_bytes

# Compaction merges this many same-tier commits into one, unless their total size exceeds the limit.
MERGED_AT_ONCE = 16
MAX_MERGED_BYTES = 1 << 30

# A row group is read by a single task. Small row groups let many cores read even a single-file
# commit in parallel, and a streaming micro-batch may contain only that file.
SPLITTABLE_WRITE_OPTIONS = {"parquet.block.size": 8 << 20}

_WRITE, _MONTH = "write", "in_month"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a Parquet table from ``data_dir``, raising ``FileNotFoundError`` if it is missing."""
    df = ParquetStore(spark, data_dir).find(table)
    if df is None:
        raise FileNotFoundError(f"There is no table {table.name} in {data_dir}")
    return df


class _Commit(NamedTuple):
    """Metadata for a single table write, encoded in its directory name.

    An ``append`` supersedes nothing, and a ``replace`` supersedes all earlier data. A ``revise``
    supersedes the month partitions it contains. A ``merge`` supersedes earlier commits starting
    from the version in its batch ID.
    """

    number: int
    kind: str
    attempt: str
    batch: str

    @classmethod
    def parse(cls, path: str) -> _Commit:
        version, kind, attempt, batch = path.rpartition(f"/{_WRITE}=")[2].split("-", 3)
        return cls(int(version), kind, attempt, unquote(batch))

    @property
    def folder_name(self) -> str:
        return f"{_WRITE}={self.number:09d}-{self.kind}-{self.attempt}-{quote(self.batch, safe='')}"

    @property
    def covers_from(self) -> int:
        """The earliest version this commit covers; 0 includes the seed data."""
        if self.kind == "merge":
            return int(self.batch.rpartition("-")[2])
        return 0 if self.kind == "replace" else self.number


class ParquetStore(TableStore):
    """Table store that stages each write under ``<root>/<table>`` and commits it by renaming.

    Plain Parquet data at ``<root>/<table>.parquet`` is the table's seed data. Nothing is
    overwritten or deleted, so a DataFrame remains a snapshot of the table at read time.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark)
        self._root = Folder(spark, root)

    def has_batch(self, table: Table, batch: str) -> bool:
        return any(commit.batch == batch for commit in self._writes(table))

    def exists(self, table: Table) -> bool:
        return bool(self._writes(table)) or self._starting_rows(table) is not None

    def find(self, table: Table) -> DataFrame | None:
        return self._find(table, months=None)

    def revise_months(
        self, table: Table, months: Collection[str], transform: Transform
    ) -> None:
        """Apply ``transform`` to the given months, reading and rewriting only their partitions."""
        df = conform_to_schema(transform(self._find(table, months)), table.columns)
        self._add(table, df, "revise", uuid4().hex)

    def consolidate(self, table: Table, transform: Transform | None = None) -> None:
        """Compact recent commits in tiers, so each row is rewritten only a few times in total."""
        while (
            len(recent := _active_commits(self._writes(table))[-MERGED_AT_ONCE:])
            == MERGED_AT_ONCE
        ):
            tiers = [
                log2(commit.number - commit.covers_from + 1) // log2(MERGED_AT_ONCE)
                for commit in recent
            ]
            if tiers[0] > tiers[-1] or {commit.kind for commit in recent} - {
                "append",
                "merge",
            }:
                return
            df = conform_to_schema(self._rows_of(table, recent), table.columns)
            if transform is None and estimate_size_in_bytes(df) > MAX_MERGED_BYTES:
                return
            compacted_df = (
                conform_to_schema(transform(df), table.columns)
                if transform
                else df.hint("rebalance")
            )
            self._add(
                table, compacted_df, "merge", f"writes-from-{recent[0].covers_from}"
            )

    def last_write(self, table: Table) -> int:
        """Return the table's latest committed version, or 0 if there are no commits."""
        return max((commit.number for commit in self._writes(table)), default=0)

    def follow(self, table: Table, reader: DataStreamReader, start: int) -> DataFrame:
        """Stream the table's snapshot at version ``start`` and all later appends."""
        attempted = self._begun(table)
        completed = self._writes(table)
        snapshot = _active_commits(
            commit for commit in completed if commit.number <= start
        )
        paths = [f"{table.name}/{_WRITE}=*-append-*"]
        paths += [
            f"{table.name}/{commit.folder_name}"
            for commit in snapshot
            if commit.kind != "append"
        ]
        if not snapshot or snapshot[0].covers_from > 0:
            paths.append(f"{table.name}.parquet")
        reader = reader.schema(table.ddl).option("recursiveFileLookup", True)

        # Spark evaluates file path predicates before opening a file and again for each row,
        # so avoid regular expressions and any cast that would fail on seed data paths.
        path = F.col("_metadata.file_path")
        marker = f"/{table.name}/{_WRITE}="
        commit_path = F.when(
            path.contains(marker), F.substring_index(path, marker, -1)
        ).otherwise("0")
        version = F.substring_index(commit_path, "-", 1).cast("long")
        attempt = F.substring_index(F.substring_index(commit_path, "-", 3), "-", -1)
        is_visible = (version > start) | version.isin(
            [0, *(commit.number for commit in snapshot)]
        )
        is_visible &= ~attempt.isin(
            [commit.attempt for commit in set(attempted) - set(completed)]
        )
        df = reader.parquet(self._root.any_of(paths)).filter(is_visible)
        month_versions = self._revised_months(table, snapshot)
        return (
            df.filter(
                _is_current_for_month(version, month_partition(table), month_versions)
            )
            if month_versions
            else df
        )

    def superseded(self, table: Table) -> list[str]:
        """List superseded directories, whose Parquet files new readers will not open."""
        commits = self._writes(table)
        active = _active_commits(commits)
        paths = [
            f"{table.name}/{commit.folder_name}"
            for commit in set(commits) - set(active)
        ]
        if active and active[0].covers_from == 0:
            paths.append(f"{table.name}.parquet")
        for month, version in self._revised_months(table, active).items():
            older_dirs = [
                commit.folder_name for commit in active if commit.number < version
            ]
            paths += [
                f"{table.name}/{commit_dir}/{_MONTH}={month}"
                for commit_dir in older_dirs
            ]
        return sorted(self._root.matching(*paths)) if paths else []

    def _begun(self, table: Table) -> list[_Commit]:
        return sorted(
            map(_Commit.parse, self._root.matching(f"{table.name}/{_WRITE}=*"))
        )

    def _writes(self, table: Table) -> list[_Commit]:
        """Return completed commits, oldest first, using a single directory listing.

        Without atomic renames, a directory can have its final name but lack ``_SUCCESS``. Its
        version is then reused, so only the latest commit and those sharing a version need checking.
        """
        attempted = self._begun(table)
        version_counts = Counter(commit.number for commit in attempted)
        return [
            commit
            for commit in attempted
            if (version_counts[commit.number] == 1 and commit is not attempted[-1])
            or self._root.holds(f"{table.name}/{commit.folder_name}/_SUCCESS")
        ]

    def _find(self, table: Table, months: Collection[str] | None) -> DataFrame | None:
        commits = _active_commits(self._writes(table))
        month_versions = self._revised_months(table, commits)

        def filter_visible(df: DataFrame, version: Column, month: Column) -> DataFrame:
            df = df if months is None else df.filter(month.isin(list(months)))
            return (
                df.filter(_is_current_for_month(version, month, month_versions))
                if month_versions
                else df
            )

        seed_df = (
            None
            if commits and commits[0].covers_from == 0
            else self._starting_rows(table)
        )
        if seed_df is not None and table.months_by:
            seed_df = filter_visible(seed_df, F.lit(0), month_partition(table))
        if not commits:
            return seed_df
        version = F.substring_index(_WRITE, "-", 1).cast("long")
        committed_df = conform_to_schema(
            filter_visible(self._rows_of(table, commits), version, F.col(_MONTH)),
            table.columns,
        )
        return (
            committed_df
            if seed_df is None
            else committed_df.unionByName(seed_df, allowMissingColumns=True)
        )

    def _revised_months(
        self, table: Table, commits: Iterable[_Commit]
    ) -> dict[str, int]:
        """Map each month revised by ``commits`` to the version of its latest revision."""
        revision_dirs = [
            f"{table.name}/{commit.folder_name}"
            for commit in commits
            if commit.kind == "revise"
        ]
        partition_paths = (
            self._root.matching(*(f"{path}/{_MONTH}=*" for path in revision_dirs))
            if revision_dirs
            else []
        )
        path_parts = (path.rsplit(f"/{_MONTH}=", 1) for path in sorted(partition_paths))
        return {
            month: _Commit.parse(commit_dir).number for commit_dir, month in path_parts
        }

    def _starting_rows(self, table: Table) -> DataFrame | None:
        seed_path = f"{table.name}.parquet"
        if not self._root.holds(seed_path):
            return None
        reader = (
            self.spark.read if table.columns_vary else self.spark.read.schema(table.ddl)
        )
        return reader.parquet(literal_path(f"{self._root.path}/{seed_path}"))

    def _rows_of(self, table: Table, commits: Iterable[_Commit]) -> DataFrame:
        """Read the given commits, including the write and month partition columns."""
        return (
            self.spark.read.schema(f"{table.ddl}, {_WRITE} string, {_MONTH} string")
            .option("basePath", f"{self._root.path}/{table.name}")
            .parquet(
                self._root.any_of(
                    f"{table.name}/{commit.folder_name}" for commit in commits
                )
            )
        )

    def _write(self, table: Table, df: DataFrame, batch: str, replace: bool) -> None:
        self._add(table, df, "replace" if replace else "append", batch)

    def _add(self, table: Table, df: DataFrame, kind: str, batch: str) -> None:
        commit = _Commit(self.last_write(table) + 1, kind, uuid4().hex[:8], batch)
        partition_columns = list(table.folders_by)
        if table.months_by:
            df = df.withColumn(_MONTH, month_partition(table)).hint("rebalance", _MONTH)
            partition_columns.append(_MONTH)
        staging_dir = f"{table.name}/_unfinished-{commit.attempt}"
        writer = df.write.options(**SPLITTABLE_WRITE_OPTIONS)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            f"{self._root.path}/{staging_dir}", partitionBy=partition_columns or None
        )
        self._root.rename(staging_dir, f"{table.name}/{commit.folder_name}")


def _active_commits(commits: Iterable[_Commit]) -> list[_Commit]:
    """Return the commits that no later commit fully supersedes, oldest first."""
    active: list[_Commit] = []
    for commit in commits:
        while active and active[-1].number >= commit.covers_from:
            active.pop()
        active.append(commit)
    return active


def _is_current_for_month(
    version: Column, month: Column, month_versions: Mapping[str, int]
) -> Column:
    """Return a predicate that is true if ``month`` has not been revised after ``version``."""
    latest_versions = F.expr(
        f"map({', '.join(f'{k!r}, {v}' for k, v in month_versions.items())})"
    )
    return version >= F.coalesce(F.try_element_at(latest_versions, month), F.lit(0))


class DryRunStore(ParquetStore):
    """Scratch store seeded with the given ``tables`` from ``source``, without copying data.

    Jobs can run end to end against it without modifying ``source``.
    """

    def __init__(self, source: TableStore, tables: Collection[Table]):
        super().__init__(source.spark, scratch_folder(source.spark, "tables").path)
        self._source = source
        self._tables = tables

    def _starting_rows(self, table: Table) -> DataFrame | None:
        return self._source.find(table) if table in self._tables else None
