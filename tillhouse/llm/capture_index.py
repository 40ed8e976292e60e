"""Build an index over many archives, sorted by URL key and date, using an external k-way merge.

Each archive's captures are read, sorted into a run and materialized. The key space is then range
partitioned with a bounded number of captures per range, so one URL's history may span partitions.
Each task receives its slice of every run, still in run order, and merges the slices with a loser
tree. Concatenating the ranges in order gives the index.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from math import ceil
from operator import itemgetter
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import warc
from tillhouse.llm.totals import with_prefix_sums
from tillhouse.toolkit.folder import literal_path
from tillhouse.toolkit.scratch import materialize, scratch_scope
from tillhouse.toolkit.skew import join_lookup

Item = TypeVar("Item")

# Ties on URL key and date are broken by page id, then by storage location.
SORT_COLUMNS = ("url_key", "date", "page_id", "file", "offset")

_RUN_SCHEMA = pa.schema(
    [("url_key", pa.string()), *warc.CAPTURE_SCHEMA, ("rank", pa.int64())]
)
_URL = re.compile(
    r"(?:([a-z][a-z0-9+.-]*):)?//(?:[^/?#]*@)?([^/?#]*)([^?#]*)(?:\?([^#]*))?"
)
_DEFAULT_PORTS = {"http": "80", "https": "443"}
_EXHAUSTED = object()


def build_capture_index(
    spark: SparkSession, path: str, captures_per_range: int = 50_000
) -> DataFrame:
    """Index the archives in ``path``, write the index to ``{path}/index`` and return it.

    The index has one row per capture: ``url_key``, the ``warc.CAPTURE_SCHEMA`` columns, and the
    0-based ``position`` in ``SORT_COLUMNS`` order. Null URLs get an empty key; null ids sort first.
    """
    with scratch_scope():
        runs = materialize(
            warc.map_archives(spark, path, _sorted_run, _RUN_SCHEMA), "runs"
        )
        ranges = runs.repartitionByRange(
            max(ceil(runs.count() / captures_per_range), 1), *SORT_COLUMNS
        )
        merged = ranges.sortWithinPartitions("file", "rank").mapInArrow(
            _merge_slices, runs.schema
        )
        merged = materialize(
            merged.withColumn("range", F.spark_partition_id()), "merged"
        )
        offsets = with_prefix_sums(
            merged.groupBy("range").count(), ["range"], start="count"
        )
        joined = join_lookup(merged, materialize(offsets, "range-starts"), ["range"])
        index = joined.selectExpr(
            "url_key", *warc.CAPTURE_SCHEMA.names, "start + rank AS position"
        )
        index.sortWithinPartitions("position").write.parquet(f"{path}/index")
    return read_capture_index(spark, path)


def read_capture_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(literal_path(f"{path}/index"))


def capture_histories(index: DataFrame) -> DataFrame:
    """Add the 1-based ``capture_number`` and the total ``n_captures`` within each URL key."""
    url_stats = index.groupBy("url_key").agg(
        F.min("position").alias("first_position"), F.count("*").alias("n_captures")
    )
    repeated_urls = materialize(url_stats.filter("n_captures > 1"), "histories")
    return join_lookup(index, repeated_urls, ["url_key"], "left").selectExpr(
        *index.columns,
        "coalesce(position - first_position, 0) + 1 AS capture_number",
        "coalesce(n_captures, 1) AS n_captures",
    )


def url_key(url: str | None) -> str:
    """Return a SURT-style key that sorts a site's pages together: ``org,example)/path?a=1&b=2``.

    Ignores case, scheme, credentials, a leading ``www``, a default port, a trailing slash, the
    fragment and query parameter order. Input without a host is only lowercased.
    """
    lowered = (url or "").lower()
    if not (match := _URL.match(lowered)):
        return lowered
    scheme, host, path, query = match.groups()
    host, port = re.fullmatch(r"(?:www\d*\.)?(.*?)\.?(?::(\d*))?", host, re.S).groups()
    host_key = ",".join(reversed(host.split(".")))
    if port and port != _DEFAULT_PORTS.get(scheme):
        host_key += f":{port}"
    sorted_query = f"?{'&'.join(sorted(query.split('&')))}" if query else ""
    return f"{host_key}){path.rstrip('/') or '/'}{sorted_query}"


def merge_runs(runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """Merge sorted ``runs`` with a loser tree (Knuth, TAOCP 5.4.1).

    Each internal node stores the run that lost the comparison there. After the winning run yields
    an item, only its leaf-to-root path is updated, which takes one comparison per level.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, _EXHAUSTED) for iterator in iterators]
    n_runs = len(iterators)
    if not n_runs:
        return

    def sorts_before(run_a: int, run_b: int) -> bool:
        head_a, head_b = heads[run_a], heads[run_b]
        return head_a is not _EXHAUSTED and (head_b is _EXHAUSTED or head_a < head_b)

    # Node n has children 2n and 2n + 1. The leaf for run r is at index n_runs + r.
    winners = [0] * n_runs + list(range(n_runs))
    losers = [0] * n_runs
    for node in range(n_runs - 1, 0, -1):
        left, right = winners[2 * node : 2 * node + 2]
        winners[node], losers[node] = (
            (right, left) if sorts_before(right, left) else (left, right)
        )

    winner = winners[1]
    while heads[winner] is not _EXHAUSTED:
        yield heads[winner]
        heads[winner] = next(iterators[winner], _EXHAUSTED)
        node = n_runs + winner
        while node := node // 2:
            if sorts_before(losers[node], winner):
                losers[node], winner = winner, losers[node]


def _sort_key(key: str, date: str, page_id: int | None, *rest: object) -> tuple:
    return key, date, page_id is not None, page_id, *rest


def _sorted_run(captures: Iterator[dict]) -> Iterator[list[dict]]:
    rows = [
        capture | {"url_key": url_key(capture["url"]), "payload": None}
        for capture in captures
    ]
    get_sort_fields = itemgetter(*SORT_COLUMNS)
    rows.sort(key=lambda row: _sort_key(*get_sort_fields(row)))
    for rank, row in enumerate(rows):
        row["rank"] = rank
    yield rows


def _merge_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge a partition whose rows are grouped by run, and reset ``rank`` to the merged order."""
    if not (input_batches := list(batches)):
        return
    table = pa.Table.from_batches(input_batches).combine_chunks()
    columns = [table[name].to_pylist() for name in SORT_COLUMNS]
    keys = list(map(_sort_key, *columns, range(len(table))))
    run_ends = pc.run_end_encode(table["file"].chunk(0)).run_ends.to_pylist()
    slices = [keys[start:end] for start, end in zip([0, *run_ends], run_ends)]
    merged = table.take([key[-1] for key in merge_runs(slices)]).drop_columns("rank")
    yield from merged.append_column("rank", [np.arange(len(table))]).to_batches()
