from __future__ import annotations

import gzip
import io
from datetime import datetime
from itertools import chain

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_matches, assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    PAGES_SCHEMA,
    run_duckdb_query,
    table,
    with_conflicting_columns,
)
from tillhouse.llm import queries, sql, warc_format
from tillhouse.llm.capture_index import (
    SORT_COLUMNS,
    build_capture_index,
    capture_histories,
    merge_runs,
    url_key,
)
from tillhouse.llm.warc import read_pages, read_records, write_archives

DEDUP_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)

EDGE_CASE_PAGES = [
    *[
        (i, f"http://example.org/{i % 5}", text)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ],
    *[(100 + i, "https://www.example.com/hot", "h" * 100) for i in range(40)],
    *[(100, "https://www.example.com/hot", "h" * 100)] * 3,
    (None, None, "h" * 100),
    (None, "", "n" * 200),
    (None, "not a url", "n" * 200),
    *[
        (200 + i, "http://example.net/", text)
        for i, text in enumerate(["s" * 99, "é" * 50] * 2)
    ],
    # Synthetic page that attempts WARC header and record injection.
    (
        300,
        "http://example.net/\r\nWARC-Type: x",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ),
]


@pytest.fixture(params=["sample", "odd", "empty"])
def pages(request, spark, sample_dir):
    if request.param == "odd":
        request.getfixturevalue("as_if_large")
        return table(spark, EDGE_CASE_PAGES, PAGES_SCHEMA)
    sample_df = queries.read_table(spark, sample_dir, "pages")
    return sample_df if request.param == "sample" else table(spark, [], PAGES_SCHEMA)


def test_archives_round_trip_all_pages_with_sorted_index(spark, pages, tmp_path):
    path = f"{tmp_path}/crawl [1]"
    write_archives(with_conflicting_columns(pages), path, bytes_per_file=4_000)
    restored_df = read_pages(spark, path).select("page_id", "html")
    assert_same_rows(
        restored_df.collect(), pages.fillna("").select("page_id", "html").collect()
    )

    index_df = build_capture_index(spark, path, captures_per_range=12)
    assert_matches(
        index_df.select(*DEDUP_COLUMNS),
        run_duckdb_query(sql.RESPONSES_AND_REVISITS, pages=pages),
    )
    assert [row.position for row in index_df.orderBy(*SORT_COLUMNS).collect()] == list(
        range(pages.count())
    )
    assert (
        read_records(spark, path).select("record_id").distinct().count()
        == pages.count()
    )


def test_index_offsets_point_to_valid_gzip_members(spark, tmp_path):
    rows = [
        (2, "http://example.org/b", "p" * 100),
        (1, "http://example.org/a", "p" * 100),
    ]
    write_archives(table(spark, rows, PAGES_SCHEMA), str(tmp_path))
    records = []
    for capture in (
        build_capture_index(spark, str(tmp_path)).orderBy("position").collect()
    ):
        member = (tmp_path / capture.file).read_bytes()[capture.offset :][
            : capture.length
        ]
        header, _, block = gzip.decompress(member).partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert (
            version == "WARC/1.1"
            and block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        )
        records.append((fields, block))
    (response, response_block), (revisit, revisit_block) = records
    assert (response["WARC-Type"], revisit["WARC-Type"]) == ("response", "revisit")
    assert revisit["WARC-Refers-To"] == response["WARC-Record-ID"]
    assert revisit["WARC-Refers-To-Target-URI"] == "http://example.org/a"
    assert b"p" * 100 in response_block and b"pp" not in revisit_block


@pytest.mark.parametrize("kind", ["timestamp_ntz", "timestamp"])
def test_capture_history_is_chronological_across_ranges(
    spark, as_if_large, tmp_path, kind
):
    fetched_expr = (
        f"cast(format_string('2024-03-%02d 02:30:00Z', 30 - id) AS {kind}) AS fetched"
    )
    url_expr = "if(id % 3 = 0, 'http://example.org/' || id, 'HTTPS://www.example.com:443/#' || id) url"
    pages = spark.range(30).selectExpr(
        "id AS page_id", url_expr, "'' AS html", fetched_expr
    )
    write_archives(pages, str(tmp_path), captured_at="fetched")
    histories_df = capture_histories(
        build_capture_index(spark, str(tmp_path), captures_per_range=4)
    )
    history = (
        histories_df.filter("url_key = 'com,example)/'")
        .orderBy("capture_number")
        .collect()
    )
    assert [row.page_id for row in history] == [i for i in range(29, 0, -1) if i % 3]
    assert [(row.capture_number, row.n_captures) for row in history] == [
        (n, 20) for n in range(1, 21)
    ]
    assert [row.date for row in history] == [
        f"{datetime(2024, 3, 30 - row.page_id, 2, 30):%Y-%m-%dT%H:%M:%S.%f}Z"
        for row in history
    ]
    assert histories_df.filter("n_captures = 1 AND capture_number = 1").count() == 10


def test_corrupt_archive_raises_error():
    page = {
        "record_id": "<urn:x>",
        "date": "",
        "url": None,
        "page_id": 1,
        "size": 1,
        "digest": "0",
    }
    # Synthetic record with a deliberately incorrect digest.
    member = warc_format.compress(warc_format.build_capture_record(page, b"x", None), 1)
    for corrupt_bytes, error_pattern in [
        (member, "digest"),
        (member[:-3], "ends inside"),
    ]:
        with pytest.raises(ValueError, match=error_pattern):
            list(warc_format.read_captures(io.BytesIO(corrupt_bytes)))


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("https://me@WWW.Example.org:443/A/b/?z=1&a=2#top", "org,example)/a/b?a=2&z=1"),
        ("http://m.example.org:8080", "org,example,m:8080)/"),
        ("http://[::1]/x?", "[::1])/x"),
        ("Mailto:someone", "mailto:someone"),
        (None, ""),
    ],
)
def test_url_key_canonicalizes_urls(url, key):
    assert url_key(url) == key


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 20)).map(sorted), max_size=13))
def test_merge_runs_matches_full_sort(runs):
    assert list(merge_runs(runs)) == sorted(chain(*runs))


def test_merge_runs_compares_each_item_once_per_tree_level():
    comparisons = []

    class ComparisonCountingInt(int):
        def __lt__(self, other):
            comparisons.append(other)
            return int(self) < int(other)

    runs = [map(ComparisonCountingInt, range(start, 1_600, 16)) for start in range(16)]
    assert list(merge_runs(runs)) == list(range(1_600))
    assert len(comparisons) <= 15 + 4 * 1_600


def test_archive_captures_query_matches_sql(spark, sample_dir):
    pages = queries.read_table(spark, sample_dir, "pages")
    expected = run_duckdb_query(sql.RESPONSES_AND_REVISITS, pages=pages)
    assert_matches(
        queries.archive_captures(spark, sample_dir).select(*DEDUP_COLUMNS), expected
    )
