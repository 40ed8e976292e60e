"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.toolkit.scratch import materialize

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PAGES_SCHEMA = "page_id long, url string, html string"

_COMMON_WORDS = {
    "en": "the of and to a in is that it for was on".split(),
    "de": "der die und in den von zu das mit sich des für".split(),
}
_SYLLABLES = "ba ken dor mi sul tra ve lin po gar stu nef".split()


def prose(seed: object, words: int = 150, lang: str = "en") -> str:
    """Generate sentences of pseudo-words mixed with Zipf-distributed stop words for ``lang``."""
    rng = Random(str(seed))
    stop_words = _COMMON_WORDS[lang]

    def sample_word() -> str:
        if rng.random() < 0.3:
            return rng.choices(
                stop_words, [1 / rank for rank in range(1, len(stop_words) + 1)]
            )[0]
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))

    sentences = (
        " ".join(sample_word() for _ in range(min(12, remaining)))
        for remaining in range(words, 0, -12)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "two words",
    "  spaces  at  both　 ends  ",
    "ÄRGER İstanbul ǅ straße",
    "ärger İstanbul ǅ straße",
    "a\x00b \x1f \x7f \x85 x",
    "▁mark ▁ and <|endoftext|>  <|endoftext|> <s> </s> <unk> <0x41>",
    "数据处理 🙂🏳️‍🌈 é � \U0010ffff",
    "it's 12,345.6 -- they'll\n\n\n  go\n",
    "x" * 5_000,
    prose("very long", 40_000),
]


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Materialize ``rows`` as a DataFrame backed by three Parquet files."""
    rdd = spark.sparkContext.parallelize(list(rows), 3)
    return materialize(spark.createDataFrame(rdd, schema), "rows")


def make_documents(
    spark: SparkSession, texts: Iterable[str | None], lang: str = "en"
) -> DataFrame:
    rows = [
        (i, text, lang, f"s{i % 3}", len(text or "")) for i, text in enumerate(texts)
    ]
    return table(spark, rows, DOCUMENTS_SCHEMA)


def make_edge_case_rows() -> list[tuple]:
    """Build edge-case rows: nulls in every column, unusual texts, duplicate rows and ids, and
    one hot text in a third of the rows.
    """
    texts = [
        *EDGE_CASE_TEXTS,
        *[prose(i) for i in range(24)],
        *[prose("hot"), prose("hot").upper()] * 12,
    ]
    rows = [
        (i - 3, text, "en", f"s{i % 3}", len(text or ""))
        for i, text in enumerate(texts)
    ]
    return [
        *rows,
        *[rows[-1]] * 4,
        rows[20],
        (5, prose("same id"), "de", "s0", 1),
        (None, prose("hot"), "en", "s1", 2),
        (None, prose("no id"), None, None, None),
        (None, None, None, None, None),
        (1 << 62, prose("large id"), "en", None, -1),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' intermediate and output columns."""
    names = """row digest claim winner kept keep_id group_size count rank word language n_words
        Fingerprint component_id identity copy copies rate origin draw first salt _salt _first seed
        piece_ids score toxic shard Slot file cut tie curve_index start size date payload a.b
        fold words cell masks"""
    return df.select("*", *[F.lit("extra").alias(name) for name in names.split()])


def run_duckdb_query(statement: str, **tables: DataFrame) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect(config={"threads": 2})
    for name, df in tables.items():
        connection.register(name, df.toArrow())
    return connection.sql(statement)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
