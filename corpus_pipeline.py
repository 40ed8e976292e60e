"""Turn raw documents into one shuffled epoch of token ids for language model training.

Stage one drops null and empty texts; stage two drops duplicate rows. Nulls in other columns, long
texts and extra columns of any name pass through every stage except the last, which returns only
ids and tokens. Each stage also accepts such input standalone and returns no rows for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.exact_dedup import drop_exact_duplicates
from tillhouse.llm.files import get_tokenizer_path
from tillhouse.llm.mixing import mix_documents
from tillhouse.llm.pieces import sample_pieces
from tillhouse.llm.quality import drop_low_quality
from tillhouse.llm.queries import SENTENCEPIECE_MODEL, read_table
from tillhouse.llm.simhash import SimHashSettings, drop_near_duplicates
from tillhouse.toolkit.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, too short, repetitive, or outliers for their language."""
    return drop_low_quality(docs)


def keep_one_of_equal_texts(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def keep_one_of_similar_texts(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the smallest id in each connected component."""
    return drop_near_duplicates(docs, SimHashSettings(shingle_words=3, max_distance=3))


def mix_and_shuffle(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones. Repeated documents keep their ids."""
    return mix_documents(docs)


def encode_as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row's tokenization, seeded by its id, and check that it decodes to the text."""
    return sample_pieces(docs, get_tokenizer_path(SENTENCEPIECE_MODEL))


STAGES = [
    ("quality_rules", keep_good_quality),
    ("exact_dedup", keep_one_of_equal_texts),
    ("simhash_near_dedup", keep_one_of_similar_texts),
    ("mix_sources", mix_and_shuffle),
    ("sentencepiece", encode_as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each result in scratch space for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
