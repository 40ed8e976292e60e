"""Run each operator as in production, on a folder of ``documents``, ``labels`` and ``pages``.

Queries that write files use scratch space, then read the files back to build their results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.capture_index import build_capture_index, capture_histories
from tillhouse.llm.columns import null_to_empty
from tillhouse.llm.exact_dedup import mark_exact_duplicates
from tillhouse.llm.extraction import extract_text, starter_model
from tillhouse.llm.files import get_tokenizer_path
from tillhouse.llm.mixing import mix_sources
from tillhouse.llm.pieces import sample_pieces
from tillhouse.llm.quality import assess_quality
from tillhouse.llm.sharding import read_shards, write_shards
from tillhouse.llm.simhash import near_duplicate_groups
from tillhouse.llm.token_files import read_tokens, write_tokens
from tillhouse.llm.tokenizing import TextEncoder
from tillhouse.llm.toxicity import fit_toxicity, score_toxicity
from tillhouse.llm.warc import write_archives
from tillhouse.toolkit.folder import literal_path
from tillhouse.toolkit.scratch import scratch_folder

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
NUM_SHARDS = 24
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
# One in NUM_FOLDS documents is held out when training the toxicity model.
NUM_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(literal_path(f"{data_dir}/{name}.parquet"))


def sample_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one segmentation per document and check that it decodes to the original text."""
    return sample_pieces(
        read_table(spark, data_dir, "documents"),
        get_tokenizer_path(SENTENCEPIECE_MODEL),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def evaluate_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, distances from its language profile and ``kept`` flag."""
    return assess_quality(read_table(spark, data_dir, "documents"))


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and mark the one to keep in each group."""
    return mark_exact_duplicates(read_table(spark, data_dir, "documents"))


def compute_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a toxicity model trained without the ``held_out`` labels."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(0)
    scores = score_toxicity(docs, fit_toxicity(docs, labels.filter(~is_held_out)))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def build_hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write shards with equal row counts and return each stored document's location and checksum."""
    path = scratch_folder(spark, "shards").path
    docs = read_table(spark, data_dir, "documents")
    write_shards(docs, path, NUM_SHARDS, SHARD_DIMENSIONS, size="n_chars")
    return read_shards(spark, path).select(
        "doc_id",
        (F.octet_length(null_to_empty("text")).cast("long") + 8).alias("size"),
        F.crc32(null_to_empty("text")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def extract_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page, removing menus, adverts, comments and markup."""
    return extract_text(read_table(spark, data_dir, "pages"), starter_model())


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def archive_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC and read back each record with its merged index position and history."""
    path = scratch_folder(spark, "archives").path
    write_archives(read_table(spark, data_dir, "pages"), path)
    return capture_histories(build_capture_index(spark, path)).select(
        *("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"),
        *("url_key", "date", "position", "capture_number", "n_captures"),
    )


def pack_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files and return each document's location and a checksum of its stored ids."""
    path = scratch_folder(spark, "tokens").path
    encoder = TextEncoder(get_tokenizer_path(BYTE_TOKENIZER))
    write_tokens(read_table(spark, data_dir, "documents"), path, encoder, EOS_TOKEN_ID)
    documents = read_tokens(spark, path, as_bytes=True)
    return documents.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
