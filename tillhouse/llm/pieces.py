"""Sample SentencePiece segmentations for subword regularisation, and decode them losslessly.

Texts are not normalised. Byte fallback encodes out-of-vocabulary characters, as well as a literal
U+2581, which SentencePiece itself would turn into a space. Neither operator triggers a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.llm import lattice
from tillhouse.llm.batches import rebatch_by_text_size
from tillhouse.llm.columns import unpack_row
from tillhouse.toolkit.workers import ship_package_to_executors


def sample_pieces(
    docs: DataFrame,
    model_file: str,
    key: Sequence[str] = ("doc_id",),
    alpha: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Encode each row, returning the ``key`` columns, ``piece_ids``, ``n_pieces`` and ``lossless``.

    The ids depend only on the text, the key, ``alpha`` and ``seed``, so use a different seed for
    each epoch. At ``alpha`` 0 all segmentations are equally likely; higher values favour the most
    probable one. ``lossless`` is true if the ids decode back to the original text.

    Null text produces null ids, empty text produces an empty array, and long text is not truncated.
    Null keys are allowed, and rows with the same key and text get the same ids. Other columns are
    ignored. Empty input produces empty output.
    """
    vocab_bc = _broadcast_vocabulary(docs.sparkSession, model_file)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, "text"):
            texts = batch["text"].cast(pa.large_binary())
            ids = lattice.sample(vocab_bc.value, texts, batch["seed"].to_numpy(), alpha)
            lossless = pc.equal(lattice.decode(vocab_bc.value, ids), texts).fill_null(
                True
            )
            yield pa.record_batch(
                {"row": batch["row"], "piece_ids": ids, "lossless": lossless}
            )

    inputs = docs.select(
        F.struct(*key).alias("row"),
        F.col("text").cast("string").alias("text"),
        F.xxhash64(F.lit(seed), *key).alias("seed"),
    )
    encoded = inputs.mapInArrow(
        encode_batches,
        _build_output_schema(inputs, "piece_ids array<int>, lossless boolean"),
    )
    with_counts = encoded.withColumn(
        "n_pieces", F.coalesce(F.array_size("piece_ids"), F.lit(0))
    )
    return unpack_row(with_counts, "piece_ids", "n_pieces", "lossless")


def decode_pieces(
    encoded: DataFrame, model_file: str, key: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode ``piece_ids`` from any segmentation, returning the ``key`` columns and ``text``.

    A null array decodes to null text, and control pieces are skipped. Null or unknown ids and
    invalid UTF-8 bytes are replaced with U+FFFD.
    """
    vocab_bc = _broadcast_vocabulary(encoded.sparkSession, model_file)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            decoded = lattice.decode(vocab_bc.value, batch["ids"]).cast(pa.binary())
            yield pa.record_batch({"row": batch["row"], "decoded": decoded})

    ids = F.col("piece_ids").cast("array<long>").alias("ids")
    inputs = encoded.select(F.struct(*key).alias("row"), ids)
    decoded = inputs.mapInArrow(
        decode_batches, _build_output_schema(inputs, "decoded binary")
    )
    text = F.make_valid_utf8(F.col("decoded").cast("string"))
    return unpack_row(decoded.withColumn("text", text), "text")


def _broadcast_vocabulary(spark: SparkSession, model_file: str) -> Broadcast:
    """Broadcast the vocabulary so that executors do not need the model file.

    The broadcast is a few megabytes, regardless of corpus size.
    """
    ship_package_to_executors(spark)
    return spark.sparkContext.broadcast(lattice.PieceVocabulary(model_file))


def _build_output_schema(df: DataFrame, columns_ddl: str) -> StructType:
    return StructType([df.schema["row"], *StructType.fromDDL(columns_ddl)])
