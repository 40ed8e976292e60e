"""Mix the sources of a corpus to target weights by Poisson resampling.

A source's sampling rate is its target size divided by its actual size. Each of its documents
appears a Poisson-distributed number of times with that mean, which handles both downsampling and
upsampling without ranking within a source. Counts come from inverse transform sampling on a hash
of the document, so they are deterministic across runs, partitionings and task retries.

A document's size is its UTF-8 byte length plus one for a terminator, so null and empty texts have
a nonzero size. A null ``source`` is treated as its own source. Rows with the same ``doc_id`` and
``text``, including nulls, get the same draws. Texts of any length and extra columns of any name
pass through unchanged. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import pack_row, null_to_empty, unpack_row
from tillhouse.toolkit.scratch import materialize
from tillhouse.toolkit.skew import join_lookup

# Above this rate, a small source can make up much of the output. To avoid skew, its documents are
# repartitioned in chunks of COPIES_PER_TASK copies before they are replicated.
MAX_RATE_IN_PLACE = 8
COPIES_PER_TASK = 256


@dataclass(frozen=True)
class Mixture:
    """Configuration for a mix ``epochs`` times the corpus size, with sources split by ``weights``.

    Sources missing from ``weights`` are excluded. If ``weights`` is None, each source's weight is
    its size raised to the power ``1 / temperature``, which upweights small sources.
    """

    weights: Mapping[str | None, float] | None = None
    temperature: float = 2.0
    epochs: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.temperature <= 0
            or min([self.epochs, *(self.weights or {}).values()]) < 0
        ):
            raise ValueError(
                "The temperature must be positive; epochs and weights not negative."
            )


def mix_sources(docs: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """Return the mix sorted by ``shuffle_key``, with each row's zero-based ``copy`` and ``rate``.

    These three columns overwrite any input columns of the same name.
    """
    return unpack_row(
        _resample_and_shuffle(docs, mixture), "copy", "rate", "shuffle_key"
    )


def mix_documents(docs: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """Return the rows of ``mix_sources`` in the same order, with only the columns of ``docs``."""
    return unpack_row(_resample_and_shuffle(docs, mixture))


def compute_source_rates(docs: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """Per source, in ``origin.source``: its ``size``, target ``share`` and repetition ``rate``.

    Weights are scaled to add up to one over the sources that occur.
    """
    size = F.sum(F.octet_length(null_to_empty("text")) + 1)
    sizes = materialize(
        docs.groupBy(_source_join_key().alias("origin")).agg(size.alias("size")),
        "sources",
    )
    weighted = sizes.withColumn("weight", _source_weight(mixture))
    total_size, total_weight = weighted.agg(F.sum("size"), F.sum("weight")).first()
    share = F.col("weight") / (total_weight or 1.0)
    rate = share * (mixture.epochs * (total_size or 0)) / F.col("size")
    # Round to single precision to mask differences caused by the summation order of the weights.
    rounded_rate = rate.cast("float").cast("double")
    return weighted.select(
        "origin", "size", share.alias("share"), rounded_rate.alias("rate")
    )


def _resample_and_shuffle(docs: DataFrame, mixture: Mixture) -> DataFrame:
    rates = materialize(
        _with_poisson_support(compute_source_rates(docs, mixture)), "rates"
    )
    doc_hash = F.xxhash64(F.lit(mixture.seed), "doc_id", "text")
    with_rates = join_lookup(
        pack_row(docs, origin=_source_join_key(), draw=doc_hash), rates, ["origin"]
    )
    with_counts = with_rates.select(
        "row",
        "draw",
        "rate",
        _poisson_quantile(_hash_to_uniform("draw")).alias("copies"),
    )

    chunk_starts = F.sequence(F.lit(0), F.col("copies") - 1, F.lit(COPIES_PER_TASK))
    chunks = with_counts.withColumn(
        "first", F.explode(F.when(F.col("copies") > 0, chunk_starts))
    )
    is_high_rate = F.col("rate") > MAX_RATE_IN_PLACE
    if not rates.filter(is_high_rate).isEmpty():
        # Set the count explicitly, or AQE would coalesce these partitions by their pre-explode size.
        num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        repartitioned = chunks.filter(is_high_rate).repartition(
            num_partitions, "draw", "first"
        )
        chunks = chunks.filter(~is_high_rate).unionByName(repartitioned)
    last_copy = F.least(F.col("first") + COPIES_PER_TASK, "copies") - 1
    copies = chunks.withColumn(
        "copy", F.explode(F.sequence("first", last_copy))
    ).withColumns(
        {"shuffle_key": F.xxhash64("draw", "copy"), "salt": F.spark_partition_id()}
    )
    return copies.orderBy("shuffle_key", "salt")


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source"))


def _source_weight(mixture: Mixture) -> Column:
    if (weights := mixture.weights) is None:
        return F.pow("size", 1 / mixture.temperature)
    source = F.col("origin.source")
    weight = F.when(source.isNull(), float(weights.get(None, 0)))
    for name, value in weights.items():
        if name is not None:
            weight = weight.when(source == name, float(value))
    return weight.otherwise(0.0)


def _hash_to_uniform(hash_col: str) -> Column:
    """Map the upper 52 bits of a hash to a uniform value in (0, 1)."""
    return (F.shiftrightunsigned(hash_col, 12) + 0.5) / float(1 << 52)


def _with_poisson_support(rates: DataFrame) -> DataFrame:
    """Add the copy count bounds, ``fewest`` and ``most``, and the total ``mass`` between them.

    Less than 1e-17 of the distribution is truncated, which is below the resolution of the draws.
    Probabilities are relative to that of ``fewest`` to avoid underflow at any rate.
    """
    margin = 9 * F.sqrt("rate")
    min_copies = F.greatest(F.floor(F.col("rate") - margin), F.lit(0))
    max_copies = F.ceil(F.col("rate") + margin) + 16
    bounded = rates.select(
        "origin", "rate", min_copies.alias("fewest"), max_copies.alias("most")
    )
    return bounded.withColumn(
        "mass", _sum_poisson_terms(up_to=F.lit(float("inf")))["total"]
    )


def _poisson_quantile(probability: Column) -> Column:
    return _sum_poisson_terms(up_to=probability * F.col("mass"))["count"]


def _sum_poisson_terms(up_to: Column) -> Column:
    """Sum Poisson terms, starting at ``fewest``, until their ``total`` reaches ``up_to``."""

    def make_state(count: Column, term: Column, total: Column) -> Column:
        return F.struct(count.alias("count"), term.alias("term"), total.alias("total"))

    def add_term(acc: Column, count: Column) -> Column:
        term = acc["term"] * F.col("rate") / count
        next_state = make_state(count, term, acc["total"] + term)
        return F.when(acc["total"] < up_to, next_state).otherwise(acc)

    counts = F.sequence(F.col("fewest") + 1, "most")
    return F.aggregate(
        counts, make_state(F.col("fewest"), F.lit(1.0), F.lit(1.0)), add_term
    )
