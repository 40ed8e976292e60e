from __future__ import annotations

from collections import Counter
from itertools import accumulate, count
from math import exp, lgamma, log

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import get_physical_plan, with_conflicting_columns
from tillhouse.llm import queries
from tillhouse.llm.mixing import (
    Mixture,
    mix_documents,
    mix_sources,
    compute_source_rates,
)


def make_corpus(spark, num_rows: int = 9_000):
    """Build equal-length texts: 2/3 from source a, 2/9 from b, and 1/9 with a null source."""
    source_expr = "CASE WHEN id % 9 < 6 THEN 'a' WHEN id % 9 < 8 THEN 'b' END AS source"
    return spark.range(num_rows).selectExpr(
        "id AS doc_id", "lpad(id, 9, '0') AS text", source_expr
    )


def poisson_quantile(rate: float, probability: float) -> int:
    cdf = accumulate(exp(k * log(rate) - rate - lgamma(k + 1)) for k in count())
    return next(
        k for k, cumulative_prob in enumerate(cdf) if cumulative_prob >= probability
    )


def test_computes_sampling_rates_from_weights_or_temperature(spark):
    def get_rates(mixture):
        return dict(
            compute_source_rates(make_corpus(spark), mixture)
            .select("origin.source", "rate")
            .collect()
        )

    weights = {"a": 1, None: 3, "absent": 5}
    assert get_rates(Mixture(weights, epochs=2)) == {"a": 0.75, "b": 0, None: 13.5}
    assert get_rates(Mixture(temperature=1)) == {"a": 1, "b": 1, None: 1}
    assert get_rates(Mixture(temperature=1e12)) == pytest.approx(
        {"a": 0.5, "b": 1.5, None: 3}
    )


@pytest.mark.parametrize(("rows", "rate"), [(900, 0.125), (900, 3.5), (18, 2_000.0)])
def test_copy_counts_match_poisson_inverse_cdf(spark, rows, rate):
    docs = make_corpus(spark, rows)
    hashes = docs.select("doc_id", F.xxhash64(F.lit(7), "doc_id", "text")).collect()
    expected = {
        i: poisson_quantile(rate, row_hash % 2**64 / 2**64) for i, row_hash in hashes
    }
    mixed_df = mix_sources(docs, Mixture(temperature=1, epochs=rate, seed=7))
    copies = sorted(mixed_df.select("doc_id", "copy").collect())
    assert copies == [(i, copy) for i in range(rows) for copy in range(expected[i])]


def test_output_slices_match_target_source_proportions(spark):
    rows = mix_sources(
        make_corpus(spark), Mixture({"a": 0.2, "b": 0.3, None: 0.5}, epochs=2)
    ).collect()
    assert len(rows) == pytest.approx(18_000, rel=0.03)
    assert [row.shuffle_key for row in rows] == sorted(row.shuffle_key for row in rows)
    for chunk in (rows[:4_000], rows[-4_000:]):
        proportions = {
            source: n / 4_000
            for source, n in Counter(row.source for row in chunk).items()
        }
        assert proportions == pytest.approx({"a": 0.2, "b": 0.3, None: 0.5}, abs=0.03)


def test_mixing_depends_on_seed_but_not_partitioning(spark):
    docs = make_corpus(spark, 600)
    baseline = mix_documents(docs).collect()
    assert baseline == mix_documents(docs.repartition(7)).collect()
    assert baseline != mix_documents(docs, Mixture(seed=1)).collect()


def test_mixing_preserves_schema_and_row_values(docs):
    wide_df = with_conflicting_columns(docs)
    mixed_df = mix_documents(wide_df, Mixture(temperature=1, epochs=20))
    assert mixed_df.dtypes == wide_df.dtypes
    assert set(mixed_df.distinct().collect()) == set(wide_df.collect())
    assert dict(mix_sources(wide_df).dtypes)["copy"] == "bigint"


def test_unmatched_weights_return_no_rows_and_negative_weights_raise(spark):
    assert mix_sources(make_corpus(spark, 90), Mixture({"absent": 1})).isEmpty()
    with pytest.raises(ValueError):
        Mixture({"a": -1})


def test_query_shuffles_once_without_python_udfs(spark, sample_dir):
    plan = get_physical_plan(queries.source_mix(spark, sample_dir))
    assert (
        plan.count("partitioning(") == 1
        and "Python" not in plan
        and "Arrow" not in plan
    )
