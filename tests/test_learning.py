"""Test that models beat simple baselines on holdout data, without leakage into training."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.building import make_fact, make_dataframe, make_sale, values
from tests.comparing import assert_same_rows, connect
from tillhouse.learning import (
    churn,
    clusters,
    common,
    delivery,
    forecast,
    prices,
    queries,
    recommendations,
)
from tillhouse.operators.sql import SIGNED_PRICE
from tillhouse.sources.parquet_store import read_table
from tillhouse.sources.warehouse import Star
from tillhouse.tables import BRONZE, FACTS, PRODUCT_COLUMNS

PURCHASES = """
SELECT DISTINCT customer_key, product_key, transaction_date > max(transaction_date) OVER () - 180
FROM silver_retail WHERE transaction_date IS NOT NULL AND product_key IS NOT NULL"""


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    labels = labels.astype(bool)
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def split_baskets(data_dir: str) -> tuple[dict[int, set], dict[int, set]]:
    """Split each customer's purchased products into training and holdout sets at the cutoff."""
    train_baskets, holdout_baskets = {}, {}
    for customer, product, is_holdout in connect(data_dir).sql(PURCHASES).fetchall():
        (holdout_baskets if is_holdout else train_baskets).setdefault(
            customer, set()
        ).add(product)
    return train_baskets, holdout_baskets


def modify_recent_rows(df, column: str, days: int, **changes):
    """Apply ``changes`` to rows within ``days`` days of the latest value in ``column``."""
    latest = df.agg(F.max(column)).first()[0]
    is_recent = F.col(column) > (latest - timedelta(days)).isoformat()
    return df.withColumns(
        {
            name: F.when(is_recent, value).otherwise(F.col(name))
            for name, value in changes.items()
        }
    )


def with_facts(star: Star, facts_df) -> Star:
    return Star(lambda table: facts_df if table is FACTS else star.table(table))


@pytest.mark.parametrize("per_task", [250_000, 2_000])
def test_clusters_are_compact_and_numbered_by_spend(
    spark, larger_sample_dir, monkeypatch, per_task
):
    monkeypatch.setattr(common, "_ROWS_PER_PARTITION", per_task)
    clusters_pdf = queries.cluster_customers(spark, larger_sample_dir).toPandas()
    clusters_pdf = clusters_pdf.sort_values(
        ["total_spend", "customer_key"], ignore_index=True
    )
    features = np.log1p(
        clusters_pdf[["recency_days", "total_orders", "total_spend"]].clip(lower=0)
    )
    features = (features - features.mean()) / features.std(ddof=0)

    def compute_inertia(labels) -> float:
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = features.groupby(clusters_pdf.cluster).mean()
    nearest = (
        ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert list(
        clusters_pdf.groupby("cluster").total_spend.mean().sort_values().index
    ) == [1, 2, 3]
    assert (nearest + 1 == clusters_pdf.cluster).mean() >= 0.95
    assert compute_inertia(clusters_pdf.cluster) <= 0.9 * compute_inertia(
        clusters_pdf.index * 3 // len(clusters_pdf)
    )


@pytest.mark.parametrize("per_task", [250_000, 20])
def test_clusters_do_not_depend_on_input_partitioning(
    spark, sample_dir, monkeypatch, per_task
):
    monkeypatch.setattr(common, "_ROWS_PER_PARTITION", per_task)
    facts_df = read_table(spark, sample_dir, FACTS)
    results = [
        clusters.cluster_customers(df).collect()
        for df in (facts_df, facts_df.repartition(5))
    ]
    assert_same_rows(*results)


def test_price_model_halves_error_of_category_mean_baseline(spark, larger_sample_dir):
    predictions_pdf = queries.learn_amount_imputation(
        spark, larger_sample_dir
    ).toPandas()
    sales_pdf = (
        connect(larger_sample_dir)
        .sql(f"SELECT *, {SIGNED_PRICE} price FROM bronze_retail")
        .df()
    )
    is_recent = sales_pdf.ingestion_time > sales_pdf.ingestion_time.max() - timedelta(
        90
    )
    train_pdf = sales_pdf[(sales_pdf.price >= 0) & ~is_recent]
    holdout_pdf = sales_pdf[(sales_pdf.price >= 0) & is_recent]
    scored_pdf = holdout_pdf.merge(predictions_pdf, on=list(PRODUCT_COLUMNS))
    category_means = train_pdf.groupby("product_category").price.mean()
    baseline = scored_pdf.product_category.map(category_means).fillna(
        train_pdf.price.mean()
    )

    assert len(scored_pdf) == len(
        holdout_pdf
    ) and predictions_pdf.training_rows.sum() == len(train_pdf)
    model_error = (scored_pdf.predicted_amount - scored_pdf.price).abs().median()
    assert model_error <= (baseline - scored_pdf.price).abs().median() / 2


def test_unseen_product_gets_median_price_of_similar_products(spark):
    holdout_time = make_sale()["ingestion_time"] + timedelta(90)
    rows = [make_sale(amount=amount) for amount in ("10", "10", "1,000")]
    rows += [
        make_sale(
            products="Globe", product_type="Map", product_category="Toys", amount="50"
        )
    ] * 5
    rows += [make_sale(products=None, amount="7", ingestion_time=holdout_time)]
    predictions_df = prices.fit_price_model(make_dataframe(spark, BRONZE, rows))

    assert values(predictions_df, "products", "training_rows", "predicted_amount") == [
        (None, 0, pytest.approx(10, rel=0.01)),
        ("Atlas", 3, pytest.approx(10, rel=0.01)),
        ("Globe", 5, pytest.approx(50, rel=0.01)),
    ]


def test_delivery_model_meets_auc_and_calibration_thresholds(spark, larger_sample_dir):
    scored_pdf = (
        queries.predict_delivery_success(spark, larger_sample_dir).toPandas().dropna()
    )

    assert roc_auc(scored_pdf.delivered, scored_pdf.probability) >= 0.68
    assert scored_pdf.probability.mean() == pytest.approx(
        scored_pdf.delivered.mean(), abs=0.08
    )


def test_delivery_predictions_ignore_holdout_outcomes(spark, sample_dir):
    star = Star.in_folder(spark, sample_dir)
    # Payment method is a legitimate feature, so remap each payment key to one with the same method.
    payments = values(star.payments, "payment_method", "payment_id")
    map_entries = ", ".join(
        f"{key}, {dict(payments)[method]}" for method, key in payments
    )
    remapped_payment_id = F.expr(
        f"coalesce(try_element_at(map({map_entries}), payment_id), payment_id)"
    )
    outcome_overrides = {
        "order_status": "Lost",
        "ratings": 1,
        "payment_id": remapped_payment_id,
        "feedback": "Lost",
    }
    modified_df = modify_recent_rows(
        star.facts, "processing_timestamp", 90, **outcome_overrides
    )
    probabilities = [
        dict(
            values(
                delivery.predict_delivery(input_star), "transaction_id", "probability"
            )
        )
        for input_star in (star, with_facts(star, modified_df))
    ]
    assert probabilities[0] == pytest.approx(probabilities[1])


def test_churn_model_meets_auc_threshold(spark, larger_sample_dir):
    scored_pdf = queries.predict_customer_churn(spark, larger_sample_dir).toPandas()

    assert roc_auc(scored_pdf.churned, scored_pdf.probability) >= 0.78


def test_churn_predictions_ignore_purchases_after_cutoff(spark, sample_dir):
    facts_df = read_table(spark, sample_dir, FACTS)
    probabilities = [
        dict(values(churn.predict_churn(df), "customer_key", "probability"))
        for df in (
            facts_df,
            modify_recent_rows(facts_df, "transaction_date", 180, customer_key=1),
        )
    ]
    assert probabilities[0] == pytest.approx(probabilities[1])


def test_recommendations_beat_popularity_baseline(spark, larger_sample_dir):
    train_baskets, holdout_baskets = split_baskets(larger_sample_dir)
    recommendations_pdf = queries.recommend_products(
        spark, larger_sample_dir
    ).toPandas()
    recommended_products = recommendations_pdf.groupby("customer_key").product_key.agg(
        set
    )
    buyer_counts = pd.Series(
        [product for basket in train_baskets.values() for product in basket]
    ).value_counts()
    popular_products = sorted(
        buyer_counts.index, key=lambda product: (-buyer_counts[product], product)
    )
    returning_customers = train_baskets.keys() & holdout_baskets.keys()

    def recommend_popular(customer: int) -> set:
        return set(
            [
                product
                for product in popular_products
                if product not in train_baskets[customer]
            ][:5]
        )

    hits = sum(
        bool(recommended_products[customer] & holdout_baskets[customer])
        for customer in returning_customers
    )
    assert hits > sum(
        bool(recommend_popular(customer) & holdout_baskets[customer])
        for customer in returning_customers
    )


def test_recommends_up_to_five_unpurchased_products_per_customer(spark, data_dir):
    train_baskets, _ = split_baskets(data_dir)
    catalogue = set().union(*train_baskets.values())
    recommendation_rows = sorted(queries.recommend_products(spark, data_dir).collect())

    assert {row.customer_key for row in recommendation_rows} <= train_baskets.keys()
    for customer, purchased in train_baskets.items():
        customer_rows = [
            row for row in recommendation_rows if row.customer_key == customer
        ]
        new_products = {row.product_key for row in customer_rows} & (
            catalogue - purchased
        )
        assert len(new_products) == min(5, len(catalogue - purchased))
        assert [row.position for row in customer_rows] == list(
            range(1, len(new_products) + 1)
        )
        assert customer_rows == sorted(
            customer_rows, key=lambda row: (-row.score, row.product_key)
        )


def test_recommendations_ignore_purchases_after_cutoff(spark, sample_dir):
    facts_df = read_table(spark, sample_dir, FACTS).dropna(subset="product_key")
    modified_df = modify_recent_rows(facts_df, "transaction_date", 180, product_key=1)
    assert_same_rows(
        *[recommendations.recommend(df).collect() for df in (facts_df, modified_df)]
    )


def test_forecast_beats_trailing_mean_baseline(spark, larger_sample_dir):
    forecast_pdf = queries.forecast_daily_sales(spark, larger_sample_dir).toPandas()
    baseline_sql = f"""
    SELECT product_category, sum(total_amount) / 56
    FROM silver_retail JOIN silver_product USING (product_key)
    WHERE DATE '{forecast_pdf.day.min()}' - transaction_date BETWEEN 1 AND 56 GROUP BY 1"""
    baseline = forecast_pdf.product_category.map(
        dict(connect(larger_sample_dir).sql(baseline_sql).fetchall())
    )

    model_error = (forecast_pdf.forecast_sales - forecast_pdf.actual_sales).abs().sum()
    assert model_error < (baseline.fillna(0) - forecast_pdf.actual_sales).abs().sum()


def test_forecast_training_includes_oldest_of_six_years(spark, sample_dir, monkeypatch):
    original_fit = forecast.GeneralizedLinearRegression.fit
    training_stats = []

    def fit_spy(regression, days):
        training_stats.extend(days.agg(F.min("day"), F.sum("label")).first())
        return original_fit(regression, days)

    monkeypatch.setattr(forecast.GeneralizedLinearRegression, "fit", fit_spy)
    days = [date(2018, 1, 1) + timedelta(60 * step) for step in range(37)]
    facts_df = make_dataframe(
        spark, FACTS, [make_fact(transaction_date=day) for day in days]
    )
    forecast.forecast_sales(with_facts(Star.in_folder(spark, sample_dir), facts_df))

    assert training_stats == [days[0], 36]


def test_forecast_ignores_sales_within_horizon(spark, sample_dir):
    star = Star.in_folder(spark, sample_dir)
    facts_df = star.facts.dropna(subset=["product_key", "total_amount"])
    forecasts = [
        forecast.forecast_sales(with_facts(star, df)).drop("actual_sales").collect()
        for df in (
            facts_df,
            modify_recent_rows(facts_df, "transaction_date", 56, total_amount=1e6),
        )
    ]
    assert_same_rows(*forecasts)


@pytest.mark.parametrize(
    ("query", "estimate", "low", "high"),
    [
        (queries.cluster_customers, "cluster", 1, 3),
        (queries.learn_amount_imputation, "predicted_amount", 0, 1e9),
        (queries.predict_delivery_success, "probability", 0, 1),
        (queries.predict_customer_churn, "probability", 0, 1),
        (queries.forecast_daily_sales, "forecast_sales", 0, 1e9),
    ],
)
def test_all_predictions_are_in_range(spark, data_dir, query, estimate, low, high):
    assert all(
        low <= value <= high for value in values(query(spark, data_dir), estimate)
    )


def test_models_handle_single_customer_and_product(spark, sample_dir):
    first_fact = make_fact(1)
    second_fact = make_fact(
        2, transaction_date=first_fact["transaction_date"] + timedelta(400)
    )
    facts_df = make_dataframe(spark, FACTS, [first_fact, second_fact])
    star = with_facts(Star.in_folder(spark, sample_dir), facts_df)

    assert values(clusters.cluster_customers(facts_df), "cluster") == [1]
    assert values(churn.predict_churn(facts_df), "churned") == [False]
    assert values(delivery.predict_delivery(star), "probability") == [0.5, 0.5]
    assert recommendations.recommend(facts_df).isEmpty()
    forecasts = values(forecast.forecast_sales(star), "forecast_sales")
    assert len(forecasts) == 56 and all(0 <= sales <= 20 for sales in forecasts)
