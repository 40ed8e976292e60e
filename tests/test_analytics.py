"""Tests for exact and approximate analytics queries on the star schema."""

from bisect import bisect_left, bisect_right

from tests.comparing import (
    assert_matches,
    assert_same_rows,
    connect,
    parametrize_queries,
)
from tillhouse.analytics import queries, sql


@parametrize_queries(
    {
        queries.sales_rollup: sql.CALENDAR_ROLLUP,
        queries.sales_trends_by_country: sql.COUNTRY_TRENDS,
        queries.segment_sales_cube: sql.SEGMENT_CUBE,
        queries.top_products_by_country: sql.TOP_PRODUCTS_BY_COUNTRY,
        queries.cohort_retention: sql.COHORT_RETENTION,
        queries.loyalty_migration: sql.SEGMENT_MIGRATION,
        queries.rfm_scores: sql.RFM_SCORES,
        queries.brand_loyalty: sql.BRAND_LOYALTY,
    }
)
def test_analytics_query_matches_sql(spark, data_dir, duck, query, statement):
    assert_matches(query(spark, data_dir), duck.sql(statement))


def reference_association_rules(data_dir: str) -> list[tuple]:
    purchases_sql = """
    SELECT product_key, list(customer_key)
    FROM silver_retail JOIN silver_customer USING (customer_key)
    WHERE customer_id <> 'Unknown_Customer' AND product_key IS NOT NULL GROUP BY 1"""
    buyers_by_product = {
        product: set(keys)
        for product, keys in connect(data_dir).sql(purchases_sql).fetchall()
    }
    all_buyers = set().union(*buyers_by_product.values())
    support, stack = {}, [((), all_buyers)]
    while stack:
        itemset, itemset_buyers = stack.pop()
        support[itemset] = len(itemset_buyers)
        for product, buyers in buyers_by_product.items():
            if (product,) > itemset[-1:] and len(itemset_buyers & buyers) >= max(
                5, len(all_buyers) / 500
            ):
                stack.append(((*itemset, product), itemset_buyers & buyers))
    return [
        (
            list(antecedent),
            product,
            count,
            count / support[antecedent],
            count / support[antecedent] / base_rate,
        )
        for itemset, count in support.items()
        for product in itemset
        if (antecedent := tuple(item for item in itemset if item != product))
        and (base_rate := support[(product,)] / len(all_buyers))
    ]


def test_affinity_rules_match_reference_implementation(spark, data_dir):
    rules_df = queries.product_affinity_rules(spark, data_dir)
    assert_same_rows(rules_df.collect(), reference_association_rules(data_dir))


def test_affinity_rules_handle_basket_containing_most_products(
    spark, larger_sample_dir
):
    expected = reference_association_rules(larger_sample_dir)

    assert max(len(antecedent) for antecedent, *_ in expected) > 1
    assert_same_rows(
        queries.product_affinity_rules(spark, larger_sample_dir).collect(), expected
    )


def check_active_customers(spark, data_dir):
    approx_rows = sorted(queries.approx_active_customers(spark, data_dir).collect())
    exact_rows = sorted(connect(data_dir).sql(sql.EXACT_ACTIVE_CUSTOMERS).fetchall())

    assert [row[:3] for row in approx_rows] == [row[:3] for row in exact_rows]
    for (*_, approx_count), (*_, exact_count) in zip(approx_rows, exact_rows):
        assert abs(approx_count - exact_count) <= max(2, 0.1 * exact_count)


def check_order_quantiles(spark, data_dir):
    approx_rows = queries.approx_order_quantiles(spark, data_dir).collect()
    totals_by_category = dict(connect(data_dir).sql(sql.SORTED_ORDER_TOTALS).fetchall())

    assert sorted(row.product_category for row in approx_rows) == sorted(
        totals_by_category
    )
    for category, count, *estimates in approx_rows:
        totals = totals_by_category[category]
        assert count == len(totals)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = range(
                bisect_left(totals, estimate) + 1, bisect_right(totals, estimate) + 1
            )
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.001 * count + 1
            )


def test_estimates_are_within_tolerance_on_small_tables(spark, data_dir):
    check_active_customers(spark, data_dir)
    check_order_quantiles(spark, data_dir)


def test_estimates_are_within_tolerance_when_sketches_are_inexact(
    spark, larger_sample_dir
):
    check_active_customers(spark, larger_sample_dir)
    check_order_quantiles(spark, larger_sample_dir)
