"""Tests for the eighteen standard reports."""

from tests.building import make_customer, make_fact, make_dataframe, values
from tests.comparing import (
    assert_matches,
    assert_same_rows,
    connect,
    parametrize_queries,
)
from tillhouse.plans.publishing import save_reports
from tillhouse.plans.queries import run_all_reports
from tillhouse.plans.sql import REPORT_SIZES
from tillhouse.reports import customers, queries, sql
from tillhouse.sources.parquet_store import ParquetStore
from tillhouse.sources.warehouse import Star
from tillhouse.tables import CUSTOMERS, FACTS


@parametrize_queries(
    {
        queries.age_groups: sql.BUYERS_BY_AGE_GROUP,
        queries.gender_split: sql.CUSTOMERS_BY_GENDER,
        queries.income_split: sql.CUSTOMERS_BY_INCOME,
        queries.segment_split: sql.CUSTOMERS_BY_SEGMENT,
        queries.loyalty_by_orders: sql.LOYALTY_BY_ORDERS,
        queries.loyalty_by_spend: sql.LOYALTY_BY_SPEND,
        queries.daily_sales: sql.DAILY_SALES,
        queries.monthly_sales: sql.MONTHLY_SALES,
        queries.yearly_sales: sql.YEARLY_SALES,
        queries.regional_sales: sql.REGIONAL_SALES,
        queries.brand_performance: sql.BRAND_PERFORMANCE,
        queries.top_five_products: sql.BEST_SELLERS,
        queries.bottom_five_brands: sql.WEAKEST_BRANDS,
        queries.top_five_revenue: sql.HIGHEST_REVENUE,
        queries.bottom_five_revenue: sql.LOWEST_REVENUE,
        queries.shipping_status: sql.ORDERS_BY_SHIPPING_AND_STATUS,
        queries.delivery_rate: sql.DELIVERY_RATE,
        queries.payment_reliability: sql.PAYMENT_RELIABILITY,
    }
)
def test_report_matches_reference_sql(spark, data_dir, duck, query, statement):
    assert_matches(
        query(spark, data_dir), duck.sql(statement), ordered="ORDER BY" in statement
    )


def test_row_counts_include_empty_reports(spark, data_dir, duck):
    assert_matches(run_all_reports(spark, data_dir), duck.sql(REPORT_SIZES))


def test_saved_reports_contain_full_results(spark, sample_dir, tmp_path):
    report_store = ParquetStore(spark, str(tmp_path))
    duck = connect(sample_dir)
    saved_tables = save_reports(Star.in_folder(spark, sample_dir), report_store)

    assert [table.name for table in saved_tables] == list(sql.BY_REPORT_NAME)
    for table in saved_tables:
        assert_matches(
            report_store.read(table), duck.sql(sql.BY_REPORT_NAME[table.name])
        )
    statement = "SELECT year, count(*) FROM silver_retail JOIN silver_date ON date_id = date_key"
    results = spark.sql(f"{statement} GROUP BY 1"), duck.sql(f"{statement} GROUP BY 1")
    assert_same_rows(results[0].collect(), results[1].fetchall())


def make_star_from_amounts(spark, *customer_amounts: list[float | None]) -> Star:
    """Build a star schema with one customer per list and one fact row per amount."""
    rows_by_table = {
        CUSTOMERS: [make_customer(key) for key in range(len(customer_amounts))],
        FACTS: [
            make_fact(customer_key=key, amount=amount)
            for key, amounts in enumerate(customer_amounts)
            for amount in amounts
        ],
    }
    return Star(lambda table: make_dataframe(spark, table, rows_by_table[table]))


def collect_segments(report_df) -> list[str]:
    return [
        segment for _, segment in values(report_df, "customer_id", "loyalty_segment")
    ]


def test_spend_bands_leave_a_gap_below_vip(spark):
    star = make_star_from_amounts(
        spark, [999.5], [1000], [4999], [4999.5], [5000], [None]
    )
    expected = ["At Risk", "Regular", "Regular", "At Risk", "VIP", "At Risk"]
    assert collect_segments(customers.loyalty_by_spend(star)) == expected


def test_vip_by_orders_requires_ten_orders_and_spend_above_threshold(spark):
    star = make_star_from_amounts(
        spark, [1001] * 10, [1000] * 10, [9000] * 9, [None] * 10, [9000] * 2
    )
    expected = ["VIP", "Regular", "Regular", "Regular", "At Risk"]
    assert collect_segments(customers.loyalty_by_orders(star)) == expected
