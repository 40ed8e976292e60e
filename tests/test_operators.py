"""Tests for the transformations from bronze rows to silver rows and facts."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.building import make_dataframe, make_sale, values
from tests.comparing import assert_matches, parametrize_queries
from tillhouse.operators import dimensions, queries, screening, sql
from tillhouse.operators.cleaning import clean
from tillhouse.operators.rules import first_failed_rule
from tillhouse.operators.silver import silver_from_bronze
from tillhouse.tables import BRONZE, CUSTOMERS, DATES

NOW = datetime(2025, 6, 1, 3, 0)


@parametrize_queries(
    {
        queries.parse_dates: sql.PARSED_DATES,
        queries.clean_bronze: sql.CLEANED_ROWS,
        queries.dedup_latest: sql.LATEST_VERSIONS,
        queries.apply_business_rules: sql.RULE_RESULTS,
        queries.mend_rejected_rows: sql.REPAIRED_ROWS,
    }
)
def test_transformation_matches_reference_sql(spark, data_dir, duck, query, statement):
    assert_matches(query(spark, data_dir), duck.sql(statement))


def test_silver_matches_reference_sql(spark, data_dir, duck):
    silver_df = queries.silver_wide(spark, data_dir)

    assert_matches(silver_df.drop("processing_timestamp"), duck.sql(sql.SILVER_ROWS))
    assert silver_df.filter("processing_timestamp IS NULL").isEmpty()


@pytest.mark.parametrize(
    ("column", "cleanings"),
    [
        ("customer_id", {7: "7", 1 << 40: "1099511627776", None: "Unknown_Customer"}),
        (
            "phone",
            {"(12) 3": "0000000123", "1" * 12: "1" * 10, "none": "0" * 10, None: None},
        ),
        (
            "zipcode",
            {"AB1 2CD": "000012", "12345678": "123456", "１２": "000000", None: None},
        ),
        ("age", {9: None, 10: 10, 100: 100, 101: None, None: None}),
        ("gender", {"U": "Unknown", None: "Unknown", "u": "u", "": ""}),
        ("income", {"Med": "Medium", "med": "med", None: None}),
        ("customer_segment", {None: "Unknown", "": ""}),
        (
            "amount",
            {" 1,250.5 ": 1250.5, "1e2": 100.0, "-1": None, "NaN": None, "$5": None},
        ),
        ("product_category", {None: "Misc", "": "Misc", " ": " "}),
        ("product_brand", {None: "Unknown Brand", "": ""}),
        ("feedback", {None: "No Feedback", "": ""}),
        ("payment_method", {"GPay": "Other", "GPay ": "GPay ", None: None}),
        ("ratings", {None: 0, -1: 0, 1: 1, 5: 5, 6: 0}),
        (
            "products",
            {None: "Unknown_Product", "  ": "Unknown_Product", "Atlas ": "Atlas "},
        ),
    ],
)
def test_clean_standardizes_column_values(spark, column, cleanings):
    bronze_df = make_dataframe(
        spark,
        BRONZE,
        [make_sale(i, **{column: raw_value}) for i, raw_value in enumerate(cleanings)],
    )

    assert values(clean(bronze_df), "transaction_id", column) == list(
        enumerate(cleanings.values())
    )


def test_clean_normalizes_column_names_and_handles_untyped_or_missing_columns(spark):
    bronze_df = spark.range(1).select(
        F.col("id").alias(" Transaction_ID"), F.lit(None).alias("AGE")
    )

    assert clean(bronze_df).dtypes == [
        ("transaction_id", "bigint"),
        ("age", "int"),
        ("transaction_ts", "timestamp_ntz"),
        ("date_id", "int"),
    ]


def test_error_reason_is_first_failed_rule(spark):
    violations = {
        "invalid_age": {"age": 101},
        "negative_amounts": {"amount": "-1"},
        "invalid_ratings": {"ratings": 0},
        "invalid_email": {"email": "ada@shop.example\n"},
        "invalid_gender": {"gender": "X"},
        "invalid_income": {"income": "Huge"},
        "invalid_payment": {"payment_method": "cash"},
    }
    rows = [dict.fromkeys(BRONZE.columns)]
    invalid_fields = {}
    for reason, violation in reversed(violations.items()):
        invalid_fields |= violation
        rows.append(make_sale(feedback=reason, **invalid_fields))
    raw_df = make_dataframe(spark, BRONZE, rows).withColumn(
        "amount", F.col("amount").cast("double")
    )

    results = raw_df.select("feedback", first_failed_rule(raw_df.columns)).collect()
    assert all(expected == actual for expected, actual in results)


def test_deduplication_keeps_latest_version_even_if_invalid(spark):
    rows = [
        make_sale(1, date=None, feedback="undated"),
        make_sale(1, date="2024-01-05", ingestion_time=NOW, feedback="older order"),
        make_sale(1, date="2024-01-06", ratings=None, feedback="newest order"),
        make_sale(None, feedback="without id"),
        make_sale(None, feedback="without id"),
    ]
    validated_df = screening.validate_rows(clean(make_dataframe(spark, BRONZE, rows)))

    assert values(validated_df, "feedback", "error_reason") == [
        ("newest order", "invalid_ratings"),
        ("older order", "duplicate_transaction"),
        ("undated", "duplicate_transaction"),
        ("without id", "mandatory_null"),
        ("without id", "mandatory_null"),
    ]


def test_prices_are_imputed_from_valid_rows_only(spark):
    rows = [
        make_sale(1, amount="10"),
        make_sale(2, amount="20"),
        make_sale(3, amount=None),
        make_sale(4, amount="60", product_category="Toys"),
        make_sale(5, amount=None, product_category="Vouchers"),
        make_sale(6, amount="1000", ratings=None),
    ]
    silver_df = silver_from_bronze(make_dataframe(spark, BRONZE, rows), NOW)

    assert dict(values(silver_df, "transaction_id", "amount")) == {
        1: 10,
        2: 20,
        3: 15,
        4: 60,
        5: 30,
    }


def test_missing_total_column_is_derived_from_quantity_and_source_price(spark):
    rows = [
        make_sale(1, amount="7"),
        make_sale(1, amount="2.505", ingestion_time=NOW),
        make_sale(2, amount=None),
    ]
    bronze_df = make_dataframe(spark, BRONZE, rows).drop(
        "total_amount", "date", "phone"
    )
    silver_df = silver_from_bronze(bronze_df, NOW)

    assert "phone" not in silver_df.columns
    assert values(
        silver_df, "transaction_id", "transaction_date", "amount", "total_amount"
    ) == [
        (1, None, 2.505, 5.01),
        (2, None, 2.505, None),
    ]


def test_new_customers_use_latest_sale_and_get_keys_in_lexicographic_order(spark):
    rows = [
        make_sale(1, customer_id=9, date="2024-01-06", city=None, age=None),
        make_sale(2, customer_id=9, date="2024-01-05"),
        make_sale(3, customer_id=10),
        make_sale(4, customer_id=7, city="Elsewhere"),
    ]
    silver_df = silver_from_bronze(make_dataframe(spark, BRONZE, rows), NOW)
    existing_df = make_dataframe(
        spark, CUSTOMERS, [make_sale(customer_key=40, customer_id="7")]
    )

    new_customers_df = dimensions.CUSTOMER.new_members(silver_df, existing_df)
    assert values(new_customers_df, "customer_key", "customer_id", "city", "age") == [
        (41, "10", "Northby", 30),
        (42, "9", "unknown", 0),
    ]


def test_date_dimension_fills_gaps_around_existing_dates(spark):
    rows = [make_sale(1, date="2024-02-28 23:59:59"), make_sale(2, date="2024-03-02")]
    silver_df = silver_from_bronze(make_dataframe(spark, BRONZE, rows), NOW)
    existing_df = make_dataframe(
        spark, DATES, [{"date_key": 5, "date": date(2024, 3, 1)}]
    )

    new_dates_df = dimensions.DATE.new_members(silver_df, existing_df)
    assert values(new_dates_df, "date_key", "day", "day_of_week") == [
        (6, 28, 4),
        (7, 29, 5),
        (8, 2, 7),
    ]
