"""Independent DuckDB SQL implementations of the jobs, used as expected results in tests."""

from tillhouse.operators.sql import IS_LATEST, VALIDATED_ROWS, SILVER_ROWS
from tillhouse.reports.sql import BY_REPORT_NAME

_PRODUCT_NATURAL_KEY = "products, product_category, product_brand, product_type"


def _extend_dimension_sql(
    table: str, key: str, natural_key: str, members_sql: str
) -> str:
    return f"""
    FROM {table} UNION ALL BY NAME
    SELECT *, (SELECT coalesce(max({key}), 0) FROM {table})
        + row_number() OVER (ORDER BY {natural_key}) AS {key}
    FROM ({members_sql}) ANTI JOIN {table} USING ({natural_key})"""


_CUSTOMERS = _extend_dimension_sql(
    "silver_customer",
    "customer_key",
    "customer_id",
    """SELECT DISTINCT ON (customer_id) customer_id, coalesce(age, 0) AS age,
        coalesce(COLUMNS(['name', 'email', 'address', 'phone', 'city', 'state', 'zipcode',
            'country', 'gender', 'income', 'customer_segment']), 'unknown')
    FROM silver ORDER BY transaction_date DESC NULLS LAST, transaction_id DESC""",
)
_PRODUCTS = _extend_dimension_sql(
    "silver_product",
    "product_key",
    _PRODUCT_NATURAL_KEY,
    """SELECT DISTINCT products, product_category, product_brand,
        coalesce(product_type, 'unknown') AS product_type FROM silver""",
)
_PAYMENTS = _extend_dimension_sql(
    "silver_payment",
    "payment_id",
    "payment_method, order_status",
    """SELECT DISTINCT payment_method, coalesce(order_status, 'unknown') AS order_status
    FROM silver WHERE payment_method IS NOT NULL""",
)
_SHIPPING = _extend_dimension_sql(
    "silver_shipping",
    "shipping_id",
    "shipping_method",
    "SELECT DISTINCT shipping_method FROM silver WHERE shipping_method IS NOT NULL",
)
_DATES = _extend_dimension_sql(
    "silver_date",
    "date_key",
    "date",
    """SELECT date, year(date)::INT AS year, month(date)::INT AS month, day(date)::INT AS day,
        dayofweek(date)::INT + 1 AS day_of_week
    FROM (SELECT unnest(generate_series(
        coalesce(min(transaction_date)::DATE, current_date - 1825),
        coalesce(max(transaction_date)::DATE, current_date), INTERVAL 1 DAY))::DATE AS date
    FROM silver)""",
)

_WITH_SILVER = f"WITH silver AS MATERIALIZED ({SILVER_ROWS})"

CUSTOMERS_AFTER_LOAD = _WITH_SILVER + _CUSTOMERS
PRODUCTS_AFTER_LOAD = _WITH_SILVER + _PRODUCTS
PAYMENTS_AFTER_LOAD = _WITH_SILVER + _PAYMENTS
SHIPPING_AFTER_LOAD = _WITH_SILVER + _SHIPPING
DATES_AFTER_LOAD = _WITH_SILVER + _DATES

# Excludes processing_timestamp, which changes on every run.
FACTS_AFTER_LOAD = f"""{_WITH_SILVER}
SELECT COLUMNS(lambda name: name <> 'processing_timestamp') FROM silver_retail
UNION ALL
SELECT transaction_id, transaction_date::DATE, date_key, customer_key, product_key, payment_id,
    shipping_id, amount, total_amount, total_purchases, order_status, ratings, feedback
FROM silver ANTI JOIN silver_retail USING (transaction_id)
LEFT JOIN ({_CUSTOMERS}) USING (customer_id)
LEFT JOIN ({_PRODUCTS}) USING ({_PRODUCT_NATURAL_KEY})
LEFT JOIN ({_PAYMENTS}) USING (payment_method, order_status)
LEFT JOIN ({_SHIPPING}) USING (shipping_method)
LEFT JOIN (SELECT date, min(date_key) AS date_key FROM ({_DATES}) GROUP BY date)
    ON date = transaction_date::DATE"""

FACTS_AFTER_FIRST_LOAD = f"""
WITH silver_retail AS (FROM main.silver_retail LIMIT 0),
    silver_customer AS (FROM main.silver_customer LIMIT 0),
    silver_product AS (FROM main.silver_product LIMIT 0),
    silver_payment AS (FROM main.silver_payment LIMIT 0),
    silver_shipping AS (FROM main.silver_shipping LIMIT 0),
    silver_date AS (FROM main.silver_date LIMIT 0)
FROM ({FACTS_AFTER_LOAD})"""

REJECTED_ROWS = f"FROM ({VALIDATED_ROWS}) WHERE error_reason IS NOT NULL"

# Error table rows, with the JSON payload expanded into columns.
ERROR_ROW_CONTENTS = f"FROM ({VALIDATED_ROWS}) WHERE NOT {IS_LATEST}"

QUALITY_METRICS = f"""
UNPIVOT (
    SELECT COLUMNS(*)::VARCHAR FROM (
        SELECT count(*) AS rows_total,
            count(*) FILTER (ratings NOT BETWEEN 1 AND 5) AS invalid_ratings_count,
            count(*) FILTER (age NOT BETWEEN 10 AND 100) AS invalid_age_count,
            count(*) FILTER (amount < 0) AS negative_amount_count,
            count(*) FILTER (gender = 'Unknown') AS mapped_gender_count,
            count(*) FILTER (income = 'Medium') AS mapped_income_count,
            count(*) FILTER (payment_method = 'Other') AS mapped_payment_count
        FROM ({VALIDATED_ROWS}) WHERE {IS_LATEST}
    ) POSITIONAL JOIN (
        SELECT count(*) AS rows_final,
            count(*) FILTER (customer_id = 'Unknown_Customer') AS null_customer_count,
            count(*) FILTER (amount IS NULL) AS null_amount_count
        FROM ({SILVER_ROWS})))
ON COLUMNS(*) INTO NAME metric_name VALUE metric_value"""


def _join_canonical_keys_sql(members_sql: str, key: str, natural_key: str) -> str:
    lowercase_args = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
    normalized_key = ", ".join(
        f"translate(trim({column}, ' '), {lowercase_args})"
        for column in natural_key.split(", ")
    )
    return f"""LEFT JOIN (
        SELECT {key}, min({key}) OVER (PARTITION BY {normalized_key}) AS kept_{key} FROM ({members_sql})
    ) USING ({key})"""


KEYS_WITH_VARIANTS_MERGED = f"""
SELECT transaction_id, new[1] AS product_key, new[2] AS payment_id, new[3] AS shipping_id,
    new IS DISTINCT FROM old AS changed
FROM (
    SELECT transaction_id, [product_key, payment_id, shipping_id] AS old,
        [coalesce(kept_product_key, product_key), coalesce(kept_payment_id, payment_id),
            coalesce(kept_shipping_id, shipping_id)] AS new
    FROM ({FACTS_AFTER_LOAD})
    {_join_canonical_keys_sql(PRODUCTS_AFTER_LOAD, "product_key", _PRODUCT_NATURAL_KEY)}
    {_join_canonical_keys_sql(PAYMENTS_AFTER_LOAD, "payment_id", "payment_method, order_status")}
    {_join_canonical_keys_sql(SHIPPING_AFTER_LOAD, "shipping_id", "shipping_method")})"""

DEDUPLICATED_LOADS = """
SELECT * EXCLUDE (size)
FROM (SELECT *, count(*) OVER (PARTITION BY source_file, ingestion_time) AS size FROM bronze_retail)
QUALIFY rank() OVER (PARTITION BY source_file ORDER BY size DESC, ingestion_time DESC) = 1"""

DETAILS_AFTER_ERASURE = """
WITH sightings AS (
    SELECT customer_id::VARCHAR AS customer_id, ingestion_time AS seen FROM bronze_retail
    UNION ALL
    SELECT customer_id, processing_timestamp
    FROM silver_retail LEFT JOIN silver_customer USING (customer_key)
), details AS (
    SELECT 'bronze_retail' AS table_name, customer_id::VARCHAR AS customer_id, transaction_id,
        name, email, phone, address, ingestion_time, NULL AS stand_in
    FROM bronze_retail
    UNION ALL
    SELECT 'silver_customer', customer_id, NULL, name, email, phone, address, NULL, 'unknown'
    FROM silver_customer
), judged AS (
    SELECT *, coalesce(if(customer_id IS NULL, ingestion_time, last_seen)
        <= (SELECT max(seen) FROM sightings) - INTERVAL 365 DAYS, true) AS erased
    FROM details
    LEFT JOIN (SELECT customer_id, max(seen) AS last_seen FROM sightings GROUP BY 1)
    USING (customer_id)
)
SELECT table_name, customer_id, transaction_id,
    if(erased, stand_in, COLUMNS('^(name|email|phone|address)$')) AS "\\1", erased
FROM judged"""

MERGED_STATUSES = """
SELECT transaction_id, fact.order_status AS previous_status,
    coalesce(sent, fact.order_status) AS order_status,
    coalesce(sent, fact.order_status) IS DISTINCT FROM fact.order_status AS changed
FROM silver_retail AS fact LEFT JOIN (
    SELECT transaction_id, first(order_status ORDER BY ingestion_time DESC, order_status) AS sent
    FROM bronze_retail WHERE order_status IS NOT NULL GROUP BY 1) USING (transaction_id)"""

REFRESHED_CUSTOMERS = """
WITH sent AS (
    SELECT customer_id::VARCHAR AS customer_id, first(
        [address, city, state, country, customer_segment] ORDER BY ingestion_time DESC,
        transaction_id DESC NULLS LAST, address, city, state, country, customer_segment) AS latest
    FROM bronze_retail
    WHERE (address || city || state || country || customer_segment) IS NOT NULL GROUP BY 1)
SELECT customer_key, customer_id, fresh[1] AS address, fresh[2] AS city, fresh[3] AS state,
    fresh[4] AS country, fresh[5] AS customer_segment, fresh <> stale AS changed
FROM (
    SELECT *, [address, city, state, country, customer_segment] AS stale,
        coalesce(latest, stale) AS fresh
    FROM silver_customer LEFT JOIN sent USING (customer_id))"""

CUSTOMER_VERSIONS = """
WITH observations AS (
    SELECT customer_id, ingestion_time, first([address, city, customer_segment]
        ORDER BY transaction_id DESC NULLS LAST, address, city, customer_segment) AS seen
    FROM bronze_retail
    WHERE (customer_id || address || city || customer_segment) IS NOT NULL GROUP BY 1, 2),
openings AS (
    FROM observations
    QUALIFY seen IS DISTINCT FROM lag(seen) OVER (PARTITION BY customer_id ORDER BY ingestion_time))
SELECT customer_id, (row_number() OVER timeline)::INT AS version, seen[1] AS address,
    seen[2] AS city, seen[3] AS customer_segment, ingestion_time AS valid_from,
    lead(ingestion_time) OVER timeline AS valid_to
FROM openings WINDOW timeline AS (PARTITION BY customer_id ORDER BY ingestion_time)"""

DAILY_SUMMARY = """
SELECT transaction_date, count(*) AS order_count,
    count(*) FILTER (processing_timestamp >
        (SELECT max(processing_timestamp) - INTERVAL 7 DAY FROM silver_retail)) AS new_orders,
    sum(total_amount) AS total_sales
FROM silver_retail WHERE transaction_date IS NOT NULL GROUP BY 1"""

FLAT_SALES = f"""
SELECT transaction_id, transaction_date, year, month, day_of_week, customer_id, country, age,
    gender, income, customer_segment, {_PRODUCT_NATURAL_KEY}, payment_method, shipping_method, amount,
    total_amount, total_purchases, fact.order_status, ratings
FROM silver_retail AS fact
LEFT JOIN silver_date ON date_id = date_key
LEFT JOIN silver_customer USING (customer_key)
LEFT JOIN silver_product USING (product_key)
LEFT JOIN silver_payment USING (payment_id)
LEFT JOIN silver_shipping USING (shipping_id)"""

REPORT_SIZES = " UNION ALL ".join(
    f"SELECT '{name}' AS report, count(*) AS row_count FROM ({report_sql})"
    for name, report_sql in BY_REPORT_NAME.items()
)

REPAIRED_DATE_KEYS = f"""
WITH silver AS (FROM silver_retail)
SELECT transaction_id, fact.date_id AS previous_date_id, date_key AS date_id
FROM silver AS fact JOIN (SELECT date, min(date_key) AS date_key FROM ({_DATES}) GROUP BY date)
    ON date = transaction_date
WHERE fact.date_id IS DISTINCT FROM date_key"""
