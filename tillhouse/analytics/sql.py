"""Independent DuckDB SQL implementations of the analytics queries, used as test references."""

from tillhouse.reports.sql import (
    AGE_GROUP,
    CUSTOMER_FACTS,
    DATED_FACTS,
    PRODUCT_FACTS,
    loyalty_segment,
)

_HAS_DATE_AND_AMOUNT = "transaction_date IS NOT NULL AND total_amount IS NOT NULL"
_HAS_DATE_AND_KNOWN_CUSTOMER = (
    "transaction_date IS NOT NULL AND customer_id <> 'Unknown_Customer'"
)

CALENDAR_ROLLUP = f"""
SELECT CASE grouping(year, month, day)
        WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'all' END AS grain,
    year, month, day, count(*) AS order_count, count(DISTINCT customer_key) AS customers,
    sum(total_amount) AS total_sales
FROM {DATED_FACTS} GROUP BY ROLLUP (year, month, day) HAVING count(*) > 0"""

COUNTRY_TRENDS = f"""
WITH sales AS (
    SELECT country, date_trunc('month', transaction_date)::TIMESTAMP AS period,
        sum(total_amount) AS total
    FROM {CUSTOMER_FACTS} WHERE {_HAS_DATE_AND_AMOUNT} GROUP BY ALL),
periods AS (
    SELECT country, unnest(generate_series(min(period), max(period), INTERVAL 1 MONTH)) AS period
    FROM sales GROUP BY country),
filled AS (
    SELECT country, period, coalesce(total, 0) AS total_sales
    FROM periods LEFT JOIN sales USING (country, period))
SELECT country, year(period)::INT AS year, month(period)::INT AS month, total_sales,
    lag(total_sales) OVER timeline AS previous_month_sales,
    lag(total_sales, 12) OVER timeline AS previous_year_sales,
    sum(total_sales) OVER (PARTITION BY country, year(period) ORDER BY period) AS year_to_date
FROM filled WINDOW timeline AS (PARTITION BY country ORDER BY period)"""

SEGMENT_CUBE = f"""
SELECT age_group, gender, income, customer_segment, count(DISTINCT customer_key) AS customers,
    count(*) AS order_count, sum(total_amount) AS total_sales
FROM (SELECT *, {AGE_GROUP} AS age_group FROM {CUSTOMER_FACTS})
GROUP BY CUBE (age_group, gender, income, customer_segment) HAVING count(*) > 0"""

TOP_PRODUCTS_BY_COUNTRY = f"""
SELECT country, year, (row_number() OVER (PARTITION BY country, year
        ORDER BY total_sales DESC, products, product_category, product_brand))::INT AS position,
    products, product_category, product_brand, total_sales
FROM (
    SELECT country, year(transaction_date)::INT AS year, products, product_category,
        product_brand, round(sum(total_amount), 2) AS total_sales
    FROM {CUSTOMER_FACTS} JOIN silver_product USING (product_key) WHERE {_HAS_DATE_AND_AMOUNT} GROUP BY ALL)
QUALIFY position <= 5"""

COHORT_RETENTION = f"""
WITH purchases AS (
    SELECT customer_key, transaction_date,
        date_trunc('month', min(transaction_date) OVER (PARTITION BY customer_key))::DATE
            AS cohort_month
    FROM {CUSTOMER_FACTS} WHERE {_HAS_DATE_AND_KNOWN_CUSTOMER}),
cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_key) AS cohort_size FROM purchases GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, transaction_date)::INT AS months_since,
    count(DISTINCT customer_key) AS active_customers, cohort_size,
    active_customers / cohort_size AS retention
FROM purchases JOIN cohorts USING (cohort_month) GROUP BY 1, 2, 4"""

SEGMENT_MIGRATION = f"""
WITH yearly AS (
    SELECT customer_key, year(transaction_date)::INT AS year,
        {loyalty_segment("count(*)", "round(sum(amount), 2)")} AS segment
    FROM silver_retail WHERE transaction_date IS NOT NULL GROUP BY 1, 2)
SELECT year, coalesce(earlier, 'Inactive') AS from_segment,
    coalesce(segment, 'Inactive') AS to_segment, count(*) AS customers
FROM (SELECT customer_key, year + 1 AS year, segment AS earlier FROM yearly)
FULL JOIN yearly USING (customer_key, year)
WHERE year > (SELECT min(year) FROM yearly) AND year <= (SELECT max(year) FROM yearly)
GROUP BY ALL"""

RFM_SCORES = f"""
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY spend_cents) - 1) // count(*) OVER ())::INT AS spend_score
FROM (
    SELECT customer_id, max(transaction_date) AS last_purchase, count(*) AS total_orders,
        coalesce(sum(round(amount * 100)::BIGINT), 0)::BIGINT AS spend_cents
    FROM {CUSTOMER_FACTS} WHERE {_HAS_DATE_AND_KNOWN_CUSTOMER} GROUP BY 1)"""

BRAND_LOYALTY = f"""
SELECT product_category, product_brand, count(DISTINCT customer_key) AS buyers,
    count(DISTINCT customer_key) FILTER (times_bought > 1) AS repeat_buyers,
    count(next_brand) AS followed, count(*) FILTER (next_brand = product_brand) AS stayed,
    stayed / nullif(followed, 0) AS loyalty_rate
FROM (
    SELECT customer_key, product_category, product_brand,
        count(*) OVER (PARTITION BY customer_key, product_category, product_brand) AS times_bought,
        lead(product_brand) OVER (PARTITION BY customer_key, product_category
            ORDER BY transaction_date, transaction_id) AS next_brand
    FROM {PRODUCT_FACTS} WHERE transaction_date IS NOT NULL)
GROUP BY 1, 2"""

EXACT_ACTIVE_CUSTOMERS = f"""
WITH dated AS (FROM {CUSTOMER_FACTS} WHERE transaction_date IS NOT NULL)
SELECT country, day, count(*) AS order_count, count(DISTINCT customer_key) AS active_customers
FROM (SELECT country, customer_key, transaction_date + unnest(range(30))::INT AS day FROM dated)
WHERE day <= (SELECT max(transaction_date) FROM dated) GROUP BY ALL"""

SORTED_ORDER_TOTALS = f"""
SELECT product_category, list(total_amount ORDER BY total_amount) AS totals
FROM {PRODUCT_FACTS} WHERE total_amount IS NOT NULL GROUP BY 1"""
