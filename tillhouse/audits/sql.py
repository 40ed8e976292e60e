"""Independent DuckDB SQL implementations of the audits, used as test references."""

from tillhouse.operators.sql import (
    CSV_FILES,
    DATE_PARSE_EXPRS,
    FIRST_FAILED_RULE,
    IS_NEW,
    RULE_VIOLATION_PREDICATES,
    SIGNED_PRICE,
    HAS_VALID_FILE_NAME,
)
from tillhouse.tables import SOURCE_COLUMNS

FILE_RECONCILIATION = f"""
WITH names AS (
    SELECT source_file FROM bronze_retail UNION SELECT source_file FROM ingestion_log
    UNION SELECT file_name FROM landing_files WHERE file_name LIKE '%.csv'),
tallies AS (
    FROM names,
    LATERAL (
        SELECT count(*) AS bronze_rows, count(DISTINCT ingestion_time) AS loads
        FROM bronze_retail WHERE source_file = names.source_file),
    LATERAL (
        SELECT count(*) AS log_rows, count(*) FILTER (message = 'OK') AS ok_rows,
            coalesce(sum(rows_written) FILTER (message = 'OK'), 0)::BIGINT AS logged_rows
        FROM ingestion_log WHERE source_file = names.source_file))
SELECT source_file, bronze_rows, loads, logged_rows, CASE
    WHEN bronze_rows + log_rows = 0 THEN if(
        source_file IN (SELECT file_name FROM landing_files WHERE {IS_NEW}), 'pending', 'missed')
    WHEN ok_rows = 0 THEN if(bronze_rows = 0, 'rejected', 'unlogged')
    WHEN logged_rows <> bronze_rows THEN 'count_mismatch'
    WHEN loads > 1 THEN 'loaded_twice'
    ELSE 'ok' END AS status
FROM tallies"""

QUALITY_ISSUE_COUNTS = """
    count(*) FILTER (customer_id IS NULL) AS null_customers,
    count(*) FILTER (coalesce(ratings, 0) NOT BETWEEN 1 AND 5) AS bad_ratings,
    count(*) FILTER (age NOT BETWEEN 10 AND 100) AS bad_ages"""

QUALITY_BY_FILE = f"""
SELECT source_file, count(*) AS row_count, count(*) - count(transaction_id) AS null_ids,
    count(transaction_id) - count(DISTINCT transaction_id) AS repeated_ids,
    count(DISTINCT transaction_id) FILTER (files > 1) AS ids_in_other_files, {QUALITY_ISSUE_COUNTS},
    count(*) FILTER (coalesce({SIGNED_PRICE}, -1) < 0) AS bad_amounts
FROM (
    SELECT *, count(DISTINCT source_file) OVER (PARTITION BY transaction_id) AS files
    FROM bronze_retail)
GROUP BY 1"""

RAW_RULE_VIOLATIONS = f"""
WITH sent AS (SELECT * REPLACE ({SIGNED_PRICE} AS amount) FROM bronze_retail)
""" + " UNION ALL ".join(
    f"""SELECT '{name}' AS rule_name, {position} AS position,
        count(*) FILTER ({predicate}) AS violations,
        count(*) FILTER ({FIRST_FAILED_RULE} = '{name}') AS first_violations FROM sent"""
    for position, (name, predicate) in enumerate(RULE_VIOLATION_PREDICATES.items(), 1)
)

DATE_SHAPE_COUNTS = f"""
SELECT shape, count(*) AS row_count, count(*) FILTER (days[3] <> days[4]) AS ambiguous,
    count(*) FILTER (month(parsed) <> month) AS month_conflicts,
    min(parsed) AS first_day, max(parsed) AS last_day
FROM (
    SELECT month, days, days[winner]::DATE AS parsed, coalesce({list(DATE_PARSE_EXPRS)}[winner],
        if(trim(date, ' ') <> '', 'unreadable', 'missing')) AS shape
    FROM (
        SELECT *, list_position(list_transform(days, lambda d: d IS NOT NULL), true) AS winner
        FROM (SELECT *, [{", ".join(DATE_PARSE_EXPRS.values())}] AS days FROM bronze_retail)))
GROUP BY shape"""

_CONFLICTING_COLUMN_EXPRS = ", ".join(
    f"""if(count(DISTINCT ["{c}"]) > 1, '{c}', NULL)""" for c in SOURCE_COLUMNS
)

DUPLICATE_CONFLICTS = f"""
SELECT transaction_id, count(*) AS row_count, count(DISTINCT source_file) AS file_count,
    count(DISTINCT row({", ".join(f'"{name}"' for name in SOURCE_COLUMNS)})) AS versions,
    list_filter([{_CONFLICTING_COLUMN_EXPRS}], lambda c: c IS NOT NULL) AS differing_columns
FROM bronze_retail WHERE transaction_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1"""

TOTAL_MISMATCHES = """
SELECT transaction_id, total_amount, total_purchases * amount AS expected_total,
    total_amount - expected_total AS difference
FROM silver_retail WHERE abs(difference) > 0.005"""

_CLIPPING_PASSES = ", ".join(
    f"""kept_{n + 1} AS MATERIALIZED (
        FROM kept_{n} WINDOW category AS (PARTITION BY product_category)
        QUALIFY min(amount) OVER category = max(amount) OVER category
            OR abs(amount - avg(amount) OVER category) <= 3 * stddev_pop(amount) OVER category)"""
    for n in range(10)
)

CLIPPED_MEANS = f"""
WITH kept_0 AS MATERIALIZED (
    FROM (
        SELECT coalesce(nullif(product_category, ''), 'Misc') AS product_category,
            {SIGNED_PRICE} AS amount
        FROM bronze_retail)
    WHERE amount >= 0),
{_CLIPPING_PASSES},
passes AS (
    SELECT product_category, count(*) AS kept, avg(amount) AS mean
    FROM ({" UNION ALL ".join(f"SELECT *, {n} AS pass FROM kept_{n}" for n in range(11))})
    GROUP BY product_category, pass)
SELECT product_category, max(kept) AS row_count, arg_max(mean, kept) AS plain_mean,
    min(kept) AS kept_count, arg_min(mean, kept) AS clipped_mean,
    (count(DISTINCT kept) - 1)::INT AS rounds
FROM passes GROUP BY 1"""

STAR_INTEGRITY = " UNION ALL ".join(
    f"""SELECT '{name}' AS dimension, (SELECT count(*) FROM silver_{name}) AS members,
        count(*) - count({fact_key}) AS null_key_facts, count({fact_key}) AS dangling_facts,
        coalesce(sum(total_amount), 0) AS lost_sales,
        (SELECT count(*) FROM silver_{name} m ANTI JOIN silver_retail f ON m.{key} = f.{fact_key})
            AS unused_members,
        (SELECT count(*) - count(DISTINCT ({natural_key})) FROM silver_{name}) AS repeated_members
    FROM silver_retail f ANTI JOIN silver_{name} m ON m.{key} = f.{fact_key}"""
    for name, fact_key, key, natural_key in (
        ("customer", "customer_key", "customer_key", "customer_id"),
        (
            "product",
            "product_key",
            "product_key",
            "products, product_category, product_brand, product_type",
        ),
        ("payment", "payment_id", "payment_id", "payment_method, order_status"),
        ("shipping", "shipping_id", "shipping_id", "shipping_method"),
        ("date", "date_id", "date_key", "date"),
    )
)

DUPLICATE_FILES = f"""
SELECT file_name, modified_at, len(lines) AS records, first(file_name) OVER copies AS copy_of,
    first(loadable) OVER copies AS original_loadable,
    loadable AND count(*) FILTER (loadable) OVER copies > 1 AS loads_twice
FROM (SELECT * RENAME (records AS lines), {HAS_VALID_FILE_NAME} AS loadable FROM ({CSV_FILES}))
WHERE len(lines) > 0
WINDOW copies AS (PARTITION BY column_names, lines ORDER BY modified_at, file_name)
QUALIFY file_name <> copy_of"""

DAILY_VOLUMES = """
WITH days AS (
    SELECT day, (SELECT count(*) FROM silver_retail WHERE transaction_date = day) AS n
    FROM (SELECT unnest(generate_series(
        min(transaction_date), max(transaction_date), INTERVAL 1 DAY))::DATE AS day
    FROM silver_retail))
SELECT day, n AS order_count, usual AS usual_orders, coalesce(
    n NOT BETWEEN usual / 2 AND usual * 2 AND (n - usual) ** 2 > 9 * greatest(n, usual), false
) AS unusual
FROM days, LATERAL (
    SELECT avg(earlier.n) AS usual FROM days AS earlier
    WHERE days.day - earlier.day IN (7, 14, 21, 28, 35, 42, 49, 56))"""

LATE_ARRIVALS = """
SELECT date_trunc('month', transaction_date)::DATE AS sales_month, count(*) AS order_count,
    count(*) FILTER (delay > 1) AS late_orders,
    coalesce(sum(total_amount) FILTER (delay > 1), 0) AS late_sales,
    max(delay)::INT AS longest_delay_days
FROM (SELECT *, processing_timestamp::DATE - transaction_date AS delay FROM silver_retail)
WHERE transaction_date IS NOT NULL GROUP BY 1"""

PRICE_OUTLIERS = """
SELECT transaction_id, product_key, amount, exp(avg(ln(amount)) OVER (PARTITION BY product_key
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)) AS usual_amount
FROM silver_retail WHERE amount > 0 AND product_key IS NOT NULL
QUALIFY amount > 20 * usual_amount"""
