"""Independent DuckDB SQL reference implementations of the operators, for comparison in tests."""

from tillhouse.tables import SOURCE_COLUMNS

SOURCE_NAMES = str(list(SOURCE_COLUMNS))
HAS_VALID_FILE_NAME = r"regexp_full_match(file_name, 'retail_[0-9]{8}_[0-9]{6}\.csv')"
IS_NEW = "coalesce(modified_at > (SELECT max(last_ingestion_time) FROM ingestion_state), true)"


def parse_number_sql(text: str) -> str:
    return rf"""CASE
        WHEN regexp_full_match({text}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
         AND isfinite(try_cast({text} AS DOUBLE)) THEN try_cast({text} AS DOUBLE) END"""


def split_csv_fields_sql(line: str) -> str:
    return rf"""list_transform(
        regexp_extract_all({line} || ',', '("(?:\\"|[^"])*"|[^,]*),', 1),
        lambda f: nullif(if(f LIKE '"%"', replace(f[2:-2], '\"', '"'), f), ''))"""


SIGNED_PRICE = parse_number_sql("replace(amount, ',', '')")
ORDER_TOTAL = f"""if({parse_number_sql("total_amount")} IS NULL, NULL,
    round(try_cast(total_amount AS DECIMAL(38, 12)), 2)::DOUBLE)"""

FILE_DECISIONS = f"""
SELECT file_name, modified_at, CASE
    WHEN file_name NOT LIKE '%.csv' THEN 'not_csv'
    WHEN NOT {IS_NEW} THEN 'not_new'
    WHEN NOT {HAS_VALID_FILE_NAME} THEN 'invalid_name'
    ELSE 'ingest' END AS decision
FROM landing_files"""

CSV_FILES = rf"""
SELECT file_name, modified_at, lines[2:] AS records,
    coalesce(list_transform({split_csv_fields_sql("lines[1]")},
        lambda n: lower(trim(coalesce(n, ''), ' '))), []) AS column_names
FROM (
    SELECT *, list_filter(
        string_split_regex(regexp_replace(content, '^' || chr(65279), ''), '\r?\n'),
        lambda line: trim(line, ' ') <> '') AS lines
    FROM landing_files WHERE file_name LIKE '%.csv')"""

CHECKED_FILES = f"""
SELECT *, len(missing_columns) + len(extra_columns) = 0 AS passed FROM (
    SELECT *,
        list_filter({SOURCE_NAMES}, lambda n: NOT list_contains(column_names, n))
            AS missing_columns,
        list_filter(column_names, lambda n: NOT list_contains({SOURCE_NAMES}, n)) AS extra_columns
    FROM ({CSV_FILES}))"""

HEADER_CHECKS = (
    f"SELECT file_name, missing_columns, extra_columns, passed FROM ({CHECKED_FILES})"
)

_DATE_FORMATS = {
    "yyyy-MM-dd HH:mm:ss": (
        r"\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?",
        ["%Y-%m-%d %H:%M:%S"],
    ),
    "yyyy-MM-dd": (r"\d{4}-\d\d?-\d\d?", ["%Y-%m-%d"]),
    "dd/MM/yyyy": (r"\d\d?/\d\d?/\d{4}", ["%d/%m/%Y"]),
    "MM/dd/yyyy": (r"\d\d?/\d\d?/\d{4}", ["%m/%d/%Y"]),
    "MMM-dd-yyyy": (r"[A-Za-z]+-\d\d?-\d{4}", ["%b-%d-%Y", "%B-%d-%Y"]),
    "dd-MMM-yyyy": (r"\d\d?-[A-Za-z]+-\d{4}", ["%d-%b-%Y", "%d-%B-%Y"]),
    "yyyy/MM/dd": (r"\d{4}/\d\d?/\d\d?", ["%Y/%m/%d"]),
}
DATE_PARSE_EXPRS = {
    date_format: rf"try_strptime(regexp_extract(trim(date, ' '), '^({pattern})(\D|$)', 1), {formats})"
    for date_format, (pattern, formats) in _DATE_FORMATS.items()
}

CLEANED_ROWS = f"""
SELECT * EXCLUDE (price, moment) REPLACE (
        coalesce(customer_id::VARCHAR, 'Unknown_Customer') AS customer_id,
        lpad(regexp_replace(phone, '[^0-9]', '', 'g'), 10, '0') AS phone,
        lpad(regexp_replace(zipcode, '[^0-9]', '', 'g'), 6, '0') AS zipcode,
        if(age BETWEEN 10 AND 100, age, NULL) AS age,
        coalesce(nullif(gender, 'U'), 'Unknown') AS gender,
        if(income = 'Med', 'Medium', income) AS income,
        coalesce(customer_segment, 'Unknown') AS customer_segment,
        if(price >= 0, price, NULL) AS amount,
        coalesce(nullif(product_category, ''), 'Misc') AS product_category,
        coalesce(product_brand, 'Unknown Brand') AS product_brand,
        coalesce(feedback, 'No Feedback') AS feedback,
        if(payment_method = 'GPay', 'Other', payment_method) AS payment_method,
        if(ratings BETWEEN 1 AND 5, ratings, 0) AS ratings,
        if(trim(products, ' ') <> '', products, 'Unknown_Product') AS products),
    trim(date, ' ') AS date_raw, moment AS transaction_ts,
    strftime(moment, '%Y%m%d')::INT AS date_id
FROM (
    SELECT *, {SIGNED_PRICE} AS price, coalesce({", ".join(DATE_PARSE_EXPRS.values())}) AS moment
    FROM bronze_retail)"""

PARSED_DATES = (
    f"SELECT transaction_id, date_raw, transaction_ts, date_id FROM ({CLEANED_ROWS})"
)

RULE_VIOLATION_PREDICATES = {
    "invalid_age": "age NOT BETWEEN 10 AND 100",
    "negative_amounts": "amount < 0",
    "invalid_ratings": "ratings NOT BETWEEN 1 AND 5",
    "invalid_email": (
        r"NOT regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')"
    ),
    "invalid_gender": "gender NOT IN ('Male', 'Female', 'Unknown')",
    "invalid_income": "income NOT IN ('Low', 'Medium', 'High')",
    "invalid_payment": (
        "payment_method NOT IN ('Credit Card', 'Debit Card', 'Cash', 'PayPal', 'Other')"
    ),
}
FIRST_FAILED_RULE = f"""CASE {" ".join(f"WHEN {predicate} THEN '{name}'" for name, predicate in RULE_VIOLATION_PREDICATES.items())} END"""

VALIDATED_ROWS = f"""
SELECT *, CASE
    WHEN transaction_id IS NULL THEN 'mandatory_null'
    WHEN row_number() OVER (PARTITION BY transaction_id ORDER BY
        transaction_ts DESC NULLS LAST, ingestion_time DESC,
        {", ".join(f'"{name}" NULLS FIRST' for name in SOURCE_COLUMNS)}, source_file) > 1
        THEN 'duplicate_transaction'
    ELSE {FIRST_FAILED_RULE} END AS error_reason
FROM ({CLEANED_ROWS})"""

IS_LATEST = (
    "coalesce(error_reason, '') NOT IN ('mandatory_null', 'duplicate_transaction')"
)

LATEST_VERSIONS = (
    f"SELECT * EXCLUDE (error_reason) FROM ({VALIDATED_ROWS}) WHERE {IS_LATEST}"
)

RULE_RESULTS = (
    f"SELECT transaction_id, error_reason FROM ({VALIDATED_ROWS}) WHERE {IS_LATEST}"
)

# Omits processing_timestamp, which depends on the current time.
SILVER_ROWS = f"""
SELECT transaction_id, transaction_ts AS transaction_date, date_id, customer_id, name, email,
    address, phone, city, state, zipcode, country, age, gender, income, customer_segment,
    products, product_category, product_brand, product_type, total_purchases,
    coalesce(amount, avg(amount) OVER (PARTITION BY product_category), avg(amount) OVER ())
        AS amount,
    {ORDER_TOTAL} AS total_amount,
    order_status, payment_method, shipping_method, ratings, feedback
FROM ({VALIDATED_ROWS}) WHERE error_reason IS NULL"""

LOAD_OUTCOMES = f"""
WITH outcomes AS (
    SELECT {ORDER_TOTAL} AS total, coalesce(error_reason, if(
        transaction_id IN (SELECT transaction_id FROM silver_retail), 'already_stored', 'inserted'
    )) AS found
    FROM ({VALIDATED_ROWS}))
SELECT outcome, count(found) AS row_count, coalesce(sum(total), 0) AS total_amount
FROM unnest(['inserted', 'already_stored', 'mandatory_null', 'duplicate_transaction']
    || {list(RULE_VIOLATION_PREDICATES)}) AS names(outcome)
LEFT JOIN outcomes ON found = outcome GROUP BY outcome"""

REPAIRED_ROWS = f"""
SELECT transaction_id, error_reason, email, gender, income, payment_method,
    {ORDER_TOTAL} AS total_amount
FROM (
    SELECT * REPLACE (
        trim(email, ' ') AS email,
        CASE lower(trim(gender, ' ')) WHEN 'male' THEN 'Male' WHEN 'female' THEN 'Female'
            WHEN 'unknown' THEN 'Unknown' WHEN 'u' THEN 'Unknown' ELSE gender END AS gender,
        CASE lower(trim(income, ' ')) WHEN 'low' THEN 'Low' WHEN 'medium' THEN 'Medium'
            WHEN 'med' THEN 'Medium' WHEN 'high' THEN 'High' ELSE income END AS income,
        CASE lower(trim(payment_method, ' ')) WHEN 'credit card' THEN 'Credit Card'
            WHEN 'debit card' THEN 'Debit Card' WHEN 'cash' THEN 'Cash' WHEN 'paypal' THEN 'PayPal'
            WHEN 'other' THEN 'Other' WHEN 'gpay' THEN 'Other'
            ELSE payment_method END AS payment_method)
    FROM ({VALIDATED_ROWS}) WHERE error_reason IS NOT NULL AND {IS_LATEST})
WHERE {FIRST_FAILED_RULE} IS NULL"""
