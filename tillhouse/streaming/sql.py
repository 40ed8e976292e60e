"""Independent DuckDB SQL implementation of the quality monitor, used as a reference in tests."""

from tillhouse.audits.sql import QUALITY_ISSUE_COUNTS

DAILY_QUALITY = f"""
SELECT ingestion_time::DATE AS ingestion_day, count(*) AS row_count,
    count(*) - count(transaction_id) AS null_ids, {QUALITY_ISSUE_COUNTS},
    count(*) FILTER (transaction_id IS NULL OR customer_id IS NULL
        OR coalesce(ratings, 0) NOT BETWEEN 1 AND 5 OR age NOT BETWEEN 10 AND 100) AS flawed_rows,
    flawed_rows * 10 > row_count AS alert
FROM bronze_retail GROUP BY 1"""
