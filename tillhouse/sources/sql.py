"""Independent DuckDB SQL queries that provide expected results for the table store tests."""

BRONZE_DUPLICATE_COUNTS = "SELECT *, count(*) AS copies FROM bronze_retail GROUP BY ALL"
