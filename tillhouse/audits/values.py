"""Single-pass audits of raw bronze values, before cleaning masks any issues."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import DATE_FORMATS, matches_date_format, order_timestamp
from tillhouse.functions.numbers import parse_signed_price
from tillhouse.operators.rules import RULES, first_failed_rule
from tillhouse.tables import SOURCE_COLUMNS


def quality_issue_conditions() -> dict[str, Column]:
    """Return conditions for the quality issues tracked per file and day, keyed by metric name."""
    return {
        "null_ids": F.col("transaction_id").isNull(),
        "null_customers": F.col("customer_id").isNull(),
        "bad_ratings": F.col("ratings").isNull() | RULES["invalid_ratings"].broken(),
        "bad_ages": RULES["invalid_age"].broken(),
    }


def count_rule_violations(bronze: DataFrame) -> DataFrame:
    """Count the rows that violate each business rule, and those where it is the first to fail."""
    evaluated = bronze.withColumn(
        "amount", parse_signed_price(F.col("amount"))
    ).withColumn("first_broken", first_failed_rule(bronze.columns))
    violation_counts = [
        F.struct(
            F.lit(name).alias("rule_name"),
            F.lit(position).alias("position"),
            F.count_if(rule.broken()).alias("violations"),
            F.count_if(F.col("first_broken") == name).alias("first_violations"),
        )
        for position, (name, rule) in enumerate(RULES.items(), 1)
    ]
    return evaluated.agg(F.array(*violation_counts).alias("rules")).select(
        F.inline("rules")
    )


def profile_date_formats(bronze: DataFrame) -> DataFrame:
    """Profile order dates by source format.

    A date is ``ambiguous`` if day-first and month-first parsing give different dates. If the source
    month column disagrees with the parsed month, the day and month were probably swapped.
    """
    date_str, day = F.trim("date"), F.col("day")
    detected_format = F.when(
        day.isNull(), F.when(date_str != "", "unreadable").otherwise("missing")
    )
    for date_format in DATE_FORMATS:
        detected_format = detected_format.when(
            matches_date_format(date_str, date_format), date_format
        )
    parsed = bronze.withColumn(
        "day", order_timestamp(date_str).cast("date")
    ).withColumn("shape", detected_format)
    is_ambiguous = "shape = 'dd/MM/yyyy' AND day(day) <= 12 AND day(day) != month(day)"
    return parsed.groupBy("shape").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.expr(is_ambiguous)).alias("ambiguous"),
        F.count_if(F.month(day) != F.col("month")).alias("month_conflicts"),
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
    )


def profile_columns(bronze: DataFrame) -> DataFrame:
    """Return null, blank and approximate distinct counts and max length per source column."""
    # Hash the values first, because the HLL sketch ignores empty strings.
    profile_exprs = [f"""struct(
            '{name}' AS column_name,
            count_if(`{name}` IS NULL) AS null_count,
            count_if(trim(`{name}`) = '') AS blank_count,
            max(length(`{name}`)) AS max_length,
            hll_sketch_estimate(hll_sketch_agg(nvl2(`{name}`, xxhash64(`{name}`), NULL)))
                AS distinct_estimate)""" for name in SOURCE_COLUMNS]
    as_strings = bronze.selectExpr(
        *[f"string(`{name}`) AS `{name}`" for name in SOURCE_COLUMNS]
    )
    return as_strings.selectExpr(f"array({', '.join(profile_exprs)}) AS all").select(
        F.inline("all")
    )
