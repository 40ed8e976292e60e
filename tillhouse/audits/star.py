"""Referential integrity audits for the star schema, whose foreign keys are not enforced."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.dimensions import DIMENSIONS
from tillhouse.sources.warehouse import Star, Warehouse
from tillhouse.tables import (
    DUPLICATE_ERRORS,
    FACTS,
    MISSING_ID_ERRORS,
    QUARANTINED_ROWS,
)
from tillhouse.toolkit.columns import union_all


def check_referential_integrity(star: Star) -> DataFrame:
    """Summarize orphaned facts, their sales, and unused and duplicate members per dimension.

    Reports omit orphaned facts. The fact table is read once and aggregated by key before the join.
    """
    fact_keys = [
        F.col(dimension.fact_key).alias(dimension.name) for dimension in DIMENSIONS
    ]
    fact_totals = (
        star.facts.select("total_amount", *fact_keys)
        .unpivot("total_amount", None, "dimension", "key")
        .groupBy("dimension", "key")
        .agg(F.count("*").alias("facts"), F.sum("total_amount").alias("sales"))
    )
    members = union_all(
        star.table(dimension.table).select(
            F.lit(dimension.name).alias("dimension"),
            F.col(dimension.key).alias("key"),
            F.to_json(F.array(*dimension.natural_key)).alias("member"),
        )
        for dimension in DIMENSIONS
    )
    dimension_names = star.facts.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit([dimension.name for dimension in DIMENSIONS])).alias(
            "dimension"
        )
    )
    metric_exprs = {
        "members": "count(member)",
        "null_key_facts": "sum(facts) FILTER (WHERE key IS NULL)",
        "dangling_facts": "sum(facts) FILTER (WHERE key IS NOT NULL AND member IS NULL)",
        "lost_sales": "sum(sales) FILTER (WHERE member IS NULL)",
        "unused_members": "count(member) FILTER (WHERE facts IS NULL)",
        "repeated_members": "count(member) - count(DISTINCT member)",
    }
    return (
        fact_totals.join(members, ["dimension", "key"], "full")
        .unionByName(dimension_names, allowMissingColumns=True)
        .groupBy("dimension")
        .agg(
            *[
                F.zeroifnull(F.expr(expr)).alias(name)
                for name, expr in metric_exprs.items()
            ]
        )
    )


def compute_table_stats(warehouse: Warehouse) -> DataFrame:
    """Return the row count, distinct key count and max key of each table written by a load.

    Use this after a retried load to spot duplicated rows or gaps in the keys.
    """
    read = warehouse.tables.read
    keys_by_table = {
        FACTS.name: read(FACTS).select("transaction_id"),
        **{d.table.name: read(d.table).select(d.key) for d in DIMENSIONS},
        DUPLICATE_ERRORS.name: read(DUPLICATE_ERRORS).select("transaction_id"),
        MISSING_ID_ERRORS.name: read(MISSING_ID_ERRORS).select("transaction_id"),
        "quarantine": warehouse.quarantine.read(QUARANTINED_ROWS).select(
            "transaction_id"
        ),
    }
    return union_all(
        keys.toDF("key").selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            "count(DISTINCT key) AS distinct_keys",
            "max(key) AS max_key",
        )
        for name, keys in keys_by_table.items()
    )


def list_rejected_rows(warehouse: Warehouse) -> DataFrame:
    """Return the reason, transaction ID and source file of every error-table and quarantine row."""
    source_file = F.get_json_object("row_json", "$.source_file")
    rejected_by_table = {
        table.name: warehouse.tables.read(table).withColumn("source_file", source_file)
        for table in (DUPLICATE_ERRORS, MISSING_ID_ERRORS)
    }
    rejected_by_table["quarantine"] = warehouse.quarantine.read(QUARANTINED_ROWS)
    return union_all(
        df.selectExpr(
            f"'{name}' AS table_name", "error_reason", "transaction_id", "source_file"
        )
        for name, df in rejected_by_table.items()
    )
