"""File-level ingestion audits."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.audits.values import quality_issue_conditions
from tillhouse.functions.headers import header_names, lines_of
from tillhouse.functions.numbers import usable_price
from tillhouse.operators.intake import LOADED, is_csv, is_new, is_well_named
from tillhouse.toolkit.scratch import materialize
from tillhouse.toolkit.skew import join_lookup


def _aggregate_file_counts(audit_log: DataFrame, bronze: DataFrame) -> DataFrame:
    """Full outer join per-file counts from bronze and the audit log; a missing side is null."""
    bronze_counts = (
        bronze.groupBy("source_file", "ingestion_time")
        .count()
        .groupBy("source_file")
        .agg(F.sum("count").alias("bronze_rows"), F.count("*").alias("loads"))
    )
    log_counts = audit_log.groupBy("source_file").agg(
        F.count("*").alias("log_rows"),
        F.sum(F.when(F.col("message") == LOADED, F.col("rows_written"))).alias(
            "logged_rows"
        ),
    )
    return bronze_counts.join(log_counts, "source_file", "full")


def count_rows_by_file(audit_log: DataFrame, bronze: DataFrame) -> DataFrame:
    """Count each file's bronze rows, audit log entries and rows logged as loaded."""
    return _aggregate_file_counts(audit_log, bronze).drop("loads").fillna(0)


def count_transactions_by_file(audit_log: DataFrame, bronze: DataFrame) -> DataFrame:
    """Count each file's bronze rows, distinct transactions and rows logged as loaded."""
    transaction_count = F.count_distinct("transaction_id").alias("transactions")
    file_counts = _aggregate_file_counts(audit_log, bronze)
    joined = file_counts.join(
        bronze.groupBy("source_file").agg(transaction_count), "source_file", "left"
    )
    return joined.select(
        "source_file", "bronze_rows", "transactions", "logged_rows"
    ).fillna(0)


def reconcile(
    listing: DataFrame,
    watermark: datetime | None,
    audit_log: DataFrame,
    bronze: DataFrame,
) -> DataFrame:
    """Reconcile the landing folder, audit log and bronze, assigning each file a ``status``."""
    landing_files = listing.filter(is_csv()).select(
        F.col("file_name").alias("source_file"), is_new(watermark).alias("is_new")
    )
    not_loaded = F.col("bronze_rows").isNull()
    load_not_logged = F.col("logged_rows").isNull()
    unprocessed = not_loaded & F.col("log_rows").isNull()
    status = (
        F.when(unprocessed & F.col("is_new"), "pending")
        .when(unprocessed, "missed")
        .when(not_loaded & load_not_logged, "rejected")
        .when(load_not_logged, "unlogged")
        .when(F.col("logged_rows") != F.zeroifnull("bronze_rows"), "count_mismatch")
        .when(F.col("loads") > 1, "loaded_twice")
        .otherwise("ok")
    )
    counts = [
        F.zeroifnull(name).alias(name)
        for name in ("bronze_rows", "loads", "logged_rows")
    ]
    return (
        _aggregate_file_counts(audit_log, bronze)
        .join(landing_files, "source_file", "full")
        .select("source_file", *counts, status.alias("status"))
    )


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Return CSV files that duplicate an older file's records, each with its oldest match.

    Content is normalized as in ingestion: header spelling, byte-order marks, line endings and blank
    lines are ignored, and files with no records are never duplicates. ``original_loadable`` is
    false if the oldest file has an invalid name and so never reaches bronze. Only files flagged
    ``loads_twice`` are safe to exclude: both the file and an older copy have valid names.
    """
    header_json = F.to_json(header_names(F.get("lines", 0)))
    records = F.slice("lines", 2, F.size("lines"))
    digests = (
        files.filter(is_csv())
        .withColumn("lines", lines_of(F.col("content")))
        .filter("size(lines) > 1")
        .select(
            F.struct(
                "modified_at", "file_name", is_well_named().alias("loadable")
            ).alias("file"),
            (F.size("lines") - 1).cast("bigint").alias("records"),
            F.sha2(F.concat_ws("\n", header_json, records), 256).alias("digest"),
        )
    )
    digests = materialize(digests, "digests")
    originals = digests.groupBy("digest").agg(
        F.min("file").alias("oldest"),
        F.expr("min(if(file.loadable, file, NULL)) AS first_loaded"),
    )
    duplicates = join_lookup(digests, originals, ["digest"]).filter("file != oldest")
    return duplicates.selectExpr(
        "file.file_name",
        "file.modified_at",
        "records",
        "oldest.file_name AS copy_of",
        "oldest.loadable AS original_loadable",
        "file.loadable AND file != first_loaded AS loads_twice",
    )


def summarize_quality_by_file(bronze: DataFrame) -> DataFrame:
    """Count rows, duplicate IDs and data quality issues per source file.

    The number of IDs shared with other files is the file's distinct IDs minus those exclusive to
    it. Both counts come from aggregations, which avoids a join on the transaction ID.
    """
    issue_conditions = {
        **quality_issue_conditions(),
        "bad_amounts": usable_price(F.col("amount")).isNull(),
    }
    issue_counts = bronze.groupBy("source_file").agg(
        F.count("*").alias("row_count"),
        *[
            F.count_if(condition).alias(name)
            for name, condition in issue_conditions.items()
        ],
    )
    file_transactions = (
        bronze.select("source_file", "transaction_id").dropna().distinct()
    )
    distinct_id_counts = file_transactions.groupBy("source_file").agg(
        F.count("*").alias("distinct_ids")
    )
    exclusive_id_counts = (
        file_transactions.groupBy("transaction_id")
        .agg(F.count("*").alias("files"), F.min("source_file").alias("source_file"))
        .filter("files = 1")
        .groupBy("source_file")
        .agg(F.count("*").alias("own_ids"))
    )
    return (
        issue_counts.join(distinct_id_counts, "source_file", "left")
        .join(exclusive_id_counts, "source_file", "left")
        .fillna(0, ["distinct_ids", "own_ids"])
        .selectExpr(
            "source_file",
            "row_count",
            "null_ids",
            "row_count - null_ids - distinct_ids AS repeated_ids",
            "distinct_ids - own_ids AS ids_in_other_files",
            "null_customers",
            "bad_ratings",
            "bad_ages",
            "bad_amounts",
        )
    )
