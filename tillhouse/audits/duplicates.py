"""Audit of duplicate transactions in bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.tables import SOURCE_COLUMNS
from tillhouse.toolkit.scratch import materialize
from tillhouse.toolkit.skew import join_lookup

_CONFLICTING_COLUMN_TEMPLATE = (
    "if(min(`{0}`) != max(`{0}`) OR count(`{0}`) NOT IN (0, count(*)), '{0}', NULL)"
)


def find_duplicate_conflicts(bronze: DataFrame) -> DataFrame:
    """Return row, file and version counts and the conflicting columns per duplicate transaction.

    Duplicate IDs are found by scanning two narrow columns, and only their rows are compared. A
    column conflicts if its min and max differ or it is partly null, so no pairwise join is needed.
    """
    rows_with_id = bronze.filter("transaction_id IS NOT NULL")
    duplicate_ids = materialize(
        rows_with_id.groupBy("transaction_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("source_file").alias("file_count"),
        )
        .filter("row_count > 1"),
        "repeated-ids",
    )
    versions = join_lookup(
        rows_with_id.select(*SOURCE_COLUMNS), duplicate_ids, ["transaction_id"]
    ).distinct()
    conflict_exprs = [
        _CONFLICTING_COLUMN_TEMPLATE.format(name) for name in SOURCE_COLUMNS
    ]
    return versions.groupBy(duplicate_ids.columns).agg(
        F.count("*").alias("versions"),
        F.expr(f"array_compact(array({', '.join(conflict_exprs)}))").alias(
            "differing_columns"
        ),
    )
