"""Jobs that publish the star schema for analysts: standard reports and a denormalized export."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from tillhouse.reports import GRAINS, REPORTS
from tillhouse.sources.store import TableStore
from tillhouse.sources.warehouse import Star
from tillhouse.tables import PRODUCT_COLUMNS, Table
from tillhouse.toolkit.folder import literal_path
from tillhouse.toolkit.parallel import run_concurrently
from tillhouse.toolkit.skew import join_lookup

_DAY_COLUMNS = ("year", "month", "day_of_week")
_CUSTOMER_COLUMNS = (
    "customer_id",
    "country",
    "age",
    "gender",
    "income",
    "customer_segment",
)
_MEASURES = ("amount", "total_amount", "total_purchases", "order_status", "ratings")


def save_reports(star: Star, target: TableStore) -> list[Table]:
    """Run every standard report on one snapshot of the star schema and save each under its name.

    The reports share aggregates, so they scan the fact table five times in total. The snapshot
    also stays registered as views for ad hoc SQL queries.
    """
    star.register_views()
    run_concurrently(
        target.spark, [partial(star.keep_totals_by, *grain) for grain in GRAINS]
    )

    def save_report(name: str) -> Table:
        result = REPORTS[name](star)
        table = Table(name, dict(result.dtypes))
        target.replace(table, result)
        return table

    return run_concurrently(
        target.spark, [partial(save_report, name) for name in REPORTS]
    )


def denormalize_sales(star: Star) -> DataFrame:
    """Join every fact to its dimension attributes, which are null where there is no match."""
    rows = star.facts
    # Join customers first, so the only join that may shuffle runs while the rows are narrow.
    for members, key, columns in (
        (star.customers, "customer_key", _CUSTOMER_COLUMNS),
        (star.calendar, "date_id", _DAY_COLUMNS),
        (star.products, "product_key", PRODUCT_COLUMNS),
        (star.payments, "payment_id", ["payment_method"]),
        (star.shipping, "shipping_id", ["shipping_method"]),
    ):
        rows = join_lookup(
            rows, members.select(key, *columns), [key], "left", counted_in=star.facts
        )
    return rows.select(
        "transaction_id",
        "transaction_date",
        *_DAY_COLUMNS,
        *_CUSTOMER_COLUMNS,
        *PRODUCT_COLUMNS,
        "payment_method",
        "shipping_method",
        *_MEASURES,
    )


def export_flat_sales(star: Star, path: str) -> DataFrame:
    """Write denormalized sales to a new path, partitioned by year and month, and read them back.

    Rebalancing writes a small partition as one file and splits a large one across many tasks.
    """
    rows = denormalize_sales(star)
    rows.hint("rebalance", "year", "month").write.parquet(
        path, partitionBy=["year", "month"]
    )
    written = rows.sparkSession.read.schema(rows.schema).parquet(literal_path(path))
    return written.select(rows.columns)
