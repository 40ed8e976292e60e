"""Tests for physical plan properties that affect scalability but are not visible in results."""

import re

import pytest

from tests.building import session_settings
from tillhouse.analytics.sales import country_trends
from tillhouse.operators import screening
from tillhouse.operators import queries as steps
from tillhouse.reports import REPORTS
from tillhouse.sources.parquet_store import read_table
from tillhouse.sources.warehouse import Star
from tillhouse.tables import BRONZE

# The JVM does not JIT-compile larger methods; interpreting them more than doubles the time per row.
MAX_JIT_METHOD_BYTES = 8_000


@pytest.fixture
def explained(spark, capsys):
    def explain(df, mode: str = "formatted") -> str:
        capsys.readouterr()
        with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            df.select("*").explain(mode)
        return capsys.readouterr().out

    return explain


def test_validation_scans_and_shuffles_bronze_once(spark, sample_dir, explained):
    plan = explained(
        screening.validate_rows(steps.clean_bronze(spark, sample_dir)), "simple"
    )

    assert plan.count("Exchange") == plan.count("FileScan") == 1


def test_deduplication_applies_window_group_limit_before_shuffle(
    spark, sample_dir, explained
):
    plan = explained(steps.dedup_latest(spark, sample_dir), "simple")

    assert "WindowGroupLimit" in plan.partition("Exchange")[2]


def test_report_prunes_unused_fact_columns(spark, sample_dir, explained):
    plan = explained(REPORTS["rpt_monthly_sales"](Star.in_folder(spark, sample_dir)))

    assert "ReadSchema: struct<date_id:bigint,total_amount:double>" in plan


def test_salted_join_preserves_predicate_pushdown(
    spark, sample_dir, as_if_large, explained
):
    plan = explained(country_trends(Star.in_folder(spark, sample_dir)))

    assert "_salt" in plan
    assert re.search(
        r"PushedFilters: .*IsNotNull\(transaction_date\), IsNotNull\(total_amount", plan
    )


def test_preaggregated_totals_avoid_fact_table_scan(spark, sample_dir, explained):
    star = Star.in_folder(spark, sample_dir)
    star.keep_totals_by("date_id")

    assert "silver_retail" not in explained(REPORTS["rpt_monthly_sales"](star))


def test_reports_avoid_forced_broadcasts_and_cartesian_products(
    spark, sample_dir, as_if_large, explained
):
    star = Star.in_folder(spark, sample_dir)
    for report in REPORTS.values():
        assert not re.search("Broadcast|Cartesian", explained(report(star)))
