"""Tests for data quality audits of source files, column values and the star schema."""

from datetime import date, datetime

import pytest

from tests.building import make_fact, make_dataframe, make_sale, values
from tests.comparing import assert_matches, parametrize_queries
from tillhouse.audits import arrivals, files, prices, queries, sql
from tillhouse.tables import BRONZE, FACTS, FILE_ARCHIVE, INGESTION_LOG, SOURCE_COLUMNS


@parametrize_queries(
    {
        queries.copied_files: sql.DUPLICATE_FILES,
        queries.order_volume_anomalies: sql.DAILY_VOLUMES,
        queries.late_arrivals_by_month: sql.LATE_ARRIVALS,
        queries.dq_by_source_file: sql.QUALITY_BY_FILE,
        queries.raw_rule_violations: sql.RAW_RULE_VIOLATIONS,
        queries.date_shape_audit: sql.DATE_SHAPE_COUNTS,
        queries.duplicate_conflicts: sql.DUPLICATE_CONFLICTS,
        queries.clipped_category_means: sql.CLIPPED_MEANS,
        queries.unit_price_slips: sql.PRICE_OUTLIERS,
        queries.total_amount_mismatches: sql.TOTAL_MISMATCHES,
        queries.star_integrity: sql.STAR_INTEGRITY,
    }
)
def test_audit_query_matches_sql(spark, data_dir, duck, query, statement):
    assert_matches(query(spark, data_dir), duck.sql(statement))


def test_column_profile_is_exact_except_for_distinct_counts(spark, data_dir, duck):
    profile = queries.approx_column_profile(spark, data_dir).collect()

    assert [row.column_name for row in profile] == list(SOURCE_COLUMNS)
    for name, null_count, blank_count, max_length, approx_distinct in profile:
        column = [
            value
            for (value,) in duck.sql(f'SELECT "{name}" FROM bronze_retail').fetchall()
        ]
        texts = [str(value) for value in column if value is not None]
        assert null_count == column.count(None)
        assert blank_count == sum(not text.strip(" ") for text in texts)
        assert max_length == max(map(len, texts), default=None)
        assert approx_distinct == pytest.approx(len(set(texts)), rel=0.1, abs=2)


def test_reconciliation_finds_every_status(spark):
    old_ts = datetime(2024, 1, 1)
    new_ts = datetime(2024, 1, 2)
    listing = [
        ("pending.csv", new_ts),
        ("missed.csv", old_ts),
        ("unfinished.tmp", new_ts),
    ]
    loads = [("ok", old_ts), ("unlogged", old_ts), ("count_mismatch", old_ts)]
    loads += [("loaded_twice", old_ts), ("loaded_twice", new_ts)]
    log = [
        ("ok", 1, "OK"),
        ("count_mismatch", 2, "OK"),
        ("rejected", 0, "Invalid filename"),
    ]
    log += [("loaded_twice", 1, "OK")] * 2

    actual = files.reconcile(
        make_dataframe(
            spark,
            FILE_ARCHIVE,
            [{"file_name": name, "modified_at": ts} for name, ts in listing],
        ),
        old_ts,
        spark.createDataFrame(
            [(name, n, n, 0, message) for name, n, message in log], INGESTION_LOG.ddl
        ),
        make_dataframe(
            spark,
            BRONZE,
            [make_sale(source_file=name, ingestion_time=ts) for name, ts in loads],
        ),
    ).collect()

    assert len(actual) == 7
    assert all(row.status == row.source_file.removesuffix(".csv") for row in actual)


def test_detects_duplicate_files_by_record_content(spark):
    first_copy, second_copy, distinct_file = (
        f"retail_20260101_00000{i}.csv" for i in range(3)
    )
    landed_files = [
        ("old.csv", "name,age\nAda,30\n"),
        (first_copy, '\N{BOM}"Name", AGE\r\n\r\nAda,30'),
        (second_copy, "name,age\nAda,30\n  \n"),
        (distinct_file, "age,name\nAda,30\n"),
        (f"{first_copy}.tmp", "name,age\nAda,30\n"),
        *[(f"bare{i}.csv", "name,age\n") for i in range(2)],
    ]
    rows = [
        {"file_name": name, "modified_at": datetime(2026, 1, day), "content": content}
        for day, (name, content) in enumerate(landed_files, 1)
    ]
    duplicates_df = files.find_duplicate_files(
        make_dataframe(spark, FILE_ARCHIVE, rows)
    ).drop("modified_at")

    assert values(duplicates_df, *duplicates_df.columns) == [
        (first_copy, 1, "old.csv", False, False),
        (second_copy, 1, "old.csv", False, True),
    ]


def test_detects_duplicate_files_in_sample_data(spark, larger_sample_dir):
    duplicates_df = queries.copied_files(spark, larger_sample_dir)

    assert values(
        duplicates_df.filter("loads_twice"), "file_name", "copy_of", "records"
    ) == [
        ("retail_20260131_161140.csv", "retail_20260131_134820.csv", 103),
        ("retail_20260219_092820.csv", "retail_20260219_084500.csv", 19),
    ]
    assert values(
        duplicates_df.filter("NOT loads_twice"), "copy_of", "original_loadable"
    ) == [("old_retail_20260323_211000.csv", False)]


def test_sigma_clipping_stops_after_ten_iterations(spark):
    # Each outlier masks the next smaller one, so every iteration removes exactly one.
    amounts = [1] * 50 + [100**power for power in range(1, 13)]
    bronze_df = make_dataframe(
        spark, BRONZE, [make_sale(amount=str(amount)) for amount in amounts]
    )
    means_df = prices.compute_sigma_clipped_means(bronze_df)

    assert values(means_df, "row_count", "kept_count", "rounds") == [(62, 52, 10)]


def test_sigma_clipping_keeps_amount_exactly_at_threshold(spark):
    bronze_df = make_dataframe(
        spark, BRONZE, [make_sale(amount=amount) for amount in ["0.1"] * 9 + ["0.7"]]
    )

    assert values(
        prices.compute_sigma_clipped_means(bronze_df), "kept_count", "rounds"
    ) == [(10, 0)]


def test_price_outliers_use_leave_one_out_baseline(spark):
    rows = [
        make_fact(1, amount=4.0),
        make_fact(2, amount=9.0),
        make_fact(3, amount=600.0),
    ]
    outliers_df = prices.find_price_outliers(
        make_dataframe(spark, FACTS, [*rows, make_fact(4, product_key=2, amount=1e6)])
    )

    assert values(outliers_df, "transaction_id", "usual_amount") == [
        (3, pytest.approx(6.0))
    ]


def test_volume_check_flags_empty_days_and_spikes_but_not_noise(spark):
    daily_counts = [20, 20, 20, 1, 20, 20, 20] + [20, 0, 20, 4, 50, 39, 20]
    order_dates = [
        date(2024, 1, 1 + day)
        for day, count in enumerate(daily_counts)
        for _ in range(count)
    ]
    volumes_df = arrivals.check_daily_volumes(
        make_dataframe(
            spark, FACTS, [make_fact(transaction_date=d) for d in order_dates]
        )
    )

    assert values(volumes_df.filter("unusual"), "order_count", "usual_orders") == [
        (0, 20),
        (50, 20),
    ]
