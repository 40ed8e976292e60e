"""Identity resolution queries over a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.identity import accounts, matching, tills
from tillhouse.sources.parquet_store import read_table
from tillhouse.tables import BRONZE, CUSTOMERS, TILL_ACCOUNTS


def recover_unknown_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the customer by email for each row with a missing customer id."""
    return accounts.recover_customer_ids(read_table(spark, data_dir, BRONZE))


def link_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer ids linked by shared emails or phone numbers."""
    return accounts.link_accounts(read_table(spark, data_dir, BRONZE))


def match_similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely duplicate customer records and the rules they matched on."""
    return matching.match_customers(read_table(spark, data_dir, CUSTOMERS))


def match_till_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each till account to a person and their existing customer record, if any."""
    customers = read_table(spark, data_dir, CUSTOMERS)
    return tills.match_accounts(read_table(spark, data_dir, TILL_ACCOUNTS), customers)
