"""Table store checks that run against a directory of Parquet tables."""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tillhouse.sources.parquet_store import read_table
from tillhouse.tables import BRONZE
from tillhouse.toolkit.scratch import materialize
