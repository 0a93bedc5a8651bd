"""Named input tables in a folder of Parquet files.

Every input table is ``<data_dir>/<name>.parquet``. Reading is lazy; Catalyst
pushes column selections and filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MATCH_LINES = "match_lines"
MATCH_RESPONSES = "match_responses"
API_RESPONSES = "api_responses"
KEY_LINES = "key_lines"
CHAMPION_CATALOG = "champion_catalog"
ITEM_CATALOG = "item_catalog"
INGEST_LEDGER = "ingest_ledger"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named input table."""
    return spark.read.parquet(table_path(data_dir, name))
