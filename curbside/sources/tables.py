"""Parquet tables of the dispatch system.

Each table is stored as ``<base_dir>/<name>.parquet``. Readers only name the
path; projection and filters applied later are pushed into the Parquet scan
by Catalyst, so a query that needs two columns reads two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RIDE_REQUESTS = "ride_requests"
REQUEST_UPDATES = "request_updates"
REQUEST_EXPORTS = "request_exports"
DRIVERS = "drivers"

# Columns of the raw request log as delivered.
RAW_REQUEST_COLUMNS = (
    "request_id",
    "pickup_point",
    "driver_id",
    "status",
    "request_timestamp",
    "drop_timestamp",
    "received_at",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of the dispatch system from ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))
