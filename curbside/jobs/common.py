"""Inputs shared by the jobs, and composition of the DuckDB statements that state their results."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from curbside.plans.clean import clean_requests
from curbside.sources.tables import DRIVERS, REQUEST_EXPORTS, REQUEST_UPDATES, RIDE_REQUESTS, read_table

_HERE = Path(__file__).parent

# The clean request table in DuckDB SQL; report statements select from it as ``clean_requests``.
CLEAN_REQUESTS_SQL = (_HERE / "clean_requests.sql").read_text()


def with_clean_requests(body: str) -> str:
    """A self-contained DuckDB statement: ``body`` over the clean request table."""
    return f"WITH clean_requests AS (\n{CLEAN_REQUESTS_SQL}\n)\nSELECT * FROM (\n{body}\n) AS result"


def raw_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, RIDE_REQUESTS)


def clean_table(spark: SparkSession, base_dir: str, keep_received_at: bool = False) -> DataFrame:
    return clean_requests(raw_log(spark, base_dir), keep_received_at=keep_received_at)


def roster(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, DRIVERS)


def change_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, REQUEST_UPDATES)


def export_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, REQUEST_EXPORTS)
