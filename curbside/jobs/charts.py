"""The tables behind the analysis' charts.

Each chart becomes the aggregation that yields its plotted numbers: long
tables with one row per occurring combination (NULLs as their own groups).
Bar totals are windows over the already aggregated table, never over
request rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.jobs.common import clean_table
from curbside.operators.outcomes import request_count, slot_rank_frequency


def _requests_per(df: DataFrame, keys: list[str], weight: str | None = None) -> DataFrame:
    return df.groupBy(*keys).agg(request_count(weight).alias("requests"))


def _per_sql(keys: str) -> str:
    return f"SELECT {keys}, count(*) AS requests FROM clean_requests GROUP BY {keys}"


def chart_rank_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests per slot against the slot's rank."""
    return slot_rank_frequency(clean_table(spark, base_dir)).select("rank", "requests")


CHART_RANK_FREQUENCY_SQL = """
SELECT CAST(rank() OVER (ORDER BY requests DESC)
            + (count(*) OVER (PARTITION BY requests) - 1) / 2.0 AS DOUBLE) AS rank, requests
FROM (SELECT req_slot, count(*) AS requests FROM clean_requests
      WHERE req_slot IS NOT NULL GROUP BY req_slot)
"""


def chart_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests per status, NULL status as its own bar."""
    return _requests_per(clean_table(spark, base_dir), ["status"])


CHART_STATUS_SQL = _per_sql("status")


def chart_hour_stacked(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests per hour and status, with each hour's total."""
    return chart_tables(clean_table(spark, base_dir))["chart_hour_stacked"]


CHART_HOUR_STACKED_SQL = f"""
SELECT req_hour, status, requests,
       CAST(sum(requests) OVER (PARTITION BY req_hour) AS BIGINT) AS hour_total
FROM ({_per_sql("req_hour, status")})
"""


def chart_status_by_slot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests per status and slot (one panel per slot)."""
    return _requests_per(clean_table(spark, base_dir), ["status", "req_slot"])


CHART_STATUS_BY_SLOT_SQL = _per_sql("status, req_slot")


def chart_status_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests per status and hour (one panel per hour)."""
    return _requests_per(clean_table(spark, base_dir), ["status", "req_hour"])


CHART_STATUS_BY_HOUR_SQL = _per_sql("status, req_hour")


def chart_status_by_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests per status and weekday (one panel per weekday)."""
    return _requests_per(clean_table(spark, base_dir), ["status", "req_weekday"])


CHART_STATUS_BY_WEEKDAY_SQL = _per_sql("status, req_weekday")


def chart_status_by_pickup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests per status and pickup point (one panel per pickup point)."""
    return _requests_per(clean_table(spark, base_dir), ["status", "pickup_point"])


CHART_STATUS_BY_PICKUP_SQL = _per_sql("status, pickup_point")


def chart_status_by_slot_pickup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests per slot, status and pickup point, with each (slot, status) bar's total."""
    return chart_tables(clean_table(spark, base_dir))["chart_status_by_slot_pickup"]


CHART_STATUS_BY_SLOT_PICKUP_SQL = f"""
SELECT req_slot, status, pickup_point, requests,
       CAST(sum(requests) OVER (PARTITION BY req_slot, status) AS BIGINT) AS bar_total
FROM ({_per_sql("req_slot, status, pickup_point")})
"""


def chart_tables(clean: DataFrame, weight: str | None = None) -> dict[str, DataFrame]:
    """All chart tables of one clean table (or of its counts in ``weight``)."""
    counts_hs = _requests_per(clean, ["req_hour", "status"], weight)
    counts_ssp = _requests_per(clean, ["req_slot", "status", "pickup_point"], weight)
    return {
        "chart_rank_frequency": slot_rank_frequency(clean, weight=weight).select("rank", "requests"),
        "chart_status": _requests_per(clean, ["status"], weight),
        "chart_hour_stacked": counts_hs.withColumn(
            "hour_total", F.sum("requests").over(Window.partitionBy("req_hour"))
        ),
        "chart_status_by_slot": _requests_per(clean, ["status", "req_slot"], weight),
        "chart_status_by_hour": _requests_per(clean, ["status", "req_hour"], weight),
        "chart_status_by_weekday": _requests_per(clean, ["status", "req_weekday"], weight),
        "chart_status_by_pickup": _requests_per(clean, ["status", "pickup_point"], weight),
        "chart_status_by_slot_pickup": counts_ssp.withColumn(
            "bar_total", F.sum("requests").over(Window.partitionBy("req_slot", "status"))
        ),
    }
