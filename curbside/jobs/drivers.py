"""Per-driver reports: outcomes, top cancellers, roster checks and the
roster attributes (vehicle class, fleet membership, tenure) behind outcomes.

One dispatch account takes a large share of all requests. Every report
therefore aggregates requests per driver first: partial aggregation folds
the hot account into one row per task before any shuffle, and only the
per-driver table (one row per driver) meets the roster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.functions.labels import CANCELLED, COMPLETED
from curbside.functions.ratios import half_even_ratio
from curbside.jobs.common import clean_table, roster, raw_log
from curbside.operators.membership import keep_members
from curbside.storage import new_run_dir, write_table


def _status_count(label: str) -> Column:
    return F.count(F.when(F.col("status") == F.lit(label), 1))


def per_driver_counts(clean: DataFrame) -> DataFrame:
    """Requests, completed and cancelled requests per non-NULL driver (0 when none)."""
    return (
        clean.where(F.col("driver_id").isNotNull())
        .groupBy("driver_id")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            _status_count(COMPLETED).alias("completed"),
            _status_count(CANCELLED).alias("cancelled"),
        )
    )


def driver_outcome_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per driver: requests, completed and cancelled trips (NULL when none), cancel ratio."""
    counts = per_driver_counts(clean_table(spark, base_dir))
    nullify = {c: F.when(F.col(c) > 0, F.col(c)) for c in ("completed", "cancelled")}
    return counts.withColumns(nullify).withColumn(
        "cancel_ratio", half_even_ratio("cancelled", F.col("completed") + F.col("cancelled"))
    )


def top_cancelling_drivers(spark: SparkSession, base_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` drivers by cancelled requests, ties to the smaller driver id.

    The ordered limit runs as a per-task top-k followed by one small merge.
    """
    counts = per_driver_counts(clean_table(spark, base_dir)).where(F.col("cancelled") > 0)
    ranked = counts.orderBy(F.col("cancelled").desc(), F.col("driver_id").asc()).limit(top)
    position = F.row_number().over(Window.orderBy(F.col("cancelled").desc(), F.col("driver_id").asc()))
    return ranked.select("driver_id", "cancelled", position.cast("int").alias("position"))


def unknown_driver_ids(requests: DataFrame, drivers: DataFrame) -> DataFrame:
    """Distinct driver ids of the requests that the roster lacks.

    Distinct ids are folded map-side, so the hot account never crosses the
    network as request rows.
    """
    ids = requests.where(F.col("driver_id").isNotNull()).select("driver_id").distinct()
    return ids.join(drivers.select("driver_id"), "driver_id", "left_anti")


def driver_roster_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean requests whose driver is not on the roster.

    Requests are semi-joined to the set of unknown ids, which holds only ids
    off the roster (the hot account is on it). They come from the raw log, so
    the log is cleaned once.
    """
    clean = clean_table(spark, base_dir)
    unknown = unknown_driver_ids(raw_log(spark, base_dir), roster(spark, base_dir))
    return keep_members(clean, "driver_id", unknown).select("request_id", "driver_id")


def driver_daily_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per driver and request date: requests, completed trips, first and last request time."""
    clean = clean_table(spark, base_dir).where(F.col("driver_id").isNotNull() & F.col("request_ts").isNotNull())
    return clean.groupBy("driver_id", F.to_date("request_ts").alias("req_date")).agg(
        F.count(F.lit(1)).alias("requests"),
        _status_count(COMPLETED).alias("completed"),
        F.min("request_ts").alias("first_request_at"),
        F.max("request_ts").alias("last_request_at"),
    )


def _group_outcomes(per_driver: DataFrame, group: Column, name: str, with_drivers: bool = False) -> DataFrame:
    aggs = [
        F.sum("requests").cast("bigint").alias("requests"),
        F.sum("completed").cast("bigint").alias("completed"),
        F.sum("cancelled").cast("bigint").alias("cancelled"),
    ]
    if with_drivers:
        aggs.insert(0, F.count(F.lit(1)).alias("drivers"))
    out = per_driver.groupBy(group.alias(name)).agg(*aggs)
    return out.withColumn("cancel_ratio", half_even_ratio("cancelled", F.col("completed") + F.col("cancelled")))


def vehicle_class_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests, completed and cancelled requests and cancel ratio per vehicle class of rostered drivers."""
    per_driver = per_driver_counts(clean_table(spark, base_dir)).join(
        roster(spark, base_dir).select("driver_id", "vehicle_class"), "driver_id"
    )
    return _group_outcomes(per_driver, F.col("vehicle_class"), "vehicle_class")


def fleet_vs_independent_ratios(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcomes of fleet drivers, independent drivers and drivers missing from the roster."""
    drivers = roster(spark, base_dir).select("driver_id", "fleet_code", F.lit(True).alias("on_roster"))
    per_driver = per_driver_counts(clean_table(spark, base_dir)).join(drivers, "driver_id", "left")
    group = (
        F.when(F.col("on_roster").isNull(), F.lit("unknown"))
        .when(F.coalesce(F.trim(F.col("fleet_code")), F.lit("")) != F.lit(""), F.lit("fleet"))
        .otherwise(F.lit("independent"))
    )
    return _group_outcomes(per_driver, group, "driver_group")


def driver_tenure_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drivers, requests and cancellation per year the rostered drivers joined."""
    per_driver = per_driver_counts(clean_table(spark, base_dir)).join(
        roster(spark, base_dir).select("driver_id", "joined_on"), "driver_id"
    )
    return _group_outcomes(per_driver, F.year("joined_on").cast("int"), "joined_year", with_drivers=True)


# DuckDB statements of what these jobs compute, over the clean request table
# (``clean_requests``) and the roster (``drivers``).
_RATIO = "CASE WHEN {c} + {x} <> 0 THEN round_even(100.0 * {x} / ({c} + {x}), 0) / 100.0 END"
_PER_DRIVER = """
    SELECT driver_id, count(*) AS requests,
           count(*) FILTER (WHERE status = 'Trip Completed') AS completed,
           count(*) FILTER (WHERE status = 'Cancelled') AS cancelled
    FROM clean_requests WHERE driver_id IS NOT NULL GROUP BY driver_id
"""

DRIVER_OUTCOME_SUMMARY_SQL = f"""
SELECT driver_id, requests, nullif(completed, 0) AS completed, nullif(cancelled, 0) AS cancelled,
       CASE WHEN completed > 0 AND cancelled > 0 THEN {_RATIO.format(c='completed', x='cancelled')} END AS cancel_ratio
FROM ({_PER_DRIVER}) AS d
"""

TOP_CANCELLING_DRIVERS_SQL = f"""
SELECT driver_id, cancelled, CAST(row_number() OVER (ORDER BY cancelled DESC, driver_id) AS INT) AS position
FROM ({_PER_DRIVER}) AS d WHERE cancelled > 0
ORDER BY cancelled DESC, driver_id LIMIT 10
"""

DRIVER_ROSTER_CHECK_SQL = """
SELECT request_id, driver_id FROM clean_requests
WHERE driver_id IS NOT NULL AND driver_id NOT IN (SELECT driver_id FROM drivers)
"""

DRIVER_DAILY_ACTIVITY_SQL = """
SELECT driver_id, CAST(request_ts AS DATE) AS req_date, count(*) AS requests,
       count(*) FILTER (WHERE status = 'Trip Completed') AS completed,
       min(request_ts) AS first_request_at, max(request_ts) AS last_request_at
FROM clean_requests WHERE driver_id IS NOT NULL AND request_ts IS NOT NULL
GROUP BY 1, 2
"""

_GROUPED = """
SELECT {group} AS {name},{drivers} count(*) AS requests,
       count(*) FILTER (WHERE c.status = 'Trip Completed') AS completed,
       count(*) FILTER (WHERE c.status = 'Cancelled') AS cancelled
FROM clean_requests c {join} drivers d ON c.driver_id = d.driver_id
WHERE c.driver_id IS NOT NULL
GROUP BY 1
"""


def _grouped_sql(group: str, name: str, join: str, drivers: bool = False) -> str:
    inner = _GROUPED.format(
        group=group, name=name, join=join, drivers=" count(DISTINCT c.driver_id) AS drivers," if drivers else ""
    )
    return f"SELECT *, {_RATIO.format(c='completed', x='cancelled')} AS cancel_ratio FROM ({inner}) AS g"


VEHICLE_CLASS_OUTCOMES_SQL = _grouped_sql("d.vehicle_class", "vehicle_class", "JOIN")
FLEET_VS_INDEPENDENT_RATIOS_SQL = _grouped_sql(
    "CASE WHEN d.driver_id IS NULL THEN 'unknown' WHEN coalesce(trim(d.fleet_code), '') <> '' THEN 'fleet' "
    "ELSE 'independent' END",
    "driver_group",
    "LEFT JOIN",
)
DRIVER_TENURE_OUTCOMES_SQL = _grouped_sql("CAST(year(d.joined_on) AS INT)", "joined_year", "JOIN", drivers=True)


def driver_cancel_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each driver's cancellations against those usual at the places and hours of their requests.

    An index above 1 means more cancellations than places and hours explain. Requests are counted per driver,
    place and hour once; the usual rates follow from these counts.
    """
    clean = clean_table(spark, base_dir).where(F.col("status").isin(COMPLETED, CANCELLED))
    clean = clean.dropna(subset=["driver_id", "pickup_point", "req_hour"])
    counts = clean.groupBy("driver_id", "pickup_point", "req_hour").agg(
        F.count("*").alias("requests"), F.count_if(F.col("status") == F.lit(CANCELLED)).alias("cancelled")
    )
    counts = write_table(counts, f"{new_run_dir(spark, 'driver_cancel_index')}/counts")
    usual = counts.groupBy("pickup_point", "req_hour").agg((F.sum("cancelled") / F.sum("requests")).alias("rate"))
    drivers = counts.join(usual, ["pickup_point", "req_hour"]).groupBy("driver_id")
    drivers = drivers.agg(
        F.sum("requests").alias("requests"),
        F.sum("cancelled").alias("cancelled"),
        F.sum(F.col("requests") * F.col("rate")).alias("expected_cancelled"),
    )
    return drivers.withColumn("cancel_index", F.try_divide("cancelled", "expected_cancelled"))


DRIVER_CANCEL_INDEX_SQL = """
WITH requests AS (
    SELECT driver_id, CAST(status = 'Cancelled' AS INT) AS cancelled,
           avg(CAST(status = 'Cancelled' AS INT)) OVER (PARTITION BY pickup_point, req_hour) AS usual
    FROM clean_requests
    WHERE status IN ('Trip Completed', 'Cancelled')
      AND driver_id IS NOT NULL AND pickup_point IS NOT NULL AND req_hour IS NOT NULL
)
SELECT driver_id, count(*) AS requests, CAST(sum(cancelled) AS BIGINT) AS cancelled, sum(usual) AS expected_cancelled,
       sum(cancelled) / nullif(sum(usual), 0) AS cancel_index
FROM requests GROUP BY driver_id
"""
