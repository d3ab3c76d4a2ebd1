"""Estimates within stated errors: distinct drivers, trip-length quantiles,
heavy drivers and status shares from a sample.

Each estimate is an aggregate that Spark combines map-side: a HyperLogLog++
sketch per group, a quantile summary per group, per-driver counts. Only the
partial states cross the network, one per group and task, however many rows a
hot pickup point or dispatch account holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.jobs.common import clean_table, raw_log
from curbside.jobs.reports import completed_trips
from curbside.plans.clean import clean_requests
from curbside.storage import new_run_dir, write_table

# Relative standard deviation of the distinct-driver sketch: 1%, so the stated
# 5% bound lies five standard errors out.
DISTINCT_RSD = 0.01

# Quantile summary accuracy: the rank error is at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)


def distinct_drivers(clean: DataFrame, keys: list[str], rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-NULL drivers per key combination (NULL keys are groups)."""
    return (
        clean.where(F.col("driver_id").isNotNull())
        .groupBy(*keys)
        .agg(F.approx_count_distinct("driver_id", rsd).cast("bigint").alias("drivers_estimate"))
    )


def approx_distinct_drivers_by_slot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct drivers per pickup point and slot, within 5% (or 1 below 20)."""
    return distinct_drivers(clean_table(spark, base_dir), ["pickup_point", "req_slot"])


def duration_quantiles(trips: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per non-NULL pickup point: trips and approximate 50th, 90th and 99th percentile minutes.

    Each value is a duration of one of the pickup's trips.
    """
    q = F.percentile_approx("minutes", list(QUANTILES), accuracy)
    return (
        trips.where(F.col("pickup_point").isNotNull())
        .groupBy("pickup_point")
        .agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
        .select(
            "pickup_point",
            "trips",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def approx_trip_duration_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile trip minutes per pickup point."""
    return duration_quantiles(completed_trips(clean_table(spark, base_dir)))


def driver_request_counts(clean: DataFrame) -> DataFrame:
    """Requests per non-NULL driver, partial-aggregated map-side."""
    return (
        clean.where(F.col("driver_id").isNotNull())
        .groupBy("driver_id")
        .agg(F.count(F.lit(1)).alias("requests_estimate"))
    )


def heavy_drivers(per_driver: DataFrame, share: float = 0.01) -> DataFrame:
    """Drivers taking at least ``share`` of all requests that have a driver.

    ``per_driver`` holds one row per driver (``driver_request_counts``); a hot
    account reached it as one partial row per task. The total is a scalar
    subquery over the per-driver table, not a window, so no step runs in one
    task. The counts are exact, well inside the allowed error of a tenth of
    the threshold.
    """
    total = per_driver.agg(F.sum("requests_estimate")).scalar()
    return per_driver.where(F.col("requests_estimate") >= F.lit(share) * total)


def approx_heavy_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drivers holding at least one percent of the assigned requests, with their counts.

    The per-driver counts are written once, so the total and the filter read
    them rather than cleaning the log twice.
    """
    run = new_run_dir(spark, "approx_heavy_drivers")
    return heavy_drivers(write_table(driver_request_counts(clean_table(spark, base_dir)), f"{run}/driver_counts"))


def request_draw(request_id: Column | str, seed: int) -> Column:
    """A uniform number in [0, 1) drawn per request id.

    All records of a request get the same draw, so a sample can be taken from
    the raw log before its repeats are resolved; different ids draw
    independently for practical purposes (a 64-bit hash of id and seed).
    """
    rid = F.col(request_id) if isinstance(request_id, str) else request_id
    bits = F.xxhash64(rid, F.lit(seed)).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))
    return bits.cast("double") / F.lit(float(2**63))


def sample_requests(raw: DataFrame, fraction: float, seed: int = 7) -> DataFrame:
    """The clean requests of a per-request sample of the raw log.

    Each request enters with probability ``fraction``. The draw is made on
    raw records, so only sampled requests reach the shuffle that picks each
    request's kept record.
    """
    return clean_requests(raw.where(request_draw("request_id", seed) < F.lit(fraction)))


def status_shares(sampled: DataFrame) -> DataFrame:
    """Per non-NULL status of the sample: sampled requests and share among those with a status.

    The total is a window over the at most three status rows.
    """
    counts = sampled.where(F.col("status").isNotNull()).groupBy("status").agg(F.count(F.lit(1)).alias("sampled"))
    total = F.sum("sampled").over(Window.partitionBy())
    return counts.withColumn("share", F.col("sampled").cast("double") / total.cast("double"))


def sampled_status_share(spark: SparkSession, base_dir: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Status shares estimated from a one-percent sample of requests."""
    return status_shares(sample_requests(raw_log(spark, base_dir), fraction, seed))
