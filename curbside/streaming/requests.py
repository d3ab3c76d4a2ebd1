"""Streaming jobs over the request log as it lands.

The log arrives as Parquet files in a landing folder, in arrival order. A run
appends the records that landed since the last one to a stored log. Spark's file
sink and its checkpoint see to it that each record is stored once, however often
a run stops and starts again. Nothing stored is ever changed: which record of a
request counts is chosen on reading, so late, repeated and replacing records
need no repair, and batch sizes make no difference.

Every job runs with the ``availableNow`` trigger: it processes all files
present at start and stops. Scheduled again, it picks up only new files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from curbside.functions.labels import NO_CARS, normalise_pickup
from curbside.functions.timestamps import hour_start, parse_day_first
from curbside.operators.latest import keep_first
from curbside.operators.outcomes import outcome_counts
from curbside.plans.clean import clean_requests, earliest_first_order, latest_first_order, to_clean_columns

RAW_REQUEST_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("pickup_point", StringType()),
        StructField("driver_id", LongType()),
        StructField("status", StringType()),
        StructField("request_timestamp", StringType()),
        StructField("drop_timestamp", StringType()),
        StructField("received_at", TimestampNTZType()),
    ]
)

ALERT_SCHEMA = (
    "pickup_point string, window_start timestamp_ntz, final_at timestamp_ntz, "
    "requests bigint, no_cars bigint, no_cars_share double"
)

# Files per micro-batch.
FILES_PER_BATCH = 4

# How long after a window's end a request may still arrive and count.
ALLOWED_LATENESS_HOURS = 2

# A window raises an alert from this many no-car requests on, if they are this share of its requests.
MIN_NO_CARS, MIN_SHARE = 5, 0.6


def store_requests(spark: SparkSession, landing: str, out_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Append what has landed since the last run to the log stored in ``out_dir``; return the whole stored log."""
    query = (
        spark.readStream.schema(RAW_REQUEST_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(landing)
        .writeStream.format("parquet")
        .option("path", f"{out_dir}/log")
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(RAW_REQUEST_SCHEMA).parquet(f"{out_dir}/log")


def ingest_requests(spark: SparkSession, landing: str, out_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The clean request table over everything that has landed: per request the record that the table prefers."""
    return clean_requests(store_requests(spark, landing, out_dir, files_per_batch))


def dedupe_requests(spark: SparkSession, landing: str, out_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Each request once, as its first raw record; later records of it are dropped, however late."""
    return keep_first(store_requests(spark, landing, out_dir, files_per_batch), ["request_id"], earliest_first_order())


def _after(window_start: str, hours: int) -> Column:
    return F.col(window_start) + F.expr(f"INTERVAL {hours} HOURS")


def hourly_windows_late(
    spark: SparkSession,
    landing: str,
    out_dir: str,
    lateness_hours: int = ALLOWED_LATENESS_HOURS,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Requests per pickup point and clock hour of request time, on time or dropped as late.

    A request counts once, at its first record; it is on time when that
    record arrives no later than ``lateness_hours`` after its window closes,
    and dropped as late otherwise.
    """
    first = dedupe_requests(spark, landing, out_dir, files_per_batch).select(
        normalise_pickup("pickup_point").alias("pickup_point"),
        parse_day_first("request_timestamp").alias("request_ts"),
        "received_at",
    )
    first = first.where(F.col("pickup_point").isNotNull() & F.col("request_ts").isNotNull())
    on_time = F.col("received_at") <= _after("window_start", 1 + lateness_hours)
    counts = (
        first.withColumn("window_start", hour_start("request_ts"))
        .groupBy("pickup_point", "window_start")
        .agg(F.count_if(on_time).alias("on_time"), F.count_if(~on_time).alias("dropped_late"))
    )
    return counts.select("pickup_point", "window_start", _after("window_start", 1).alias("window_end"), "on_time", "dropped_late")


def outcomes_by_pickup_slot(spark: SparkSession, landing: str, out_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Outcome counts per slot and pickup point; a later record of a request moves it between groups."""
    return outcome_counts(ingest_requests(spark, landing, out_dir, files_per_batch), ["req_slot", "pickup_point"])


def _alerts(clean: DataFrame, keys: list[str], min_no_cars: int, min_share: float, counted: Column | None = None) -> DataFrame:
    """Windows of clean requests in which most found no car; rows that are not ``counted`` are left out.

    Rows are left out while they are counted. A filter would be moved to the raw log and parse its times anew for
    every condition.
    """
    known = F.col("pickup_point").isNotNull() & F.col("window_start").isNotNull() & F.col("status").isNotNull()
    rows = clean.withColumn("counted", known if counted is None else known & counted)
    counts = rows.groupBy(*keys).agg(
        F.count_if("counted").alias("requests"),
        F.count_if(F.col("counted") & (F.col("status") == F.lit(NO_CARS))).alias("no_cars"),
    )
    share = F.try_divide(F.col("no_cars").cast("double"), F.col("requests").cast("double"))
    return counts.withColumn("no_cars_share", share).where((F.col("no_cars") >= min_no_cars) & (F.col("no_cars_share") >= min_share))


def alerts_when_final(
    log: DataFrame, lateness_hours: int = ALLOWED_LATENESS_HOURS, min_no_cars: int = MIN_NO_CARS, min_share: float = MIN_SHARE
) -> DataFrame:
    """Alerts of all windows that are final, counted as of the time when each became final.

    A window is final ``lateness_hours`` after its end (``final_at``), once a later record has arrived. A record
    counts if it is there by then and the record that takes its place is not. That follows from the times of the
    two records alone, so it is the same whenever it is computed.
    """
    versions = Window.partitionBy("request_id").orderBy(*latest_first_order())
    dated = log.withColumn("replaced_at", F.lag("received_at").over(versions))
    rows = to_clean_columns(dated, extra=("received_at", "replaced_at")).withColumn("window_start", hour_start("request_ts"))
    rows = rows.withColumn("final_at", _after("window_start", 1 + lateness_hours))
    there = (F.col("received_at") <= F.col("final_at")) & (F.col("replaced_at").isNull() | (F.col("replaced_at") > F.col("final_at")))
    arrived = log.agg(F.max("received_at")).first()[0]
    final = F.col("final_at") < F.lit(arrived).cast("timestamp_ntz")
    return _alerts(rows, ["pickup_point", "window_start", "final_at"], min_no_cars, min_share, there & final)


def raise_alerts(log: DataFrame, path: str, **limits: float) -> DataFrame:
    """Append the alerts of windows that have become final to the alert log at ``path``; return the alert log.

    Alerts that are there already are not raised again, so a run that stopped can be repeated.
    """
    spark = log.sparkSession
    spark.createDataFrame([], ALERT_SCHEMA).write.mode("ignore").parquet(path)
    raised = spark.read.schema(ALERT_SCHEMA).parquet(path)
    fresh = alerts_when_final(log, **limits).join(raised, ["pickup_point", "window_start"], "left_anti")
    fresh.write.mode("append").parquet(path)
    return spark.read.schema(ALERT_SCHEMA).parquet(path)


def no_car_alert_log(spark: SparkSession, landing: str, out_dir: str, files_per_batch: int = FILES_PER_BATCH, **limits: float) -> DataFrame:
    """Pickup points and clock hours where most requests found no car, as known when the hour became final."""
    return raise_alerts(store_requests(spark, landing, out_dir, files_per_batch), f"{out_dir}/alerts", **limits)


def no_car_alerts(
    spark: SparkSession,
    landing: str,
    out_dir: str,
    min_no_cars: int = MIN_NO_CARS,
    min_share: float = MIN_SHARE,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Pickup points and clock hours where most requests found no car, by all records that have arrived.

    Alerts of final windows also go to the alert log, which keeps them as they were raised.
    """
    log = store_requests(spark, landing, out_dir, files_per_batch)
    raise_alerts(log, f"{out_dir}/alerts", min_no_cars=min_no_cars, min_share=min_share)
    clean = clean_requests(log).withColumn("window_start", hour_start("request_ts"))
    return _alerts(clean, ["pickup_point", "window_start"], min_no_cars, min_share)
