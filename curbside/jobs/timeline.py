"""Reports along time: trailing and weekly trends, trips on the road, and
per-driver and per-pickup sequences (turnarounds, sessions, overlaps,
no-car streaks).

Trends aggregate to one row per day or week first and run their windows
over that small table. Sequence reports use ``sequence_scan``, which orders
each driver's or pickup point's requests in time buckets, so neither the
dispatch account nor a pickup point lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.functions.labels import CANCELLED, COMPLETED, NO_CARS
from curbside.functions.ratios import half_even_ratio, ratio_columns
from curbside.functions.timestamps import hour_start, minutes_between, week_start
from curbside.jobs.common import clean_table
from curbside.operators.sequence import sequence_scan, time_bucket
from curbside.storage import new_run_dir, write_table


def _count_of(label: str) -> F.Column:
    return F.count(F.when(F.col("status") == F.lit(label), 1))


def rolling_daily_cancel_ratio(spark: SparkSession, base_dir: str, days: int = 7) -> DataFrame:
    """Trailing ``days``-day completed, cancelled and cancel ratio per pickup point and request date."""
    clean = clean_table(spark, base_dir).where(F.col("pickup_point").isNotNull() & F.col("request_ts").isNotNull())
    daily = clean.groupBy("pickup_point", F.to_date("request_ts").alias("req_date")).agg(
        _count_of(COMPLETED).alias("completed"), _count_of(CANCELLED).alias("cancelled")
    )
    day_no = F.datediff(F.col("req_date"), F.lit("1970-01-01").cast("date"))
    trailing = Window.partitionBy("pickup_point").orderBy(day_no).rangeBetween(-(days - 1), 0)
    out = daily.select(
        "pickup_point",
        "req_date",
        F.sum("completed").over(trailing).cast("bigint").alias("completed_7d"),
        F.sum("cancelled").over(trailing).cast("bigint").alias("cancelled_7d"),
    )
    return out.withColumn(
        "cancel_ratio_7d", half_even_ratio("cancelled_7d", F.col("completed_7d") + F.col("cancelled_7d"))
    )


def weekly_outcome_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcomes and ratios per pickup point and Monday-started week, with the week-on-week ratio change."""
    clean = clean_table(spark, base_dir).where(F.col("pickup_point").isNotNull() & F.col("request_ts").isNotNull())
    weekly = clean.groupBy("pickup_point", week_start("request_ts").alias("week_start")).agg(
        _count_of(COMPLETED).alias("completed"),
        _count_of(CANCELLED).alias("cancelled"),
        _count_of(NO_CARS).alias("no_cars"),
    )
    weekly = weekly.withColumns(ratio_columns())
    # The frame holds exactly the week seven days earlier, if it has requests;
    # the window runs over one row per pickup point and week.
    week_no = F.datediff(F.col("week_start"), F.lit("1970-01-05").cast("date")) / 7
    week_before = Window.partitionBy("pickup_point").orderBy(week_no).rangeBetween(-1, -1)
    change = F.round(F.col("cancel_ratio") - F.max("cancel_ratio").over(week_before), 2)
    return weekly.withColumn("cancel_ratio_change", change)


def completed_trips(clean: DataFrame) -> DataFrame:
    """Completed trips with a driver and both times."""
    return clean.where(
        (F.col("status") == F.lit(COMPLETED))
        & F.col("driver_id").isNotNull()
        & F.col("request_ts").isNotNull()
        & F.col("drop_ts").isNotNull()
    )


def driver_turnaround_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minutes from each completed trip's drop-off to the same driver's next trip request."""
    trips = completed_trips(clean_table(spark, base_dir)).select("driver_id", "request_id", "request_ts", "drop_ts")
    trips = write_table(trips, f"{new_run_dir(spark, 'driver_turnaround_gaps')}/trips")
    scanned = sequence_scan(trips, ["driver_id"], ["request_ts", "request_id"], carry=["request_id", "request_ts"])
    return scanned.where(F.col("next_request_id").isNotNull()).select(
        "driver_id",
        "request_id",
        "next_request_id",
        minutes_between("drop_ts", "next_request_ts").alias("gap_minutes"),
    )


def driver_overlapping_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per driver: completed trips and the number of trip pairs whose spans intersect.

    A sweep over each driver's trip starts and ends: at a start, every trip still open overlaps the new one. Ends
    come before starts at the same instant (spans exclude their end), and a zero-length trip opens nothing. The
    sweep runs within hours, so no driver has to fit into one task. An hour is then one row, and its starts also
    meet the trips left open by the hours before it. The work grows with the number of trips, never with pairs.
    """
    trips = completed_trips(clean_table(spark, base_dir)).where(F.col("drop_ts") >= F.col("request_ts"))
    opens = (F.col("drop_ts") > F.col("request_ts")).cast("int")
    start = F.struct(F.col("request_ts").alias("at"), opens.alias("change"), F.lit(1).alias("trips"))
    end = F.struct(F.col("drop_ts").alias("at"), (-opens).alias("change"), F.lit(0).alias("trips"))
    events = trips.select("driver_id", F.inline(F.array(start, end))).withColumn("hour", time_bucket("at", 3600))

    this_hour = Window.partitionBy("driver_id", "hour").orderBy("at", "change").rowsBetween(Window.unboundedPreceding, -1)
    starts = F.col("change") == 1
    hours = events.withColumn("open", F.coalesce(F.sum("change").over(this_hour), F.lit(0))).groupBy("driver_id", "hour").agg(
        F.sum("trips").alias("trips"),
        F.sum("change").alias("change"),
        F.count_if(starts).alias("starts"),
        F.sum(F.when(starts, F.col("open")).otherwise(0)).alias("pairs"),
    )
    earlier = Window.partitionBy("driver_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    left_open = F.coalesce(F.sum("change").over(earlier), F.lit(0))
    hours = hours.withColumn("pairs", F.col("pairs") + F.col("starts") * left_open)
    return hours.groupBy("driver_id").agg(F.sum("trips").alias("trips"), F.sum("pairs").alias("overlapping_pairs"))


def trips_in_progress_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed trips on the road in each clock hour, per pickup point.

    Each trip adds +1 at the hour it starts and -1 after the last hour it
    touches; a running sum over each pickup point's hours then counts open
    trips. Only the per-hour deltas (one row per pickup point and hour) are
    ordered, never the trips, and long trips cost no more than short ones.
    """
    clean = clean_table(spark, base_dir)
    trips = clean.where(
        (F.col("status") == F.lit(COMPLETED))
        & F.col("request_ts").isNotNull()
        & F.col("drop_ts").isNotNull()
        & (F.col("drop_ts") > F.col("request_ts"))
    )
    start_hour = hour_start("request_ts")
    drop_hour = hour_start("drop_ts")
    # The hour after the last one the trip touches: [start, drop) ends inside drop's hour
    # unless drop falls exactly on the hour.
    end_hour = F.when(F.col("drop_ts") == drop_hour, drop_hour).otherwise(drop_hour + F.expr("INTERVAL 1 HOUR"))
    deltas = trips.select(
        "pickup_point",
        F.explode(F.array(F.struct(start_hour.alias("h"), F.lit(1).alias("d")), F.struct(end_hour.alias("h"), F.lit(-1).alias("d")))).alias("e"),
    ).groupBy("pickup_point", F.col("e.h").alias("hour_start")).agg(F.sum("e.d").alias("delta"))
    # One row per pickup point and hour, read twice below: written once.
    deltas = write_table(deltas, f"{new_run_dir(spark, 'trips_in_progress_hourly')}/hour_deltas")
    bounds = deltas.groupBy("pickup_point").agg(F.min("hour_start").alias("lo"), F.max("hour_start").alias("hi"))
    grid = bounds.select(
        "pickup_point", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour_start")
    )
    d = deltas.select(F.col("pickup_point").alias("_p"), F.col("hour_start").alias("_h"), "delta")
    filled = grid.join(d, grid["pickup_point"].eqNullSafe(d["_p"]) & (grid["hour_start"] == d["_h"]), "left").select(
        "pickup_point", "hour_start", F.coalesce("delta", F.lit(0)).alias("delta")
    )
    running = Window.partitionBy("pickup_point").orderBy("hour_start").rowsBetween(Window.unboundedPreceding, 0)
    return (
        filled.withColumn("trips", F.sum("delta").over(running).cast("bigint"))
        .where(F.col("trips") > 0)
        .select("pickup_point", "hour_start", "trips")
    )


def driver_shift_sessions(spark: SparkSession, base_dir: str, gap_minutes: int = 120) -> DataFrame:
    """Each driver's requests split into sessions at pauses longer than ``gap_minutes``."""
    clean = clean_table(spark, base_dir).where(F.col("driver_id").isNotNull() & F.col("request_ts").isNotNull())
    run = new_run_dir(spark, "driver_shift_sessions")
    reqs = write_table(clean.select("driver_id", "request_id", "request_ts", "status"), f"{run}/requests")
    order = ["request_ts", "request_id"]
    with_prev = sequence_scan(reqs, ["driver_id"], order, carry=["request_ts"])
    starts = with_prev.withColumn(
        "_starts",
        F.when(
            F.col("prev_request_ts").isNull()
            | (F.col("request_ts") > F.col("prev_request_ts") + F.make_dt_interval(mins=F.lit(gap_minutes))),
            F.lit(1),
        ).otherwise(F.lit(0)),
    ).drop("prev_request_ts", "next_request_ts")
    starts = write_table(starts, f"{run}/session_starts")
    numbered = sequence_scan(starts, ["driver_id"], order, sums={"session_no": F.col("_starts")})
    return numbered.groupBy("driver_id", "session_no").agg(
        F.min("request_ts").alias("session_start"),
        F.max("request_ts").alias("session_end"),
        F.count(F.lit(1)).alias("requests"),
        _count_of(COMPLETED).alias("completed"),
    ).drop("session_no")


def no_car_streaks(spark: SparkSession, base_dir: str, min_length: int = 5, width_seconds: int = 60) -> DataFrame:
    """Runs of at least ``min_length`` consecutive no-car requests per pickup point.

    Along each pickup point's requests, the position among all requests
    minus the position among no-car requests stays constant within a run of
    no-car requests, so it names the run; runs are then plain groups. Both
    positions are running sums from ``sequence_scan`` with minute buckets,
    fine enough that each pickup point's day spreads over many tasks.
    """
    clean = clean_table(spark, base_dir).where(
        F.col("pickup_point").isNotNull() & F.col("request_ts").isNotNull() & F.col("status").isNotNull()
    )
    reqs = write_table(
        clean.select("pickup_point", "request_id", "request_ts", "status"),
        f"{new_run_dir(spark, 'no_car_streaks')}/requests",
    )
    is_no_car = (F.col("status") == F.lit(NO_CARS)).cast("int")
    positioned = sequence_scan(
        reqs,
        ["pickup_point"],
        ["request_ts", "request_id"],
        sums={"pos": F.lit(1), "pos_no_car": is_no_car},
        width_seconds=width_seconds,
    )
    runs = positioned.where(F.col("status") == F.lit(NO_CARS)).withColumn("_run", F.col("pos") - F.col("pos_no_car"))
    order = F.struct("request_ts", "request_id")
    streaks = runs.groupBy("pickup_point", "_run").agg(
        F.min_by("request_id", order).alias("first_request_id"),
        F.max_by("request_id", order).alias("last_request_id"),
        F.count(F.lit(1)).alias("streak_length"),
        F.min("request_ts").alias("started_at"),
        F.max("request_ts").alias("ended_at"),
    )
    return streaks.where(F.col("streak_length") >= min_length).drop("_run")


__all__ = [
    "rolling_daily_cancel_ratio",
    "weekly_outcome_trend",
    "driver_turnaround_gaps",
    "driver_overlapping_trips",
    "trips_in_progress_hourly",
    "driver_shift_sessions",
    "no_car_streaks",
    "time_bucket",
]


# DuckDB statements of what these jobs compute, over the clean request table (``clean_requests``).
_RATIO = "CASE WHEN {d} <> 0 THEN round_even(100.0 * {x} / ({d}), 0) / 100.0 END"

ROLLING_DAILY_CANCEL_RATIO_SQL = f"""
WITH daily AS (
    SELECT pickup_point, CAST(request_ts AS DATE) AS req_date,
           count(*) FILTER (WHERE status = 'Trip Completed') AS completed,
           count(*) FILTER (WHERE status = 'Cancelled') AS cancelled
    FROM clean_requests WHERE pickup_point IS NOT NULL AND request_ts IS NOT NULL GROUP BY 1, 2
), rolled AS (
    SELECT a.pickup_point, a.req_date, sum(b.completed) AS completed_7d, sum(b.cancelled) AS cancelled_7d
    FROM daily a JOIN daily b ON a.pickup_point = b.pickup_point
     AND b.req_date BETWEEN a.req_date - INTERVAL 6 DAY AND a.req_date
    GROUP BY 1, 2
)
SELECT pickup_point, req_date, CAST(completed_7d AS BIGINT) AS completed_7d, CAST(cancelled_7d AS BIGINT) AS cancelled_7d,
       {_RATIO.format(d='completed_7d + cancelled_7d', x='cancelled_7d')} AS cancel_ratio_7d
FROM rolled
"""

WEEKLY_OUTCOME_TREND_SQL = f"""
WITH weekly AS (
    SELECT pickup_point, CAST(date_trunc('week', request_ts) AS DATE) AS week_start,
           count(*) FILTER (WHERE status = 'Trip Completed') AS completed,
           count(*) FILTER (WHERE status = 'Cancelled') AS cancelled,
           count(*) FILTER (WHERE status = 'No Cars Available') AS no_cars
    FROM clean_requests WHERE pickup_point IS NOT NULL AND request_ts IS NOT NULL GROUP BY 1, 2
), rated AS (
    SELECT *, {_RATIO.format(d='completed + cancelled', x='cancelled')} AS cancel_ratio,
              {_RATIO.format(d='completed + cancelled + no_cars', x='no_cars')} AS no_cars_ratio
    FROM weekly
)
SELECT a.*, round(a.cancel_ratio - b.cancel_ratio, 2) AS cancel_ratio_change
FROM rated a LEFT JOIN rated b ON a.pickup_point = b.pickup_point AND b.week_start = a.week_start - INTERVAL 7 DAY
"""

_TRIPS = """
    SELECT * FROM clean_requests
    WHERE status = 'Trip Completed' AND driver_id IS NOT NULL AND request_ts IS NOT NULL AND drop_ts IS NOT NULL
"""

DRIVER_TURNAROUND_GAPS_SQL = f"""
SELECT driver_id, request_id, next_request_id,
       epoch_us(next_request_ts - drop_ts) / 60000000.0 AS gap_minutes
FROM (
    SELECT driver_id, request_id, drop_ts,
           lead(request_id) OVER w AS next_request_id, lead(request_ts) OVER w AS next_request_ts
    FROM ({_TRIPS}) AS t
    WINDOW w AS (PARTITION BY driver_id ORDER BY request_ts, request_id)
) AS s
WHERE next_request_id IS NOT NULL
"""

DRIVER_OVERLAPPING_TRIPS_SQL = f"""
WITH t AS ({_TRIPS} AND drop_ts >= request_ts),
pairs AS (
    SELECT a.driver_id, count(*) AS overlapping_pairs
    FROM t a JOIN t b ON a.driver_id = b.driver_id AND a.request_id < b.request_id
     AND a.request_ts < b.drop_ts AND b.request_ts < a.drop_ts
    GROUP BY 1
)
SELECT driver_id, count(*) AS trips, CAST(coalesce(max(p.overlapping_pairs), 0) AS BIGINT) AS overlapping_pairs
FROM t LEFT JOIN pairs p USING (driver_id) GROUP BY driver_id
"""

TRIPS_IN_PROGRESS_HOURLY_SQL = """
WITH t AS (
    SELECT pickup_point, request_ts, drop_ts FROM clean_requests
    WHERE status = 'Trip Completed' AND request_ts IS NOT NULL AND drop_ts IS NOT NULL AND drop_ts > request_ts
), hours AS (
    SELECT pickup_point, unnest(generate_series(date_trunc('hour', request_ts), drop_ts - INTERVAL 1 MICROSECOND,
                                                INTERVAL 1 HOUR)) AS hour_start
    FROM t
)
SELECT pickup_point, CAST(hour_start AS TIMESTAMP) AS hour_start, count(*) AS trips FROM hours GROUP BY 1, 2
"""

DRIVER_SHIFT_SESSIONS_SQL = """
WITH r AS (
    SELECT driver_id, request_id, request_ts, status,
           CASE WHEN lag(request_ts) OVER w IS NULL OR request_ts > lag(request_ts) OVER w + INTERVAL 2 HOUR
                THEN 1 ELSE 0 END AS starts
    FROM clean_requests WHERE driver_id IS NOT NULL AND request_ts IS NOT NULL
    WINDOW w AS (PARTITION BY driver_id ORDER BY request_ts, request_id)
), s AS (
    SELECT *, sum(starts) OVER (PARTITION BY driver_id ORDER BY request_ts, request_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
    FROM r
)
SELECT driver_id, min(request_ts) AS session_start, max(request_ts) AS session_end, count(*) AS requests,
       count(*) FILTER (WHERE status = 'Trip Completed') AS completed
FROM s GROUP BY driver_id, session_no
"""

NO_CAR_STREAKS_SQL = """
WITH r AS (
    SELECT pickup_point, request_id, request_ts, status,
           row_number() OVER (PARTITION BY pickup_point ORDER BY request_ts, request_id)
         - row_number() OVER (PARTITION BY pickup_point, status = 'No Cars Available' ORDER BY request_ts, request_id) AS run
    FROM clean_requests WHERE pickup_point IS NOT NULL AND request_ts IS NOT NULL AND status IS NOT NULL
)
SELECT pickup_point, arg_min(request_id, (request_ts, request_id)) AS first_request_id,
       arg_max(request_id, (request_ts, request_id)) AS last_request_id, count(*) AS streak_length,
       min(request_ts) AS started_at, max(request_ts) AS ended_at
FROM r WHERE status = 'No Cars Available'
GROUP BY pickup_point, run HAVING count(*) >= 5
"""
