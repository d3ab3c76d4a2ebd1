"""Where the cars are: cars arriving at and leaving each point, how many are needed, and where drivers stand idle.

A ride from the City ends at the Airport and the other way round, so the log
shows where each driver is after a trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.functions.labels import AIRPORT, CITY, COMPLETED, NO_CARS
from curbside.functions.timestamps import hour_start, minutes_between, time_slot
from curbside.jobs.common import clean_table
from curbside.jobs.timeline import completed_trips
from curbside.operators.membership import stored_keys
from curbside.operators.sequence import sequence_scan
from curbside.storage import new_run_dir, write_table

LONGEST_WAIT_MINUTES = 120  # a driver whose next trip begins later has stopped working


def other_point(point: str) -> Column:
    """Where a ride from ``point`` ends."""
    return F.when(F.col(point) == F.lit(CITY), F.lit(AIRPORT)).when(F.col(point) == F.lit(AIRPORT), F.lit(CITY))


def car_balance_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests, departures and arrivals per point and clock hour, and the day's balance of cars so far.

    A trip counts as a departure in one hour and as an arrival at the other
    point in another. Only the hourly sums are ordered, not the requests.
    """
    clean = clean_table(spark, base_dir).where(F.col("pickup_point").isNotNull() & F.col("request_ts").isNotNull())
    clean = clean.select(
        "pickup_point",
        other_point("pickup_point").alias("end_point"),
        hour_start("request_ts").alias("request_hour"),
        hour_start("drop_ts").alias("drop_hour"),
        (F.col("status") == F.lit(NO_CARS)).alias("no_car"),
        F.coalesce((F.col("status") == F.lit(COMPLETED)) & (F.col("drop_ts") >= F.col("request_ts")), F.lit(False)).alias("is_trip"),
    )

    def event(point: str, hour: str, requests: Column, no_cars: Column, left: Column, arrived: Column) -> Column:
        counts = {"requests": requests, "no_cars": no_cars, "cars_left": left, "cars_arrived": arrived}
        return F.struct(F.col(point).alias("point"), F.col(hour).alias("hour_start"), *[c.cast("long").alias(n) for n, c in counts.items()])

    none = F.lit(0)
    made = event("pickup_point", "request_hour", F.lit(1), F.coalesce("no_car", F.lit(False)), F.col("is_trip"), none)
    ended = event("end_point", "drop_hour", none, none, none, F.lit(1))
    events = clean.select(F.inline(F.when(F.col("is_trip"), F.array(made, ended)).otherwise(F.array(made))))
    hours = events.groupBy("point", "hour_start").agg(*[F.sum(c).alias(c) for c in ("requests", "no_cars", "cars_left", "cars_arrived")])
    today = Window.partitionBy("point", F.to_date("hour_start")).orderBy("hour_start")
    return hours.withColumn("net_cars_today", F.sum(F.col("cars_arrived") - F.col("cars_left")).over(today))


CAR_BALANCE_HOURLY_SQL = """
WITH made AS (
    SELECT pickup_point, date_trunc('hour', request_ts) AS hour_start, date_trunc('hour', drop_ts) AS drop_hour,
           coalesce(status = 'No Cars Available', false) AS no_car,
           coalesce(status = 'Trip Completed' AND drop_ts >= request_ts, false) AS is_trip
    FROM clean_requests WHERE pickup_point IS NOT NULL AND request_ts IS NOT NULL
),
hours AS (
    SELECT point, hour_start, CAST(sum(r) AS BIGINT) AS requests, CAST(sum(n) AS BIGINT) AS no_cars,
           CAST(sum(l) AS BIGINT) AS cars_left, CAST(sum(a) AS BIGINT) AS cars_arrived
    FROM (
        SELECT pickup_point AS point, hour_start, 1 AS r, CAST(no_car AS INT) AS n, CAST(is_trip AS INT) AS l, 0 AS a FROM made
        UNION ALL
        SELECT CASE pickup_point WHEN 'City' THEN 'Airport' ELSE 'City' END, drop_hour, 0, 0, 0, 1 FROM made WHERE is_trip
    ) GROUP BY ALL
)
SELECT *, CAST(sum(cars_arrived - cars_left) OVER (
    PARTITION BY point, CAST(hour_start AS DATE) ORDER BY hour_start) AS BIGINT) AS net_cars_today
FROM hours
"""


def driver_next_leg(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per point and slot of a drop-off: whether drivers wait there for a rider, drive back empty or stop.

    Drivers' trips are ordered in time buckets (``sequence_scan``), so the dispatch account does not land in one
    task.
    """
    trips = completed_trips(clean_table(spark, base_dir)).where(F.col("pickup_point").isNotNull() & (F.col("drop_ts") >= F.col("request_ts")))
    trips = trips.select("driver_id", "request_id", "request_ts", "drop_ts", "pickup_point")
    trips = write_table(trips, f"{new_run_dir(spark, 'driver_next_leg')}/trips")
    legs = sequence_scan(trips, ["driver_id"], ["request_ts", "request_id"], carry=["request_ts", "pickup_point"])
    legs = legs.select(
        other_point("pickup_point").alias("end_point"),
        time_slot("drop_ts").alias("drop_slot"),
        minutes_between("drop_ts", "next_request_ts").alias("wait"),
        "next_pickup_point",
    )
    leg = (
        F.when(F.col("wait").isNull() | (F.col("wait") > LONGEST_WAIT_MINUTES), F.lit("stopped"))
        .when(F.col("wait") < 0, F.lit("overlapping"))
        .when(F.col("next_pickup_point") == F.col("end_point"), F.lit("waited"))
        .otherwise(F.lit("returned_empty"))
    )
    # The exact median keeps a count per distinct wait, and waits up to two hours have few distinct values.
    return legs.withColumn("leg", leg).groupBy("end_point", "drop_slot").agg(
        F.count("*").alias("trips"),
        *[F.count_if(F.col("leg") == F.lit(kind)).alias(kind) for kind in ("stopped", "overlapping", "waited", "returned_empty")],
        F.percentile(F.when(F.col("leg") == F.lit("waited"), F.col("wait")), 0.5).alias("median_wait_minutes"),
    )


DRIVER_NEXT_LEG_SQL = """
WITH trips AS (
    SELECT *, CASE pickup_point WHEN 'City' THEN 'Airport' ELSE 'City' END AS end_point,
           lead(request_ts) OVER w AS next_ts, lead(pickup_point) OVER w AS next_point
    FROM clean_requests
    WHERE status = 'Trip Completed' AND driver_id IS NOT NULL AND pickup_point IS NOT NULL AND drop_ts >= request_ts
    WINDOW w AS (PARTITION BY driver_id ORDER BY request_ts, request_id)
),
legs AS (
    SELECT end_point, epoch_us(next_ts - drop_ts) / 60000000.0 AS wait,
           ['12 AM - 03 AM', '03 AM - 06 AM', '06 AM - 09 AM', '09 AM - 12 PM',
            '12 PM - 03 PM', '03 PM - 06 PM', '06 PM - 09 PM', '09 PM - 12 AM'][hour(drop_ts) // 3 + 1] AS drop_slot,
           CASE WHEN next_ts IS NULL OR next_ts > drop_ts + INTERVAL 2 HOUR THEN 'stopped'
                WHEN next_ts < drop_ts THEN 'overlapping'
                WHEN next_point = end_point THEN 'waited' ELSE 'returned_empty' END AS leg
    FROM trips
)
SELECT end_point, drop_slot, count(*) AS trips, count_if(leg = 'stopped')::BIGINT AS stopped,
       count_if(leg = 'overlapping')::BIGINT AS overlapping, count_if(leg = 'waited')::BIGINT AS waited,
       count_if(leg = 'returned_empty')::BIGINT AS returned_empty,
       quantile_cont(wait, 0.5) FILTER (WHERE leg = 'waited') AS median_wait_minutes
FROM legs GROUP BY ALL
"""


def cars_needed_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per date and point: its requests, and the cars that must stand there at midnight to serve all of them, or the trips made.

    A request that was not served would have taken as long as the median trip from its point. Departures and
    arrivals are added up per second first, so the running balance of a day has a bounded number of rows.
    """
    clean = clean_table(spark, base_dir).where(F.col("pickup_point").isNotNull() & F.col("request_ts").isNotNull())
    is_trip = (F.col("status") == F.lit(COMPLETED)) & (F.col("drop_ts") >= F.col("request_ts"))
    rides = clean.select("pickup_point", "request_ts", F.when(is_trip, F.col("drop_ts")).alias("drop_ts"))
    rides = write_table(rides, f"{new_run_dir(spark, 'cars_needed_daily')}/rides")

    # Of two middle durations, percentile_disc gives the shorter one.
    usual = rides.groupBy("pickup_point").agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY drop_ts - request_ts)").alias("usual"))
    free_at = F.coalesce("drop_ts", F.col("request_ts") + F.col("usual"))
    same_day = F.coalesce(F.to_date(free_at) == F.to_date("request_ts"), F.lit(False))
    trip = F.col("drop_ts").isNotNull().cast("int")
    one, none = F.lit(1), F.lit(0)

    def event(point: Column, at: Column, requests: Column, cars: Column) -> Column:
        return F.struct(point.alias("point"), at.alias("at"), requests.alias("requests"), cars.alias("cars"), (cars * trip).alias("trip_cars"))

    # A car that is not free on the same day still gives the other point a row for the date.
    taken = event(F.col("pickup_point"), F.col("request_ts"), one, one)
    freed = event(other_point("pickup_point"), F.when(same_day, free_at).otherwise(F.col("request_ts")), none, F.when(same_day, -one).otherwise(none))
    # Stored, so Spark knows that there are two rows and broadcasts them: the rides have two keys, two tasks' worth in a shuffle.
    events = rides.join(stored_keys(usual), "pickup_point").select(F.inline(F.array(taken, freed)))
    moments = events.groupBy("point", "at").agg(*[F.sum(c).alias(c) for c in ("requests", "cars", "trip_cars")])
    today = Window.partitionBy("point", F.to_date("at")).orderBy("at")
    balance = moments.select(
        F.to_date("at").alias("req_date"), "point", "requests", *[F.sum(c).over(today).alias(c) for c in ("cars", "trip_cars")]
    )
    return balance.groupBy("req_date", "point").agg(
        F.sum("requests").alias("requests"),
        F.greatest(F.max("trip_cars"), none).alias("cars_for_trips"),
        F.greatest(F.max("cars"), none).alias("cars_for_all"),
    )


CARS_NEEDED_DAILY_SQL = """
WITH rides AS (
    SELECT pickup_point AS point, CASE pickup_point WHEN 'City' THEN 'Airport' ELSE 'City' END AS other, request_ts,
           CASE WHEN status = 'Trip Completed' AND drop_ts >= request_ts THEN drop_ts END AS drop_ts
    FROM clean_requests WHERE pickup_point IS NOT NULL AND request_ts IS NOT NULL
),
usual AS (SELECT point, quantile_disc(epoch(drop_ts - request_ts), 0.5) AS seconds FROM rides GROUP BY point),
timed AS (SELECT r.*, coalesce(drop_ts, request_ts + to_seconds(seconds)) AS free_ts FROM rides r JOIN usual USING (point)),
events AS (
    SELECT CAST(request_ts AS DATE) AS req_date, point, request_ts AS moment, 1 AS cars, CAST(drop_ts IS NOT NULL AS INT) AS trip_cars FROM timed
    UNION ALL
    SELECT CAST(request_ts AS DATE), other, free_ts, -1, -CAST(drop_ts IS NOT NULL AS INT) FROM timed
    WHERE CAST(free_ts AS DATE) = CAST(request_ts AS DATE)
),
balance AS (
    SELECT req_date, point, sum(cars) OVER w AS cars, sum(trip_cars) OVER w AS trip_cars FROM events
    WINDOW w AS (PARTITION BY req_date, point ORDER BY moment)
),
most AS (SELECT req_date, point, max(cars) AS cars, max(trip_cars) AS trip_cars FROM balance GROUP BY ALL),
made AS (SELECT CAST(request_ts AS DATE) AS req_date, point, count(*) AS requests FROM rides GROUP BY ALL)
SELECT d.req_date, p.point, coalesce(requests, 0) AS requests,
       CAST(greatest(coalesce(trip_cars, 0), 0) AS BIGINT) AS cars_for_trips, CAST(greatest(coalesce(cars, 0), 0) AS BIGINT) AS cars_for_all
FROM (SELECT DISTINCT req_date FROM made) d CROSS JOIN (VALUES ('City'), ('Airport')) p(point)
LEFT JOIN made USING (req_date, point) LEFT JOIN most USING (req_date, point)
"""


def no_car_idle_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per request that found no car: how many drivers stood idle at its pickup point at that time.

    A driver is idle from a drop-off until their next trip is requested, for two hours at most. Drivers becoming
    idle and ceasing to be are added up per point and second, and a running total gives the number at any time.
    """
    run = new_run_dir(spark, "no_car_idle_drivers")
    clean = clean_table(spark, base_dir).where(F.col("pickup_point").isNotNull() & F.col("request_ts").isNotNull())
    clean = write_table(clean.select("request_id", "pickup_point", "driver_id", "status", "request_ts", "drop_ts"), f"{run}/requests")
    unserved = clean.where(F.col("status") == F.lit(NO_CARS)).select("request_id", "pickup_point", "request_ts")

    trips = completed_trips(clean).where(F.col("drop_ts") >= F.col("request_ts"))
    trips = sequence_scan(trips, ["driver_id"], ["request_ts", "request_id"], carry=["request_ts"])
    latest = F.col("drop_ts") + F.make_dt_interval(mins=F.lit(LONGEST_WAIT_MINUTES))
    leaves = F.coalesce(F.col("next_request_ts") <= latest, F.lit(False))  # for a trip, from that moment on
    idle = trips.where(F.col("next_request_ts").isNull() | (F.col("next_request_ts") > F.col("drop_ts")))

    def event(at: Column, now: Column, after: Column) -> Column:
        return F.struct(at.alias("request_ts"), now.alias("now"), after.alias("after"))

    none = F.lit(0)
    starts = event(F.col("drop_ts"), F.lit(1), none)
    ends = event(F.when(leaves, F.col("next_request_ts")).otherwise(latest), -leaves.cast("int"), leaves.cast("int") - 1)
    events = idle.select(other_point("pickup_point").alias("pickup_point"), F.inline(F.array(starts, ends)))
    events = events.union(unserved.select("pickup_point", "request_ts", none, none))
    moments = events.groupBy("pickup_point", "request_ts").agg(F.sum("now").alias("now"), F.sum("after").alias("after"))
    moments = write_table(moments, f"{run}/moments")
    totals = sequence_scan(moments, ["pickup_point"], ["request_ts"], sums={"total": F.col("now") + F.col("after")})
    totals = totals.select("pickup_point", "request_ts", (F.col("total") - F.col("after")).alias("idle_drivers"))
    return unserved.join(totals, ["pickup_point", "request_ts"]).select("request_id", "pickup_point", "request_ts", "idle_drivers")


NO_CAR_IDLE_DRIVERS_SQL = """
WITH trips AS (
    SELECT driver_id, CASE pickup_point WHEN 'City' THEN 'Airport' ELSE 'City' END AS end_point, drop_ts,
           lead(request_ts) OVER (PARTITION BY driver_id ORDER BY request_ts, request_id) AS next_ts
    FROM clean_requests
    WHERE status = 'Trip Completed' AND driver_id IS NOT NULL AND pickup_point IS NOT NULL AND drop_ts >= request_ts
)
SELECT r.request_id, r.pickup_point, r.request_ts, count(DISTINCT t.driver_id) AS idle_drivers
FROM clean_requests r LEFT JOIN trips t
  ON t.end_point = r.pickup_point AND t.drop_ts <= r.request_ts AND r.request_ts <= t.drop_ts + INTERVAL 2 HOUR
 AND r.request_ts < coalesce(t.next_ts, TIMESTAMP '9999-01-01')
WHERE r.status = 'No Cars Available' AND r.pickup_point IS NOT NULL AND r.request_ts IS NOT NULL
GROUP BY ALL
"""
