"""Report jobs over the clean request table: counts, ratios, ranks and shares.

Each job returns a small aggregate of the whole log. Every aggregation is a
single ``groupBy`` whose partial aggregates are combined map-side, so only a
handful of rows per task cross the network whatever the log size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.functions.labels import COMPLETED, NO_CARS
from curbside.functions.ratios import half_even_ratio
from curbside.functions.timestamps import minutes_between
from curbside.jobs.common import clean_table
from curbside.operators import outcomes as oc
from curbside.plans.clean import CLEAN_COLUMNS

_COUNTS = ("completed", "cancelled", "no_cars")
_RATIOS = ("cancel_ratio", "no_cars_ratio")


def _counts(df: DataFrame, keys: list[str]) -> DataFrame:
    return oc.outcome_counts(df, keys).select(*keys, *_COUNTS)


def _ratios(df: DataFrame, keys: list[str]) -> DataFrame:
    return oc.outcome_ratios(df, keys).select(*keys, *_COUNTS, *_RATIOS)


def slot_rank_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """The eight slots ranked by requests, busiest first; ties share the mean position."""
    return oc.slot_rank_frequency(clean_table(spark, base_dir)).select("req_slot", "requests", "rank")


SLOT_RANK_FREQUENCY_SQL = """
SELECT req_slot, requests, CAST(rank AS DOUBLE) AS rank FROM (
    SELECT req_slot, requests,
           rank() OVER (ORDER BY requests DESC)
             + (count(*) OVER (PARTITION BY requests) - 1) / 2.0 AS rank
    FROM (SELECT req_slot, count(*) AS requests FROM clean_requests
          WHERE req_slot IS NOT NULL GROUP BY req_slot)
)
ORDER BY requests DESC, req_slot
"""


def slot_rank_by_pickup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The slots of each pickup point ranked by requests, busiest first; ties share the mean position.

    Counts are one aggregation; the ranking windows run per pickup point over
    its at most eight slot rows.
    """
    counts = (
        clean_table(spark, base_dir)
        .where(F.col("pickup_point").isNotNull() & F.col("req_slot").isNotNull())
        .groupBy("pickup_point", "req_slot")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    by_count = Window.partitionBy("pickup_point").orderBy(F.col("requests").desc())
    tied = by_count.rangeBetween(0, 0)
    mean_rank = F.rank().over(by_count) + (F.count(F.lit(1)).over(tied) - F.lit(1)) / F.lit(2.0)
    return counts.withColumn("rank", mean_rank.cast("double")).orderBy(
        "pickup_point", F.col("requests").desc(), "req_slot"
    )


SLOT_RANK_BY_PICKUP_SQL = """
SELECT pickup_point, req_slot, requests, CAST(rank AS DOUBLE) AS rank FROM (
    SELECT pickup_point, req_slot, requests,
           rank() OVER (PARTITION BY pickup_point ORDER BY requests DESC)
             + (count(*) OVER (PARTITION BY pickup_point, requests) - 1) / 2.0 AS rank
    FROM (SELECT pickup_point, req_slot, count(*) AS requests FROM clean_requests
          WHERE pickup_point IS NOT NULL AND req_slot IS NOT NULL GROUP BY ALL)
)
"""


def status_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests per non-NULL status."""
    return oc.status_totals(clean_table(spark, base_dir))


STATUS_TOTALS_SQL = """
SELECT status, count(*) AS requests FROM clean_requests WHERE status IS NOT NULL GROUP BY status
"""


def success_percentage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of requests with a status that completed, in percent."""
    return oc.success_percentage(clean_table(spark, base_dir))


SUCCESS_PERCENTAGE_SQL = """
SELECT CASE WHEN count(status) > 0
            THEN 100.0 * count_if(status = 'Trip Completed') / count(status) END AS success_pct
FROM clean_requests
"""


def _outcome_sql(keys: str) -> str:
    return f"""
SELECT {keys},
       CAST(sum(CASE WHEN status = 'Trip Completed' THEN 1 END) AS BIGINT) AS completed,
       CAST(sum(CASE WHEN status = 'Cancelled' THEN 1 END) AS BIGINT) AS cancelled,
       CAST(sum(CASE WHEN status = 'No Cars Available' THEN 1 END) AS BIGINT) AS no_cars
FROM clean_requests GROUP BY {keys}
"""


def _ratio_sql(keys: str) -> str:
    return f"""
SELECT *,
       round_even(100.0 * cancelled / nullif(completed + cancelled, 0), 0) / 100 AS cancel_ratio,
       round_even(100.0 * no_cars / nullif(completed + cancelled + no_cars, 0), 0) / 100 AS no_cars_ratio
FROM ({_outcome_sql(keys)})
"""


def outcomes_by_slot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed, cancelled and no-car requests per three-hour slot."""
    return _counts(clean_table(spark, base_dir), ["req_slot"])


OUTCOMES_BY_SLOT_SQL = _outcome_sql("req_slot")


def outcomes_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcome counts per hour of day, pooled over dates."""
    return _counts(clean_table(spark, base_dir), ["req_hour"])


OUTCOMES_BY_HOUR_SQL = _outcome_sql("req_hour")


def outcomes_by_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcome counts per weekday."""
    return _counts(clean_table(spark, base_dir), ["req_weekday"])


OUTCOMES_BY_WEEKDAY_SQL = _outcome_sql("req_weekday")


def outcomes_by_pickup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcome counts per pickup point."""
    return _counts(clean_table(spark, base_dir), ["pickup_point"])


OUTCOMES_BY_PICKUP_SQL = _outcome_sql("pickup_point")


def outcomes_by_pickup_slot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcome counts per slot and pickup point."""
    return _counts(clean_table(spark, base_dir), ["req_slot", "pickup_point"])


OUTCOMES_BY_PICKUP_SLOT_SQL = _outcome_sql("req_slot, pickup_point")


def ratios_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and cancellation / no-car ratios per hour of day."""
    return _ratios(clean_table(spark, base_dir), ["req_hour"])


RATIOS_BY_HOUR_SQL = _ratio_sql("req_hour")


def ratios_by_slot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and ratios per three-hour slot."""
    return _ratios(clean_table(spark, base_dir), ["req_slot"])


RATIOS_BY_SLOT_SQL = _ratio_sql("req_slot")


def ratios_by_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and ratios per weekday."""
    return _ratios(clean_table(spark, base_dir), ["req_weekday"])


RATIOS_BY_WEEKDAY_SQL = _ratio_sql("req_weekday")


def ratios_by_pickup_slot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and ratios per slot and pickup point: when and where requests go unserved."""
    return _ratios(clean_table(spark, base_dir), ["req_slot", "pickup_point"])


RATIOS_BY_PICKUP_SLOT_SQL = _ratio_sql("req_slot, pickup_point")


def ratios_by_pickup_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and ratios per pickup point and hour of day."""
    return _ratios(clean_table(spark, base_dir), ["pickup_point", "req_hour"])


RATIOS_BY_PICKUP_HOUR_SQL = _ratio_sql("pickup_point, req_hour")


def ratios_by_pickup_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and ratios per pickup point and weekday."""
    return _ratios(clean_table(spark, base_dir), ["pickup_point", "req_weekday"])


RATIOS_BY_PICKUP_WEEKDAY_SQL = _ratio_sql("pickup_point, req_weekday")


def outcomes_by_date_slot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcome counts per calendar date, slot and pickup point (dates kept apart)."""
    dated = clean_table(spark, base_dir).withColumn("req_date", F.to_date("request_ts"))
    return _counts(dated, ["req_date", "req_slot", "pickup_point"])


OUTCOMES_BY_DATE_SLOT_SQL = f"""
SELECT * FROM ({_outcome_sql("req_date, req_slot, pickup_point")
    .replace("FROM clean_requests", "FROM (SELECT *, CAST(request_ts AS DATE) AS req_date FROM clean_requests)")})
"""


def outcome_grouping_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts per (pickup, slot), subtotals per pickup and a grand total, in one table."""
    return oc.grouping_set_outcomes(clean_table(spark, base_dir))


OUTCOME_GROUPING_SETS_SQL = """
SELECT CASE grouping(pickup_point, req_slot) WHEN 0 THEN 'pickup_slot' WHEN 1 THEN 'pickup' ELSE 'all' END AS level,
       pickup_point, req_slot, count(*) AS requests,
       CAST(count_if(status = 'Trip Completed') AS BIGINT) AS completed,
       CAST(count_if(status = 'Cancelled') AS BIGINT) AS cancelled,
       CAST(count_if(status = 'No Cars Available') AS BIGINT) AS no_cars
FROM clean_requests
GROUP BY ROLLUP (pickup_point, req_slot)
"""


def demand_gap_by_pickup_slot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests that did not become completed trips, per pickup point and slot."""
    agg = clean_table(spark, base_dir).groupBy("pickup_point", "req_slot").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") == F.lit(COMPLETED)).alias("completed"),
    )
    gap = F.col("requests") - F.col("completed")
    return agg.select(
        "pickup_point",
        "req_slot",
        "requests",
        "completed",
        gap.alias("gap"),
        half_even_ratio(gap, F.col("requests")).alias("gap_share"),
    )


DEMAND_GAP_BY_PICKUP_SLOT_SQL = """
SELECT pickup_point, req_slot, requests, completed, requests - completed AS gap,
       round_even(100.0 * (requests - completed) / requests, 0) / 100 AS gap_share
FROM (SELECT pickup_point, req_slot, count(*) AS requests,
             CAST(count_if(status = 'Trip Completed') AS BIGINT) AS completed
      FROM clean_requests GROUP BY pickup_point, req_slot)
"""


def peak_slot_per_pickup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The busiest slot at each pickup point; tied slots each give a row."""
    counts = (
        clean_table(spark, base_dir)
        .where(F.col("pickup_point").isNotNull() & F.col("req_slot").isNotNull())
        .groupBy("pickup_point", "req_slot")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    # At most eight rows per pickup point reach this window.
    top = F.max("requests").over(Window.partitionBy("pickup_point"))
    return (
        counts.withColumn("_top", top)
        .where(F.col("requests") == F.col("_top"))
        .select("pickup_point", "req_slot", "requests")
    )


PEAK_SLOT_PER_PICKUP_SQL = """
SELECT pickup_point, req_slot, requests FROM (
    SELECT pickup_point, req_slot, count(*) AS requests FROM clean_requests
    WHERE pickup_point IS NOT NULL AND req_slot IS NOT NULL GROUP BY ALL
) QUALIFY requests = max(requests) OVER (PARTITION BY pickup_point)
"""


def hourly_status_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each status among each hour's requests (unrounded)."""
    counts = (
        clean_table(spark, base_dir)
        .where(F.col("req_hour").isNotNull() & F.col("status").isNotNull())
        .groupBy("req_hour", "status")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    hour_total = F.sum("requests").over(Window.partitionBy("req_hour"))
    return counts.withColumn("share", F.col("requests") / hour_total)


HOURLY_STATUS_SHARE_SQL = """
SELECT req_hour, status, requests, requests / sum(requests) OVER (PARTITION BY req_hour) AS share
FROM (SELECT req_hour, status, count(*) AS requests FROM clean_requests
      WHERE req_hour IS NOT NULL AND status IS NOT NULL GROUP BY ALL)
"""


def weekday_hour_heatmap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests and no-car share per weekday and hour."""
    agg = (
        clean_table(spark, base_dir)
        .where(F.col("req_weekday").isNotNull() & F.col("req_hour").isNotNull())
        .groupBy("req_weekday", "req_hour")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(F.col("status") == F.lit(NO_CARS)).alias("no_cars"),
        )
    )
    return agg.withColumn("no_cars_share", half_even_ratio("no_cars", "requests"))


WEEKDAY_HOUR_HEATMAP_SQL = """
SELECT req_weekday, req_hour, requests, no_cars,
       round_even(100.0 * no_cars / requests, 0) / 100 AS no_cars_share
FROM (SELECT req_weekday, req_hour, count(*) AS requests,
             CAST(count_if(status = 'No Cars Available') AS BIGINT) AS no_cars
      FROM clean_requests WHERE req_weekday IS NOT NULL AND req_hour IS NOT NULL GROUP BY ALL)
"""


def time_slot_assign(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each clean request with its three-hour slot."""
    return clean_table(spark, base_dir).select("request_id", "request_ts", "req_slot")


TIME_SLOT_ASSIGN_SQL = "SELECT request_id, request_ts, req_slot FROM clean_requests"


def requests_missing_driver(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean requests without a driver."""
    return clean_table(spark, base_dir).where(F.col("driver_id").isNull()).select(*CLEAN_COLUMNS)


REQUESTS_MISSING_DRIVER_SQL = "SELECT * FROM clean_requests WHERE driver_id IS NULL"


def requests_missing_drop(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean requests without a (parseable) drop time."""
    return clean_table(spark, base_dir).where(F.col("drop_ts").isNull()).select(*CLEAN_COLUMNS)


REQUESTS_MISSING_DROP_SQL = "SELECT * FROM clean_requests WHERE drop_ts IS NULL"


def completed_trips(clean: DataFrame) -> DataFrame:
    """Completed trips with both times and a drop not before the request, with duration."""
    trips = clean.where(
        (F.col("status") == F.lit(COMPLETED))
        & F.col("request_ts").isNotNull()
        & F.col("drop_ts").isNotNull()
        & (F.col("drop_ts") >= F.col("request_ts"))
    )
    return trips.withColumn("minutes", minutes_between("request_ts", "drop_ts"))


def trip_duration_by_pickup_slot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trip length statistics of completed trips per pickup point and slot."""
    return (
        completed_trips(clean_table(spark, base_dir))
        .groupBy("pickup_point", "req_slot")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.min("minutes").alias("min_minutes"),
            F.avg("minutes").alias("avg_minutes"),
            F.max("minutes").alias("max_minutes"),
        )
    )


TRIP_DURATION_BY_PICKUP_SLOT_SQL = """
SELECT pickup_point, req_slot, count(*) AS trips,
       min(m) AS min_minutes, avg(m) AS avg_minutes, max(m) AS max_minutes
FROM (SELECT *, epoch_us(drop_ts - request_ts) / 60000000.0 AS m FROM clean_requests
      WHERE status = 'Trip Completed' AND request_ts IS NOT NULL AND drop_ts IS NOT NULL
        AND drop_ts >= request_ts)
GROUP BY ALL
"""


def report_tables(df: DataFrame, weight: str | None = None) -> dict[str, DataFrame]:
    """The twelve reports of a clean table, or of its request counts in column ``weight``.

    With a pre-aggregated input (one row per key combination and status, the
    count in ``weight``) every report is a roll-up of that small table.
    """
    def counts(keys: list[str]) -> DataFrame:
        return oc.outcome_counts(df, keys, weight=weight).select(*keys, *_COUNTS)

    def ratios(keys: list[str]) -> DataFrame:
        return oc.outcome_ratios(df, keys, weight=weight).select(*keys, *_COUNTS, *_RATIOS)

    return {
        "slot_rank_frequency": oc.slot_rank_frequency(df, weight=weight).select("req_slot", "requests", "rank"),
        "status_totals": oc.status_totals(df, weight=weight),
        "success_percentage": oc.success_percentage(df, weight=weight),
        "outcomes_by_slot": counts(["req_slot"]),
        "outcomes_by_hour": counts(["req_hour"]),
        "outcomes_by_weekday": counts(["req_weekday"]),
        "outcomes_by_pickup": counts(["pickup_point"]),
        "outcomes_by_pickup_slot": counts(["req_slot", "pickup_point"]),
        "ratios_by_hour": ratios(["req_hour"]),
        "ratios_by_slot": ratios(["req_slot"]),
        "ratios_by_weekday": ratios(["req_weekday"]),
        "ratios_by_pickup_slot": ratios(["req_slot", "pickup_point"]),
    }
