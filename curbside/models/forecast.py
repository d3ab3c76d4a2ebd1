"""Hourly demand forecasts per pickup point for the days after the log ends.

The forecast for a future day and hour is the pickup point's mean requests in
that clock hour over the trailing weeks of the log (zeros included), scaled
by a weekday factor: the weekday's mean daily total over the overall mean,
shrunk towards 1 by a prior worth ``prior_weeks`` of data, so weekday noise
barely moves it while a real weekly pattern comes through. Counts come from
one aggregation per (pickup point, date, hour); the last day is a scalar
subquery and the future days are joined on weekday, so nothing is crossed
with everything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hourly_counts(clean: DataFrame) -> DataFrame:
    """Requests per non-NULL pickup point, request date and hour of day."""
    rows = clean.where(F.col("pickup_point").isNotNull() & F.col("request_ts").isNotNull())
    return rows.groupBy(
        "pickup_point", F.to_date("request_ts").alias("day"), F.hour("request_ts").alias("hour")
    ).agg(F.count(F.lit(1)).alias("requests"))


def seasonal_forecast(counts: DataFrame, weeks: int = 8, horizon_days: int = 7, prior_weeks: float = 4.0) -> DataFrame:
    """Forecast per pickup point, day and hour for the ``horizon_days`` after the last day of ``counts``.

    The trailing window holds the last ``weeks`` weeks (or all days, if fewer).
    """
    last = counts.agg(F.max("day")).scalar()
    recent = counts.where((F.col("day") > F.date_sub(last, 7 * weeks)) & (F.col("day") <= last))
    days_seen = recent.agg(F.count_distinct("day")).scalar()
    profile = recent.groupBy("pickup_point", "hour").agg(
        (F.sum("requests") / days_seen).alias("hour_mean")
    )
    daily = recent.groupBy("pickup_point", "day").agg(F.sum("requests").alias("total"))
    overall = daily.groupBy("pickup_point").agg(F.avg("total").alias("day_mean"))
    by_weekday = daily.groupBy("pickup_point", F.dayofweek("day").alias("dow")).agg(
        F.avg("total").alias("weekday_mean"), F.count(F.lit(1)).alias("n")
    )
    prior = F.lit(float(prior_weeks))
    factor = by_weekday.join(overall, "pickup_point").select(
        "pickup_point",
        "dow",
        ((F.col("n") * F.col("weekday_mean") / F.col("day_mean") + prior) / (F.col("n") + prior)).alias("factor"),
    )
    future = counts.agg(F.max("day").alias("last_day")).select(
        F.explode(F.sequence(F.date_add("last_day", 1), F.date_add("last_day", horizon_days))).alias("forecast_date")
    ).withColumn("dow", F.dayofweek("forecast_date"))
    return (
        profile.join(factor, "pickup_point")
        .join(future, "dow")
        .select(
            "pickup_point",
            "forecast_date",
            F.lpad(F.col("hour").cast("string"), 2, "0").alias("req_hour"),
            (F.col("hour_mean") * F.col("factor")).alias("forecast_requests"),
        )
    )
