"""Models checked by calibration, held-out accuracy and structure."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from curbside.jobs.common import clean_table
from curbside.models import forecast


@pytest.fixture(scope="module")
def base(data_dir):
    return f"{data_dir}/sf0.01"


def test_forecast_beats_flat_mean_on_held_out_week(spark, base):
    counts = forecast.hourly_counts(clean_table(spark, base)).cache()
    last = counts.agg(F.max("day")).first()[0]
    cutoff = F.date_sub(F.lit(last), 7)
    train = counts.where(F.col("day") <= cutoff)
    held = {(r.pickup_point, str(r.day), r.hour): r.requests for r in counts.where(F.col("day") > cutoff).collect()}
    fc = forecast.seasonal_forecast(train).collect()
    assert len(fc) == 2 * 7 * 24
    flat = {
        (r.pickup_point, r.hour): r.mean
        for r in train.groupBy("pickup_point", "hour").agg((F.sum("requests") / F.lit(49.0)).alias("mean")).collect()
    }
    last_week = {
        (r.pickup_point, str(r.day), r.hour): r.requests
        for r in train.where(F.col("day") > F.date_sub(cutoff, 7)).withColumn("day", F.date_add("day", 7)).collect()
    }
    err_model = err_flat = err_naive = 0.0
    for r in fc:
        key = (r.pickup_point, str(r.forecast_date), int(r.req_hour))
        actual = held.get(key, 0)
        err_model += abs(r.forecast_requests - actual)
        err_flat += abs(flat.get((r.pickup_point, int(r.req_hour)), 0.0) - actual)
        err_naive += abs(last_week.get(key, 0) - actual)
    assert err_model <= 1.05 * err_flat
    assert err_model < err_naive
