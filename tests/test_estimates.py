"""Estimates against exact answers computed by brute force on the same rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from curbside.jobs import estimates
from curbside.jobs.common import clean_table
from curbside.jobs.reports import completed_trips


@pytest.fixture(scope="module", params=["sample", "sf0.01"])
def base(request, sample_dir, data_dir):
    return sample_dir if request.param == "sample" else f"{data_dir}/{request.param}"


def test_distinct_drivers_within_error(spark, base):
    got = {(r.pickup_point, r.req_slot): r.drivers_estimate for r in estimates.approx_distinct_drivers_by_slot(spark, base).collect()}
    exact = {
        (r.pickup_point, r.req_slot): r.n
        for r in clean_table(spark, base)
        .where(F.col("driver_id").isNotNull())
        .groupBy("pickup_point", "req_slot")
        .agg(F.count_distinct("driver_id").alias("n"))
        .collect()
    }
    assert got.keys() == exact.keys()
    for k, e in exact.items():
        assert abs(got[k] - e) <= (1 if e < 20 else 0.05 * e), k


def test_quantiles_within_rank_error(spark, base):
    trips = completed_trips(clean_table(spark, base)).where(F.col("pickup_point").isNotNull())
    durations: dict[str, list[float]] = {}
    for r in trips.select("pickup_point", "minutes").collect():
        durations.setdefault(r.pickup_point, []).append(r.minutes)
    rows = estimates.approx_trip_duration_quantiles(spark, base).collect()
    assert {r.pickup_point for r in rows} == set(durations)
    for r in rows:
        values = durations[r.pickup_point]
        assert r.trips == len(values)
        for q, v in zip(estimates.QUANTILES, (r.p50, r.p90, r.p99)):
            assert v in values
            below = sum(x < v for x in values) / len(values)
            upto = sum(x <= v for x in values) / len(values)
            assert below <= q + 0.01 and upto >= q - 0.01


def test_heavy_drivers_exactly_the_heavy_ones(spark, base):
    assigned = clean_table(spark, base).where(F.col("driver_id").isNotNull())
    n = assigned.count()
    exact = {r.driver_id: r["count"] for r in assigned.groupBy("driver_id").count().collect()}
    got = {r.driver_id: r.requests_estimate for r in estimates.approx_heavy_drivers(spark, base).collect()}
    assert {d for d, c in exact.items() if c >= 0.01 * n} <= set(got)
    for d, c in got.items():
        assert exact[d] >= 0.009 * n and abs(c - exact[d]) <= 0.001 * n


def test_sampled_shares_within_bound(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    f = 0.01
    clean = clean_table(spark, base).where(F.col("status").isNotNull())
    n = clean.count()
    exact = {r.status: r["count"] / n for r in clean.groupBy("status").count().collect()}
    rows = estimates.sampled_status_share(spark, base, fraction=f).collect()
    assert abs(sum(r.share for r in rows) - 1.0) < 1e-9
    for r in rows:
        p = exact[r.status]
        assert abs(r.share - p) <= 4 * math.sqrt(p * (1 - p) / (f * n)) + 1 / (f * n)


def test_sample_keeps_each_request_whole(spark, sample_dir):
    from curbside.jobs.common import raw_log

    raw = raw_log(spark, sample_dir)
    drawn = raw.select("request_id", estimates.request_draw("request_id", 7).alias("u"))
    assert drawn.groupBy("request_id").agg(F.count_distinct("u").alias("k")).where("k > 1").count() == 0
