"""Plan shape and invariants: no Python in the plans, broadcast lookups, exact bucketed scans."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations

from pyspark.sql import Window
from pyspark.sql import functions as F

from curbside.jobs import drivers, reports, timeline
from curbside.jobs.common import clean_table
from curbside.operators.latest import keep_first
from curbside.operators.sequence import sequence_scan
from curbside.plans.clean import clean_requests
from curbside.plans.master import MASTER_COLUMNS, master_table
from curbside.streaming.requests import RAW_REQUEST_SCHEMA


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_plans(spark, sample_dir):
    for df in (
        master_table(clean_table(spark, sample_dir)),
        reports.ratios_by_pickup_slot(spark, sample_dir),
        drivers.driver_roster_check(spark, sample_dir),
        timeline.no_car_streaks(spark, sample_dir),
    ):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_master_table_joins_are_broadcast(spark, sample_dir):
    clean = clean_table(spark, sample_dir)
    df = master_table(clean)
    plan = _plan(df)
    assert plan.count("BroadcastHashJoin") == 5 and "SortMergeJoin" not in plan
    assert tuple(df.columns) == MASTER_COLUMNS and len(MASTER_COLUMNS) == 34
    assert df.count() == clean.count()


def test_repartitioning_the_input_changes_nothing(spark, sample_dir):
    raw = spark.read.parquet(f"{sample_dir}/ride_requests.parquet")
    a = Counter(map(tuple, clean_requests(raw).collect()))
    b = Counter(map(tuple, clean_requests(raw.repartition(7, "received_at")).collect()))
    assert a == b


def test_log_is_not_sorted_before_it_is_shuffled(spark, sample_dir):
    """A sort there would hold a whole input split in memory to drop the few records that are replaced."""
    plan = clean_requests(spark.read.parquet(f"{sample_dir}/ride_requests.parquet"))._jdf.queryExecution().sparkPlan().toString()
    assert "Sort" not in plan.split("Exchange")[-1] and "WindowGroupLimit" not in plan.split("Exchange")[-1]


def test_partitions_to_sort_do_not_grow_with_the_table(spark):
    """The session has 8 partitions, which would each hold 2,500 rows. The rows of a key stay together, also those of key 0."""
    rows = spark.range(20000).select(F.when(F.col("id") < 2000, 0).otherwise(F.col("id")).alias("key"), F.xxhash64("id").alias("value"))
    small = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k"}
    try:
        for name, size in small.items():
            spark.conf.set(name, size)
        got = keep_first(rows, ["key"], [F.col("value").asc()]).select("key", "value", F.spark_partition_id().alias("part")).collect()
    finally:
        for name in small:
            spark.conf.unset(name)
    assert {(r.key, r.value) for r in got} == {tuple(r) for r in rows.groupBy("key").agg(F.min("value")).collect()}
    assert len(got) == 18001 and max(Counter(r.part for r in got).values()) < 1000


def test_sequence_scan_equals_whole_key_window(spark, sample_dir):
    rows = clean_table(spark, sample_dir).where(F.col("request_ts").isNotNull() & F.col("pickup_point").isNotNull())
    rows = rows.select("pickup_point", "request_id", "request_ts", (F.col("status") == "No Cars Available").cast("int").alias("x"))
    scanned = sequence_scan(
        rows, ["pickup_point"], ["request_ts", "request_id"], carry=["request_id"], sums={"run": F.col("x")}, width_seconds=3600
    )
    w = Window.partitionBy("pickup_point").orderBy("request_ts", "request_id")
    brute = rows.select(
        "pickup_point",
        "request_id",
        F.lag("request_id").over(w).alias("prev_request_id"),
        F.lead("request_id").over(w).alias("next_request_id"),
        F.sum(F.coalesce("x", F.lit(0))).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run"),
    )
    cols = ["pickup_point", "request_id", "prev_request_id", "next_request_id", "run"]
    assert Counter(map(tuple, scanned.select(*cols).collect())) == Counter(map(tuple, brute.select(*cols).collect()))


def test_overlapping_trips_equal_pairs_counted_one_by_one(spark, tmp_path):
    """Made-up trips of minutes to hours, over hours and midnight; some touch, some take no time."""
    rng, start = random.Random(5), dt.datetime(2025, 3, 4, 20)
    spans = []
    for _ in range(300):
        begin = start + dt.timedelta(minutes=5 * rng.randrange(100))
        spans.append((rng.randrange(4), begin, begin + dt.timedelta(minutes=rng.choice([0, 5, 10, 60, 200]))))
    rows = [(i, "City", d, "Trip Completed", f"{a:%d-%m-%Y %H:%M:%S}", f"{b:%d-%m-%Y %H:%M:%S}", start) for i, (d, a, b) in enumerate(spans)]
    spark.createDataFrame(rows, RAW_REQUEST_SCHEMA).write.parquet(f"{tmp_path}/ride_requests.parquet")
    pairs = Counter(x[0] for x, y in combinations(spans, 2) if x[0] == y[0] and max(x[1], y[1]) < min(x[2], y[2]))
    expected = {(d, n, pairs[d]) for d, n in Counter(s[0] for s in spans).items()}
    found = timeline.driver_overlapping_trips(spark, str(tmp_path))
    assert {tuple(r) for r in found.collect()} == expected
    assert "Join" not in _plan(found)  # one pass over the trips
