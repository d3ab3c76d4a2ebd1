"""Streaming jobs over hand-made landed files: equal to batch results, across restarts and replays."""

from __future__ import annotations

import datetime as dt
import os
import random
import re
import time
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

from curbside.jobs.common import CLEAN_REQUESTS_SQL, clean_table
from curbside.operators.outcomes import outcome_counts
from curbside.storage import new_run_dir
from curbside.streaming import requests as rs
from tests.sample_tables import REQUEST_SCHEMA, REQUESTS, _columns


def _local(path: str) -> str:
    return re.sub(r"^file:/+", "/", path)


def _land(folder: str, rows, parts: int, start: int = 0) -> None:
    """Write rows (sorted by arrival) as ``parts`` files with increasing modification times."""
    os.makedirs(folder, exist_ok=True)
    rows = sorted(rows, key=lambda r: r[6])
    size = -(-len(rows) // parts)
    base = time.time() - 1000
    for i in range(parts):
        path = os.path.join(folder, f"part-{start + i:05d}.parquet")
        pq.write_table(_columns(rows[i * size : (i + 1) * size], REQUEST_SCHEMA), path)
        os.utime(path, (base + start + i, base + start + i))


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_ingest_equals_clean_table_after_restart(spark, sample_dir):
    run = _local(new_run_dir(spark, "test-stream"))
    landing, out = f"{run}/landing", f"{run}/out"
    first, rest = REQUESTS[: len(REQUESTS) // 2], REQUESTS[len(REQUESTS) // 2 :]
    _land(landing, first, 2)
    rs.ingest_requests(spark, landing, out, files_per_batch=1)
    _land(landing, rest, 3, start=2)
    got = rs.ingest_requests(spark, landing, out, files_per_batch=1)
    assert _rows(got) == _rows(clean_table(spark, sample_dir))


def test_outcome_counts_follow_revisions(spark, sample_dir):
    run = _local(new_run_dir(spark, "test-stream-counts"))
    landing, out = f"{run}/landing", f"{run}/out"
    _land(landing, REQUESTS, 5)
    got = rs.outcomes_by_pickup_slot(spark, landing, out, files_per_batch=1)
    expected = outcome_counts(clean_table(spark, sample_dir), ["req_slot", "pickup_point"])
    assert _rows(got) == _rows(expected)


def test_dedupe_keeps_first_record(spark, sample_dir):
    run = _local(new_run_dir(spark, "test-dedupe"))
    landing, out = f"{run}/landing", f"{run}/out"
    _land(landing, REQUESTS, 4)
    got = {r.request_id: r for r in rs.dedupe_requests(spark, landing, out, files_per_batch=2).collect()}
    assert got[6].status == "Cancelled"  # the first of two records
    assert got[27].status == "Cancelled"  # tie at one instant: the tie rule
    assert len(got) == len({r[0] for r in REQUESTS})


def test_stored_log_is_not_sorted_before_it_is_shuffled(spark):
    run = _local(new_run_dir(spark, "test-dedupe-plan"))
    _land(f"{run}/landing", REQUESTS, 2)
    first = rs.dedupe_requests(spark, f"{run}/landing", f"{run}/out")
    assert first.count() == len({r[0] for r in REQUESTS})
    before_shuffle = first._jdf.queryExecution().executedPlan().toString().split("Exchange")[-1]
    assert "Sort" not in before_shuffle and "WindowGroupLimit" not in before_shuffle


def test_hourly_windows_count_first_records_in_time(spark):
    """Three requests of one hour: on time, at the last moment and late. The second is sent again later."""
    run = _local(new_run_dir(spark, "test-windows"))
    day = dt.datetime(2025, 3, 4)
    rows = [
        (1, "City", 7, "Cancelled", "4/3/2025 7:50", None, day.replace(hour=7, minute=51)),
        (2, "City", 7, "Cancelled", "4/3/2025 7:00", None, day.replace(hour=10)),
        (2, "City", 7, "Cancelled", "4/3/2025 7:00", None, day.replace(hour=12)),
        (3, "City", 7, "Cancelled", "4/3/2025 7:59", None, day.replace(hour=10, second=1)),
        (4, None, 7, "Cancelled", "4/3/2025 7:59", None, day.replace(hour=8)),
    ]
    _land(f"{run}/landing", rows, 2)
    got = rs.hourly_windows_late(spark, f"{run}/landing", f"{run}/out").collect()
    assert [tuple(r) for r in got] == [("City", day.replace(hour=7), day.replace(hour=8), 2, 1)]


def alerts_window_by_window(folder: str):
    """For each hour the clean table of the records that had arrived when it became final, and the alerts in it."""
    con = duckdb.connect()
    con.execute(f"CREATE TABLE whole AS SELECT * FROM read_parquet('{folder}/*.parquet')")
    last = con.execute("SELECT max(received_at) FROM whole").fetchone()[0]
    out, window = set(), dt.datetime(2025, 3, 3)
    while (final_at := window + dt.timedelta(hours=3)) < last:
        con.execute(f"CREATE OR REPLACE VIEW ride_requests AS SELECT * FROM whole WHERE received_at <= TIMESTAMP '{final_at}'")
        rows = con.execute(f"""
            SELECT pickup_point, count(*), count_if(status = 'No Cars Available') AS n FROM ({CLEAN_REQUESTS_SQL})
            WHERE pickup_point IS NOT NULL AND status IS NOT NULL AND date_trunc('hour', request_ts) = TIMESTAMP '{window}'
            GROUP BY 1 HAVING n >= 2 AND n / count(*) >= 0.6""").fetchall()
        out |= {(point, window, final_at, requests, no_cars, no_cars / requests) for point, requests, no_cars in rows}
        window += dt.timedelta(hours=1)
    return out


@pytest.mark.parametrize("files_per_batch", [1, 20])
def test_alert_log_is_the_same_for_any_batches_and_restarts(spark, files_per_batch):
    """Made-up requests whose records come late and change place, time and outcome."""
    rng = random.Random(9)
    begin, rows = dt.datetime(2025, 3, 3), []
    for request in range(400):
        at = begin + dt.timedelta(minutes=rng.randrange(60 * 24))
        for _ in range(rng.choice([1, 1, 2, 3])):
            status = rng.choice(["No Cars Available"] * 4 + ["Cancelled", "Trip Completed", None])
            received = at + dt.timedelta(minutes=rng.choice([1, 30, 150, 180, 200, 300]))
            rows.append((request, rng.choice(["City", "Airport"]), None, status, at.strftime("%d-%m-%Y %H:%M:%S"), None, received))
            at += dt.timedelta(minutes=rng.choice([0, 0, 40]))
    rows.sort(key=lambda r: r[6])
    run = _local(new_run_dir(spark, "test-alert-log"))
    for start in range(0, 12, 4):
        _land(f"{run}/landing", rows[start * 100 : None if start == 8 else start * 100 + 400], 4, start=start)
        log = rs.no_car_alert_log(spark, f"{run}/landing", f"{run}/out", files_per_batch=files_per_batch, min_no_cars=2)
    again = rs.no_car_alert_log(spark, f"{run}/landing", f"{run}/out", min_no_cars=2)
    want = alerts_window_by_window(f"{run}/landing")
    assert len(want) > 10 and _rows(log) == _rows(again) == Counter(want)


def test_no_car_alerts_follow_all_records(spark, sample_dir):
    run = _local(new_run_dir(spark, "test-alerts"))
    landing, out = f"{run}/landing", f"{run}/out"
    _land(landing, REQUESTS, 5)
    final = rs.no_car_alerts(spark, landing, out, files_per_batch=1).collect()
    window = dt.datetime(2025, 3, 4, 19, 0)
    assert [(r.pickup_point, r.window_start, r.requests, r.no_cars) for r in final] == [("Airport", window, 7, 6)]
    log = spark.read.parquet(f"{out}/alerts").collect()
    assert [(r.pickup_point, r.window_start) for r in log] == [("Airport", window)]
