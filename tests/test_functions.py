"""Column functions on hand-picked edge cases."""

from __future__ import annotations

import datetime as dt


from curbside.functions.labels import normalise_pickup, normalise_status
from curbside.functions.ratios import half_even_ratio
from curbside.functions.timestamps import SLOT_LABELS, parse_day_first, time_features, time_slot
from curbside.operators.outcomes import slot_rank_frequency


def test_parse_day_first(spark):
    cases = {
        "3/3/2025 0:14": dt.datetime(2025, 3, 3, 0, 14),
        "03-03-2025 01:07:54": dt.datetime(2025, 3, 3, 1, 7, 54),
        "  4/3/2025 7:30  ": dt.datetime(2025, 3, 4, 7, 30),
        "\t4/3/2025 7:30\r\n": dt.datetime(2025, 3, 4, 7, 30),
        "11-7-2016 8:05": dt.datetime(2016, 7, 11, 8, 5),
        "3/3-2025 9:00": dt.datetime(2025, 3, 3, 9, 0),
        "31-02-2025 10:00:00": None,
        "2025-03-04 10:00:00": None,
        "4/3/25 11:00": None,
        "": None,
        "24/3/2025 24:00": None,
        "24/3/2025 23:60": None,
        "24/3/2025 23:59:60": None,
        "29/2/2024 12:00": dt.datetime(2024, 2, 29, 12, 0),
        "29/2/2025 12:00": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "t string")
    got = {r.t: r.ts for r in df.select("t", parse_day_first("t").alias("ts")).collect()}
    assert got.pop(None) is None
    assert got == cases


def test_parsed_times_are_cheap_to_filter_on(spark):
    """Spark repeats the expression in every condition, so it may name its text only twice."""
    parsed = spark.sql("SELECT '' AS raw_text FROM range(2)").select(parse_day_first("raw_text").alias("ts"))
    assert parsed._jdf.queryExecution().analyzed().toString().split("+-")[0].count("raw_text") == 2


def test_time_slots_and_features(spark):
    rows = [(dt.datetime(2025, 3, 3, h, m, s),) for h, m, s in [(0, 0, 0), (2, 59, 59), (3, 0, 0), (23, 59, 59)]]
    df = spark.createDataFrame(rows + [(None,)], "ts timestamp_ntz")
    out = df.select(time_slot("ts").alias("slot"), *[c.alias(n) for n, c in time_features("ts").items()]).collect()
    assert [r.slot for r in out] == [SLOT_LABELS[0], SLOT_LABELS[0], SLOT_LABELS[1], SLOT_LABELS[7], None]
    assert out[0].req_weekday == "Monday" and out[1].req_time == "02:59:59" and out[3].req_hour == "23"
    assert out[0].req_day_of_month == "03"
    assert all(v is None for v in out[4])


def test_half_even_rounding(spark):
    df = spark.createDataFrame([(1, 8), (5, 8), (3, 8), (23, 40), (1, 3), (0, 0), (None, 4), (2, None)], "n int, d int")
    got = [r.r for r in df.select(half_even_ratio("n", "d").alias("r")).collect()]
    assert got == [0.12, 0.62, 0.38, 0.58, 0.33, None, None, None]  # 23/40 = 0.575 is an exact half


def test_labels(spark):
    df = spark.createDataFrame([(" city ", "  Trip completed "), ("AIRPORT", "cancelled"), ("", "No cars"), (None, None)], "p string, s string")
    got = [(r.p, r.s) for r in df.select(normalise_pickup("p").alias("p"), normalise_status("s").alias("s")).collect()]
    assert got == [("City", "Trip Completed"), ("Airport", "Cancelled"), (None, None), (None, None)]


def test_tied_ranks_share_mean_position(spark):
    slots = ["a"] * 4 + ["b"] * 4 + ["c"] + [None] * 9
    ranked = slot_rank_frequency(spark.createDataFrame([(s,) for s in slots], "req_slot string")).collect()
    assert [(r.req_slot, r.requests, r.rank) for r in ranked] == [("a", 4, 1.5), ("b", 4, 1.5), ("c", 1, 3.0)]
    assert sum(r.rank for r in ranked) == 3 * 4 / 2
