"""The change-feed merge is an idempotent upsert; the quality gate writes both tables."""

from __future__ import annotations

import os
import re

from pyspark.sql import functions as F

from curbside.jobs import changes, quality
from curbside.jobs.common import change_feed, clean_table, raw_log, roster
from curbside.plans.clean import clean_requests


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_merge_twice_changes_nothing(spark, sample_dir):
    stored = changes.stored_state(clean_table(spark, sample_dir, keep_received_at=True))
    feed = change_feed(spark, sample_dir)
    once = changes.merge_changes(stored, feed)
    assert _rows(changes.merge_changes(once, feed)) == _rows(once)
    current = {r.request_id: r for r in changes.current_requests(once).collect()}
    assert 10 not in current  # deleted
    assert current[3].status == "Cancelled"  # last change wins
    assert current[6].status == "Trip Completed"  # change older than the log record loses
    assert current[16].pickup_point == "City" and current[16].drop_ts is not None  # tie: larger update id
    assert current[500].status == "Trip Completed"  # only in the feed
    assert 501 not in current  # delete of an unknown id gives nothing
    assert current[11].status == "No Cars Available"  # deleted then inserted again


def test_deleted_request_stays_deleted_when_older_changes_follow(spark, sample_dir):
    stored = changes.stored_state(clean_table(spark, sample_dir, keep_received_at=True))
    feed = change_feed(spark, sample_dir)
    deleted = changes.merge_changes(stored, feed.where("request_id = 10"))
    older = feed.where("update_id = 11").withColumns({"request_id": F.lit(10).cast("long"), "updated_at": F.expr("timestamp_ntz'2025-03-03 18:30:00'")})
    assert changes.current_requests(changes.merge_changes(deleted, older)).where("request_id = 10").isEmpty()


def test_report_with_and_without_corrections(spark, sample_dir):
    """The change feed deletes request 10 and turns request 3 from cancelled to completed and back."""
    rows = {(r.req_slot, r.pickup_point): r for r in changes.corrected_report_run(spark, sample_dir).collect()}
    evening = rows[("06 PM - 09 PM", "City")]
    assert (evening.no_cars_before, evening.no_cars_after) == (3, 2)
    new = rows[("09 AM - 12 PM", "Airport")]
    assert (new.completed_before, new.completed_after) == (1, 2)  # request 500 is in the feed only
    same = rows[("03 AM - 06 AM", "City")]
    assert (same.cancelled_before, same.cancelled_after) == (1, 1)


def test_log_is_written_once_for_the_complete_table(spark, sample_dir):
    """The log's clean rows go straight into the merge."""
    (complete,) = {f.rsplit("/", 1)[0] for f in changes.request_complete_table(spark, sample_dir).inputFiles()}
    run = re.sub("^file:/+", "/", complete.rsplit("/", 1)[0])
    assert sorted(os.listdir(run)) == ["complete_requests", "exports", "merged_requests"]


def test_daily_figures_equal_those_of_what_was_known(spark, sample_dir):
    """On each date the last revisions equal the counts over the records and changes that had come by then."""
    log, feed = raw_log(spark, sample_dir), change_feed(spark, sample_dir)
    revisions = sorted(tuple(r) for r in changes.daily_report_revisions(spark, sample_dir).collect())
    dates = sorted({r[1] for r in revisions})
    assert len(revisions) == len({r[:2] for r in revisions})
    for date in {*dates[:3], dates[len(dates) // 2], dates[-1]}:
        known = clean_requests(log.where(F.to_date("received_at") <= F.lit(date)), keep_received_at=True)
        merged = changes.merge_changes(changes.stored_state(known), feed.where(F.to_date("updated_at") <= F.lit(date)))
        counts = changes.current_requests(merged).groupBy(F.to_date("request_ts").alias("day")).agg(
            F.count("*"), *[F.count_if(F.col("status") == F.lit(s)) for s in ("Trip Completed", "Cancelled", "No Cars Available")]
        )
        latest = {day: tuple(figures) for day, on, *figures in revisions if on <= date}
        assert {d: f for d, f in latest.items() if any(f)} == {r[0]: tuple(r)[1:] for r in counts.collect() if r[0]}
    for (day, _, *old), (next_day, _, *new) in zip(revisions, revisions[1:]):
        assert day != next_day or old != new


def test_quality_gate_splits_accepted_and_quarantined(spark, sample_dir):
    checked = quality.checked_records(raw_log(spark, sample_dir), roster(spark, sample_dir)).cache()
    total = raw_log(spark, sample_dir).count()
    accepted = checked.where(F.size("rules") == 0).count()
    quarantined = checked.where(F.size("rules") > 0).count()
    assert accepted + quarantined == total
    rules = {r.request_id: set(r.rules) for r in checked.where(F.col("request_id").isin(5, 13, 26, 14, 22, 23)).collect()}
    assert "unknown_driver" in rules[13]
    assert "drop_before_request" in rules[26]
    assert rules[14] == {"bad_status"}  # no status, so no driver rule applies
    assert "driver_rule" in rules[22] and "driver_rule" in rules[23]
    copies = [r.rules for r in checked.where(F.col("request_id") == 5).collect()]
    assert sorted(map(len, copies)) == [0, 1]  # of two exact copies one is superseded
