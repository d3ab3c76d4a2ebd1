"""Each job against the DuckDB statement of what it computes, on the hand-made tables.

The statements are plain SQL over the same Parquet files, so a match shows the
Spark plan computes what the statement says, odd rows included.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import pytest

from curbside.jobs import association, changes, charts, drivers, profiling, quality, reports, supply, tables, timeline
from curbside.jobs.common import CLEAN_REQUESTS_SQL, with_clean_requests
from curbside.plans.master import MASTER_TABLE_SQL

W = with_clean_requests

CASES = {
    "request_clean_table": (tables.request_clean_table, CLEAN_REQUESTS_SQL),
    "request_master_table": (tables.request_master_table, W(MASTER_TABLE_SQL)),
    "full_report_run": (tables.full_report_run, W(reports.RATIOS_BY_PICKUP_SLOT_SQL)),
    "slot_rank_frequency": (reports.slot_rank_frequency, W(reports.SLOT_RANK_FREQUENCY_SQL)),
    "slot_rank_by_pickup": (reports.slot_rank_by_pickup, W(reports.SLOT_RANK_BY_PICKUP_SQL)),
    "status_totals": (reports.status_totals, W(reports.STATUS_TOTALS_SQL)),
    "success_percentage": (reports.success_percentage, W(reports.SUCCESS_PERCENTAGE_SQL)),
    "outcomes_by_slot": (reports.outcomes_by_slot, W(reports.OUTCOMES_BY_SLOT_SQL)),
    "outcomes_by_hour": (reports.outcomes_by_hour, W(reports.OUTCOMES_BY_HOUR_SQL)),
    "outcomes_by_weekday": (reports.outcomes_by_weekday, W(reports.OUTCOMES_BY_WEEKDAY_SQL)),
    "outcomes_by_pickup": (reports.outcomes_by_pickup, W(reports.OUTCOMES_BY_PICKUP_SQL)),
    "outcomes_by_pickup_slot": (reports.outcomes_by_pickup_slot, W(reports.OUTCOMES_BY_PICKUP_SLOT_SQL)),
    "ratios_by_hour": (reports.ratios_by_hour, W(reports.RATIOS_BY_HOUR_SQL)),
    "ratios_by_slot": (reports.ratios_by_slot, W(reports.RATIOS_BY_SLOT_SQL)),
    "ratios_by_weekday": (reports.ratios_by_weekday, W(reports.RATIOS_BY_WEEKDAY_SQL)),
    "ratios_by_pickup_slot": (reports.ratios_by_pickup_slot, W(reports.RATIOS_BY_PICKUP_SLOT_SQL)),
    "ratios_by_pickup_hour": (reports.ratios_by_pickup_hour, W(reports.RATIOS_BY_PICKUP_HOUR_SQL)),
    "ratios_by_pickup_weekday": (reports.ratios_by_pickup_weekday, W(reports.RATIOS_BY_PICKUP_WEEKDAY_SQL)),
    "outcomes_by_date_slot": (reports.outcomes_by_date_slot, W(reports.OUTCOMES_BY_DATE_SLOT_SQL)),
    "outcome_grouping_sets": (reports.outcome_grouping_sets, W(reports.OUTCOME_GROUPING_SETS_SQL)),
    "demand_gap_by_pickup_slot": (reports.demand_gap_by_pickup_slot, W(reports.DEMAND_GAP_BY_PICKUP_SLOT_SQL)),
    "peak_slot_per_pickup": (reports.peak_slot_per_pickup, W(reports.PEAK_SLOT_PER_PICKUP_SQL)),
    "hourly_status_share": (reports.hourly_status_share, W(reports.HOURLY_STATUS_SHARE_SQL)),
    "weekday_hour_heatmap": (reports.weekday_hour_heatmap, W(reports.WEEKDAY_HOUR_HEATMAP_SQL)),
    "time_slot_assign": (reports.time_slot_assign, W(reports.TIME_SLOT_ASSIGN_SQL)),
    "requests_missing_driver": (reports.requests_missing_driver, W(reports.REQUESTS_MISSING_DRIVER_SQL)),
    "requests_missing_drop": (reports.requests_missing_drop, W(reports.REQUESTS_MISSING_DROP_SQL)),
    "trip_duration_by_pickup_slot": (
        reports.trip_duration_by_pickup_slot,
        W(reports.TRIP_DURATION_BY_PICKUP_SLOT_SQL),
    ),
    "chart_rank_frequency": (charts.chart_rank_frequency, W(charts.CHART_RANK_FREQUENCY_SQL)),
    "chart_status": (charts.chart_status, W(charts.CHART_STATUS_SQL)),
    "chart_hour_stacked": (charts.chart_hour_stacked, W(charts.CHART_HOUR_STACKED_SQL)),
    "chart_status_by_slot": (charts.chart_status_by_slot, W(charts.CHART_STATUS_BY_SLOT_SQL)),
    "chart_status_by_hour": (charts.chart_status_by_hour, W(charts.CHART_STATUS_BY_HOUR_SQL)),
    "chart_status_by_weekday": (charts.chart_status_by_weekday, W(charts.CHART_STATUS_BY_WEEKDAY_SQL)),
    "chart_status_by_pickup": (charts.chart_status_by_pickup, W(charts.CHART_STATUS_BY_PICKUP_SQL)),
    "chart_status_by_slot_pickup": (charts.chart_status_by_slot_pickup, W(charts.CHART_STATUS_BY_SLOT_PICKUP_SQL)),
    "null_counts": (profiling.null_counts, profiling.NULL_COUNTS_SQL),
    "null_total": (profiling.null_total, profiling.NULL_TOTAL_SQL),
    "blank_counts": (profiling.blank_counts, profiling.BLANK_COUNTS_SQL),
    "duplicate_count": (profiling.duplicate_count, profiling.DUPLICATE_COUNT_SQL),
    "duplicate_request_ids": (profiling.duplicate_request_ids, profiling.DUPLICATE_REQUEST_IDS_SQL),
    "missing_by_status": (profiling.missing_by_status, W(profiling.MISSING_BY_STATUS_SQL)),
    "parse_timestamps": (profiling.parse_timestamps, profiling.PARSE_TIMESTAMPS_SQL),
    "timestamp_format_audit": (profiling.timestamp_format_audit, profiling.TIMESTAMP_FORMAT_AUDIT_SQL),
    "late_arrival_report": (profiling.late_arrival_report, profiling.LATE_ARRIVAL_REPORT_SQL),
    "column_summary": (profiling.column_summary, W(profiling.COLUMN_SUMMARY_SQL)),
    "category_levels": (profiling.category_levels, W(profiling.CATEGORY_LEVELS_SQL)),
    "driver_outcome_summary": (drivers.driver_outcome_summary, W(drivers.DRIVER_OUTCOME_SUMMARY_SQL)),
    "top_cancelling_drivers": (drivers.top_cancelling_drivers, W(drivers.TOP_CANCELLING_DRIVERS_SQL)),
    "driver_roster_check": (drivers.driver_roster_check, W(drivers.DRIVER_ROSTER_CHECK_SQL)),
    "driver_daily_activity": (drivers.driver_daily_activity, W(drivers.DRIVER_DAILY_ACTIVITY_SQL)),
    "vehicle_class_outcomes": (drivers.vehicle_class_outcomes, W(drivers.VEHICLE_CLASS_OUTCOMES_SQL)),
    "fleet_vs_independent_ratios": (
        drivers.fleet_vs_independent_ratios,
        W(drivers.FLEET_VS_INDEPENDENT_RATIOS_SQL),
    ),
    "driver_tenure_outcomes": (drivers.driver_tenure_outcomes, W(drivers.DRIVER_TENURE_OUTCOMES_SQL)),
    "rolling_daily_cancel_ratio": (timeline.rolling_daily_cancel_ratio, W(timeline.ROLLING_DAILY_CANCEL_RATIO_SQL)),
    "weekly_outcome_trend": (timeline.weekly_outcome_trend, W(timeline.WEEKLY_OUTCOME_TREND_SQL)),
    "driver_turnaround_gaps": (timeline.driver_turnaround_gaps, W(timeline.DRIVER_TURNAROUND_GAPS_SQL)),
    "driver_overlapping_trips": (timeline.driver_overlapping_trips, W(timeline.DRIVER_OVERLAPPING_TRIPS_SQL)),
    "trips_in_progress_hourly": (timeline.trips_in_progress_hourly, W(timeline.TRIPS_IN_PROGRESS_HOURLY_SQL)),
    "driver_shift_sessions": (timeline.driver_shift_sessions, W(timeline.DRIVER_SHIFT_SESSIONS_SQL)),
    "no_car_streaks": (timeline.no_car_streaks, W(timeline.NO_CAR_STREAKS_SQL)),
    "request_quality_gate": (quality.request_quality_gate, quality.REQUEST_QUALITY_GATE_SQL),
    "request_updates_merge": (changes.request_updates_merge, changes.REQUEST_UPDATES_MERGE_SQL),
    "request_version_history": (changes.request_version_history, changes.REQUEST_VERSION_HISTORY_SQL),
    "corrected_report_run": (changes.corrected_report_run, changes.CORRECTED_REPORT_RUN_SQL),
    "outcome_association": (association.outcome_association, W(association.OUTCOME_ASSOCIATION_SQL)),
    "car_balance_hourly": (supply.car_balance_hourly, W(supply.CAR_BALANCE_HOURLY_SQL)),
    "driver_next_leg": (supply.driver_next_leg, W(supply.DRIVER_NEXT_LEG_SQL)),
    "cars_needed_daily": (supply.cars_needed_daily, W(supply.CARS_NEEDED_DAILY_SQL)),
    "no_car_idle_drivers": (supply.no_car_idle_drivers, W(supply.NO_CAR_IDLE_DRIVERS_SQL)),
    "driver_cancel_index": (drivers.driver_cancel_index, W(drivers.DRIVER_CANCEL_INDEX_SQL)),
}

TABLES = ("ride_requests", "request_updates", "request_exports", "drivers")


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def multiset(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def duckdb_rows(base_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def assert_same(spark_df, base_dir: str, sql: str) -> None:
    ref_cols, ref_rows = duckdb_rows(base_dir, sql)
    assert spark_df.columns == ref_cols
    got, ref = multiset(spark_df.collect()), multiset(ref_rows)
    assert got == ref, f"spark only: {list((got - ref).items())[:5]}; sql only: {list((ref - got).items())[:5]}"


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_its_sql(spark, sample_dir, name):
    job, sql = CASES[name]
    assert_same(job(spark, sample_dir), sample_dir, sql)


@pytest.mark.parametrize("name", ["request_clean_table", "outcomes_by_pickup_slot", "no_car_streaks", "column_summary"])
def test_job_matches_its_sql_on_smallest_tables(spark, data_dir, name):
    base = f"{data_dir}/sf0.001"
    job, sql = CASES[name]
    assert_same(job(spark, base), base, sql)
