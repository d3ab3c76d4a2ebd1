"""Invariants between reports that must hold on any input."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from curbside.functions.timestamps import SLOT_LABELS
from curbside.jobs import charts, reports
from curbside.jobs.common import clean_table
from curbside.plans.master import master_table


@pytest.fixture(scope="module", params=["sample", "sf0.01"])
def base(request, sample_dir, data_dir):
    return sample_dir if request.param == "sample" else f"{data_dir}/sf0.01"


def test_wide_and_long_counts_agree(spark, base):
    wide = {(r.req_slot, r.pickup_point): r for r in reports.outcomes_by_pickup_slot(spark, base).collect()}
    long = {(r.req_slot, r.pickup_point, r.status): r.requests for r in charts.chart_status_by_slot_pickup(spark, base).collect()}
    names = {"Trip Completed": "completed", "Cancelled": "cancelled", "No Cars Available": "no_cars"}
    for (slot, pickup), row in wide.items():
        for status, col in names.items():
            assert row[col] == long.get((slot, pickup, status))  # NULL in wide where long has no row


def test_hours_add_up_to_slots(spark, base):
    hours = reports.outcomes_by_hour(spark, base).collect()
    slots = {r.req_slot: r for r in reports.outcomes_by_slot(spark, base).collect()}
    for i, label in enumerate(SLOT_LABELS):
        in_slot = [r for r in hours if r.req_hour is not None and int(r.req_hour) // 3 == i]
        for col in ("completed", "cancelled", "no_cars"):
            total = sum(r[col] or 0 for r in in_slot)
            assert (slots[label][col] or 0) == total if label in slots else total == 0


def test_ratios_are_null_or_within_unit_interval(spark, base):
    df = master_table(clean_table(spark, base))
    ratio_cols = [c for c in df.columns if "ratio" in c]
    bad = df.where(F.greatest(*[F.col(c) for c in ratio_cols]) > 1).count() + df.where(
        F.least(*[F.col(c) for c in ratio_cols]) < 0
    ).count()
    assert bad == 0


def test_ranks_sum_to_triangular_number(spark, base):
    rows = reports.slot_rank_frequency(spark, base).collect()
    n = len(rows)
    assert sum(r.rank for r in rows) == n * (n + 1) / 2
    assert [r.requests for r in rows] == sorted((r.requests for r in rows), reverse=True)
