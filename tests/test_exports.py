"""CSV export reading, feed summary and reconciliation on the hand-made export files."""

from __future__ import annotations

import glob
import os

import pytest
from curbside.jobs import profiling
from curbside.streaming.exports import ingest_export_stream

F1 = "exports/20250304/dispatch-n000-20250304.csv"
F2 = "exports/20250309/dispatch-n000-20250309.csv"


def test_duplicates_shuffle_the_log_once(spark, sample_dir):
    for job in (profiling.duplicate_count, profiling.duplicate_request_ids):
        plan = job(spark, sample_dir)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("hashpartitioning") == 1
