"""The full report run writes every table it promises."""

from __future__ import annotations

import glob
import re

from curbside.jobs import tables
from curbside.jobs.charts import chart_tables
from curbside.jobs.common import clean_table
from curbside.jobs.reports import report_tables
from curbside.storage import work_root


def test_full_report_run_writes_each_table(spark, sample_dir):
    tables.full_report_run(spark, sample_dir)
    root = re.sub(r"^file:/+", "/", work_root(spark))
    runs = sorted(glob.glob(f"{root}/curbside/full_report_run-*"))
    assert runs
    written = {p.rsplit("/", 1)[1] for p in glob.glob(f"{runs[-1]}/*")}
    clean = clean_table(spark, sample_dir)
    expected = {"clean_requests", "master_table", "status_cube", *report_tables(clean), *chart_tables(clean)}
    assert expected <= written
    assert len(report_tables(clean)) == 12 and len(chart_tables(clean)) == 8
