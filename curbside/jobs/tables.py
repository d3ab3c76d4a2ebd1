"""Jobs that write the analysis' tables: clean table, master table, full report.

Each run writes under its own folder in the session's ``spark.checkpoint.dir``
and returns the written table read back, so callers read stored results
rather than recompute the lineage.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.jobs.charts import chart_tables
from curbside.jobs.common import clean_table
from curbside.jobs.reports import report_tables
from curbside.plans.master import master_table
from curbside.storage import new_run_dir, write_table

# Keys of the status cube: every report and chart is a roll-up of it. All have
# bounded domains, so the cube has at most 3 x 9 x 25 x 8 x 4 rows.
CUBE_KEYS = ("pickup_point", "req_slot", "req_hour", "req_weekday", "status")

# Report and chart tables written at the same time by ``full_report_run``.
REPORT_WRITERS = 8


def assert_unique(df: DataFrame, keys: list[str]) -> None:
    """Raise if any key combination occurs twice."""
    repeated = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    if repeated.limit(1).count():
        raise ValueError(f"{', '.join(keys)} is not unique")


def write_clean_table(spark: SparkSession, base_dir: str, run_dir: str) -> DataFrame:
    """Write the clean request table of ``base_dir`` and check its key."""
    clean = write_table(clean_table(spark, base_dir), f"{run_dir}/clean_requests")
    assert_unique(clean, ["request_id"])
    return clean


def request_clean_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the eleven-column clean request table and return it."""
    return write_clean_table(spark, base_dir, new_run_dir(spark, "request_clean_table"))


def request_master_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the 34-column master table (one row per clean request) and return it."""
    run = new_run_dir(spark, "request_master_table")
    clean = write_clean_table(spark, base_dir, run)
    return write_table(master_table(clean), f"{run}/master_table")


def write_reports(clean: DataFrame, run_dir: str) -> dict[str, DataFrame]:
    """Write the master table, the twelve reports and the eight chart tables of a written clean table.

    Returns them by name. The reports and charts are roll-ups of one status cube, so the request rows are scanned
    once for all.
    """
    master = write_table(master_table(clean), f"{run_dir}/master_table")
    cube = write_table(
        clean.groupBy(*CUBE_KEYS).agg(F.count(F.lit(1)).alias("requests_n")), f"{run_dir}/status_cube"
    )
    tables = {**report_tables(cube, "requests_n"), **chart_tables(cube, "requests_n")}
    # Independent one-task jobs over the small cube: submitted together so
    # they run side by side instead of one after another.
    with ThreadPoolExecutor(max_workers=REPORT_WRITERS) as pool:
        futures = {name: pool.submit(write_table, df.coalesce(1), f"{run_dir}/{name}") for name, df in tables.items()}
        return {"master_table": master} | {name: f.result() for name, f in futures.items()}


def full_report_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the whole analysis from raw log to written tables; return the flagship ratios."""
    run = new_run_dir(spark, "full_report_run")
    return write_reports(write_clean_table(spark, base_dir, run), run)["ratios_by_pickup_slot"]
