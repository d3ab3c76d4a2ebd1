"""Quality gate of the raw request log: every record against the source's rules.

A record can break several rules and gives one finding per broken rule.
Records that break none go to an accepted table; the others go, with the
names of their rules, to a quarantine table.

Only ``superseded`` needs other records of the same request: a window per
``request_id``, whose groups are a few records each. ``unknown_driver`` needs
the roster: the records' distinct driver ids (folded map-side, so the hot
dispatch account is one row per task) are anti-joined to the roster, and the
records are matched to that set of unknown ids, broadcast only when its
counted size is below a bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.functions.labels import CANCELLED, COMPLETED, NO_CARS
from curbside.jobs.common import raw_log, roster
from curbside.jobs.profiling import duckdb_parse
from curbside.operators.membership import flag_members
from curbside.plans.clean import latest_first_order, normalised
from curbside.sources.tables import RAW_REQUEST_COLUMNS
from curbside.storage import new_run_dir, write_table

RULES = (
    "bad_pickup",
    "bad_status",
    "bad_request_time",
    "bad_drop_time",
    "driver_rule",
    "drop_rule",
    "drop_before_request",
    "unknown_driver",
    "superseded",
)


def rule_conditions() -> dict[str, Column]:
    """Each rule as a condition on a normalised record (true when broken)."""
    status, driver = F.col("status_clean"), F.col("driver_id")
    drop_text = F.col("drop_timestamp")
    assigned = status.isin(COMPLETED, CANCELLED)
    failed = status.isin(CANCELLED, NO_CARS)
    return {
        "bad_pickup": F.col("pickup_clean").isNull(),
        "bad_status": status.isNull(),
        "bad_request_time": F.col("request_ts").isNull(),
        "bad_drop_time": drop_text.isNotNull() & F.col("drop_ts").isNull(),
        "driver_rule": (driver.isNull() & assigned) | (driver.isNotNull() & (status == F.lit(NO_CARS))),
        "drop_rule": (drop_text.isNull() & (status == F.lit(COMPLETED))) | (drop_text.isNotNull() & failed),
        "drop_before_request": F.col("drop_ts") < F.col("request_ts"),
        "unknown_driver": F.col("_unknown_driver"),
        "superseded": F.col("_pick") > 1,
    }


def checked_records(raw: DataFrame, drivers: DataFrame) -> DataFrame:
    """Every raw record with ``rules``, the array of rule names it breaks (empty when none)."""
    ids = raw.where(F.col("driver_id").isNotNull()).select("driver_id").distinct()
    unknown = ids.join(drivers.select("driver_id"), "driver_id", "left_anti")
    records = flag_members(raw, "driver_id", unknown, "_unknown_driver")
    records = normalised(records).withColumn(
        "_pick", F.row_number().over(Window.partitionBy("request_id").orderBy(*latest_first_order()))
    )
    conditions = rule_conditions()
    names = F.array(*[F.when(F.coalesce(conditions[r], F.lit(False)), F.lit(r)) for r in RULES])
    return records.select(*RAW_REQUEST_COLUMNS, F.filter(names, lambda n: n.isNotNull()).alias("rules"))


def findings(checked: DataFrame) -> DataFrame:
    """One row per record and broken rule."""
    return checked.select("request_id", "received_at", F.explode("rules").alias("rule"))


def request_quality_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check every raw record; write accepted and quarantined records; return the findings.

    The checked records are written once; the accepted table (records that
    break no rule, raw columns) and the quarantine table (failing records
    with their rule names) are split from that written copy.
    """
    run = new_run_dir(spark, "request_quality_gate")
    checked = write_table(checked_records(raw_log(spark, base_dir), roster(spark, base_dir)), f"{run}/checked")
    write_table(checked.where(F.size("rules") == 0).drop("rules"), f"{run}/accepted")
    quarantined = write_table(checked.where(F.size("rules") > 0), f"{run}/quarantine")
    return findings(quarantined)


_ORDER = (
    "received_at DESC, status ASC NULLS LAST, pickup_point ASC NULLS LAST, "
    "request_timestamp ASC NULLS LAST, drop_timestamp ASC NULLS LAST, driver_id ASC NULLS LAST"
)

REQUEST_QUALITY_GATE_SQL = f"""
WITH recs AS (
    SELECT request_id, received_at, driver_id, drop_timestamp,
           CASE lower(trim(pickup_point)) WHEN 'airport' THEN 'Airport' WHEN 'city' THEN 'City' END AS p,
           CASE lower(trim(status)) WHEN 'trip completed' THEN 'Trip Completed' WHEN 'cancelled' THEN 'Cancelled'
                WHEN 'no cars available' THEN 'No Cars Available' END AS s,
           {duckdb_parse("request_timestamp")} AS rts,
           {duckdb_parse("drop_timestamp")} AS dts,
           row_number() OVER (PARTITION BY request_id ORDER BY {_ORDER}) AS pick
    FROM ride_requests
),
flagged AS (
    SELECT request_id, received_at, [
        CASE WHEN p IS NULL THEN 'bad_pickup' END,
        CASE WHEN s IS NULL THEN 'bad_status' END,
        CASE WHEN rts IS NULL THEN 'bad_request_time' END,
        CASE WHEN drop_timestamp IS NOT NULL AND dts IS NULL THEN 'bad_drop_time' END,
        CASE WHEN (driver_id IS NULL AND s IN ('Trip Completed', 'Cancelled'))
                  OR (driver_id IS NOT NULL AND s = 'No Cars Available') THEN 'driver_rule' END,
        CASE WHEN (drop_timestamp IS NULL AND s = 'Trip Completed')
                  OR (drop_timestamp IS NOT NULL AND s IN ('Cancelled', 'No Cars Available')) THEN 'drop_rule' END,
        CASE WHEN dts < rts THEN 'drop_before_request' END,
        CASE WHEN driver_id IS NOT NULL AND driver_id NOT IN (SELECT driver_id FROM drivers) THEN 'unknown_driver' END,
        CASE WHEN pick > 1 THEN 'superseded' END
    ] AS rules
    FROM recs
)
SELECT request_id, received_at, rule FROM (
    SELECT request_id, received_at, unnest(rules) AS rule FROM flagged
) WHERE rule IS NOT NULL
"""
