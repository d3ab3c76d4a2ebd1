"""The change feed: applying corrections to the stored clean table, and version history.

Each row of the stored table carries ``version_at``, the time of the version it
holds (the log record's ``received_at`` or the change's ``updated_at``), and
``is_deleted``: a delete leaves a tombstone, so a later, older change cannot
bring the request back. A merge joins the table with the feed's last changes
once and writes the result as a new table. The old one stays as it is, so a merge
that stops half-way loses nothing and can run again.

Last writer wins: per request, the feed's last change (latest ``updated_at``,
ties to the larger ``update_id``) replaces the stored row when it is at or
after the stored ``version_at``. Applying a feed twice gives the same table,
because the second time every winning change meets a row stamped with its
own time and writes the same values again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.functions.labels import CANCELLED, COMPLETED, NO_CARS, normalise_status
from curbside.jobs.common import CLEAN_REQUESTS_SQL, change_feed, clean_table, export_lines, raw_log, with_clean_requests
from curbside.jobs.exports import write_export_clean_table
from curbside.jobs.reports import RATIOS_BY_PICKUP_SLOT_SQL
from curbside.operators.latest import keep_first
from curbside.operators.outcomes import OUTCOME_COLUMNS, outcome_ratios
from curbside.plans.clean import CLEAN_COLUMNS, latest_first_order, latest_records, to_clean_columns
from curbside.storage import new_run_dir, write_table

STATE_COLUMNS = (*CLEAN_COLUMNS, "version_at", "is_deleted")


def stored_state(clean_with_stamp: DataFrame) -> DataFrame:
    """Clean rows (with ``received_at``) in the layout of the stored table."""
    return clean_with_stamp.select(*CLEAN_COLUMNS, F.col("received_at").alias("version_at"), F.lit(False).alias("is_deleted"))


def last_changes(changes: DataFrame) -> DataFrame:
    """Per request id, its last change as a row of the stored table; deletes are tombstones."""
    last = keep_first(changes, ["request_id"], [F.col("updated_at").desc(), F.col("update_id").desc()])
    rows = to_clean_columns(last, extra=("updated_at", "change_kind"))
    return rows.select(
        *CLEAN_COLUMNS, F.col("updated_at").alias("version_at"), (F.col("change_kind") == F.lit("delete")).alias("is_deleted")
    )


def merge_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """The stored table with the feed's last changes applied, and ``changed``: whether the row comes from this feed."""
    cur = stored.select("request_id", F.struct(*STATE_COLUMNS).alias("cur"))
    new = last_changes(changes).select("request_id", F.struct(*STATE_COLUMNS).alias("new"))
    wins = F.col("cur").isNull() | (F.col("new.version_at") >= F.col("cur.version_at"))
    merged = cur.join(new, "request_id", "full").select(F.when(wins, F.col("new")).otherwise(F.col("cur")).alias("row"), F.coalesce(wins, F.lit(False)).alias("changed"))
    return merged.select("row.*", "changed")


def current_requests(state: DataFrame) -> DataFrame:
    """The surviving requests of the stored table, with the eleven clean columns."""
    return state.where(~F.col("is_deleted")).select(*CLEAN_COLUMNS)


def _store_and_merge(spark: SparkSession, base_dir: str, run_dir: str) -> tuple[DataFrame, DataFrame]:
    """The stored table of the log, and the one with the change feed applied."""
    stored = write_table(stored_state(clean_table(spark, base_dir, keep_received_at=True)), f"{run_dir}/requests")
    return stored, write_table(merge_changes(stored, change_feed(spark, base_dir)), f"{run_dir}/merged_requests")


def request_updates_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the clean table of the log, merge the change feed into it, return the current state."""
    _, merged = _store_and_merge(spark, base_dir, new_run_dir(spark, "request_updates_merge"))
    return current_requests(merged)


def request_complete_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current table of all requests, from the log, the change feed and the CSV exports, with each row's ``source``.

    An export only adds requests that neither the log nor the feed knows. Deleted requests are still rows of the
    merged table, so they stay out too. The feed is merged into the log's clean rows while these still lie by
    request, so the log is shuffled and written once.
    """
    run = new_run_dir(spark, "request_complete_table")
    stored = stored_state(clean_table(spark, base_dir, keep_received_at=True))
    merged = write_table(merge_changes(stored, change_feed(spark, base_dir)), f"{run}/merged_requests")
    exported = write_export_clean_table(export_lines(spark, base_dir), f"{run}/exports")
    known = merged.where(~F.col("is_deleted")).select(*CLEAN_COLUMNS, F.when(F.col("changed"), F.lit("change")).otherwise(F.lit("log")).alias("source"))
    added = exported.join(merged.select("request_id"), "request_id", "left_anti").select(*CLEAN_COLUMNS, F.lit("export").alias("source"))
    return write_table(known.union(added), f"{run}/complete_requests")


def corrected_report_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcomes and ratios per slot and pickup point, before and after the change feed is applied."""
    keys = ["req_slot", "pickup_point"]
    tables = _store_and_merge(spark, base_dir, new_run_dir(spark, "corrected_report_run"))
    measures = [*OUTCOME_COLUMNS, "cancel_ratio", "no_cars_ratio"]
    sides = []
    for state, when in zip(tables, ("before", "after")):
        ratios = outcome_ratios(current_requests(state), keys)
        sides.append(ratios.select(*keys, F.lit(when).alias("when"), F.struct(*measures).alias("m")))
    # Both sides have one row per pair at most; grouping lets NULL keys match each other.
    both = sides[0].union(sides[1]).groupBy(*keys)
    both = both.agg(*[F.any_value(F.when(F.col("when") == w, F.col("m")), True).alias(w) for w in ("before", "after")])
    return both.select(*keys, *[F.col(f"{w}.{m}").alias(f"{m}_{w}") for w in ("before", "after") for m in measures])


def versions_by_day(log: DataFrame, changes: DataFrame) -> DataFrame:
    """Per request and date on which news of it came: the version that held at the end of that date.

    The latest version holds, a change before a log record of the same time. ``req_date`` is NULL for a deleted
    request and for one without a request time.
    """
    logged = log.withColumn("reported_on", F.to_date("received_at"))
    logged = to_clean_columns(keep_first(logged, ["request_id", "reported_on"], latest_first_order()), ("reported_on", "received_at"))
    changed = changes.withColumn("reported_on", F.to_date("updated_at"))
    changed = keep_first(changed, ["request_id", "reported_on"], [F.col("updated_at").desc(), F.col("update_id").desc()])
    changed = to_clean_columns(changed, ("reported_on", "updated_at", "change_kind"))
    day = F.to_date("request_ts")
    both = logged.select("request_id", "reported_on", F.col("received_at").alias("at"), F.lit(0).alias("source"), day.alias("req_date"), "status")
    kept_day = F.when(F.col("change_kind") != F.lit("delete"), day)
    both = both.union(changed.select("request_id", "reported_on", "updated_at", F.lit(1), kept_day, "status"))
    return keep_first(both, ["request_id", "reported_on"], [F.col("at").desc(), F.col("source").desc()])


def daily_report_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each day's outcome counts changed as late records and corrections came in.

    A new version of a request adds it to its day and takes the version before away. These differences are summed
    per day and date of the news, and a running sum over the dates gives the figures.
    """
    versions = versions_by_day(raw_log(spark, base_dir), change_feed(spark, base_dir))
    before = F.lag(F.struct("req_date", "status")).over(Window.partitionBy("request_id").orderBy("reported_on"))
    versions = versions.withColumn("before", before)
    new = F.struct("req_date", "status", F.lit(1).alias("change"))
    old = F.struct("before.req_date", "before.status", F.lit(-1).alias("change"))
    moves = versions.select("reported_on", F.inline(F.array(new, old))).where(F.col("req_date").isNotNull())
    outcomes = {"completed": COMPLETED, "cancelled": CANCELLED, "no_cars": NO_CARS}
    figures = ["requests", *outcomes]
    news = moves.groupBy("req_date", "reported_on").agg(
        F.sum("change").alias("requests"),
        *[F.sum(F.when(F.col("status") == F.lit(label), F.col("change")).otherwise(0)).alias(n) for n, label in outcomes.items()],
    )
    news = news.where(" OR ".join(f"{n} != 0" for n in figures))
    so_far = Window.partitionBy("req_date").orderBy("reported_on")
    return news.select("req_date", "reported_on", *[F.sum(n).over(so_far).alias(n) for n in figures])


def version_history(log_versions: DataFrame, changes: DataFrame) -> DataFrame:
    """Dated versions of every request from its clean log row and its changes.

    ``log_versions`` has ``request_id``, ``status`` (clean) and
    ``received_at``. The window is per request, a handful of rows each.
    """
    log = log_versions.select(
        "request_id",
        F.lit("log").alias("source"),
        F.lit(None).cast("bigint").alias("update_id"),
        F.col("received_at").alias("valid_from"),
        "status",
        F.lit(False).alias("is_deleted"),
        F.lit(0).alias("_source_order"),
    )
    change = changes.select(
        "request_id",
        F.lit("change").alias("source"),
        "update_id",
        F.col("updated_at").alias("valid_from"),
        normalise_status("status").alias("status"),
        (F.col("change_kind") == F.lit("delete")).alias("is_deleted"),
        F.lit(1).alias("_source_order"),
    )
    w = Window.partitionBy("request_id").orderBy("valid_from", "_source_order", "update_id")
    return log.unionByName(change).select(
        "request_id",
        F.row_number().over(w).cast("int").alias("version"),
        "source",
        "update_id",
        "valid_from",
        F.lead("valid_from").over(w).alias("valid_to"),
        "status",
        "is_deleted",
    )


def request_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of every request with its validity interval."""
    kept = to_clean_columns(latest_records(raw_log(spark, base_dir)), extra=("received_at",))
    return version_history(kept.select("request_id", "status", "received_at"), change_feed(spark, base_dir))


_LAST_CHANGE_SQL = """
SELECT * FROM request_updates
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY updated_at DESC, update_id DESC) = 1
"""

REQUEST_UPDATES_MERGE_SQL = f"""
WITH clean AS (
{CLEAN_REQUESTS_SQL}
),
stamps AS (SELECT request_id, max(received_at) AS received_at FROM ride_requests GROUP BY request_id),
last_change AS ({_LAST_CHANGE_SQL}),
winners AS (
    SELECT c.* FROM last_change c LEFT JOIN stamps s USING (request_id)
    WHERE s.request_id IS NULL OR c.updated_at >= s.received_at
),
upserted AS (
{CLEAN_REQUESTS_SQL.replace(
    "FROM ride_requests",
    "FROM (SELECT request_id, pickup_point, driver_id, status, request_timestamp, drop_timestamp, "
    "updated_at AS received_at FROM winners WHERE change_kind = 'upsert')",
)}
)
SELECT * FROM clean WHERE request_id NOT IN (SELECT request_id FROM winners)
UNION ALL
SELECT * FROM upserted
"""

REQUEST_VERSION_HISTORY_SQL = f"""
WITH clean AS (
{CLEAN_REQUESTS_SQL}
),
versions AS (
    SELECT c.request_id, 'log' AS source, CAST(NULL AS BIGINT) AS update_id, s.received_at AS valid_from,
           c.status, false AS is_deleted, 0 AS source_order
    FROM clean c JOIN (SELECT request_id, max(received_at) AS received_at FROM ride_requests GROUP BY request_id) s
      USING (request_id)
    UNION ALL
    SELECT request_id, 'change', update_id, updated_at,
           CASE lower(trim(status)) WHEN 'trip completed' THEN 'Trip Completed' WHEN 'cancelled' THEN 'Cancelled'
                WHEN 'no cars available' THEN 'No Cars Available' END,
           change_kind = 'delete', 1
    FROM request_updates
)
SELECT request_id,
       CAST(row_number() OVER w AS INT) AS version,
       source, update_id, valid_from,
       lead(valid_from) OVER w AS valid_to,
       status, is_deleted
FROM versions
WINDOW w AS (PARTITION BY request_id ORDER BY valid_from, source_order, update_id)
"""

_MEASURES = (*OUTCOME_COLUMNS, "cancel_ratio", "no_cars_ratio")

CORRECTED_REPORT_RUN_SQL = f"""
WITH before AS (
{with_clean_requests(RATIOS_BY_PICKUP_SLOT_SQL)}
),
after AS (
    WITH clean_requests AS ({REQUEST_UPDATES_MERGE_SQL})
    SELECT * FROM ({RATIOS_BY_PICKUP_SLOT_SQL}) AS result
)
SELECT coalesce(b.req_slot, a.req_slot) AS req_slot, coalesce(b.pickup_point, a.pickup_point) AS pickup_point,
       {", ".join(f"{side[0]}.{m} AS {m}_{side}" for side in ("before", "after") for m in _MEASURES)}
FROM before b FULL JOIN after a
  ON b.req_slot IS NOT DISTINCT FROM a.req_slot AND b.pickup_point IS NOT DISTINCT FROM a.pickup_point
"""
