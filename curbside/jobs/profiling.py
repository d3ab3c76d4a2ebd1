"""Profiling jobs: what the raw log holds and how dirty it is.

Raw-log jobs read every record, repeats included; clean-table jobs read one
row per request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.functions.timestamps import minutes_between, parse_day_first, trim_space
from curbside.jobs.common import clean_table, raw_log
from curbside.operators import profiling as pf
from curbside.sources.tables import RAW_REQUEST_COLUMNS
from curbside.storage import new_run_dir, write_table

# DuckDB statement of the day-first parse rule, applied to a column ``x``.
DUCKDB_PARSE_SQL = """
CASE WHEN regexp_full_match(trim(x), '\\d{1,2}[/-]\\d{1,2}[/-]\\d{4} \\d{1,2}:\\d{2}(:\\d{2})?')
      AND TRY_CAST(split_part(regexp_replace(trim(x), '[-/ :]', '-', 'g'), '-', 4) AS INT) < 24
      AND TRY_CAST(split_part(regexp_replace(trim(x), '[-/ :]', '-', 'g'), '-', 5) AS INT) < 60
      AND coalesce(TRY_CAST(nullif(split_part(regexp_replace(trim(x), '[-/ :]', '-', 'g'), '-', 6), '') AS INT), 0) < 60
     THEN CAST(try_strptime(
            split_part(regexp_replace(trim(x), '[-/ :]', '-', 'g'), '-', 3) || '-' ||
            split_part(regexp_replace(trim(x), '[-/ :]', '-', 'g'), '-', 2) || '-' ||
            split_part(regexp_replace(trim(x), '[-/ :]', '-', 'g'), '-', 1) || ' ' ||
            split_part(regexp_replace(trim(x), '[-/ :]', '-', 'g'), '-', 4) || ':' ||
            split_part(regexp_replace(trim(x), '[-/ :]', '-', 'g'), '-', 5) || ':' ||
            coalesce(nullif(split_part(regexp_replace(trim(x), '[-/ :]', '-', 'g'), '-', 6), ''), '00'),
            '%Y-%m-%d %H:%M:%S') AS TIMESTAMP)
END
"""


def duckdb_parse(column: str) -> str:
    """The DuckDB parse rule applied to ``column``."""
    return DUCKDB_PARSE_SQL.replace("(x)", f"({column})")


def schema_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each column of the raw log with its position, name and type, and the record count."""
    return pf.schema_profile(raw_log(spark, base_dir))


def null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL cells per column of the raw log."""
    return pf.null_counts(raw_log(spark, base_dir))


NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count_if({c} IS NULL) AS BIGINT) AS nulls FROM ride_requests"
    for c in RAW_REQUEST_COLUMNS
)


def null_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """All NULL cells of the raw log."""
    return null_counts(spark, base_dir).agg(F.sum("nulls").cast("bigint").alias("null_cells"))


NULL_TOTAL_SQL = f"SELECT CAST(sum(nulls) AS BIGINT) AS null_cells FROM ({NULL_COUNTS_SQL})"


def blank_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cells of exactly the empty string per column of the raw log."""
    return pf.blank_counts(raw_log(spark, base_dir))


_TEXT_COLUMNS = ("pickup_point", "status", "request_timestamp", "drop_timestamp")
BLANK_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count_if({c} = '') AS BIGINT) AS blanks FROM ride_requests"
    if c in _TEXT_COLUMNS
    else f"SELECT '{c}' AS column_name, CAST(0 AS BIGINT) AS blanks"
    for c in RAW_REQUEST_COLUMNS
)


def duplicate_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the raw log repeats request ids and whole records."""
    # Dealt out by request once, which serves both groupings.
    raw = raw_log(spark, base_dir).repartition("request_id")
    per_record = raw.groupBy(*RAW_REQUEST_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_id = per_record.groupBy("request_id").agg(
        F.sum("n").alias("records"), F.sum(F.col("n") - 1).alias("copies")
    )
    return per_id.agg(
        F.coalesce(F.sum(F.col("records") - 1), F.lit(0)).cast("bigint").alias("repeated_ids"),
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("repeated_rows"),
    )


DUPLICATE_COUNT_SQL = """
SELECT CAST(count(*) - count(DISTINCT request_id) AS BIGINT) AS repeated_ids,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ride_requests)) AS BIGINT) AS repeated_rows
FROM ride_requests
"""


def duplicate_request_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Request ids the raw log holds more than once, with records and distinct versions."""
    value_cols = ["pickup_point", "driver_id", "status", "request_timestamp", "drop_timestamp"]
    # Dealt out by request once, which serves both groupings.
    raw = raw_log(spark, base_dir).repartition("request_id")
    per_version = raw.groupBy("request_id", *value_cols).agg(
        F.count(F.lit(1)).alias("n"), F.min("received_at").alias("first"), F.max("received_at").alias("last")
    )
    return (
        per_version.groupBy("request_id")
        .agg(
            F.sum("n").cast("bigint").alias("records"),
            F.count(F.lit(1)).cast("bigint").alias("versions"),
            F.min("first").alias("first_received"),
            F.max("last").alias("last_received"),
        )
        .where(F.col("records") >= 2)
    )


DUPLICATE_REQUEST_IDS_SQL = """
SELECT request_id, CAST(sum(n) AS BIGINT) AS records, count(*) AS versions,
       min(f) AS first_received, max(l) AS last_received
FROM (SELECT request_id, pickup_point, driver_id, status, request_timestamp, drop_timestamp,
             count(*) AS n, min(received_at) AS f, max(received_at) AS l
      FROM ride_requests GROUP BY ALL)
GROUP BY request_id HAVING sum(n) >= 2
"""


def missing_by_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per status (NULL included): requests, missing drivers and missing drop times."""
    return clean_table(spark, base_dir).groupBy("status").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("driver_id").isNull()).alias("null_driver"),
        F.count_if(F.col("drop_ts").isNull()).alias("null_drop"),
    )


MISSING_BY_STATUS_SQL = """
SELECT status, count(*) AS requests,
       CAST(count_if(driver_id IS NULL) AS BIGINT) AS null_driver,
       CAST(count_if(drop_ts IS NULL) AS BIGINT) AS null_drop
FROM clean_requests GROUP BY status
"""


def parse_timestamps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct raw time text of the log (request and drop) with its parsed value."""
    raw = raw_log(spark, base_dir)
    texts = raw.select(
        F.explode(F.array(F.col("request_timestamp"), F.col("drop_timestamp"))).alias("raw_text")
    ).distinct()
    return texts.withColumn("parsed", parse_day_first("raw_text"))


PARSE_TIMESTAMPS_SQL = f"""
SELECT raw_text, {duckdb_parse("raw_text")} AS parsed FROM (
    SELECT request_timestamp AS raw_text FROM ride_requests
    UNION SELECT drop_timestamp FROM ride_requests
)
"""


def timestamp_format_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Request-time texts of every record by format class: null, blank, slash, dash, invalid."""
    text = F.col("request_timestamp")
    trimmed = trim_space(text)
    parsed = parse_day_first(text)
    sep = F.regexp_extract(trimmed, r"^\d{1,2}([/-])", 1)
    cls = (
        F.when(text.isNull(), F.lit("null"))
        .when(trimmed == F.lit(""), F.lit("blank"))
        .when(parsed.isNotNull() & (sep == F.lit("/")), F.lit("slash"))
        .when(parsed.isNotNull() & (sep == F.lit("-")), F.lit("dash"))
        .otherwise(F.lit("invalid"))
    )
    return (
        raw_log(spark, base_dir)
        .groupBy(cls.alias("format_class"))
        .agg(F.count(F.lit(1)).alias("records"))
    )


TIMESTAMP_FORMAT_AUDIT_SQL = f"""
SELECT format_class, count(*) AS records FROM (
    SELECT CASE WHEN request_timestamp IS NULL THEN 'null'
                WHEN trim(request_timestamp) = '' THEN 'blank'
                WHEN ({duckdb_parse("request_timestamp")}) IS NOT NULL
                     AND regexp_extract(trim(request_timestamp), '^\\d{{1,2}}([/-])', 1) = '/' THEN 'slash'
                WHEN ({duckdb_parse("request_timestamp")}) IS NOT NULL THEN 'dash'
                ELSE 'invalid' END AS format_class
    FROM ride_requests
) GROUP BY format_class
"""

# Delay bands of a record's arrival after its event, lower end inclusive.
DELAY_BANDS = (
    ("negative", None, 0),
    ("under_1h", 0, 3600),
    ("1h_to_6h", 3600, 6 * 3600),
    ("6h_to_24h", 6 * 3600, 24 * 3600),
    ("1d_to_3d", 24 * 3600, 72 * 3600),
    ("over_3d", 72 * 3600, None),
)


def late_arrival_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per delay band between the event they report and their arrival."""
    raw = raw_log(spark, base_dir)
    req, drop = parse_day_first("request_timestamp"), parse_day_first("drop_timestamp")
    event = F.coalesce(drop, req)
    delay_s = F.col("_delay").cast("double")
    band = None
    for name, lo, hi in DELAY_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (delay_s >= F.lit(lo))
        if hi is not None:
            cond = cond & (delay_s < F.lit(hi))
        band = F.when(cond, F.lit(name)) if band is None else band.when(cond, F.lit(name))
    # Only records with a valid request time count.
    return (
        raw.withColumn("_delay", minutes_between(event, F.col("received_at")) * 60.0)
        .groupBy(band.alias("delay_band"))
        .agg(F.count(F.when(req.isNotNull(), 1)).alias("records"))
        .where(F.col("records") > 0)
    )


LATE_ARRIVAL_REPORT_SQL = f"""
SELECT delay_band, count(*) AS records FROM (
    SELECT CASE WHEN d < 0 THEN 'negative' WHEN d < 3600 THEN 'under_1h' WHEN d < 21600 THEN '1h_to_6h'
                WHEN d < 86400 THEN '6h_to_24h' WHEN d < 259200 THEN '1d_to_3d' ELSE 'over_3d' END AS delay_band
    FROM (SELECT epoch_us(received_at - coalesce({duckdb_parse("drop_timestamp")}, {duckdb_parse("request_timestamp")})) / 1e6 AS d
          FROM ride_requests WHERE ({duckdb_parse("request_timestamp")}) IS NOT NULL)
) GROUP BY delay_band
"""

_SUMMARY_NUMERIC = ("request_id", "driver_id")
_SUMMARY_LABELS = ("pickup_point", "status", "req_slot", "req_weekday", "req_hour", "req_day_of_month")


def _as_float(v):
    return None if v is None else float(v)


def column_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary of each clean column: exact quartiles and mean for ids, top values for labels."""
    clean = clean_table(spark, base_dir).select(*_SUMMARY_NUMERIC, *_SUMMARY_LABELS)
    # Read in several passes below, each of which needs a few columns.
    clean = write_table(clean, f"{new_run_dir(spark, 'column_summary')}/clean_requests")
    basic = clean.agg(
        *[F.min(c).alias(f"min_{c}") for c in _SUMMARY_NUMERIC],
        *[F.max(c).alias(f"max_{c}") for c in _SUMMARY_NUMERIC],
        *[F.avg(c).alias(f"mean_{c}") for c in _SUMMARY_NUMERIC],
        *[F.count_if(F.col(c).isNull()).alias(f"nulls_{c}") for c in _SUMMARY_NUMERIC],
    ).first()
    quartiles = pf.interpolated_quartiles(clean, _SUMMARY_NUMERIC)
    rows = []
    for c in _SUMMARY_NUMERIC:
        q = quartiles[c]
        for stat, value in (
            ("min", _as_float(basic[f"min_{c}"])),
            ("q1", q["q1"]),
            ("median", q["median"]),
            ("mean", _as_float(basic[f"mean_{c}"])),
            ("q3", q["q3"]),
            ("max", _as_float(basic[f"max_{c}"])),
            ("nulls", float(basic[f"nulls_{c}"])),
        ):
            rows.append((c, stat, value))
    numeric = spark.createDataFrame(rows, "column_name string, statistic string, value double")
    labels = pf.top_values(clean, _SUMMARY_LABELS).select("column_name", "statistic", "value")
    return numeric.unionByName(labels)


COLUMN_SUMMARY_SQL = (
    " UNION ALL ".join(
        f"""SELECT '{c}' AS column_name, s.statistic, s.value FROM (
        SELECT unnest([
            {{'statistic': 'min', 'value': CAST(min({c}) AS DOUBLE)}},
            {{'statistic': 'q1', 'value': quantile_cont({c}, 0.25)}},
            {{'statistic': 'median', 'value': quantile_cont({c}, 0.5)}},
            {{'statistic': 'mean', 'value': avg({c})}},
            {{'statistic': 'q3', 'value': quantile_cont({c}, 0.75)}},
            {{'statistic': 'max', 'value': CAST(max({c}) AS DOUBLE)}},
            {{'statistic': 'nulls', 'value': CAST(count_if({c} IS NULL) AS DOUBLE)}}
        ]) AS s FROM clean_requests)"""
        for c in _SUMMARY_NUMERIC
    )
    + " UNION ALL "
    + " UNION ALL ".join(
        f"""SELECT '{c}', statistic, value FROM (
            SELECT statistic, value, pos FROM (
                SELECT CASE WHEN pos <= 6 THEN v ELSE '(Other)' END AS statistic,
                       CAST(sum(n) AS DOUBLE) AS value, min(pos) AS pos
                FROM (SELECT CAST({c} AS VARCHAR) AS v, count(*) AS n,
                             row_number() OVER (ORDER BY count(*) DESC, CAST({c} AS VARCHAR)) AS pos
                      FROM clean_requests WHERE {c} IS NOT NULL GROUP BY 1)
                GROUP BY 1
            )
            UNION ALL SELECT 'nulls', CAST(count_if({c} IS NULL) AS DOUBLE), 99 FROM clean_requests
        )"""
        for c in _SUMMARY_LABELS
    )
)


def category_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Levels of each categorical clean column with 1-based codes in byte order."""
    columns = ("pickup_point", "status", "req_slot", "req_weekday", "req_hour")
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("level")) for c in columns]
    levels = (
        clean_table(spark, base_dir)
        .select(F.inline(F.array(*pairs)))
        .where(F.col("level").isNotNull())
        .distinct()
    )
    code = F.row_number().over(Window.partitionBy("column_name").orderBy("level"))
    return levels.withColumn("code", code.cast("int"))


CATEGORY_LEVELS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, level, CAST(row_number() OVER (ORDER BY level) AS INT) AS code
        FROM (SELECT DISTINCT {c} AS level FROM clean_requests WHERE {c} IS NOT NULL)"""
    for c in ("pickup_point", "status", "req_slot", "req_weekday", "req_hour")
)
