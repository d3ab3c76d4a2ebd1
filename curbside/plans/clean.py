"""The clean request table: one version per request, normalised and parsed.

The raw log can hold a request several times: exact copies, the same record
re-sent later, or a later record with another outcome. The clean table keeps,
per ``request_id``, the record received last; records received at the same
instant are ordered by their raw status, pickup, request text, drop text and
driver (NULLs last) and the first is kept. Labels are normalised, timestamps
parsed and the time features derived; rule breaks stay as recorded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.functions.labels import normalise_pickup, normalise_status
from curbside.functions.timestamps import parse_day_first, time_features
from curbside.operators.latest import keep_first

CLEAN_COLUMNS = (
    "request_id",
    "pickup_point",
    "driver_id",
    "status",
    "request_ts",
    "drop_ts",
    "req_day_of_month",
    "req_time",
    "req_hour",
    "req_weekday",
    "req_slot",
)

# Raw value columns that break ties between records received at one instant.
TIE_BREAK_COLUMNS = ("status", "pickup_point", "request_timestamp", "drop_timestamp", "driver_id")


def tie_break_order() -> list[Column]:
    """Order among records of one request received at the same instant."""
    return [F.col(c).asc_nulls_last() for c in TIE_BREAK_COLUMNS]


def latest_first_order() -> list[Column]:
    """Preference among records of one request: latest received first."""
    return [F.col("received_at").desc(), *tie_break_order()]


def earliest_first_order() -> list[Column]:
    """Preference among records of one request: earliest received first."""
    return [F.col("received_at").asc(), *tie_break_order()]


def latest_records(raw: DataFrame) -> DataFrame:
    """The record of each request that the clean table keeps (raw columns)."""
    return keep_first(raw, ["request_id"], latest_first_order())


def normalised(df: DataFrame) -> DataFrame:
    """Add the clean columns computed from a frame with the raw request columns.

    Raw text stays available; the clean ``pickup_point`` and ``status`` are
    written as ``pickup_clean`` and ``status_clean`` so rules can compare both.
    """
    return df.withColumns(
        {
            "pickup_clean": normalise_pickup("pickup_point"),
            "status_clean": normalise_status("status"),
            "request_ts": parse_day_first("request_timestamp"),
            "drop_ts": parse_day_first("drop_timestamp"),
        }
    )


def to_clean_columns(df: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Project raw request columns to the eleven clean columns (plus ``extra``)."""
    ts = parse_day_first("request_timestamp")
    base = df.select(
        "request_id",
        normalise_pickup("pickup_point").alias("pickup_point"),
        F.col("driver_id").cast("bigint").alias("driver_id"),
        normalise_status("status").alias("status"),
        ts.alias("request_ts"),
        parse_day_first("drop_timestamp").alias("drop_ts"),
        *extra,
    )
    return base.withColumns(time_features("request_ts")).select(*CLEAN_COLUMNS, *extra)


def clean_requests(raw: DataFrame, keep_received_at: bool = False) -> DataFrame:
    """The clean request table from the raw log: one row per ``request_id``."""
    extra = ("received_at",) if keep_received_at else ()
    return to_clean_columns(latest_records(raw), extra)
