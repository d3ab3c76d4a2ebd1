"""Small hand-made tables in the layout of the dispatch system's tables.

All rows are made up for the tests. They include the faults real logs carry:
repeated and re-sent records, later records with another outcome, ties at one
arrival instant, blank, padded, wrongly cased and NULL labels, NULL, blank,
impossible, ISO and two-digit-year timestamps, drivers off the roster, rule
breaks, trips across midnight and one hot dispatch account.
"""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq

HOT = 900000001

REQUEST_SCHEMA = pa.schema(
    [
        ("request_id", pa.int64()),
        ("pickup_point", pa.string()),
        ("driver_id", pa.int64()),
        ("status", pa.string()),
        ("request_timestamp", pa.string()),
        ("drop_timestamp", pa.string()),
        ("received_at", pa.timestamp("us")),
    ]
)

UPDATE_SCHEMA = pa.schema(
    [
        ("update_id", pa.int64()),
        ("request_id", pa.int64()),
        ("pickup_point", pa.string()),
        ("driver_id", pa.int64()),
        ("status", pa.string()),
        ("request_timestamp", pa.string()),
        ("drop_timestamp", pa.string()),
        ("updated_at", pa.timestamp("us")),
        ("change_kind", pa.string()),
    ]
)

EXPORT_SCHEMA = pa.schema([("export_file", pa.string()), ("line_no", pa.int64()), ("line", pa.string())])

DRIVER_SCHEMA = pa.schema(
    [
        ("driver_id", pa.int64()),
        ("driver_code", pa.string()),
        ("joined_on", pa.date32()),
        ("home_point", pa.string()),
        ("vehicle_class", pa.string()),
        ("fleet_code", pa.string()),
        ("active", pa.bool_()),
    ]
)


def _t(day: int, hour: int, minute: int = 0, second: int = 0) -> dt.datetime:
    return dt.datetime(2025, 3, day, hour, minute, second)


C, X, N = "Trip Completed", "Cancelled", "No Cars Available"

# (request_id, pickup, driver, status, request text, drop text, received_at)
REQUESTS = [
    (1, "City", HOT, C, "3/3/2025 0:14", "3/3/2025 1:08", _t(3, 1, 20)),
    (2, "Airport", None, N, "03-03-2025 01:07:54", None, _t(3, 1, 22)),
    (3, "City", 11, X, "3/3/2025 5:59", None, _t(3, 6, 1)),
    (4, "city ", 11, C, "3/3/2025 6:00", "3/3/2025 6:45", _t(3, 6, 50)),
    (5, " AIRPORT", HOT, C, "03-03-2025 08:59:59", "03-03-2025 09:40:00", _t(3, 9, 45)),
    # Exact copy of request 5's record.
    (5, " AIRPORT", HOT, C, "03-03-2025 08:59:59", "03-03-2025 09:40:00", _t(3, 9, 45)),
    (6, "Airport", 12, X, "3/3/2025 9:00", None, _t(3, 9, 5)),
    # Request 6 re-sent later with another outcome: this one wins.
    (6, "Airport", 12, C, "3/3/2025 9:00", "3/3/2025 9:55", _t(3, 10, 0)),
    (7, "", None, N, "3/3/2025 12:30", None, _t(3, 12, 31)),
    (8, None, HOT, X, "3/3/2025 15:10", None, _t(3, 15, 11)),
    (9, "City", None, "no cars available", "3/3/2025 18:00", None, _t(3, 18, 1)),
    (10, "City", None, N, "3/3/2025 18:05", None, _t(3, 18, 6)),
    (11, "City", None, N, "3/3/2025 18:10", None, _t(3, 18, 11)),
    (12, "Airport", 13, "  Trip completed ", "3/3/2025 21:30", "4/3/2025 0:20", _t(4, 0, 25)),
    (13, "Airport", 99, C, "3/3/2025 22:00", "3/3/2025 23:10", _t(3, 23, 15)),
    (14, "Airport", HOT, None, "3/3/2025 23:59", None, _t(4, 0, 1)),
    (15, "City", 14, "Unknown", "4/3/2025 7:15", None, _t(4, 7, 16)),
    (16, "City", 14, C, "  4/3/2025 7:30  ", "4/3/2025 8:05", _t(4, 8, 6)),
    (17, "City", 15, C, "31-02-2025 10:00:00", "31-02-2025 10:40:00", _t(4, 10, 41)),
    (18, "City", 15, X, "2025-03-04 10:00:00", None, _t(4, 10, 1)),
    (19, "Airport", 16, C, "4/3/25 11:00", "4/3/25 11:50", _t(4, 11, 51)),
    (20, "Airport", None, N, "", None, _t(4, 12, 1)),
    (21, "Airport", None, N, None, None, _t(4, 12, 2)),
    (22, "City", None, X, "4/3/2025 13:00", None, _t(4, 13, 1)),
    (23, "City", 17, N, "4/3/2025 13:10", None, _t(4, 13, 11)),
    (24, "City", 18, C, "4/3/2025 14:00", None, _t(4, 15, 1)),
    (25, "City", 18, X, "4/3/2025 14:30", "4/3/2025 15:00", _t(4, 15, 2)),
    (26, "Airport", 19, C, "4/3/2025 16:00", "4/3/2025 15:30", _t(4, 16, 31)),
    # Two records of request 27 arrive at one instant; the tie rule picks "Cancelled".
    (27, "Airport", 20, C, "4/3/2025 17:00", "4/3/2025 17:40", _t(4, 17, 41)),
    (27, "Airport", 20, X, "4/3/2025 17:00", None, _t(4, 17, 41)),
    (28, "Airport", HOT, C, "4/3/2025 18:00", "4/3/2025 18:50", _t(4, 18, 51)),
    (29, "Airport", HOT, C, "4/3/2025 18:30", "4/3/2025 19:20", _t(4, 19, 21)),
    (30, "Airport", HOT, C, "4/3/2025 19:40", "4/3/2025 20:10", _t(4, 20, 11)),
    (31, "Airport", None, N, "4/3/2025 19:45", None, _t(4, 19, 46)),
    (32, "Airport", None, N, "4/3/2025 19:50", None, _t(4, 19, 51)),
    (33, "Airport", None, N, "4/3/2025 19:55", None, _t(4, 19, 56)),
    (34, "Airport", None, N, "4/3/2025 19:56", None, _t(4, 19, 57)),
    (35, "Airport", None, N, "4/3/2025 19:58", None, _t(4, 19, 59)),
    (36, "Airport", None, N, "4/3/2025 19:59:30", None, _t(4, 20, 0)),
    # A record landing ten days late.
    (37, "City", 21, C, "5/3/2025 6:10", "5/3/2025 6:50", _t(15, 6, 51)),
    (38, "City", 21, X, "10-03-2025 06:20:00", None, _t(10, 6, 21)),
    (39, "City", 22, C, "10/3/2025 23:50", "11/3/2025 0:30", _t(11, 0, 31)),
    (40, "City", 22, C, "11/3/2025 0:10", "11/3/2025 0:40", _t(11, 0, 41)),
]

# (update_id, request_id, pickup, driver, status, request text, drop text, updated_at, kind)
UPDATES = [
    (1, 3, "City", 11, C, "3/3/2025 5:59", "3/3/2025 6:30", _t(3, 7, 0), "upsert"),
    (2, 3, "City", 11, X, "3/3/2025 5:59", None, _t(3, 8, 0), "upsert"),
    (3, 10, None, None, None, None, None, _t(3, 19, 0), "delete"),
    # Changes older than the log record: the log record stays.
    (4, 6, "Airport", 12, X, "3/3/2025 9:00", None, _t(3, 9, 30), "upsert"),
    # Two changes at one instant: the larger update id wins.
    (5, 16, "City", 14, X, "4/3/2025 7:30", None, _t(5, 9, 0), "upsert"),
    (6, 16, " city", 14, C, "4/3/2025 7:30", "4/3/2025 8:10", _t(5, 9, 0), "upsert"),
    # A request that only the change feed knows.
    (7, 500, "Airport", 23, C, "6/3/2025 10:00", "6/3/2025 10:45", _t(6, 11, 0), "upsert"),
    (8, 501, None, None, None, None, None, _t(6, 12, 0), "delete"),
    (9, 500, "Airport", 23, C, "6/3/2025 10:00", "6/3/2025 10:50", _t(6, 13, 0), "upsert"),
    # A delete followed by a re-insert.
    (10, 11, None, None, None, None, None, _t(4, 1, 0), "delete"),
    (11, 11, "City", None, N, "3/3/2025 18:10", None, _t(4, 2, 0), "upsert"),
]

_HEADER = "Request id,Pickup point,Driver id,Status,Request timestamp,Drop timestamp"
_REORDERED = "Status,Request id,Drop timestamp,Pickup point,Driver id,Request timestamp"
EXPORT_FILES = {
    "exports/20250304/dispatch-n000-20250304.csv": [
        "\ufeff" + _HEADER,
        "1,City,900000001,Trip Completed,3/3/2025 0:14,3/3/2025 1:08",
        "2,Airport,NA,No Cars Available,03-03-2025 01:07:54,NA",
        "3,City,11,Trip Completed,3/3/2025 5:59,3/3/2025 6:30\r",
        "",
        _HEADER,
        '"4","City","11","Trip Completed","3/3/2025 6:00","3/3/2025 6:45"',
        "5,Airport,900000001,Trip Completed",
        "x" * 40 + "," * 30,
        "abc,City,12,Cancelled,3/3/2025 9:00,NA",
        "6,Airport,1x2,Cancelled,3/3/2025 9:00,NA",
        "600,City,24,Cancelled,3/3/2025 9:30,NA",
    ],
    "exports/20250309/dispatch-n000-20250309.csv": [
        _REORDERED,
        "Cancelled,3,NA,City,11,3/3/2025 5:59",
        'Trip Completed,28,"4/3/2025 18:50",Airport,900000001,"4/3/2025 18:00"',
        "No Cars Available,31,NA,Airport,NA,4/3/2025 19:45",
        'Trip Completed,"12, late",NA,Airport,13,3/3/2025 21:30',
    ],
}

# (driver_id, code, joined_on, home_point, vehicle_class, fleet_code, active)
DRIVERS = [
    (HOT, "DISPATCH-POOL", dt.date(2018, 6, 1), None, None, "FLT-POOL", True),
    (11, "DRV000000011", dt.date(2023, 10, 20), "City", "van", None, True),
    (12, "DRV000000012", dt.date(2021, 5, 22), "Airport", "hatchback", "FLT-7", True),
    (13, " drv000000013", None, None, "sedan", None, False),
    (14, "DRV000000014", dt.date(2024, 1, 1), "City", "suv", "FLT-7", True),
    (15, "DRV000000015", dt.date(2022, 2, 2), "City", "sedan", None, True),
    (16, "DRV000000016", dt.date(2019, 3, 3), "Airport", "sedan", "FLT-2", True),
    (17, "DRV000000017", dt.date(2019, 3, 3), "City", "hatchback", None, True),
    (18, "DRV000000018", dt.date(2020, 4, 4), "City", "van", None, True),
    (19, "DRV000000019", dt.date(2020, 4, 4), "Airport", "suv", None, True),
    (20, "DRV000000020", dt.date(2023, 5, 5), "Airport", "sedan", "FLT-2", True),
    (21, "DRV000000021", dt.date(2023, 5, 5), "City", "hatchback", None, True),
    (23, "DRV000000023", dt.date(2024, 6, 6), "Airport", "van", None, True),
]


def _columns(rows, schema):
    return pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema)


def export_rows():
    rows = []
    for path, lines in EXPORT_FILES.items():
        rows += [(path, i + 1, line) for i, line in enumerate(lines)]
    return rows


def write_sample_tables(base_dir: str) -> None:
    """Write the four tables as ``<base_dir>/<name>.parquet``."""
    pq.write_table(_columns(REQUESTS, REQUEST_SCHEMA), f"{base_dir}/ride_requests.parquet")
    pq.write_table(_columns(UPDATES, UPDATE_SCHEMA), f"{base_dir}/request_updates.parquet")
    pq.write_table(_columns(export_rows(), EXPORT_SCHEMA), f"{base_dir}/request_exports.parquet")
    pq.write_table(_columns(DRIVERS, DRIVER_SCHEMA), f"{base_dir}/drivers.parquet")
