"""Readers for the request log, its change feed, the CSV exports and the driver roster."""

from curbside.sources.tables import (
    DRIVERS,
    REQUEST_EXPORTS,
    REQUEST_UPDATES,
    RIDE_REQUESTS,
    read_table,
    table_path,
)

__all__ = ["DRIVERS", "REQUEST_EXPORTS", "REQUEST_UPDATES", "RIDE_REQUESTS", "read_table", "table_path"]
