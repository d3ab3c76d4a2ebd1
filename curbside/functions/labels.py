"""Normalisation of the free-text labels the dispatch system delivers.

Pickup and status text arrives with stray case and surrounding spaces. Each
label is trimmed, matched case-insensitively against its canonical spelling
and written canonically; anything else (blank text included) becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical pickup points.
AIRPORT = "Airport"
CITY = "City"
PICKUP_POINTS = (AIRPORT, CITY)

# Canonical request outcomes, in the order reports list them.
COMPLETED = "Trip Completed"
CANCELLED = "Cancelled"
NO_CARS = "No Cars Available"
STATUSES = (COMPLETED, CANCELLED, NO_CARS)


def _canonical(text: Column, labels: tuple[str, ...]) -> Column:
    key = F.lower(F.trim(text))
    expr = None
    for label in labels:
        cond = key == F.lit(label.lower())
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def normalise_pickup(text: Column | str) -> Column:
    """Canonical pickup point, or NULL when the text names none."""
    return _canonical(F.col(text) if isinstance(text, str) else text, PICKUP_POINTS)


def normalise_status(text: Column | str) -> Column:
    """Canonical status, or NULL when the text names none."""
    return _canonical(F.col(text) if isinstance(text, str) else text, STATUSES)
