"""Column expressions: label normalisation, timestamp parsing, time features, ratios."""

from curbside.functions.labels import PICKUP_POINTS, STATUSES, normalise_pickup, normalise_status
from curbside.functions.ratios import half_even_ratio, ratio_columns
from curbside.functions.timestamps import (
    SLOT_LABELS,
    minutes_between,
    parse_day_first,
    time_features,
    time_slot,
)

__all__ = [
    "PICKUP_POINTS",
    "STATUSES",
    "SLOT_LABELS",
    "normalise_pickup",
    "normalise_status",
    "parse_day_first",
    "time_features",
    "time_slot",
    "minutes_between",
    "half_even_ratio",
    "ratio_columns",
]
