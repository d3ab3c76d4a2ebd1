"""The master table: every clean request with its group counts and ratios.

For its own slot, hour, weekday, pickup point and (pickup point, slot), each
request gets the completed, cancelled and no-car counts of that group, and
for hour, slot, weekday and (pickup point, slot) the two ratios. NULL keys
match the NULL group.

Plan: one aggregation at the finest grain (pickup point, slot, hour,
weekday). Its keys have bounded domains (3 x 9 x 25 x 8 values, NULL
included), so it holds at most a few hundred rows whatever the log size.
The five grains are roll-ups of it, and each is attached with a null-safe
broadcast left join: request rows are never shuffled for the enrichment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.functions.ratios import ratio_columns
from curbside.operators.outcomes import outcome_aggs
from curbside.storage import new_run_dir, write_table

FINE_KEYS = ("pickup_point", "req_slot", "req_hour", "req_weekday")

# Grain suffix -> grouping keys; ratios exist for every grain but pickup alone.
GRAINS = {
    "slot": ("req_slot",),
    "hour": ("req_hour",),
    "weekday": ("req_weekday",),
    "pickup": ("pickup_point",),
    "pickup_slot": ("pickup_point", "req_slot"),
}
RATIO_GRAINS = ("hour", "slot", "weekday", "pickup_slot")

MASTER_LEADING = (
    "request_id",
    "driver_id",
    "pickup_point",
    "req_slot",
    "status",
    "req_hour",
    "req_weekday",
    "request_ts",
    "drop_ts",
    "req_day_of_month",
    "req_time",
)
MASTER_COLUMNS = (
    *MASTER_LEADING,
    *[f"{c}_per_{g}" for g in GRAINS for c in ("completed", "cancelled", "no_cars")],
    *[f"{r}_per_{g}" for g in RATIO_GRAINS for r in ("cancel_ratio", "no_cars_ratio")],
)


def fine_grain_counts(clean: DataFrame) -> DataFrame:
    """Outcome counts at the finest grain; a bounded table of at most 1,800 rows."""
    return clean.groupBy(*FINE_KEYS).agg(*outcome_aggs())


def grain_lookup(fine: DataFrame, grain: str) -> DataFrame:
    """Counts (and ratios) of one grain, with keys renamed for the join."""
    keys = GRAINS[grain]
    # A sum over only NULL counts stays NULL, so "no such request" survives the roll-up.
    rolled = fine.groupBy(*keys).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("completed", "cancelled", "no_cars")]
    )
    cols = [F.col(k).alias(f"_key_{k}") for k in keys]
    cols += [F.col(c).alias(f"{c}_per_{grain}") for c in ("completed", "cancelled", "no_cars")]
    if grain in RATIO_GRAINS:
        cols += [expr.alias(f"{name}_per_{grain}") for name, expr in ratio_columns().items()]
    return rolled.select(*cols)


def master_table(clean: DataFrame, fine: DataFrame | None = None) -> DataFrame:
    """The 34-column master table of a clean request table.

    ``fine`` is the finest-grain count table; when not given it is computed
    and written to the job folder, so the five roll-ups read the request rows
    once between them.
    """
    if fine is None:
        fine = write_table(fine_grain_counts(clean), new_run_dir(clean.sparkSession, "fine_counts"))
    out = clean
    for grain, keys in GRAINS.items():
        lookup = F.broadcast(grain_lookup(fine, grain))
        cond = None
        for k in keys:
            c = F.col(k).eqNullSafe(F.col(f"_key_{k}"))
            cond = c if cond is None else cond & c
        out = out.join(lookup, cond, "left").drop(*[f"_key_{k}" for k in keys])
    return out.select(*MASTER_COLUMNS)


def _grain_sql(grain: str) -> str:
    keys = GRAINS[grain]
    cols = ", ".join(keys)
    sums = ", ".join(
        f"CAST(sum(CASE WHEN status = '{label}' THEN 1 END) AS BIGINT) AS {c}_per_{grain}"
        for c, label in (("completed", "Trip Completed"), ("cancelled", "Cancelled"), ("no_cars", "No Cars Available"))
    )
    return f"(SELECT {cols}, {sums} FROM clean_requests GROUP BY {cols}) AS g_{grain}"


def _ratio_sql(grain: str) -> str:
    c, x, n = (f"g_{grain}.{k}_per_{grain}" for k in ("completed", "cancelled", "no_cars"))
    return (
        f"round_even(100.0 * {x} / nullif({c} + {x}, 0), 0) / 100 AS cancel_ratio_per_{grain}, "
        f"round_even(100.0 * {n} / nullif({c} + {x} + {n}, 0), 0) / 100 AS no_cars_ratio_per_{grain}"
    )


# The master table in DuckDB SQL over ``clean_requests``: one aggregate per grain, joined back
# with NULL-equal keys.
MASTER_TABLE_SQL = (
    "SELECT "
    + ", ".join(f"r.{c}" for c in MASTER_LEADING)
    + ", "
    + ", ".join(f"g_{g}.{c}_per_{g}" for g in GRAINS for c in ("completed", "cancelled", "no_cars"))
    + ", "
    + ", ".join(_ratio_sql(g) for g in RATIO_GRAINS)
    + " FROM clean_requests AS r "
    + " ".join(
        f"LEFT JOIN {_grain_sql(g)} ON "
        + " AND ".join(f"r.{k} IS NOT DISTINCT FROM g_{g}.{k}" for k in keys)
        for g, keys in GRAINS.items()
    )
)
