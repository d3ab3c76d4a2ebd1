"""Ordered scans per key that do not put a key's rows in one task.

Per-key sequence work (the previous or next row, running counts) is usually
a window partitioned by the key. When one key holds a large share of all
rows (a dispatch account, a pickup point with half the traffic) such a
window runs that whole share in one task. Here each key's timeline is cut
into fixed time buckets instead:

1. Within each (key, bucket) a window gives the local previous and next row
   and local running sums; buckets are small and spread over all tasks.
2. One summary row per (key, bucket) carries the bucket's first and last row
   and its sums. A window over the summary, which has one row per bucket
   (not per request), links each bucket to its neighbours and turns bucket
   totals into offsets.
3. Rows join their bucket's summary: a missing local neighbour is taken from
   the neighbouring bucket, and offsets make running sums global.

The bucket is computed from the first order column, a timestamp, so bucket
order agrees with row order. Results equal a window over the whole key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "_bucket"


def time_bucket(ts: Column | str, width_seconds: int) -> Column:
    """Index of the ``width_seconds`` bucket holding a ``timestamp_ntz``.

    Computed from the wall-clock fields, so no time zone enters it and it
    never decreases as the timestamp grows.
    """
    t = F.col(ts) if isinstance(ts, str) else ts
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("bigint")
    secs = days * 86400 + F.hour(t) * 3600 + F.minute(t) * 60 + F.floor(F.second(t))
    return F.floor(secs / F.lit(width_seconds)).cast("bigint")


def sequence_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str] = (),
    sums: Mapping[str, Column] | None = None,
    width_seconds: int = 3600,
) -> DataFrame:
    """Add neighbour and running-sum columns along each key's ordered rows.

    ``order`` names ascending, non-NULL columns, the first a timestamp, that
    order each key's rows without ties. For each name ``c`` in ``carry`` the
    result has ``prev_c`` and ``next_c`` (NULL at either end), and for each
    ``name -> expr`` in ``sums`` the running sum ``name`` of ``expr`` over the
    key's rows up to and including the current one, NULL values counting as
    0. Keys must not be NULL.
    """
    sums = dict(sums or {})
    keys, order, carry = list(keys), list(order), list(carry)
    rows = df.withColumn(_BUCKET, time_bucket(order[0], width_seconds))
    part = [*keys, _BUCKET]
    local = Window.partitionBy(*part).orderBy(*order)
    upto = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    row_struct = F.struct(*[F.col(c) for c in carry]) if carry else None

    local_cols: dict[str, Column] = {}
    if carry:
        local_cols["_prev"] = F.lag(row_struct).over(local)
        local_cols["_next"] = F.lead(row_struct).over(local)
    for name, expr in sums.items():
        rows = rows.withColumn(f"_in_{name}", F.coalesce(expr, F.lit(0)))
        local_cols[f"_local_{name}"] = F.sum(f"_in_{name}").over(upto)
    rows = rows.withColumns(local_cols)

    order_struct = F.struct(*[F.col(c) for c in order])
    aggs = []
    if carry:
        aggs += [F.min_by(row_struct, order_struct).alias("_first"), F.max_by(row_struct, order_struct).alias("_last")]
    aggs += [F.sum(F.col(f"_in_{name}")).alias(f"_total_{name}") for name in sums]
    summary = rows.groupBy(*part).agg(*aggs)

    between = Window.partitionBy(*keys).orderBy(_BUCKET)
    before = between.rowsBetween(Window.unboundedPreceding, -1)
    links: dict[str, Column] = {}
    if carry:
        links["_prev_last"] = F.lag("_last").over(between)
        links["_next_first"] = F.lead("_first").over(between)
    for name in sums:
        links[f"_offset_{name}"] = F.coalesce(F.sum(f"_total_{name}").over(before), F.lit(0))
    summary = summary.withColumns(links).select(*part, *links)

    joined = rows.join(summary, part, "inner")
    out: dict[str, Column] = {}
    for c in carry:
        out[f"prev_{c}"] = F.coalesce(F.col("_prev"), F.col("_prev_last"))[c]
        out[f"next_{c}"] = F.coalesce(F.col("_next"), F.col("_next_first"))[c]
    for name in sums:
        out[name] = F.col(f"_local_{name}") + F.col(f"_offset_{name}")
    helpers = [c for c in joined.columns if c.startswith("_")]
    return joined.withColumns(out).drop(*helpers)
