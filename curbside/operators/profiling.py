"""Profiling operators: schema, missing and blank cells, repeats, summaries.

Per-column counts are one aggregation over all columns at once, turned into
rows with ``inline``. Exact quartiles use distributed selection: a value
histogram narrows each wanted order statistic to one bucket, and the next
pass refines only that bucket, so no task or driver ever holds a column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def per_column_rows(agg_row: DataFrame, names: Sequence[str], value_name: str) -> DataFrame:
    """Turn a one-row frame with one column per name into (column_name, value) rows."""
    pairs = [F.struct(F.lit(n).alias("column_name"), F.col(f"`{n}`").alias(value_name)) for n in names]
    return agg_row.select(F.inline(F.array(*pairs)))


def null_counts(df: DataFrame) -> DataFrame:
    """NULL cells per column."""
    names = df.columns
    agg = df.agg(*[F.count_if(F.col(f"`{n}`").isNull()).alias(n) for n in names])
    return per_column_rows(agg, names, "nulls")


def blank_counts(df: DataFrame) -> DataFrame:
    """Cells exactly equal to the empty string per column; 0 for non-text columns."""
    names = df.columns
    text = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    aggs = [
        (F.count_if(F.col(f"`{n}`") == F.lit("")) if n in text else F.lit(0).cast("bigint")).alias(n)
        for n in names
    ]
    return per_column_rows(df.agg(*aggs), names, "blanks")


def schema_profile(df: DataFrame) -> DataFrame:
    """Position, name and type of each column, with the record count on every row."""
    rows = F.count(F.lit(1))
    entries = [
        F.struct(
            F.lit(i).cast("int").alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            rows.alias("rows"),
        )
        for i, f in enumerate(df.schema.fields, start=1)
    ]
    return df.agg(F.array(*entries).alias("_cols")).select(F.inline("_cols"))


def exact_order_statistics(
    df: DataFrame, wanted: dict[str, list[int]], buckets: int = 65536
) -> dict[tuple[str, int], int | None]:
    """Exact k-th smallest (0-based) non-NULL values of integral columns.

    Each pass is one aggregation: for every unresolved (column, k) it counts
    values per bucket of the interval known to hold the answer, finds with a
    running sum the bucket where rank k falls and keeps only that bucket.
    The interval shrinks ``buckets``-fold per pass, so 64-bit ranges resolve
    in at most four passes (ids below four billion in two); only one row per
    (column, k) returns each pass.
    """
    bounds = df.agg(
        *[F.min(c).alias(f"lo_{i}") for i, c in enumerate(wanted)],
        *[F.max(c).alias(f"hi_{i}") for i, c in enumerate(wanted)],
    ).first()
    state: dict[tuple[str, int], list[int]] = {}
    result: dict[tuple[str, int], int | None] = {}
    for i, (c, ks) in enumerate(wanted.items()):
        lo, hi = bounds[f"lo_{i}"], bounds[f"hi_{i}"]
        for k in ks:
            if lo is None:
                result[(c, k)] = None
            else:
                state[(c, k)] = [int(lo), int(hi), 0]  # interval [lo, hi], values below lo
    for _ in range(16):
        if not state:
            break
        open_keys = []
        for key, (lo, hi, below) in state.items():
            if lo == hi:
                result[key] = lo
            else:
                open_keys.append(key)
        for key in list(state):
            if key in result:
                del state[key]
        if not open_keys:
            break
        probes = []
        for j, key in enumerate(open_keys):
            c, _ = key
            lo, hi, _ = state[key]
            width = -(-(hi - lo + 1) // buckets)
            v = F.col(c).cast("long")
            probes.append(
                F.when(
                    v.between(lo, hi),
                    F.struct(F.lit(j).alias("probe"), F.floor((v - F.lit(lo)) / F.lit(width)).alias("bucket")),
                )
            )
        hist = (
            df.select(F.explode(F.filter(F.array(*probes), lambda x: x.isNotNull())).alias("p"))
            .groupBy("p.probe", "p.bucket")
            .agg(F.count(F.lit(1)).alias("n"))
        )
        cum = F.sum("n").over(Window.partitionBy("probe").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0))
        ranked = hist.withColumn("cum", cum)
        targets = F.array(*[F.lit(state[key][2]) for key in open_keys])
        ks_arr = F.array(*[F.lit(key[1]) for key in open_keys])
        below = F.element_at(targets, F.col("probe").cast("int") + 1)
        k_col = F.element_at(ks_arr, F.col("probe").cast("int") + 1)
        hits = ranked.where((below + F.col("cum") - F.col("n") <= k_col) & (k_col < below + F.col("cum")))
        for row in hits.select("probe", "bucket", "cum", "n").collect():
            key = open_keys[row["probe"]]
            lo, hi, below_v = state[key]
            width = -(-(hi - lo + 1) // buckets)
            new_lo = lo + row["bucket"] * width
            state[key] = [new_lo, min(hi, new_lo + width - 1), below_v + row["cum"] - row["n"]]
    if state:
        raise RuntimeError(f"order statistics did not converge for {sorted(state)}")
    return result


def interpolated_quartiles(df: DataFrame, columns: Sequence[str]) -> dict[str, dict[str, float | None]]:
    """Exact q1, median and q3 with linear interpolation between order statistics."""
    counts = df.agg(*[F.count(c).alias(c) for c in columns]).first()
    wanted: dict[str, list[int]] = {}
    plans: dict[str, dict[str, tuple[int, int, float]]] = {}
    for c in columns:
        n = counts[c]
        plans[c] = {}
        if not n:
            continue
        for name, q in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            pos = (n - 1) * q
            lo = int(pos)
            hi = min(lo + 1, n - 1)
            plans[c][name] = (lo, hi, pos - lo)
            wanted.setdefault(c, []).extend([lo, hi])
    stats = exact_order_statistics(df, {c: sorted(set(ks)) for c, ks in wanted.items()}) if wanted else {}
    out: dict[str, dict[str, float | None]] = {}
    for c in columns:
        out[c] = {}
        for name in ("q1", "median", "q3"):
            if name not in plans[c]:
                out[c][name] = None
                continue
            lo, hi, frac = plans[c][name]
            a, b = stats[(c, lo)], stats[(c, hi)]
            out[c][name] = float(a) + frac * (float(b) - float(a))
    return out


def top_values(df: DataFrame, columns: Sequence[str], top: int = 6) -> DataFrame:
    """Per column: its ``top`` commonest non-NULL values, '(Other)' and 'nulls'.

    Ties go to the smaller value in byte order. Values are counted with one
    aggregation over (column, value); only those counts reach the window.
    """
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in columns]
    counts = (
        df.select(F.inline(F.array(*pairs)))
        .groupBy("column_name", "v")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    order = Window.partitionBy("column_name").orderBy(F.col("n").desc(), F.col("v").asc())
    ranked = counts.where(F.col("v").isNotNull()).withColumn("pos", F.row_number().over(order))
    kept = ranked.where(F.col("pos") <= top).select(
        "column_name", F.col("v").alias("statistic"), F.col("n").cast("double").alias("value"), "pos"
    )
    other = (
        ranked.where(F.col("pos") > top)
        .groupBy("column_name")
        .agg(F.sum("n").cast("double").alias("value"))
        .select("column_name", F.lit("(Other)").alias("statistic"), "value", F.lit(top + 1).alias("pos"))
    )
    nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    null_rows = per_column_rows(nulls, list(columns), "value").select(
        "column_name",
        F.lit("nulls").alias("statistic"),
        F.col("value").cast("double").alias("value"),
        F.lit(top + 2).alias("pos"),
    )
    return kept.unionByName(other).unionByName(null_rows)
