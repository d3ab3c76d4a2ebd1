"""Outcome counts and ratios per grouping key.

A count is NULL, not 0, when a group has no request with that outcome, and a
ratio over a NULL count is NULL: a slot that never saw a cancellation has no
cancellation ratio. Requests with a NULL status count in no outcome column.
NULL keys form their own group.

All counts are conditional sums in one aggregation, so Spark combines them
map-side and shuffles one partial row per key and task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.functions.labels import CANCELLED, COMPLETED, NO_CARS
from curbside.functions.ratios import ratio_columns

OUTCOME_COLUMNS = {"completed": COMPLETED, "cancelled": CANCELLED, "no_cars": NO_CARS}


def weight_of(weight: str | None) -> Column:
    """Rows count 1 each, or by a count column when the input is pre-aggregated."""
    return F.lit(1) if weight is None else F.col(weight)


def request_count(weight: str | None = None) -> Column:
    """Number of requests: rows, or the sum of a pre-aggregated count column."""
    return F.count(F.lit(1)) if weight is None else F.sum(weight).cast("bigint")


def outcome_aggs(status: str = "status", fill_zero: bool = False, weight: str | None = None) -> list[Column]:
    """Conditional counts ``completed``, ``cancelled``, ``no_cars`` of a status column."""
    aggs = []
    for name, label in OUTCOME_COLUMNS.items():
        hit = F.when(F.col(status) == F.lit(label), weight_of(weight))
        total = F.sum(hit) if not fill_zero else F.coalesce(F.sum(hit), F.lit(0))
        aggs.append(total.cast("bigint").alias(name))
    return aggs


def outcome_counts(
    df: DataFrame, keys: Sequence[str], fill_zero: bool = False, weight: str | None = None
) -> DataFrame:
    """Per key combination: completed, cancelled and no-car requests."""
    return df.groupBy(*keys).agg(*outcome_aggs(fill_zero=fill_zero, weight=weight))


def with_ratios(counts: DataFrame) -> DataFrame:
    """Add cancel_ratio and no_cars_ratio to a frame of outcome counts."""
    return counts.withColumns(ratio_columns())


def outcome_ratios(df: DataFrame, keys: Sequence[str], weight: str | None = None) -> DataFrame:
    """Per key combination: outcome counts and both ratios."""
    return with_ratios(outcome_counts(df, keys, weight=weight))


def status_totals(df: DataFrame, weight: str | None = None) -> DataFrame:
    """Requests per non-NULL status."""
    return (
        df.where(F.col("status").isNotNull())
        .groupBy("status")
        .agg(request_count(weight).alias("requests"))
    )


def success_percentage(df: DataFrame, weight: str | None = None) -> DataFrame:
    """100 * completed / requests with a status; 0.0 when none completed, NULL when no status."""
    w = weight_of(weight)
    completed = F.coalesce(F.sum(F.when(F.col("status") == F.lit(COMPLETED), w)), F.lit(0))
    with_status = F.coalesce(F.sum(F.when(F.col("status").isNotNull(), w)), F.lit(0))
    pct = F.when(with_status > 0, completed.cast("double") * F.lit(100.0) / with_status.cast("double"))
    return df.agg(pct.alias("success_pct"))


def slot_rank_frequency(df: DataFrame, slot: str = "req_slot", weight: str | None = None) -> DataFrame:
    """Requests per non-NULL slot, ranked busiest first; ties share the mean position.

    The window runs over at most one row per slot, after aggregation.
    """
    counts = df.where(F.col(slot).isNotNull()).groupBy(slot).agg(request_count(weight).alias("requests"))
    by_count = Window.orderBy(F.col("requests").desc())
    tied = Window.orderBy(F.col("requests").desc()).rangeBetween(0, 0)
    mean_rank = F.rank().over(by_count) + (F.count(F.lit(1)).over(tied) - F.lit(1)) / F.lit(2.0)
    return (
        counts.withColumn("rank", mean_rank.cast("double"))
        .orderBy(F.col("requests").desc(), F.col(slot).asc())
    )


def grouping_set_outcomes(df: DataFrame) -> DataFrame:
    """Outcome counts per (pickup, slot), per pickup and overall, in one table.

    One aggregation with grouping sets; ``grouping_id`` names the level, so a
    NULL pickup group is never confused with a subtotal row.
    """
    aggs = [F.count(F.lit(1)).alias("requests"), *outcome_aggs(fill_zero=True)]
    grouped = df.rollup("pickup_point", "req_slot").agg(*aggs, F.grouping_id().alias("_gid"))
    level = (
        F.when(F.col("_gid") == 0, F.lit("pickup_slot"))
        .when(F.col("_gid") == 1, F.lit("pickup"))
        .otherwise(F.lit("all"))
    )
    return grouped.select(
        level.alias("level"),
        "pickup_point",
        "req_slot",
        "requests",
        "completed",
        "cancelled",
        "no_cars",
    )
