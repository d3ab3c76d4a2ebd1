"""Comparing the rows of a group when one group may hold a large share of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.storage import new_run_dir, write_table

CELL = ("part_a", "part_b")


def deal_out(rows: DataFrame, keys: Sequence[str], member: str, limit: int) -> DataFrame:
    """``rows``, with those of large groups repeated so that a task never needs a whole group at once.

    A group of more than ``limit`` rows is cut into parts of about that size by a hash of ``member``, and each
    row goes to every pair of parts that has its own. So any two rows of a group share a pair of parts, and no
    row is left out. Adds ``part`` (the row's part) and ``part_a``, ``part_b`` (the pair). The table of large
    groups has one row for each; Spark broadcasts it only if its stored size allows.
    """
    keys = list(keys)
    large = rows.groupBy(*keys).count().where(F.col("count") > limit)
    large = large.select(*keys, F.ceil(F.col("count") / F.lit(limit)).cast("int").alias("parts"))
    large = write_table(large, new_run_dir(rows.sparkSession, "large-groups"))
    parts = F.coalesce(F.col("parts"), F.lit(1))
    return (
        rows.join(large, keys, "left")
        .withColumn("part", F.pmod(F.xxhash64(member), parts).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .withColumn("part_a", F.least("part", "other"))
        .withColumn("part_b", F.greatest("part", "other"))
        .drop("parts", "other")
    )


def side_by_side(dealt: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows from ``deal_out`` with those to compare in one task, one after the other."""
    return dealt.repartition(*keys, *CELL).sortWithinPartitions(*keys, *CELL)


def comparable_groups(rows: DataFrame, keys: Sequence[str], member: str, limit: int) -> DataFrame:
    return side_by_side(deal_out(rows, keys, member, limit), keys)
