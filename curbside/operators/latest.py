"""Keep one row per key, chosen by an explicit order.

Rows are shuffled by key first and sorted after that. Left to itself, Spark sorts
each input split before the shuffle too, to drop rows there that cannot be
first. With a few rows per key that drops next to nothing, and a task holds
a whole split in memory for it.

A task sorts its whole partition, so large tables need many partitions however
few the session sets. Adaptive execution joins those that turn out small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Partitions at least. Beyond 200, Spark by default sorts rows by partition before it sends them.
PARTITIONS = 200


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key group under ``order``; ties beyond it are arbitrary."""
    w = Window.partitionBy(*keys).orderBy(*order)
    partitions = max(PARTITIONS, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    dealt = df.hint("rebalance", partitions, *[F.col(k) for k in keys])
    return dealt.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")
