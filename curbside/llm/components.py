"""Connected components of a link table, computed by joins and groupings alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.storage import new_run_dir, write_table


def _point_to_smallest(links: DataFrame) -> DataFrame:
    """One round: neighbours of each node, then the node itself, are linked to its smallest neighbour."""
    both = links.union(links.select("b", "a")).toDF("node", "near")
    smallest = both.groupBy("node").agg(F.min("near").alias("low"))
    smallest = smallest.select("node", F.least("node", "low").alias("low"))
    large = both.join(smallest, "node").where("near > node").select(F.col("near").alias("a"), F.col("low").alias("b"))
    down = large.where("a != b").distinct()
    low = down.groupBy("a").agg(F.min("b").alias("low"))
    others = down.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return others.union(low).toDF("a", "b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node of its component: columns ``node``, ``root``.

    ``links`` has two columns of one integer type, in any order and with
    repeats; a link with a NULL end is no link. Alternating star contraction:
    the number of rounds grows with the logarithm of the longest path. Every
    round is a written table, so a lost executor repeats one round at most.
    An empty link table gives an empty result.
    """
    a, b = links.columns
    spark = links.sparkSession
    now = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    now = now.where(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b"))).distinct()
    now = write_table(now, new_run_dir(spark, "links"))
    state = None
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first()
        if mark == state or not mark[0]:
            return now.toDF("node", "root")
        state = mark
        now = write_table(_point_to_smallest(now), new_run_dir(spark, "links"))
