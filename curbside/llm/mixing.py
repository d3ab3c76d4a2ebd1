"""Mixing document sources to target weights along a training curriculum.

Each source has a weight that changes linearly over the training run. Its
integral is the source's share of all words taken; the share stops at a given
number of repeats, and what it cannot use goes to the others by weight. The
documents of a source are laid end to end in a fixed random order, which gives
each one a range of the source's cumulative words. Inverting the cumulative
demand turns that range into a position in training, and the documents are
range-sorted by it. Everything is native Spark; a source of any size is
summed in buckets, so no source is handled by a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.storage import new_run_dir, write_table

WORD = r"[^\x20\x09-\x0D]+"
# Weight at the start and at the end of training; sources take these in turn. The means are 3, 1 and 2.
SCHEDULES = ((4.0, 2.0), (0.5, 1.5), (1.5, 2.5))
SOURCE = ["known", "name"]


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, share: float, repeats: float, schedules: Sequence[tuple[float, float]]
) -> DataFrame:
    """Per source: its size, its target and its weight at the start and end of training.

    ``sizes`` has one row per source (``known``, ``name``, ``source_size``), so the windows over all
    rows see sources, not documents. With sources in the order in which they reach their cap, the level
    at which the uncapped ones share the rest is the largest of the levels at each place.
    """
    turn = (F.row_number().over(Window.orderBy(F.desc("known"), "name")) - 1) % len(schedules)
    starts, ends = (F.array(*[F.lit(float(s[i])) for s in schedules]) for i in (0, 1))
    weighted = sizes.withColumn("turn", turn.cast("int")).select(
        *SOURCE, "source_size", F.get(starts, "turn").alias("start"), F.get(ends, "turn").alias("end")
    )
    weighted = weighted.withColumn("weight", (F.col("start") + F.col("end")) / 2)
    weighted = weighted.withColumn("cap", F.lit(float(repeats)) * F.col("source_size"))
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.desc("known"), "name")
    capped = F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    wanted = F.lit(float(share)) * F.sum("source_size").over(everything)
    levels = weighted.withColumn("level", (wanted - capped) / rest)
    target = F.least("cap", F.max("level").over(everything) * F.col("weight"))
    return levels.select(*SOURCE, "source_size", target.alias("target"), "start", "end")


def _position(words: Column) -> Column:
    """When in training (0 to 1) a source's demand reaches ``words``: the inverse of the integrated schedule."""
    start, end = F.col("start"), F.col("end")
    area = F.try_divide(words, F.col("target")) * (start + end) / 2
    return F.try_divide(2 * area, start + F.sqrt(start * start + 2 * (end - start) * area))


def mix_sources(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    share: float = 1.5,
    repeats: float = 2.0,
    schedules: Sequence[tuple[float, float]] = SCHEDULES,
) -> DataFrame:
    """One row per document, sorted by training position: how many of its words the mix takes, and when.

    Columns: the id, ``size`` (words), ``source_size``, ``target`` (words wanted of its source), ``taken``
    (words the mix takes, repeats counted), ``passes`` (times the document occurs) and ``positions`` (of
    each occurrence, 0 to 1). The mix takes ``share`` times all words; no source or document is taken more
    than ``repeats`` times. A source's last occurrence is cut where its target is reached, so a source's
    ``taken`` adds up to its target but for rounding.

    NULL text has size 0 and is not taken. NULL sources form one source, after the others. Repeated rows
    are documents of their own. The order within a source depends on ids alone, so reruns agree. An empty
    table gives an empty result. Other columns are ignored.
    """
    spark = docs.sparkSession
    order = F.xxhash64("id")
    sized = docs.select(F.col(doc_id).alias("id"), F.col(source).alias("name"), word_count(text).alias("size"))
    sized = sized.withColumns({"known": F.col("name").isNotNull(), "name": F.coalesce("name", F.lit("")), "order": order})
    sized = sized.withColumn("bucket", F.shiftrightunsigned("order", 52))
    sized = write_table(sized, new_run_dir(spark, "sizes"))

    buckets = sized.groupBy(*SOURCE, "bucket").agg(F.sum("size").alias("words"))
    targets = source_targets(buckets.groupBy(*SOURCE).agg(F.sum("words").alias("source_size")), share, repeats, schedules)
    earlier = Window.partitionBy(*SOURCE).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = buckets.select(*SOURCE, "bucket", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    offsets = write_table(offsets.join(targets, SOURCE), new_run_dir(spark, "offsets"))

    within = Window.partitionBy(*SOURCE, "bucket").orderBy("order", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0)))
    placed = placed.join(offsets, [*SOURCE, "bucket"]).withColumn("begin", F.col("before") + F.col("inside"))

    goal = F.round("target").cast("long")
    begins = F.transform(F.sequence(F.lit(0), F.lit(max(0, -int(-repeats // 1) - 1))), lambda i: F.col("begin") + i * F.col("source_size"))
    begins = F.filter(begins, lambda b: (b < goal) & (F.col("size") > 0))
    taken = F.aggregate(begins, F.lit(0).cast("long"), lambda total, b: total + F.least(F.col("size"), goal - b))
    out = placed.select(
        F.col("id").alias(doc_id),
        "size",
        "source_size",
        "target",
        taken.alias("taken"),
        F.size(begins).alias("passes"),
        F.transform(begins, lambda b: _position(b + F.least(F.col("size"), goal - b) / 2)).alias("positions"),
    )
    return out.orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), doc_id)


def take_mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``docs`` as the mix orders them: each document once for every time it is taken, by training position.

    Documents that are not taken go; a document whose last occurrence is cut occurs whole. Ids are taken as
    unique; rows without an id stay out. All columns of ``docs`` are kept as they are.
    """
    mix = mix_sources(docs, doc_id, text, source)
    turns = mix.select(F.col(doc_id).alias("_mixed_id"), F.explode("positions").alias("_position"))
    joined = docs.join(turns, F.col(doc_id) == F.col("_mixed_id"))
    return joined.orderBy("_position", "_mixed_id").select(*[F.col(f"`{c}`") for c in docs.columns])
