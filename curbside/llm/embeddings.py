"""Near-duplicate embeddings: hyperplane sign hashing, exact cosines and connected components.

Several hash tables each put a vector into the bucket named by the signs of
its products with random hyperplanes. Vectors that share a bucket and a label
are compared twice: first by their signs in all tables, which are much shorter
than the vectors, then those with a likely partner by their exact cosine. A pair
that shares buckets in several tables is counted in the first of them only, so
links can be counted without listing pairs. Equal vectors are handled once, with
their number of copies.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.llm.arrow import Forest, group_starts, pairs_within, whole_groups
from curbside.llm.components import connected_components
from curbside.llm.groups import CELL, comparable_groups
from curbside.storage import new_run_dir, write_table

# 24 tables of 14 signs miss a pair of cosine 0.98 once in 170,000 times, closer pairs less often.
TABLES, SIGNS = 24, 14
SEED = 20_011
GROUP_LIMIT = 4096
KEYS = ["label", "size", "bucket", *CELL]


def comparable(vector: Column) -> Column:
    """Whether a vector has a direction: not NULL, not all zero, and every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit_rows(column: pa.Array, size: int) -> np.ndarray:
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _add_signs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each vector with its signs in every table, as one number a table."""
    for whole in batches:
        sizes = whole.column("size").to_numpy()
        for size in np.unique(sizes):
            batch = whole.filter(pa.array(sizes == size))
            planes = np.random.default_rng(SEED).standard_normal((size, TABLES * SIGNS))
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                signs = (_unit_rows(part.column("vector"), size) @ planes > 0).reshape(-1, TABLES, SIGNS)
                signs = (signs << np.arange(SIGNS)).sum(axis=2).astype(np.int16)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(list(signs))], names=[*part.schema.names, "signs"])


def most_differing_signs(least_cosine: float) -> float:
    """How many of all signs can differ at that cosine: eight standard deviations above the mean."""
    n, share = TABLES * SIGNS, math.acos(max(-1.0, min(1.0, least_cosine))) / math.pi
    return n * share + 8 * math.sqrt(n * share * (1 - share))


def _signs(table: pa.Table) -> np.ndarray:
    return table.column("signs").combine_chunks().flatten().to_numpy().reshape(-1, TABLES)


def _likely(most: float):
    """The members of each bucket that have another one there with at most ``most`` differing signs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, KEYS):
            signs = _signs(table)
            packed, likely = np.ascontiguousarray(signs).view(np.uint64), np.zeros(len(signs), dtype=bool)
            for left, right in pairs_within(group_starts(table, KEYS)):
                near = np.bitwise_count(packed[left] ^ packed[right]).sum(axis=1) <= most
                likely[left[near]] = likely[right[near]] = True
            yield from table.filter(pa.array(likely)).select(["bucket", "id"]).to_batches()

    return run


def _links(table: pa.Table, size: int, least: float) -> pa.RecordBatch:
    """For vectors of one length, sorted by bucket: how many others each links to, and the smallest id it reaches.

    A pair counts in the first hash table in which it shares a bucket. Where a large bucket was cut into
    parts, pairs within a part count where the part meets itself.
    """
    first = group_starts(table, KEYS)
    table = table.take(np.lexsort((table.column("id").to_numpy(), np.cumsum(first))))
    ids, copies, part, bucket, part_a, part_b = (
        table.column(c).to_numpy() for c in ("id", "copies", "part", "bucket", "part_a", "part_b")
    )
    unit = _unit_rows(table.column("vector").combine_chunks(), size)
    signs = _signs(table)
    links, forest = np.zeros(len(ids), dtype=np.int64), Forest(len(ids))
    for left, right in pairs_within(first):
        counts = (part_a[left] == part_b[left]) | (part[left] != part[right])
        counts &= (signs[left] == signs[right]).argmax(axis=1) == bucket[left] >> SIGNS
        left, right = left[counts], right[counts]
        near = np.einsum("ij,ij->i", unit[left], unit[right]) >= least
        left, right = left[near], right[near]
        links[left] += copies[right]  # within one call no position occurs twice on a side
        links[right] += copies[left]
        forest.link(left, right)
    linked = np.flatnonzero(links)
    reached = ids[forest.smallest()[linked]]
    return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(reached), pa.array(links[linked])], names=["a", "b", "links"])


def _compare(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, KEYS, 8192):
            sizes = table.column("size").to_numpy()
            for size in np.unique(sizes):
                yield _links(table.filter(pa.array(sizes == size)), size, least)

    return run


def near_duplicate_vectors(
    vectors: DataFrame,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    label: str = "label",
    least_cosine: float = 0.98,
    group_limit: int = GROUP_LIMIT,
) -> DataFrame:
    """Per vector: ``n_links``, ``component_id`` (the smallest id reachable) and ``kept`` (it is that one).

    Vectors link when they have the same label and length and a cosine of at least ``least_cosine``, computed
    in double precision. Vectors without a label or a direction (NULL, zero, NULL or non-finite components)
    link with nothing. Repeated rows count as copies of their vector. Ids and labels are integers; a vector
    without an id takes no part in links and has a NULL component. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    given = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(embedding).alias("vector"))
    usable = given.where(comparable(F.col("vector")) & F.col("label").isNotNull() & F.col("id").isNotNull())
    alike = usable.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    kind = vectors.schema[embedding].dataType.simpleString()
    alike = alike.select("label", F.size("vector").alias("size"), "id", "copies", "vector")
    alike = alike.mapInArrow(_add_signs, f"label long, size int, id long, copies long, vector {kind}, signs array<smallint>")
    alike = write_table(alike, new_run_dir(spark, "vectors"))

    buckets = alike.select("label", "size", "id", "signs", F.posexplode("signs").alias("table", "sign"))
    buckets = buckets.select("label", "size", (F.col("table") * F.lit(1 << SIGNS) + F.col("sign")).alias("bucket"), "id", "signs")
    likely = comparable_groups(buckets, KEYS[:3], "id", group_limit).mapInArrow(
        _likely(most_differing_signs(least_cosine)), "bucket int, id long"
    )
    likely = write_table(likely.distinct(), new_run_dir(spark, "likely-vectors"))
    dealt = comparable_groups(likely.join(alike, "id"), KEYS[:3], "id", group_limit)
    found = write_table(dealt.mapInArrow(_compare(least_cosine), "a long, b long, links long"), new_run_dir(spark, "vector-links"))

    roots = connected_components(found.select("a", "b")).select(F.col("node").alias("id"), "root")
    links = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    groups = alike.join(links, "id", "left").join(roots, "id", "left").select(
        "label",
        "vector",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("root", "id").alias("component_id"),
    )
    result = given.join(groups, ["label", "vector"], "left").select(
        F.col("id").alias(vec_id),
        F.when(F.col("id").isNotNull(), F.col("n_links")).alias("n_links"),
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"),
    )
    return result.select(
        vec_id, F.coalesce("n_links", F.lit(0)).alias("n_links"), "component_id", F.coalesce(F.col(vec_id) == F.col("component_id"), F.lit(False)).alias("kept")
    )
