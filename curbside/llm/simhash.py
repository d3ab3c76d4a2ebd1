"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Pairs are found by anchor points. The 64 bits form three blocks of 21 or 22
bits, and each block is seen as a point of the 23-bit space that the binary
Golay code covers with radius 3: every point has one codeword, its home,
within 3 bits. Take two fingerprints that differ in at most 4 bits.

- Either they agree on a whole block: they meet at that block's value.
- Or each block differs, and then at least two blocks differ in exactly one
  bit. In such a block one of the two has an even number of ones and the other
  an odd number, and the odd one lies within 3 + 1 bits of the even one's home.
  So even blocks go to their home and odd ones to every codeword within 4
  bits, and the two meet at a pair of codewords.

Fingerprints are compared only where they meet, each distinct one once however
many documents have it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from curbside.llm.arrow import Forest, group_starts, map_rows, pairs_within, text_bytes, whole_groups
from curbside.llm.components import connected_components
from curbside.llm.groups import CELL, comparable_groups
from curbside.storage import new_run_dir, write_table

SEED = 42
MOST_BITS = 4
BLOCKS = ((0, 21), (21, 21), (42, 22))  # first bit and width
GOLAY_GENERATOR = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
CODE_LENGTH, CHECK_BITS, RADIUS = 23, 11, 3
# Fingerprints of one meeting point that a task compares at once.
GROUP_LIMIT = 4096


def fingerprint(text: bytes, shingle: int) -> int:
    """The 64-bit SimHash of the lower-cased words of ``text``, as a signed integer; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, n: end + 1 + n))
    starts = [0, *[end + 1 for end in ends[:-1]]]
    ends = ends[shingle - 1 :] or ends[-1:]
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends)], dtype=">u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        block = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def _check_bits(points: np.ndarray) -> np.ndarray:
    """The remainder of each point divided by the generator: 0 for codewords, equal for equal offsets from the code."""
    rest = points.copy()
    for bit in range(CODE_LENGTH - 1, CHECK_BITS - 1, -1):
        rest ^= np.where(rest >> bit & 1, GOLAY_GENERATOR << (bit - CHECK_BITS), 0)
    return rest


@lru_cache(maxsize=1)
def _anchor_offsets() -> np.ndarray:
    """By check bits: what leads from a point to its home, then to the codewords one bit further out (-1: none)."""
    offsets = np.full((1 << CHECK_BITS, 1 + (CODE_LENGTH - RADIUS) // (RADIUS + 1)), -1, dtype=np.int64)
    found = np.zeros(1 << CHECK_BITS, dtype=np.int64)
    for weight in range(RADIUS + 2):
        errors = np.array([sum(1 << b for b in bits) for bits in combinations(range(CODE_LENGTH), weight)], dtype=np.int64)
        for check, error in zip(_check_bits(errors), errors):
            offsets[check, found[check]] = error
            found[check] += 1
    return offsets


def _anchors(block: np.ndarray) -> np.ndarray:
    """For each value of a block its anchors, -1 in unused places: one if it has an even number of ones, else up to six."""
    offsets = _anchor_offsets()[_check_bits(block)]
    offsets[np.bitwise_count(block) % 2 == 0, 1:] = -1
    return np.where(offsets < 0, -1, block[:, None] ^ offsets)


def _meeting_points(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row positions and the numbers of the points where each fingerprint meets others."""
    bits = fingerprints.view(np.uint64)
    blocks = [(bits >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in BLOCKS]
    rows, points = [np.arange(len(bits))] * 3, [(k << 46) | block for k, block in enumerate(blocks)]
    anchors = [_anchors(block) for block in blocks]
    for k, (a, b) in enumerate(((0, 1), (0, 2), (1, 2)), start=3):
        first, second = anchors[a][:, :, None], anchors[b][:, None, :]
        row, i, j = np.nonzero((first >= 0) & (second >= 0))
        rows.append(row)
        points.append((k << 46) | first[row, i, 0] << 23 | second[row, 0, j])
    return np.concatenate(rows), np.concatenate(points)


def _replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch.column(0).to_numpy()
        rows, points = _meeting_points(fingerprints)
        yield pa.RecordBatch.from_arrays([pa.array(points), pa.array(fingerprints[rows])], names=["point", "fingerprint"])


def linked_fingerprints(fingerprints: DataFrame, most_bits: int, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """Links ``a``, ``b`` that connect exactly the distinct ``fingerprint`` values with at most ``most_bits`` different bits.

    Where many close fingerprints meet, each gets one link to the smallest it reaches there, not one to each.
    """
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"most_bits must lie between 0 and {MOST_BITS}")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["point", *CELL]):
            values = table.column("fingerprint").to_numpy()
            forest = Forest(len(values))
            for a, b in pairs_within(group_starts(table, ["point", *CELL])):
                near = np.bitwise_count((values[a] ^ values[b]).view(np.uint64)) <= most_bits
                forest.link(a[near], b[near])
            label = forest.smallest()
            linked = np.flatnonzero(label != np.arange(len(values)))
            yield pa.RecordBatch.from_arrays([pa.array(values[linked]), pa.array(values[label[linked]])], names=["a", "b"])

    points = fingerprints.select("fingerprint").mapInArrow(_replicate, "point long, fingerprint long")
    dealt = comparable_groups(points, ["point"], "fingerprint", group_limit)
    return dealt.select("point", *CELL, "fingerprint").mapInArrow(compare, "a long, b long")


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4, most_bits: int = MOST_BITS
) -> DataFrame:
    """Per document its ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id reachable over links.

    Documents link when their fingerprints differ in at most ``most_bits`` bits. Words are runs of characters
    other than ASCII white space, lower-cased in A-Z; fewer words than ``shingle`` make one shingle. NULL and
    blank texts have fingerprint zero and are linked like others. A component whose ids are all NULL has NULL
    as its id. Repeated rows come out repeated; an empty table gives an empty result; other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(doc_id).alias("id"), text_bytes(docs, text).alias("content"))
    prints = map_rows(texts, lambda content: (fingerprint(content, shingle),), "fingerprint long")
    prints = write_table(prints, new_run_dir(spark, "fingerprints"))
    distinct = write_table(prints.groupBy("fingerprint").agg(F.min("id").alias("first")), new_run_dir(spark, "fingerprints"))

    roots = connected_components(linked_fingerprints(distinct, most_bits)).select(F.col("node").alias("fingerprint"), "root")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    components = write_table(rooted.join(smallest, "root").select("fingerprint", "component_id"), new_run_dir(spark, "components"))
    return prints.join(components, "fingerprint").select(
        F.col("id").alias(doc_id), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def first_of_each_group(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4, most_bits: int = MOST_BITS, row_key: str | None = None
) -> DataFrame:
    """``docs`` with exactly one row of each group of near-duplicates: one with the smallest id, or without an id if none has one.

    ``row_key`` is a column that is different in each row; without one, the rows are numbered and written first.
    """
    if row_key is None:
        numbered = docs.withColumn("_row_key", F.monotonically_increasing_id())
        numbered = write_table(numbered, new_run_dir(docs.sparkSession, "numbered"))
        return first_of_each_group(numbered, doc_id, text, shingle, most_bits, "_row_key").drop("_row_key")
    order = F.struct(F.col(doc_id).isNull().alias("last"), F.col(doc_id).alias("id"), F.col(row_key).alias("key"))
    groups = near_duplicates(docs.select(order.alias("row"), F.col(text).alias("content")), "row", "content", shingle, most_bits)
    first = groups.where("row.key = component_id.key").select(F.col("row.key").alias("_first"))
    return docs.join(first, F.col(row_key) == F.col("_first"), "left_semi")
