"""Removing long passages that occur elsewhere in the corpus, byte for byte.

A passage start is repeated if the string of ``LENGTH`` bytes from it occurs
at another place too. Sorting the suffixes at all bytes would show that; here
a small part of them is enough.

1. Each passage is assigned to the anchor in it: the ``GRAM`` bytes with the
   smallest hash, the first of equals. Equal passages have equal anchors, and
   neighbouring passages mostly share theirs, so a text has few. The starts
   that share an anchor are a run, and the bytes that they reach are its
   context.
2. A context that occurs twice repeats all its starts. One whose anchor has
   no other context repeats none. Contexts are equal if their hash and that of
   their anchor are, 128 bits of two kinds.
3. What is left are anchors with several contexts. For these, the bytes from
   the anchor on and the bytes before it, read backwards, are sorted as
   suffixes. Two are compared by prefix hashes: a binary search finds how far
   they agree. The passage that begins ``l`` bytes before the anchor is
   repeated if another context shares ``l`` bytes before it and ``LENGTH - l``
   from it on, which means that both are neighbours in both orders.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from curbside.llm.arrow import group_starts, map_rows, text_bytes, whole_groups
from curbside.llm.groups import CELL, deal_out, side_by_side
from curbside.storage import new_run_dir, write_table

LENGTH, GRAM = 400, 64
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
GROUP_LIMIT = 4096
ROWS = 200


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(n - 1, base)]))


def _gram_hashes(data: np.ndarray, gram: int) -> np.ndarray:
    """The hash of the ``gram`` bytes at each place: differences of prefix polynomial hashes, shifted to a common power."""
    n = len(data)
    prefix = np.concatenate([[np.uint64(0)], np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(BASE, n))])
    hashes = (prefix[gram:] - prefix[:-gram]) * _powers(INVERSE, n - gram + 1)
    hashes ^= hashes >> np.uint64(31)
    hashes *= BASE
    return hashes ^ (hashes >> np.uint64(29))


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of the ``width`` values from each place on: ends of blocks joined with starts of the next."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    from_start = np.minimum.accumulate(blocks, axis=1).ravel()
    to_end = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(to_end[:n], from_start[width - 1 : width - 1 + n])


def runs(content: bytes, length: int, gram: int) -> Iterator[tuple[int, int, int, int]]:
    """Anchor hash, anchor place, first and last passage start, for each run of starts that share an anchor."""
    if len(content) < length:
        return
    width = length - gram + 1
    hashes = _gram_hashes(np.frombuffer(content, dtype=np.uint8), gram)
    lowest = _window_minimum(hashes, width)
    change = np.flatnonzero(lowest[1:] != lowest[:-1])
    firsts, lasts = [0, *(change + 1).tolist()], [*change.tolist(), len(lowest) - 1]
    for first, last in zip(firsts, lasts):
        low = lowest[first]
        for anchor in (first + np.flatnonzero(hashes[first : last + width] == low)).tolist():
            yield int(low.astype(np.int64)), anchor, first, min(last, anchor)
            first = anchor + 1
            if first > last:
                break


def _find_runs(length: int, gram: int):
    names = ["key", "anchor", "place", "first", "last", "context"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS):
                found = [
                    (key, *r, xxh3_64_intdigest(content[r[2] : r[3] + length]) - (1 << 63))
                    for key, content in zip(*[c.to_pylist() for c in whole.slice(at, ROWS).columns])
                    for r in runs(content, length, gram)
                ]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names=names)

    return run


def _agreement(hashes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many leading bytes rows ``a`` and ``b`` have in common, by binary search over their prefix hashes."""
    low, high = np.zeros(len(a), dtype=np.int64), np.full(len(a), hashes.shape[1] - 1)
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = hashes[a, middle] == hashes[b, middle]
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def suffix_order(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted order of the rows of ``symbols``, and how far each agrees with the one before it (-1 for the first).

    Merge sort over all rows at once: in each round every row finds its place in the neighbouring block by
    binary search. Rows are compared by prefix hashes; the result is verified on the symbols themselves.
    """
    n, width = symbols.shape
    powers = _powers(BASE, width)
    hashes = np.concatenate([np.zeros((n, 1), dtype=np.uint64), np.cumsum(symbols * powers, axis=1, dtype=np.uint64)], axis=1)
    ended = np.concatenate([symbols, np.zeros((n, 1), dtype=symbols.dtype)], axis=1)

    def before(a: np.ndarray, b: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
        at = _agreement(hashes, a, b)
        return np.where(at == width, or_equal, ended[a, at] < ended[b, at])

    order, block = np.arange(n), 1
    while block < n:
        place = np.arange(n)
        is_right = place // block % 2 == 1
        other = np.where(is_right, place // block - 1, place // block + 1) * block
        low, high = np.minimum(other, n), np.minimum(other + block, n)
        begin = low.copy()
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            # Of equal rows, those of the left block come first.
            less = before(order[middle], order[open_], is_right[open_])
            low[open_] = np.where(less, middle + 1, low[open_])
            high[open_] = np.where(less, high[open_], middle)
        merged = np.empty(n, dtype=np.int64)
        merged[place // (2 * block) * 2 * block + place % block + low - begin] = order
        order, block = merged, 2 * block

    differ = ended[order[1:]] != ended[order[:-1]]
    differ[:, -1] = True
    agree = differ.argmax(axis=1)
    if (agree != _agreement(hashes, order[1:], order[:-1])).any():  # hashes collided: sort the symbols instead
        order = np.lexsort(symbols.T[::-1])
        differ = ended[order[1:]] != ended[order[:-1]]
        differ[:, -1] = True
        agree = differ.argmax(axis=1)
    return order, np.append(-1, agree)


def _symbols(parts: list[bytes], width: int) -> np.ndarray:
    """The bytes of each part plus one, padded with zeros."""
    out = np.zeros((len(parts), width), dtype=np.uint64)
    for row, part in zip(out, parts):
        row[: len(part)] = np.frombuffer(part, dtype=np.uint8)
        row[: len(part)] += np.uint64(1)
    return out


def repeated_starts(contexts: list[bytes], offsets: np.ndarray, group: np.ndarray, length: int, gram: int) -> np.ndarray:
    """For each context and ``l``, whether the passage that begins ``l`` bytes before the anchor is in another context.

    ``offsets`` are the places of the anchors in their contexts; only contexts of one ``group`` are compared.
    """
    n, width = len(contexts), length - gram + 1
    after, after_agree = suffix_order(_symbols([c[o:] for c, o in zip(contexts, offsets)], length))
    ahead, ahead_agree = suffix_order(_symbols([c[:o][::-1] for c, o in zip(contexts, offsets)], width))
    nearest = offsets - (np.array([len(c) for c in contexts]) - length)
    repeated = np.zeros((n, width), dtype=bool)
    same_after, same_ahead = np.empty(n, dtype=np.int64), np.empty(n, dtype=np.int64)
    for l in range(width):
        here = np.flatnonzero((nearest <= l) & (l <= offsets))
        same_after[after] = np.cumsum(after_agree < length - l)
        same_ahead[ahead] = np.cumsum(ahead_agree < l)
        both = (group[here] * (n + 1) + same_after[here]) * (n + 1) + same_ahead[here]
        _, which, times = np.unique(both, return_inverse=True, return_counts=True)
        repeated[here, l] = times[which] > 1
    return repeated


def _compare(length: int, gram: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["anchor", *CELL], 2048):
            key, place, first = (table.column(c).to_numpy() for c in ("key", "place", "first"))
            group = np.cumsum(group_starts(table, ["anchor", *CELL]))
            repeated = repeated_starts(table.column("content").to_pylist(), place - first, group, length, gram)
            edges = np.diff(np.pad(repeated, ((0, 0), (1, 1))).astype(np.int8), axis=1)
            (row, begin), (_, end) = np.nonzero(edges == 1), np.nonzero(edges == -1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(key[row]), pa.array(place[row] - end + 1), pa.array(place[row] - begin)], names=["key", "first", "last"]
            )

    return run


def _cut_contexts(length: int):
    names = ["anchor", *CELL, "key", "place", "first", "content"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS):
                key, content, wanted = (c.to_pylist() for c in whole.slice(at, ROWS).columns)
                cut = [
                    (w["anchor"], w["part_a"], w["part_b"], k, w["place"], w["first"], c[w["first"] : w["last"] + length])
                    for k, c, ws in zip(key, content, wanted)
                    for w in ws
                ]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*cut)], names=names)

    return run


def remove_spans(content: bytes, starts: list[dict] | None, length: int, whole_characters: bool) -> tuple[bytes, int, int]:
    """What is left of ``content`` without the passages at ``starts``; how many bytes went, in how many spans."""
    spans: list[list[int]] = []
    for first, last in sorted((s["first"], s["last"]) for s in starts or ()):
        if spans and first <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], last + length)
        else:
            spans.append([first, last + length])
    kept, at = [], 0
    for begin, end in spans:
        while whole_characters and begin < end and content[begin] & 0xC0 == 0x80:
            begin += 1
        while whole_characters and begin < end < len(content) and content[end] & 0xC0 == 0x80:
            end -= 1
        kept.append(content[at:begin])
        at = end
    left = b"".join([*kept, content[at:]])
    return left, len(content) - len(left), len(spans)


def _key(doc_id: str, text: str) -> Column:
    """Names a document in joins, also where ids repeat: rows equal in id and text fare alike."""
    return F.xxhash64(doc_id, text)


def repeated_passages(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH, gram: int = GRAM, group_limit: int = GROUP_LIMIT
) -> DataFrame:
    """Ranges of places (``first`` to ``last``, per document ``key``) where a passage starts that occurs elsewhere too."""
    spark = docs.sparkSession
    texts = docs.select(_key(doc_id, text).alias("key"), F.col(text).cast("binary").alias("content")).where(F.length("content") >= length)
    schema = "key long, anchor long, place long, first long, last long, context long"
    found = write_table(texts.mapInArrow(_find_runs(length, gram), schema), new_run_dir(spark, "runs"))

    one = F.min(F.struct("key", "place", "first", "last")).alias("one")
    contexts = write_table(found.groupBy("anchor", "context").agg(F.count("*").alias("times"), one), new_run_dir(spark, "contexts"))
    often = contexts.where("times > 1").select("anchor", "context")
    everywhere = found.join(often, ["anchor", "context"], "left_semi").select("key", "first", "last")

    several = contexts.groupBy("anchor").count().where("count > 1").select("anchor")
    # A long text can have an anchor many times, so its contexts are dealt out by place too.
    unsure = contexts.join(several, "anchor").select("anchor", "one.*", F.xxhash64("one.key", "one.place").alias("own"))
    unsure = deal_out(write_table(unsure, new_run_dir(spark, "unsure")), ["anchor"], "own", group_limit)
    wanted = unsure.groupBy("key").agg(F.collect_list(F.struct("anchor", *CELL, "place", "first", "last")).alias("wanted"))
    cut = texts.join(wanted, "key").select("key", "content", "wanted")
    schema = "anchor long, part_a long, part_b long, key long, place long, first long, content binary"
    beside = side_by_side(cut.mapInArrow(_cut_contexts(length), schema), ["anchor"])
    somewhere = beside.mapInArrow(_compare(length, gram), "key long, first long, last long")
    return everywhere.union(somewhere)


def remove_repeated_passages(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH, whole_characters: bool = False
) -> DataFrame:
    """Per document the bytes of its text that occur nowhere else, and how much went.

    Every byte goes that lies in a string of ``length`` bytes which also starts elsewhere in the corpus, in the
    same document or another; overlaps count. ``whole_characters`` spares characters that a cut would split.
    Columns: ``row`` (a struct of all columns of ``docs`` but the text), ``kept`` (bytes), ``n_bytes``,
    ``n_removed`` and ``n_spans`` (maximal removed runs).

    NULL text counts as empty, and texts shorter than ``length`` stay whole. Of repeated rows every copy loses
    what it shares. An empty table gives an empty result.
    """
    starts = repeated_passages(docs, doc_id, text, length)
    starts = starts.groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("starts"))
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text]).alias("row")
    texts = docs.select(others, text_bytes(docs, text).alias("content"), _key(doc_id, text).alias("key"))
    texts = texts.join(starts, "key", "left").select("row", "content", "starts")

    def cut(content: bytes, places: list[dict] | None) -> tuple[bytes, int, int, int]:
        kept, removed, spans = remove_spans(content, places, length, whole_characters)
        return kept, len(content), removed, spans

    return map_rows(texts, cut, "kept binary, n_bytes long, n_removed long, n_spans long")


def drop_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """``docs`` with repeated passages cut from the text, at character borders. All rows and columns stay."""
    cut = remove_repeated_passages(docs, doc_id, text, length, whole_characters=True)
    return cut.select(
        *[F.col("kept").cast("string").alias(c) if c == text else F.col(f"row.`{c}`").alias(c) for c in docs.columns]
    )
