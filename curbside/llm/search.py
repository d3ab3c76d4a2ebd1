"""Ranked lexical search for a batch of items by walking two trees at once, one over items and one over documents.

Items and documents are sparse vectors over the terms of the items: an item has
its terms' weights, a document has what its term counts are worth. The score of
a pair is their product. A node of either tree holds the largest value of each
coordinate below it, so the product of two nodes is a bound for all pairs of
their items and documents. If it is below the weakest score among the results
that these items have so far, the whole batch of pairs is left out, and no
result can be missed.

All numbers are integers, so ranks do not depend on the order of additions.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from curbside.llm.arrow import text_bytes
from curbside.storage import new_run_dir, write_table

RESULTS = 20
# Each byte of a term as itself, lower-cased; all others become spaces. Bytes above 127 belong to letters.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
FAN_OUT = 8
DENSE = 1 << 21  # numbers in the matrix of the documents compared at once
ITEM_BYTES = 1 << 18  # text of the items searched for at once, about
FIRST_DOCUMENTS = 20_000  # searched before the others, about
TEXTS_AT_ONCE = 500
EXACT = 1 << 53  # integers up to here are exact as doubles


def terms_of(content: bytes) -> list[bytes]:
    """Maximal runs of ASCII letters, digits and characters outside ASCII, lower-cased in A-Z."""
    return content.translate(TERM_BYTES).split()


def count_terms(docs: DataFrame, known: Sequence[bytes]) -> DataFrame:
    """Per document its number of terms ``n`` and, for the ``known`` terms in it, their numbers and counts."""
    number = {term: i for i, term in enumerate(known)}
    numbers = pa.list_(pa.int64())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(at, TEXTS_AT_ONCE)
                n, found = [], []
                for content in batch.column("content").to_pylist():
                    terms = terms_of(content)
                    n.append(len(terms))
                    found.append(Counter(i for i in map(number.get, terms) if i is not None))
                columns = [batch.column("id"), pa.array(n), pa.array(map(list, found), numbers), pa.array([list(f.values()) for f in found], numbers)]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "n", "terms", "times"])

    return docs.mapInArrow(run, "id long, n long, terms array<long>, times array<long>").where("n > 0")


class Level:
    """Nodes over groups of neighbours of the finer level ``below``.

    ``values`` has a row for each coordinate and a column for each node, with the largest value below it.
    """

    def __init__(self, values: np.ndarray, below: Level | None = None):
        self.values, self.below = values, below

    @classmethod
    def over(cls, values: np.ndarray, levels: int) -> Level:
        level = cls(values)
        for _ in range(levels):
            coordinates, n = level.values.shape
            padded = np.pad(level.values, ((0, 0), (0, -n % FAN_OUT)))
            level = cls(padded.reshape(coordinates, -1, FAN_OUT).max(axis=2), level)
        return level

    def __len__(self) -> int:
        return self.values.shape[1]

    def children(self, nodes: np.ndarray) -> np.ndarray:
        below = (nodes[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
        return below[below < len(self.below)]


def similar_beside(values: np.ndarray) -> np.ndarray:
    """An order of columns in which those with the same largest coordinates are neighbours."""
    first = values.argmax(axis=0)
    rest = values.copy()
    rest[first, np.arange(len(first))] = 0
    return np.lexsort((rest.argmax(axis=0), first))


class ItemTree:
    """The items with their best documents so far."""

    def __init__(self, items: np.ndarray, ids: np.ndarray, results: int, least: np.ndarray):
        order = similar_beside(items)
        self.ids, self.results = ids[order], results
        self.score = np.zeros((len(ids), results), dtype=np.int64)
        self.doc = np.zeros((len(ids), results), dtype=np.int64)
        self.least = np.maximum(least[order], 1)  # what a document must score to be a result
        self.levels = 0
        while FAN_OUT**self.levels < len(ids):
            self.levels += 1
        level, self.nodes = Level.over(items[:, order], self.levels), []
        while level is not None:  # of each node only the coordinates that it has
            self.nodes.append([(terms := np.flatnonzero(node), node[terms]) for node in level.values.T])
            level = level.below

    def search(self, docs: np.ndarray, ids: np.ndarray) -> None:
        """Walk both trees from their roots, a level of each at a time."""
        order = similar_beside(docs)
        top = Level.over(docs[:, order], self.levels)
        self._walk(0, 0, top, np.arange(len(top)), ids[order])

    def _walk(self, depth: int, node: int, level: Level, docs: np.ndarray, ids: np.ndarray) -> None:
        terms, weights = self.nodes[depth][node]
        most = weights @ level.values[terms[:, None], docs]
        width = FAN_OUT ** (self.levels - depth)
        near = most >= self.least[node * width : (node + 1) * width].min()
        if not near.any():
            return
        if depth == self.levels:
            self._take(node, most[near].astype(np.int64), ids[docs[near]])
            return
        docs = level.children(docs[near])
        for child in range(node * FAN_OUT, min((node + 1) * FAN_OUT, len(self.nodes[depth + 1]))):
            self._walk(depth + 1, child, level.below, docs, ids)

    def _take(self, item: int, score: np.ndarray, doc: np.ndarray) -> None:
        score, doc = np.append(self.score[item], score), np.append(self.doc[item], doc)
        best = np.lexsort((doc, -score))[: self.results]
        self.score[item], self.doc[item] = score[best], doc[best]
        self.least[item] = max(self.least[item], self.score[item, -1])

    def found(self) -> pa.RecordBatch:
        item, place = np.nonzero(self.score)
        columns = [self.ids[item], self.doc[item, place], self.score[item, place]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["item_id", "doc_id", "score"])


def _search(items: np.ndarray, ids: np.ndarray, results: int, least: np.ndarray, n_docs: int, n_terms: int):
    """The best documents of a task for each item, from their term counts. ``items`` has a row for each term."""
    at_once = max(FAN_OUT, DENSE // len(items))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = ItemTree(items, ids, results, least)
        for whole in batches:
            for at in range(0, whole.num_rows, at_once):
                batch = whole.slice(at, at_once)
                terms, times = batch.column("terms"), batch.column("times").flatten().to_numpy()
                row = np.repeat(np.arange(len(terms)), terms.value_lengths().to_numpy())
                length = 75 + 25 * batch.column("n").to_numpy() * n_docs // n_terms
                docs = np.zeros((len(items), len(terms)), dtype=items.dtype)
                docs[terms.flatten().to_numpy(), row] = 1_000_000_000 * times // (1000 * times + 12 * length[row])
                tree.search(docs, batch.column("id").to_numpy())
        yield tree.found()

    return run


def _search_block(docs: DataFrame, items: list[Row], results: int) -> DataFrame:
    """The best documents of each task for a block of items, given as ``id`` and ``content``."""
    spark = docs.sparkSession
    counts = [Counter(terms_of(item.content)) for item in items]
    known = sorted(set().union(*counts))
    counted = write_table(count_terms(docs, known), new_run_dir(spark, "term-counts"))
    n_docs, n_terms = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # a row for each known term at most

    matrix = np.zeros((max(1, len(known)), len(items)), dtype=np.int64)
    weight = np.array([np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holding.get(i, 0) + 1))) for i in range(len(known))], dtype=np.int64)
    number = {term: i for i, term in enumerate(known)}
    for item, count in zip(matrix.T, counts):
        for term, times in count.items():
            item[number[term]] = times * weight[number[term]]
    ids = np.array([item.id for item in items])
    if matrix.sum(axis=0).max() * 1_000_000 < EXACT:
        matrix = matrix.astype(np.float64)  # multiplied faster, and as exactly

    def search(rows: DataFrame, least: np.ndarray) -> DataFrame:
        find = _search(matrix, ids, results, least, n_docs, n_terms)
        return rows.where("id IS NOT NULL AND size(terms) > 0").select("id", "n", "terms", "times").mapInArrow(find, "item_id long, doc_id long, score long")

    # What the weakest result scores among some documents, any result must score among all.
    some = counted.where(F.pmod(F.xxhash64("id"), F.lit(max(1, n_docs // FIRST_DOCUMENTS))) == 0)
    last = _best(search(some, np.zeros(len(ids), dtype=np.int64)), results).where(F.col("rank") == results)
    known_least = dict(last.select("item_id", "score").collect())
    return search(counted, np.array([known_least.get(i, 0) for i in ids.tolist()], dtype=np.int64))


def _best(found: DataFrame, results: int) -> DataFrame:
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= results)


def search_documents(
    docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text",
    results: int = RESULTS, item_bytes: int = ITEM_BYTES,
) -> DataFrame:
    """The documents that match each item best: ``item_id``, ``rank`` (from 1), ``doc_id``, ``score``.

    Terms are runs of letters, digits and characters outside ASCII. A term weighs more the fewer documents have
    it, and further occurrences in a document add less and less, the less so the shorter the document. An item's
    repeated terms count each time. Only scores above 0 make a result; equal scores rank by ``doc_id``.

    Ids are integers. A document without an id counts in the statistics but is no result; an item without an id
    is not searched for. NULL and empty texts have no terms. Of repeated rows every copy is a result, and a
    repeated item is searched for once. Empty tables give an empty result; other columns are ignored. Items are
    searched for in blocks of about ``item_bytes`` of text, each in its own pass over the documents.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), text_bytes(docs, text).alias("content"))
    asked = items.select(F.col(item_id).cast("long").alias("id"), text_bytes(items, text).alias("content")).where("id IS NOT NULL")
    asked = asked.groupBy("id").agg(F.min("content").alias("content"))
    size = asked.agg(F.coalesce(F.sum(F.length("content")), F.lit(0))).first()[0]
    n_blocks = size // item_bytes + 1
    found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for block in range(n_blocks):
        rows = asked.where(F.pmod(F.xxhash64("id"), F.lit(n_blocks)) == block).collect()
        if rows:
            found = found.union(_search_block(texts, rows, results))
    return _best(found, results).select("item_id", "rank", "doc_id", "score")
