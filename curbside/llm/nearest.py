"""Nearest neighbours of vectors by vantage-point trees, one for each shard of the vectors.

A vantage-point tree halves its vectors by their distance to one of them, again
and again. By the triangle inequality, a part whose distances to that point lie
between ``low`` and ``high`` has nothing nearer to a query than ``low - d`` or
``d - high``, where ``d`` is the query's own distance to the point. Parts that
cannot improve a query's neighbours are left out.

A small tree over a sample of the vectors cuts the space into shards. Every
query is first searched in the shard around it, which gives it a radius, and
then in those shards that the radius reaches into. ``relaxation`` multiplies
the bounds, here and in the trees: at 1 the search is exact, above 1 it skips
parts that could hold a neighbour but hardly do.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside.llm.embeddings import comparable
from curbside.storage import new_run_dir, write_table

NEAREST = 10
RELAXATION = 1.0
SAMPLE = 1 << 19  # numbers in the vectors that the shards are laid out by, about
SAMPLED_IN_SHARD = 8  # of these in each shard, at least
SHARD_ROWS = 8192  # vectors that a tree holds, about
LEAF = 128
QUERIES_AT_ONCE = 256
ROUNDING = 1e-9  # relative error allowed for where distances only choose what to compare


def _rows(column: pa.Array) -> np.ndarray:
    """A list column of vectors of one length as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The Euclidean distance of each row of ``a`` to ``b``, a vector or as many rows."""
    return np.sqrt(((a - b) ** 2).sum(axis=1))


class VantageTree:
    """A tree over the rows of ``points``. A node is the number of a leaf, or a point with the ranges of both parts."""

    def __init__(self, points: np.ndarray, leaf: int):
        self.points, self.leaf = points, max(1, leaf)
        self.leaves: list[np.ndarray] = []
        self.root = self._halve(np.arange(len(points)))

    def _halve(self, rows: np.ndarray):
        if len(rows) <= self.leaf:
            self.leaves.append(rows)
            return len(self.leaves) - 1
        point = self.points[rows[0]]
        away = distances(self.points[rows], point)
        order, half = np.argsort(away, kind="stable"), len(rows) // 2
        inner, outer = away[order[:half]], away[order[half:]]
        # The outer part goes first: its first row is far from this point and makes a good next one.
        ranges = (inner[0], inner[-1]), (outer[0], outer[-1])
        return point, ranges, self._halve(rows[order[:half][::-1]]), self._halve(rows[order[half:][::-1]])

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """The leaf in whose region each point lies; the inner part ends where its farthest row is."""
        found = np.zeros(len(points), dtype=np.int64)
        open_ = [(self.root, np.arange(len(points)))]
        while open_:
            node, rows = open_.pop()
            if isinstance(node, int):
                found[rows] = node
            elif len(rows):
                point, ((_, border), _), inner, outer = node
                inside = distances(points[rows], point) <= border
                open_ += [(inner, rows[inside]), (outer, rows[~inside])]
        return found

    def within(self, points: np.ndarray, radius: np.ndarray, relaxation: float, whole_space: bool = False) -> Iterator[tuple[int, np.ndarray]]:
        """Each leaf with the points that may have something nearer than their ``radius`` in it.

        ``radius`` may shrink between steps. With ``whole_space`` a leaf stands for its region, not for its rows.
        """
        open_ = [(self.root, np.arange(len(points)), np.zeros(len(points)))]
        while open_:
            node, rows, least = open_.pop()
            reaches = least * relaxation <= radius[rows]
            rows, least = rows[reaches], least[reaches]
            if not len(rows):
                continue
            if isinstance(node, int):
                yield node, rows
                continue
            point, (inner, outer), *parts = node
            if whole_space:
                inner, outer = (0.0, inner[1]), (inner[1], np.inf)
            away = distances(points[rows], point)
            for part, (low, high) in zip(parts, (inner, outer)):
                open_.append((part, rows, np.maximum(least, np.maximum(low - away, away - high) - ROUNDING * away)))


class Neighbours:
    """The nearest vectors found so far for some queries, nearest first and of equals the smallest id."""

    def __init__(self, queries: np.ndarray, ids: np.ndarray, radius: np.ndarray, nearest: int):
        self.queries, self.ids, self.radius, self.nearest = queries, ids, radius.copy(), nearest
        self.norm = (queries**2).sum(axis=1)
        none = np.empty(0, dtype=np.int64)
        self.query, self.away, self.found = none, none.astype(np.float64), none

    def compare(self, who: np.ndarray, points: np.ndarray, norm: np.ndarray, ids: np.ndarray) -> None:
        """Take in ``points`` for the queries ``who``. Products tell which pairs are near enough to compute exactly."""
        about = self.norm[who, None] + norm - 2 * self.queries[who] @ points.T
        slack = ROUNDING * (self.norm[who, None] + norm)
        near = ~(about - slack > self.radius[who, None] ** 2) & (self.ids[who, None] != ids)
        query, point = np.nonzero(near)
        if not len(query):
            return
        query = who[query]
        away = distances(self.queries[query], points[point])
        ours = np.isin(self.query, who)
        query, away, found = (np.concatenate(x) for x in ((self.query[ours], query), (self.away[ours], away), (self.found[ours], ids[point])))
        order = np.lexsort((found, away, query))
        query, away, found = query[order], away[order], found[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        last = rank == self.nearest - 1
        self.radius[query[last]] = np.minimum(self.radius[query[last]], away[last])
        kept = rank < self.nearest
        self.query, self.away, self.found = (
            np.concatenate([old[~ours], new[kept]]) for old, new in ((self.query, query), (self.away, away), (self.found, found))
        )


def _search(nearest: int, relaxation: float):
    """Search sorted rows: of each shard first its vectors, without a radius, then the queries sent to it."""

    def tree_of(batches: list[pa.RecordBatch]) -> tuple:
        table = pa.Table.from_batches(batches).combine_chunks()
        points, ids = _rows(table.column("vector").chunk(0)), table.column("id").to_numpy()
        if len(np.unique(ids)) < len(ids):
            _, alike = np.unique(points, axis=0, return_inverse=True)
            _, once = np.unique(np.column_stack([ids, alike]), axis=0, return_index=True)
            points, ids = points[once], ids[once]
        return VantageTree(points, LEAF), points, (points**2).sum(axis=1), ids

    def answer(shard: tuple, batch: pa.RecordBatch) -> pa.RecordBatch:
        tree, points, norm, ids = shard
        asked = batch.column("id").to_numpy()
        best = Neighbours(_rows(batch.column("vector")), asked, batch.column("radius").to_numpy(), nearest)
        home = tree.leaf_of(best.queries)
        for leaf in np.unique(home):
            rows = tree.leaves[leaf]
            best.compare(np.flatnonzero(home == leaf), points[rows], norm[rows], ids[rows])
        for leaf, who in tree.within(best.queries, best.radius, relaxation):
            rows, who = tree.leaves[leaf], who[home[who] != leaf]
            best.compare(who, points[rows], norm[rows], ids[rows])
        columns = [pa.array(x) for x in (asked[best.query], best.found, best.away)]
        return pa.RecordBatch.from_arrays(columns, names=["query_id", "vec_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, shard = None, [], None
        for batch in batches:
            size, cell = (batch.column(c).to_numpy() for c in ("size", "cell"))
            asks = batch.column("radius").is_valid().to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(size) != 0) | (np.diff(cell) != 0) | (np.diff(asks.astype(int)) != 0)) + 1
            for begin, end in zip([0, *cuts], [*cuts, len(cell)]):
                part = batch.slice(begin, end - begin)
                if (size[begin], cell[begin]) != key:
                    key, held, shard = (size[begin], cell[begin]), [], None
                if not asks[begin]:
                    held.append(part)
                elif shard or held:
                    shard, held = shard or tree_of(held), []
                    for at in range(0, part.num_rows, QUERIES_AT_ONCE):
                        yield answer(shard, part.slice(at, QUERIES_AT_ONCE))

    return run


class Shards:
    """Where vectors lie and where queries have to look, by length of the vectors.

    A length without a layout has one shard. A shard with many vectors has several cells, and a checksum of the id
    deals them out. A query looks into all cells of a shard, but at first only into one, its home.
    """

    def __init__(self, layout: dict[int, VantageTree]):
        self.layout = defaultdict(lambda: VantageTree(np.empty((0, 0)), 1), layout)
        self.cells = defaultdict(lambda: np.ones(1, dtype=np.int64), {size: np.ones(len(t.leaves), dtype=np.int64) for size, t in layout.items()})

    def split(self, size: int, shard: int, cells: int) -> None:
        self.cells[size][shard] = cells

    def place(self, size: int, ids: np.ndarray, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The shard of each vector, and a cell in it."""
        shard = self.layout[size].leaf_of(points)
        spread = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
        return shard, spread.astype(np.int64) % self.cells[size][shard]

    def visits(self, size: int, ids: np.ndarray, points: np.ndarray, radius: np.ndarray, relaxation: float) -> Iterator[tuple[int, int, np.ndarray]]:
        """Shard and cell with the queries that have to look there, but for their home."""
        home, own = self.place(size, ids, points)
        for shard, who in self.layout[size].within(points, radius, relaxation, whole_space=True):
            for cell in range(self.cells[size][shard]):
                yield shard, cell, who[(home[who] != shard) | (own[who] != cell)]


def _by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        sizes = batch.column("size").to_numpy()
        for size in np.unique(sizes).tolist():
            yield size, batch.filter(pa.array(sizes == size))


CELL_BITS = 32  # a cell's number is its shard's times 2^32, plus its own


def _place(shards: Shards):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for size, batch in _by_length(batches):
            shard, cell = shards.place(size, batch.column("id").to_numpy(), _rows(batch.column("vector")))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array((shard << CELL_BITS) + cell)], names=[*batch.schema.names, "cell"])

    return run


def _visit(shards: Shards, relaxation: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for size, batch in _by_length(batches):
            ids, points, radius = batch.column("id").to_numpy(), _rows(batch.column("vector")), batch.column("radius").to_numpy()
            for shard, cell, who in shards.visits(size, ids, points, radius, relaxation):
                if len(who):
                    sent = batch.take(pa.array(who))
                    number = pa.array(np.full(len(who), (shard << CELL_BITS) + cell))
                    yield pa.RecordBatch.from_arrays([*sent.columns, number], names=[*batch.schema.names, "cell"])

    return run


def lay_out(vectors: DataFrame, sample: int, shard_rows: int) -> Shards:
    """Shards of about ``shard_rows`` vectors, by a tree over some of them for each length.

    These have about ``sample`` numbers in all. They only say where shards end; if they are too few for as many
    shards as are needed, shards have several cells.
    """
    counts = vectors.groupBy("size").count().where(F.col("count") > shard_rows).collect()
    layout = {}
    for size, n in counts:
        share = F.lit(round(min(1.0, sample / size / n) * 1_000_000))
        chosen = vectors.where((F.col("size") == size) & (F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share))
        points = np.array([r.vector for r in chosen.select("vector").collect()], dtype=np.float64).reshape(-1, size)
        layout[size] = VantageTree(points, max(SAMPLED_IN_SHARD, len(points) * shard_rows // n))
    return Shards(layout)


def nearest_vectors(
    vectors: DataFrame,
    queries: DataFrame,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    nearest: int = NEAREST,
    relaxation: float = RELAXATION,
    sample: int = SAMPLE,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """For each query its ``nearest`` vectors: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    The score is the Euclidean distance in double precision, nearest first; of equally near ones the smaller id
    comes first. Both tables have the columns ``vec_id`` (an integer) and ``embedding``. A vector with the
    query's own id is no neighbour of it. Vectors compare with those of their length. NULL and zero vectors, those
    with NULL or non-finite components and those without an id take no part. Copies under other ids are
    neighbours; a repeated row counts once, and an id asks for one vector. A query without neighbours has no row, so empty tables give an empty
    result; other columns are ignored.
    """
    spark = vectors.sparkSession

    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(vec_id).cast("long").alias("id"), F.size(embedding).alias("size"), F.col(embedding).cast("array<double>").alias("vector"))
        return rows.where(F.col("id").isNotNull() & comparable(F.col("vector")))

    kept = usable(vectors)
    asked = usable(queries).groupBy("id").agg(F.min(F.struct("size", "vector")).alias("one")).select("id", "one.*")
    shards = lay_out(kept, sample, shard_rows)
    schema = "id long, size int, vector array<double>, cell long"
    crowded = kept.mapInArrow(_place(shards), schema).groupBy("size", "cell").count().where(F.col("count") > 2 * shard_rows)
    for row in crowded.collect():  # one row for each shard at most
        shards.split(row.size, row.cell >> CELL_BITS, -(-row["count"] // shard_rows))
    placed = write_table(kept.mapInArrow(_place(shards), schema), new_run_dir(spark, "vector-shards"))

    def search(sent: DataFrame) -> DataFrame:
        rows = placed.withColumn("radius", F.lit(None).cast("double")).unionByName(sent)
        rows = rows.repartition("size", "cell").sortWithinPartitions("size", "cell", F.col("radius").asc_nulls_first())
        found = rows.mapInArrow(_search(nearest, relaxation), "query_id long, vec_id long, score double")
        return write_table(found, new_run_dir(spark, "vector-neighbours"))

    at_home = search(asked.mapInArrow(_place(shards), schema).withColumn("radius", F.lit(float("inf"))))
    known = at_home.groupBy(F.col("query_id").alias("id")).agg(F.max("score").alias("radius"), F.count("*").alias("found"))
    radius = F.when(F.col("found") >= nearest, F.col("radius")).otherwise(F.lit(float("inf")))
    asked = asked.join(known, "id", "left").select("id", "size", "vector", F.coalesce(radius, F.lit(float("inf"))).alias("radius"))
    elsewhere = search(asked.mapInArrow(_visit(shards, relaxation), "id long, size int, vector array<double>, radius double, cell long"))

    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    best = at_home.union(elsewhere).distinct().withColumn("rank", F.row_number().over(order))
    return best.where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")
