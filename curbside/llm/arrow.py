"""Small helpers for code that runs on Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Rows that map_rows turns into Python values at a time.
ROWS = 500


def text_bytes(df: DataFrame, text: str) -> Column:
    """The text as UTF-8 bytes, which reach Python without being decoded; NULL becomes empty."""
    return F.coalesce(F.col(text).cast("binary"), F.lit(b""))


def map_rows(df: DataFrame, function: Callable[..., tuple], results: str) -> DataFrame:
    """``df`` with its first column kept and the rest replaced by ``function(*rest)`` of each row.

    ``results`` is the schema of what ``function`` returns. Rows are handled a few at a time, so long texts
    and their results never pile up in a task.
    """
    schema = StructType([df.schema[0], *StructType.fromDDL(results)])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS):
                batch = whole.slice(at, ROWS)
                columns = zip(*map(function, *[c.to_pylist() for c in batch.columns[1:]]))
                yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c) for c in columns]], names=names)

    return df.mapInArrow(run, schema)


def whole_groups(batches: Iterable[pa.RecordBatch], keys: Sequence[str], rows: int = 20_000) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows of a stream sorted by ``keys``, cut only where a key changes."""
    held: list[pa.RecordBatch] = []

    def cut(table: pa.Table) -> int:
        return int(np.flatnonzero(group_starts(table, keys))[-1])

    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            table = pa.Table.from_batches(held)
            if at := cut(table):
                yield table.slice(0, at)
            held = table.slice(at).combine_chunks().to_batches()
    if table := held and pa.Table.from_batches(held):
        yield table


def group_starts(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """For each row of a sorted table, whether it is the first of its group."""
    first = np.ones(table.num_rows, dtype=bool)
    if len(first) > 1:
        first[1:] = False
        for key in keys:
            values = table.column(key).to_numpy()
            first[1:] |= values[1:] != values[:-1]
    return first


def pairs_within(first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of row positions that share a group, a bounded array of them at a time."""
    n = len(first)
    bounds = np.append(np.flatnonzero(first), n)
    end = np.repeat(bounds[1:], np.diff(bounds))
    left = np.arange(n)
    for shift in range(1, n):
        left = left[left + shift < end[left]]
        if not len(left):
            return
        yield left, left + shift


def smallest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` positions, the smallest one reachable over the links ``a[i] - b[i]``."""
    label = np.arange(n)
    while (label[a] != label[b]).any():
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while (label[label] != label).any():
            label = label[label]
    return label


class Forest:
    """Components of ``n`` positions under links that arrive in arrays; many links are held at a time, never all."""

    def __init__(self, n: int, held: int = 1 << 20):
        self._label = np.arange(n)
        self._new: list[tuple[np.ndarray, np.ndarray]] = []
        self._held = held

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        if len(a):
            self._new.append((a, b))
            if sum(len(x) for x, _ in self._new) > self._held:
                self.smallest()

    def smallest(self) -> np.ndarray:
        """For each position the smallest one it reaches."""
        if self._new:
            own = np.arange(len(self._label))
            a, b = (np.concatenate(ends) for ends in zip((own, self._label), *self._new))
            self._label, self._new = smallest_linked(len(own), a, b), []
        return self._label
