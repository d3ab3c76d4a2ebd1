"""A quality classifier: kernel ridge regression on text statistics, calibrated to probabilities.

Random Fourier features approximate a Gaussian kernel, so the fit is a linear
ridge regression. Each partition sums its share of the normal equations; only
these sums, of fixed size, reach the driver. Isotonic regression on labelled
texts outside the fit turns scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.llm.statistics import COUNTS, MEASURES, labelled_sample, text_statistics, with_measures
from curbside.storage import new_run_dir, write_table

# Labelled texts that the classifier learns from, at most.
MOST_LABELLED = 200_000
FEATURES = 256
WIDTH = 2.0  # of the kernel, in standard deviations of a measure
RIDGE = 1.0
SEED = 7
STEPS = 1000  # scores are calibrated to this fineness


def matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([batch.column(name).to_numpy() for name in MEASURES])


@dataclass
class Fourier:
    """Features whose products approximate a Gaussian kernel over standardised measures."""

    mean: np.ndarray
    scale: np.ndarray

    def __call__(self, values: np.ndarray) -> np.ndarray:
        rng = np.random.default_rng(SEED)
        waves = rng.standard_normal((values.shape[1], FEATURES)) / WIDTH
        phase = rng.uniform(0, 2 * np.pi, FEATURES)
        waved = np.cos((values - self.mean) / self.scale @ waves + phase) * np.sqrt(2 / FEATURES)
        return np.column_stack([waved, np.ones(len(values))])


def isotonic(score: np.ndarray, positive: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scores and the rising share of positives that fits them best (pool adjacent violators).

    ``score`` is sorted; each has ``total`` rows, of which ``positive`` are positive.
    """
    blocks: list[list[float]] = []  # positives, rows, scores times rows
    for s, p, n in zip(score, positive, total):
        blocks.append([p, n, s * n])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    p, n, s = np.array(blocks).T
    return s / n, p / n


def calibrate(scored: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The isotonic curve of ``score`` against ``label``, from counts at ``STEPS`` scores per unit."""
    counts = scored.groupBy(F.round(F.col("score") * STEPS).alias("step")).agg(F.sum("label").alias("p"), F.count("*").alias("n"))
    table = counts.toPandas().sort_values("step").to_numpy(dtype=float)
    return isotonic(table[:, 0] / STEPS, table[:, 1], table[:, 2])


def _fit(sample: DataFrame, features: Fourier) -> np.ndarray:
    """Ridge weights from normal equations summed by partition."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            x = features(matrix(batch))
            total += x.T @ np.column_stack([x, batch.column("label").to_numpy()])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["sums"])

    parts = sample.coalesce(16).mapInArrow(sums, "sums binary").collect()
    total = sum(np.frombuffer(p.sums).reshape(FEATURES + 1, FEATURES + 2) for p in parts)
    return np.linalg.solve(total[:, :-1] + RIDGE * np.eye(FEATURES + 1), total[:, -1])


def _scores(rows: DataFrame, columns: str, features: Fourier, weights: np.ndarray, curve=None) -> DataFrame:
    """``rows`` as the ``columns`` of a schema, with a ``score`` between 0 and 1."""
    kept = [part.split()[0] for part in columns.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = np.clip(features(matrix(batch)) @ weights, 0, 1)
            score = score if curve is None else np.interp(score, *curve)
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], pa.array(score)], names=[*kept, "score"])

    return rows.select(*kept, *MEASURES).mapInArrow(run, f"{columns}, score double")


def score_quality(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality",
    most_labelled: int = MOST_LABELLED, name: Column | None = None,
) -> DataFrame:
    """Per document the id (or what ``name`` makes of its row) and ``score``, the probability that its label is 1.

    ``labels`` has the id and the labels to learn from, 0 or 1; scores depend on texts alone. NULL and empty
    texts are scored as texts without words. Without labels every score is 0.5, and with labels of one kind it
    is that label. Repeated rows score alike; an empty table gives an empty result; other columns are ignored.
    """
    spark = docs.sparkSession
    names = F.struct(F.col(doc_id).alias("id"), (F.col(doc_id) if name is None else name).alias("name")).alias("names")
    texts = docs.select(names, F.col(text).alias("content"))
    kind = texts.select("names.name").schema[0].dataType.simpleString()
    counts = text_statistics(texts, "names", "content").select("names.*", *COUNTS)
    measured = with_measures(write_table(counts, new_run_dir(spark, "statistics")))
    own = labels.select(F.col(doc_id).alias("id"), F.col(label).alias("given"))
    sample = write_table(labelled_sample(measured, own, "id", "given", most_labelled), new_run_dir(spark, "labelled"))
    spread = sample.agg(F.avg("label"), F.array(*map(F.avg, MEASURES)), F.array(*map(F.stddev_pop, MEASURES))).first()
    if spread[0] in (None, 0.0, 1.0):
        return measured.select(F.col("name").alias(doc_id), F.lit(0.5 if spread[0] is None else spread[0]).alias("score"))

    scale = np.array(spread[2])
    features = Fourier(np.array(spread[1]), np.where(scale > 0, scale, 1.0))
    fitted = F.pmod(F.xxhash64("id"), F.lit(4)) > 0  # a quarter is left for calibration
    unseen = sample.where(~fitted)
    weights = _fit(sample.where(fitted), features)
    curve = calibrate(_scores(unseen, "label double", features, weights)) if unseen.take(1) else None
    return _scores(measured, f"name {kind}", features, weights, curve).withColumnRenamed("name", doc_id)


def drop_rejected(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", least: float = 0.3) -> DataFrame:
    """``docs`` whose quality score is at least ``least``, also where ids repeat or are NULL."""
    key = F.xxhash64(doc_id, text)  # rows equal in id and text score alike
    good = score_quality(docs, labels, doc_id, text, name=key).where(F.col("score") >= least)
    good = good.select(F.col(doc_id).alias("_good")).distinct()
    return docs.join(good, key == F.col("_good"), "left_semi")
