"""Toxicity by a support vector machine over a string kernel that sees through disguised insults.

Two words are alike if they share subsequences of three letters; gaps cost
weight but do not break a match, so inserted characters leave an insult
recognisable. A few telling words serve as Nyström landmarks: a word's
kernel values with them give features in which the machine is linear.

Most of what a toxic text says is harmless. Spark counts in how many different
surroundings toxic and harmless texts have each word, so copies of a text add
nothing. Words that toxic texts have far oftener than chance allows are the
insults to learn from. The machine learns to tell them from harmless words,
above all from those most like them. A text is as toxic as its worst word.
"""

from __future__ import annotations

import re
import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from curbside.llm.arrow import text_bytes
from curbside.llm.statistics import labelled_sample
from curbside.storage import new_run_dir, write_table

# Labelled texts that the machine learns from, at most about.
MOST_LABELLED = 20_000
LEAST_APART = 0.15  # kernel value above which a word is too like a landmark to be one too
MOST_INSULTS = 1000  # words learned as toxic, the most suspicious ones
MOST_HARMLESS = 6000  # harmless words in training that are most like an insult, and as many others
CHANCE_INSULTS = 10.0  # words that would be taken for insults if toxic texts were like others, about
SUBSEQUENCE, SPAN, DECAY = 3, 5, 0.6
SHARPNESS = 4  # power of the kernel, which stays a kernel and tells close matches from loose ones
LONGEST = 20  # letters compared at once; longer words are compared piece by piece
PENALTY = 100.0
DISGUISES = 6  # disguised copies of each toxic word in training
SEED = 5
WORDS_AT_ONCE, TEXTS_AT_ONCE = 512, 500
SPELLED_OUT = re.compile(r"(?<!\S)\S(?:\s\S){2,}(?!\S)")
DIGIT_LETTERS = str.maketrans("01345", "oieas")


def letters(word: str) -> str:
    """The letters of a word, with digits that stand for letters replaced and marks left out."""
    return "".join(filter(str.isalpha, word.translate(DIGIT_LETTERS)))


def words_of(text: str) -> list[str]:
    """The lower-case words, and those spelled out letter by letter as one word."""
    text = text.lower()
    return text.split() + ["".join(found.split()) for found in SPELLED_OUT.findall(text)]


class SubsequenceKernel:
    """How alike words are to landmarks, by their common subsequences of three letters.

    A subsequence may have gaps, within ``SPAN`` letters in all, and weighs less the further it stretches. Start
    and end of a word count as letters. The sum is divided by what words of these lengths can reach.
    """

    def __init__(self, landmarks: Sequence[str]):
        self.landmarks = list(landmarks)
        alphabet = sorted({letter for word in landmarks for letter in f"<{word}>"})
        self.size = len(alphabet) + 1
        self.small = np.zeros(sys.maxunicode + 1, dtype=np.int32)  # letter to its number; 0 for those of no landmark
        self.small[[ord(letter) for letter in alphabet]] = np.arange(1, self.size)
        weights: dict[int, np.ndarray] = defaultdict(lambda: np.zeros(len(self.landmarks), dtype=np.float32))
        for n, word in enumerate(self.landmarks):
            for weight, found in self._subsequences([word]):
                for code in found[0][found[0] > 0]:
                    weights[int(code)][n] += weight
        self.row = np.zeros(self.size**3, dtype=np.int32)
        self.row[list(weights)] = np.arange(1, len(weights) + 1)
        self.weights = np.stack([np.zeros(len(self.landmarks), dtype=np.float32), *weights.values()])
        self.reach = self._reach(np.array([len(w) for w in self.landmarks]))

    def _subsequences(self, words: Sequence[str]) -> Iterator[tuple[float, np.ndarray]]:
        """For each pattern of gaps its weight and, per word and place, the number of the subsequence there."""
        letters_of = np.zeros((len(words), SPAN + max(map(len, words), default=0)), dtype=np.int32)
        for row, word in zip(letters_of, words):
            row[: len(word) + 2] = np.frombuffer(f"<{word}>".encode("utf-32-le"), dtype=np.int32)
        n = self.small[letters_of]
        for second, third in combinations(range(1, SPAN), 2):
            places = n.shape[1] - third
            a, b, c = n[:, :places], n[:, second : second + places], n[:, third:]
            yield DECAY ** (third + 1), np.where((a > 0) & (b > 0) & (c > 0), (a * self.size + b) * self.size + c, 0)

    @staticmethod
    def _reach(lengths: np.ndarray) -> np.ndarray:
        total = np.zeros(len(lengths))
        for _, third in combinations(range(1, SPAN), 2):
            total += np.maximum(lengths + 2 - third, 0) * DECAY ** (2 * (third + 1))
        return np.sqrt(np.maximum(total, DECAY**6))

    def __call__(self, words: Sequence[str]) -> np.ndarray:
        lengths = np.array([len(w) for w in words], dtype=np.int64)
        order = np.argsort(lengths, kind="stable")
        out = np.zeros((len(words), len(self.landmarks)), dtype=np.float32)
        for at in range(0, len(order), WORDS_AT_ONCE):
            rows = order[at : at + WORDS_AT_ONCE]
            for weight, found in self._subsequences([words[r] for r in rows]):
                known = self.row[found]
                word, place = np.nonzero(known)
                if len(word):
                    first = np.flatnonzero(np.diff(word, prepend=-1))
                    out[rows[word[first]]] += weight * np.add.reduceat(self.weights[known[word, place]], first)
        out /= self._reach(lengths)[:, None].astype(np.float32)
        out /= self.reach.astype(np.float32)
        return np.power(out, SHARPNESS, out=out)


def similarities(words: Sequence[str], landmarks: Sequence[str]) -> np.ndarray:
    return SubsequenceKernel(landmarks)(words)


def pieces(word: str) -> list[str]:
    """A word's letters, in overlapping pieces if there are many."""
    plain = letters(word)
    return [plain[at : at + LONGEST] for at in range(0, max(1, len(plain) - LONGEST // 2), LONGEST // 2)]


class WordJudge:
    """The learned machine: landmarks, their weights and the offset. Remembers a bounded number of words."""

    def __init__(self, landmarks: Sequence[str], weights: np.ndarray, offset: float):
        self.kernel, self.weights, self.offset = SubsequenceKernel(landmarks), weights, offset
        self.known: dict[str, float] = {}

    def margins(self, words: Sequence[str]) -> np.ndarray:
        return self.kernel(words) @ self.weights + self.offset

    def worst(self, texts: Sequence[Sequence[str]]) -> list[float]:
        """For each text, given as words, the margin of its worst word; the offset if it has none."""
        if len(self.known) > 500_000:
            self.known.clear()
        new = list({word for words in texts for word in words} - self.known.keys())
        parts = [pieces(word) for word in new]
        if distinct := list({piece for own in parts for piece in own}):
            margin = dict(zip(distinct, self.margins(distinct).tolist()))
            self.known.update((word, max(map(margin.__getitem__, own))) for word, own in zip(new, parts))
        return [max(map(self.known.__getitem__, words), default=self.offset) for words in texts]


def count_surroundings(texts: DataFrame) -> DataFrame:
    """For each ``word`` of ``content`` in how many surroundings harmless and toxic texts have it: ``clean``, ``bad``.

    The surroundings of a word are its two neighbours. Long words are counted by their pieces.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, TEXTS_AT_ONCE // 10):
                found = set()
                for content, label in zip(*[c.to_pylist() for c in whole.slice(at, TEXTS_AT_ONCE // 10).columns]):
                    words = words_of(content.decode("utf-8", "replace"))
                    for before, word, after in zip(["", *words], words, [*words[1:], ""]):
                        beside = xxh3_64_intdigest(f"{before} {after}") >> 1
                        found.update((piece, label, beside) for piece in pieces(word) if len(piece) >= SUBSEQUENCE)
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names=["word", "label", "beside"])

    rows = texts.select("content", "label").mapInArrow(run, "word string, label double, beside long").distinct()
    counts = rows.groupBy("word").agg(F.count_if(F.col("label") == 0).alias("clean"), F.count_if(F.col("label") == 1).alias("bad"))
    return write_table(counts, new_run_dir(texts.sparkSession, "word-surroundings"))


def find_insults(counts: DataFrame) -> list[tuple[str, int]]:
    """The words that toxic texts have too often for chance, most suspicious first, with their surroundings there.

    ``suspicion`` is the negative logarithm of a bound for the probability of such a count (Chernoff's).
    """
    clean, bad, n_words = counts.agg(F.sum("clean"), F.sum("bad"), F.count("*")).first()
    if not clean or not bad:
        return []
    share, n = F.lit(bad / (clean + bad)), F.col("clean") + F.col("bad")

    def part(count: str, expected: Column) -> Column:
        return F.when(F.col(count) > 0, F.col(count) * F.log(F.col(count) / n / expected)).otherwise(0.0)

    rated = counts.where(F.col("bad") > F.col("clean")).withColumn("suspicion", part("bad", share) + part("clean", 1 - share))
    rated = rated.where(F.col("suspicion") > float(np.log(n_words / CHANCE_INSULTS)))
    return [(row.word, row.bad) for row in rated.orderBy(F.desc("suspicion"), "word").limit(MOST_INSULTS).collect()]


def find_harmless(counts: DataFrame, landmarks: Sequence[str], insults: Sequence[str]) -> list[tuple[str, int]]:
    """The harmless words most like an insult, and as many others, with their surroundings."""
    kernel, known = SubsequenceKernel(landmarks), set(insults)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("word").to_pylist()
            closest = np.where([w in known for w in words], -1.0, kernel(words).max(axis=1, initial=0))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(closest.astype(np.float64))], names=["word", "clean", "closest"])

    words = counts.where("clean > 0").select("word", "clean").mapInArrow(run, "word string, clean long, closest double")
    words = write_table(words.where("closest >= 0"), new_run_dir(counts.sparkSession, "harmless-words"))
    found = {}
    for order in (F.desc("closest"), F.xxhash64("word")):
        found.update((row.word, row.clean) for row in words.orderBy(order, "word").limit(MOST_HARMLESS).collect())
    return sorted(found.items())


def _disguised(word: str, rng: np.random.Generator) -> str:
    """``word`` with one or two letters inserted or doubled."""
    for _ in range(rng.integers(1, 3)):
        at = int(rng.integers(1, len(word)))
        word = word[:at] + (word[at] if rng.random() < 0.5 else chr(rng.integers(97, 123))) + word[at:]
    return word


def _train_linear(x: np.ndarray, y: np.ndarray, importance: np.ndarray) -> np.ndarray:
    """A support vector machine with squared hinge loss, by Newton steps over the vectors inside the margin."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        inside = y * (x @ w) < 1
        weighted = x[inside] * (PENALTY * importance[inside])[:, None]
        new = np.linalg.solve(weighted.T @ x[inside] + np.eye(len(w)), weighted.T @ y[inside])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def choose_landmarks(ranked: Sequence[str]) -> list[str]:
    """The first words of a ranking that are not much alike, until every other word is like one of them."""
    free = np.ones(len(ranked), dtype=bool)
    chosen: list[str] = []
    while free.any():
        chosen.append(ranked[int(free.argmax())])
        free &= similarities(ranked, chosen[-1:])[:, 0] < LEAST_APART
        free[ranked.index(chosen[-1])] = False
    return chosen


def learn_judge(texts: DataFrame) -> WordJudge:
    """The machine learned from ``content`` and its ``label``. Only words and their counts reach the driver."""
    counts = count_surroundings(texts)
    insults = dict(find_insults(counts))
    landmarks = choose_landmarks(list(insults))
    harmless = dict(find_harmless(counts, landmarks, list(insults)))
    shown, clean = list(insults), list(harmless)
    if landmarks and clean:  # each insult among the landmarks gets the harmless word that is most often taken for it
        often = np.log1p(list(harmless.values()))
        landmarks += sorted({clean[int((one**2 * often).argmax())] for one in similarities(clean, landmarks).T})
    if not shown or not clean:
        return WordJudge(["-"], np.zeros(1), -1.0)
    values, vectors = np.linalg.eigh(similarities(landmarks, landmarks).astype(np.float64))
    root = vectors / np.sqrt(np.maximum(values, 1e-4))  # Nyström: features whose products restore the kernel

    rng = np.random.default_rng(SEED)
    weight = np.tile(list(insults.values()), 1 + DISGUISES)  # a word counts as often as texts have it
    shown += [_disguised(w, rng) for _ in range(DISGUISES) for w in shown]
    words = [w[:LONGEST] for w in shown] + clean
    y = np.repeat([1.0, -1.0], [len(shown), len(clean)])
    usual = np.sqrt(list(harmless.values()))
    importance = len(y) / 2 * np.append(weight / weight.sum(), usual / usual.sum())
    weights = _train_linear(similarities(words, landmarks) @ root, y, importance)
    return WordJudge(landmarks, root @ weights[:-1], float(weights[-1]))


def rising_share(positive: np.ndarray, total: np.ndarray) -> np.ndarray:
    """The share of positives in each of some ordered groups, as the rising sequence that fits them best.

    Of the means of all runs of groups around a group, it is the largest over where they begin of the smallest over
    where they end.
    """
    positive, total = (np.append(0, np.cumsum(x)) for x in (positive, total))
    begin, end = np.indices((len(total) - 1,) * 2)
    mean = np.where(begin <= end, (positive[1:] - positive[:-1, None]) / np.maximum(total[1:] - total[:-1, None], 1), np.inf)
    smallest = np.minimum.accumulate(mean[:, ::-1], axis=1)[:, ::-1]
    return np.where(begin <= end, smallest, -np.inf).max(axis=0)


def rate_texts(texts: DataFrame, judge: WordJudge, curve: tuple[np.ndarray, np.ndarray] | None = None) -> DataFrame:
    """The first column of ``texts`` and a ``rating`` of the second: the margin of its worst word, or its value on ``curve``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(at, TEXTS_AT_ONCE)
                words = [words_of(c.decode("utf-8", "replace")) for c in batch.column(1).to_pylist()]
                margins = np.array(judge.worst(words))
                ratings = margins if curve is None else np.interp(margins, *curve)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ratings)], names=names)

    schema = StructType([texts.schema[0], *StructType.fromDDL("rating double")])
    names = schema.names
    return texts.mapInArrow(run, schema)


def score_toxicity(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic",
    most_labelled: int = MOST_LABELLED,
) -> DataFrame:
    """Per document the id and ``score``, the probability that its label is 1.

    ``labels`` has the id and the labels to learn from, 0 or 1; scores depend on texts alone. NULL and empty
    texts are scored as texts without any suspicious word. With labels of one kind every score is that label,
    without labels 0. Repeated rows score alike; an empty table gives an empty result; other columns are ignored.
    """
    texts = docs.select(F.col(doc_id).alias("id"), text_bytes(docs, text).alias("content"))
    own = labels.select(F.col(doc_id).alias("id"), F.col(label).alias("given"))
    sample = labelled_sample(texts, own, "id", "given", most_labelled)
    sample = write_table(sample.select("content", "label"), new_run_dir(docs.sparkSession, "labelled-texts"))
    kinds = [row.label for row in sample.select("label").distinct().collect()]
    if len(kinds) < 2:
        return texts.select(F.col("id").alias(doc_id), F.lit(float(kinds[0]) if kinds else 0.0).alias("score"))

    # A quarter of the texts is left out of the training, to turn margins into probabilities.
    unseen = F.pmod(F.xxhash64("content"), F.lit(4)) == 0
    if sample.where(unseen).select("label").distinct().count() < 2 or sample.where(~unseen).select("label").distinct().count() < 2:
        judge, left = learn_judge(sample), sample
    else:
        judge, left = learn_judge(sample.where(~unseen)), sample.where(unseen)
    rated = rate_texts(left.select("label", "content"), judge).groupBy(F.round("rating", 2).alias("margin"))
    rated = sorted(rated.agg(F.sum("label").alias("toxic"), F.count("*").alias("n")).collect())
    margins, positive, total = (np.array(c, dtype=np.float64) for c in zip(*rated))
    curve = margins, rising_share(positive, total)
    return rate_texts(texts, judge, curve).select(F.col("id").alias(doc_id), F.col("rating").alias("score"))
