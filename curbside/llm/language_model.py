"""Scoring texts with a bigram language model kept in a log-frequency Bloom filter.

Words and pairs of words of the corpus are counted in full, as 64-bit hashes,
and dealt to segments by their first bits. Each segment has a filter for its
pairs, as large as their number asks for, so none is left out however large the
corpus. A pair is stored with every level up to the logarithm of its count, so
probing level by level until one is missing gives the count back, to a factor
of two. Words are few beside pairs and keep their exact counts.

The model is a table and is never in one place. Texts are coded in chunks; the
words and pairs of a chunk go to their segments, each once, and come back with
their counts.

A token's probability mixes what follows its predecessor with its share of the
corpus. Pair counts are rounded down and word counts are exact, so the
probabilities of all words after one add up to one at most, but for pairs that
the filter reports by mistake.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType
from xxhash import xxh64_intdigest

from curbside.llm.arrow import text_bytes
from curbside.storage import new_run_dir, write_table

LEAST_SEGMENT_BITS = 10  # n-grams are dealt to 1024 segments or more by their first bits
SEGMENT_TEXT = 1 << 24  # bytes of text for each segment, at most about
BITS_PER_ENTRY = 16  # of a filter; with three probes, one in 170 missing entries seems to be there
PROBES = 3
TOKENS_AT_ONCE = 1 << 20
TOKENS_IN_CHUNK = 3 << 19
TEXTS_AT_ONCE = 500
PRIORS = 8.0 ** np.arange(10)  # weights of the share of the corpus to choose from
A, B, C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))
END = b""  # the token after the last word; no word is empty
LEVELS = 64  # more than the logarithm of any count
PAIR_BITS = np.uint64(0xFFFFFFFFFFFF0000)  # 48 bits tell billions of pairs apart, and zeros take no space when stored


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * B
    x = (x ^ (x >> np.uint64(29))) * C
    return x ^ (x >> np.uint64(32))


class TokenCodes(dict):
    """The hash of each token, remembered for a bounded number of tokens."""

    def __missing__(self, token: bytes) -> int:
        if len(self) > 200_000:
            self.clear()
        self[token] = code = xxh64_intdigest(token)
        return code

    def stream(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The codes of all tokens of the lower-cased texts, and the place where each text begins."""
        tokens: list[bytes] = []
        begins = []
        for text in texts:
            begins.append(len(tokens))
            tokens += text.lower().split()
            tokens.append(END)
        return np.fromiter(map(self.__getitem__, tokens), np.uint64, len(tokens)), np.array(begins)


def _pairs(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token its predecessor (the end of the text before, for a first word) and the code of both."""
    before = np.concatenate([[np.uint64(xxh64_intdigest(END))], codes[:-1]])
    return before, _mix(before * A + codes) & PAIR_BITS


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch.slice(at, TEXTS_AT_ONCE) for at in range(0, batch.num_rows, TEXTS_AT_ONCE))


def _planes(values: np.ndarray) -> bytes:
    """Integers byte by byte: first all lowest bytes, and so on. Sorted codes and small counts compress well so."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _values(planes: bytes, kind: type = np.uint64) -> np.ndarray:
    return np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def segment_bits(text_bytes: int) -> int:
    """How many first bits of a code name its segment, for a corpus of this size."""
    return max(LEAST_SEGMENT_BITS, (text_bytes // SEGMENT_TEXT).bit_length())


def _by_segment(bits: int, codes: np.ndarray, *others: np.ndarray) -> Iterator[tuple]:
    """The segment and its part of each array, from sorted codes."""
    segment = codes >> np.uint64(64 - bits)
    cuts = np.flatnonzero(np.diff(segment)) + 1
    for first, *parts in zip(*[np.split(x, cuts) for x in (segment, codes, *others)]):
        yield int(first[0]), *map(_planes, parts)


def _code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    memory, held = TokenCodes(), []

    def chunk() -> pa.RecordBatch:
        ids, learned, codes, sizes = zip(*held)
        words, which = np.unique(np.concatenate(codes), return_inverse=True)
        ids = pa.concat_arrays(ids)
        columns = [
            pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
            pa.array([np.concatenate(learned).tobytes()]),
            *[pa.array([_planes(x)]) for x in (np.concatenate(sizes), words, which.astype(np.uint32))],
        ]
        return pa.RecordBatch.from_arrays(columns, names=["ids", "learned", "sizes", "words", "which"])

    for batch in _slices(batches):
        codes, begins = memory.stream(batch.column(2).to_pylist())
        learned = batch.column(1).to_numpy(zero_copy_only=False)
        held.append((batch.column(0), learned, codes, np.diff(begins, append=len(codes))))
        if sum(len(part[2]) for part in held) >= TOKENS_IN_CHUNK:
            yield chunk()
            held = []
    if held:
        yield chunk()


def code_texts(texts: DataFrame) -> DataFrame:
    """``id``, ``learned`` and ``content`` of many texts in each row, a ``chunk``.

    Columns: the ``ids``, for each text whether it is ``learned`` from, the ``sizes`` of the texts in tokens, the codes of the distinct ``words`` in order, and
    ``which`` of these each token is.
    """
    schema = StructType([StructField("ids", ArrayType(texts.schema["id"].dataType)), *StructType.fromDDL("learned binary, sizes binary, words binary, which binary")])
    coded = texts.select("id", "learned", "content").mapInArrow(_code, schema).withColumn("chunk", F.monotonically_increasing_id())
    return write_table(coded, new_run_dir(texts.sparkSession, "coded-texts"))


def _count_part(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """Sorted codes and counts of the n-grams of about a million tokens at a time, by segment and length of the n-gram."""
    memory, held = TokenCodes(), []

    def counted() -> Iterator[pa.RecordBatch]:
        codes = [np.concatenate(parts) for parts in zip(*held)]
        for size, grams in enumerate(codes, start=1):
            rows = [(s, size, *parts) for s, *parts in _by_segment(bits, *np.unique(grams, return_counts=True))]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["segment", "size", "codes", "times"])

    for batch in _slices(batches):
        codes, _ = memory.stream(batch.column(0).to_pylist())
        held.append((codes, _pairs(codes)[1]))
        if sum(len(codes) for codes, _ in held) >= TOKENS_AT_ONCE:
            yield from counted()
            held = []
    if held:
        yield from counted()


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each segment and length of n-gram, from rows sorted by both."""
    names = ["segment", "size", "codes", "times", "n_grams", "n_tokens"]
    now, held = None, []

    def total() -> pa.RecordBatch:
        codes, times = (np.concatenate(parts) for parts in zip(*held))
        order = np.argsort(codes, kind="stable")
        first = np.flatnonzero(np.diff(codes[order], prepend=~codes[order][:1]))
        codes, times = codes[order][first], np.add.reduceat(times[order], first)
        row = (*now, _planes(codes), _planes(times), len(codes), int(times.sum()))
        return pa.RecordBatch.from_arrays([pa.array([value]) for value in row], names=names)

    for batch in batches:
        for segment, size, codes, times in zip(*[c.to_pylist() for c in batch.columns]):
            if now != (segment, size):
                if held:
                    yield total()
                now, held = (segment, size), []
            held.append((_values(codes), _values(times)))
    if held:
        yield total()


def _levels(times: np.ndarray) -> np.ndarray:
    """1 for a count of one, 2 from two on, 3 from four on, and so on; 0 for none."""
    return np.frexp(times.astype(np.float64))[1].astype(np.uint8)


def _least(level: np.ndarray) -> np.ndarray:
    """The smallest count that has a level."""
    return np.where(level > 0, 2.0 ** (level.astype(np.float64) - 1), 0.0)


class CountFilter:
    """A log-frequency Bloom filter: levels of n-grams, by repeated membership probes."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    @classmethod
    def of(cls, codes: np.ndarray, times: np.ndarray) -> CountFilter:
        level = _levels(times)
        new = cls(np.zeros(-(-int(level.sum(dtype=np.int64)) * BITS_PER_ENTRY // 8), dtype=np.uint8))
        bits = np.zeros(8 * len(new.bits), dtype=bool)
        while len(codes):
            for places in new._places(codes, level):
                bits[places] = True
            codes, level = codes[level > 1], level[level > 1] - 1
        new.bits = np.packbits(bits, bitorder="little")
        return new

    def _places(self, codes: np.ndarray, level: np.ndarray) -> Iterator[np.ndarray]:
        """The bits that stand for each n-gram at a level."""
        one = _mix(codes + level.astype(np.uint64) * A)
        first, step = one >> np.uint64(32), one & np.uint64(0xFFFFFFFF) | np.uint64(1)
        return ((first + np.uint64(i) * step) % np.uint64(8 * len(self.bits)) for i in range(PROBES))

    def levels(self, codes: np.ndarray) -> np.ndarray:
        """The level of each n-gram; 0 for those that are not in the filter."""
        level, left = np.zeros(len(codes), dtype=np.uint8), np.arange(len(codes))
        while len(left):
            there = np.ones(len(left), dtype=bool)
            for at in self._places(codes[left], level[left] + 1):
                there &= (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0
            left = left[there & (level[left] < LEVELS - 1)]
            level[left] += 1
        return level


def _fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counted n-grams with the pairs replaced by their filter."""
    for batch in batches:
        size, codes, times = (batch.column(c)[0].as_py() for c in ("size", "codes", "times"))
        if size == 2:  # the place of the counts is taken by the filter
            codes, times = CountFilter.of(_values(codes), _values(times)).bits.tobytes(), b""
        columns = [batch.column("segment"), batch.column("size"), pa.array([codes]), pa.array([times]), *batch.columns[4:]]
        yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)


def learn_model(texts: DataFrame, bits: int) -> DataFrame:
    """By segment the words of ``content`` with their counts (``size`` 1) and the filter of the pairs (``size`` 2).

    ``n_grams`` and ``n_tokens`` say how many different ones there are, and how many in all.
    """
    schema = "segment long, size long, codes binary, times binary"
    parts = texts.select("content").mapInArrow(lambda batches: _count_part(batches, bits), schema)
    parts = parts.repartition("segment").sortWithinPartitions("segment", "size")
    model = parts.mapInArrow(lambda batches: _fill(_add_up(batches)), f"{schema}, n_grams long, n_tokens long")
    return write_table(model, new_run_dir(texts.sparkSession, "language-model"))


def _ask(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """The distinct words and pairs of each chunk, by segment."""
    for batch in batches:
        for chunk, words, which in zip(*batch.columns):
            words = _values(words.as_py())
            pairs = np.unique(_pairs(words[_values(which.as_py(), np.uint32)])[1])
            rows = [(s, size, chunk.as_py(), codes) for size, grams in ((1, words), (2, pairs)) for s, codes in _by_segment(bits, grams)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["segment", "size", "chunk", "codes"])


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words and levels of pairs, from rows where each part of the model comes before what is asked of it."""
    now, known = None, None
    for batch in batches:
        rows = []
        for segment, size, chunk, codes, times in zip(*batch.columns):
            segment, size, chunk, codes = segment.as_py(), size.as_py(), chunk.as_py(), codes.as_py()
            if chunk is None:
                now = (segment, size)
                known = (_values(codes), _values(times.as_py())) if size == 1 else CountFilter(np.frombuffer(codes, np.uint8))
                continue
            codes = _values(codes)
            if now != (segment, size):
                found = np.zeros(len(codes), np.uint64 if size == 1 else np.uint8)
            elif size == 1:
                at = np.minimum(np.searchsorted(known[0], codes), len(known[0]) - 1)
                found = np.where(known[0][at] == codes, known[1][at], np.uint64(0))
            else:
                found = known.levels(codes)
            rows.append((chunk, size, segment, _planes(found)))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["chunk", "size", "segment", "found"])


def context_gain(pair: np.ndarray, before: np.ndarray, share: np.ndarray, prior: float) -> np.ndarray:
    """How many times likelier tokens are after their predecessor than anywhere.

    ``pair`` counts the token after this predecessor, ``before`` the predecessor, and ``share`` is the token's own
    probability. ``prior`` is the weight of that, in occurrences of the predecessor.
    """
    return (pair / share + prior) / (before + prior)


def _rate(chunk: tuple, found: dict[int, list[bytes]], n_tokens: int, n_words: int) -> list[np.ndarray]:
    """For each text of a chunk its known tokens, its base score, and the logarithmic gain by context.

    There are two gains for each of ``PRIORS``: as the model has it, and with the text's own pairs taken off.
    """
    sizes, words, which = chunk
    begins = np.cumsum(sizes) - sizes
    counts = np.concatenate([_values(part) for part in found[1]]).astype(np.float64)
    codes, times = words[which], counts[which]
    before = np.append(counts[np.searchsorted(words, np.uint64(xxh64_intdigest(END)))], times[:-1])
    _, place = np.unique(_pairs(codes)[1], return_inverse=True)
    pair = _least(np.concatenate([_values(part, np.uint8) for part in found[2]]))[place]
    pair = np.minimum(pair, np.minimum(before, times))
    share = (times + 1) / (n_tokens + n_words + 1)
    results = [np.add.reduceat(times > 0, begins, dtype=np.int64), np.add.reduceat(np.log10(share), begins)]
    for own in (0, 1):
        left, both = np.maximum(before - own, 0), np.maximum(pair - own, 0)
        gains = [np.add.reduceat(np.log10(context_gain(both, left, share, prior)), begins) for prior in PRIORS]
        results.append(np.column_stack(gains))
    return results


def rate_texts(coded: DataFrame, model: DataFrame, bits: int, n_tokens: int, n_words: int) -> DataFrame:
    """``id``, ``learned`` and the results of ``_rate`` for each text, as a table."""
    asked = coded.select("chunk", "words", "which").mapInArrow(lambda batches: _ask(batches, bits), "segment long, size long, chunk long, codes binary")
    beside = model.drop("n_grams", "n_tokens").unionByName(asked, allowMissingColumns=True).select("segment", "size", "chunk", "codes", "times")
    beside = beside.repartition("segment").sortWithinPartitions("segment", "size", F.col("chunk").asc_nulls_first())
    answers = beside.mapInArrow(_answer, "chunk long, size long, segment long, found binary")

    results = StructType.fromDDL("learned boolean, n_tokens long, n_known long, base_score double, gains array<double>, unseen_gains array<double>")
    schema = StructType([StructField("id", coded.schema["ids"].dataType.elementType), *results])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, found = None, {1: [], 2: []}

        def rated() -> pa.RecordBatch:
            ids, learned, *chunk = held
            known, base, *gains = _rate(chunk, found, n_tokens, n_words)
            columns = [ids, *map(pa.array, (learned, chunk[0], known, base)), *[pa.array(list(g)) for g in gains]]
            return pa.RecordBatch.from_arrays(columns, names=schema.names)

        for batch in batches:
            for _, size, found_part, ids, learned, sizes, words, which in zip(*batch.columns):
                if size.as_py() > 0:
                    found[size.as_py()].append(found_part.as_py())
                    continue
                if held:
                    yield rated()
                learned = np.frombuffer(learned.as_py(), dtype=bool)
                held = (ids.values, learned, _values(sizes.as_py(), np.int64), _values(words.as_py()), _values(which.as_py(), np.uint32))
                found = {1: [], 2: []}
        if held:
            yield rated()

    rows = coded.withColumn("size", F.lit(0).cast("long")).unionByName(answers, allowMissingColumns=True)
    rows = rows.repartition("chunk").sortWithinPartitions("chunk", "size", "segment")
    rows = rows.select("chunk", "size", "found", "ids", "learned", "sizes", "words", "which")
    return write_table(rows.mapInArrow(run, schema), new_run_dir(coded.sparkSession, "rated-texts"))


def score_texts(docs: DataFrame, learned: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its log10 probability under a model of the documents for which ``learned`` is true.

    Tokens are words (runs of characters other than ASCII white space, lower-cased in A-Z) and one end per
    text. Columns: the id, ``n_tokens``, ``n_known`` (tokens that the corpus has), ``train_tokens`` (tokens of
    the corpus), ``base_score`` (by token counts plus one alone) and ``score`` (with the token before taken
    into account too). The weight of the context is the one under which the texts of the corpus are likeliest, all
    of them, each with its own pairs taken off.

    NULL and empty texts consist of the end alone. An empty corpus knows no token. Repeated rows score alike; an
    empty table gives an empty result; other columns are ignored.
    """
    texts = docs.select(F.col(doc_id).alias("id"), F.coalesce(learned, F.lit(False)).alias("learned"), text_bytes(docs, text).alias("content"))
    corpus = texts.where("learned")
    bits = segment_bits(corpus.agg(F.coalesce(F.sum(F.length("content")), F.lit(0))).first()[0])
    model = learn_model(corpus, bits)
    n_tokens, n_words = model.where("size = 1").agg(F.coalesce(F.sum("n_tokens"), F.lit(0)), F.coalesce(F.sum("n_grams"), F.lit(0))).first()
    rated = rate_texts(code_texts(texts), model, bits, n_tokens, n_words)

    sums = rated.where("learned").agg(*[F.sum(F.col("unseen_gains")[i]) for i in range(len(PRIORS))]).first()
    best = int(np.argmax(sums)) if sums[0] is not None else len(PRIORS) - 1
    return rated.select(
        F.col("id").alias(doc_id), "n_tokens", "n_known", F.lit(n_tokens).cast("long").alias("train_tokens"), "base_score",
        (F.col("base_score") + F.col("gains")[best]).alias("score"),
    )
