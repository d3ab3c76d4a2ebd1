"""Mixing, tokens, quality, language model and toxicity: exact round trips and accuracy on made-up texts."""

import math
import os
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from curbside.llm import classifier, language_model, mixing, passages, rules, simhash, token_counts, tokens, toxicity


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_encoding_equals_the_library(docs, rows, model_file):
    library = SentencePieceProcessor(model_file=model_file)
    want = {r[0]: library.encode(r[1] or "", add_bos=True, add_eos=True) for r in rows}
    for r in tokens.encode_and_decode(docs, model_file).collect():
        assert np.frombuffer(bytes(r.ids), "<u4").tolist() == want[r.doc_id] and r.decoded == library.decode(want[r.doc_id])


def test_encoding_of_random_text_equals_the_library(model_file):
    with open(model_file, "rb") as file:
        encoder = tokens.PieceEncoder(file.read())
    library, rng = SentencePieceProcessor(model_file=model_file), random.Random(5)
    texts = ["".join(rng.choices("aest ing  \n▁é字\0", k=rng.randint(0, 60))) for _ in range(3000)] + [" " * 77]
    assert [encoder.encode(t) for t in texts] == library.encode(texts, add_bos=True, add_eos=True)


def test_mix_reaches_targets_within_repeats(docs, rows):
    mix = mixing.mix_sources(docs).collect()
    sizes = Counter()
    for _, text, _, source, *_ in rows:
        sizes[source] += len((text or "").split())
    taken, target = Counter(), {}
    source_of = {r[0]: r[3] for r in rows}
    for r in mix:
        taken[source_of[r.doc_id]] += r.taken
        target[source_of[r.doc_id]] = r.target
        assert r.taken <= 2 * r["size"] and r.source_size == sizes[source_of[r.doc_id]]
    assert sum(target.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(abs(taken[s] - target[s]) <= 1 and target[s] <= 2 * sizes[s] + 1e-6 for s in sizes)
    assert [r.positions[0] for r in mix if r.positions] == sorted(r.positions[0] for r in mix if r.positions)


def test_base_scores_are_exact_and_context_helps(docs, rows):
    words = {r[0]: [*(r[1] or "").lower().split(), ""] for r in rows}
    times = Counter(w for r in rows for w in words[r[0]])
    total, distinct = sum(times.values()), len(times)
    scores = language_model.score_texts(docs, F.lit(True)).collect()
    for r in scores:
        base = sum(math.log10((times[w] + 1) / (total + distinct + 1)) for w in words[r.doc_id])
        assert r.base_score == pytest.approx(base) and r.n_known == r.n_tokens == len(words[r.doc_id])
    assert sum(r.score for r in scores) > sum(r.base_score for r in scores)


def test_pairs_that_occur_once_count_in_a_large_corpus(spark):
    """Nine million made-up tokens, among them one rare pair."""
    filler = spark.range(1000).selectExpr("id AS doc_id", "repeat('do re mi ', 3000) AS text")
    rare = spark.createDataFrame([(1000, "zig zag")], "doc_id long, text string")
    score = language_model.score_texts(filler.union(rare), F.lit(True)).where("doc_id = 1000").first()
    assert score.n_known == 3 and score.train_tokens == 9_001_003
    assert score.score > score.base_score + 3


def test_scores_equal_a_plain_mixture(spark):
    """Made-up texts, of which two thirds are learned from. Pair counts are rounded down to powers of two."""
    rng = random.Random(11)
    words = "do re mi fa so la ti ut sol si".split() + [f"w{i}" for i in range(40)]
    texts = [" ".join(rng.choice(words[: 10 if rng.random() < 0.7 else 50]) for _ in range(rng.randint(1, 30))) for _ in range(300)]
    streams = [[*t.split(), ""] for t in texts]
    corpus = [s for i, s in enumerate(streams) if i % 3]
    count, pairs = Counter(w for s in corpus for w in s), Counter(p for s in corpus for p in zip(["", *s], s))
    total = sum(count.values()) + len(count) + 1

    def probabilities(stream, prior, own):
        for before, word in zip(["", *stream], stream):
            n = pairs[before, word]
            n = 2 ** (n.bit_length() - 1) if n else 0
            yield (max(n - own, 0) + prior * (count[word] + 1) / total) / (max(count[before] - own, 0) + prior)

    def score(stream, prior, own=0):
        return sum(map(math.log10, probabilities(stream, prior, own)))

    best = max(language_model.PRIORS, key=lambda prior: sum(score(s, prior, own=1) for s in corpus))
    found = language_model.score_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), F.col("doc_id") % 3 != 0)
    off = [abs(r.score - score(streams[r.doc_id], best)) for r in found.collect()]
    assert np.mean(np.array(off) < 1e-6) > 0.9  # the filter takes a few pairs for known that are not
    for before in count:  # what can follow a word has a probability of one at most in all
        assert sum(next(iter(list(probabilities([before, word], best, 0))[1:])) for word in count) <= 1


@pytest.fixture(scope="module")
def judged(spark):
    """Made-up good texts, bad ones full of symbols, and mock insults in some."""
    rng = random.Random(6)
    words = ["".join(rng.choices(["ba", "te", "lo", "mi", "ru"], k=rng.randint(1, 4))) for _ in range(400)]
    texts, labels = [], []
    for i in range(600):
        text = rng.choices(words, k=rng.randint(30, 60))
        bad, toxic = i % 5 == 0, i % 4 == 0
        if toxic:
            text[rng.randrange(len(text))] = rng.choice(["dunderhead", "nincompoop"])
        texts.append((i, " ".join(w + "#" if bad else w for w in text)))
        labels.append((i, int(not bad), int(toxic)))
    return spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_quality_is_learned(judged):
    docs, labels = judged
    learned, truth = labels.where("doc_id % 3 > 0"), {r.doc_id: r.quality for r in labels.collect()}
    kept = {r.doc_id: r.kept for r in rules.judge_quality(docs, learned).collect()}
    score = {r.doc_id: r.score for r in classifier.score_quality(docs, learned).collect()}
    held_out = [i for i in truth if i % 3 == 0]
    assert np.mean([kept[i] == truth[i] for i in held_out]) > 0.97
    assert np.mean([(score[i] >= 0.5) == truth[i] for i in held_out]) > 0.97


def test_insults_are_found_in_disguise(spark, judged):
    docs, labels = judged
    disguised = spark.createDataFrame([(1000, "ba te dun-derrhead lo"), (1001, "ba te lo mi"), (1002, None)], "doc_id long, text string")
    found = toxicity.score_toxicity(docs.union(disguised), labels.where("doc_id % 3 > 0"))
    score = {r.doc_id: r.score for r in found.collect()}
    assert np.mean([(score[i] >= 0.7) == (i % 4 == 0) for i in range(0, 600, 3)]) > 0.97
    assert score[1000] >= 0.7 > max(score[1001], score[1002])


def test_every_insult_is_learned_however_many_there_are(spark):
    """Forty mock insults that are not alike, each in fifteen made-up texts."""
    rng = random.Random(9)
    insults = ["".join(rng.choices("cdfghjkpqsvwxyz", k=8)) for _ in range(40)]
    words = ["".join(rng.choices(["ba", "te", "lo", "mi", "ru"], k=rng.randint(2, 4))) for _ in range(300)]
    texts = [" ".join([*rng.choices(words, k=5), *insult, *rng.choices(words, k=5)]) for insult in [[i] for i in insults * 15] + [[]] * 600]
    rows = [(text.encode(), float(i < 600)) for i, text in enumerate(texts)]
    judge = toxicity.learn_judge(spark.createDataFrame(rows, "content binary, label double"))
    assert min(judge.worst([[insult] for insult in insults])) > 0 > np.mean(judge.worst([[word] for word in words]))


def test_copies_of_a_toxic_text_count_once(spark):
    rows = [(f"ba{i} te{i % 7} lo{i % 5}".encode(), 0.0) for i in range(200)] + [(b"ru mimimi ru", 1.0)] * 100
    counts = toxicity.count_surroundings(spark.createDataFrame(rows, "content binary, label double"))
    assert {r.word: (r.clean, r.bad) for r in counts.collect()}["mimimi"] == (0, 1)


def test_kernel_equals_all_subsequences():
    def subsequences(word):
        word, out = f"<{word}>", Counter()
        for places in combinations(range(len(word)), 3):
            span = places[2] - places[0] + 1
            if span <= toxicity.SPAN:
                out["".join(word[i] for i in places)] += toxicity.DECAY**span
        return out

    words, landmarks = ["idiot", "id-iot", "xiodot", "été", "", "to"], ["idiot", "tété"]
    reach = toxicity.SubsequenceKernel._reach
    for word, row in zip(words, toxicity.similarities(words, landmarks)):
        for landmark, value in zip(landmarks, row):
            a, b = subsequences(word), subsequences(landmark)
            scale = math.prod(reach(np.array([len(word), len(landmark)])))
            assert value == pytest.approx((sum(a[s] * b[s] for s in a) / scale) ** toxicity.SHARPNESS, rel=1e-4)


def test_rising_share_pools_groups():
    assert toxicity.rising_share(np.array([0, 2, 1, 4]), np.array([4, 4, 4, 4])).tolist() == [0, 0.375, 0.375, 1]


def test_token_files_are_read_across_blocks(spark, tmp_path):
    files = {"a": [5, 6, 9, 9, 7, 7, 7, 9], "b": [1, 2, 3, 4, 5, 6], "c": []}
    for name, ids in files.items():
        (tmp_path / name).write_bytes(np.array(ids, dtype="<u2").tobytes())
    for block in (2, 100):
        found = token_counts.count_document_tokens(spark, str(tmp_path), separator=9, block=block).collect()
        got = sorted((r.file[-1], r.document, r.first_token, r.n_tokens) for r in found)
        assert got == [("a", 0, 0, 2), ("a", 1, 3, 0), ("a", 2, 4, 3), ("b", 0, 0, 6)]


def test_numbered_documents_in_token_files(spark, tmp_path):
    """Numbers of two ids before each document; the last file ends within a number."""
    high = 40_000
    ids = [0, 7, 5, 5, 5, high, 1, 2, high, 3, 0, 6, high]
    (tmp_path / "a").write_bytes(np.array(ids, dtype="<u2").tobytes())
    (tmp_path / "b").write_bytes(np.array([2], dtype="<u2").tobytes())
    for block in (1, 3, 4, 100):
        found = token_counts.count_document_tokens(spark, str(tmp_path), separator=high, digits=2, block=block).collect()
        got = sorted((r.file[-1], r.document, r.number, r.n_tokens) for r in found)
        assert got == [("a", 0, 7, 3), ("a", 1, (1 << 15) + 2, 0), ("a", 2, 3 << 15, 1), ("b", 0, 2 << 15, 0)]
    (tmp_path / "none").mkdir()
    assert token_counts.count_document_tokens(spark, f"{tmp_path}/none", separator=high).count() == 0


def test_base_statistics_equal_a_plain_count(spark, docs, rows):
    """Odd rows and made-up texts with repeated lines, symbols and repeated runs of words."""
    more = ["a b\na b\n\n \nc", "one two three four five six " * 3, "#*$ %&|<> é", "x\ty\x0bz\xa0w"]
    texts = {r[0]: r[1] or "" for r in rows} | dict(enumerate(more, 100))
    given = docs.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(more, 100)), "doc_id long, text string").sort("doc_id"))
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for r in rules.judge_quality(given, labels).collect():
        text = texts[r.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        again = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (len(words) < 10 or 100 * len(again) > 20 * len(words)) and not (r.base_failed and r.kept)


def test_targets_follow_the_weights(spark):
    """Made-up sources of very different sizes, so that some targets are capped and their excess is shared again."""
    sizes = {"a": 1000, "b": 40, "c": 300, "d": 10, None: 200}
    rows = [(i, "w " * 10, source) for i, source in enumerate(s for s, n in sizes.items() for _ in range(n // 10))]
    found = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    weights = dict(zip(["a", "b", "c", "d", None], [3, 1, 2, 3, 1]))
    want, open_sources, left = {}, set(sizes), 1.5 * sum(sizes.values())
    while open_sources:
        share = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if share * weights[s] > 2 * sizes[s]}
        want |= {s: 2 * sizes[s] if full else share * weights[s] for s in full or open_sources}
        left -= sum(want[s] for s in full)
        open_sources = open_sources - full if full else set()
    source_of = {i: source for i, _, source in rows}
    assert {(source_of[r.doc_id], round(r.target, 6)) for r in found} == {(s, round(t, 6)) for s, t in want.items()}


def test_empty_tables_give_empty_results(spark, empty, model_file):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    results = [
        simhash.near_duplicates(empty), passages.drop_repeated_passages(empty), mixing.take_mix(empty),
        tokens.encode_and_decode(empty, model_file), language_model.score_texts(empty, F.lit(True)),
        rules.judge_quality(empty, labels), classifier.drop_rejected(empty, labels), toxicity.score_toxicity(empty, labels),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_filters_keep_columns_with_clashing_names(docs):
    for kept in (simhash.first_of_each_group(docs), passages.drop_repeated_passages(docs), mixing.take_mix(docs)):
        assert kept.columns == docs.columns and kept.where("kept = 7 and component_id = 'x'").count() == kept.count() > 0
