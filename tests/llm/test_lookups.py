"""Spelling variants, nearest vectors and ranked search against brute force. All rows are made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from curbside.llm.nearest import nearest_vectors
from curbside.llm.search import search_documents
from curbside.llm.spelling import spelling_variants

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    long, short = sorted((a, b), key=len, reverse=True)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_variants(texts, letters, times):
    counts = Counter(w.translate(LOWER) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= letters and n >= times}
    near = {w: sorted((x for x in counts if one_edit_apart(w, x)), key=lambda x: (-counts[x], x)) for w in counts}
    form = {w: near[w][0] if near[w] and counts[near[w][0]] >= 2 * counts[w] else None for w in counts}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_spelling_variants_match_all_pairs(spark, docs, rows, empty):
    assert {tuple(r) for r in spelling_variants(docs, least_letters=2, least_times=1).collect()} == plain_variants([r[1] for r in rows], 2, 1)
    rng = random.Random(5)
    words = ["".join(rng.choices("aabÉé", k=rng.randint(1, 6))) for _ in range(2000)]
    texts = [" ".join(words[:1500]), "-".join(words[1500:]), None, "", "Größe, GRöße; größe 12 größe"]
    frame = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string")
    assert {tuple(r) for r in spelling_variants(frame, least_letters=1, least_times=2).collect()} == plain_variants(texts, 1, 2)
    assert spelling_variants(empty).count() == 0


def test_forms_lead_to_the_root(spark):
    """A chain of ten words, each twice as common as the one before."""
    chain = ["a" * i + "b" * (10 - i) for i in range(10)]
    frame = spark.createDataFrame([(" ".join([w] * 2**i),) for i, w in enumerate(chain)], "text string")
    found = {r.word: r for r in spelling_variants(frame, least_times=1).collect()}
    assert {r.root for r in found.values()} == {chain[-1]}
    assert [found[w].form for w in chain] == [*chain[1:], None]


def plain_nearest(vectors, queries, nearest):
    def usable(v):
        return v and None not in v and all(map(math.isfinite, v)) and any(v)

    points = {(i, tuple(v)) for i, v in vectors if i is not None and usable(v)}
    out = set()
    for q, v in queries:
        if q is not None and usable(v):
            near = sorted((float(np.sqrt(((np.array(v) - np.array(p)) ** 2).sum())), i) for i, p in points if i != q and len(p) == len(v))
            out |= {(q, rank, i, away) for rank, (away, i) in enumerate(near[:nearest], 1)}
    return out


@pytest.mark.parametrize("shard_rows", [8192, 20])
def test_nearest_vectors_match_all_pairs(spark, shard_rows):
    rng = np.random.default_rng(6)
    centres = rng.standard_normal((5, 6))
    vectors = [(i, (centres[i % 5] + rng.standard_normal(6) * 0.3).tolist()) for i in range(300)]
    odd = [None, [], [0.0] * 6, [math.nan] * 6, [None] * 6, [math.inf] + [1.0] * 5, [1.0, 2.0], [1.0, 2.5], [1e-12, 0.0]]
    vectors += [(400 + i, v) for i, v in enumerate(odd)] + [(None, vectors[0][1]), vectors[3], vectors[3]]
    vectors += [(500 + i, vectors[7][1]) for i in range(60)]  # copies under ids of their own
    frame = spark.createDataFrame([(i, v, 0.5, 1) for i, v in vectors], "vec_id long, embedding array<double>, score double, rank int")
    queries = frame.where("vec_id % 10 = 7 OR vec_id >= 400 OR vec_id IS NULL")
    asked = [(i, v) for i, v in vectors if i is None or i % 10 == 7 or i >= 400]
    found = nearest_vectors(frame, queries, nearest=8, shard_rows=shard_rows).collect()
    want = plain_nearest(vectors, asked, 8)
    assert len(found) == len(want) and {tuple(r) for r in found} == want
    relaxed = {(r.query_id, r.vec_id) for r in nearest_vectors(frame, queries, nearest=8, shard_rows=shard_rows, relaxation=1.5).collect()}
    assert len(relaxed & {(q, i) for q, _, i, _ in want}) >= 0.9 * len(want)
    assert nearest_vectors(frame.limit(0), queries).count() == nearest_vectors(frame, queries.limit(0)).count() == 0


def plain_search(docs, items, results):
    def terms(text):
        return Counter(w.translate(LOWER) for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or ""))

    held = [(i, c, sum(c.values())) for i, c in ((i, terms(t)) for i, t in docs) if c]
    total, having = sum(n for *_, n in held), Counter(w for _, c, _ in held for w in c)
    out = []
    for item, text in items:
        scores = []
        for doc, count, n in held:
            length = 100 - 25 + (25 * n * len(held)) // total
            worth = [
                times * math.floor(1000 * math.log((2 * len(held) + 2) / (2 * having[w] + 1))) * (10**9 * count[w] // (1000 * count[w] + 12 * length))
                for w, times in terms(text).items()
            ]
            scores.append((-sum(worth), doc))
        best = sorted(s for s in scores if s[0] < 0 and s[1] is not None)[:results]
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(best, 1)]
    return sorted(out)


@pytest.mark.parametrize("item_bytes", [1 << 18, 300])
def test_search_matches_every_pair(spark, docs, rows, empty, item_bytes):
    items = [(i, r[1]) for i, r in enumerate(rows) if r[1] is None or len(r[1]) < 500]
    items += [(100 + i, " ".join((rows[i][1] or "").split()[:6]).upper() + " größe, Größe") for i in range(12)] + [(200, "zzz unseen"), (201, "")]
    texts = [(r[0], r[1]) for r in rows] + [(None, rows[2][1]), (300, rows[4][1]), (301, "aé-b_c a")]
    frame = docs.select("doc_id", "text", "id").union(spark.createDataFrame([(*t, 1) for t in texts[len(rows) :]], "doc_id long, text string, id int"))
    asked = spark.createDataFrame([*[(i, t, 9) for i, t in items], (None, "one", 9)], "item_id long, text string, score int")
    found = search_documents(frame, asked, results=5, item_bytes=item_bytes)
    assert sorted(map(tuple, found.collect())) == plain_search(texts, items, 5)


def test_search_without_documents_or_items(spark, docs, empty):
    asked = spark.createDataFrame([(1, "one two")], "item_id long, text string")
    assert search_documents(empty, asked).count() == search_documents(docs, asked.limit(0)).count() == 0
