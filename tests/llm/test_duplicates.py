"""Near-duplicate operators and passage removal against brute force."""

import math
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from curbside.llm import embeddings, passages, simhash
from curbside.llm.components import connected_components


def smallest_reachable(nodes, links):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def plain_fingerprint(text, shingle=4):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxh64_intdigest(b" ".join(words[i : i + shingle]), 42) for i in range(max(1, len(words) - shingle + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_components_follow_paths_and_ignore_null_ends(spark):
    links = spark.createDataFrame([(1, 2), (3, 2), (3, 4), (9, 8), (7, 7), (None, 5)], "a long, b long")
    assert {tuple(r) for r in connected_components(links).collect()} == {(2, 1), (3, 1), (4, 1), (9, 8)}


def test_near_duplicates_match_all_pairs(docs, rows):
    prints = {i: plain_fingerprint(t) for i, t, *_ in rows}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    root = smallest_reachable(prints, links)
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    assert all(r.fingerprint == f"{prints[r.doc_id]:016x}" and r.component_id == root[r.doc_id] for r in found)
    assert {r.doc_id for r in simhash.first_of_each_group(docs).collect()} == set(root.values())


@pytest.mark.parametrize("limit", [4096, 3])
def test_close_fingerprints_always_meet(spark, limit):
    rng = np.random.default_rng(2)
    values = {int(v) for v in rng.integers(-(2**63), 2**63 - 1, 30)}
    for _ in range(3):
        for v in list(values)[:60]:
            flips = sum(1 << int(b) for b in rng.choice(64, rng.integers(1, 6), replace=False))
            values.add(int(np.uint64((v ^ flips) & (2**64 - 1)).astype(np.int64)))
    pairs = [(a, b) for a in values for b in values if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 4]
    found = simhash.linked_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long"), 4, limit).collect()
    assert smallest_reachable(values, pairs) == smallest_reachable(values, [(r.a, r.b) for r in found])


@pytest.mark.parametrize("limit", [4096, 4])
def test_vector_links_match_all_pairs(spark, limit):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((4, 8))
    vectors = [(base[i % 4] + rng.standard_normal(8) * 0.06).tolist() for i in range(40)]
    odd = [None, [0.0] * 8, [math.nan] * 8, [None] * 8, [], [1.0, 2.0], vectors[0], vectors[0]]
    rows = [(i, v, i % 2 if i != 9 else None) for i, v in enumerate(vectors)] + [(50 + i, v, 0) for i, v in enumerate(odd)]

    def linked(a, b):
        usable = [v and None not in v and all(map(math.isfinite, v)) and any(v) for v in (a[1], b[1])]
        if not all(usable) or a[2] is None or a[2] != b[2] or len(a[1]) != len(b[1]):
            return False
        x, y = np.array(a[1]), np.array(b[1])
        return x @ y / np.sqrt((x @ x) * (y @ y)) >= 0.98

    links = [(a[0], b[0]) for a in rows for b in rows if a[0] < b[0] and linked(a, b)]
    times, root = Counter(n for link in links for n in link), smallest_reachable([r[0] for r in rows], links)
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = embeddings.near_duplicate_vectors(df, group_limit=limit).collect()
    want = {(i, times[i], root[i], i == root[i]) for i, *_ in rows}
    assert {tuple(r) for r in found} == want and len(found) == len(rows)


def test_vectors_of_an_empty_table_and_extra_columns(spark):
    schema = "vec_id long, embedding array<float>, label int, size int, id string, bucket int"
    assert embeddings.near_duplicate_vectors(spark.createDataFrame([], schema)).count() == 0
    rows = [(4, [1.0, 2.0], 1, 9, "x", 0), (3, [2.0, 4.0], 1, 9, "x", 0), (3, [2.0, 4.0], 1, 9, "x", 0), (None, [1.0, 2.0], 1, 9, "x", 0)]
    found = embeddings.near_duplicate_vectors(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(tuple, found), key=str) == [(3, 2, 3, True), (3, 2, 3, True), (4, 2, 3, False), (None, 0, None, False)]


def plain_removal(texts, length):
    """Per text what is left, and the number of removed runs."""
    times = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = {j for i in range(len(t) - length + 1) if times[t[i : i + length]] > 1 for j in range(i, i + length)}
        out.append((bytes(c for i, c in enumerate(t) if i not in gone), sum(i - 1 not in gone for i in gone)))
    return out


def test_repeated_passages_match_all_strings(docs, rows):
    want = {r[0]: w for r, w in zip(rows, plain_removal([(r[1] or "").encode() for r in rows], 400))}
    found = passages.remove_repeated_passages(docs).select("row.doc_id", "kept", "n_spans").collect()
    assert len(found) == len(rows) and any(spans for _, spans in want.values())
    assert all((bytes(r.kept), r.n_spans) == want[r.doc_id] for r in found)


def test_anchors_with_many_contexts_in_parts(spark):
    import random

    rng = random.Random(4)
    base = ["".join(rng.choices("ab", k=50)) for _ in range(4)]
    texts = ["".join(rng.choice([*base, "".join(rng.choices("abc", k=9)), "a" * 30]) for _ in range(4)) for _ in range(60)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    keys = {r.key: r.doc_id for r in df.select("doc_id", passages._key("doc_id", "text").alias("key")).collect()}
    for limit in (4096, 5):
        starts = {}
        for r in passages.repeated_passages(df, length=20, gram=5, group_limit=limit).collect():
            starts.setdefault(keys[r.key], []).append({"first": r.first, "last": r.last})
        got = [passages.remove_spans(t.encode(), starts.get(i), 20, False) for i, t in enumerate(texts)]
        assert [(kept, spans) for kept, _, spans in got] == plain_removal([t.encode() for t in texts], 20)


def test_documents_delivered_twice_or_without_id_stay_once(spark, tmp_path):
    """Made-up texts of 600 bytes and more: one row twice, and two texts without an id."""
    import random

    import corpus_pipeline

    rng = random.Random(8)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(100)) for _ in range(8)]
    rows = [*enumerate(texts[:6]), (0, texts[0]), (None, texts[6]), (None, texts[7]), (None, texts[1])]
    docs = spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(i, 1) for i in range(6)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    counts = []
    for n, (_, stage) in enumerate(corpus_pipeline.STAGES[:4]):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{n}")
        docs = spark.read.parquet(f"{tmp_path}/{n}")
        counts.append(Counter((r.doc_id, r.text) for r in docs.collect()))
    once = Counter([*enumerate(texts[:6]), (None, texts[6]), (None, texts[7])])
    assert counts[0] == Counter(rows) and counts[1] == counts[2] == once
    assert set(counts[3]) == set(once) and max(counts[3].values()) <= 2


def test_cuts_spare_characters():
    content = "aéé".encode()
    assert passages.remove_spans(content, [{"first": 0, "last": 0}], 2, True) == ("éé".encode(), 1, 1)
