"""Small corpora with odd rows. All texts are made up for the tests."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component_id string, kept int, id int"


@pytest.fixture(scope="session")
def rows():
    """Documents with NULLs, blanks, copies, near copies, a repeated row and columns named like results."""
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.randint(60, 120))) for _ in range(30)]
    shared = " ".join(rng.choices(words, k=90))
    texts += [None, "", " \n\t", "One", texts[0], texts[1] + " more", texts[2] + " " + shared, shared + "\n" + texts[3]]
    texts += ["Größe " * 200, "x" * 5000]
    sources = ["a", "a", "b", None]
    out = [(i, t, None, sources[i % 4], len(t or ""), "x", 7, None) for i, t in enumerate(texts)]
    return [*out, out[5]]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
