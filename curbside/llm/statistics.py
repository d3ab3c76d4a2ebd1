"""Counts over whole texts, and the measures of quality that follow from them."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.llm.arrow import map_rows, text_bytes

SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
DIGITS = b"0123456789"
MARKS = b"""!"'()+,-./:;=?@[\\]^_`{}~"""
WINDOW = 5

COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_distinct_words", "n_lines", "n_capitals", "n_digits", "n_marks",
)

# What quality is judged by: one SQL expression over the counts for each measure.
MEASURES = {
    "length": "ln(1 + n_words)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "mark_share": "n_marks / greatest(word_chars, 1)",
    "repeated_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "distinct_word_share": "n_distinct_words / greatest(n_words, 1)",
    "line_length": "ln(1 + n_words / greatest(n_lines, 1))",
}


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of five words that the text has twice or more."""
    windows = list(zip(*[words[i:] for i in range(WINDOW)]))
    times = Counter(windows)
    if len(times) == len(windows):
        return 0
    inside = bytearray(len(words))
    for at, window in enumerate(windows):
        if times[window] > 1:
            inside[at : at + WINDOW] = b"\1" * WINDOW
    return sum(inside)


def count_text(content: bytes) -> tuple[int, ...]:
    """The values of ``COUNTS`` for a text in UTF-8."""
    words = content.split()
    lines = [line for line in content.split(b"\n") if line.strip()]
    among = [len(content) - len(content.translate(None, kind)) for kind in (SYMBOLS, CAPITALS, DIGITS, MARKS)]
    return (
        len(words),
        len(b"".join(words).decode("utf-8", "replace")),
        among[0],
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(set(words)),
        len(lines),
        *among[1:],
    )


def text_statistics(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document the id and ``COUNTS``, as long.

    Words are runs of characters other than ASCII white space, and characters are code points. Lines count
    if they have a word. NULL and empty texts have zeros. Repeated rows come out repeated; an empty table
    gives an empty result; other columns are ignored.
    """
    texts = docs.select(F.col(doc_id).alias("id"), text_bytes(docs, text).alias("content"))
    return map_rows(texts, count_text, ", ".join(f"{c} long" for c in COUNTS)).withColumnRenamed("id", doc_id)


def with_measures(counts: DataFrame) -> DataFrame:
    return counts.withColumns({name: F.expr(f"double({sql})") for name, sql in MEASURES.items()})


def labelled_sample(rows: DataFrame, labels: DataFrame, doc_id: str, label: str, most: int) -> DataFrame:
    """``rows`` that have a label, as ``label`` 0.0 or 1.0: all of them, or about ``most`` chosen by a hash of the id.

    Labels other than 0 and 1 count as missing.
    """
    known = labels.select(F.col(doc_id).alias("_labelled_id"), F.col(label).cast("double").alias("label")).where("label in (0, 1)")
    share = min(1.0, most / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("_labelled_id"), F.lit(1_000_000)) < F.lit(round(share * 1_000_000)))
    return rows.join(chosen, F.col(doc_id) == F.col("_labelled_id")).drop("_labelled_id")
