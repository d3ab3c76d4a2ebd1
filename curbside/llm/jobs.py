"""The corpus operators applied to the tables of a folder, one job each: ``(spark, base_dir) -> DataFrame``.

``base_dir`` holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``embeddings`` (vec_id, embedding, label) and ``benchmark`` (item_id, text) as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm.classifier import score_quality
from curbside.llm.embeddings import near_duplicate_vectors
from curbside.llm.language_model import score_texts
from curbside.llm.mixing import mix_sources
from curbside.llm.nearest import nearest_vectors
from curbside.llm.passages import remove_repeated_passages
from curbside.llm.rules import judge_quality
from curbside.llm.search import search_documents
from curbside.llm.simhash import near_duplicates
from curbside.llm.tokens import encode_and_decode
from curbside.llm.toxicity import score_toxicity
from curbside.sources.tables import table_path


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def _fold(folds: int) -> Column:
    """One of ``folds`` equal parts of the documents, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def piece_model() -> str:
    """The SentencePiece model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a training mix of 1.5 times the corpus takes, by training position."""
    return mix_sources(_table(spark, base_dir, "documents"))


def piece_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: number of token ids, and digests of the ids and of the text decoded from them."""
    tokens = encode_and_decode(_table(spark, base_dir, "documents"), piece_model())
    return tokens.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document its SimHash over 4-word shingles and its group of fingerprints linked at 4 bits or fewer."""
    return near_duplicates(_table(spark, base_dir, "documents"))


def vector_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per vector its links at cosine 0.98 or more within its label, its group, and whether it stays."""
    return near_duplicate_vectors(_table(spark, base_dir, "embeddings"))


def vector_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    vectors = _table(spark, base_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best, to see where benchmarks leak into the corpus."""
    return search_documents(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document its base statistics, whether it fails the base check, and whether the learned rules keep it."""
    judged = judge_quality(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document the probability that it is good text, learned from four fifths of the labels."""
    labels = _table(spark, base_dir, "labels").where(_fold(5) != 0)
    scores = score_quality(_table(spark, base_dir, "documents"), labels)
    return scores.select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def unrepeated_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document how many bytes lie in 400-byte passages found elsewhere too, and a digest of the others."""
    cut = remove_repeated_passages(_table(spark, base_dir, "documents"))
    return cut.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def text_likelihoods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document its log10 probability under a language model learned from six sevenths of the documents."""
    docs = _table(spark, base_dir, "documents")
    scores = score_texts(docs, _fold(7) != 2)
    return scores.withColumn("held_out", _fold(7) == 2)


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document the probability that it is toxic, learned from two thirds of the labels."""
    labels = _table(spark, base_dir, "labels").where(_fold(3) != 1)
    scores = score_toxicity(_table(spark, base_dir, "documents"), labels)
    return scores.select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
