"""From raw documents to token ids for training, in stages that each keep what the one before has kept.

``run`` writes every stage's result as a table and reads it again for the next
one, so a lost executor repeats part of one stage at most. From the first stage
on each row has a ``row_key`` of its own, so repeated and missing ids do no harm.
NULL and empty texts and empty tables are handled as each operator says.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm.classifier import drop_rejected
from curbside.llm.jobs import piece_model
from curbside.llm.mixing import take_mix
from curbside.llm.passages import drop_repeated_passages
from curbside.llm.simhash import first_of_each_group
from curbside.llm.tokens import encode_and_decode
from curbside.sources.tables import table_path
from curbside.storage import new_run_dir, write_table


# Length from which a passage that occurs elsewhere too is cut: some 40 words. Passages of over 50 words, such as
# notices, quotations and parts of pages, are longer in all languages, and shorter phrases stay.
PASSAGE_BYTES = 240


def keep_good_text(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject; it learns from the table ``labels``."""
    good = drop_rejected(docs, spark.read.parquet(table_path(base_dir, "labels")))
    return good.withColumn("row_key", F.monotonically_increasing_id())


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One row of each group whose SimHash fingerprints are linked.

    No two rows have the same text any more, so the key can follow from id and text and is the same in each run.
    """
    return first_of_each_group(docs, row_key="row_key").withColumn("row_key", F.xxhash64("doc_id", "text"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without the passages that occur elsewhere; ``n_chars`` follows the text."""
    cut = drop_repeated_passages(docs, "row_key", length=PASSAGE_BYTES)
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_by_weight(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents as often and in the order in which the training mix takes them."""
    return take_mix(docs, "row_key")


def encode_pieces(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The token ids of each document and the text decoded from them."""
    return encode_and_decode(docs, piece_model())


STAGES = [
    ("quality classifier", keep_good_text),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("suffix-array dedup", cut_repeated_passages),
    ("mixing sources", mix_by_weight),
    ("SentencePiece encoding", encode_pieces),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of ``base_dir``."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, base_dir), new_run_dir(spark, name.replace(" ", "-")))
    return docs
