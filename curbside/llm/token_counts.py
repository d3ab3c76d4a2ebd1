"""Token counts of documents in flat token files that have no index.

A token file is a sequence of fixed-width ids in which every document ends
with one separator id. Files are read in blocks, and the separators of a block
are found by one vectorised comparison. A document can end in a later block than
it begins in, so each block needs the first document that begins after it: a
scan over one small row for each block of a file gives that, and the number of
documents that began before.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.storage import new_run_dir, write_table

BLOCK = 1 << 21  # tokens
DIGIT_BITS = 15  # of a document number, in each id


def _find_starts(separator: int, width: int, digits: int, block: int):
    """For each block the positions where documents begin, their numbers, and in a file's last block where it closes."""
    names = ["file", "block", "starts", "numbers", "close"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, length, place in zip(*[c.to_pylist() for c in batch.columns]):
                system, path = FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", file))
                total, begin = length // width, place * block
                end, before = min(begin + block, total), max(begin - 1, 0)
                with system.open_input_file(path) as source:
                    content = source.read_at((min(end + digits, total) - before) * width, before * width)
                tokens = np.frombuffer(content, dtype=f"<u{width}")
                starts = np.flatnonzero(tokens[: end - 1 - before] == separator) + before + 1
                if begin == 0:
                    starts = np.append(0, starts)
                close = total + int(tokens[end - 1 - before] != separator) if end == total else None
                numbers, padded = np.zeros(len(starts), dtype=np.int64), np.append(tokens, np.zeros(digits, dtype=tokens.dtype))
                for digit in range(digits):
                    numbers = (numbers << DIGIT_BITS) | padded[starts - before + digit].astype(np.int64)
                columns = [pa.array([value]) for value in (file, place, starts, numbers)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array([close], pa.int64())], names=names)

    return run


def count_document_tokens(
    spark: SparkSession, path: str, separator: int, width: int = 2, digits: int = 0, block: int = BLOCK
) -> DataFrame:
    """Each document of the token files in ``path``: ``file``, ``document`` (from 0), ``number``, ``first_token``, ``n_tokens``.

    Ids are unsigned, little-endian and ``width`` bytes wide. The separator belongs to no document, so two in a
    row stand for an empty one. Tokens after the last separator count as a document too. Empty files have none,
    and bytes left over at the end of a file are ignored.

    Documents can begin with their number, written in ``digits`` ids of 15 bits, highest first. These ids are not
    counted, and the separator must be too large to be one of them. Without digits the number is NULL.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "length")
    files = files.where(F.col("length") >= width)
    last = F.floor((F.floor(F.col("length") / width) - 1) / block)
    blocks = files.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    blocks = blocks.repartition("path", "block")  # one file can be most of the data
    schema = "file string, block long, starts array<long>, numbers array<long>, close long"
    found = write_table(blocks.mapInArrow(_find_starts(separator, width, digits, block), schema), new_run_dir(spark, "token-blocks"))

    small = found.select("file", "block", F.size("starts").alias("n"), F.coalesce(F.get("starts", F.lit(0)), "close").alias("next"))
    in_file = Window.partitionBy("file").orderBy("block")
    scanned = small.select(
        "file",
        "block",
        F.coalesce(F.sum("n").over(in_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"),
        F.first("next", ignorenulls=True).over(in_file.rowsBetween(1, Window.unboundedFollowing)).alias("next"),
    )
    each = found.join(scanned, ["file", "block"]).select("*", F.posexplode("starts").alias("place", "start"))
    after = F.coalesce(F.get("starts", F.col("place") + 1), "next", "close")
    return each.select(
        "file",
        (F.col("earlier") + F.col("place")).alias("document"),
        (F.get("numbers", "place") if digits else F.lit(None).cast("long")).alias("number"),
        (F.col("start") + digits).alias("first_token"),
        F.greatest(after - F.col("start") - 1 - digits, F.lit(0)).alias("n_tokens"),
    )
