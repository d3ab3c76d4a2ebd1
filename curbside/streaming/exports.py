"""Streaming ingest of the nightly CSV exports as their files land.

The streaming checkpoint records every file taken, so a restart neither skips
nor repeats one. A file belongs to one micro-batch as a whole, but its lines are
read in splits by many tasks (bytes that are not UTF-8 stay in their line and do
not stop the stream). Each micro-batch is classified under the rules of
``curbside.sources.exports``: readable lines are appended to the typed table,
unreadable ones to the quarantine table. Both tables are partitioned by
batch id, so a replayed batch overwrites its own partition instead of
appending twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.sources.exports import TYPED_COLUMNS, classified_lines, number_lines, quarantine, split_lines, typed_rows
from curbside.storage import new_run_dir, write_table

FILES_PER_BATCH = 4

TYPED_SCHEMA = (
    "export_file string, line_no bigint, request_id bigint, pickup_point string, driver_id bigint, "
    "status string, request_timestamp string, drop_timestamp string"
)


def export_line_stream(spark: SparkSession, root: str, pattern: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The lines of the export files under ``root`` matching ``pattern``, with the splits that hold them."""
    files = (
        spark.readStream.option("lineSep", "\n")
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .text(f"{root.rstrip('/')}/{pattern}")
    )
    return split_lines(files, root)


def _write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(path)
    )


def ingest_export_stream(
    spark: SparkSession,
    root: str,
    out_dir: str,
    pattern: str = "*/*/*.csv",
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Load every export file under ``root`` once; return the typed rows loaded so far."""
    typed, quarantined = f"{out_dir}/typed_requests", f"{out_dir}/quarantine"

    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = write_table(classified_lines(number_lines(batch)), new_run_dir(spark, "classified-lines"))
        _write_batch_partition(typed_rows(classified), typed, batch_id)
        _write_batch_partition(quarantine(classified), quarantined, batch_id)

    query = (
        export_line_stream(spark, root, pattern, files_per_batch)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    # The schema is given, since no file holds one until a readable line has arrived.
    return spark.read.schema(TYPED_SCHEMA).parquet(typed).select(*TYPED_COLUMNS)
