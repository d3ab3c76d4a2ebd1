"""Where jobs write their tables.

Jobs write results under the folder the cluster names in
``spark.checkpoint.dir`` (shared storage on a cluster), each run in a folder of
its own, and read them back. Reading a written table cuts the lineage, so a
lost executor only recomputes from the last written table.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for job output: the session's ``spark.checkpoint.dir``.

    A local session without one gets a fresh folder of its own (local mode
    has one machine, so local disk is shared by all tasks). A cluster session
    must name a shared folder; a machine-local one would lose output with its
    executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir is not set; jobs need a shared folder to write to")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job``."""
    return f"{work_root(spark)}/curbside/{job}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and return the table read back."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
