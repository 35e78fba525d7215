"""A table that grows by batches, each of which may be written more than once.

Every attempt to write a batch gets a folder of its own and is listed once its files are
complete. Readers take one listed attempt of each batch, so a batch that was broken off
or repeated is neither half there nor there twice, and nothing is ever overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMPACTED = "0-compacted"  # sorts before all other attempts


def write_batch(rows: DataFrame, batch_id: int, target_dir: str, partition_by: tuple[str, ...] = (), attempt: str | None = None) -> None:
    target, attempt = target_dir.rstrip("/"), attempt or "a" + uuid.uuid4().hex
    rows.write.mode("errorifexists").partitionBy(*partition_by).parquet(f"{target}/data/batch_id={batch_id}/attempt={attempt}")
    listed = rows.sparkSession.range(1, numPartitions=1).select(F.lit(batch_id).cast("int").alias("batch_id"), F.lit(attempt).alias("attempt"))
    listed.write.mode("append").parquet(f"{target}/_batches/complete")


def complete_batches(spark: SparkSession, target_dir: str) -> DataFrame:
    """One complete attempt of each batch; a compacted one stands for its batch and all before it."""
    return spark.read.parquet(f"{target_dir.rstrip('/')}/_batches/complete").groupBy("batch_id").agg(F.min("attempt").alias("attempt"))


def latest_batch(spark: SparkSession, target_dir: str) -> int:
    """The highest complete batch id, -1 if there is none; reads no rows of the table."""
    try:
        return complete_batches(spark, target_dir).agg(F.max("batch_id")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return -1


def read_batches(spark: SparkSession, target_dir: str) -> DataFrame:
    """The rows of all complete batches, with ``batch_id``; the list of these has one row per batch."""
    rows = spark.read.parquet(f"{target_dir.rstrip('/')}/data")
    return rows.join(F.broadcast(complete_batches(spark, target_dir)), ["batch_id", "attempt"]).drop("attempt")


def compact(rows: DataFrame, source_dir: str, output_dir: str, partition_by: tuple[str, ...] = ()) -> None:
    """Start a new log in ``output_dir`` with ``rows``, the merged batches of ``source_dir``.

    The writer of the old log goes on in the new one. If it repeats its last batch, the
    compacted rows, which include it, win.
    """
    write_batch(rows, latest_batch(rows.sparkSession, source_dir), output_dir, partition_by, COMPACTED)
