"""Intermediate tables in the shared scratch folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from strata.session import fresh_dir

# Jobs that end drop their shuffle files, and Python workers get texts a thousand at a time.
SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
}


@contextmanager
def lean_jobs(spark: SparkSession) -> Iterator[None]:
    """Run the jobs of this block with little disk and memory, then restore the session's settings."""
    before = {key: spark.conf.get(key, None) for key in SETTINGS}
    for key, value in SETTINGS.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` once as compressed Parquet and go on from there.

    Cuts the lineage: a lost executor costs a read, not the work before. The
    shuffles behind the rows are dropped once they are written.
    """
    spark = rows.sparkSession
    folder = fresh_dir(spark, name)
    with lean_jobs(spark):
        rows.write.option("compression", "zstd").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def shared_file(spark: SparkSession, name: str, content: bytes) -> str:
    """Write a file to the shared folder and let each executor fetch it once; returns its name for ``SparkFiles``."""
    where = fresh_dir(spark, name)
    target = spark._jvm.org.apache.hadoop.fs.Path(where)
    out = target.getFileSystem(spark._jsc.hadoopConfiguration()).create(target)
    out.write(bytearray(content))
    out.close()
    spark.sparkContext.addFile(where)
    return where.rsplit("/", 1)[-1]
