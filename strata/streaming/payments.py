"""Streaming per-order payment rollups.

Payment rows arrive as files. Each micro-batch is cleaned as the batch job does and
reduced to one partial rollup per order: exact decimal total, row count, most
instalments, set of types and the (largest value, smallest type) pick. Partial rollups
merge in any order, so the result doesn't depend on batch split or restart point, and
the query keeps no state but its position in the input. ``compact_rollups`` shortens
what readers have to merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions import money
from strata.plans.commerce.revenue import clean_payments
from strata.streaming.log import compact, read_batches, write_batch

PAYMENT_FILE_SCHEMA = (
    "order_id STRING, payment_sequential INT, payment_type STRING, payment_installments INT, payment_value DOUBLE"
)


def partial_rollups(payments: DataFrame) -> DataFrame:
    """What some clean payments add to the rollups of their orders."""
    return payments.groupBy("order_id").agg(
        F.sum(money("payment_value")).alias("total"),
        F.count(F.lit(1)).alias("n_payments"),
        F.max("payment_installments").alias("installments_max"),
        F.collect_set("payment_type").alias("types"),
        F.min(F.struct((-F.col("payment_value")).alias("neg_value"), F.col("payment_type").alias("type"))).alias("primary"),
    )


def merged_rollups(partial: DataFrame) -> DataFrame:
    """One partial rollup per order out of several."""
    return partial.groupBy("order_id").agg(
        F.sum("total").cast("decimal(34,6)").alias("total"),
        F.sum("n_payments").alias("n_payments"),
        F.max("installments_max").alias("installments_max"),
        F.array_distinct(F.flatten(F.collect_set("types"))).alias("types"),
        F.min("primary").alias("primary"),
    )


def start_payment_stream(
    spark: SparkSession,
    source_dir: str,
    checkpoint_dir: str,
    target_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    payments = (
        spark.readStream.schema(PAYMENT_FILE_SCHEMA)
        .options(**({"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}))
        .parquet(source_dir)
    )

    def write_partial(batch: DataFrame, batch_id: int) -> None:
        write_batch(partial_rollups(batch), batch_id, target_dir)

    writer = clean_payments(payments).writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(write_partial)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_rollups(spark: SparkSession, target_dir: str) -> DataFrame:
    """Per-order rollups as of the last complete batch."""
    return merged_rollups(read_batches(spark, target_dir)).select(
        "order_id",
        F.col("total").cast("double").alias("total_payment_value"),
        "n_payments",
        "installments_max",
        F.array_join(F.array_sort("types"), ",").alias("payment_type_mix"),
        F.col("primary.type").alias("primary_payment_type"),
    )


def compact_rollups(spark: SparkSession, target_dir: str, output_dir: str) -> None:
    """Write the merged rollups to ``output_dir``, where a stopped stream can go on."""
    compact(merged_rollups(read_batches(spark, target_dir)), target_dir, output_dir)
