"""Upsert of order batches into a table keyed by ``order_id``.

The table is a log of batches, each with one row per order id and parted by purchase
year (UTC). The current table is the newest row of every order id. So a merge costs the
size of the batch and reads nothing of the table. Replaying a batch adds identical rows
as a newer batch, which leaves the current table unchanged; batches that carry the same
row for an id can be merged in any order. ``compact_orders`` writes the current table
into a new folder when the log has grown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import utc_date
from strata.operators import expect_drop, keep_best
from strata.streaming.log import compact, latest_batch, read_batches, write_batch

ORDER_COLUMNS = [
    "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
    "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date",
]
ORDER_KEY_RULES = {"order_id_present": "order_id IS NOT NULL"}
PART = "purchase_year"


def _parted(rows: DataFrame) -> DataFrame:
    # Rows arrive hash-partitioned by order id, so every task writes about one file per
    # purchase year and a busy year is spread over all tasks; no further shuffle is needed.
    return rows.withColumn(PART, F.year(utc_date("order_purchase_timestamp")))


def merge_orders(spark: SparkSession, batch: DataFrame, target_dir: str) -> int:
    """Insert or update the batch's orders; rows with a NULL order id are rejected.

    Returns the number of rejected rows. Merges into one table run one after
    another, as a stream's batches do.
    """
    rejected = batch.filter(F.col("order_id").isNull()).count()
    rows = expect_drop(batch.select(*ORDER_COLUMNS), ORDER_KEY_RULES)
    # Rows of one order id within a batch are copies; a total order keeps one.
    one_per_id = keep_best(rows, ["order_id"], [F.col(c).asc_nulls_first() for c in ORDER_COLUMNS[1:]])
    write_batch(_parted(one_per_id), latest_batch(spark, target_dir) + 1, target_dir, (PART,))
    return rejected


def read_orders(spark: SparkSession, target_dir: str) -> DataFrame:
    """The current row of every order id (that of the newest batch)."""
    return keep_best(read_batches(spark, target_dir), ["order_id"], [F.col("batch_id").desc()]).select(*ORDER_COLUMNS)


def compact_orders(spark: SparkSession, target_dir: str, output_dir: str) -> None:
    """Write the current table as a fresh log with a single batch into ``output_dir``."""
    compact(_parted(read_orders(spark, target_dir)), target_dir, output_dir, (PART,))
