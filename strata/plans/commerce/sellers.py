"""Which sellers stay away after an active month, and how late they were before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import ratio, utc_month_start
from strata.operators import month_number
from strata.plans.commerce.delivery import delay_days
from strata.tables import HANDOVERS, read_table

AWAY_MONTHS = 3  # without an order for so long a seller counts as gone
MONTHS_BEFORE = 2  # lateness is taken over the active month and so many before it


def churn(orders: DataFrame, lines: DataFrame, handovers: DataFrame) -> DataFrame:
    """One row per seller and active month, if the following ``AWAY_MONTHS`` months are over.

    A seller's orders are counted per purchase month first. An order lies in one
    month, so spans of several months are sums of these counts, and a dominant
    seller has no more rows than the calendar has months.
    """
    bought = orders.dropDuplicates(["order_id"]).select(
        "order_id",
        utc_month_start("order_purchase_timestamp").alias("active_month"),
        delay_days("order_status", "order_delivered_customer_date", "order_estimated_delivery_date").alias("delay"),
    )
    latest = orders.agg(F.max(month_number(utc_month_start("order_purchase_timestamp"))).alias("latest"))
    shipped = lines.filter("seller_id IS NOT NULL").groupBy("order_id", "seller_id").agg(F.max("shipping_limit_date").alias("due"))
    handed = handovers.groupBy("order_id", "seller_id").agg(F.max("handed_over_at").alias("handed"))
    months = (
        shipped.join(handed, ["order_id", "seller_id"], "left").join(bought, "order_id")
        .groupBy("seller_id", "active_month")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count("handed").alias("handovers"),
            F.count_if(F.col("handed") > F.col("due")).alias("late_handovers"),
            F.count("delay").alias("deliveries"),
            F.count_if(F.col("delay") > 0).alias("late_deliveries"),
        )
        .withColumn("month_no", month_number("active_month"))
    )
    seller = Window.partitionBy("seller_id").orderBy("month_no")
    span = seller.rangeBetween(-MONTHS_BEFORE, 0)
    back = F.lead("month_no").over(seller)
    over = lambda name: F.sum(name).over(span)
    return (
        months.select(
            "seller_id",
            "active_month",
            "month_no",
            (back.isNull() | (back - F.col("month_no") > AWAY_MONTHS)).alias("churned"),
            over("orders").alias("orders_3m"),
            ratio(over("late_handovers"), over("handovers")).alias("late_handover_rate"),
            ratio(over("late_deliveries"), over("deliveries")).alias("late_delivery_rate"),
        )
        .crossJoin(F.broadcast(latest))
        .filter(F.col("month_no") + AWAY_MONTHS <= F.col("latest"))
        .drop("month_no", "latest")
    )


def seller_churn(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every seller and active month: gone in the next three months or not, and lateness before."""
    return churn(*(read_table(spark, base_dir, name) for name in ("shop_orders", "order_lines", HANDOVERS)))
