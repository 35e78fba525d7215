"""The monthly revenue mart, kept current while orders arrive in deliveries.

A delivery is reduced to what it adds to each purchase month, which is stored as one
load of a small table. The mart is derived from that table, so a delivery costs the
size of its own orders, however many came before. An order arrives whole, with all its
lines, in one delivery.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators import expect_drop
from strata.plans.commerce import revenue
from strata.plans.commerce.raw import RAW_RULES
from strata.sources import write_table

ADDED = "revenue_added"
MART = "revenue_monthly"


def added_revenue(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Recognised orders and revenue of a delivery per purchase month."""
    kept = expect_drop(lines, RAW_RULES["order_lines"])
    return revenue.month_totals(revenue.priced_orders(orders, revenue.items_rollup(revenue.valid_lines(kept))))


def add_delivery(spark: SparkSession, database: str, month: dt.date, orders: DataFrame, lines: DataFrame, location: str | None = None) -> DataFrame:
    """Take in the delivery of ``month`` and return the mart, current again.

    What the delivery adds becomes visible in one step, and so does the new mart. If
    either fails, the earlier mart stays readable and offering the delivery again
    completes it. A delivery that is already in is not added a second time.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    added = f"{database}.{ADDED}"
    if not spark.catalog.tableExists(added) or spark.table(added).filter(F.col("delivery_month") == F.lit(month)).isEmpty():
        rows = added_revenue(orders, lines).select(F.lit(month).alias("delivery_month"), "*").coalesce(1)  # one row per month
        write_table(rows, added, "what each delivery added to each purchase month", location=location, mode="append")
    totals = spark.table(added).groupBy("order_purchase_month").agg(*(F.sum(c).alias(c) for c in ("total_orders", "total_revenue")))
    return write_table(revenue.monthly_growth(totals), f"{database}.{MART}", "monthly revenue over all deliveries so far", {"quality": "gold"}, location)


def revenue_changes(spark: SparkSession, database: str) -> DataFrame:
    """How each delivery, in order of their months, changed the purchase months already reported."""
    so_far = Window.partitionBy("order_purchase_month").orderBy("delivery_month")
    return spark.table(f"{database}.{ADDED}").select(
        "delivery_month",
        "order_purchase_month",
        F.col("total_orders").alias("new_orders"),
        F.sum("total_orders").over(so_far).alias("total_orders"),
        F.sum("total_revenue").over(so_far).cast("double").alias("total_revenue"),
    )
