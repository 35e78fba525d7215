"""Source audits: row counts, column profiles, orphan child rows and key
uniqueness. Each audit is a union of one-row aggregates, one pass per table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.commerce import revenue
from strata.plans.market.series import vix_from
from strata.tables import RAW_TABLES, read_table


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def number_profile(df: DataFrame, table: str, column: str) -> DataFrame:
    c = F.col(column)
    return df.agg(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.count_if(c < 0).alias("negative_count"),
        F.count_if(c.isNull()).alias("null_count"),
        F.min(c).cast("double").alias("min_value"),
        F.max(c).cast("double").alias("max_value"),
        F.lit(None).cast("timestamp").alias("min_ts"),
        F.lit(None).cast("timestamp").alias("max_ts"),
    )


def time_profile(df: DataFrame, table: str, column: str) -> DataFrame:
    c = F.col(column)
    return df.agg(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.lit(None).cast("long").alias("negative_count"),
        F.count_if(c.isNull()).alias("null_count"),
        F.lit(None).cast("double").alias("min_value"),
        F.lit(None).cast("double").alias("max_value"),
        F.min(c).alias("min_ts"),
        F.max(c).alias("max_ts"),
    )


def orphans(children: dict[str, DataFrame], parents: DataFrame, key: str = "order_id") -> DataFrame:
    """Child rows whose key matches no parent key (a NULL key never matches)."""
    parent_keys = parents.select(key).filter(F.col(key).isNotNull()).distinct()
    parts = []
    for name, child in children.items():
        total = child.agg(F.count(F.lit(1)).alias("child_rows"))
        missing = child.select(key).join(parent_keys, key, "left_anti").agg(F.count(F.lit(1)).alias("orphan_rows"))
        parts.append(total.crossJoin(missing).select(F.lit(name).alias("child_table"), "child_rows", "orphan_rows"))
    return reduce(DataFrame.unionByName, parts)


def key_profile(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
    """Rows against distinct key tuples (tuples holding a NULL are not counted)."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(*[F.col(k) for k in keys]).alias("distinct_keys")
    ).select(
        F.lit(table).alias("table_name"),
        F.lit(",".join(keys)).alias("key_columns"),
        "rows",
        "distinct_keys",
        (F.col("rows") - F.col("distinct_keys")).alias("excess_rows"),
    )


# Jobs.

def table_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count of every raw input table, to confirm each source loaded."""
    return row_counts({name: read_table(spark, base_dir, name) for name in RAW_TABLES})


def column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Negatives, NULLs, minimum and maximum of the raw money columns and the purchase time range."""
    payments = read_table(spark, base_dir, "order_payments")
    lines = read_table(spark, base_dir, "order_lines")
    orders = read_table(spark, base_dir, "shop_orders")
    return reduce(DataFrame.unionByName, [
        number_profile(payments, "order_payments", "payment_value"),
        number_profile(lines, "order_lines", "price"),
        number_profile(lines, "order_lines", "freight_value"),
        time_profile(orders, "shop_orders", "order_purchase_timestamp"),
    ])


def orphan_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Child rows (payments, lines, reviews) whose order id matches no order."""
    children = {name: read_table(spark, base_dir, name) for name in ("order_payments", "order_lines", "order_reviews")}
    return orphans(children, read_table(spark, base_dir, "shop_orders"))


def key_uniqueness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows against distinct keys for the tables whose grain the marts rely on."""
    checks = [
        (read_table(spark, base_dir, "shop_orders"), "shop_orders", ["order_id"]),
        (read_table(spark, base_dir, "buyers"), "buyers", ["customer_id"]),
        (read_table(spark, base_dir, "products"), "products", ["product_id"]),
        (read_table(spark, base_dir, "merchants"), "merchants", ["seller_id"]),
        (read_table(spark, base_dir, "order_lines"), "order_lines", ["order_id", "order_item_id"]),
        (revenue.payments_rollup_from(spark, base_dir), "payments_per_order", ["order_id"]),
        (vix_from(spark, base_dir), "vix_daily_clean", ["trade_date"]),
    ]
    return reduce(DataFrame.unionByName, [key_profile(df, t, k) for df, t, k in checks])
