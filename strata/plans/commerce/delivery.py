"""Delivery performance: order-level facts, the order-by-seller base and the
monthly and all-time marts.

Day gaps compare UTC calendar dates. Each mart is three aggregates joined on
the group key: distinct counts (Spark's two-level distinct plan), row-weighted
means and rates (map-side combined), and the median from counts per
(group, delta) — deltas are whole days, so this is exact and never sorts a
group row by row. A state holding a large share of orders therefore never
lands in one task. Ranks run over the small aggregated tables only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import distinct_ids, money_sum, utc_date
from strata.operators import expect_warn, join_groups, quantile_by_counts
from strata.plans.commerce.geo import customers_from, sellers_from
from strata.plans.commerce.raw import KNOWN_STATUSES, raw
from strata.session import materialize

DELIVERY_COLUMNS = [
    "order_id", "customer_id", "order_status", "order_purchase_ts", "order_approved_ts",
    "order_delivered_carrier_ts", "order_delivered_customer_ts", "order_estimated_delivery_ts",
    "customer_unique_id", "customer_zip_code_prefix", "customer_city_std", "customer_state",
    "customer_lat", "customer_lng", "is_delivered", "has_actual_delivery_ts",
    "has_estimated_delivery_ts", "delivery_delta_days", "purchase_to_delivery_days",
    "carrier_to_customer_days", "estimated_lead_time_days", "is_late", "delivery_status_bucket",
    "order_purchase_date", "order_purchase_month",
]
ROLLUP_COLUMNS = [
    "order_id", "seller_id", "item_count", "distinct_product_count", "order_seller_item_value",
    "order_seller_freight_value", "max_shipping_limit_ts", "seller_zip_code_prefix",
    "seller_city_std", "seller_state", "seller_lat", "seller_lng",
]
DELIVERY_WARN = {
    "customer_id_not_null": "customer_id IS NOT NULL",
    "valid_order_status": "order_status IN ({})".format(", ".join(f"'{s}'" for s in KNOWN_STATUSES)),
}
SELLER_WARN = {"seller_id_not_null": "seller_id IS NOT NULL"}


def delay_days(status, delivered_at, estimated_at) -> Column:
    """Days from the estimated to the actual delivery date; NULL for orders that are not delivered."""
    delivered = F.lower(F.trim(status)) == "delivered"
    return F.when(delivered, F.datediff(utc_date(delivered_at), utc_date(estimated_at)))


def delivery_facts(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders with customer region, day gaps, lateness and a status bucket."""
    base = orders.filter(F.col("order_id").isNotNull()).select(
        "order_id",
        "customer_id",
        F.lower(F.trim("order_status")).alias("order_status"),
        F.col("order_purchase_timestamp").alias("order_purchase_ts"),
        F.col("order_approved_at").alias("order_approved_ts"),
        F.col("order_delivered_carrier_date").alias("order_delivered_carrier_ts"),
        F.col("order_delivered_customer_date").alias("order_delivered_customer_ts"),
        F.col("order_estimated_delivery_date").alias("order_estimated_delivery_ts"),
    )
    geo = customers.select(
        "customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city_std",
        "customer_state", "customer_lat", "customer_lng",
    )
    status = F.col("order_status")
    delivered = status == F.lit("delivered")
    purchase = utc_date("order_purchase_ts")
    carrier = utc_date("order_delivered_carrier_ts")
    actual = utc_date("order_delivered_customer_ts")
    estimate = utc_date("order_estimated_delivery_ts")
    has_actual = F.col("order_delivered_customer_ts").isNotNull()
    has_estimate = F.col("order_estimated_delivery_ts").isNotNull()
    delta = F.col("delivery_delta_days")
    bucket = (
        F.when(status != F.lit("delivered"), "not_delivered")
        .when(~has_actual, "delivery_timestamp_missing")
        .when(~has_estimate, "estimated_timestamp_missing")
        .when(delta < 0, "early")
        .when(delta == 0, "on_time")
        .when(delta <= 3, "late_1_3_days")
        .when(delta <= 7, "late_4_7_days")
        .when(delta > 7, "late_8_plus_days")
    )
    return (
        base.join(geo, "customer_id", "left")
        .withColumn("is_delivered", F.when(delivered, 1).otherwise(0))
        .withColumn("has_actual_delivery_ts", F.when(has_actual, 1).otherwise(0))
        .withColumn("has_estimated_delivery_ts", F.when(has_estimate, 1).otherwise(0))
        .withColumn("delivery_delta_days", delay_days(status, "order_delivered_customer_ts", "order_estimated_delivery_ts"))
        .withColumn("purchase_to_delivery_days", F.datediff(actual, purchase))
        .withColumn("carrier_to_customer_days", F.datediff(actual, carrier))
        .withColumn("estimated_lead_time_days", F.datediff(estimate, purchase))
        .withColumn("is_late", F.when(delta > 0, 1).when(delta.isNotNull(), 0))
        .withColumn("delivery_status_bucket", bucket)
        .withColumn("order_purchase_date", purchase)
        .withColumn("order_purchase_month", F.trunc(purchase, "month"))
        .select(*DELIVERY_COLUMNS)
    )


def seller_rollup(lines: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per order and seller: counts, value, freight, latest shipping limit, region.

    The products of one order and seller are few, so they are collected: a distinct
    count would shuffle all lines by product first.
    """
    return (
        lines.filter(F.col("order_id").isNotNull() & F.col("seller_id").isNotNull())
        .groupBy("order_id", "seller_id")
        .agg(
            F.count(F.lit(1)).alias("item_count"),
            F.size(F.collect_set("product_id")).cast("long").alias("distinct_product_count"),
            money_sum("price").alias("order_seller_item_value"),
            money_sum("freight_value").alias("order_seller_freight_value"),
            F.max("shipping_limit_date").alias("max_shipping_limit_ts"),
        )
        .join(sellers, "seller_id", "left")
        .select(*ROLLUP_COLUMNS)
    )


def order_seller_base(rollup: DataFrame, facts: DataFrame) -> DataFrame:
    """Each seller rollup with its order's delivery facts (inner join)."""
    rest = [c for c in DELIVERY_COLUMNS if c != "order_id"]
    return rollup.join(facts, "order_id").select(*ROLLUP_COLUMNS, *rest)


def _rate(cond: Column) -> Column:
    return F.avg(F.when(cond, 1.0).otherwise(0.0))


def core_measures() -> list[Column]:
    """Mean delta, late and severe rates (rows weighted)."""
    delta = F.col("delivery_delta_days")
    return [
        F.avg(delta).alias("avg_delivery_delta_days"),
        _rate(delta > 0).alias("late_delivery_rate"),
        _rate(delta > 7).alias("severe_delay_rate"),
    ]


MEDIAN = "median_delivery_delta_days"


def grouped(df: DataFrame, keys: list[str], distinct_counts: list[Column], measures: list[Column],
            order: list[str]) -> DataFrame:
    """Distinct counts, row-weighted measures and the median delta per group.

    ``df`` is read once for each of the three, so it should be stored.
    Kept as separate aggregates: mixed with distinct counts, other aggregates
    are evaluated per (group, distinct value) after Spark expands the rows.
    Every part is small, so the joins on the group key are cheap.
    """
    counts = df.groupBy(*keys).agg(*distinct_counts)
    stats = df.groupBy(*keys).agg(*measures)
    median = quantile_by_counts(df, keys, "delivery_delta_days", 0.5, MEDIAN)
    if not keys:
        median = median.agg(F.max(MEDIAN).alias(MEDIAN))  # one row even on empty input
    return join_groups(join_groups(counts, stats, keys), median, keys).select(*keys, *order)


def lead_time_measures() -> list[Column]:
    delta = F.col("delivery_delta_days")
    return [
        F.avg("purchase_to_delivery_days").alias("avg_purchase_to_delivery_days"),
        F.avg("carrier_to_customer_days").alias("avg_carrier_to_customer_days"),
        F.avg("estimated_lead_time_days").alias("avg_estimated_lead_time_days"),
        _rate(delta <= 0).alias("on_time_or_early_rate"),
        _rate(delta < 0).alias("early_delivery_rate"),
    ]


def _measured(df: DataFrame, *required: str) -> DataFrame:
    cond = F.col("delivery_delta_days").isNotNull()
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def _delay_rank(df: DataFrame, name: str, period: list[str]) -> DataFrame:
    w = Window.partitionBy(*period).orderBy(F.col("avg_delivery_delta_days").desc())
    return df.withColumn(name, F.dense_rank().over(w))


def by_customer_state_month(facts: DataFrame) -> DataFrame:
    keys = ["order_purchase_month", "customer_state"]
    out = grouped(
        _measured(facts, "customer_state"), keys,
        [distinct_ids("order_id").alias("total_delivered_orders")],
        core_measures() + lead_time_measures(),
        ["total_delivered_orders", "avg_delivery_delta_days", MEDIAN, "late_delivery_rate", "severe_delay_rate",
         "avg_purchase_to_delivery_days", "avg_carrier_to_customer_days", "avg_estimated_lead_time_days",
         "on_time_or_early_rate", "early_delivery_rate"],
    )
    return _delay_rank(out, "state_delay_rank_in_month", ["order_purchase_month"])


def by_seller_state_month(base: DataFrame) -> DataFrame:
    keys = ["order_purchase_month", "seller_state"]
    out = grouped(
        _measured(base, "seller_state"), keys,
        [distinct_ids("order_id").alias("total_orders"), distinct_ids("seller_id").alias("active_sellers")],
        core_measures() + [
            F.avg("order_seller_item_value").alias("avg_order_seller_item_value"),
            F.avg("order_seller_freight_value").alias("avg_order_seller_freight_value"),
        ],
        ["total_orders", "active_sellers", "avg_delivery_delta_days", MEDIAN, "late_delivery_rate",
         "severe_delay_rate", "avg_order_seller_item_value", "avg_order_seller_freight_value"],
    )
    return _delay_rank(out, "seller_state_delay_rank_in_month", ["order_purchase_month"])


def by_corridor_month(base: DataFrame) -> DataFrame:
    keys = ["order_purchase_month", "seller_state", "customer_state"]
    out = grouped(
        _measured(base, "seller_state", "customer_state"), keys,
        [distinct_ids("order_id").alias("total_orders"), distinct_ids("seller_id").alias("active_sellers")],
        core_measures() + [
            F.avg("purchase_to_delivery_days").alias("avg_purchase_to_delivery_days"),
            F.avg("order_seller_freight_value").alias("avg_freight_value"),
        ],
        ["total_orders", "active_sellers", "avg_delivery_delta_days", MEDIAN, "late_delivery_rate",
         "severe_delay_rate", "avg_purchase_to_delivery_days", "avg_freight_value"],
    )
    return _delay_rank(out, "corridor_delay_rank_in_month", ["order_purchase_month"])


def hotspots(facts: DataFrame) -> DataFrame:
    """All-time delay per customer state, ranked over all states (a small table)."""
    out = grouped(
        _measured(facts, "customer_state"), ["customer_state"],
        [distinct_ids("order_id").alias("total_delivered_orders")], core_measures(),
        ["total_delivered_orders", "avg_delivery_delta_days", MEDIAN, "late_delivery_rate", "severe_delay_rate"],
    )
    return _delay_rank(out, "hotspot_rank", [])


def delivery_snapshot(facts: DataFrame) -> DataFrame:
    """Exactly one row over all delivered orders with a delta."""
    out = grouped(
        _measured(facts), [], [distinct_ids("order_id").alias("total_delivered_orders")],
        core_measures() + lead_time_measures(),
        ["total_delivered_orders", "avg_delivery_delta_days", MEDIAN, "late_delivery_rate", "severe_delay_rate",
         "avg_purchase_to_delivery_days", "avg_carrier_to_customer_days", "avg_estimated_lead_time_days",
         "on_time_or_early_rate", "early_delivery_rate"],
    )
    return out.withColumn("kpi_generated_ts", F.current_timestamp())


# Inputs shared by the delivery jobs.

def facts_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return delivery_facts(raw(spark, base_dir, "shop_orders"), customers_from(spark, base_dir))


def rollup_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return seller_rollup(raw(spark, base_dir, "order_lines"), sellers_from(spark, base_dir))


def base_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return order_seller_base(rollup_from(spark, base_dir), facts_from(spark, base_dir))


# What the delivery marts read of the facts and of the order-by-seller rows.
FACT_MEASURES = [
    "order_id", "order_purchase_month", "customer_state", "delivery_delta_days", "purchase_to_delivery_days",
    "carrier_to_customer_days", "estimated_lead_time_days",
]
SELLER_MEASURES = [
    "order_id", "seller_id", "order_purchase_month", "seller_state", "customer_state", "delivery_delta_days",
    "purchase_to_delivery_days", "order_seller_item_value", "order_seller_freight_value",
]


def measured_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders with a delivery delta, narrow and stored, so that a mart's aggregates share one join."""
    return materialize(_measured(facts_from(spark, base_dir)).select(*FACT_MEASURES))


def measured_base(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order-by-seller rows with a delivery delta, narrow and stored."""
    return materialize(_measured(base_from(spark, base_dir)).select(*SELLER_MEASURES))


# Jobs.

def delivery_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order-level delivery facts; counts orders without customer and unknown statuses."""
    return expect_warn(facts_from(spark, base_dir), DELIVERY_WARN, "delivery_orders")


def order_seller_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per order and seller: counts, value, freight, latest shipping limit and seller region."""
    return rollup_from(spark, base_dir)


def delivery_order_seller(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seller rollups joined to their order's delivery facts."""
    return expect_warn(base_from(spark, base_dir), SELLER_WARN, "delivery_order_seller")


def delivery_state_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly delivery performance per customer state, ranked by delay."""
    return by_customer_state_month(measured_facts(spark, base_dir))


def delivery_seller_state_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly delivery performance per seller state, ranked by delay."""
    return by_seller_state_month(measured_base(spark, base_dir))


def delivery_corridor_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly delivery performance per seller-state to customer-state corridor."""
    return by_corridor_month(measured_base(spark, base_dir))


def delivery_hotspots(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-time delay per customer state, ranked worst first."""
    return hotspots(measured_facts(spark, base_dir))


def delivery_exec_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row delivery snapshot over all delivered orders."""
    return delivery_snapshot(measured_facts(spark, base_dir))
