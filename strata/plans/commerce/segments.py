"""Customer segmentation: trailing-year delivered orders, spend percentile and
value tier, order-volume tier, personas and the lookups built on them.

The spend percentile is an exact percent rank over all persons computed
without a single-task sort (``percent_rank_by_value``). The trailing window is
anchored on the latest delivered purchase, a one-row broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import money_sum, utc_date, utc_midnight
from strata.operators import (
    count_side_output,
    expect_fail,
    numbered_top,
    percent_rank_by_value,
    with_anchor,
)
from strata.plans.commerce.raw import raw
from strata.session import materialize
from strata.tables import read_table

ORDER_COLUMNS = [
    "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
    "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date",
]
TRAILING_COLUMNS = ORDER_COLUMNS + ["anchor_date", "total_price", "customer_unique_id"]
VALUE_COLUMNS = [
    "customer_unique_id", "total_price_unique_cust", "spend_percentile", "spend_percentile_100",
    "value_segment",
]
# Personas, from most to least valuable.
PERSONAS = ("VIP", "Core Customer", "Casual Buyer")
PERSONA_RULES = {"known_persona": "customer_persona IN ({})".format(", ".join(f"'{p}'" for p in PERSONAS))}
ORDER_PRESENT = {"order_id_present": "order_id IS NOT NULL"}
PURCHASE_PRESENT = {"purchase_time_present": "order_purchase_timestamp IS NOT NULL"}


def order_totals_of(lines: DataFrame) -> DataFrame:
    """Price plus freight per order from all lines (negative prices count).

    A line without order id stops the job: its value belongs to an order that would lack it.
    """
    return expect_fail(lines, ORDER_PRESENT, "order_totals").groupBy("order_id").agg(
        money_sum(F.col("price") + F.col("freight_value")).alias("total_price")
    )


def trailing_orders(orders: DataFrame, totals: DataFrame, buyers: DataFrame, months: int = 12) -> DataFrame:
    """Delivered orders since midnight UTC of ``months`` calendar months before
    the latest delivered purchase, with order totals and the buying person.

    The status test lower-cases without trimming, as the source system does.
    A delivered order without a purchase time stops the job: no window holds it.
    """
    delivered = orders.filter(
        F.col("order_id").isNotNull() & (F.lower("order_status") == F.lit("delivered"))
    )
    delivered = expect_fail(delivered, PURCHASE_PRESENT, "delivered orders")
    anchor = delivered.agg(F.max("order_purchase_timestamp").alias("anchor_date"))
    cutoff = utc_midnight(F.add_months(utc_date("anchor_date"), -months))
    kept = with_anchor(delivered, anchor).filter(F.col("order_purchase_timestamp") >= cutoff)
    return (
        kept.join(totals, "order_id", "left")
        .join(buyers.select("customer_id", "customer_unique_id"), "customer_id", "left")
        .select(*TRAILING_COLUMNS)
    )


def value_segments(trailing: DataFrame, high: float = 0.85, medium: float = 0.40) -> DataFrame:
    """Spend per person (NULL persons form one group), percent rank and tier."""
    spend = trailing.groupBy("customer_unique_id").agg(money_sum("total_price").alias("total_price_unique_cust"))
    ranked = percent_rank_by_value(spend, "total_price_unique_cust", "spend_percentile")
    p = F.col("spend_percentile")
    return (
        ranked.withColumn("spend_percentile_100", p * 100.0)
        .withColumn("value_segment", F.when(p >= high, "High").when(p >= medium, "Medium").otherwise("Low"))
        .select(*VALUE_COLUMNS)
    )


def volume_segments(trailing: DataFrame, high: int = 7, medium: int = 2) -> DataFrame:
    """Trailing orders per person and tier; rows without a person are counted aside."""
    tallied = count_side_output(
        trailing, "customer_unique_id IS NULL", "customer_order_volume", "orders_without_person"
    )
    n = F.col("order_volume")
    return (
        tallied.filter(F.col("customer_unique_id").isNotNull())
        .groupBy("customer_unique_id")
        .agg(F.count(F.lit(1)).alias("order_volume"))
        .withColumn("volume_segment", F.when(n >= high, "High").when(n >= medium, "Medium").otherwise("Low"))
    )


def personas(value: DataFrame, volume: DataFrame) -> DataFrame:
    """VIP for high value; Core Customer for medium/medium or high volume; else Casual Buyer."""
    v, q = F.col("value_segment"), F.col("volume_segment")
    persona = (
        F.when(v == "High", "VIP")
        .when(((v == "Medium") & (q == "Medium")) | (q == "High"), "Core Customer")
        .otherwise("Casual Buyer")
    )
    return value.join(volume, "customer_unique_id").withColumn("customer_persona", persona)


def repeat_buyers(buyers: DataFrame, trailing: DataFrame) -> DataFrame:
    """Customer ids and trailing orders per person of the buyers table."""
    ids = buyers.filter(F.col("customer_unique_id").isNotNull()).groupBy("customer_unique_id").agg(
        F.count_distinct("customer_id").alias("customer_ids")
    )
    orders = trailing.filter(F.col("customer_unique_id").isNotNull()).groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("trailing_orders")
    )
    return ids.join(orders, "customer_unique_id", "left").select(
        "customer_unique_id", "customer_ids", F.coalesce("trailing_orders", F.lit(0)).alias("trailing_orders")
    )


def tier_sizes(volume: DataFrame) -> DataFrame:
    total = volume.agg(F.count(F.lit(1)).alias("active_customers"))
    return (
        volume.groupBy("volume_segment")
        .agg(F.count(F.lit(1)).alias("customers"))
        .crossJoin(F.broadcast(total))
        .withColumn("share", F.col("customers") / F.col("active_customers"))
    )


def band(value: DataFrame, lo: float = 0.40, hi: float = 0.85) -> DataFrame:
    return value.filter(F.col("spend_percentile").between(lo, hi)).select(
        "customer_unique_id", "total_price_unique_cust", "spend_percentile", "value_segment"
    )


def top_by_percentile(value: DataFrame, n: int = 10) -> DataFrame:
    ranked = value.filter(F.col("customer_unique_id").isNotNull() & F.col("spend_percentile").isNotNull())
    top = numbered_top(ranked, [F.col("spend_percentile").desc(), F.col("customer_unique_id").asc()], n)
    return top.select("position", "customer_unique_id", "total_price_unique_cust", "spend_percentile")


def busiest_person(buyers: DataFrame) -> DataFrame:
    """One row: the person owning most customer ids (ties to the smallest id)."""
    per_person = buyers.filter(F.col("customer_unique_id").isNotNull()).groupBy("customer_unique_id").agg(
        F.count_distinct("customer_id").alias("_ids")
    )
    return per_person.agg(
        F.min_by("customer_unique_id", F.struct(-F.col("_ids"), F.col("customer_unique_id"))).alias("_person")
    )


def drilldown(person: DataFrame, buyers: DataFrame, orders: DataFrame, lines: DataFrame,
              payments: DataFrame) -> DataFrame:
    """All distinct orders of the person(s) in ``person._person`` with item and payment totals.

    The person's customer ids and orders are semi-joined into the large
    tables, so only their rows are aggregated.
    """
    ids = buyers.join(F.broadcast(person), F.col("customer_unique_id") == F.col("_person")).select("customer_id")
    own = (
        orders.filter(F.col("order_id").isNotNull())
        .join(ids, "customer_id", "left_semi")
        .select("order_id", "order_status", "order_purchase_timestamp")
        .dropDuplicates(["order_id"])
    )
    keys = own.select("order_id")
    line_totals = lines.join(keys, "order_id", "left_semi").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        money_sum("price").alias("_price"),
        money_sum("freight_value").alias("_freight"),
    )
    pay_totals = payments.join(keys, "order_id", "left_semi").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_payments"),
        money_sum("payment_value").alias("payments_value"),
    )
    price, freight = F.col("_price"), F.col("_freight")
    items_value = F.when(price.isNull() & freight.isNull(), F.lit(None).cast("double")).otherwise(
        F.coalesce(price, F.lit(0.0)) + F.coalesce(freight, F.lit(0.0))
    )
    return (
        own.join(line_totals, "order_id", "left")
        .join(pay_totals, "order_id", "left")
        .select(
            "order_id",
            "order_status",
            "order_purchase_timestamp",
            F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
            items_value.alias("items_value"),
            F.coalesce("n_payments", F.lit(0)).alias("n_payments"),
            "payments_value",
        )
    )


# Inputs shared by the segmentation jobs.

def totals_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return order_totals_of(read_table(spark, base_dir, "order_lines"))


def trailing_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return trailing_orders(
        raw(spark, base_dir, "shop_orders"), totals_from(spark, base_dir), raw(spark, base_dir, "buyers")
    )


def value_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return value_segments(trailing_from(spark, base_dir))


def volume_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return volume_segments(trailing_from(spark, base_dir))


# Jobs.

def order_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price plus freight per order from all lines; stops on a NULL order id."""
    return totals_from(spark, base_dir)


def trailing_12m_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered orders of the trailing twelve calendar months with totals and buyer."""
    return trailing_from(spark, base_dir)


def customer_value_percentile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trailing-year spend per person, its percent rank and value tier."""
    return value_from(spark, base_dir)


def customer_order_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trailing-year order count per person and volume tier; persons missing are counted aside."""
    return volume_from(spark, base_dir)


def customer_segmentation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personas from value and volume tiers; stops on an unknown persona.

    Both tiers start from the trailing orders, which are stored once for them.
    """
    trailing = materialize(trailing_from(spark, base_dir).select("customer_unique_id", "total_price"))
    out = personas(value_segments(trailing), volume_segments(trailing))
    return expect_fail(out, PERSONA_RULES, "customer_segmentation")


def repeat_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer ids and trailing-year orders per person."""
    return repeat_buyers(read_table(spark, base_dir, "buyers"), trailing_from(spark, base_dir))


def segment_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Persons per volume tier and their share of active persons."""
    return tier_sizes(volume_from(spark, base_dir))


def percentile_band(spark: SparkSession, base_dir: str, lo: float = 0.40, hi: float = 0.85) -> DataFrame:
    """Persons whose spend percentile lies in [lo, hi]."""
    return band(value_from(spark, base_dir), lo, hi)


def top_spenders(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The persons with the highest trailing-year spend percentile."""
    return top_by_percentile(value_from(spark, base_dir), n)


def customer_drilldown(spark: SparkSession, base_dir: str, customer_unique_id: str | None = None) -> DataFrame:
    """Orders of one person; by default the person owning most customer ids."""
    buyers = read_table(spark, base_dir, "buyers")
    if customer_unique_id is None:
        person = busiest_person(buyers)
    else:
        person = spark.range(1).select(F.lit(customer_unique_id).alias("_person"))
    return drilldown(
        person, buyers, read_table(spark, base_dir, "shop_orders"), read_table(spark, base_dir, "order_lines"),
        read_table(spark, base_dir, "order_payments"),
    )
