"""What customers buy together, how long they stay, and who each of them is.

Everything is counted from distinct sets or from sums per person and month, so a
reseller with thousands of orders is reduced before anything is compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import money, money_sum, utc_date
from strata.operators import month_number
from strata.plans.commerce import revenue, segments
from strata.plans.commerce.geo import customers_from
from strata.plans.commerce.raw import raw
from strata.session import materialize

INACTIVE = "Inactive/Historical"
UNKNOWN_CATEGORY = "unknown"


def affinity(items: DataFrame, orders: DataFrame) -> DataFrame:
    """How much more often than by chance the same people buy from two categories.

    ``items`` has ``order_id, product_category_en``, ``orders`` the recognised orders'
    ``order_id, customer_unique_id``. People with the same set of categories are
    counted together before their sets are taken apart into pairs, so the pairs grow
    with the number of different sets. A set is bounded by the number of categories.
    """
    bought = (
        items.filter(F.col("product_category_en") != UNKNOWN_CATEGORY)
        .join(orders.filter("customer_unique_id IS NOT NULL"), "order_id")
        .groupBy("customer_unique_id")
        .agg(F.array_sort(F.collect_set("product_category_en")).alias("categories"))
    )
    sets = materialize(bought.groupBy("categories").agg(F.count(F.lit(1)).alias("people")))
    persons = sets.agg(F.sum("people").alias("persons"))
    buyers = sets.select(F.explode("categories").alias("category"), "people").groupBy("category").agg(F.sum("people").alias("buyers"))
    later = F.expr("transform(categories, (c, k) -> struct(c AS category_a, slice(categories, k + 2, size(categories)) AS others))")
    pairs = (
        sets.select("people", F.inline(later))
        .select("people", "category_a", F.explode("others").alias("category_b"))
        .groupBy("category_a", "category_b")
        .agg(F.sum("people").alias("customers_both"))
    )
    a = buyers.select(F.col("category").alias("category_a"), F.col("buyers").alias("customers_a"))
    b = buyers.select(F.col("category").alias("category_b"), F.col("buyers").alias("customers_b"))
    lift = F.col("customers_both") * F.col("persons") / (F.col("customers_a") * F.col("customers_b"))
    return (
        pairs.join(a, "category_a").join(b, "category_b").crossJoin(F.broadcast(persons))
        .select("category_a", "category_b", "customers_a", "customers_b", "customers_both", lift.cast("double").alias("lift"))
    )


def cohort_value(orders: DataFrame) -> DataFrame:
    """Return rate and value of the people whose first purchase fell in the same month.

    ``orders`` has recognised orders with ``customer_unique_id, order_purchase_month,
    revenue_total``, each once. Every cohort has a row for each month up to the latest
    purchase month, also if nobody bought. The grid is bounded by the calendar.
    """
    per_month = orders.groupBy("customer_unique_id", "order_purchase_month").agg(F.sum(money("revenue_total")).alias("spent"))
    first = F.min("order_purchase_month").over(Window.partitionBy("customer_unique_id")).alias("cohort_month")
    since = (month_number("order_purchase_month") - month_number("cohort_month")).alias("months_since_first")
    active = materialize(
        per_month.select("order_purchase_month", "spent", first)
        .groupBy("cohort_month", since)
        .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("spent").alias("spent"))
    )
    latest = active.agg(F.max(month_number("cohort_month") + F.col("months_since_first")).alias("latest"))
    sizes = active.filter("months_since_first = 0").select("cohort_month", F.col("active_customers").alias("cohort_size"))
    months = F.explode(F.sequence(F.lit(0), F.col("latest") - month_number("cohort_month"))).alias("months_since_first")
    grid = sizes.crossJoin(F.broadcast(latest)).select("cohort_month", "cohort_size", months)
    so_far = Window.partitionBy("cohort_month").orderBy("months_since_first")
    spent = F.coalesce("spent", F.lit(0))
    return grid.join(active, ["cohort_month", "months_since_first"], "left").select(
        "cohort_month",
        "months_since_first",
        "cohort_size",
        F.coalesce("active_customers", F.lit(0)).alias("active_customers"),
        (F.coalesce("active_customers", F.lit(0)) / F.col("cohort_size")).alias("retention_rate"),
        spent.cast("double").alias("revenue"),
        (F.sum(spent).over(so_far).cast("double") / F.col("cohort_size")).alias("cumulative_revenue_per_customer"),
    )


def preferred_payment(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Per person the payment type with the largest sum.

    Equal sums go to the type used last (by purchase, then by payment number), then
    to the smallest name. ``orders`` has ``order_id, customer_unique_id, bought_at``.
    """
    used = F.max(F.struct("bought_at", "payment_sequential")).alias("used")
    per_type = payments.join(orders, "order_id").groupBy("customer_unique_id", "payment_type").agg(
        F.round(F.sum(money("payment_value")), 2).alias("paid"), used
    )
    order = F.struct(-F.col("paid"), -F.unix_micros("used.bought_at"), -F.col("used.payment_sequential"), F.col("payment_type"))
    return per_type.groupBy("customer_unique_id").agg(F.min_by("payment_type", order).alias("preferred_payment_type"))


def profiles(orders: DataFrame, customers: DataFrame, totals: DataFrame, payments: DataFrame, personas: DataFrame) -> DataFrame:
    """One row per person who has an order that was neither canceled nor unavailable.

    The state is that of the latest purchase; persons without a persona are inactive.
    """
    status = F.lower(F.trim("order_status"))
    counted = orders.filter(status.isNull() | ~status.isin(*revenue.UNRECOGNISED_STATUSES)).dropDuplicates(["order_id"])
    owned = materialize(
        counted.select("order_id", "customer_id", F.col("order_purchase_timestamp").alias("bought_at"))
        .join(customers.select("customer_id", "customer_unique_id", "customer_state"), "customer_id")
        .drop("customer_id")
    )
    state = F.col("customer_state")
    people = owned.join(totals, "order_id", "left").groupBy("customer_unique_id").agg(
        F.min_by(state, F.struct(-F.unix_micros("bought_at"), state.isNull(), state)).alias("customer_state"),
        F.count(F.lit(1)).alias("total_orders"),
        money_sum("total_price").alias("lifetime_value"),
        F.min(utc_date("bought_at")).alias("first_purchase_date"),
        F.max(utc_date("bought_at")).alias("last_purchase_date"),
    )
    paid = preferred_payment(payments, owned.drop("customer_state"))
    return (
        people.join(personas.select("customer_unique_id", "customer_persona"), "customer_unique_id", "left")
        .join(paid, "customer_unique_id", "left")
        .select(
            "customer_unique_id", F.coalesce("customer_persona", F.lit(INACTIVE)).alias("customer_persona"), "customer_state",
            "total_orders", "lifetime_value", "first_purchase_date", "last_purchase_date", "preferred_payment_type",
        )
    )


# Jobs.

def recognised_from(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recognised orders with a known buyer, each once."""
    orders = revenue.with_buyers(revenue.recognised(revenue.priced_from(spark, base_dir)), customers_from(spark, base_dir))
    return orders.filter("customer_unique_id IS NOT NULL").dropDuplicates(["order_id"])


def category_affinity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of categories with how many people bought each and both, and the lift over chance."""
    orders = recognised_from(spark, base_dir).select("order_id", "customer_unique_id")
    return affinity(revenue.items_from(spark, base_dir).select("order_id", "product_category_en"), orders)


def customer_cohort_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Return rate, revenue and running value per person of each first-purchase month."""
    return cohort_value(recognised_from(spark, base_dir))


def customer_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Persona, home state, lifetime value and preferred payment type of every person."""
    return profiles(
        raw(spark, base_dir, "shop_orders"), customers_from(spark, base_dir), segments.totals_from(spark, base_dir),
        revenue.payments_clean_from(spark, base_dir), segments.customer_segmentation(spark, base_dir),
    )
