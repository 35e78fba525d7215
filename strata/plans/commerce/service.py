"""Service quality: how delivery outcomes show in review scores, and how
sellers keep their shipping limits.

Both marts reuse the delivery facts and aggregate with map-side combining;
distinct order counts run in their own aggregate (no sketches are mixed in).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import money_sum
from strata.operators import join_groups
from strata.plans.commerce.delivery import facts_from, order_seller_base, seller_rollup
from strata.plans.commerce.geo import sellers_from
from strata.plans.commerce.raw import raw
from strata.tables import read_table

REVIEW_COLUMNS = [
    "order_purchase_month", "delivery_status_bucket", "reviewed_orders", "reviews", "avg_review_score",
    "low_score_rate", "comment_rate",
]
SCORECARD_COLUMNS = [
    "order_purchase_month", "seller_id", "seller_state", "total_orders", "handovers_checked",
    "late_handover_rate", "delivered_orders", "late_delivery_rate", "avg_delivery_delta_days",
    "freight_share", "late_handover_rank_in_state",
]


def _rate(cond) -> F.Column:
    return F.avg(F.when(cond, 1.0).otherwise(0.0))


def review_outcomes(reviews: DataFrame, facts: DataFrame, low_score: int = 2) -> DataFrame:
    """Per purchase month and delivery bucket: reviews, mean score, low-score and
    comment rates.

    Repeated review rows (copies) and repeated order rows count once; a review
    without a score counts in ``reviews`` and ``comment_rate`` only.
    """
    orders = facts.select("order_id", "order_purchase_month", "delivery_status_bucket").dropDuplicates(["order_id"])
    rows = reviews.filter(F.col("order_id").isNotNull() & F.col("review_id").isNotNull()).dropDuplicates(
        ["order_id", "review_id"]
    ).join(orders, "order_id")
    score = F.col("review_score")
    has_comment = F.col("review_comment_message").isNotNull() & (F.length(F.trim("review_comment_message")) > 0)
    keys = ["order_purchase_month", "delivery_status_bucket"]
    counts = rows.groupBy(*keys).agg(F.count_distinct("order_id").alias("reviewed_orders"))
    stats = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg(score).alias("avg_review_score"),
        F.avg(F.when(score.isNotNull(), F.when(score <= low_score, 1.0).otherwise(0.0))).alias("low_score_rate"),
        _rate(has_comment).alias("comment_rate"),
    )
    return join_groups(counts, stats, keys).select(*REVIEW_COLUMNS)


def seller_scorecard(base: DataFrame) -> DataFrame:
    """Per purchase month and seller: hand-over to the carrier against the
    shipping limit, delivery lateness and freight share, ranked within the
    seller's state and month by late hand-over rate (worst first).

    A hand-over is checked when both the carrier pickup and the shipping limit
    are known; it is late when the pickup is after the limit. ``base`` has one
    row per order and seller.
    """
    rows = base.filter(F.col("order_purchase_month").isNotNull())
    carrier, limit = F.col("order_delivered_carrier_ts"), F.col("max_shipping_limit_ts")
    checked = carrier.isNotNull() & limit.isNotNull()
    delta = F.col("delivery_delta_days")
    keys = ["order_purchase_month", "seller_id"]
    item_value = F.coalesce(F.col("order_seller_item_value"), F.lit(0.0))
    freight = F.coalesce(F.col("order_seller_freight_value"), F.lit(0.0))
    stats = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.max("seller_state").alias("seller_state"),
        F.count_if(checked).alias("handovers_checked"),
        F.avg(F.when(checked, F.when(carrier > limit, 1.0).otherwise(0.0))).alias("late_handover_rate"),
        F.count_if(delta.isNotNull()).alias("delivered_orders"),
        F.avg(F.when(delta.isNotNull(), F.when(delta > 0, 1.0).otherwise(0.0))).alias("late_delivery_rate"),
        F.avg(delta).alias("avg_delivery_delta_days"),
        money_sum(freight).alias("_freight"),
        money_sum(item_value + freight).alias("_gross"),
    )
    out = stats.withColumn(
        "freight_share", F.when(F.col("_gross") > 0, F.col("_freight") / F.col("_gross"))
    )
    w = Window.partitionBy("order_purchase_month", "seller_state").orderBy(F.col("late_handover_rate").desc_nulls_last())
    return out.withColumn("late_handover_rank_in_state", F.dense_rank().over(w)).select(*SCORECARD_COLUMNS)


WORD_COLUMNS = ["delivery_status_bucket", "word_rank", "word", "mentions", "reviews_mentioning"]
# Words are maximal runs of Unicode letters and digits.
WORD_SPLIT = r"[^\p{L}\p{N}]+"


def complaint_words(reviews: DataFrame, facts: DataFrame, max_score: int = 2, top_n: int = 20) -> DataFrame:
    """The ``top_n`` most frequent words of low-score review comments per
    delivery status bucket, counting every word of every whole comment.

    Words are lower-cased runs of letters and digits. Occurrences are first counted per review, then
    summed per (bucket, word) with map-side combining, so a very common word
    is not gathered in one task; the ranking runs over those sums.
    """
    orders = facts.select("order_id", "delivery_status_bucket").dropDuplicates(["order_id"])
    low = (
        reviews.filter(F.col("order_id").isNotNull() & F.col("review_id").isNotNull())
        .dropDuplicates(["order_id", "review_id"])
        .filter((F.col("review_score") <= max_score) & F.col("review_comment_message").isNotNull())
        .join(orders, "order_id")
    )
    words = low.select(
        "order_id", "review_id", "delivery_status_bucket",
        F.explode(F.split(F.lower("review_comment_message"), WORD_SPLIT)).alias("word"),
    ).filter(F.col("word") != "")
    per_review = words.groupBy("order_id", "review_id", "delivery_status_bucket", "word").agg(
        F.count(F.lit(1)).alias("_n")
    )
    totals = per_review.groupBy("delivery_status_bucket", "word").agg(
        F.sum("_n").alias("mentions"), F.count(F.lit(1)).alias("reviews_mentioning")
    )
    w = Window.partitionBy("delivery_status_bucket").orderBy(F.col("mentions").desc(), F.col("word").asc())
    return totals.withColumn("word_rank", F.row_number().over(w)).filter(F.col("word_rank") <= top_n).select(
        *WORD_COLUMNS
    )


# Jobs.

def review_delay_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review scores and comment rates per purchase month and delivery status bucket."""
    return review_outcomes(read_table(spark, base_dir, "order_reviews"), facts_from(spark, base_dir))


def review_complaint_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most frequent words of low-score review comments per delivery outcome."""
    return complaint_words(read_table(spark, base_dir, "order_reviews"), facts_from(spark, base_dir))


def seller_delivery_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per seller and month: hand-over against the shipping limit, lateness and freight share.

    Copies of an order or of one of its lines count once.
    """
    lines = raw(spark, base_dir, "order_lines").dropDuplicates(["order_id", "order_item_id"])
    facts = facts_from(spark, base_dir).dropDuplicates(["order_id"])
    return seller_scorecard(order_seller_base(seller_rollup(lines, sellers_from(spark, base_dir)), facts))
