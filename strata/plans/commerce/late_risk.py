"""How likely an order is to arrive late, judged when the carrier picks it up.

A tree ensemble learns from orders delivered before the held-out months began. It
sees only what is known at pickup: dates up to then, the promised date, what is in
the parcels and how far they go. The trained model is stored and can score any
orders with the same columns; a missing value is a value of its own for it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import utc_date, utc_midnight, utc_month_start
from strata.plans.commerce.delivery import facts_from
from strata.plans.commerce.geo import distance_km, sellers_from
from strata.plans.commerce.raw import raw
from strata.session import fresh_dir, materialize

HELD_OUT_MONTHS = 3
MISSING = -1.0
FEATURES = [
    "days_to_promise", "days_since_purchase", "days_since_approval", "promised_days", "pickup_weekday", "pickup_month",
    "items", "sellers", "weight_g", "volume_cm3", "price", "freight", "distance_km", "same_state",
]


def days_between(later: str | Column, earlier: str | Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / 86_400e6


def parcels(lines: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """What an order's lines say about its parcels; its sellers' mean place stands for where they start."""
    volume = F.col("product_length_cm") * F.col("product_height_cm") * F.col("product_width_cm")
    sizes = products.select("product_id", "product_weight_g", volume.alias("volume"))
    places = sellers.select("seller_id", "seller_lat", "seller_lng", "seller_state")
    once = lines.dropDuplicates(["order_id", "order_item_id"])
    return once.join(sizes, "product_id", "left").join(places, "seller_id", "left").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.approx_count_distinct("seller_id").alias("sellers"),
        F.sum("product_weight_g").alias("weight_g"),
        F.sum("volume").alias("volume_cm3"),
        F.sum("price").alias("price"),
        F.sum("freight_value").alias("freight"),
        F.avg("seller_lat").alias("from_lat"),
        F.avg("seller_lng").alias("from_lng"),
        F.min("seller_state").alias("from_state"),
    )


def pickup_features(facts: DataFrame, shipped: DataFrame) -> DataFrame:
    """``facts`` of picked-up orders with the columns of ``FEATURES``, none of them NULL."""
    pickup, promise = F.col("order_delivered_carrier_ts"), F.col("order_estimated_delivery_ts")
    values = {
        "days_to_promise": days_between(promise, pickup),
        "days_since_purchase": days_between(pickup, "order_purchase_ts"),
        "days_since_approval": days_between(pickup, "order_approved_ts"),
        "promised_days": days_between(promise, "order_purchase_ts"),
        "pickup_weekday": F.dayofweek(utc_date(pickup)),
        "pickup_month": F.month(utc_date(pickup)),
        "distance_km": distance_km(F.col("from_lat"), F.col("from_lng"), F.col("customer_lat"), F.col("customer_lng")),
        "same_state": F.col("from_state") == F.col("customer_state"),
    }
    rows = facts.join(shipped, "order_id", "left")
    known = lambda name: F.coalesce(values.get(name, F.col(name)).cast("double"), F.lit(MISSING)).alias(name)
    return rows.select(*facts.columns, *(known(name) for name in FEATURES))


def late_model() -> Pipeline:
    trees = GBTClassifier(labelCol="is_late", featuresCol="features", maxIter=30, maxDepth=4, stepSize=0.15, subsamplingRate=0.8, seed=7)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), trees])


def late_probability(model: PipelineModel, orders: DataFrame) -> DataFrame:
    """``orders`` with ``late_probability``; any rows with the columns of ``FEATURES`` can be scored."""
    scored = model.transform(orders).withColumn("late_probability", vector_to_array("probability")[1])
    return scored.select(*orders.columns, "late_probability")


def split_cases(cases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Orders to learn from and those of the latest ``HELD_OUT_MONTHS`` purchase months.

    Orders that arrived after the first held-out month began are in neither part:
    their outcome was not known then.
    """
    months = cases.select(utc_month_start("order_purchase_ts").alias("month")).distinct()
    first = months.orderBy(F.desc("month")).limit(HELD_OUT_MONTHS).agg(F.min("month").alias("held_from"))
    dated = cases.crossJoin(F.broadcast(first))
    held = utc_month_start("order_purchase_ts") >= F.col("held_from")
    known = F.col("order_delivered_customer_ts") < utc_midnight("held_from")
    return dated.filter(~held & known).drop("held_from"), dated.filter(held).drop("held_from")


def train_and_store(cases: DataFrame, folder: str) -> PipelineModel:
    """Fit on ``cases``, write the model to the new ``folder`` and return it loaded from there."""
    late_model().fit(cases).write().save(folder)
    return PipelineModel.load(folder)


def cases_from(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered orders with a pickup time, each once, with what was known at pickup."""
    facts = facts_from(spark, base_dir).filter("is_late IS NOT NULL AND order_delivered_carrier_ts IS NOT NULL").dropDuplicates(["order_id"])
    shipped = parcels(raw(spark, base_dir, "order_lines"), raw(spark, base_dir, "products"), sellers_from(spark, base_dir))
    return pickup_features(facts, shipped)


def late_delivery_risk(spark: SparkSession, base_dir: str, model_folder: str | None = None) -> DataFrame:
    """Chance of lateness of each order of the latest months, by a model that never saw them.

    The model is stored in ``model_folder``, by default a new scratch folder.
    """
    columns = ["order_id", "is_late", "order_purchase_ts", "order_delivered_customer_ts", *FEATURES]
    train, held_out = split_cases(materialize(cases_from(spark, base_dir).select(*columns)))
    model = train_and_store(train, model_folder or fresh_dir(spark, "late-model"))
    return late_probability(model, held_out).select("order_id", "is_late", "late_probability")
