"""How far items travel, next to the nearest seller of the same product.

Coordinates are zip centroids, so a product's sellers stand at no more different
places than there are zip areas, however many sellers it has. Lines are counted per
product and pair of places before any distance is computed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.commerce.delivery import facts_from
from strata.plans.commerce.geo import distance_km, sellers_from
from strata.plans.commerce.raw import raw

SAME_KM = 0.001  # a seller this little farther than the nearest counts as the nearest


def located(prefix: str) -> Column:
    """Both coordinates are numbers; NULL and not-a-number are no place."""
    lat, lng = F.col(f"{prefix}_lat"), F.col(f"{prefix}_lng")
    return lat.isNotNull() & lng.isNotNull() & ~F.isnan(lat) & ~F.isnan(lng)


def travel_by_state(lines: DataFrame, facts: DataFrame, sellers: DataFrame) -> DataFrame:
    """Mean distance of delivered items and of their nearest possible sellers, per customer state.

    Any seller with a line of the product, delivered or not, could have sent it.
    Lines without product or without a place at either end are left out; copies of
    a line or an order count once.
    """
    places = sellers.filter(located("seller")).select("seller_id", "seller_lat", "seller_lng")
    offers = lines.filter("product_id IS NOT NULL").join(places, "seller_id")
    sources = offers.groupBy("product_id").agg(F.collect_set(F.struct("seller_lat", "seller_lng")).alias("sources"))
    homes = (
        facts.filter((F.col("is_delivered") == 1) & located("customer"))
        .select("order_id", "customer_state", "customer_lat", "customer_lng")
        .dropDuplicates(["order_id"])
    )
    trips = (
        offers.dropDuplicates(["order_id", "order_item_id"])
        .join(homes, "order_id")
        .groupBy("product_id", "customer_state", "customer_lat", "customer_lng", "seller_lat", "seller_lng")
        .agg(F.count(F.lit(1)).alias("items"))
    )
    km_from = lambda lat, lng: distance_km(F.col("customer_lat"), F.col("customer_lng"), lat, lng)
    nearest = F.array_min(F.transform("sources", lambda s: km_from(s["seller_lat"], s["seller_lng"])))
    routes = trips.join(sources, "product_id").select(
        "customer_state", "items", nearest.alias("nearest_km"), km_from(F.col("seller_lat"), F.col("seller_lng")).alias("km")
    )
    extra = F.greatest(F.lit(0.0), F.col("km") - F.col("nearest_km"))
    mean = lambda value: F.sum(F.col("items") * value) / F.sum("items")
    return routes.groupBy("customer_state").agg(
        F.sum("items").alias("items"),
        (mean(F.col("nearest_km")) + mean(extra)).alias("avg_distance_km"),
        mean(F.col("nearest_km")).alias("avg_nearest_km"),
        mean((extra <= SAME_KM).cast("int")).alias("nearest_share"),
    )


def sourcing_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer state, how far items travel and how near the nearest seller of the product is."""
    return travel_by_state(raw(spark, base_dir, "order_lines"), facts_from(spark, base_dir), sellers_from(spark, base_dir))
