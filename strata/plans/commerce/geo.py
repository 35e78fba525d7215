"""Geography: zip-prefix centroids and the customer and seller dimensions.

Centroids aggregate raw points per (zip prefix, state) with partial
aggregation, so a downtown prefix holding a large share of the points is
reduced map-side before the shuffle. Dimensions match centroids on zip *and*
state with a left join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import lower_trim, upper_trim
from strata.operators import expect_warn
from strata.plans.commerce.raw import raw

CENTROID_COLUMNS = ["zip_code_prefix", "geo_state", "avg_lat", "avg_lng", "geo_city"]
CUSTOMER_COLUMNS = [
    "customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city_std",
    "customer_state", "customer_lat", "customer_lng",
]
SELLER_COLUMNS = [
    "seller_id", "seller_zip_code_prefix", "seller_city_std", "seller_state", "seller_lat", "seller_lng",
]
STATE_RULES = {"valid_state": "length(geo_state) = 2"}
EARTH_KM = 6371.0


def distance_km(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Great-circle distance of two places in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(a - b) / 2), 2)
    chord = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lng_a, lng_b)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(F.lit(1.0), chord)))


def zip_centroids(zip_geo: DataFrame) -> DataFrame:
    """Mean coordinates and the smallest standardised city per (zip, state)."""
    points = zip_geo.select(
        F.col("geolocation_zip_code_prefix").try_cast("int").alias("zip_code_prefix"),
        upper_trim("geolocation_state").alias("geo_state"),
        lower_trim("geolocation_city").alias("geo_city"),
        F.col("geolocation_lat").try_cast("double").alias("lat"),
        F.col("geolocation_lng").try_cast("double").alias("lng"),
    ).filter(F.col("zip_code_prefix").isNotNull())
    return points.groupBy("zip_code_prefix", "geo_state").agg(
        F.avg("lat").alias("avg_lat"),
        F.avg("lng").alias("avg_lng"),
        F.min("geo_city").alias("geo_city"),
    ).select(*CENTROID_COLUMNS)


def _match_centroid(df: DataFrame, centroids: DataFrame, prefix: str) -> DataFrame:
    points = centroids.select(
        F.col("zip_code_prefix").alias(f"{prefix}_zip_code_prefix"),
        F.col("geo_state").alias(f"{prefix}_state"),
        F.col("avg_lat").alias(f"{prefix}_lat"),
        F.col("avg_lng").alias(f"{prefix}_lng"),
    )
    return df.join(points, [f"{prefix}_zip_code_prefix", f"{prefix}_state"], "left")


def customer_dimension(buyers: DataFrame, centroids: DataFrame) -> DataFrame:
    """Buyers with standardised city and state and their zip centroid."""
    std = buyers.select(
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        lower_trim("customer_city").alias("customer_city_std"),
        upper_trim("customer_state").alias("customer_state"),
    )
    return _match_centroid(std, centroids, "customer").select(*CUSTOMER_COLUMNS)


def seller_dimension(merchants: DataFrame, centroids: DataFrame) -> DataFrame:
    """Sellers with integer zip, standardised city and state and their centroid."""
    std = merchants.select(
        "seller_id",
        F.col("seller_zip_code_prefix").try_cast("int").alias("seller_zip_code_prefix"),
        lower_trim("seller_city").alias("seller_city_std"),
        upper_trim("seller_state").alias("seller_state"),
    )
    return _match_centroid(std, centroids, "seller").select(*SELLER_COLUMNS)


# Inputs shared by the commerce jobs.

def centroids_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return zip_centroids(raw(spark, base_dir, "zip_geo"))


def customers_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_dimension(raw(spark, base_dir, "buyers"), centroids_from(spark, base_dir))


def sellers_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return seller_dimension(raw(spark, base_dir, "merchants"), centroids_from(spark, base_dir))


# Jobs.

def geo_zip_centroids(spark: SparkSession, base_dir: str) -> DataFrame:
    """One centroid per zip prefix and state; states not two letters long are counted."""
    return expect_warn(centroids_from(spark, base_dir), STATE_RULES, "geo_zip_centroids")


def customer_geo(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer dimension with standardised city and state and the matching zip centroid."""
    return customers_from(spark, base_dir)


def seller_geo(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seller dimension with integer zip, standardised city and state and the matching centroid."""
    return sellers_from(spark, base_dir)
