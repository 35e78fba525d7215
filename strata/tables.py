"""Access to the raw input tables of both products.

Every raw input is one Parquet dataset named ``<name>.parquet`` in a base
folder. Readers stay lazy: column pruning and filters reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MARKET_TABLES = ("index_registry", "index_bars", "vol_index_bars")
COMMERCE_TABLES = (
    "shop_orders",
    "buyers",
    "merchants",
    "products",
    "category_names",
    "order_lines",
    "order_payments",
    "order_reviews",
    "zip_geo",
)
RAW_TABLES = MARKET_TABLES + COMMERCE_TABLES
HANDOVERS = "seller_handovers"  # an operational log beside the raw sources of the refreshes


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The raw table ``name`` under ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


class RawTables:
    """Lazy attribute access to the raw tables under one base folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)
