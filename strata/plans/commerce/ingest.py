"""Raw-layer jobs of the commerce product: manifest-driven ingestion of the
nine sources and seeded samples for scaling runs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.commerce.raw import RAW_RULES
from strata.sources import Manifest, SourceEntry, ingest, labelled_samples, load, load_counts
from strata.tables import COMMERCE_TABLES, read_table

COMMERCE_MANIFEST = Manifest(
    "",
    [SourceEntry(f"{name}.parquet", name, file_format="parquet", dq_rules=dict(RAW_RULES[name]))
     for name in COMMERCE_TABLES],
)


def commerce_raw_tables(spark: SparkSession, base_dir: str) -> dict:
    """Raw commerce tables, one per source, after the raw-load rules."""
    return ingest(spark, COMMERCE_MANIFEST.with_base_path(base_dir))


def commerce_bronze_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the raw tables; rows read and kept per source after the raw-load rules.

    Kept rows are counted in the stored tables.
    """
    loaded = load(spark, COMMERCE_MANIFEST.with_base_path(base_dir), "commerce_bronze")
    read = load_counts(loaded).select("table_name", "rows_read")
    kept = [spark.table(f"commerce_bronze.{name}").agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows_kept")) for name in loaded]
    return read.join(reduce(DataFrame.unionByName, kept), "table_name")


def seeded_row_sample(spark: SparkSession, base_dir: str, fractions=(0.5, 0.1), seed: int = 42) -> DataFrame:
    """Orders and order lines sampled separately at each fraction."""
    tables = {name: read_table(spark, base_dir, name) for name in ("shop_orders", "order_lines")}
    return labelled_samples(tables, fractions, seed)
