"""Raw-load rules of the commerce sources.

Each raw table keeps its source's columns; rows breaking an entity-id or zip
rule are dropped at load. Clean tables read the raw tables through these rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import expect_drop
from strata.tables import read_table

# Raw-load rules per commerce source (a NULL result breaks a rule).
RAW_RULES: dict[str, dict[str, str]] = {
    "buyers": {
        "customer_id_present": "customer_id IS NOT NULL",
        "zip_positive": "customer_zip_code_prefix > 0",
    },
    "merchants": {"seller_id_present": "seller_id IS NOT NULL"},
    "products": {"product_id_present": "product_id IS NOT NULL"},
    "category_names": {},
    "shop_orders": {"order_id_present": "order_id IS NOT NULL"},
    "order_lines": {"order_id_present": "order_id IS NOT NULL"},
    "order_payments": {"order_id_present": "order_id IS NOT NULL"},
    "order_reviews": {"review_id_present": "review_id IS NOT NULL"},
    "zip_geo": {},
}

# Order statuses the marketplace emits.
KNOWN_STATUSES = (
    "created", "approved", "invoiced", "processing", "shipped", "delivered", "unavailable", "canceled",
)


def raw(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A commerce source with its raw-load rules applied."""
    return expect_drop(read_table(spark, base_dir, name), RAW_RULES[name])
