"""The rules of every clean and mart table, and the report of how they were kept.

A row that breaks a rule of ``FATAL`` stops the refresh, so the table keeps its
earlier content; rows that break one of ``DROP`` are stored apart from the table;
those that break one of ``WARN`` are only counted.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators import violation_counts
from strata.plans.commerce import delivery, geo, revenue, segments
from strata.plans.market import rotation, series, trends, volatility

FATAL = {
    "payments_clean": revenue.ORDER_PRESENT,
    "payments_per_order": revenue.ROLLUP_FAIL,
    "order_items_revenue": revenue.ORDER_PRESENT,
    "items_per_order": revenue.ORDER_PRESENT,
    "orders_revenue": revenue.ORDER_PRESENT,
    "order_totals": segments.ORDER_PRESENT,
    "delivery_orders": segments.ORDER_PRESENT,
    "trailing_12m_orders": segments.ORDER_PRESENT | segments.PURCHASE_PRESENT,
    "customer_segmentation": segments.PERSONA_RULES,
}
DROP = {
    "payments_clean": revenue.PAYMENT_DROP,
    "order_items_revenue": revenue.ITEM_DROP,
    "orders_revenue": revenue.ORDER_DROP,
}
WARN = {
    "vix_daily_clean": series.VIX_RULES,
    "index_daily_unified": series.OHLC_RULES,
    "index_trends_daily": series.RETURN_RULES,
    "index_volatility_daily": volatility.TRUE_RANGE_RULES | volatility.DRAWDOWN_RULES,
    "sector_monthly_returns": rotation.MONTHLY_RULES,
    "sector_monthly_performance": rotation.PERIOD_RULES,
    "sector_leaders_laggards": rotation.LABEL_RULES,
    "index_monthly_trends": trends.MONTHLY_RULES,
    "geo_zip_centroids": geo.STATE_RULES,
    "payments_clean": revenue.PAYMENT_WARN,
    "product_catalog": revenue.CATEGORY_WARN,
    "order_items_revenue": revenue.ITEM_WARN,
    "orders_revenue": revenue.ORDER_WARN,
    "revenue_monthly": revenue.REVENUE_WARN,
    "revenue_by_category_month": revenue.CATEGORY_WARN,
    "revenue_by_state_month": revenue.STATE_MONTH_WARN,
    "revenue_by_payment_type_month": revenue.PAYMENT_TYPE_MONTH_WARN,
    "delivery_orders": delivery.DELIVERY_WARN,
    "delivery_order_seller": delivery.SELLER_WARN,
}


def rule_report(tables: Mapping[str, DataFrame], rejected: Mapping[str, DataFrame]) -> DataFrame:
    """One row per rule of the given tables: what it does, rows checked and rows failing.

    ``rejected`` has the rows kept out of each table, with ``broken_rules``. They
    count for the rules that drop rows, not for those that warn.
    """
    parts = [violation_counts(tables[name], rules, name).withColumn("action", F.lit("warn")) for name, rules in WARN.items() if name in tables]
    for name, rows in rejected.items():
        judged = rows.select("broken_rules").unionByName(tables[name].select(F.array().cast("array<string>").alias("broken_rules")))
        kept = {rule: f"NOT array_contains(broken_rules, '{rule}')" for rule in DROP[name]}
        parts.append(violation_counts(judged, kept, name).withColumn("action", F.lit("drop")))
    return reduce(DataFrame.unionByName, parts).select("table_name", "rule_name", "action", "rows_checked", "rows_failed")
