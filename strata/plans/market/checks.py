"""Warning-rule report over the clean market tables: rows are never removed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from strata.operators import violation_counts
from strata.plans.market import rotation, series, volatility


def dq_warn_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per (table, warning rule): rows checked and rows failing."""
    unified = series.unified_from(spark, base_dir)
    trends = series.trend_daily(unified)
    vix = series.vix_from(spark, base_dir)
    parts = [
        violation_counts(vix, series.VIX_RULES, "vix_daily_clean"),
        violation_counts(unified, series.OHLC_RULES, "index_daily_unified"),
        violation_counts(trends, series.RETURN_RULES, "index_trends_daily"),
        violation_counts(volatility.volatility_daily(trends, vix), volatility.TRUE_RANGE_RULES,
                         "index_volatility_daily"),
        violation_counts(rotation.sector_monthly(trends), rotation.MONTHLY_RULES, "sector_monthly_returns"),
    ]
    return reduce(DataFrame.unionByName, parts)
