"""Forecasting inputs: the daily feature matrix and yearly return distributions."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import lag_rows, trailing
from strata.plans.market.series import trends_from, vix_from
from strata.plans.market.volatility import attach_vix, high_low_spread, rolling_volatility

FEATURE_COLUMNS = [
    "trade_date", "index_name", "index_category", "close", "daily_return_pct",
    "lag_return_1d", "lag_return_5d", "lag_return_21d", "rolling_mean_5d", "rolling_mean_21d",
    "rolling_vol_21d", "rolling_vol_63d", "high_low_spread_pct", "trade_year", "trade_month",
    "trade_quarter", "day_of_week", "is_month_end", "is_quarter_end", "month_sin", "month_cos",
    "dow_sin", "dow_cos", "vix_close", "pe", "pb", "div_yield",
]


def lag_features(df: DataFrame, lags=(1, 5, 21)) -> DataFrame:
    for n in lags:
        df = df.withColumn(f"lag_return_{n}d", lag_rows("daily_return_pct", "index_name", "trade_date", n))
    return df


def rolling_means(df: DataFrame, windows=(5, 21)) -> DataFrame:
    for n in windows:
        df = df.withColumn(f"rolling_mean_{n}d", trailing(F.avg, "close", "index_name", "trade_date", n))
    return df


def cyclical_encoding(df: DataFrame, week_period: int = 5) -> DataFrame:
    """Sine and cosine of the month (period 12) and day of week (period 5)."""
    month_angle = F.col("trade_month") * (2 * math.pi / 12)
    dow_angle = F.col("day_of_week") * (2 * math.pi / week_period)
    return (
        df.withColumn("month_sin", F.sin(month_angle))
        .withColumn("month_cos", F.cos(month_angle))
        .withColumn("dow_sin", F.sin(dow_angle))
        .withColumn("dow_cos", F.cos(dow_angle))
    )


def feature_matrix(daily: DataFrame, vix: DataFrame) -> DataFrame:
    """Lags, rolling means and deviations, spread and encodings; VIX by exact date."""
    per_series = rolling_volatility(high_low_spread(rolling_means(lag_features(daily))))
    return attach_vix(cyclical_encoding(per_series), vix).select(*FEATURE_COLUMNS)


DISTRIBUTION_COLUMNS = [
    "index_name", "trade_year", "n_trading_days", "mean_daily_return", "stddev_daily_return",
    "skewness_daily_return", "kurtosis_daily_return", "pct_positive_days", "max_daily_return",
    "min_daily_return", "percentile_5th", "percentile_25th", "percentile_75th",
    "percentile_95th", "sharpe_proxy",
]


PERCENTILES = (0.05, 0.25, 0.75, 0.95)


def _percentiles(column: str, exact: bool) -> list:
    """The four return percentiles: one sketch array, or, with ``exact``, the
    value at ascending position ceil(p * n) (``percentile_disc``; each index
    and year holds at most one row per trading day, so this stays small)."""
    if exact:
        return [F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY {column})") for p in PERCENTILES]
    sketch = F.percentile_approx(column, F.array(*[F.lit(p) for p in PERCENTILES]), 10000)
    return [sketch[i] for i in range(len(PERCENTILES))]


def return_distribution(daily: DataFrame, periods_per_year: int = 252, exact: bool = False) -> DataFrame:
    """Moments, share of up days, extremes, percentiles and a Sharpe-like ratio
    per index and year; the four percentiles come from one sketch unless
    ``exact`` is set."""
    r = F.col("daily_return_pct")
    stats = (
        daily.filter(r.isNotNull())
        .groupBy("index_name", "trade_year")
        .agg(
            F.count(F.lit(1)).alias("n_trading_days"),
            F.avg(r).alias("mean_daily_return"),
            F.stddev_samp(r).alias("stddev_daily_return"),
            F.skewness(r).alias("skewness_daily_return"),
            F.kurtosis(r).alias("kurtosis_daily_return"),
            F.avg(F.when(r > 0, 1.0).otherwise(0.0)).alias("pct_positive_days"),
            F.max(r).alias("max_daily_return"),
            F.min(r).alias("min_daily_return"),
            *[c.alias(name) for c, name in zip(
                _percentiles("daily_return_pct", exact),
                ["percentile_5th", "percentile_25th", "percentile_75th", "percentile_95th"],
            )],
        )
    )
    sd = F.col("stddev_daily_return")
    return (
        stats.withColumn(
            "sharpe_proxy", F.when(sd > 0, F.col("mean_daily_return") / sd * math.sqrt(periods_per_year))
        )
        .select(*DISTRIBUTION_COLUMNS)
    )


# Jobs.

def forecast_features_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily feature matrix for forecasting models."""
    return feature_matrix(trends_from(spark, base_dir), vix_from(spark, base_dir))


def return_distribution_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly distribution statistics of each index's daily returns."""
    return return_distribution(trends_from(spark, base_dir))
