"""Volatility: daily spread, true range, rolling deviation, drawdown and the
volatility-index regime; a monthly summary and a one-row snapshot.

Every daily window shares one partitioning by index. The volatility index is
a single daily context series joined by exact date; Spark's size check decides
whether it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import best_by, pct_change, threshold_label
from strata.operators import expect_warn, join_groups, trailing
from strata.plans.market.series import BENCHMARK, trends_from, vix_from

# Volatility-index regimes: below 15 low, below 25 moderate, below 40
# elevated, else extreme.
VIX_REGIMES = [(15.0, "low"), (25.0, "moderate"), (40.0, "elevated")]
VIX_TOP_REGIME = "extreme"

VOL_COLUMNS = [
    "trade_date", "index_name", "index_category", "open", "high", "low", "close",
    "prev_close", "daily_return_pct", "high_low_spread_pct", "true_range",
    "rolling_vol_21d", "rolling_vol_63d", "rolling_52wk_high", "drawdown_pct",
    "vix_close", "vix_regime",
]
TRUE_RANGE_RULES = {"true_range_non_negative": "true_range IS NULL OR true_range >= 0"}
DRAWDOWN_RULES = {"drawdown_non_positive": "drawdown_pct IS NULL OR drawdown_pct <= 0"}


def high_low_spread(df: DataFrame) -> DataFrame:
    prev = F.col("prev_close")
    return df.withColumn(
        "high_low_spread_pct", F.when(prev > 0, (F.col("high") - F.col("low")) / prev * 100.0)
    )


def true_range(df: DataFrame) -> DataFrame:
    prev, high, low = F.col("prev_close"), F.col("high"), F.col("low")
    return df.withColumn(
        "true_range",
        F.when(prev.isNotNull(), F.greatest(high - low, F.abs(high - prev), F.abs(low - prev))),
    )


def rolling_volatility(df: DataFrame, windows=(21, 63), series="index_name", time="trade_date") -> DataFrame:
    """Sample deviation of daily returns over the last n rows (not annualised)."""
    for n in windows:
        df = df.withColumn(f"rolling_vol_{n}d", trailing(F.stddev_samp, "daily_return_pct", series, time, n))
    return df


def drawdown(df: DataFrame, rows: int = 252, series="index_name", time="trade_date") -> DataFrame:
    """Trailing high over ``rows`` rows and the percent drop of close from it."""
    return df.withColumn("rolling_52wk_high", trailing(F.max, "close", series, time, rows)).withColumn(
        "drawdown_pct", pct_change("close", "rolling_52wk_high")
    )


def vix_regime(value) -> F.Column:
    return threshold_label(value, VIX_REGIMES, VIX_TOP_REGIME)


def attach_vix(df: DataFrame, vix: DataFrame) -> DataFrame:
    """Left join the volatility-index close on the exact date (k rows give k rows)."""
    return df.join(vix.select("trade_date", F.col("close").alias("vix_close")), "trade_date", "left")


def volatility_daily(daily: DataFrame, vix: DataFrame) -> DataFrame:
    base = daily.select(
        "trade_date", "index_name", "index_category", "open", "high", "low", "close",
        "prev_close", "daily_return_pct",
    )
    measures = drawdown(rolling_volatility(true_range(high_low_spread(base))))
    return attach_vix(measures, vix).withColumn("vix_regime", vix_regime(F.col("vix_close"))).select(*VOL_COLUMNS)


MONTHLY_VOL_COLUMNS = [
    "index_name", "index_category", "trade_month_date", "avg_high_low_spread_pct",
    "avg_true_range", "monthly_vol_stdev", "monthly_return_pct", "max_drawdown_in_month",
    "avg_vix_in_month", "dominant_vix_regime", "instability_flag",
]


def volatility_monthly(vol_daily: DataFrame, instability_quantile: float = 0.9, exact: bool = False) -> DataFrame:
    """Monthly spreads, dispersion, summed return, deepest drawdown, regime and
    an instability flag (deviation above the index's all-history quantile)."""
    monthly = (
        vol_daily.withColumn("trade_month_date", F.trunc("trade_date", "month"))
        .groupBy("index_name", "index_category", "trade_month_date")
        .agg(
            F.avg("high_low_spread_pct").alias("avg_high_low_spread_pct"),
            F.avg("true_range").alias("avg_true_range"),
            F.stddev_samp("daily_return_pct").alias("monthly_vol_stdev"),
            F.sum(F.coalesce(F.col("daily_return_pct"), F.lit(0.0))).alias("monthly_return_pct"),
            F.min("drawdown_pct").alias("max_drawdown_in_month"),
            F.avg("vix_close").alias("avg_vix_in_month"),
            dominant_regime("vix_regime").alias("dominant_vix_regime"),
        )
    )
    return instability_flag(monthly, instability_quantile, exact).select(*MONTHLY_VOL_COLUMNS)


def dominant_regime(regime: str) -> F.Column:
    """Aggregate: the most frequent non-NULL regime, ties to the smallest name."""
    return F.mode(regime, deterministic=True)


def instability_flag(monthly: DataFrame, quantile: float = 0.9, exact: bool = False) -> DataFrame:
    """Flag months whose deviation is above the index's all-history quantile
    of monthly deviations (NULL when the deviation is NULL). The quantile runs
    over the index's month rows, a table bounded by the calendar: a sketch
    window by default, or with ``exact`` the deviation at ascending position
    ceil(q * n) (``percentile_disc``) joined back per index."""
    keys = ["index_name", "index_category"]
    stdev = F.col("monthly_vol_stdev")
    if exact:
        thresholds = monthly.groupBy(*keys).agg(
            F.expr(f"percentile_disc({quantile}) WITHIN GROUP (ORDER BY monthly_vol_stdev)").alias("_threshold")
        )
        flagged = join_groups(monthly, thresholds, keys)
        return flagged.withColumn("instability_flag", F.when(stdev.isNotNull(), stdev > F.col("_threshold"))).drop(
            "_threshold"
        )
    threshold = F.percentile_approx("monthly_vol_stdev", quantile, 10000).over(Window.partitionBy(*keys))
    return monthly.withColumn("instability_flag", F.when(stdev.isNotNull(), stdev > threshold))


def volatility_summary(vol_daily: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Exactly one row describing the latest date and the benchmark's history.

    One pass: the daily rows are reduced per trade date (partial aggregation
    before the shuffle), and the snapshot is picked from that table, which
    holds one row per date.
    """
    is_bench = F.col("index_name") == F.lit(benchmark)
    vix = F.col("vix_close")
    per_date = vol_daily.groupBy("trade_date").agg(
        best_by("index_name", "rolling_vol_21d").alias("most"),
        best_by("index_name", "rolling_vol_21d", highest=False).alias("least"),
        F.min_by(
            F.struct("rolling_vol_21d", "vix_close", "vix_regime"),
            F.when(is_bench, F.struct(vix.isNull(), -vix)),
        ).alias("bench"),
        F.max("vix_close").alias("day_vix"),
        F.min(F.when(is_bench, F.col("drawdown_pct"))).alias("bench_drawdown"),
    )
    day_vix = F.col("day_vix")
    picked = per_date.agg(
        F.max("trade_date").alias("data_through_date"),
        F.max_by(F.struct("most", "least", "bench"), "trade_date").alias("_latest"),
        F.max("day_vix").alias("highest_ever_vix"),
        F.min_by("trade_date", F.when(day_vix.isNotNull(), F.struct(-day_vix, F.col("trade_date")))).alias(
            "highest_ever_vix_date"
        ),
        F.min("bench_drawdown").alias("max_benchmark_drawdown_ever"),
    )
    return picked.select(
        "data_through_date",
        F.col("_latest.most").alias("most_volatile_index_21d"),
        F.col("_latest.least").alias("least_volatile_index_21d"),
        F.col("_latest.bench.rolling_vol_21d").alias("benchmark_current_vol_21d"),
        F.col("_latest.bench.vix_close").alias("current_vix_close"),
        F.col("_latest.bench.vix_regime").alias("current_vix_regime"),
        "highest_ever_vix",
        "highest_ever_vix_date",
        "max_benchmark_drawdown_ever",
        F.current_timestamp().alias("kpi_generated_ts"),
    )


# Jobs.

def volatility_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return volatility_daily(trends_from(spark, base_dir), vix_from(spark, base_dir))


def index_volatility_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily volatility measures with the volatility index; counts negative true ranges."""
    return expect_warn(volatility_from(spark, base_dir), TRUE_RANGE_RULES | DRAWDOWN_RULES, "index_volatility_daily")


def volatility_monthly_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly volatility per index with dominant regime and instability flag."""
    return volatility_monthly(volatility_from(spark, base_dir))


def volatility_exec_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row volatility snapshot on the latest date."""
    return volatility_summary(volatility_from(spark, base_dir))
