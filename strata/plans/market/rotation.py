"""Sector rotation: monthly sector bars, strength against the benchmark, rank
within the month, rolling strength, momentum signal, leaders and laggards, and
a one-row snapshot.

Month tables hold one row per index and month. The benchmark return and the
rank come from one window partitioned by month, so the benchmark needs no
separate join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import best_by, pct_change
from strata.operators import expect_warn, top_and_bottom, trailing, with_anchor
from strata.plans.market.series import BENCHMARK, trends_from

ROTATION_CATEGORIES = ("sector", "broad")

SECTOR_MONTHLY_COLUMNS = [
    "index_name", "index_category", "trade_year", "trade_month", "trade_month_date",
    "month_open", "month_close", "monthly_high", "monthly_low", "monthly_return_pct",
    "monthly_range_pct", "benchmark_monthly_return", "relative_strength", "sector_rank_in_month",
]
PERFORMANCE_COLUMNS = SECTOR_MONTHLY_COLUMNS + ["rolling_rs_3m", "rolling_rs_6m", "momentum_signal"]
LEADER_COLUMNS = [
    "trade_month_date", "position_label", "index_name", "monthly_return_pct",
    "relative_strength", "sector_rank_in_month",
]
MONTHLY_RULES = {"monthly_return_range": "monthly_return_pct IS NULL OR monthly_return_pct BETWEEN -60 AND 60"}
LABEL_RULES = {"position_label_not_null": "position_label IS NOT NULL"}
PERIOD_RULES = {"trade_month_date_not_null": "trade_month_date IS NOT NULL"}


def period_bars(daily: DataFrame) -> DataFrame:
    """First, last, highest and lowest close per index and month, return and range."""
    return (
        daily.withColumn("trade_month_date", F.trunc("trade_date", "month"))
        .groupBy("index_name", "index_category", "trade_year", "trade_month", "trade_month_date")
        .agg(
            F.min_by("close", "trade_date").alias("month_open"),
            F.max_by("close", "trade_date").alias("month_close"),
            F.max("close").alias("monthly_high"),
            F.min("close").alias("monthly_low"),
        )
        .withColumn("monthly_return_pct", pct_change("month_close", "month_open"))
        .withColumn(
            "monthly_range_pct",
            F.when(
                F.col("month_open") > 0,
                (F.col("monthly_high") - F.col("monthly_low")) / F.col("month_open") * 100.0,
            ),
        )
    )


def relative_strength(monthly: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """The benchmark's return in the same month and each row's excess over it
    (NULL when the benchmark has no row that month)."""
    month = Window.partitionBy("trade_month_date")
    bench = F.max(F.when(F.col("index_name") == F.lit(benchmark), F.col("monthly_return_pct"))).over(month)
    return monthly.withColumn("benchmark_monthly_return", bench).withColumn(
        "relative_strength", F.col("monthly_return_pct") - F.col("benchmark_monthly_return")
    )


def rank_in_period(monthly: DataFrame) -> DataFrame:
    """Dense rank of the monthly return within its month, highest first."""
    month = Window.partitionBy("trade_month_date").orderBy(F.col("monthly_return_pct").desc())
    return monthly.withColumn("sector_rank_in_month", F.dense_rank().over(month))


def sector_monthly(daily: DataFrame, benchmark: str = BENCHMARK,
                   categories=ROTATION_CATEGORIES) -> DataFrame:
    """Monthly bars of sector and broad indices with relative strength and rank.

    Both month windows share one partitioning, so they cost one shuffle.
    """
    bars = period_bars(daily.filter(F.col("index_category").isin(*categories)))
    return rank_in_period(relative_strength(bars, benchmark)).select(*SECTOR_MONTHLY_COLUMNS)


def momentum_signal(strength, ret) -> F.Column:
    s, r = F.col(strength), F.col(ret)
    return (
        F.when(s.isNull() | r.isNull(), F.lit(None).cast("string"))
        .when((s > 0) & (r > 0), "leading")
        .when(s > 0, "deteriorating")
        .when(r > 0, "recovering")
        .otherwise("lagging")
    )


def sector_performance(monthly: DataFrame, windows=(3, 6)) -> DataFrame:
    """Rolling mean relative strength over month rows and the four-way signal."""
    out = monthly
    for n in windows:
        out = out.withColumn(
            f"rolling_rs_{n}m", trailing(F.avg, "relative_strength", "index_name", "trade_month_date", n)
        )
    return out.withColumn(
        "momentum_signal", momentum_signal("rolling_rs_3m", "monthly_return_pct")
    ).select(*PERFORMANCE_COLUMNS)


def leaders_laggards(performance: DataFrame, n: int = 3) -> DataFrame:
    """Top and bottom ``n`` sector indices by monthly return in each month."""
    sectors = performance.filter(F.col("index_category") == "sector")
    labelled = top_and_bottom(
        sectors, ["trade_month_date"], "monthly_return_pct", "index_name", n, "leader", "laggard"
    )
    return labelled.select(*LEADER_COLUMNS)


def sector_summary(performance: DataFrame) -> DataFrame:
    """Exactly one row: latest month, leading/lagging sector and YTD best/worst."""
    anchor = performance.agg(F.max("trade_month_date").alias("_anchor"))
    sectors = with_anchor(performance.filter(F.col("index_category") == "sector"), anchor)
    current = sectors.filter(F.col("trade_month_date") == F.col("_anchor")).agg(
        best_by("index_name", "relative_strength").alias("current_leading_sector"),
        best_by("index_name", "relative_strength", highest=False).alias("current_lagging_sector"),
    )
    ytd = (
        sectors.filter(F.year("trade_month_date") == F.year("_anchor"))
        .groupBy("index_name")
        .agg(F.sum("monthly_return_pct").alias("ytd"))
        .agg(
            best_by("index_name", "ytd").alias("best_sector_ytd"),
            best_by("index_name", "ytd", highest=False).alias("worst_sector_ytd"),
            F.max("ytd").alias("best_sector_ytd_return_pct"),
            F.min("ytd").alias("worst_sector_ytd_return_pct"),
        )
    )
    return (
        anchor.withColumnRenamed("_anchor", "data_through_date")
        .crossJoin(current)
        .crossJoin(ytd)
        .select(
            "data_through_date", "current_leading_sector", "current_lagging_sector",
            "best_sector_ytd", "worst_sector_ytd", "best_sector_ytd_return_pct",
            "worst_sector_ytd_return_pct", F.current_timestamp().alias("kpi_generated_ts"),
        )
    )


# Jobs.

def sector_monthly_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return sector_monthly(trends_from(spark, base_dir))


def sector_monthly_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly sector and broad bars with strength and rank; counts returns outside ±60."""
    return expect_warn(sector_monthly_from(spark, base_dir), MONTHLY_RULES, "sector_monthly_returns")


def sector_monthly_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly sector performance with rolling strength and momentum signal."""
    return sector_performance(sector_monthly_from(spark, base_dir))


def sector_leaders_laggards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top and bottom sector indices per month, labelled by position."""
    out = leaders_laggards(sector_performance(sector_monthly_from(spark, base_dir)))
    return expect_warn(out, LABEL_RULES, "sector_leaders_laggards")


def sector_exec_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row sector snapshot for the latest month and year to date."""
    return sector_summary(sector_performance(sector_monthly_from(spark, base_dir)))
