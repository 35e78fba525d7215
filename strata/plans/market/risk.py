"""Drawdown episodes per index and sector breadth.

Episodes are islands of rows below the running all-time high of an index:
one window pass numbers the highs, one aggregate per (index, episode) gives
peak, trough and depth, and a window over the small episode table finds the
recovery date (the next new high). Breadth aggregates per trade date the
share of sector indices closing above their rolling mean.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import pct_change
from strata.operators import trailing
from strata.plans.market.series import trends_from

EPISODE_COLUMNS = [
    "index_name", "index_category", "episode_no", "peak_date", "peak_close", "start_date", "trough_date",
    "trough_close", "max_drawdown_pct", "trading_days_below", "recovery_date",
]
BREADTH_COLUMNS = ["trade_date", "sector_count", "above_mean_count", "breadth_pct"]


def drawdown_episodes(daily: DataFrame, min_depth_pct: float = 5.0) -> DataFrame:
    """Declines from a running high of at least ``min_depth_pct`` percent.

    A row at or above the running high starts a new episode number; the rows
    after it that close below that high form the episode. The recovery date is
    the next row at a new high, NULL while the index has not recovered.
    """
    upto = Window.partitionBy("index_name").orderBy("trade_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    numbered = (
        daily.select("index_name", "index_category", "trade_date", "close")
        .withColumn("_high", F.max("close").over(upto))
        .withColumn("_is_high", F.col("close") >= F.col("_high"))
        .withColumn("episode_no", F.sum(F.col("_is_high").cast("int")).over(upto))
    )
    below = ~F.col("_is_high")
    episodes = numbered.groupBy("index_name", "index_category", "episode_no").agg(
        F.max_by("trade_date", F.when(F.col("_is_high"), F.col("trade_date"))).alias("peak_date"),
        F.max_by("close", F.when(F.col("_is_high"), F.col("trade_date"))).alias("peak_close"),
        F.min(F.when(below, F.col("trade_date"))).alias("start_date"),
        F.min_by("trade_date", F.when(below, F.struct("close", "trade_date"))).alias("trough_date"),
        F.min(F.when(below, F.col("close"))).alias("trough_close"),
        F.count_if(below).alias("trading_days_below"),
        F.min("trade_date").alias("_first_date"),
    )
    series = Window.partitionBy("index_name").orderBy("episode_no")
    return (
        episodes.withColumn("recovery_date", F.lead("_first_date").over(series))
        .withColumn("max_drawdown_pct", pct_change("trough_close", "peak_close"))
        .filter((F.col("trading_days_below") > 0) & (F.col("max_drawdown_pct") <= -min_depth_pct))
        .select(*EPISODE_COLUMNS)
    )


def sector_breadth(daily: DataFrame, window_rows: int = 50) -> DataFrame:
    """Per trade date: sector indices and how many close above their rolling mean."""
    sectors = daily.filter(F.col("index_category") == "sector").withColumn(
        "_mean", trailing(F.avg, "close", "index_name", "trade_date", window_rows)
    )
    return (
        sectors.groupBy("trade_date")
        .agg(
            F.count(F.lit(1)).alias("sector_count"),
            F.count_if(F.col("close") > F.col("_mean")).alias("above_mean_count"),
        )
        .withColumn("breadth_pct", F.col("above_mean_count") * 100.0 / F.col("sector_count"))
        .select(*BREADTH_COLUMNS)
    )


# Jobs.

def index_drawdown_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Declines of at least 5% from each index's running high."""
    return drawdown_episodes(trends_from(spark, base_dir))


def sector_breadth_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per trade date, how many sector indices close above their 50-row mean."""
    return sector_breadth(trends_from(spark, base_dir))
