"""Conforming the market series: unified daily bars, the clean volatility index
and daily trend rows (previous close, return and calendar parts).

Windows are partitioned by index, so a refresh shuffles the bars once by
series. Every (index, trade date) holds one row after deduplication, which
bounds a series to one row per trading day of its history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import pct_change, yyyy_mm_dd
from strata.operators import expect_warn, keep_best, lag_rows
from strata.tables import RawTables

BENCHMARK = "QX 50"

UNIFIED_COLUMNS = [
    "trade_date", "index_name", "index_category", "open", "high", "low", "close",
    "volume", "turnover", "pe", "pb", "div_yield", "is_zero_ohlc", "ingestion_ts",
]
TREND_COLUMNS = [
    "trade_date", "index_name", "index_category", "open", "high", "low", "close",
    "volume", "turnover", "pe", "pb", "div_yield", "prev_close", "daily_return_pct",
    "trade_year", "trade_month", "trade_quarter", "trade_week", "day_of_week",
    "is_month_end", "is_quarter_end",
]
VIX_COLUMNS = [
    "trade_date", "open", "high", "low", "close", "previous_close", "change_abs",
    "change_pct", "ingestion_ts",
]

# Warning rules of the clean market tables (rows are kept and counted).
OHLC_RULES = {"ohlc_sanity": "is_zero_ohlc OR (high >= low AND high >= close AND low <= close)"}
VIX_RULES = {"vix_range": "close BETWEEN 8 AND 100"}
RETURN_RULES = {"return_range": "daily_return_pct IS NULL OR daily_return_pct BETWEEN -30 AND 30"}

# Order that picks the kept bar among rows of one (index, date): highest
# close, then smallest open, high, low, volume, turnover, pe, pb, div_yield,
# with NULL lowest.
_TIE_COLUMNS = ["open", "high", "low", "volume", "turnover", "pe", "pb", "div_yield"]


def normalize_bars(df: DataFrame, index_name=None, index_category=None, zeros_are_missing: bool = False) -> DataFrame:
    """Raw bar columns to the unified layout, one output row per input row.

    Parses ``Date`` strictly as ``yyyy-MM-dd``, snake-cases the columns, tags
    the series (from literals, or from ``index_name``/``index_category``
    columns already present), pads missing ``Volume``/``Turnover`` with NULL
    (and blanks them for the ``ohlc`` layout when ``bar_layout`` is present),
    and flags rows without intraday prices in ``is_zero_ohlc`` (NULL open,
    high or low; zeros too when ``zeros_are_missing``).
    """
    name = F.lit(index_name) if index_name is not None else F.col("index_name")
    category = F.lit(index_category) if index_category is not None else F.col("index_category")
    keep_volume = (F.col("bar_layout") != F.lit("ohlc")) if "bar_layout" in df.columns else F.lit(True)

    def optional(column: str) -> F.Column:
        return F.when(keep_volume, F.col(column)) if column in df.columns else F.lit(None).cast("double")

    out = df.select(
        yyyy_mm_dd("Date").alias("trade_date"),
        name.alias("index_name"),
        category.alias("index_category"),
        F.col("Open").alias("open"),
        F.col("High").alias("high"),
        F.col("Low").alias("low"),
        F.col("Close").alias("close"),
        optional("Volume").alias("volume"),
        optional("Turnover").alias("turnover"),
        F.col("PE").alias("pe"),
        F.col("PB").alias("pb"),
        F.col("DivYield").alias("div_yield"),
    )
    missing = F.col("open").isNull() | F.col("high").isNull() | F.col("low").isNull()
    if zeros_are_missing:
        missing = missing | (F.col("open") == 0) | (F.col("high") == 0) | (F.col("low") == 0)
    return out.withColumn("is_zero_ohlc", missing).withColumn("ingestion_ts", F.current_timestamp())


def dedupe_bars(df: DataFrame) -> DataFrame:
    """One row per (index, trade date): the highest close, ties broken by the
    smallest remaining bar values with NULL lowest."""
    order = [F.col("close").desc()] + [F.col(c).asc_nulls_first() for c in _TIE_COLUMNS]
    return keep_best(df, ["index_name", "trade_date"], order)


def unify_bars(bars: DataFrame, registry: DataFrame, zeros_are_missing: bool = False) -> DataFrame:
    """All bar files as one daily table, one row per index and trade date.

    ``bars`` has the raw file columns plus ``source_file``; ``registry`` maps
    each source file to its index name, category and layout (a small table,
    one row per file, joined by Spark's size-checked broadcast). Rows with an
    unparsable date or a close that is not above 0 are dropped.
    """
    reg = registry.select("source_file", "index_name", "index_category", "bar_layout")
    rows = normalize_bars(bars.filter(F.col("Close") > 0).join(reg, "source_file"),
                          zeros_are_missing=zeros_are_missing)
    return dedupe_bars(rows.filter(F.col("trade_date").isNotNull())).select(*UNIFIED_COLUMNS)


def clean_vix(vix: DataFrame) -> DataFrame:
    """Parse dates and keep positive closes; repeated dates are kept."""
    return (
        vix.filter(F.col("Close") > 0)
        .withColumn("trade_date", yyyy_mm_dd("Date"))
        .filter(F.col("trade_date").isNotNull())
        .select(
            "trade_date",
            F.col("Open").alias("open"),
            F.col("High").alias("high"),
            F.col("Low").alias("low"),
            F.col("Close").alias("close"),
            F.col("Previous").alias("previous_close"),
            F.col("Change").alias("change_abs"),
            F.col("PctChange").alias("change_pct"),
            F.current_timestamp().alias("ingestion_ts"),
        )
        .select(*VIX_COLUMNS)
    )


def daily_returns(df: DataFrame, series: str = "index_name", time: str = "trade_date",
                  value: str = "close") -> DataFrame:
    """Previous value in the series and the percent change from it."""
    return df.withColumn("prev_close", lag_rows(value, series, time, 1)).withColumn(
        "daily_return_pct", pct_change(value, "prev_close")
    )


def calendar_parts(df: DataFrame, date: str = "trade_date") -> DataFrame:
    """Year, month, quarter, ISO week, day of week (Sunday = 1) and period-end flags."""
    d = F.col(date)
    month_end = d == F.last_day(d)
    return (
        df.withColumn("trade_year", F.year(d))
        .withColumn("trade_month", F.month(d))
        .withColumn("trade_quarter", F.quarter(d))
        .withColumn("trade_week", F.weekofyear(d))
        .withColumn("day_of_week", F.dayofweek(d))
        .withColumn("is_month_end", month_end)
        .withColumn("is_quarter_end", month_end & (F.month(d) % 3 == 0))
    )


def trend_daily(unified: DataFrame) -> DataFrame:
    """Unflagged bars (flagged rows removed before lagging) with returns and calendar."""
    kept = unified.filter(~F.col("is_zero_ohlc"))
    return calendar_parts(daily_returns(kept)).select(*TREND_COLUMNS)


# Inputs shared by the market jobs.

def unified_from(spark: SparkSession, base_dir: str) -> DataFrame:
    t = RawTables(spark, base_dir)
    return unify_bars(t.index_bars, t.index_registry)


def vix_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_vix(RawTables(spark, base_dir).vol_index_bars)


def trends_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return trend_daily(unified_from(spark, base_dir))


# Jobs.

def index_daily_unified(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per index and trade date over all bar files; OHLC sanity is counted."""
    return expect_warn(unified_from(spark, base_dir), OHLC_RULES, "index_daily_unified")


def vix_daily_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean volatility index; closes outside 8 to 100 are counted."""
    return expect_warn(vix_from(spark, base_dir), VIX_RULES, "vix_daily_clean")


def index_trends_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily trend rows; returns outside ±30 % are counted."""
    return expect_warn(trends_from(spark, base_dir), RETURN_RULES, "index_trends_daily")
