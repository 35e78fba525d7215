"""Raw and clean-layer table jobs of the market product: checked raw
ingestion of every bar file and the volatility index, and the named clean
table sink."""

from __future__ import annotations

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from strata.operators import expect_drop
from strata.plans.market.series import unified_from
from strata.sources import require_non_empty, write_table
from strata.sources.catalog import describe_table, new_folder, point_table
from strata.tables import read_table

# Raw-load rules of every market source.
MARKET_RAW_RULES = {"valid_date": "Date IS NOT NULL", "positive_close": "Close > 0"}
VIX_SOURCE, VIX_TABLE = "VOL_INDEX.csv", "raw_vol_index"
CATALOG_CALLS = 16  # so many tables are named at a time, as each waits for the catalog
NAMED_FILES = 20  # so many wrong files an error names at most
MARKET_RAW_COLUMNS = [
    "source_file", "Date", "Open", "High", "Low", "Close", "Volume", "Turnover", "PE", "PB",
    "DivYield", "Previous", "Change", "PctChange", "ingestion_ts",
]


def registered_bars(bars: DataFrame, registry: DataFrame) -> DataFrame:
    """``bars`` if each registered file has rows and each row's file is registered.

    Stops with an error naming the files otherwise. The check groups the rows
    by file once, however many files there are.
    """
    found = bars.groupBy("source_file").agg(F.count(F.lit(1)).alias("n"))
    known = registry.select("source_file", F.lit(True).alias("registered")).distinct()
    odd = found.join(known, "source_file", "full").where("n IS NULL OR registered IS NULL")
    wrong = odd.select("source_file", F.col("n").isNull().alias("empty")).orderBy("source_file").take(NAMED_FILES)
    if wrong:
        problems = [f"{r.source_file} {'has no rows' if r.empty else 'is not registered'}" for r in wrong]
        raise ValueError(f"bar files: {', '.join(problems)}")
    return bars


def market_raw_rows(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """The checked raw rows of all bar files and of the volatility index, with their load time."""
    bars = registered_bars(read_table(spark, base_dir, "index_bars"), read_table(spark, base_dir, "index_registry"))
    vix = read_table(spark, base_dir, "vol_index_bars")
    require_non_empty({VIX_SOURCE: vix})
    bars, vix = (expect_drop(rows, MARKET_RAW_RULES).withColumn("ingestion_ts", F.current_timestamp()) for rows in (bars, vix))
    return bars, vix.withColumn("source_file", F.lit(VIX_SOURCE))


def raw_table_name(source_file: Column) -> Column:
    """``raw_`` and the file's name without its ending, in lower case, with ``_`` for all but letters and digits."""
    stem = F.regexp_replace(F.lower(source_file), r"\.[a-z]+$", "")
    return F.concat(F.lit("raw_"), F.regexp_replace(stem, "[^a-z0-9]+", "_"))


@dataclass
class MarketRaw:
    bars: DataFrame  # the stored rows of all bar files
    vix: DataFrame
    tables: list[str]  # names, one for each source file


def store_market_raw(spark: SparkSession, base_dir: str, location: str | None = None, database: str = "market_bronze") -> MarketRaw:
    """Store one raw table for each source file.

    All bar files are read and written in one job, with a folder for each file;
    then every folder gets its table name.
    """
    bars, vix = market_raw_rows(spark, base_dir)
    names = read_table(spark, base_dir, "index_registry").select("source_file", raw_table_name(F.col("source_file")).alias("name")).distinct().collect()
    twice = [name for name, n in Counter([VIX_TABLE, *(r.name for r in names)]).items() if n > 1]
    if twice:
        raise ValueError(f"several source files would be stored as {', '.join(sorted(twice))}")
    folder = new_folder(spark, f"{database}.bars", location)
    bars.withColumn("raw_table", raw_table_name(F.col("source_file"))).hint("rebalance", "raw_table").write.partitionBy("raw_table").parquet(folder)

    def name_folder(row: Row) -> None:
        table = f"{database}.{row.name}"
        point_table(spark, table, f"{folder}/raw_table={row.name}", bars.schema)
        describe_table(spark, table, f"raw rows of {row.source_file}", {"quality": "bronze"})

    with ThreadPoolExecutor(max_workers=CATALOG_CALLS) as pool:
        list(pool.map(name_folder, names))
    vix_table = f"{database}.{VIX_TABLE}"
    stored_vix = write_table(vix, vix_table, f"raw rows of {VIX_SOURCE}", {"quality": "bronze"}, location)
    return MarketRaw(spark.read.schema(bars.schema).parquet(folder), stored_vix, [*(f"{database}.{r.name}" for r in names), vix_table])


def market_bronze_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the raw tables of every market source; returns their rows, stacked."""
    raw = store_market_raw(spark, base_dir)
    return raw.bars.unionByName(raw.vix, allowMissingColumns=True).select(*MARKET_RAW_COLUMNS)


def table_write_readback(spark: SparkSession, base_dir: str, name: str = "market_silver.index_daily_unified",
                         location: str | None = None) -> DataFrame:
    """Replace the named clean table of unified bars and read it back by name."""
    return write_table(
        unified_from(spark, base_dir),
        name,
        comment="Unified daily bars: one row per index and trade date, flagged when intraday prices are missing",
        properties={"quality": "silver"},
        location=location,
    )
