"""Streaming ingestion of bar files into the unified daily series.

Bar files arrive in a folder. A Structured Streaming query reads them with a fixed
schema, attaches index names from the registry (a stream-static join) and stores the
best row per (index, trade date) of each micro-batch: highest close, then the smallest
open, high, low, volume, turnover, pe, pb, div_yield with NULL lowest. The order is
total, so the best of these rows doesn't depend on how the input is split or in which
order it arrives. The query keeps no state but its position in the input, however long
it runs; ``compact_bars`` shortens what readers have to merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.operators import keep_best
from strata.plans.market.series import UNIFIED_COLUMNS, normalize_bars
from strata.streaming.log import compact, read_batches, write_batch

BAR_FILE_SCHEMA = (
    "source_file STRING, Date STRING, Open DOUBLE, High DOUBLE, Low DOUBLE, Close DOUBLE, "
    "Volume DOUBLE, Turnover DOUBLE, PE DOUBLE, PB DOUBLE, DivYield DOUBLE"
)
_TIES = ["open", "high", "low", "volume", "turnover", "pe", "pb", "div_yield"]
_PAYLOAD = [c for c in UNIFIED_COLUMNS if c not in ("trade_date", "index_name")]


def _preference() -> Column:
    """A struct whose maximum is the preferred row of one (index, date)."""
    parts = [F.col("close").alias("k_close")]
    for i, c in enumerate(_TIES):
        parts.append(F.col(c).isNull().alias(f"k{i}_null"))
        parts.append((-F.col(c)).alias(f"k{i}_neg"))
    parts.append(F.struct(*_PAYLOAD).alias("row"))
    return F.struct(*parts)


def parse_bars(bars: DataFrame, registry: DataFrame) -> DataFrame:
    """Raw bar rows to unified columns (before deduplication)."""
    reg = registry.select("source_file", "index_name", "index_category", "bar_layout")
    rows = normalize_bars(bars.filter(F.col("Close") > 0).join(reg, "source_file"))
    return rows.filter(F.col("trade_date").isNotNull())


def start_bar_stream(
    spark: SparkSession,
    source_dir: str,
    registry: DataFrame,
    checkpoint_dir: str,
    target_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start (or resume from ``checkpoint_dir``) the bar ingestion stream.

    ``registry`` is the source-file → index table; it is small (one row per
    file) and broadcast to the stream. The registry is static for the life of
    the query.
    """
    bars = (
        spark.readStream.schema(BAR_FILE_SCHEMA)
        .options(**({"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}))
        .parquet(source_dir)
    )
    def write_best(batch: DataFrame, batch_id: int) -> None:
        best = batch.groupBy("index_name", "trade_date").agg(F.max(_preference()).alias("best"))
        write_batch(best.select("index_name", "trade_date", "best.row.*"), batch_id, target_dir)

    writer = parse_bars(bars, registry).writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(write_best)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_bars(spark: SparkSession, target_dir: str) -> DataFrame:
    """The unified series as of the last complete batch."""
    order = [F.col("close").desc()] + [F.col(c).asc_nulls_first() for c in _TIES] + [F.col("batch_id").desc()]
    return keep_best(read_batches(spark, target_dir), ["index_name", "trade_date"], order).select(*UNIFIED_COLUMNS)


def compact_bars(spark: SparkSession, target_dir: str, output_dir: str) -> None:
    """Write the current series to ``output_dir``, where a stopped stream can go on."""
    compact(current_bars(spark, target_dir), target_dir, output_dir)
