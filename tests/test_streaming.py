"""Streaming jobs on small made-up files: results across a restart equal the
batch results, and a late row replaces the kept one only when it wins."""

import datetime as dt

from pyspark.sql import functions as F
from strata.plans.market.series import UNIFIED_COLUMNS, unify_bars
from strata.streaming.bars import BAR_FILE_SCHEMA, compact_bars, current_bars, start_bar_stream
from strata.streaming.log import latest_batch
from strata.streaming.orders import ORDER_COLUMNS, compact_orders, merge_orders, read_orders

REGISTRY = "source_file string, index_name string, index_category string, bar_layout string"


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_bar_stream_restart_and_late_rows(spark, tmp_path):
    registry = spark.createDataFrame([("A.csv", "QX A", "broad", "ohlc_volume")], REGISTRY)
    # Made-up bar lines; the second file repeats 2024-01-02 with a higher close.
    first = [("A.csv", "2024-01-02", 1.0, 2.0, 0.5, 10.0, 5.0, 6.0, 20.0, 3.0, 1.0),
             ("A.csv", "2024-01-03", 1.0, 2.0, 0.5, 11.0, 5.0, 6.0, 20.0, 3.0, 1.0)]
    second = [("A.csv", "2024-01-02", None, 2.0, 0.5, 12.0, 5.0, 6.0, 20.0, 3.0, 1.0),
              ("A.csv", "2024-01-03", 1.0, 2.0, 0.5, 9.0, 5.0, 6.0, 20.0, 3.0, 1.0),
              ("A.csv", "bad-date", 1.0, 2.0, 0.5, 9.0, 5.0, 6.0, 20.0, 3.0, 1.0)]
    inbox, ckpt, target = str(tmp_path / "in"), str(tmp_path / "ckpt"), str(tmp_path / "out")
    spark.createDataFrame(first, BAR_FILE_SCHEMA).coalesce(1).write.parquet(inbox + "/f1")
    _run(start_bar_stream(spark, inbox + "/*", registry, ckpt, target))
    spark.createDataFrame(second, BAR_FILE_SCHEMA).coalesce(1).write.parquet(inbox + "/f2")
    _run(start_bar_stream(spark, inbox + "/*", registry, ckpt, target))
    all_rows = spark.createDataFrame(first + second, BAR_FILE_SCHEMA)
    cols = [c for c in UNIFIED_COLUMNS if c != "ingestion_ts"]
    assert _rows(current_bars(spark, target), cols) == _rows(unify_bars(all_rows, registry), cols)
    compact_bars(spark, target, str(tmp_path / "compact"))
    assert _rows(current_bars(spark, str(tmp_path / "compact")), cols) == _rows(unify_bars(all_rows, registry), cols)
    got = {r.trade_date: r.close for r in current_bars(spark, target).collect()}
    assert got == {dt.date(2024, 1, 2): 12.0, dt.date(2024, 1, 3): 11.0}


def test_orders_merge_without_reading_the_table(spark, tmp_path):
    at = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    frame = lambda *orders: spark.createDataFrame([(o, "c", status, at, None, None, None, None) for o, status in orders], ", ".join(f"{c} {'timestamp' if k > 2 else 'string'}" for k, c in enumerate(ORDER_COLUMNS)))
    target, fresh = str(tmp_path / "orders"), str(tmp_path / "fresh")
    assert latest_batch(spark, target) == -1
    assert merge_orders(spark, frame(("o1", "created"), ("o1", "created"), (None, "x")), target) == 1
    merge_orders(spark, frame(("o1", "shipped"), ("o2", "created")), target)
    compact_orders(spark, target, fresh)
    for place in (target, fresh):
        merge_orders(spark, frame(("o2", "delivered")), place)
        assert {(r.order_id, r.order_status) for r in read_orders(spark, place).collect()} == {("o1", "shipped"), ("o2", "delivered")}
    for file in (tmp_path / "orders" / "data").rglob("*.parquet"):
        file.write_bytes(b"unreadable")  # made-up damage: a merge must not notice
    assert merge_orders(spark, frame(("o3", "created")), target) == 0 and latest_batch(spark, target) == 3
