"""Readers, manifest ingestion, the table sink and sampling on small made-up files."""

import math
import os

import pytest

from strata.plans.commerce.ingest import seeded_row_sample
from strata.sources import Manifest, SourceEntry, ingest, read_typed_csv, read_with_lineage, write_table
from strata.sources.catalog import table_comment, table_properties
from strata.sources.files import BAR_SCHEMAS


def _write(path, text):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_typed_csv_by_position_with_bad_cells(spark, tmp_path):
    # Made-up bar lines: a '-' cell, an unparsable number and an odd date.
    _write(tmp_path / "X.csv",
           "Date,Open,High,Low,Close,P/E,P/B,Div Yield %\n"
           "2024-01-02,1.5,2,1,1.75,20,3,1.2\n"
           "2024-01-03,-,2,abc,1.8,-,3,1.3\n"
           "03-01-2024,1,2,1,1.9,20,3,1.4\n")
    rows = read_typed_csv(spark, str(tmp_path / "X.csv"), BAR_SCHEMAS["ohlc"], null_value="-",
                          with_source_file=True).orderBy("Close").collect()
    assert [r.Close for r in rows] == [1.75, 1.8, 1.9]
    assert rows[1].Open is None and rows[1].Low is None and rows[1].PE is None and rows[1].High == 2.0
    assert rows[2].Date == "03-01-2024" and rows[0].DivYield == 1.2
    assert {r.source_file for r in rows} == {"X.csv"}


def test_lineage_reads_text_and_paths(spark, tmp_path):
    folder = tmp_path / "files"
    folder.mkdir()
    _write(folder / "A.csv", "Date,Close\n2024-01-02,1.5\n2024-01-02,1.5\n")
    _write(folder / "B.csv", "Date,Close\n,2\n")
    rows = read_with_lineage(spark, str(folder)).collect()
    assert len(rows) == 3
    assert {r.source_file for r in rows} == {"A.csv", "B.csv"}
    assert all(r.source_path.endswith("/" + r.source_file) for r in rows)
    b = [r for r in rows if r.source_file == "B.csv"][0]
    assert b.Date is None and b.Close == "2" and b.ingest_ts is not None


def test_manifest_ingest_rules_and_empty_source(spark, tmp_path):
    _write(tmp_path / "a.csv", "Date,Close\n2024-01-02,1.5\n,2\n2024-01-04,0\n")
    _write(tmp_path / "empty.csv", "Date,Close\n")
    rules = {"valid_date": "Date IS NOT NULL", "positive_close": "Close > 0"}
    good = Manifest.from_dict({"base_path": str(tmp_path), "files": {
        "a.csv": {"table_name": "raw_a", "schema": "Date STRING, Close DOUBLE", "file_format": "csv",
                  "header": True, "delimiter": ",", "load_mode": "overwrite", "dq_rules": rules}}})
    out = ingest(spark, good)["raw_a"].table.collect()
    assert [(r.Date, r.Close) for r in out] == [("2024-01-02", 1.5)] and out[0].ingestion_ts is not None
    bad = Manifest(str(tmp_path), good.entries + [SourceEntry("empty.csv", "raw_empty", "Date STRING, Close DOUBLE")])
    with pytest.raises(ValueError, match="raw_empty"):
        ingest(spark, bad)


def test_table_overwrite_keeps_only_the_second_run(spark, tmp_path):
    first = spark.createDataFrame([(1,), (2,)], "x int")
    second = spark.createDataFrame([(3,)], "x int")
    write_table(first, "clean_test.numbers", "numbers", {"quality": "silver"}, str(tmp_path / "run1"))
    back = write_table(second, "clean_test.numbers", "numbers again", {"quality": "silver"}, str(tmp_path / "run2"))
    assert [r.x for r in back.collect()] == [3]
    assert [r.x for r in spark.table("clean_test.numbers").collect()] == [3]
    assert table_properties(spark, "clean_test.numbers")["quality"] == "silver"
    assert table_comment(spark, "clean_test.numbers") == "numbers again"


def test_seeded_sample_is_repeatable_and_within_bounds(spark, sf001):
    first = seeded_row_sample(spark, sf001)
    again = seeded_row_sample(spark, sf001)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))
    counts = {(r.table_name, r.sample_fraction): r["count"] for r in first.groupBy("table_name", "sample_fraction").count().collect()}
    for table in ("shop_orders", "order_lines"):
        n = spark.read.parquet(os.path.join(sf001, f"{table}.parquet")).count()
        for f in (0.5, 0.1):
            k = counts[(table, f)]
            assert abs(k - f * n) <= 4 * math.sqrt(n * f * (1 - f)) + 1


def test_order_merge_replaces_and_survives_a_moved_order(spark, tmp_path):
    from strata.streaming.orders import merge_orders, read_orders
    import datetime as dt
    cols = ("order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp, "
            "order_approved_at timestamp, order_delivered_carrier_date timestamp, "
            "order_delivered_customer_date timestamp, order_estimated_delivery_date timestamp")
    utc = dt.timezone.utc
    jan, feb = dt.datetime(2024, 1, 5, tzinfo=utc), dt.datetime(2024, 2, 5, tzinfo=utc)
    # Made-up orders: o1 is updated, o2 moves to another month, one row has no id.
    first = spark.createDataFrame([("o1", "c", "created", jan, None, None, None, None),
                                   ("o2", "c", "created", jan, None, None, None, None)], cols)
    second = spark.createDataFrame([("o1", "c", "delivered", jan, None, None, None, None),
                                    ("o2", "c", "created", feb, None, None, None, None),
                                    (None, "c", "created", feb, None, None, None, None)], cols)
    target = str(tmp_path / "orders")
    assert merge_orders(spark, first, target) == 0
    assert merge_orders(spark, second, target) == 1
    assert merge_orders(spark, second, target) == 1  # replay
    got = {r.order_id: (r.order_status, r.order_purchase_timestamp.month) for r in read_orders(spark, target).collect()}
    assert got == {"o1": ("delivered", 1), "o2": ("created", 2)}


def test_order_log_compaction_keeps_the_current_table(spark, tmp_path):
    from strata.streaming.orders import compact_orders, merge_orders, read_orders
    import datetime as dt
    cols = ("order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp, "
            "order_approved_at timestamp, order_delivered_carrier_date timestamp, "
            "order_delivered_customer_date timestamp, order_estimated_delivery_date timestamp")
    when = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    # Made-up orders: o1 is updated by the second batch.
    target, compacted = str(tmp_path / "log"), str(tmp_path / "compacted")
    merge_orders(spark, spark.createDataFrame([("o1", "c", "created", when, None, None, None, None),
                                               ("o2", "c", "created", when, None, None, None, None)], cols), target)
    merge_orders(spark, spark.createDataFrame([("o1", "c", "shipped", when, None, None, None, None)], cols), target)
    compact_orders(spark, target, compacted)
    assert sorted(map(tuple, read_orders(spark, compacted).collect())) == sorted(map(tuple, read_orders(spark, target).collect()))
    assert spark.read.parquet(compacted).count() == 2


def test_market_ingest_names_an_empty_registered_source(spark, tmp_path):
    from strata.plans.market.ingest import market_bronze_ingest
    base = str(tmp_path)
    # Made-up registry: B.csv is registered but has no bar rows.
    spark.createDataFrame([("A.csv", "QX A", "broad", "ohlc"), ("B.csv", "QX B", "sector", "ohlc_volume")],
                          "source_file string, index_name string, index_category string, bar_layout string"
                          ).write.parquet(f"{base}/index_registry.parquet")
    bar_schema = ("source_file string, Date string, Open double, High double, Low double, Close double, "
                  "Volume double, Turnover double, PE double, PB double, DivYield double")
    spark.createDataFrame([("A.csv", "2024-01-02", 1.0, 2.0, 0.5, 1.5, None, None, 20.0, 3.0, 1.0)],
                          bar_schema).write.parquet(f"{base}/index_bars.parquet")
    spark.createDataFrame([("2024-01-02", 1.0, 2.0, 0.5, 15.0, 14.0, 1.0, 7.1)],
                          "Date string, Open double, High double, Low double, Close double, Previous double, "
                          "Change double, PctChange double").write.parquet(f"{base}/vol_index_bars.parquet")
    with pytest.raises(ValueError, match="B.csv has no rows"):
        market_bronze_ingest(spark, base)


def test_commerce_ingest_names_an_empty_source(spark, tmp_path, sf0001):
    from strata.plans.commerce.ingest import commerce_bronze_ingest
    from strata.tables import COMMERCE_TABLES
    base = str(tmp_path)
    for name in COMMERCE_TABLES:
        df = spark.read.parquet(os.path.join(sf0001, f"{name}.parquet"))
        # Made-up emptiness: the reviews source arrives without rows.
        (df.limit(0) if name == "order_reviews" else df).write.parquet(f"{base}/{name}.parquet")
    with pytest.raises(ValueError, match="order_reviews"):
        commerce_bronze_ingest(spark, base)


def test_failed_replacement_keeps_the_table_and_appends_add_up(spark, tmp_path):
    rows = spark.range(3)
    for _ in range(2):
        write_table(rows, "clean_test.steady", "numbers", location=str(tmp_path))
    with pytest.raises(Exception, match="made-up failure"):
        write_table(rows.selectExpr("if(id = 2, raise_error('made-up failure'), id) id"), "clean_test.steady", "numbers", location=str(tmp_path))
    assert spark.table("clean_test.steady").count() == 3
    for _ in range(2):
        write_table(rows, "clean_test.steady", "numbers", location=str(tmp_path), mode="append")
    assert spark.table("clean_test.steady").count() == 9


def test_unregistered_bar_file_stops_ingestion(spark):
    from strata.plans.market.ingest import registered_bars
    bars = spark.createDataFrame([("A.csv",), ("C.csv",)], "source_file string")
    with pytest.raises(ValueError, match="C.csv is not registered"):
        registered_bars(bars, bars.where("source_file = 'A.csv'"))
