"""Raw loads that append or replace, rows kept out of tables, and rules that stop a refresh.

Orders, payments and persons below are made up for the tests.
"""

import os

import pytest
from pyspark.sql import functions as F
from strata.plans.commerce import segments
from strata.plans.pipelines import Publisher, refresh_rule_report, run_commerce_refresh
from strata.sources import Manifest, SourceEntry, load, write_table
from strata.sources.catalog import table_comment
from strata.tables import COMMERCE_TABLES


def entries(name: str, **more) -> list[SourceEntry]:
    return [SourceEntry(name, f"{mode}_table", file_format="parquet", load_mode=mode, **more) for mode in ("append", "overwrite")]


def held(spark, table):
    return sorted(r.id for r in spark.table(f"load_test.{table}").collect())


def test_loads_append_or_replace(spark, tmp_path):
    base, tables = str(tmp_path), str(tmp_path / "tables")
    for k, rows in enumerate([spark.range(3), spark.range(2, 4), spark.range(0)]):
        rows.write.parquet(f"{base}/delivery{k}")
    for k in range(2):
        load(spark, Manifest(base, entries(f"delivery{k}")), "load_test", tables)
    assert held(spark, "append_table") == [0, 1, 2, 2, 3] and held(spark, "overwrite_table") == [2, 3]
    times = spark.table("load_test.append_table").groupBy("load_id").agg(F.count_distinct("ingestion_ts").alias("n"), F.min("id").alias("first"), F.max("ingestion_ts").alias("at")).orderBy("first").collect()
    assert [t.n for t in times] == [1, 1] and times[0]["at"] < times[1]["at"]
    with pytest.raises(ValueError, match="append_table"):
        load(spark, Manifest(base, entries("delivery2")), "load_test", tables)
    # a load that fails while it is written
    with pytest.raises(Exception, match="made-up failure"):
        load(spark, Manifest(base, entries("delivery0", dq_rules={"stop": "if(id = 2, raise_error('made-up failure'), true)"})), "load_test", tables)
    assert held(spark, "append_table") == [0, 1, 2, 2, 3] and held(spark, "overwrite_table") == [2, 3]


def test_a_load_with_other_columns_is_refused(spark, tmp_path):
    write_table(spark.range(2), "load_test.typed", "numbers", location=str(tmp_path), mode="append")
    with pytest.raises(ValueError, match="columns of a load differ"):
        write_table(spark.range(2).withColumn("more", F.lit(1)), "load_test.typed", "numbers", location=str(tmp_path), mode="append")


def test_replacement_is_one_change_of_location(spark, tmp_path, monkeypatch):
    write_table(spark.range(2), "load_test.replaced", "first", location=str(tmp_path))
    monkeypatch.setattr("strata.sources.catalog._drop", lambda *_: pytest.fail("the name was dropped"))
    back = write_table(spark.range(5), "load_test.replaced", "second", location=str(tmp_path))
    assert back.count() == 5 and spark.table("load_test.replaced").count() == 5
    assert table_comment(spark, "load_test.replaced") == "second"


@pytest.mark.parametrize(
    ("table", "row"),
    [
        ("delivery_orders", "cast(null as string) order_id, 'c' customer_id, 'delivered' order_status"),
        ("trailing_12m_orders", "'o' order_id, cast(null as timestamp) order_purchase_timestamp"),
        ("customer_segmentation", "'p' customer_unique_id, 'Stranger' customer_persona"),
    ],
)
def test_fatal_rules_keep_a_table_unpublished(spark, tmp_path, table, row):
    publisher = Publisher(spark, "fatal_test", str(tmp_path))
    with pytest.raises(Exception, match=table):
        publisher.wave({("silver", table): spark.sql(f"select {row}")})
    assert not spark.catalog.tableExists(f"fatal_test_silver.{table}") and not publisher.written


def test_lines_without_order_stop_the_totals_and_the_refresh(spark, sf0001, tmp_path):
    base = str(tmp_path / "raw")
    for name in COMMERCE_TABLES:
        rows = spark.read.parquet(os.path.join(sf0001, f"{name}.parquet"))
        if name == "order_lines":
            rows = rows.unionByName(rows.limit(1).withColumn("order_id", F.lit(None).cast("string")))
        rows.write.parquet(f"{base}/{name}.parquet")
    with pytest.raises(Exception, match="order_totals"):
        segments.order_totals(spark, base).collect()
    with pytest.raises(Exception, match="order_totals"):
        run_commerce_refresh(spark, base, str(tmp_path / "tables"))
