"""Erasure of inactive people on small stored tables. All people and texts are made up for the tests."""

import datetime as dt

import pytest

from strata.plans.commerce import erasure

at = lambda year, month: dt.datetime(year, month, 28, 12, tzinfo=dt.timezone.utc)
TABLES = {
    "buyers": ("customer_id string, customer_unique_id string", [("a1", "ann"), ("a2", "ann"), ("b1", "bob"), ("b1", "bob"), ("c1", "cat"), ("d1", None), ("e1", "eve")]),
    "shop_orders": ("order_id string, customer_id string, order_purchase_timestamp timestamp", [
        ("o1", "a1", at(2020, 1)), ("o2", "a2", at(2023, 2)),  # one order inside the 36 months keeps a person
        ("o3", "b1", at(2023, 1)), ("o3", "b1", at(2023, 1)), ("o4", "d1", at(2019, 1)), ("o5", None, at(2026, 1)), ("o6", "e1", None),
    ]),
    "order_reviews": ("order_id string, review_comment_title string, review_comment_message string", [("o3", None, "late"), ("o3", None, None), ("o1", "fine", "fine"), (None, "x", "y"), ("o6", "t", None)]),
}
REPORT = {("buyers", 7, 3, 0), ("shop_orders", 7, 0, 3), ("order_reviews", 5, 0, 2)}


def _store(spark, database: str, folder) -> None:
    spark.sql(f"CREATE DATABASE {database}")
    for name, (schema, rows) in TABLES.items():
        erasure.write_table(spark.createDataFrame(rows, schema), f"{database}.{name}", name, location=str(folder))


def _rows(spark, table: str) -> set:
    return {tuple(r) for r in spark.table(table).collect()}


def test_people_vanish_and_orders_stay(spark, tmp_path):
    _store(spark, "erase_all", tmp_path)
    spark.sql("CREATE DATABASE erase_marts")
    for name, sql in {
        "facts": "select order_id, customer_id, customer_unique_id, 1.5 revenue from erase_all.shop_orders left join erase_all.buyers using (customer_id)",
        "people": "select distinct customer_unique_id, 'High' segment from erase_all.buyers",
        "months": "select 1 month, 2.5 revenue",
    }.items():
        erasure.write_table(spark.sql(sql), f"erase_marts.{name}", name, location=str(tmp_path))
    run = lambda: {tuple(r) for r in erasure.erase_inactive(spark, "erase_all", ["erase_marts"], location=str(tmp_path)).collect()}
    assert run() == REPORT
    assert _rows(spark, "erase_all.buyers") == {("a1", "ann"), ("a2", "ann"), ("c1", "cat"), ("d1", None)}
    assert {r[:2] for r in _rows(spark, "erase_all.shop_orders")} == {("o1", "a1"), ("o2", "a2"), ("o3", None), ("o4", "d1"), ("o5", None), ("o6", None)}
    assert _rows(spark, "erase_all.order_reviews") == {("o3", None, None), ("o1", "fine", "fine"), (None, "x", "y"), ("o6", None, None)}
    assert {r[0] for r in _rows(spark, "erase_marts.people")} == {"ann", "cat", None}
    assert spark.table("erase_marts.facts").count() == 9 and not {r[1] for r in _rows(spark, "erase_marts.facts")} & {"b1", "e1"}
    assert run() == {(name, before - removed, 0, 0) for name, before, removed, _ in REPORT}


def test_a_broken_run_is_completed(spark, tmp_path, monkeypatch):
    _store(spark, "erase_broken", tmp_path)
    whole = erasure.erase_from_table

    def breaks(spark, name, *rest):
        if name.endswith("shop_orders"):
            raise RuntimeError("made-up failure")
        return whole(spark, name, *rest)

    with monkeypatch.context() as broken:
        broken.setattr(erasure, "erase_from_table", breaks)
        with pytest.raises(RuntimeError, match="made-up"):
            erasure.erase_inactive(spark, "erase_broken", [], location=str(tmp_path))
    assert spark.table("erase_broken.buyers").count() == 4
    got = {tuple(r) for r in erasure.erase_inactive(spark, "erase_broken", [], location=str(tmp_path)).collect()}
    assert got == {("buyers", 4, 0, 0), ("shop_orders", 7, 0, 3), ("order_reviews", 5, 0, 2)}


def test_rows_are_not_shuffled_to_be_rewritten(spark, tmp_path):
    _store(spark, "erase_lean", tmp_path)
    erased = spark.createDataFrame([("bob", "b1", "o3")], "customer_unique_id string, customer_id string, order_id string")
    name = "erase_lean.shop_orders"
    marks = erasure.materialize(erasure.marked_rows(spark, [name], erased))
    left = erasure.without_marked(spark.table(name), marks.drop("table_name"))
    assert "hashpartitioning" not in left._jdf.queryExecution().toString()
    assert sorted((r.order_id, r.customer_id or "") for r in left.collect()) == [
        ("o1", "a1"), ("o2", "a2"), ("o3", ""), ("o3", ""), ("o4", "d1"), ("o5", ""), ("o6", "e1")]
