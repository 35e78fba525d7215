"""Erasing people who have not bought for years from every stored table.

Tables about people lose these people's rows. Tables about orders keep theirs, so
that counts and revenue stay, but no longer say who bought; review texts go too.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import id_digest, in_bitmap, utc_date
from strata.session import materialize
from strata.sources import write_table
from strata.sources.catalog import LOAD, PACKED, new_folder, point_table

MONTHS = 36
ERASED = "people_being_erased"
PERSON = "customer_unique_id"
# What an order-related table must forget, by the key that tells whose it is.
FORGET = {
    PERSON: [PERSON],
    "customer_id": ["customer_id"],
    "order_id": ["review_comment_title", "review_comment_message"],
}
REPORTED = ("buyers", "shop_orders", "order_reviews")
HASH_BITS = 1 << 26  # 8 MB at most


def inactive_people(buyers: DataFrame, orders: DataFrame, months: int = MONTHS) -> DataFrame:
    """People with orders, but none in the latest ``months`` calendar months; one row per customer id and order.

    The month of the latest order of all is the last of these. An order without purchase
    time says nothing about being active.
    """
    since = orders.agg(F.add_months(F.trunc(F.max(utc_date("order_purchase_timestamp")), "month"), 1 - months).alias("since"))
    dated = orders.withColumn("day", utc_date("order_purchase_timestamp")).crossJoin(F.broadcast(since))
    people = buyers.filter(F.col(PERSON).isNotNull()).select(PERSON, "customer_id")
    active = people.join(dated.filter("day >= since").select("customer_id"), "customer_id").select(PERSON)
    earlier = people.join(dated.filter("day IS NULL OR day < since").select("customer_id", "order_id"), "customer_id")
    return earlier.join(active.distinct(), PERSON, "left_anti").select(PERSON, "customer_id", "order_id").distinct()


def about_people(columns: list[str]) -> bool:
    """Whether a table with these columns is about people: their rows go and others stay as they are."""
    return PERSON in columns and "order_id" not in columns


def forgotten(columns: list[str]) -> dict[str, list[str]]:
    """What a table with these columns must forget, by key."""
    if about_people(columns):
        return {PERSON: [PERSON]}
    present = {key: [c for c in lost if c in columns] for key, lost in FORGET.items() if key in columns}
    return {key: lost for key, lost in present.items() if lost}


def possible(rows: DataFrame, erased: DataFrame, key: str) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not in ``erased``, found without a shuffle.

    Each erased value sets one bit of a map of at most ``HASH_BITS`` bits, which every task gets.
    """
    bit = F.pmod(F.xxhash64(key), F.lit(HASH_BITS)) + 1
    bits = erased.filter(F.col(key).isNotNull()).select(bit.alias("bit")).withColumn("_block", F.bitmap_bucket_number("bit"))
    maps = bits.repartition("_block").groupBy("_block").agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("_map"))
    known = rows.withColumn("_bit", bit).withColumn("_block", F.bitmap_bucket_number("_bit")).join(F.broadcast(maps), "_block")
    return known.filter(in_bitmap("_map", F.bitmap_bit_position("_bit"))).select(*rows.columns)


def marked_rows(spark: SparkSession, names: list[str], erased: DataFrame) -> DataFrame:
    """Which stored rows of the tables ``names`` say something about ``erased`` people.

    One row per table, file and block of rows, with a map of one bit per row for each
    key and one for all of them. Only keys and places of rows are shuffled for it, never the
    rows. Places are brought together before maps are made, or every task would make a map of each block.
    """
    places: dict[str, list[DataFrame]] = {}
    for name in names:
        table = spark.table(name)
        for key, lost in forgotten(table.columns).items():
            says = reduce(Column.__or__, [F.col(c).isNotNull() for c in lost])
            place = [F.lit(name).alias("table_name"), F.col("_metadata.file_path").alias("file"), (F.col("_metadata.row_index") + 1).alias("row")]
            places.setdefault(key, []).append(table.filter(says).select(key, *place))
    found = []
    for key, rows in places.items():
        likely = possible(reduce(DataFrame.unionByName, rows), erased, key).withColumn("id", id_digest(key)).drop(key)
        found.append(likely.join(erased.select(id_digest(key).alias("id")), "id", "left_semi").drop("id").withColumn("key", F.lit(key)))
    block = ["table_name", "file", "block"]
    hits = reduce(DataFrame.unionByName, found).withColumn("block", F.bitmap_bucket_number("row")).repartition(*block)
    bit = F.bitmap_bit_position("row")
    return hits.groupBy(*block).agg(
        F.bitmap_construct_agg(bit).alias("any_key"), *(F.bitmap_construct_agg(F.when(F.col("key") == key, bit)).alias(f"by_{key}") for key in FORGET)
    )


def without_marked(stored: DataFrame, marks: DataFrame) -> DataFrame:
    """The rows of a ``stored`` table without what its marks say, in one pass that shuffles nothing."""
    columns, lost = stored.drop(LOAD).columns, forgotten(stored.columns)
    row = F.col("_metadata.row_index") + 1
    place = [F.col("_metadata.file_path").alias("file"), F.bitmap_bucket_number(row).alias("block"), F.bitmap_bit_position(row).alias("_bit")]
    rows = stored.select(*columns, *place).join(F.broadcast(marks), ["file", "block"], "left")
    theirs = {c: F.coalesce(in_bitmap(f"by_{key}", "_bit"), F.lit(False)) for key, texts in lost.items() for c in texts}
    if about_people(columns):
        return rows.filter(~theirs[PERSON]).select(*columns)
    return rows.select(*(F.when(~theirs[c], F.col(c)).alias(c) if c in theirs else F.col(c) for c in columns))


def erase_from_table(spark: SparkSession, name: str, marks: DataFrame, location: str | None) -> tuple[int, int, int]:
    """Rewrite the stored table ``name`` without what its ``marked_rows`` say; returns its rows before, removed and changed.

    A table without marked rows is left alone.
    """
    stored = spark.table(name)
    own = marks.filter(F.col("table_name") == name).drop("table_name")
    marked = own.agg(F.coalesce(F.sum(F.bitmap_count("any_key")), F.lit(0))).first()[0]
    before = stored.count()
    if marked:
        folder = new_folder(spark, name, location)
        without_marked(stored, own).write.options(**PACKED).parquet(folder)
        point_table(spark, name, folder, stored.drop(LOAD).schema)
    return (before, marked, 0) if about_people(stored.columns) else (before, 0, marked)


def erase_inactive(spark: SparkSession, raw_database: str, databases: list[str], months: int = MONTHS, location: str | None = None) -> DataFrame:
    """Erase inactive people from the tables of ``raw_database`` and of the ``databases`` derived from it.

    Returns rows before, removed and changed of the raw tables that hold personal data.
    Who is erased is stored before the first table changes, so a run that breaks off is
    completed by the next one; that list is emptied at the end. The earlier files of each
    rewritten table, and of the list, stay until the owner of the storage removes them.
    """
    pending = f"{raw_database}.{ERASED}"
    note = "people whose erasure has begun and is not complete"
    if not spark.catalog.tableExists(pending) or spark.table(pending).isEmpty():
        people = inactive_people(spark.table(f"{raw_database}.buyers"), spark.table(f"{raw_database}.shop_orders"), months)
        write_table(people, pending, note, location=location)
    erased = spark.table(pending)
    derived = [f"{database}.{t.name}" for database in databases for t in spark.catalog.listTables(database) if not t.isTemporary]
    derived = [name for name in derived if forgotten(spark.table(name).columns)]
    marks = materialize(marked_rows(spark, [*derived, *(f"{raw_database}.{name}" for name in REPORTED)], erased))
    for name in derived:
        erase_from_table(spark, name, marks, location)
    report = [(name, *erase_from_table(spark, f"{raw_database}.{name}", marks, location)) for name in REPORTED]
    write_table(spark.createDataFrame([], erased.schema), pending, note, location=location)
    return spark.createDataFrame(report, "table_name string, rows_before long, rows_removed long, rows_changed long")
