"""Search for benchmark items inside documents, in built-in functions only."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.storage import stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BROADCAST_ROWS = 500_000


def shingles(text: Column, length: int = SHINGLE_WORDS) -> Column:
    """Hashes of each ``length`` consecutive words, letters and digits in lower case; none in shorter texts."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    # an array column of its own, so that the words are split once
    return F.transform(F.array(words), lambda w: F.when(F.size(w) >= length, F.transform(F.sequence(F.lit(1), F.size(w) - (length - 1)), lambda k: F.xxhash64(F.slice(w, k, length)))).otherwise(F.array().cast("array<long>")))[0]


def each_bit(value: Callable[[int], Column]) -> Column:
    """A long that has every bit for which ``value`` is true."""
    return reduce(Column.bitwiseOR, [F.when(value(b), F.shiftleft(F.lit(1).cast("long"), b)).otherwise(F.lit(0).cast("long")) for b in range(64)])


def ones(hashes: Column, bit: int) -> Column:
    return F.aggregate(hashes, F.lit(0), lambda n, h: n + F.shiftrightunsigned(h, bit).bitwiseAND(F.lit(1)).cast("int"))


def fingerprint(hashes: Column) -> Column:
    """SimHash: the bits that over half of ``hashes`` have."""
    return each_bit(lambda b: ones(hashes, b) * 2 > F.size(hashes))


def firm_bits(hashes: Column, similarity: float) -> Column:
    """Bits of the fingerprint that every window of at least this similarity has alike.

    Of ``n`` shingles such a window replaces at most ``n * (1 - similarity) / (1 + similarity)``,
    each of which moves the count of a bit by one. Bits with a larger majority keep it. Short
    items have many of them, very long ones few.
    """
    moved = 2 * (1 - similarity) / (1 + similarity)
    return each_bit(lambda b: F.abs(ones(hashes, b) * 2 - F.size(hashes)) > F.size(hashes) * moved + 1e-9)


def common_weight(a: Column, b: Column) -> Column:
    """Shingles in both, each as often as in the side that has it less often."""
    count = lambda side, s: F.size(F.filter(side, lambda x: x == s))
    return F.aggregate(F.array_distinct(F.array_intersect(a, b)), F.lit(0), lambda n, s: n + F.least(count(a, s), count(b, s)))


def contaminated(documents: DataFrame, items: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Documents that hold a near-copy of a benchmark item: ``doc_id, item_id, start, similarity``.

    The windows as long as an item (``item_id``, ``text``) that begin with one of
    its shingles are candidates: a window that begins otherwise loses nothing by
    moving on to the next one. Enough of the item's shingles must follow, and the
    SimHash must agree in the item's firm bits, which loses no window; then the exact
    similarity counts: common shingles over all shingles, with their multiplicity.
    The best window of each document and item is returned, ``start`` being its first
    word from 0.

    An item under five words is found where its words follow each other in a document.
    Texts without words match nothing. Rows that share an id count as one document.
    Null ids are left out.
    """
    texts = documents.select("doc_id", "text").where("doc_id is not null")
    named = items.select("item_id", "text").where("item_id is not null")
    short = stored(reduce(DataFrame.unionByName, [named.select("item_id", F.lit(n).alias("words"), shingles(F.col("text"), n).alias("h")).where("size(h) = 1") for n in range(1, SHINGLE_WORDS)]), "short")
    found = [near_windows(texts, named, similarity)]
    for words in sorted(row.words for row in short.select("words").distinct().collect()):  # four lengths at most
        wanted = short.where(F.col("words") == words).select("item_id", F.col("h")[0].alias("h")).distinct()
        stands = texts.select("doc_id", F.posexplode(shingles(F.col("text"), words)).alias("start", "h")).join(wanted, "h")
        found.append(stands.groupBy("doc_id", "item_id").agg(F.min("start").alias("start")).withColumn("similarity", F.lit(1.0)))
    return reduce(DataFrame.unionByName, found)


def near_windows(texts: DataFrame, items: DataFrame, similarity: float) -> DataFrame:
    """The best window of each document for each item of five words or more."""
    held = items.select("item_id", shingles(F.col("text")).alias("asked")).where("size(asked) > 0").distinct()
    held = stored(held.withColumn("print", fingerprint(F.col("asked"))).withColumn("firm", firm_bits(F.col("asked"), similarity)), "items")
    wanted = held.select("item_id", F.size("asked").alias("length"), F.explode("asked").alias("h")).distinct()
    small = wanted.count() <= BROADCAST_ROWS
    hinted = F.broadcast(wanted) if small else wanted

    stands = texts.select("doc_id", F.posexplode(shingles(F.col("text"))).alias("pos", "h")).join(hinted, "h")
    places = stands.groupBy("doc_id", "item_id", "length").agg(F.sort_array(F.collect_set("pos")).alias("places"))
    # a similar window has this many shingles of the item, also if the document ends before the window does
    least = F.greatest(F.ceil(F.col("length") * similarity - 1e-9).cast("int"), F.lit(1))
    dense = F.filter("places", lambda pos, k: F.get("places", k + least - 1) < pos + F.col("length"))
    starts = stored(places.select("doc_id", "item_id", F.explode(dense).alias("start")).distinct(), "starts")
    found = starts.select("doc_id").distinct()
    hashed = stored(texts.join(found, "doc_id").select("doc_id", shingles(F.col("text")).alias("all")), "shingles")
    windows = starts.join(held, "item_id").join(hashed, "doc_id").withColumn("window", F.slice("all", F.col("start") + 1, F.size("asked"))).drop("all")
    near = windows.where(fingerprint(F.col("window")).bitwiseXOR(F.col("print")).bitwiseAND(F.col("firm")) == 0)
    both = common_weight(F.col("window"), F.col("asked"))
    scored = near.withColumn("both", both).withColumn("similarity", F.col("both") / (F.size("window") + F.size("asked") - F.col("both")))
    best = F.max(F.struct("similarity", (-F.col("start")).alias("back"))).alias("best")
    kept = scored.where(F.col("similarity") >= similarity).groupBy("doc_id", "item_id").agg(best)
    return kept.select("doc_id", "item_id", (-F.col("best.back")).alias("start"), "best.similarity")


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items found in all documents."""
    return contaminated(spark.read.parquet(f"{base_dir}/documents.parquet"), spark.read.parquet(f"{base_dir}/benchmark.parquet"))
