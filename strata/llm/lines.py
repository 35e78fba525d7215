"""Removal of lines that unrelated documents repeat."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.components import stars
from strata.llm.storage import stored

# How many edits apart lines may be, from the length on that each number stands at. In
# shorter lines one edit makes another sentence, so they must be equal.
EDITS = {24: 2, 16: 1}
STEP = 8  # lengths are rounded down to a multiple; the bounds in EDITS are multiples
MAP_BITS = 1 << 24  # 2 MB
CROWDED = 100  # lines with a part in common are compared directly up to this number


def edits_of(length: int) -> int:
    """Edits allowed between lines of which the shorter one has ``length`` characters."""
    return next((edits for least, edits in EDITS.items() if length >= least), 0)


def common_start(a: str, b: str) -> int:
    same, end = 0, min(len(a), len(b))
    while same < end:  # by halves, each compared at once
        half = (same + end + 1) // 2
        if a[same:half] == b[same:half]:
            same = half
        else:
            end = half - 1
    return same


def within_edits(a: str, b: str, most: int) -> bool:
    """Whether at most ``most`` insertions, deletions and replacements turn ``a`` into ``b``.

    Only the band of ``2 * most + 1`` diagonals around the main one counts. For each
    number of edits one integer has a bit for every diagonal that it can reach, so a
    character of ``a`` takes a few bit operations. The search ends when no bit is left.
    """
    if abs(len(a) - len(b)) > most:
        return False
    start = common_start(a, b)
    a, b = a[start:], b[start:]
    band = range(-most, most + 1)
    inside = (1 << len(band)) - 1
    reached = [1 << most]
    for _ in range(most):
        reached.append((reached[-1] | reached[-1] << 1) & inside)
    for i, letter in enumerate(a):
        equal = sum(1 << k for k, shift in enumerate(band) if 0 <= i + shift < len(b) and b[i + shift] == letter)
        before, reached = reached, [reached[0] & equal]
        for edits in range(1, most + 1):
            reached.append((before[edits] & equal | before[edits - 1] | before[edits - 1] >> 1 | reached[-1] << 1) & inside)
        if not reached[-1]:
            return False
    return bool(reached[-1] >> most + len(b) - len(a) & 1)


def parts(text: Column, length: Column, edits: int, places: bool = True) -> Column:
    """Parts of a text of which texts within ``edits`` (1 or 2) have one in common: their hashes, with ``places`` also where they are.

    So many edits leave one of ``edits + 1`` separate parts whole: the start, the end or
    the middle. The middle can have moved by one place then, as one edit is on either
    side of it, so it is taken at two places. The parts' size follows from
    ``length``, which no compared text falls short of.
    """
    size = F.floor((length - edits + 1) / (edits + 1)).cast("int")
    starts = [F.lit(1), *([size + 1, size + 2] if edits == 2 else []), F.length(text) - size + 1]
    numbers = [0, *([1, 1] if edits == 2 else []), 2]
    keys = [F.xxhash64(length, F.lit(n), F.substring(text, at, size)) for n, at in zip(numbers, starts, strict=True)]
    if not places:
        return F.array(*keys)
    return F.array(*(F.struct(key.alias("key"), at.alias("start"), size.alias("size"), length.alias("length"), F.lit(edits).alias("edits")) for key, at in zip(keys, starts, strict=True)))


def segments(line: Column, places: bool = False) -> Column:
    """Parts of a line, of which near lines have one in common; none of a short line.

    They depend on the rounded length of the shorter line of a pair, so a line that is
    just over a bound also takes the parts of those just below.
    """
    rounded = lambda length: (F.floor(length / STEP) * STEP).cast("int")
    own, shorter = rounded(F.length(line)), rounded(F.length(line) - max(EDITS.values()))

    def of_length(length: Column) -> Column:
        found = F.lit(None)
        for least, edits in sorted(EDITS.items()):
            found = F.when(length >= least, parts(line, length, edits, places)).otherwise(found)
        return found

    both = F.concat(of_length(own), of_length(shorter))
    return F.when((shorter < own) & (shorter >= min(EDITS)), both).otherwise(of_length(own))


def marked(rows: DataFrame, wanted: DataFrame, name: str = "h") -> DataFrame:
    """``rows`` with ``maybe``: true where the hash ``name`` is among those of ``wanted``, and for a few others.

    A bit map of fixed size goes to every task, so a join needs to shuffle only the
    marked rows. With very many wanted rows the map fills up and marks more.
    """
    word, bit = f"cast(shiftright({name} & {MAP_BITS - 1}, 6) as int)", f"cast({name} & 63 as int)"
    words = wanted.groupBy(F.expr(word).alias("id")).agg(F.expr(f"bit_or(shiftleft(1L, {bit}))").alias("bits"))
    every = rows.sparkSession.range(MAP_BITS // 64).join(words, "id", "left").select(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits")).alias("word"))
    one_row = every.agg(F.sort_array(F.collect_list("word")).alias("words")).select(F.expr("transform(words, w -> w.bits)").alias("map"))
    return rows.crossJoin(F.broadcast(one_row)).withColumn("maybe", F.expr(f"getbit(map[{word}], {bit}) = 1")).drop("map")


def link_near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges that connect the near lines of each key; rows come in order of ``key``.

    A line is compared with a group only until one of its lines is near, so
    many versions of one line cost one comparison each.
    """
    now, groups = None, []
    for batch in batches:
        edges = []
        for key, h, line in zip(*(batch.column(c).to_pylist() for c in ("key", "h", "line")), strict=True):
            if key != now:
                now, groups = key, []
            joined, others = [(h, line)], []
            for group in groups:
                other = next((o for o, text in group if within_edits(text, line, edits_of(min(len(text), len(line))))), None)
                if other is None:
                    others.append(group)
                else:
                    edges.append((h, other))
                    group.extend(joined)
                    joined = group
            groups = [*others, joined]
        yield pa.RecordBatch.from_pydict({"a": pa.array([a for a, _ in edges], pa.int64()), "b": pa.array([b for _, b in edges], pa.int64())})


def near_lines(lines: DataFrame) -> DataFrame:
    """Groups of lines (``h``, ``line``) that steps of a few edits connect: ``h`` and ``kin``, the same in a group.

    Lines without a near one are left out; repeated ones count once. Lines meet by the
    hashes of their parts. Text is fetched only for those that share one. Where a part
    has more than ``CROWDED`` lines, a line must share a second one, taken from
    the rest of its text: if two lines are near and agree in a part, their rests are near too.
    """
    keyed = stored(lines.select("h", F.array_distinct(segments(F.col("line"))).alias("keys")).distinct(), "keys")
    keyed = keyed.select("h", F.explode("keys").alias("key"))
    crowds = stored(keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "crowds")
    # what a bit map leaves is stored by itself: else Spark moves the next join in front of it, and shuffles all rows
    perhaps = stored(marked(keyed, crowds, "key").where("maybe").drop("maybe"), "perhaps")
    shared = stored(perhaps.join(crowds, "key"), "shared")
    sharing = stored(shared.select("h").distinct(), "sharing")
    texts = stored(marked(lines, sharing).where("maybe").groupBy("h").agg(F.min("line").alias("line")), "texts")
    met = stored(shared.join(texts, "h"), "met")

    part = F.filter(segments(F.col("line"), places=True), lambda p: p["key"] == F.col("key"))[0].alias("part")
    crowded = met.where(F.col("n") > CROWDED).select("h", "line", "key", part)
    rest = F.concat(F.expr("substring(line, 1, part.start - 1)"), F.expr("substring(line, part.start + part.size)"))
    crowded = crowded.withColumn("rest", rest).withColumn("length", F.col("part.length") - F.col("part.size"))
    second = F.when(F.col("part.edits") == 2, parts(F.col("rest"), F.col("length"), 2)).otherwise(parts(F.col("rest"), F.col("length"), 1))
    split = crowded.select("h", "line", F.explode(F.array_distinct(F.transform(second, lambda p: F.xxhash64("key", p["key"])))).alias("key"))
    compared = met.where(F.col("n") <= CROWDED).select("h", "line", "key").unionByName(split).repartition("key").sortWithinPartitions("key")
    return stars(stored(compared.mapInArrow(link_near, "a long, b long"), "edges")).select(F.col("node").alias("h"), F.col("root").alias("kin"))


def remove_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` with the repeated lines taken out of ``text``, and ``lines_removed``.

    Lines within a few edits (``EDITS``) of each other are versions of one line. It is
    repeated if two different documents have it. Then each version that two different
    documents have stays once, where it stands first by document id; without such
    a version the most frequent one does. Documents that agree in all lines are
    copies and count as one: whole copies are a matter for document deduplication.
    Rows with the same id and text are one document and keep the same lines.
    Other columns stay, but for one named ``lines_removed``, which is replaced; a null
    text stays null, and blank lines stay.
    """
    document = F.struct("doc_id", F.xxhash64("text").alias("content"))
    split = F.split("text", "\n")
    h = F.when(F.trim("line") != "", F.xxhash64("line")).alias("h")
    each = documents.select(document.alias("row"), F.posexplode(split).alias("pos", "line")).select("row", "pos", h, "line")
    kin = near_lines(each.where((F.length("line") >= min(EDITS)) & F.col("h").isNotNull()).select("h", "line"))

    stands = each.select("row", "pos", "h").join(kin, "h", "left").withColumn("kin", F.coalesce("kin", "h"))
    alike = F.bit_xor(F.xxhash64("pos", "kin")).over(Window.partitionBy("row"))
    # one shuffle by document serves both steps
    stands = stored(stands.repartition("row").distinct().withColumn("alike", alike), "stands")
    place = F.struct(F.col("row.doc_id").isNull().alias("no_id"), "row", "pos")
    versions = stands.where("h is not null").groupBy("kin", "h").agg(F.count("*").alias("n"), F.min(place).alias("first"), F.min("alike").alias("low"), F.max("alike").alias("high"))
    group = Window.partitionBy("kin")
    best = F.min(F.struct((F.col("low") == F.col("high")).alias("alone"), (-F.col("n")).alias("n"), "first")).over(group)["first"]
    grouped = versions.select("h", "first", (F.col("low") != F.col("high")).alias("stays"), best.alias("best"), (F.min("low").over(group) != F.max("high").over(group)).alias("repeated"))
    stays = F.col("stays") | (F.col("first") == F.col("best"))
    repeated = stored(grouped.where("repeated").select("h", F.when(stays, F.col("first")).alias("kept")), "repeated")

    kept_here = (F.col("row") == F.col("kept.row")) & (F.col("pos") == F.col("kept.pos"))
    gone = stands.join(repeated, "h").where(~F.coalesce(kept_here, F.lit(False)))
    marks = stored(gone.groupBy("row").agg(F.sort_array(F.collect_list("pos")).alias("gone")), "marks")
    whole = documents.select(F.struct("*").alias("document"), document.alias("row")).withColumn("h", F.xxhash64("row"))
    whole = marked(whole, marks.select(F.xxhash64("row").alias("h")))
    # only documents that may lose lines are joined, the text of the others stays where it is
    losing = whole.where("maybe").join(marks, "row", "left").select("document", "gone")
    every = losing.unionByName(whole.where("not maybe").select("document", F.lit(None).cast("array<int>").alias("gone")))
    text = F.when(F.col("gone").isNull(), F.col("document.text")).otherwise(without_lines(F.col("document.text"), F.col("gone"))).alias("text")
    others = [text if c == "text" else F.col(f"document.`{c}`").alias(c) for c in documents.columns if c != "lines_removed"]
    return every.select(*others, F.coalesce(F.size("gone"), F.lit(0)).alias("lines_removed"))


def without_lines(text: Column, gone: Column) -> Column:
    """``text`` without the lines at the ascending places ``gone``: what lies between them is joined."""
    lines = F.split(text, "\n")
    before = F.concat(F.array(F.lit(-1)), gone)
    after = F.concat(gone, F.array(F.size(lines)))
    kept = F.zip_with(before, after, lambda a, b: F.slice(lines, a + 2, b - a - 1))
    return F.array_join(F.flatten(kept), "\n")


def document_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents without repeated lines: lines removed, and size and checksum of what stays."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    kept = remove_repeated_lines(documents)
    return kept.select("doc_id", "lines_removed", F.length("text").alias("n_chars"), F.sha2("text", 256).alias("kept_sha256"))
