"""How much sources of one language differ in their words, and which words set each apart."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.storage import stored
from strata.llm.words import distinct_words, text_slices

SCALE = 10**9  # shares are counted in parts per billion
SMOOTHING = 2  # added to each count, so that no term has a share of zero
CELLS = 1 << 18  # counts that one task holds: terms of a block times sources
ABSENT = -1  # the leaves behind a block's last term
# Letters in lower case and everything beyond ASCII stay, all else parts the terms.
TERM_BYTES = np.array([b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in bytes(range(256)).lower()], np.uint8)


def terms_only(texts: pa.Array) -> pa.Array:
    """ASCII letters in lower case, each other ASCII character a space."""
    texts = pa.array(texts.fill_null(""))
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    held = TERM_BYTES[np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]] if data else np.zeros(0, np.uint8)
    return pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets - offsets[0]), pa.py_buffer(held))


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each slice of documents: how often a group has a term, and in how many documents."""
    for batch in batches:
        for part in text_slices(batch, "text"):
            terms, codes, bounds = distinct_words(terms_only(part.column("text")))
            if not len(codes):
                continue
            langs, sources = (part.column(c).dictionary_encode() for c in ("lang", "source"))
            group = langs.indices.to_numpy(zero_copy_only=False).astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy(zero_copy_only=False)
            in_text, times = np.unique(np.repeat(np.arange(part.num_rows), np.diff(bounds)) * len(terms) + codes, return_counts=True)
            cells, cell = np.unique(group[in_text // len(terms)] * len(terms) + in_text % len(terms), return_inverse=True)
            group_of, term_of = cells // len(terms), cells % len(terms)
            yield pa.RecordBatch.from_arrays(
                [
                    langs.dictionary.take(pa.array(group_of // len(sources.dictionary))),
                    sources.dictionary.take(pa.array(group_of % len(sources.dictionary))),
                    terms.take(pa.array(term_of)),
                    pa.array(np.bincount(cell, times).astype(np.int64)),
                    pa.array(np.bincount(cell)),
                ],
                names=["lang", "source", "term", "n", "docs"],
            )


def billionths(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """``floor(SCALE * counts / totals)`` by long division, three digits at a time: exact for totals up to 9e15."""
    share, rest = np.zeros_like(counts), counts
    for _ in range(3):
        rest = rest * 1000
        share, rest = share * 1000 + rest // totals, rest % totals
    return share


def shares(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 + billionths(counts + SMOOTHING, weights)


def gaps(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


class CountTrees:
    """One segment tree for each row of a count table, with equal subtrees as one node.

    ``levels`` has the left and right children of the nodes, leaves' parents
    first; a leaf is an index into ``values``. Subtrees of equal counts are the
    same node wherever they stand and in whichever tree.
    """

    def __init__(self, counts: np.ndarray):
        rows, terms = counts.shape
        width = 1 << max(terms - 1, 0).bit_length()
        padded = np.full((rows, width), ABSENT, np.int64)
        padded[:, :terms] = counts
        self.values, nodes = np.unique(padded, return_inverse=True)
        nodes, self.levels = nodes.reshape(rows, width), []
        while nodes.shape[1] > 1:
            size = int(nodes.max()) + 1
            pairs, below = np.unique(nodes[:, ::2] * size + nodes[:, 1::2], return_inverse=True)
            self.levels.append((pairs // size, pairs % size))
            nodes = below.reshape(rows, -1)
        self.roots = nodes[:, 0]

    def divergences(self, tree: int, others: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Summed gaps between the shares of ``tree`` and of each of ``others``.

        Walks down both trees at once. Pairs of nodes that come up again in the
        same comparison are carried as one pair with a number of times, so each
        is priced once.
        """
        own, left = np.arange(len(others)), np.repeat(self.roots[tree], len(others))
        right, times = self.roots[others], np.ones(len(others), np.int64)
        for firsts, seconds in reversed(self.levels):
            own, times = np.tile(own, 2), np.tile(times, 2)
            left, right = (np.append(firsts[side], seconds[side]) for side in (left, right))
            size = int(max(left.max(), right.max())) + 1
            keys, place = np.unique((own * size + left) * size + right, return_inverse=True)
            merged = np.zeros(len(keys), np.int64)
            np.add.at(merged, place, times)
            own, left, right, times = keys // size**2, keys // size % size, keys % size, merged
        real = self.values[left] != ABSENT
        own, left, right, times = own[real], self.values[left[real]], self.values[right[real]], times[real]
        prices = gaps(shares(left, np.full(len(left), weights[tree])), shares(right, weights[others][own])) * times
        total = np.zeros(len(others), np.int64)
        np.add.at(total, own, prices)
        return total


def compare_block(terms_listed: int):
    """Compares all sources of one language over one block of its terms."""

    def compare(table: pa.Table) -> pa.Table:
        lang = table.column("lang")[0].as_py()
        heads = table.filter(table.column("weight").is_valid()).sort_by("source")  # the language itself, without source, is last
        sources, weights = heads.column("source").to_pylist(), heads.column("weight").to_numpy()
        cells = table.filter(table.column("weight").is_null())
        terms = sorted(set(cells.column("term").to_pylist()), key=str.encode)
        row_of, column_of = {s: k for k, s in enumerate(sources)}, {t: k for k, t in enumerate(terms)}
        counts = np.zeros((len(sources), len(terms)), np.int64)
        counts[[row_of[s] for s in cells.column("source").to_pylist()], [column_of[t] for t in cells.column("term").to_pylist()]] = cells.column("n").to_numpy()
        found: list[tuple[str, str, str, int]] = []
        trees = CountTrees(counts) if terms else None
        for k, source in enumerate(sources[:-1]):
            others = np.arange(k + 1, len(sources) - 1)
            values = trees.divergences(k, others, weights) if terms and len(others) else np.zeros(len(others), np.int64)
            found += [(source, "pair", sources[o], v) for o, v in zip(others.tolist(), values.tolist(), strict=True)]
            used = np.flatnonzero(counts[k])
            p, q = shares(counts[k, used], weights[k : k + 1]), shares(counts[-1, used], weights[-1:])
            used, value = used[p > q], gaps(p, q)[p > q]
            best = np.argsort(-value, kind="stable")[:terms_listed]
            found += [(source, "term", terms[t], v) for t, v in zip(used[best].tolist(), value[best].tolist(), strict=True)]
        rows = list(zip(*found, strict=True)) or [[]] * 4
        kinds = (pa.string(), pa.string(), pa.string(), pa.int64())
        return pa.Table.from_arrays([pa.array([lang] * len(found), pa.string()), *(pa.array(c, t) for c, t in zip(rows, kinds, strict=True))], names=["lang", "source", "part", "item", "value"])

    return compare


def source_divergence(documents: DataFrame, least_documents: int = 10, terms_listed: int = 10) -> DataFrame:
    """Compare the word use of all sources within each language.

    ``documents`` has ``lang``, ``source`` and ``text``; nulls are empty, other
    columns are ignored, repeated rows count each. Terms are runs of letters and
    of characters beyond ASCII. A language keeps those in ``least_documents`` of its
    documents. A group's share of a term is smoothed and in billionths; two
    shares ``p`` and ``q`` are ``(p - q)² / (p + q)`` apart, rounded down.

    Returns ``lang, source, part, item, value, rank``. Part ``pair`` has each other
    source of the language with the summed gaps over all kept terms; part
    ``term`` the ``terms_listed`` terms whose share most exceeds the language's.

    Terms go to tasks in blocks whose size falls as the number of sources grows,
    so a task holds about ``CELLS`` counts. There each source is a segment tree
    (:class:`CountTrees`). An empty table gives an empty result.
    """
    rows = documents.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counted = rows.mapInArrow(count_terms, "lang string, source string, term string, n long, docs long")
    counts = stored(counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "counts")
    terms = counts.groupBy("lang", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")).where(F.col("docs") >= least_documents)
    terms = stored(terms.select("lang", "term", "n"), "terms")
    groups = stored(rows.groupBy("lang", "source").agg(F.lit(0).alias("n")), "groups").drop("n")

    sizes = groups.groupBy("lang").agg((F.count("*") + 1).alias("trees")).join(terms.groupBy("lang").agg(F.count("*").alias("terms")), "lang", "left").fillna(0)
    sizes = sizes.withColumn("blocks", F.greatest(F.lit(1), F.ceil(F.col("terms") * F.col("trees") / CELLS).cast("int")))
    sizes = stored(sizes, "sizes")
    block = F.expr("pmod(xxhash64(term), blocks)").cast("int").alias("block")
    kept = terms.join(sizes, "lang").select("lang", "term", "n", block)
    cells = stored(counts.select("lang", "source", "term", "n").join(kept.select("lang", "term", "block"), ["lang", "term"]), "cells")
    cells = cells.unionByName(kept.withColumn("source", F.lit(None).cast("string")))

    totals = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    trees = groups.unionByName(groups.select("lang", F.lit(None).cast("string").alias("source")).distinct())
    same = (F.col("g.lang") == F.col("t.lang")) & F.col("g.source").eqNullSafe(F.col("t.source"))
    weighed = trees.alias("g").join(totals.alias("t"), same, "left").select("g.lang", "g.source", F.coalesce("total", F.lit(0)).alias("total")).join(sizes, "lang")
    heads = weighed.select("lang", "source", (F.col("total") + SMOOTHING * F.col("terms")).alias("weight"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))

    compared = cells.unionByName(heads, allowMissingColumns=True).groupBy("lang", "block").applyInArrow(compare_block(terms_listed), "lang string, source string, part string, item string, value long")
    compared = stored(compared, "compared")
    once = compared.where("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    mirrored = once.select("lang", F.col("item").alias("source"), "part", F.col("source").alias("item"), "value")
    listed = once.unionByName(mirrored).unionByName(compared.where("part = 'term'"))
    place = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return listed.withColumn("rank", place).where((F.col("part") == "pair") | (F.col("rank") <= terms_listed))


def document_source_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Differences between the sources of all documents."""
    return source_divergence(spark.read.parquet(f"{base_dir}/documents.parquet"))
