"""SimHash fingerprints of texts and groups of near-equal ones."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from strata.llm.components import stars
from strata.llm.words import text_slices
from strata.session import materialize

SEED = 42
# One byte for each bit of a byte, so that eight counters add up in one 64-bit sum.
SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view(np.uint64).ravel()
LANE_ROWS = 255


def shingle_hashes(text: str | None, length: int) -> list[int]:
    """XXH64 of each run of ``length`` words in ASCII lower case; of all words if there are fewer."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return []
    joined = b" ".join(words)
    if len(words) <= length:
        return [xxh64_intdigest(joined, SEED)]
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.append(0, ends[:-length])
    return [xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts.tolist(), (ends[length - 1 :] - 1).tolist(), strict=True)]


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each run of ``counts`` hashes the bits set in over half of them; zero for an empty run."""
    prints = np.zeros(len(counts), np.uint64)
    filled = np.flatnonzero(counts)
    if not len(filled):
        return prints
    sizes = counts[filled]
    firsts = np.cumsum(sizes) - sizes
    parts = -(-sizes // LANE_ROWS)
    part_first = np.cumsum(parts) - parts
    cuts = np.repeat(firsts - part_first * LANE_ROWS, parts) + np.arange(parts.sum()) * LANE_ROWS
    lanes = np.add.reduceat(SPREAD[hashes.view(np.uint8).reshape(-1, 8)], cuts, axis=0)
    ones = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 64), part_first, axis=0, dtype=np.int64)
    prints[filled] = np.packbits(ones * 2 > sizes[:, None], axis=1, bitorder="little").view(np.uint64).ravel()
    return prints


def fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every whole text; zero for a text without words."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", 1 << 20):
                runs = [np.array(shingle_hashes(text, shingle_words), np.uint64) for text in part.column("text").to_pylist()]
                prints = majority_bits(np.concatenate(runs), np.array([len(r) for r in runs]))
                yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.int64()), pa.array(prints.view(np.int64))], names=["doc_id", "fingerprint"])

    return documents.select("doc_id", "text").mapInArrow(hashed, "doc_id long, fingerprint long")


def segments(max_distance: int) -> list[tuple[int, int]]:
    """Start and width of the fewest segments of 64 bits of which one differs in at most one bit."""
    count = max_distance // 2 + 1
    cuts = [64 * k // count for k in range(count + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:], strict=False)]


def near_pairs(prints: DataFrame, max_distance: int) -> DataFrame:
    """Pairs ``a``, ``b`` of different fingerprints that differ in at most ``max_distance`` bits.

    ``prints`` has distinct values in ``fingerprint``. Two of them agree in one
    segment but for one bit at most. Every fingerprint stands in the table under
    its segments; it looks up each segment and what becomes of it when a zero bit
    is set, which finds a pair from the side that lacks the bit. The join keeps
    only pairs whose complete distance is within the bound.
    """

    def keys(probe: bool) -> Column:
        found = []
        for number, (start, width) in enumerate(segments(max_distance)):
            value = F.shiftrightunsigned("fingerprint", start).bitwiseAND(F.lit((1 << width) - 1))
            flips = [F.when(value.bitwiseAND(F.lit(1 << k)) == 0, value.bitwiseOR(F.lit(1 << k))) for k in range(width)] if probe else []
            found += [F.struct(F.lit(number).alias("segment"), v.alias("value")) for v in (value, *flips)]
        return F.explode(F.array(*found))

    table = prints.select(F.col("fingerprint").alias("b"), keys(False).alias("k")).select("b", "k.segment", "k.value")
    probes = prints.select(F.col("fingerprint").alias("a"), keys(True).alias("k")).select("a", "k.segment", "k.value").where("value is not null")
    near = (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance) & (F.col("a") != F.col("b"))
    return probes.alias("p").join(table.alias("t"), (F.col("p.segment") == F.col("t.segment")) & (F.col("p.value") == F.col("t.value")) & near).select("a", "b")


def near_duplicates(documents: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by small bit distances.

    Returns ``doc_id``, ``fingerprint`` (long) and ``component_id``, the smallest
    ``doc_id`` that links reach. Equal fingerprints meet once, as one node, however
    many documents share them. Null and empty texts have fingerprint zero and are
    linked like any other; repeated rows give repeated results.
    """
    prints = materialize(fingerprints(documents, shingle_words))
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    linked = stars(near_pairs(nodes.select("fingerprint"), max_distance)).withColumnRenamed("node", "fingerprint")
    roots = linked.join(nodes, "fingerprint").groupBy("root").agg(F.min("first").alias("smallest"))
    groups = nodes.join(linked.join(roots, "root").select("fingerprint", "smallest"), "fingerprint", "left")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", F.coalesce("smallest", "first").alias("component_id"))


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, fingerprints as 16 hexadecimal digits."""
    found = near_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
