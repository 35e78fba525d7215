"""Which parts of documents lie in windows of a fixed length that occur elsewhere.

Most windows of a corpus occur once, and moving a hash of each would shuffle
many times the text. The windows are sorted by one digit after another, each
made of more of their text; a window that is alone under a digit leaves.

1. The digit is the anchor: of the shorter runs in a window the one with the
   lowest hash. Equal windows have equal anchors in the same place.
2. Windows that hold an anchor at neighbouring offsets make a tile. The digit is
   what they share. Where all tiles with the same digit also agree in the rest of
   their text, their windows are settled together.
3. In the other tiles, the digit is the window itself.

A document gets back the hashes of its own that repeat; it never meets others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import stored
from strata.llm.words import text_slices
from strata.session import fresh_dir

BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
BYTE_VALUES = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)
EMPTY = np.zeros(0, np.uint64)
NO_ID = -(2**63)  # stands for a null id

_powers: dict[int, np.ndarray] = {}


def powers(base: np.uint64, count: int) -> np.ndarray:
    """1, base, base squared ... modulo 2**64."""
    known = _powers.get(int(base), EMPTY)
    if len(known) < count:
        steps = np.full(max(count, 2 * len(known), 1 << 16), base, np.uint64)
        steps[0] = 1
        known = _powers[int(base)] = np.cumprod(steps, dtype=np.uint64)
    return known[:count]


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def leftmost_lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Place of the lowest of each ``width`` consecutive values, the first of equals; by doubling."""
    if len(values) < width:
        return np.zeros(0, np.int64)
    places, done = np.arange(len(values)), 1
    while done < width:
        step = min(done, width - done)
        right = values[step:] < values[:-step]
        places = np.where(right, places[step:], places[:-step])
        values = np.where(right, values[step:], values[:-step])
        done += step
    return places


def byte_symbols(text: bytes) -> np.ndarray:
    return BYTE_VALUES[np.frombuffer(text, np.uint8)]


def word_spans(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of bytes other than ASCII white space."""
    codes = np.frombuffer(text, np.uint8)
    inside = np.zeros(len(codes) + 2, np.int8)
    inside[1:-1] = (codes != 32) & ((codes < 9) | (codes > 13))
    steps = np.diff(inside)
    return np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)


def word_symbols(text: bytes) -> np.ndarray:
    """A hash of each word, from running sums over the bytes."""
    starts, ends = word_spans(text)
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(byte_symbols(text) * powers(BASE, len(text)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * powers(INVERSE, len(sums))[starts])


class Windows:
    """The windows of one document, each with its anchor and tile."""

    def __init__(self, symbols: np.ndarray, length: int, tile: int):
        self.length, self.size, self.tile = length, len(symbols), tile
        self.sums = np.zeros(self.size + 1, np.uint64)
        np.cumsum(symbols * powers(BASE, self.size), out=self.sums[1:])
        anchor = max(1, length * 3 // 5)
        self.runs = self.hashes(np.arange(max(0, self.size - anchor + 1)), anchor) >> np.uint64(16)
        self.anchor = leftmost_lowest(self.runs, length - anchor + 1)
        self.starts = np.arange(len(self.anchor))

    def hashes(self, starts: np.ndarray, lengths: int | np.ndarray) -> np.ndarray:
        """Rolling hash of each span, the same wherever the span stands."""
        return mixed((self.sums[starts + lengths] - self.sums[starts]) * powers(INVERSE, self.size + 1)[starts])

    def anchors(self) -> np.ndarray:
        return self.runs[np.unique(self.anchor)]

    def keep(self, anchors: np.ndarray) -> None:
        """Go on with the windows whose anchor is among ``anchors``."""
        kept = np.isin(self.runs[self.anchor], anchors)
        self.starts, self.anchor = self.starts[kept], self.anchor[kept]

    def tile_starts(self) -> np.ndarray:
        """For each window the last start in its tile."""
        return self.anchor - (self.anchor - self.starts) // self.tile * self.tile

    def tiles(self) -> tuple[np.ndarray, np.ndarray]:
        """For each window what its tile shares, and all that the tile covers in this document."""
        last = self.tile_starts()
        first = last - self.tile + 1
        shared = self.hashes(last, self.length - self.tile + 1)
        if self.tile == 1:
            return shared, shared
        begin, end = np.maximum(first, 0), np.minimum(last + self.length, self.size)
        return shared, self.hashes(begin, end - begin) + (begin - first).astype(np.uint64)

    def covered(self, repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of the maximal runs of symbols under the windows marked in ``repeated``."""
        depth = np.zeros(self.size + 1, np.int64)
        depth[self.starts[repeated]] += 1
        depth[self.starts[repeated] + self.length] -= 1
        steps = np.diff(np.concatenate([[0], (np.cumsum(depth) > 0).view(np.int8)]))
        return np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)


def repeating_anchors(rows: DataFrame) -> DataFrame:
    """For each document, those of its anchors that stand in a second place anywhere."""
    met = rows.groupBy("key").agg(F.sum("n").alias("total")).where("total > 1").select("key")
    return stored(rows.select("key", "id").join(met, "key").groupBy("id").agg(F.collect_set("key").alias("anchors")), "anchors")


def repeating_keys(rows: DataFrame, earlier: bool) -> DataFrame:
    """For each document, those of its keys that stand elsewhere too: ``same`` and ``open``.

    Elsewhere is any second place or, with ``earlier``, a document with a smaller
    id. Keys whose rows differ in ``whole``, if there is such a column, are open
    to all who hold them. Counts are combined before the shuffle, and the join
    back can split hot keys.
    """
    fact = F.min("id").alias("first") if earlier else F.sum("n").alias("total")
    differs = F.min("whole") != F.max("whole") if "whole" in rows.columns else F.lit(False)
    met = rows.groupBy("key").agg(fact, differs.alias("differs"))
    if not earlier:
        met = met.where("total > 1").drop("total")
    hits = rows.select("key", "id").join(met, "key")
    if earlier:  # the first document that has a key keeps it
        hits = hits.where("differs or id > first")
    found = hits.groupBy("id").agg(F.collect_set(F.expr("if(differs, null, key)")).alias("same"), F.collect_set(F.expr("if(differs, key, null)")).alias("open"))
    return stored(found, "repeats")


def without_repeats(documents: DataFrame, symbols: Callable[[bytes], np.ndarray], length: int, tile: int, earlier: bool, finish: Callable[[bytes, np.ndarray, np.ndarray], tuple], schema: str) -> DataFrame:
    """Find what repeated windows cover in each document and hand it to ``finish``.

    ``symbols`` turns a text (UTF-8; null: empty) into hashes of its bytes or
    words. ``finish`` gets the text and the start and end of each covered run and
    returns the values of ``schema``, which follow ``doc_id``. With a ``tile`` of
    one, every window that passes the first digit is counted by itself.

    Texts are stored once, bucketed by id, so that no pass moves them. Rows that
    share an id keep their own texts; a null id counts as smaller than all others.
    """
    spark = documents.sparkSession
    folder = fresh_dir(spark, "texts")
    name = folder.rpartition("/")[2].replace("-", "_")
    texts = documents.select(F.coalesce("doc_id", F.lit(NO_ID)).cast("long").alias("id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    buckets = min(1000, int(spark.conf.get("spark.sql.shuffle.partitions")))
    texts.write.bucketBy(buckets, "id").option("path", folder).option("compression", "zstd").saveAsTable(name)
    texts = spark.table(name)

    def run(rows: DataFrame, step: Callable[..., tuple], out: str) -> DataFrame:
        """``step`` gets the windows of a document and the keys that came back; it returns rows as columns."""

        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in text_slices(batch, "text"):
                    found = []
                    for row in range(part.num_rows):
                        keys = [c[row].values.to_numpy(zero_copy_only=False).view(np.uint64) if c[row].is_valid else EMPTY for c in part.columns[2:]]
                        hashes, *more = step(Windows(symbols(part.column(1)[row].as_py()), length, tile), *keys)
                        if len(hashes):
                            found.append((np.full(len(hashes), part.column(0)[row].as_py()), hashes, *more))
                    if found:
                        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).view(np.int64)) for c in zip(*found, strict=True)], names=[f.split()[0] for f in out.split(", ")])

        return rows.mapInArrow(work, out)

    def by_anchor(windows: Windows) -> tuple:
        return np.unique(windows.anchors(), return_counts=True)

    def by_tile(windows: Windows, anchors: np.ndarray) -> tuple:
        windows.keep(anchors)
        shared, whole = windows.tiles()
        if tile == 1:
            return np.unique(shared, return_counts=True)
        # one row for each place, even if windows there have different anchors
        _, one = np.unique(windows.tile_starts(), return_index=True)
        return shared[one], np.ones(len(one), np.int64), whole[one]

    def by_window(windows: Windows, anchors: np.ndarray, same: np.ndarray, differing: np.ndarray) -> tuple:
        windows.keep(anchors)
        at = windows.starts[np.isin(windows.tiles()[0], differing)]
        return np.unique(windows.hashes(at, length), return_counts=True)

    def finished(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
        fields = [f.split() for f in f"doc_id long, {schema}".split(", ")]
        for batch in batches:
            for part in text_slices(batch, "text"):
                rows = []
                for row in range(part.num_rows):
                    anchors, same, differing, single = (c[row].values.to_numpy(zero_copy_only=False).view(np.uint64) if c[row].is_valid else EMPTY for c in part.columns[2:])
                    doc_id, text = part.column(0)[row].as_py(), part.column(1)[row].as_py()
                    spans = (np.zeros(0, np.int64),) * 2
                    if len(same) or len(single):
                        windows = Windows(symbols(text), length, tile)
                        windows.keep(anchors)
                        shared = windows.tiles()[0]
                        repeated = np.isin(shared, same)
                        if len(single):
                            repeated |= np.isin(shared, differing) & np.isin(windows.hashes(windows.starts, length), single)
                        spans = windows.covered(repeated)
                    rows.append((None if doc_id == NO_ID else doc_id, *finish(text, *spans)))
                yield pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(zip(*rows, strict=True), fields, strict=True)], names=[n for n, _ in fields])

    # an anchor that is first met here still anchors windows that others must be able to match
    counted = "id long, key long, n long"
    anchors = repeating_anchors(stored(run(texts, by_anchor, counted), "keys"))
    met = texts.join(anchors, "id")
    tiles = repeating_keys(stored(run(met, by_tile, counted if tile == 1 else f"{counted}, whole long"), "keys"), earlier)
    if tile == 1:
        single = tiles.select("id", F.col("open").alias("single"))
    else:
        open_tiles = met.join(tiles.where(F.size("open") > 0), "id")
        single = repeating_keys(stored(run(open_tiles, by_window, counted), "keys"), earlier).select("id", F.col("same").alias("single"))
    every = texts.join(anchors, "id", "left").join(tiles, "id", "left").join(single, "id", "left")
    return every.mapInArrow(finished, f"doc_id long, {schema}")
