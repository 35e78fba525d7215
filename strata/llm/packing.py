"""Packing token pieces into training sequences of a fixed capacity."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from math import ceil
from os import environ, path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.encoding import WordEncoder
from strata.llm.storage import stored
from strata.llm.words import text_slices

CAPACITY = 4096
END_OF_DOCUMENT = 1
GROUP_ROWS = 20_000
SLICE_BYTES = 3 << 20  # ids and places take some twenty times the text

PIECES = "doc_id long, piece int, start long, length long, ids binary"


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Token ids of every document, closed by the end-of-document id, in pieces of at most ``capacity``.

    ``ids`` holds little-endian unsigned 32-bit ids. A null or empty text has
    the closing id alone; repeated rows give repeated pieces. Only ``doc_id``
    and ``text`` are read.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = WordEncoder(tokenizer)
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                ids, bounds = encode(part.column("text"))
                closed = np.insert(ids, bounds[1:], END_OF_DOCUMENT).astype("<u4")
                sizes = np.diff(bounds) + 1
                firsts = np.cumsum(sizes) - sizes
                counts = -(-sizes // capacity)
                row = np.repeat(np.arange(len(sizes)), counts)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
                start = piece * capacity
                length = np.minimum(capacity, sizes[row] - start)
                # pieces follow one another, so their bytes are the column's buffer as it stands
                offsets = np.append(firsts[row] + start, len(closed)) * 4
                column = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(row), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(closed)])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(row)).cast(pa.int64()), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), column.cast(pa.binary())],
                    names=["doc_id", "piece", "start", "length", "ids"],
                )

    return documents.select("doc_id", "text").mapInArrow(cut, PIECES)


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Longest first, each into the fullest bin that has room. Returns the items of each bin."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r: some bin has r left
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size = sizes[item]
        if fitting := rooms >> size:
            room = size + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, at = capacity, len(bins)
            bins.append([])
        bins[at].append(item)
        if room > size:
            by_room[room - size].append(at)
            rooms |= 1 << (room - size)
    return bins


def better_exchange(kept: list[tuple[int, int]], given: list[tuple[int, int]], room: int) -> tuple[list, list] | None:
    """The exchange that fills most of ``room`` in the fuller bin.

    ``kept`` and ``given`` are (size, item) of the fuller and the emptier bin.
    Moves one item over, or swaps one for one, two for one or one for two.
    Returns what leaves the emptier and what leaves the fuller bin.
    """
    offers = sorted([(s, [(s, i)]) for s, i in given] + [(a[0] + b[0], [a, b]) for n, a in enumerate(given) for b in given[:n]], key=lambda o: o[0])
    sizes = [o[0] for o in offers]
    returns = [(0, []), *((s, [(s, i)]) for s, i in kept), *((a[0] + b[0], [a, b]) for n, a in enumerate(kept) for b in kept[:n])]
    best, found = 0, None
    for back, items in returns:
        at = bisect_right(sizes, back + room) - 1
        while at >= 0 and sizes[at] - back > best:
            if len(items) + len(offers[at][1]) <= 3 and (items or len(offers[at][1]) == 1):
                best, found = sizes[at] - back, (offers[at][1], items)
                break
            at -= 1
        if best == room:
            break
    return found


def local_search(bins: list[list[int]], sizes: list[int], capacity: int) -> list[list[int]]:
    """Empty bins by exchanges that raise the sum of squared fills.

    The emptiest bin gives to the other underfull ones. Every exchange fills a
    fuller bin further, so the search ends: when the bins are as few as the
    total allows, or when no exchange is left.
    """
    least = ceil(sum(sizes) / capacity)
    fill = [sum(sizes[i] for i in b) for b in bins]
    while len(bins) > least:
        source = min(range(len(bins)), key=fill.__getitem__)
        changed = False
        for target in sorted((b for b in range(len(bins)) if b != source and fill[b] < capacity), key=lambda b: fill[b]):
            if fill[target] < fill[source]:
                continue
            found = better_exchange([(sizes[i], i) for i in bins[target]], [(sizes[i], i) for i in bins[source]], capacity - fill[target])
            if found:
                for items, off, to in ((found[0], source, target), (found[1], target, source)):
                    for size, item in items:
                        bins[off].remove(item)
                        bins[to].append(item)
                        fill[off] -= size
                        fill[to] += size
                changed = True
                if not bins[source]:
                    break
        if not bins[source]:
            bins[source], fill[source] = bins[-1], fill[-1]
            bins.pop()
            fill.pop()
        elif not changed:
            break
    return bins


def pack(pieces: DataFrame, groups: int, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``piece`` and ``length``.

    Pieces are dealt evenly over ``groups`` by a hash of document and piece, and
    each group is packed by itself; a group wastes at most about one sequence.
    """
    added = [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]
    schema = T.StructType([*pieces.schema.fields, *added])

    def place(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        sizes = table.column("length").to_pylist()
        sequence, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
        for number, items in enumerate(local_search(best_fit(sizes, capacity), sizes, capacity)):
            at = 0
            for item in items:
                sequence[item], offset[item] = (key[0].as_py() << 32) + number, at
                at += sizes[item]
        return table.drop_columns(["_group"]).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    return dealt.groupBy("_group").applyInArrow(place, schema)


def packed_documents(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Place and checksum of every piece of every document in the packed sequences."""
    pieces = token_pieces(documents, tokenizer, capacity)
    sized = stored(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "pieces")
    return pack(sized, max(1, ceil(sized.count() / GROUP_ROWS)), capacity)


def document_packing(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents; ``tokenizer`` defaults to the word-level file in ``TOKENIZER_DIR``."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet")
    return packed_documents(documents, tokenizer or path.join(environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
