"""Distinct words of Arrow text columns, and slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20


def text_slices(batch: pa.RecordBatch, column: str, target: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut ``batch`` into runs of rows with about ``target`` bytes of text.

    A single longer text makes a slice of its own; texts are never cut.
    """
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + target, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def distinct_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts at ASCII white space.

    Returns the distinct words, the index of each word in reading order, and
    the number of words before each text (one entry more than texts).
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    coded = lists.flatten().dictionary_encode()
    words = coded.dictionary
    codes = coded.indices.to_numpy(zero_copy_only=False)
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    if len(words):
        blank = pc.equal(words, "").to_numpy(zero_copy_only=False)
        if blank.any():  # text that begins or ends with white space
            real = ~blank[codes]
            counts = np.add.reduceat(np.append(real, False).astype(np.int64), np.append(0, np.cumsum(counts))[:-1]) * (counts > 0)
            codes = codes[real]
    return words, codes, np.append(0, np.cumsum(counts, dtype=np.int64))


class WordMemo:
    """Remembers the value of each word between batches of one Python worker.

    ``compute`` gets a list of new words and returns their values. The memo
    starts afresh when it holds ``limit`` words, so its memory is bounded.
    """

    def __init__(self, compute: Callable[[list[str]], list], limit: int = 600_000):
        self.compute, self.limit, self.known = compute, limit, {}

    def __call__(self, words: list[str]) -> list:
        if len(self.known) + len(words) > self.limit:
            self.known = {}
        new = [w for w in dict.fromkeys(words) if w not in self.known]
        if new:
            self.known.update(zip(new, self.compute(new), strict=True))
        return [self.known[w] for w in words]


def ragged_take(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the runs ``flat[start:start + size]``."""
    ends = np.cumsum(sizes, dtype=np.int64)
    shift = np.repeat(starts - (ends - sizes), sizes)
    return flat[np.arange(len(shift), dtype=np.int64) + shift]
