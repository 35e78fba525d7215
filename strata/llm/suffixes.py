"""Removal of long byte strings that occur more than once."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from strata.llm.repeats import byte_symbols, without_repeats

LENGTH = 200
TILE = 10


def kept_bytes(text: bytes, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """``text`` without the given runs."""
    cuts = zip([0, *ends.tolist()], [*starts.tolist(), len(text)], strict=True)
    return b"".join(text[a:b] for a, b in cuts)


def remove_repeated_strings(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id``, the ``kept`` bytes and the ``removed`` spans' number and size.

    Every byte goes that lies in a string of ``length`` bytes which also starts
    at another place, in the same document or any other. The strings are the
    suffixes of all texts up to that length, sorted digit by digit only as far as
    it takes to tell which are equal. Null texts are empty.
    """
    finish = lambda text, starts, ends: (len(text), int((ends - starts).sum()), len(starts), kept_bytes(text, starts, ends))
    return without_repeats(documents, byte_symbols, length, TILE, False, finish, "n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_string_digests(spark: SparkSession, base_dir: str, length: int = LENGTH) -> DataFrame:
    """What is left of all documents without repeated strings, as checksums."""

    def finish(text: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple:
        return len(text), int((ends - starts).sum()), len(starts), sha256(kept_bytes(text, starts, ends)).hexdigest()

    documents = spark.read.parquet(f"{base_dir}/documents.parquet")
    return without_repeats(documents, byte_symbols, length, TILE, False, finish, "n_bytes long, n_removed long, n_spans long, kept_sha256 string")
