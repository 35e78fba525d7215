"""Removal of word passages that an earlier document already has."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from strata.llm.repeats import without_repeats, word_symbols

WORDS = 13


def kept_words(text: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[int, int, bytes]:
    """Number of words, number removed, and the others joined by one space."""
    words = text.split()
    cuts = zip([0, *ends.tolist()], [*starts.tolist(), len(words)], strict=True)
    return len(words), int((ends - starts).sum()), b" ".join(w for a, b in cuts for w in words[a:b])


def remove_repeated_passages(documents: DataFrame, words: int = WORDS) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the ``kept`` text of every document.

    A window is ``words`` consecutive words as ASCII white space parts them. Each
    word goes that lies in a window which also starts in a document with a smaller
    id. Rolling hashes of the windows are counted over the corpus, and repeated
    windows merge into the longest runs. Null texts have no words.
    """
    return without_repeats(documents, word_symbols, words, 1, True, kept_words, "n_words long, n_removed long, kept binary")


def repeated_passage_digests(spark: SparkSession, base_dir: str, words: int = WORDS) -> DataFrame:
    """What is left of all documents without repeated passages, as checksums."""

    def finish(text: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple:
        total, removed, kept = kept_words(text, starts, ends)
        return total, removed, sha256(kept).hexdigest()

    documents = spark.read.parquet(f"{base_dir}/documents.parquet")
    return without_repeats(documents, word_symbols, words, 1, True, finish, "n_words long, n_removed long, kept_sha256 string")
