"""Token counts of whole texts under a unigram model over a fixed vocabulary."""

from __future__ import annotations

from collections.abc import Iterator
from math import log
from os import environ, path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from strata.llm.words import WordMemo, distinct_words, text_slices

WORD_START = "▁"
COUNTS = "doc_id long, n_words long, n_tokens long"


def unigram_scores(model_file: str) -> dict[str, float]:
    """Log probability of each piece of a vocabulary file.

    The file ranks its pieces by use and holds no frequencies; Zipf's law gives
    the piece of rank r a share in proportion to 1 / r.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    pieces = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    ranked = sorted(pieces, key=lambda i: -model.get_score(i))
    total = sum(1 / r for r in range(1, len(ranked) + 1))
    return {model.id_to_piece(i): -log(r * total) for r, i in enumerate(ranked, 1)}


class TrieCounter:
    """Tokens in the likeliest split of each word.

    Sorted words visit the trie of their prefixes depth first. Each prefix has
    one forward score, computed once for all words below it; only the path from
    the root is held. A character outside the vocabulary costs one token for
    each of its UTF-8 bytes. Among equal scores the fewest tokens win.
    """

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.unknown = min(scores.values(), default=0.0) - 10
        longest: dict[str, int] = {}
        for piece in scores:
            longest[piece[-1]] = max(longest.get(piece[-1], 0), len(piece))
        self.longest = longest  # by last character, so short searches stay short

    def __call__(self, words: list[str]) -> list[int]:
        counts: dict[str, int] = {}
        get, longest, unknown = self.scores.get, self.longest.get, self.unknown
        before, score, tokens = "", [0.0], [0]
        for word in sorted(words):
            text = WORD_START + word
            shared = len(path.commonprefix((before, text)))
            del score[shared + 1 :], tokens[shared + 1 :]
            for end in range(shared + 1, len(text) + 1):
                last = text[end - 1]
                size = len(last.encode("utf-8", "replace"))
                best, fewest = score[end - 1] + size * unknown, tokens[end - 1] + size
                for start in range(max(0, end - longest(last, 0)), end):
                    piece = get(text[start:end])
                    if piece is not None:
                        reached = score[start] + piece
                        if reached > best or reached == best and tokens[start] + 1 < fewest:
                            best, fewest = reached, tokens[start] + 1
                score.append(best)
                tokens.append(fewest)
            counts[word] = tokens[-1]
            before = text
        return [counts[w] for w in words]


def token_counts(documents: DataFrame, model_file: str) -> DataFrame:
    """Words and tokens of every document's whole text; a null or empty text has none.

    Words are what ASCII white space separates. Repeated rows are counted each.
    No rows are shuffled: each Python worker computes a word once.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = WordMemo(TrieCounter(unigram_scores(model_file)))
        for batch in batches:
            for part in text_slices(batch, "text"):
                words, codes, bounds = distinct_words(part.column("text"))
                sizes = np.array(memo(words.to_pylist()), np.int64)
                totals = np.append(0, np.cumsum(sizes[codes]))[bounds] if len(codes) else bounds
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").cast(pa.int64()), pa.array(np.diff(bounds)), pa.array(np.diff(totals))],
                    names=["doc_id", "n_words", "n_tokens"],
                )

    return documents.select("doc_id", "text").mapInArrow(count, COUNTS)


def document_token_counts(spark: SparkSession, base_dir: str, model_file: str | None = None) -> DataFrame:
    """Token counts of all documents; ``model_file`` defaults to the piece vocabulary in ``TOKENIZER_DIR``."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet")
    return token_counts(documents, model_file or path.join(environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
