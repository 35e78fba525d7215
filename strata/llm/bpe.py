"""Byte-pair encoding of whole texts by a lexicon of frequent words and exact merges for the rest."""

from __future__ import annotations

import io
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from heapq import heapify, heappop, heappush
from os import environ, path

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.encoding import PLAIN, WordEncoder, split_endings, word_tokenizer
from strata.llm.lexicon import Lexicon, compiled
from strata.llm.storage import shared_file, stored
from strata.llm.words import distinct_words, ragged_take, text_slices

END_MARK = "</w>"
LEXICON_WORDS = 50_000  # at most; the lexicon is built on one machine
SLICE_BYTES = 2 << 20
LONG = 200  # a longer run of letters is merged by itself
NO_MERGE = np.iinfo(np.int64).max
DIGESTS = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


class Merges:
    """The merges of a tokenizer file; splits and merges words as the file says."""

    def __init__(self, file: str):
        with open(file, encoding="utf-8") as text:
            content = json.load(text)
        vocabulary = content["model"]["vocab"]
        self.vocabulary = vocabulary
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.around_special = re.compile(f"({'|'.join(map(re.escape, self.special))})" if self.special else "(?!)")
        self.tokenizer, _ = word_tokenizer(file, END_MARK)
        pairs = content["model"]["merges"]
        self.size = len(vocabulary)
        keys = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in pairs])
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)  # by rank
        self.rank_of = np.argsort(keys, kind="stable")
        self.keys = keys[self.rank_of]
        names = {i: name for name, i in (vocabulary | self.special).items()}
        self.names = [names.get(i, "").encode() for i in range(max(names) + 1)]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The place in the list of merges of each pair, or ``NO_MERGE``."""
        wanted = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.rank_of[at], NO_MERGE)

    def symbols(self, unit: str) -> list[int]:
        """First ids of a unit of the split pattern, whose characters stand for bytes."""
        return [*(self.vocabulary[c] for c in unit[:-1]), self.vocabulary[unit[-1] + END_MARK]]

    def units(self, word: str) -> Iterator[list[int]]:
        """First ids of each unit of a word; a special token is one id."""
        for part in self.around_special.split(word):
            if part in self.special:
                yield [self.special[part]]
            elif part:
                text = self.tokenizer.normalizer.normalize_str(part)
                yield from (self.symbols(unit) for unit, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text))

    def merge(self, ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge every unit (``sizes`` ids each) until no pair is in the list; returns the same two arrays.

        In each round every unit merges its pair of the least rank, the first of
        several. Units that are done leave.
        """
        count = len(sizes)
        unit = np.repeat(np.arange(count), sizes)
        rank = np.full(len(ids), NO_MERGE)
        inside = np.flatnonzero(unit[1:] == unit[:-1])
        rank[inside] = self.ranks(ids[inside], ids[inside + 1])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(ids):
            starts = np.flatnonzero(np.append(True, unit[1:] != unit[:-1]))
            least = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(ids))))
            stays = least < NO_MERGE
            done.append((unit[~stays], ids[~stays]))
            at = np.flatnonzero(stays & (rank == least))
            at = at[np.append(True, unit[at[1:]] != unit[at[:-1]])] if len(at) else at
            ids[at] = self.merged[rank[at]]
            stays[at + 1] = False
            at = (np.cumsum(stays) - 1)[at]
            ids, unit, rank = ids[stays], unit[stays], rank[stays]
            changed = np.concatenate([at, at[at > 0] - 1])
            rank[changed] = NO_MERGE
            changed = changed[changed < len(ids) - 1]
            changed = changed[unit[changed] == unit[changed + 1]]
            rank[changed] = self.ranks(ids[changed], ids[changed + 1])
        units, ids = (np.concatenate(c) for c in zip(*done, strict=True)) if done else (unit, ids)
        return ids[np.argsort(units, kind="stable")], np.bincount(units, minlength=count)

    def merge_long(self, ids: list[int]) -> list[int]:
        """The same for one unit of any length, with a queue of its pairs."""
        rank_of = lambda pairs: self.ranks(*np.array(pairs, np.int64).reshape(-1, 2).T).tolist()
        after, before = [*range(1, len(ids)), -1], [-1, *range(len(ids) - 1)]
        pairs = list(zip(ids, ids[1:], strict=False))
        queue = [(rank, at, *pair) for at, (rank, pair) in enumerate(zip(rank_of(pairs), pairs, strict=True)) if rank < NO_MERGE]
        heapify(queue)
        while queue:
            rank, at, left, right = heappop(queue)
            gone = after[at]
            if ids[at] != left or gone < 0 or ids[gone] != right:
                continue  # one side was merged meanwhile
            ids[at], ids[gone] = int(self.merged[rank]), -1
            after[at] = after[gone]
            if after[at] >= 0:
                before[after[at]] = at
            around = [(a, ids[a], ids[after[a]]) for a in (before[at], at) if a >= 0 and after[a] >= 0]
            for (a, *pair), new in zip(around, rank_of([pair for _, *pair in around]), strict=True):
                if new < NO_MERGE:
                    heappush(queue, (new, a, *pair))
        return [i for i in ids if i >= 0]

    def __call__(self, words: list[str]) -> list[bytes]:
        """Ids (32-bit) of each word. Words of plain letters are one unit and get their first ids all at once."""
        is_plain = [bool(PLAIN.fullmatch(w)) for w in words]
        plain = "".join(w for w, p in zip(words, is_plain, strict=True) if p).lower().encode()
        others = [list(self.units(w)) for w, p in zip(words, is_plain, strict=True) if not p]
        sizes = np.array([len(w.encode()) for w, p in zip(words, is_plain, strict=True) if p], np.int64)
        letters, closing = byte_symbols(self)
        ids = letters[np.frombuffer(plain, np.uint8)]
        last = np.cumsum(sizes) - 1
        ids[last] = closing[np.frombuffer(plain, np.uint8)[last]]
        sizes = np.append(sizes, np.array([len(unit) for word in others for unit in word], np.int64))
        ids = np.append(ids, np.array([i for word in others for unit in word for i in unit], np.int64))

        long = sizes > LONG
        starts = np.cumsum(sizes) - sizes
        merged, lengths = self.merge(ids[~np.repeat(long, sizes)], sizes[~long])
        data, ends = merged.astype(np.uint32).tobytes(), np.cumsum(lengths) * 4
        coded = np.empty(len(sizes), object)
        coded[~long] = [data[a:b] for a, b in zip((ends - lengths * 4).tolist(), ends.tolist(), strict=True)]
        for k in np.flatnonzero(long):
            coded[k] = np.array(self.merge_long(ids[starts[k] : starts[k] + sizes[k]].tolist()), np.uint32).tobytes()
        units = iter(coded.tolist())
        of_plain = [next(units) for p in is_plain if p]
        of_others = [b"".join(next(units) for _ in word) for word in others]
        of_plain, of_others = iter(of_plain), iter(of_others)
        return [next(of_plain if p else of_others) for p in is_plain]


@lru_cache(maxsize=1)
def byte_symbols(merges: Merges) -> tuple[np.ndarray, np.ndarray]:
    """The ids of each byte inside and at the end of a unit."""
    inner, closing = np.zeros(256, np.int64), np.zeros(256, np.int64)
    for byte, letter in byte_letters().items():
        inner[byte], closing[byte] = merges.vocabulary[letter], merges.vocabulary[letter + END_MARK]
    return inner, closing


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if it is printable, else the next free one from 256."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}


@lru_cache(maxsize=1)
def merges_of(file: str) -> Merges:
    return Merges(file)


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            words, codes, _ = distinct_words(part.column("text"))
            if len(codes):
                coded = split_endings(words)[0].dictionary_encode()
                times = np.bincount(coded.indices.to_numpy(zero_copy_only=False), np.bincount(codes, minlength=len(words)))
                yield pa.RecordBatch.from_arrays([coded.dictionary, pa.array(times.astype(np.int64))], names=["word", "n"])


def frequent_words(documents: DataFrame, most: int) -> list[str]:
    """The words, in lower case and without closing punctuation, that all documents have most often.

    A count that more words reach than ``most`` has room for is left out, so ties
    are treated alike. Counts are rounded down to eighths of a power of two.
    """
    counted = documents.select("text").mapInArrow(count_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    words = stored(counted.where("n > 1").select("word", F.floor(F.log2("n") * 8).cast("int").alias("level")), "words")
    room, least = most, None
    for row in words.groupBy("level").count().orderBy(F.desc("level")).collect():
        room -= row["count"]
        if room < 0:
            break
        least = row["level"]
    return [r.word for r in words.where(F.col("level") >= least).select("word").collect()] if least is not None else []


def compile_lexicon(documents: DataFrame, tokenizer_file: str, most: int) -> str:
    """Encode the frequent words of ``documents`` and send them to all executors as a file; returns its name."""
    words = sorted((w for w in frequent_words(documents, most) if 0 < len(w) <= LONG), key=str.encode)
    file = io.BytesIO()
    np.save(file, compiled([w.encode() for w in words], merges_of(tokenizer_file)(words)))
    return shared_file(documents.sparkSession, "lexicon", file.getvalue())


def encoder(tokenizer_file: str, lexicon: str) -> WordEncoder:
    """Encodes words by the lexicon, which all processes of a machine map from one file, else by merges."""
    merges = merges_of(tokenizer_file)
    known = Lexicon(np.load(SparkFiles.get(lexicon), mmap_mode="r"))
    outputs = known.ids.astype(np.uint32).tobytes()

    def encode(words: list[str]) -> list[bytes]:
        numbers = known(pa.array(words, pa.string())).tolist()
        unseen = iter(merges([w for w, n in zip(words, numbers, strict=True) if n < 0]))
        return [next(unseen) if n < 0 else outputs[known.bounds[n] * 4 : known.bounds[n + 1] * 4] for n in numbers]

    return WordEncoder(tokenizer_file, encode=encode)


def encode_documents(documents: DataFrame, tokenizer_file: str, lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """``doc_id`` and the token ``ids`` of every whole text, none for a null or empty one.

    Ids are those of the tokenizers library without added special tokens; special
    tokens inside a text count. Other columns are ignored, repeated rows stay.
    ``lexicon_words`` bounds the lexicon and has no influence on the ids.
    """
    encode = encode_with(tokenizer_file, compile_lexicon(documents, tokenizer_file, lexicon_words))
    return documents.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>")


def encode_with(tokenizer_file: str, lexicon: str):
    """The work of one task of :func:`encode_documents`."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer_file, lexicon)
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                ids, bounds = words(part.column("text"))
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.int64()), lists], names=["doc_id", "ids"])

    return encode


class Decoder:
    """Writes ids as the library does for a file without a decoder: token by token, a space between."""

    def __init__(self, tokenizer_file: str):
        names = [name + b" " for name in merges_of(tokenizer_file).names]
        self.letters = np.frombuffer(b"".join(names), np.uint8)
        self.sizes = np.array([len(n) for n in names])
        self.starts = np.cumsum(self.sizes) - self.sizes

    def __call__(self, ids: np.ndarray) -> bytes:
        return ragged_take(self.letters, self.starts[ids], self.sizes[ids]).tobytes()[:-1]


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id`` and ``text`` of the ``ids`` that :func:`encode_documents` returns."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text = Decoder(tokenizer_file)
        for batch in batches:
            texts = [text(np.array(ids, np.int64)).decode() for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")


def digest_ids(tokenizer_file: str):
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text = Decoder(tokenizer_file)
        for batch in batches:
            lists = batch.column("ids")
            ids, bounds = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
            rows = [(b - a, sha256(ids[a:b].astype("<u4").tobytes()).hexdigest(), sha256(text(ids[a:b])).hexdigest()) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
            columns = zip(*rows, strict=True) if rows else [[]] * 3
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.string()), strict=True))], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return digest


def document_encoding(spark: SparkSession, base_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Checksums of the ids of all documents and of what they decode to.

    One Python worker for each task encodes and decodes; only checksums leave it.
    """
    file = tokenizer_file or path.join(environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    documents = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    encode, digest = encode_with(file, compile_lexicon(documents, file, LEXICON_WORDS)), digest_ids(file)
    return stored(documents.mapInArrow(lambda batches: digest(encode(batches)), DIGESTS), "digests")
