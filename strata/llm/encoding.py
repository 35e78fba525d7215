"""Token ids of whole texts from a tokenizer file whose words never span white space."""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache, partial
from os import environ

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from strata.llm.words import WordMemo, distinct_words, ragged_take

# Letters that lower-casing and composition map to single letters: such a word is one unit of the split pattern.
PLAIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
ENDING = ".,!?;:"
SPECIAL = "<|"  # begins each special token
ALPHANUMERIC = np.array([chr(c).isascii() and chr(c).isalnum() for c in range(256)])
JOINED = 200


@lru_cache(maxsize=1)
def word_tokenizer(path: str, end_mark: str):
    """The tokenizer of a file, and which ids end a word.

    One for each Python process, on one thread: tasks already share out the cores,
    and every tokenizer leaves memory behind in the threads that it ran on.
    """
    environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
    ends_word[[i for token, i in vocabulary.items() if token.endswith(end_mark)]] = True
    return tokenizer, ends_word


def word_ids(path: str, end_mark: str, words: list[str]) -> list[bytes]:
    """Ids of each word. Words of plain letters are encoded many at a time and told apart by the word-end mark."""
    tokenizer, ends_word = word_tokenizer(path, end_mark)
    found: dict[str, bytes] = {}
    plain = [w for w in words if PLAIN.fullmatch(w)]
    lines = [" ".join(plain[k : k + JOINED]) for k in range(0, len(plain), JOINED)]
    for k, line in enumerate(tokenizer.encode_batch_fast(lines, add_special_tokens=False)):
        ids = np.array(line.ids, np.uint32)
        stops = (np.flatnonzero(ends_word[ids]) + 1) * 4
        part, data, start = plain[k * JOINED : (k + 1) * JOINED], ids.tobytes(), 0
        for word, stop in zip(part, stops.tolist(), strict=True):
            found[word] = data[start:stop]
            start = stop
    rest = [w for w in words if w not in found]
    for word, line in zip(rest, tokenizer.encode_batch_fast(rest, add_special_tokens=False), strict=True):
        found[word] = np.array(line.ids, np.uint32).tobytes()
    return [found[w] for w in words]


class WordEncoder:
    """Encodes each distinct word once.

    The tokenizer drops white space and marks the last token of each word, so
    ids of a text are the ids of its words in order. ``encode`` returns the ids
    (32-bit) of new words; by default the tokenizer of the file ``path`` does.
    """

    def __init__(self, path: str, end_mark: str = "</w>", encode: Callable[[list[str]], list[bytes]] | None = None):
        self.memo = WordMemo(encode or partial(word_ids, path, end_mark), 300_000)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` (null: none) in one array, and where each text's ids start and end."""
        words, codes, bounds = distinct_words(texts)
        if not len(codes):
            return np.zeros(0, np.uint32), bounds
        cores, tails, tail_of = split_endings(words)
        coded = cores.dictionary_encode()
        core_of = coded.indices.to_numpy(zero_copy_only=False)
        data = self.memo([*coded.dictionary.to_pylist(), *tails])
        sizes = np.fromiter(map(len, data), np.int64, len(data)) // 4
        starts = np.cumsum(sizes) - sizes
        # each word is its core's ids, then its ending's
        parts = np.column_stack([core_of, tail_of + len(coded.dictionary)])[codes].ravel()
        ids = ragged_take(np.frombuffer(b"".join(data), np.uint32), starts[parts], sizes[parts])
        return ids, np.append(0, np.cumsum(sizes[parts])[1::2])[bounds]


def split_endings(words: pa.Array) -> tuple[pa.Array, list[str], np.ndarray]:
    """Part words from closing punctuation, so that "word," and "Word" share their letters' ids.

    Returns the lower-case cores, the distinct endings and the index of each
    word's ending. Only after a letter or digit is an ending a unit of its own;
    other words stay whole, with an empty ending. Case stays where it tells a
    special token from text.
    """
    offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1]
    data = np.frombuffer(words.buffers()[2], np.uint8)
    bare = pc.utf8_rtrim(words, characters=ENDING)
    kept = pc.binary_length(bare).to_numpy(zero_copy_only=False)
    cut = np.diff(offsets) - kept
    last = data[np.maximum(offsets[:-1] + kept - 1, 0)]
    lead = data[np.maximum(offsets[:-1] + kept - 2, 0)]
    letter = ALPHANUMERIC[last] | (lead == 0xC3) & (last >= 0x80) & (last != 0x97) & (last != 0xB7)
    split = (kept > 0) & (cut > 0) & (cut < 8) & letter
    key = np.zeros(len(words), np.int64)
    for k in range(1, int(cut[split].max(initial=0)) + 1):
        more = split & (cut >= k)
        key[more] = key[more] * 256 + data[offsets[:-1][more] + kept[more] + k - 1]
    endings, tail_of = np.unique(key, return_inverse=True)
    tails = [int(e).to_bytes(8, "big").lstrip(b"\0").decode() for e in endings]
    cores = pc.if_else(pa.array(split), bare, words)
    return pc.if_else(pc.match_substring(cores, SPECIAL), cores, pc.ascii_lower(cores)), tails, tail_of
