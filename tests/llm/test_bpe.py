"""Encoding and decoding against the tokenizers library, over made-up texts."""

import os
import random
from hashlib import sha256

import numpy as np
import pyarrow as pa

from strata.llm import bpe
from strata.llm.lexicon import Lexicon, compiled

ODD = ["", None, " \n\t\x0b\x0c ", "It's <|endoftext|> THE<|startoftext|>end, <|ENDOFTEXT|>", "a" * 5000, "日本語" * 300, "ΣΑΣ ΌΣΟΣ, İstanbul ﬁ é É!", "x1y22... 'll'd'", "\x1c \x85   z​", "😀👍🏽 ... !!??", "word " * 3000, "ÀÖØÞßÿ×÷"]


def test_lexicon_numbers_words():
    rng = random.Random(2)
    words = sorted({"".join(rng.choices("abc", k=rng.randint(1, 7))).encode() for _ in range(400)})
    ids = [np.array(rng.choices(range(9), k=rng.randint(0, 3)), np.uint32).tobytes() for _ in words]
    lexicon = Lexicon(compiled(words, ids))
    asked = [*(w.decode() for w in words), "", "abcabcabca", "d", "é"]
    assert lexicon(pa.array(asked)).tolist() == [*range(len(words)), -1, -1, -1, -1]
    assert [lexicon.ids[a:b].astype(np.uint32).tobytes() for a, b in zip(lexicon.bounds, lexicon.bounds[1:], strict=False)] == ids
    endings = Lexicon(compiled([b"aing", b"bing", b"cing"], [b""] * 3))
    assert len(endings.finals) == 5  # "ing" is stored once
    assert Lexicon(compiled([], []))(pa.array(["a"])).tolist() == [-1]


def test_same_as_the_library(spark):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    rng = random.Random(9)
    letters = "aaeeinorstthlcdum ABC  .,!?'’-0159éßçÆžЖ中\n"
    texts = [*ODD, *("".join(rng.choices(letters, k=rng.randint(1, 400))) for _ in range(300))]
    frame = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, ids string")
    for most in (bpe.LEXICON_WORDS, 0):
        encoded = bpe.encode_documents(frame, file, most)
        got = {r.doc_id: r.ids for r in encoded.collect()}
        assert len(got) == len(texts)
        for k, text in enumerate(texts):
            assert got[k] == library.encode(text or "", add_special_tokens=False).ids, text
    decoded = {r.doc_id: r.text for r in bpe.decode_documents(encoded, file).collect()}
    digests = {r.doc_id: r for r in encoded.mapInArrow(bpe.digest_ids(file), bpe.DIGESTS).collect()}
    for k, ids in got.items():
        assert decoded[k] == library.decode(ids, skip_special_tokens=False)
        assert digests[k].n_tokens == len(ids) and digests[k].decoded_sha256 == sha256(decoded[k].encode()).hexdigest()
        assert digests[k].ids_sha256 == sha256(np.array(ids, "<u4").tobytes()).hexdigest()


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.encode_documents(empty, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).count() == 0
