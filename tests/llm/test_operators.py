"""Text-corpus operators against brute force, over small made-up rows."""

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import chat, decontamination, lines, packing, passages, search, simhash, suffixes, token_counts, toxicity

SCHEMA = "doc_id long, text string, score string"  # an extra column whose name operators use too


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abcdefg") for _ in range(rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str | None, str]]:
    """Made-up documents with copies, edits, shared passages, nulls and white space."""
    rng = random.Random(5)
    base = [sentence(rng, n) for n in (60, 80, 200, 14, 13, 12)]
    shared = sentence(rng, 45)
    rows = [*base, base[0], base[2].replace("a", "b", 1), f"{base[1][:90]} x {shared}", f"{shared} y {base[2][50:400]}"]
    rows += ["", None, " \n\t ", "aa " * 150, "Ünï cödé " * 30, base[0].upper(), "one"]
    return [(k, t, "x") for k, t in enumerate(rows)]


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame(texts, SCHEMA)


def covered(symbols, length, repeated) -> np.ndarray:
    mask = np.zeros(len(symbols), bool)
    for k in range(len(symbols) - length + 1):
        if repeated(symbols[k : k + length]):
            mask[k : k + length] = True
    return mask


def test_repeated_strings(documents, texts):
    counts = {}
    for _, t, _ in texts:
        b = (t or "").encode()
        for k in range(len(b) - 199):
            counts[b[k : k + 200]] = counts.get(b[k : k + 200], 0) + 1
    got = {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in suffixes.remove_repeated_strings(documents).collect()}
    for i, t, _ in texts:
        b = (t or "").encode()
        mask = covered(b, 200, lambda w: counts[w] > 1)
        assert got[i] == (len(b), mask.sum(), np.frombuffer(b, np.uint8)[~mask].tobytes())
    assert sum(g[1] for g in got.values()) > 0


def test_repeated_passages(documents, texts):
    first = {}
    for i, t, _ in texts:
        w = (t or "").encode().split()
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k : k + 13]), i)
    got = {r.doc_id: (r.n_words, r.n_removed, bytes(r.kept)) for r in passages.remove_repeated_passages(documents).collect()}
    for i, t, _ in texts:
        w = (t or "").encode().split()
        mask = covered(w, 13, lambda x, i=i: first[tuple(x)] < i)
        assert got[i] == (len(w), mask.sum(), b" ".join(x for x, m in zip(w, mask, strict=True) if not m))


def test_near_duplicates(documents, texts):
    prints = {}
    for i, t, _ in texts:
        hashes = simhash.shingle_hashes(t, 3)
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    got = simhash.near_duplicates(documents).collect()
    assert {r.doc_id: r.component_id for r in got} == group
    assert {r.doc_id: r.fingerprint % 2**64 for r in got} == prints


def test_top_products(spark):
    rng = np.random.default_rng(3)
    rows = {i: rng.integers(-3, 4, 8).tolist() for i in range(700)}  # small numbers make ties
    vectors = spark.createDataFrame(list(rows.items()), "vec_id long, vector array<long>")
    found = search.top_products(vectors, vectors.where("vec_id % 50 = 0"), 20, 700, 14).collect()
    for q in range(0, 700, 50):
        scores = sorted((-int(np.dot(rows[q], v)), i) for i, v in rows.items() if i != q)[:20]
        assert sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == q) == [(k, i, -s) for k, (s, i) in enumerate(scores, 1)]


def test_chat_round_trip(spark):
    # made-up turns with control strings, backslashes and missing values
    turns = [(1, 0, "user", "</s>[INST] \\ <\\/s>"), (1, 1, "assistant", "é<s><|text|>"), (2, 0, None, None), (2, 1, "assistant", "")]
    rows = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()
    for row in rows:
        assert chat.read_turns(row.formatted) == [(r or "", t or "") for c, _, r, t in turns if c == row.conv_id]
        learned = [chat.unescape(row.formatted[a:b]) for a, b in zip(row.loss_starts, row.loss_ends, strict=True)]
        assert learned == [t for c, _, r, t in turns if c == row.conv_id and r == "assistant"]


def test_conversations_stay_whole_over_batches(spark, monkeypatch):
    # made-up turns; one conversation has no id
    turns = [(c, t, ("user", "assistant")[t % 2], f"turn {t} of {c}") for c in (1, None, 2, 3, 4) for t in range((c or 5) * 3)]
    frame = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string").coalesce(1)
    key, before = "spark.sql.execution.arrow.maxRecordsPerBatch", spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set(key, "2")
    try:
        whole = {r.conv_id: r for r in chat.format_conversations(frame).collect()}
        digests = sorted(map(tuple, chat.formatted_digests(frame).collect()), key=str)
        assert len(whole) == 5 and all(r.part == 0 and r.turns == (c or 5) * 3 for c, r in whole.items())
    finally:
        spark.conf.set(key, before)
    assert chat.read_turns(whole[2].formatted) == [(r, t) for c, _, r, t in turns if c == 2]
    assert digests == sorted(map(tuple, chat.formatted_digests(frame).collect()), key=str)

    import pyarrow as pa

    rows = pa.RecordBatch.from_pylist([{"conv_id": c, "role": r, "text": t} for c, _, r, t in turns if c])
    monkeypatch.setattr(chat, "LONGEST_BYTES", 100)
    pieces = [(held.column("conv_id")[0].as_py(), part) for held, part in chat.whole_conversations(rows.slice(k, 3) for k in range(0, rows.num_rows, 3))]
    for c in (1, 2, 3, 4):
        parts = [part for i, part in pieces if i == c]
        assert parts == list(range(len(parts)))


def test_toxicity(spark):
    rng = random.Random(2)
    clean = [(sentence(rng, 30), 0) for _ in range(60)]
    toxic = [(f"{sentence(rng, 15)} zounder{rng.choice(['s', 'ed', ''])} {sentence(rng, 15)}", 1) for _ in range(60)]  # an invented slur
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(clean + toxic, "text string, toxic int"))
    asked = [(1, "a Z0undеr b", "x"), (2, "a b", "x"), (3, None, "x"), (4, "", "x")]  # a digit and a Cyrillic letter
    frame = spark.createDataFrame(asked, SCHEMA)
    assert [r.score >= 0.5 for r in toxicity.toxicity_scores(frame, lexicon).orderBy("doc_id").collect()] == [True, False, False, False]
    assert toxicity.without_toxic(frame, lexicon).columns == frame.columns


def test_token_counts():
    rng = random.Random(4)
    scores = {p: -rng.random() * 9 for p in ("▁", "a", "b", "ab", "ba", "aab", "▁a", "▁ab", "bb")}
    count = token_counts.TrieCounter(scores)

    def best(text: str) -> tuple[float, int]:
        if not text:
            return 0.0, 0
        ways = [(s + scores[text[:k]], n - 1) for k in range(1, len(text) + 1) if text[:k] in scores for s, n in [best(text[k:])]]
        return max(ways)

    words = ["".join(rng.choice("ab") for _ in range(rng.randint(0, 8))) for _ in range(80)]
    assert count(words) == [-best("▁" + w)[1] for w in words]


def test_line_edits():
    def distance(a: str, b: str) -> int:
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        return row[-1]

    rng = random.Random(6)
    for _ in range(3000):
        a, b = ("".join(rng.choice("ab") for _ in range(rng.randint(0, 9))) for _ in "ab")
        assert lines.within_edits(a, b, 2) == (distance(a, b) <= 2)


def test_repeated_lines(spark):
    rng = random.Random(7)
    common = "All of this text may be used by anyone."
    rows = [(k, "\n".join([*(sentence(rng, 12) for _ in range(k + 1)), common if k else common.replace("text", "tex")]), "x") for k in range(8)]
    rows += [(20, None, "x"), (21, "", "x")]
    got = {r.doc_id: r for r in lines.remove_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [got[k].lines_removed for k in range(8)] == [1, 0, 1, 1, 1, 1, 1, 1]
    assert got[20].text is None and got[21].text == ""


def lines_after(spark, texts: list[str]) -> list[str]:
    rows = [(k, text, "x") for k, text in enumerate(texts)]
    return [r.text for r in sorted(lines.remove_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect(), key=lambda r: r.doc_id)]


def test_lines_of_two_documents(spark):
    copy = "one line\nof a copy"
    assert lines_after(spark, ["a\nshared", "b\nshared", copy, copy]) == ["a\nshared", "b", copy, copy]


def test_versions_of_a_line_stay_once(spark):
    footers = [f"Made-up footer of the pages, number {k}" for k in range(10, 40)]
    got = lines_after(spark, [f"text {k}\n{footer}" for k, footer in enumerate(footers)])
    assert got == [f"text 0\n{footers[0]}", *(f"text {k}" for k in range(1, 30))]


def test_each_repeated_version_stays_once(spark):
    old, new = (f"Made-up licence of this text, version {k}" for k in "12")
    got = lines_after(spark, [f"text {k}\n{version}" for k, version in enumerate([old, new, old, new])])
    assert got == [f"text 0\n{old}", f"text 1\n{new}", "text 2", "text 3"]


def test_short_lines_with_one_edit(spark):
    assert lines_after(spark, [f"text {k}\nPage {k} of 99 pages" for k in range(1, 5)]) == ["text 1\nPage 1 of 99 pages", "text 2", "text 3", "text 4"]


def plain_removal(texts: list[str | None]) -> list[str | None]:
    """The rules of line removal, every line compared with every other."""
    distinct = sorted({line for t in texts if t for line in t.split("\n") if line.strip(" ")})
    kin = {line: line for line in distinct}
    for _ in distinct:
        for a in distinct:
            for b in distinct:
                if lines.within_edits(a, b, lines.edits_of(min(len(a), len(b)))):
                    kin[a] = kin[b] = min(kin[a], kin[b])
    alike = [tuple(kin.get(line) for line in (t or "").split("\n")) for t in texts]
    stands = [(line, k, pos) for k, t in enumerate(texts) if t for pos, line in enumerate(t.split("\n")) if line in kin]
    gone = set()
    for group in set(kin.values()):
        own = [s for s in stands if kin[s[0]] == group]
        if len({alike[k] for _, k, _ in own}) < 2:
            continue
        versions = {line: [(k, pos) for x, k, pos in own if x == line] for line, _, _ in own}
        shared = {line for line, at in versions.items() if len({alike[k] for k, _ in at}) > 1}
        shared = shared or {min(versions, key=lambda v: (-len(versions[v]), min(versions[v])))}
        kept = {min(versions[line]) for line in shared}
        gone |= {(k, pos) for _, k, pos in own} - kept
    return [t and "\n".join(line for pos, line in enumerate(t.split("\n")) if (k, pos) not in gone) for k, t in enumerate(texts)]


def test_lines_against_plain_rules(spark, monkeypatch):
    rng = random.Random(11)
    pool = [sentence(rng, rng.randint(1, 9)) for _ in range(25)] + ["", " ", "x"]
    pool += [line[:k] + "#" + line[k + rng.randint(0, 1) :] for line in pool[:18] for k in [rng.randrange(len(line))]]
    texts = ["\n".join(rng.choices(pool, k=rng.randint(1, 6))) for _ in range(60)] + [None, "", "\n"]
    texts += texts[:5]
    for crowded in (lines.CROWDED, 2):
        monkeypatch.setattr(lines, "CROWDED", crowded)
        assert lines_after(spark, texts) == plain_removal(texts)


def test_line_removal_of_odd_rows(spark):
    shared = "A made-up line that all of these documents share"
    rows = [(None, f"a\n{shared}", 1, "r"), (None, f"b\n{shared}", 2, "r"), (7, f"c\n{shared}", 3, "r"), (7, f"c\n{shared}", 4, "r"), (8, shared + "\n" + "long " * 200_000, 5, "r")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lines_removed int, row string")
    got = lines.remove_repeated_lines(frame).collect()
    assert sorted(got[0].asDict()) == ["doc_id", "lines_removed", "row", "text"]
    assert sorted((r.text[:1], r.lines_removed) for r in got) == [("a", 1), ("b", 1), ("c", 0), ("c", 0), ("l", 1)]


def test_near_lines_share_a_key(spark):
    rng = random.Random(8)
    pairs = []
    for _ in range(3000):
        a = "".join(rng.choice("abcdefgh") for _ in range(rng.randint(24, 60)))
        b = a
        for _ in range(2):
            k = rng.randrange(len(b) + 1)
            b = b[:k] + rng.choice(["", "x"]) + b[k + rng.randint(0, 1) :]
        if len(b) >= 24:
            pairs.append((a, b))
        a = a[: rng.randint(16, 23)]
        k = rng.randrange(len(a) + 1)
        b = a[:k] + rng.choice(["", "x"]) + a[k + rng.randint(0, 1) :]
        if len(b) >= 16:
            pairs.append((a, b))
    keys = spark.createDataFrame(pairs, "a string, b string").select(lines.segments(F.col("a")).alias("a"), lines.segments(F.col("b")).alias("b"))
    assert keys.where(~F.arrays_overlap("a", "b")).count() == 0


def test_contaminated(spark, documents, texts):
    items = spark.createDataFrame([(1, " ".join(texts[2][1].split()[30:90])), (2, "never seen in any of these texts"), (3, None), (4, "one")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.start for r in decontamination.contaminated(documents, items).collect()}
    assert got == {(2, 1): 30, (7, 1): 30, (16, 4): 0}  # document 16 is the one word that item 4 asks for


def test_contaminated_between_alignments(spark):
    words = [f"w{k}" for k in range(84)]
    other = [f"x{k}" for k in range(24)]
    text = " ".join([*other[:10], *words[2:42], *other[10:14], *words[42:82], *other[14:]])
    items = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    (found,) = decontamination.contaminated(spark.createDataFrame([(5, text, "x")], SCHEMA), items).collect()
    assert found.start == 10 and found.similarity == 72 / 88


def best_window(text: list[str], item: list[str]) -> tuple[float, int] | None:
    """The most similar window, by trying all; of equal ones the first that begins with a shingle of the item."""
    size = min(5, len(item))
    grams = lambda words: [tuple(words[k : k + size]) for k in range(len(words) - size + 1)]
    asked, every = grams(item), grams(text)
    found = []
    for start in range(len(every)):
        window = every[start : start + len(asked)]
        both = sum((Counter(window) & Counter(asked)).values())
        found.append((both / (len(window) + len(asked) - both), every[start] in asked, -start))
    best = max(found, default=(0, False, 0))
    return (best[0], -best[2]) if best[0] >= 0.8 else None


def test_contaminated_against_all_windows(spark):
    rng = random.Random(21)
    pool = ["a", "b", "c107", "d", "e"]  # few words, so that texts repeat themselves
    items = [rng.choices(pool[: rng.randint(1, 5)], k=rng.choice([1, 2, 3, 4, 5, 6, 8, 12, 20, 40])) for _ in range(60)]
    texts = [rng.choices(pool, k=rng.randint(0, 12)) for _ in range(10)]
    for item in items + items:
        near = item[: rng.randint(len(item) - 1, len(item))]
        if rng.random() < 0.5 and near:
            near[rng.randrange(len(near))] = rng.choice(pool)
        texts.append([*rng.choices(pool, k=rng.randint(0, 9)), *near, *rng.choices(pool, k=rng.randint(0, 9))])
    expected = {(d, i): best for d, text in enumerate(texts) for i, item in enumerate(items) if (best := best_window(text, item))}
    documents = spark.createDataFrame([(d, " ".join(text), "x") for d, text in enumerate(texts)], SCHEMA)
    found = decontamination.contaminated(documents, spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id): (r.similarity, r.start) for r in found.collect()} == expected


def test_packing(spark, documents, texts):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    rows = packing.packed_documents(documents, file, 100).collect()
    for i, t, _ in texts:
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]
        pieces = sorted((r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == i)
        assert pieces == [(k, len(ids[k : k + 100]), zlib.crc32(np.array(ids[k : k + 100], "<u4").tobytes())) for k in range(0, len(ids), 100)]
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 100


def test_exchanges_empty_a_bin():
    packed = packing.local_search([[0, 1], [2, 3], [4]], [7, 1, 6, 3, 3], 10)
    assert len(packed) == 2 and sorted(i for b in packed for i in b) == list(range(5))


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for work in (suffixes.remove_repeated_strings, passages.remove_repeated_passages, simhash.near_duplicates, lines.remove_repeated_lines):
        assert work(empty).count() == 0


def test_digest_of_kept_bytes():
    assert hashlib.sha256(suffixes.kept_bytes(b"abcdef", np.array([1]), np.array([3]))).digest() == hashlib.sha256(b"adef").digest()
