"""Comparison of sources against a plain computation over small made-up documents."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from strata.llm import divergence

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def expected(rows, least, listed):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = set()
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= least]
        groups = {s: c for (la, s), c in counts.items() if la == lang}
        whole = sum(groups.values(), Counter())

        def share(c, t, kept=kept):
            return 1 + 10**9 * (c[t] + 2) // (sum(c[k] for k in kept) + 2 * len(kept))

        def gap(p, q):
            return (p - q) ** 2 // (p + q)

        for s, c in groups.items():
            pairs = [(-sum(gap(share(c, t), share(d, t)) for t in kept), o.encode()) for o, d in groups.items() if o != s]
            terms = [(-gap(share(c, t), share(whole, t)), t.encode()) for t in kept if c[t] and share(c, t) > share(whole, t)]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:listed])):
                out |= {(lang, s, part, item.decode(), -v, k) for k, (v, item) in enumerate(found, 1)}
    return out


def test_source_divergence(spark, monkeypatch):
    rng = random.Random(1)
    words = ["aa", "Bb", "cç", "日本", "d'e", "f1g", "É", "é", "h", " i", "jj", "kk"]
    rows = [(rng.choice(["x", "y", None]), rng.choice(["s1", "s2", "s3", "", None]), " ".join(rng.choices(words, k=rng.randint(0, 30)))) for _ in range(150)]
    rows += [("x", "s9", None), ("only here", "s1", ""), ("only here", "s2", "rare words"), ("x", "s1", "aa " * 500)]
    frame = spark.createDataFrame([(*r, 7) for r in rows], "lang string, source string, text string, n long")
    for cells in (divergence.CELLS, 20):  # one block of terms, and many
        monkeypatch.setattr(divergence, "CELLS", cells)
        got = [tuple(r) for r in divergence.source_divergence(frame, 4, 3).select("lang", "source", "part", "item", "value", "rank").collect()]
        assert len(got) == len(set(got)) and set(got) == expected(rows, 4, 3)
    assert divergence.source_divergence(frame.limit(0)).count() == 0


def test_exact_shares_of_large_counts():
    counts, totals = np.array([0, 7, 10**14, 9 * 10**14]), np.array([3, 9, 9 * 10**14 + 1, 9 * 10**14 + 1])
    assert divergence.billionths(counts, totals).tolist() == [10**9 * int(c) // int(t) for c, t in zip(counts, totals, strict=True)]


def test_equal_subtrees_are_one_node():
    counts = np.tile([1, 2], (3, 8))
    trees = divergence.CountTrees(counts)
    assert [len(left) for left, _ in trees.levels] == [1, 1, 1, 1] and len(set(trees.roots.tolist())) == 1
