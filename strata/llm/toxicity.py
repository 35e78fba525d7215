"""Toxicity scores from a weighted lexicon that is learnt from labelled texts."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.words import text_slices
from strata.session import materialize

# Letters of other scripts that look like Latin ones, and what stands in for letters in disguised words.
LOOKALIKES = {
    "а": "a", "в": "b", "с": "c", "ԁ": "d", "е": "e", "ё": "e", "һ": "h", "н": "h", "і": "i", "ї": "i", "ј": "j",
    "к": "k", "м": "m", "о": "o", "р": "p", "ԛ": "q", "ѕ": "s", "т": "t", "у": "y", "ѵ": "v", "х": "x",
    "α": "a", "β": "b", "ε": "e", "η": "n", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
}
STAND_INS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "!": " ", "|": "i", "l": "i"}
# Soft hyphen and zero-width characters split a word without a trace on the page.
INVISIBLE = dict.fromkeys((0xAD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF))
FULL_WIDTH = {0xFF01 + k: 0x21 + k for k in range(94)}

SHORTEST, LONGEST = 4, 14


def fold_table() -> dict[int, int | str | None]:
    plain = {ord(a): b for a, b in (LOOKALIKES | STAND_INS).items()}
    blank = {c: " " for c in range(128) if not chr(c).isalnum() and c not in plain}
    wide = {c: plain.get(a, blank.get(a, chr(a).lower().translate(plain))) for c, a in FULL_WIDTH.items()}
    return blank | plain | INVISIBLE | wide


FOLD = fold_table()


def fold(text: str | None) -> str:
    """Lower case with disguises undone: one space before and after each word."""
    return f" {' '.join((text or '').lower().translate(FOLD).split())} "


@dataclass
class Lexicon:
    """Weights of word beginnings, phrases that excuse them, and the curve from weight to score."""

    weights: dict[str, float]
    exceptions: list[str] = field(default_factory=list)
    curve: tuple[float, float, float] = (-3.0, 1.0, 1.0)

    def automaton(self):
        from ahocorasick import Automaton

        machine = Automaton()
        for stem, weight in self.weights.items():
            machine.add_word(stem, (len(stem), weight))
        for phrase in self.exceptions:
            machine.add_word(phrase, (len(phrase), None))
        if len(machine):
            machine.make_automaton()
        return machine


def matched_weight(machine, folded: str) -> float:
    """Sum of the weights found in a folded text, but for those inside an exception phrase."""
    if not len(machine):
        return 0.0
    found = [(end + 1 - size, end + 1, weight) for end, (size, weight) in machine.iter(folded)]
    excused = [(start, end) for start, end, weight in found if weight is None]
    return sum(w for s, e, w in found if w is not None and not any(a <= s and e <= b for a, b in excused))


def measures(weight: float, folded: str) -> tuple[float, float]:
    """The matched weight, and the same for each hundred words."""
    return log(1 + weight), log(1 + 100 * weight / (1 + folded.count(" ")))


def fit_curve(points: np.ndarray, toxic: np.ndarray, steps: int = 25) -> tuple[float, float, float]:
    """Logistic regression by Newton steps; classes weigh as they occur in ``toxic``."""
    x = np.column_stack([np.ones(len(points)), points])
    w = np.zeros(3)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (toxic - p) - 0.01 * w
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(3), slope)
    return tuple(w.tolist())


def select_stems(toxic: Counter, clean: Counter, n_toxic: int, n_clean: int, least_texts: float, least_odds: float) -> dict[str, float]:
    """Word beginnings that mark toxic texts, each as long as its support allows.

    A beginning counts if at least ``least_texts`` toxic texts hold it and its
    log odds reach ``least_odds``. It grows by a letter while nine tenths of its
    texts stay, so an inflected word gives its stem and a fixed word itself.
    """
    odds = lambda s: log((toxic[s] + 0.5) / (n_toxic + 1)) - log((clean[s] + 0.5) / (n_clean + 1))
    good = {s: w for s in toxic if toxic[s] >= least_texts and (w := odds(s)) >= least_odds}
    longer: dict[str, list[str]] = {}
    for s in good:
        longer.setdefault(s[:-1], []).append(s)
    chosen = {}
    for stem in sorted(s for s in good if s[:-1] not in good):
        while next_ones := [s for s in longer.get(stem, ()) if toxic[s] >= 0.9 * toxic[stem]]:
            stem = max(next_ones, key=toxic.__getitem__)
        chosen[stem] = good[stem]
    return chosen


def learn_lexicon(examples: DataFrame, least_texts: int = 5, least_share: float = 0.01, least_odds: float = 3.0, most_stems: int = 5_000) -> Lexicon:
    """Learn stems, exceptions and the score curve from rows of ``text`` and ``toxic`` (0 or 1).

    A text that occurs several times counts once. A stem needs ``least_texts``
    toxic texts and ``least_share`` of them all; the ``most_stems`` heaviest stay.
    Rows without a label or text are left out. Without toxic examples the lexicon
    is empty and scores are low.
    """
    usable = examples.where("text is not null and toxic in (0, 1)").select("text", F.col("toxic").cast("int").alias("toxic"), F.xxhash64("text").alias("h"))
    sample = usable.dropDuplicates(["h"])

    def beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = (Counter(), Counter())
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
                words = {f"{w} "[:LONGEST] for w in fold(text).split()}
                counts[toxic].update({" " + w[:k] for w in words for k in range(SHORTEST, len(w) + 1)})
                counts[toxic][""] += 1
            for toxic, seen in enumerate(counts):
                yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array([toxic] * len(seen), pa.int32()), pa.array(list(seen.values()), pa.int64())], names=["stem", "toxic", "n"])

    sample = materialize(sample)
    counted = sample.select("text", "toxic").repartition(12).mapInArrow(beginnings, "stem string, toxic int, n long").groupBy("stem")
    counted = counted.agg(F.sum(F.col("n") * F.col("toxic")).alias("toxic"), F.sum(F.col("n") * (1 - F.col("toxic"))).alias("clean"))
    rows = counted.where((F.col("stem") == "") | (F.col("toxic") >= least_texts) & (F.col("toxic") > F.col("clean"))).collect()
    toxic, clean = Counter({r.stem: r.toxic for r in rows}), Counter({r.stem: r.clean for r in rows})
    n_toxic, n_clean = toxic.pop("", 0), clean.pop("", 0)
    stems = select_stems(toxic, clean, n_toxic, n_clean, max(least_texts, least_share * n_toxic), least_odds)
    lexicon = Lexicon(dict(sorted(stems.items(), key=lambda s: -s[1])[:most_stems]))
    lexicon.exceptions = learn_exceptions(sample, lexicon)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = lexicon.automaton()
        for batch in batches:
            folded = [fold(t) for t in batch.column("text").to_pylist()]
            points = [measures(matched_weight(machine, t), t) for t in folded]
            yield pa.RecordBatch.from_arrays([pa.array([p[0] for p in points]), pa.array([p[1] for p in points]), batch.column("toxic")], names=["weight", "density", "toxic"])

    points = sample.select("text", "toxic").mapInArrow(measure, "weight double, density double, toxic int").toPandas()
    if points["toxic"].nunique() == 2:
        lexicon.curve = fit_curve(points[["weight", "density"]].to_numpy(), points["toxic"].to_numpy())
    return lexicon


def learn_exceptions(sample: DataFrame, lexicon: Lexicon, least_texts: int = 5) -> list[str]:
    """Pairs of words that hold a stem, yet occur in clean texts only."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = lexicon.automaton()
        for batch in batches:
            found: list[tuple[str, int]] = []
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
                folded, seen = fold(text), set()
                for end, (size, _) in machine.iter(folded) if len(machine) else ():
                    start = end + 1 - size
                    stop = folded.find(" ", start + 1) + 1
                    seen.add(folded[folded.rfind(" ", 0, start) if start else 0 : stop])
                    seen.add(folded[start : folded.find(" ", stop) + 1 or len(folded)])
                found += [(p, toxic) for p in seen if p.count(" ") == 3]
            yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in found], pa.string()), pa.array([t for _, t in found], pa.int32())], names=["pair", "toxic"])

    counted = sample.select("text", "toxic").mapInArrow(pairs, "pair string, toxic int").groupBy("pair").agg(F.count("*").alias("n"), F.max("toxic").alias("toxic"))
    return [r.pair for r in counted.where((F.col("toxic") == 0) & (F.col("n") >= least_texts)).orderBy(F.desc("n"), "pair").limit(10_000).collect()]


def scorer(lexicon: Lexicon) -> Callable[[pa.Array], np.ndarray]:
    """A function from texts to scores, with the automaton built once."""
    machine, (base, by_weight, by_density) = lexicon.automaton(), lexicon.curve

    def score(texts: pa.Array) -> np.ndarray:
        points = []
        for text in texts.to_pylist():
            folded = fold(text)
            points.append(measures(matched_weight(machine, folded), folded))
        weight, density = np.array(points).reshape(-1, 2).T
        return 1 / (1 + np.exp(-np.clip(base + by_weight * weight + by_density * density, -30, 30)))

    return score


def toxicity_scores(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id`` and ``score`` from 0 to 1 of every whole text; a null text scores as an empty one."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = scorer(lexicon)
        for batch in batches:
            for part in text_slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.int64()), pa.array(score(part.column("text")))], names=["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(work, "doc_id long, score double")


def without_toxic(documents: DataFrame, lexicon: Lexicon, threshold: float = 0.5) -> DataFrame:
    """The rows of ``documents``, all columns, whose text scores below ``threshold``."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = scorer(lexicon)
        for batch in batches:
            for part in text_slices(batch, "text"):
                yield part.filter(pa.array(score(part.column("text")) < threshold))

    return documents.mapInArrow(work, documents.schema)


def held_out(doc_id: str = "doc_id"):
    """A fifth of documents, by checksum of the id, on which a lexicon can be judged."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def corpus_lexicon(documents: DataFrame, labels: DataFrame, sample_texts: int = 12_000) -> Lexicon:
    """Lexicon learnt from at most ``sample_texts`` labelled documents that are not held out.

    A hash of the id picks them. A document with several labels is toxic if one says so.
    """
    known = labels.where(~held_out() & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    picked = known.orderBy(F.xxhash64("doc_id")).limit(sample_texts)
    return learn_lexicon(documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "toxic"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score, decision at one half and held-out mark of all documents."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet")
    lexicon = corpus_lexicon(documents, spark.read.parquet(f"{base_dir}/labels.parquet"))
    scores = toxicity_scores(documents, lexicon)
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
