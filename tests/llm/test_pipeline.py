"""The corpus pipeline from end to end over small made-up documents, odd rows included."""

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng: random.Random, count: int) -> str:
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(3, 8))) for _ in range(count))


@pytest.fixture(scope="module")
def corpus() -> dict[str, list]:
    rng = random.Random(12)
    item, footer = words(rng, 40), "A made-up footer that many of these pages carry at their end."
    toxic = [f"{words(rng, 20)} zounderling {words(rng, 20)}" for _ in range(60)]  # an invented slur
    clean = [words(rng, 60) for _ in range(120)]
    texts = toxic + clean
    rows = [(k, f"{text}\n{footer}" if k % 3 == 0 else text) for k, text in enumerate(texts)]
    rows += [(1000, clean[1]), (1001, clean[1]), (1002, f"{words(rng, 30)} {item} {words(rng, 30)}"), (1003, None), (1004, ""), (1005, words(rng, 30_000))]
    rows += [(None, words(rng, 50)), (None, words(rng, 50)), (1006, clean[7] + " tail"), (1006, clean[7] + " tail")]
    labels = [(k, 1, int(k < 60)) for k in range(0, 180, 2)]
    return {"documents": [(i, t, "en", "s", len(t or "")) for i, t in rows], "labels": labels, "benchmark": [(1, item)]}


def stored_tables(spark, folder: str, corpus: dict[str, list]) -> str:
    for name, schema in (("documents", COLUMNS), ("labels", "doc_id long, quality int, toxic int"), ("benchmark", "item_id long, text string")):
        spark.createDataFrame(corpus[name], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_stages_keep_clean_documents(spark, corpus, tmp_path):
    base = stored_tables(spark, str(tmp_path), corpus)
    docs = spark.read.parquet(f"{base}/documents.parquet")
    kept, after = {}, docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = corpus_pipeline.stored(stage(spark, after, base), name)
        assert after.columns == docs.columns
        kept[name] = [r.doc_id for r in after.select("doc_id").collect()]
    assert not set(range(60)) & set(kept["toxicity"]) and set(range(60, 180)) <= set(kept["toxicity"])
    assert len(kept["line_dedup"]) == len(kept["toxicity"])
    gone = set(kept["line_dedup"]) - set(kept["near_dedup"])
    assert {1000, 1001, 1004} <= gone <= {1000, 1001, 1004, 1006}  # 1006 is a copy but for one word
    assert set(kept["near_dedup"]) - set(kept["decontamination"]) == {1002}
    assert kept["decontamination"].count(None) == 2
    packed = {r.doc_id for r in corpus_pipeline.run(spark, base).select("doc_id").collect()}
    assert packed == set(kept["decontamination"])


def test_empty_tables(spark, tmp_path):
    base = stored_tables(spark, str(tmp_path), {"documents": [], "labels": [], "benchmark": []})
    assert corpus_pipeline.run(spark, base).count() == 0
