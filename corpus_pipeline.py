"""From raw documents to packed training sequences, one stored stage after the other.

Every stage takes ``(spark, docs, base_dir)``: the session, what the stage before
it kept, and the folder of the raw tables. All but the last return the columns
of ``documents``. Each works on the whole of its input:

1. toxic documents go,
2. lines that unrelated documents repeat go,
3. of near-equal documents the one with the smallest id stays,
4. documents that hold a benchmark item go,
5. the rest is packed into sequences of 4096 tokens.

Rows that share an id are one document and stay or go together, except by their
own text in the first stage. Rows with a null id can't be told apart and pass
stages 3 and 4. Null texts pass all stages, as empty documents.
"""

from __future__ import annotations

from os import environ, path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.decontamination import contaminated
from strata.llm.lines import remove_repeated_lines
from strata.llm.packing import packed_documents
from strata.llm.simhash import near_duplicates
from strata.llm.storage import stored
from strata.llm.toxicity import corpus_lexicon, without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return without_toxic(docs, corpus_lexicon(docs, spark.read.parquet(f"{base_dir}/labels.parquet")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    kept = remove_repeated_lines(docs)
    if "n_chars" in docs.columns:  # the length of the text, where the documents state it
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(docs.columns)


def keep_one_of_near_equals(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    others = near_duplicates(docs, shingle_words=3, max_distance=3).where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    found = contaminated(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return packed_documents(docs, path.join(environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_of_near_equals),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again by the next."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name)
    return docs
