"""Manifest-driven ingestion into raw tables.

A manifest is ``{"base_path": ..., "files": {file name: entry}}``; an entry has
``table_name``, ``schema``, ``file_format``, ``header``, ``delimiter``,
``load_mode`` and optionally ``dq_rules`` (name → SQL predicate),
``timestamp_format`` and ``where`` (a filter for datasets that hold several
sources). Ingestion reads every entry, stops with an error naming any source
that has no rows (checked for all sources in one job, before rules apply),
drops rows breaking the entry's rules and stamps the load time, one for the whole
delivery. ``load`` then stores each entry's table, which an entry with load mode
``append`` extends and any other replaces.
"""

from __future__ import annotations

import datetime as dt
import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import expect_drop
from strata.operators.quality import all_pass
from strata.sources.catalog import write_table
from strata.sources.files import read_typed_csv


@dataclass
class SourceEntry:
    file_name: str
    table_name: str
    schema: str | None = None
    file_format: str = "csv"
    header: bool = True
    delimiter: str = ","
    load_mode: str = "overwrite"
    dq_rules: dict[str, str] = field(default_factory=dict)
    timestamp_format: str | None = None
    null_value: str | None = None
    where: str | None = None
    source_name: str | None = None

    @classmethod
    def from_dict(cls, file_name: str, entry: dict) -> SourceEntry:
        known = {k: v for k, v in entry.items() if k in cls.__dataclass_fields__ and k != "file_name"}
        return cls(file_name=file_name, **known)


@dataclass
class Manifest:
    base_path: str
    entries: list[SourceEntry]

    @classmethod
    def from_dict(cls, data: dict) -> Manifest:
        return cls(data.get("base_path", ""), [SourceEntry.from_dict(k, v) for k, v in data["files"].items()])

    @classmethod
    def from_json(cls, path: str) -> Manifest:
        with open(path, encoding="utf-8") as fh:
            return cls.from_dict(json.load(fh))

    def with_base_path(self, base_path: str) -> Manifest:
        return Manifest(base_path, self.entries)


@dataclass
class IngestedSource:
    entry: SourceEntry
    source: DataFrame  # every row read, before rules
    table: DataFrame  # rows passing the rules, with ingestion_ts


def read_source(spark: SparkSession, base_path: str, entry: SourceEntry) -> DataFrame:
    path = f"{base_path.rstrip('/')}/{entry.file_name}" if base_path else entry.file_name
    if entry.file_format == "csv":
        df = read_typed_csv(
            spark, path, entry.schema, header=entry.header, delimiter=entry.delimiter,
            null_value=entry.null_value, timestamp_format=entry.timestamp_format,
        )
        if entry.where:
            df = df.filter(F.expr(entry.where))
    else:
        df = spark.read.format(entry.file_format).load(path)
        if entry.where:
            df = df.filter(F.expr(entry.where))
        if entry.schema:
            names = [part.strip().split()[0] for part in entry.schema.split(",")]
            df = df.select(*names)
    return df


def require_non_empty(sources: dict[str, DataFrame]) -> None:
    """Raise naming every source without rows; one job checks all sources."""
    probes = [df.limit(1).select(F.lit(name).alias("source")) for name, df in sources.items()]
    present = {row.source for row in reduce(DataFrame.unionByName, probes).collect()}
    empty = sorted(set(sources) - present)
    if empty:
        raise ValueError(f"source has no rows: {', '.join(empty)}")


def ingest(spark: SparkSession, manifest: Manifest) -> dict[str, IngestedSource]:
    """Read, check, filter and stamp every manifest entry; keyed by table name."""
    sources = {e.table_name: (e, read_source(spark, manifest.base_path, e)) for e in manifest.entries}
    require_non_empty({name: df for name, (_, df) in sources.items()})
    loaded = F.lit(dt.datetime.now(dt.timezone.utc))
    out = {}
    for name, (entry, df) in sources.items():
        table = expect_drop(df, entry.dq_rules).withColumn("ingestion_ts", loaded)
        out[name] = IngestedSource(entry, df, table)
    return out


def load(spark: SparkSession, manifest: Manifest, database: str, location: str | None = None, parallelism: int = 4) -> dict[str, IngestedSource]:
    """Load one delivery: every entry into its own raw table of ``database``, ``parallelism`` of them at a time.

    An empty source stops the load before anything is written. Each table shows
    the whole delivery or, if its load fails, what it held before.
    """
    ingested = ingest(spark, manifest)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")

    def store(name: str, source: IngestedSource) -> None:
        write_table(source.table, f"{database}.{name}", f"raw rows of {source.entry.file_name}", {"quality": "bronze"}, location, mode=source.entry.load_mode)

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        list(pool.map(store, ingested.keys(), ingested.values()))
    return ingested


def load_counts(ingested: dict[str, IngestedSource], label=lambda src: src.entry.table_name) -> DataFrame:
    """Rows read and rows kept per source, one pass over each source."""
    parts = []
    for src in ingested.values():
        kept = F.count_if(all_pass(src.entry.dq_rules)) if src.entry.dq_rules else F.count(F.lit(1))
        parts.append(src.source.agg(
            F.lit(label(src)).alias("table_name"),
            F.count(F.lit(1)).alias("rows_read"),
            kept.alias("rows_kept"),
        ))
    return reduce(DataFrame.unionByName, parts)
