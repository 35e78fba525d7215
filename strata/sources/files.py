"""Delimited file readers.

* ``read_typed_csv`` applies a fixed schema by position: header names are
  ignored, so awkward headers such as ``Div Yield %`` need no renaming, and a
  cell that does not parse becomes NULL while the rest of its line is kept.
* ``read_with_lineage`` reads header-named files with every column as text
  and records the path each line came from.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_typed_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: str,
    header: bool = True,
    delimiter: str = ",",
    null_value: str | None = None,
    timestamp_format: str | None = None,
    with_source_file: bool = False,
) -> DataFrame:
    """Scan delimited files with ``schema`` (a DDL string) applied by position."""
    reader = (
        spark.read.format("csv")
        .schema(schema)
        .option("header", header)
        .option("enforceSchema", True)
        .option("sep", delimiter)
        .option("mode", "PERMISSIVE")
    )
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    if timestamp_format:
        reader = reader.option("timestampFormat", timestamp_format)
    df = reader.load(list(paths) if not isinstance(paths, str) else paths)
    if with_source_file:
        df = df.withColumn("source_file", F.col("_metadata.file_name"))
    return df


def read_with_lineage(spark: SparkSession, path: str, delimiter: str = ",") -> DataFrame:
    """All files under ``path`` by header names, every column as text, with the
    full source path, its last component and the read time."""
    df = spark.read.format("csv").option("header", True).option("sep", delimiter).option(
        "inferSchema", False
    ).load(path)
    data_columns = list(df.columns)
    return df.select(
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_path").alias("source_path"),
        *data_columns,
        F.current_timestamp().alias("ingest_ts"),
    )


# Layouts of the daily-bar files and their positional schemas.
BAR_SCHEMAS = {
    "ohlc_volume": "Date STRING, Open DOUBLE, High DOUBLE, Low DOUBLE, Close DOUBLE, Volume DOUBLE, "
                   "Turnover DOUBLE, PE DOUBLE, PB DOUBLE, DivYield DOUBLE",
    "ohlc": "Date STRING, Open DOUBLE, High DOUBLE, Low DOUBLE, Close DOUBLE, PE DOUBLE, PB DOUBLE, DivYield DOUBLE",
}
VIX_SCHEMA = ("Date STRING, Open DOUBLE, High DOUBLE, Low DOUBLE, Close DOUBLE, Previous DOUBLE, "
              "Change DOUBLE, PctChange DOUBLE")
BAR_COLUMNS = ["source_file", "Date", "Open", "High", "Low", "Close", "Volume", "Turnover", "PE", "PB", "DivYield"]


def read_bar_files(spark: SparkSession, files_by_layout: dict[str, Sequence[str]], null_value: str = "-") -> DataFrame:
    """Bar files of both layouts as one table; files without volume columns get NULLs."""
    parts = [
        read_typed_csv(spark, paths, BAR_SCHEMAS[layout], null_value=null_value, with_source_file=True)
        for layout, paths in files_by_layout.items()
        if paths
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    for c in BAR_COLUMNS:
        if c not in out.columns:
            out = out.withColumn(c, F.lit(None).cast("double"))
    return out.select(*BAR_COLUMNS)
