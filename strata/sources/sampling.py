"""Seeded Bernoulli row samples for scaling runs.

``DataFrame.sample`` keeps each row independently with probability
``fraction`` using a per-partition seeded generator, so the same seed, input
and file layout return the same rows on every run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_rows(df: DataFrame, fraction: float, seed: int = 42) -> DataFrame:
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def labelled_samples(tables: dict[str, DataFrame], fractions=(0.5, 0.1), seed: int = 42,
                     columns=("order_id",)) -> DataFrame:
    """Each table sampled separately at each fraction, labelled by table and fraction."""
    parts = [
        sample_rows(df.select(*columns), f, seed).select(
            F.lit(name).alias("table_name"), F.lit(float(f)).alias("sample_fraction"), *columns
        )
        for name, df in tables.items()
        for f in fractions
    ]
    return reduce(DataFrame.unionByName, parts)
