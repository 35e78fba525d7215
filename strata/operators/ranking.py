"""Shares, ranks, top/bottom-n labels and a distributed percent rank."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import ratio


def with_anchor(df: DataFrame, anchor: DataFrame) -> DataFrame:
    """Attach the columns of a one-row table (a global aggregate) to every row.

    The anchor is a global aggregate, so it has exactly one row and is always
    safe to broadcast.
    """
    return df.crossJoin(F.broadcast(anchor))


def join_groups(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join two aggregates of the same input on their group keys, treating a
    NULL key as a group of its own (null-safe equality)."""
    keys = list(keys)
    if not keys:
        return left.crossJoin(right)
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(r, cond).drop(*[f"_r_{k}" for k in keys])


def share_and_rank(
    df: DataFrame,
    period: Sequence[str],
    value: str,
    share_name: str,
    rank_name: str | None = None,
) -> DataFrame:
    """Share of ``value`` in its period (NULL unless the period total is > 0)
    and an optional dense rank, highest value first.

    The input is an aggregate with one row per (period, member), so each
    period partition holds only that period's members.
    """
    w = Window.partitionBy(*period)
    out = df.withColumn(share_name, ratio(F.col(value), F.sum(value).over(w)))
    if rank_name:
        out = out.withColumn(rank_name, F.dense_rank().over(w.orderBy(F.col(value).desc())))
    return out


def top_and_bottom(
    df: DataFrame,
    period: Sequence[str],
    value: str,
    name: str,
    n: int,
    top_label: str,
    bottom_label: str,
) -> DataFrame:
    """The first ``n`` rows per period by ``value`` descending and ascending
    (ties to the smaller ``name``), labelled ``<label>_<k>``.

    A row can carry both a top and a bottom label when a period has fewer
    than ``2n`` rows; each label appears once per period.
    """
    w = Window.partitionBy(*period)
    down = w.orderBy(F.col(value).desc_nulls_last(), F.col(name).asc())
    up = w.orderBy(F.col(value).asc_nulls_last(), F.col(name).asc())
    labels = F.array(
        F.when(F.row_number().over(down) <= n, F.concat(F.lit(f"{top_label}_"), F.row_number().over(down))),
        F.when(F.row_number().over(up) <= n, F.concat(F.lit(f"{bottom_label}_"), F.row_number().over(up))),
    )
    return (
        df.withColumn("_labels", labels)
        .withColumn("position_label", F.explode(F.filter("_labels", lambda x: x.isNotNull())))
        .drop("_labels")
    )


def percent_rank_by_value(
    df: DataFrame,
    value: str,
    out: str = "percent_rank",
    buckets: int | None = None,
) -> DataFrame:
    """Exact ascending percent rank of ``value`` over all rows, without a
    single-task sort.

    ``out`` = (rows with a strictly smaller value) / (n - 1), 0 when n = 1;
    NULL is smaller than every number and equal to itself; equal values share a
    result. Steps, all distributed:

    1. count rows per distinct value (partial aggregation absorbs hot values);
    2. cut the distinct values into ``buckets`` ordered ranges by approximate
       quantiles (a one-row, broadcast boundary array);
    3. a running count inside each bucket plus a per-bucket offset from a
       table of at most ``buckets + 1`` rows;
    4. join the result back on the value (null-safe).

    ``buckets`` defaults to the session's shuffle partition count (at least
    64), so bucket size follows the cluster's sizing.
    """
    if buckets is None:
        buckets = max(64, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    v = F.col(value)
    per_value = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    fractions = [i / buckets for i in range(1, buckets)]
    bounds = per_value.filter(v.isNotNull()).agg(
        F.percentile_approx(value, F.array(*[F.lit(f) for f in fractions]), 10000).alias("_bounds")
    )
    bucketed = with_anchor(per_value, bounds).withColumn(
        "_bucket",
        F.when(v.isNull(), F.lit(-1)).otherwise(
            F.coalesce(F.size(F.filter("_bounds", lambda b: b < v)), F.lit(0))
        ),
    ).drop("_bounds")
    bucket_sizes = bucketed.groupBy("_bucket").agg(F.sum("_n").alias("_bucket_n"))
    offsets = bucket_sizes.select(
        "_bucket",
        F.coalesce(
            F.sum("_bucket_n").over(
                Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
        F.sum("_bucket_n").over(Window.partitionBy()).alias("_total"),
    )
    in_bucket = Window.partitionBy("_bucket").orderBy(v.asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranked_values = (
        bucketed.join(F.broadcast(offsets), "_bucket")
        .withColumn("_smaller", F.col("_offset") + F.coalesce(F.sum("_n").over(in_bucket), F.lit(0)))
        .withColumn(
            out,
            F.when(F.col("_total") <= 1, F.lit(0.0)).otherwise(
                F.col("_smaller") / (F.col("_total") - 1)
            ),
        )
        .select(F.col(value).alias("_value"), out)
    )
    return df.join(ranked_values, v.eqNullSafe(F.col("_value")), "inner").drop("_value")


def quantile_by_counts(df: DataFrame, keys: Sequence[str], value: str, q: float, name: str) -> DataFrame:
    """Per group, the ``value`` at ascending position ceil(q * n) among the
    group's non-NULL values: an exact discrete quantile.

    Suited to values with few distinct levels (day counts, scores): rows are
    first counted per (group, value) with map-side combining, and the running
    count runs over that small table, so no group is sorted row by row.
    """
    counted = df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    group = Window.partitionBy(*keys)
    running = group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        counted.withColumn("_cum", F.sum("_c").over(running))
        .withColumn("_n", F.sum("_c").over(group))
        .filter(F.col("_cum") >= F.ceil(F.col("_n") * q))
        .groupBy(*keys)
        .agg(F.min(value).alias(name))
    )


def numbered_top(df: DataFrame, order: Sequence[Column], n: int, position: str = "position") -> DataFrame:
    """The first ``n`` rows in ``order`` (a total order), numbered from 1.

    ``orderBy().limit()`` runs as a distributed top-k; numbering then touches
    only the ``n`` survivors.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(position, F.row_number().over(Window.orderBy(*order)))
