"""Window patterns over panel time series and period tables.

All windows are partitioned by the series key, so one shuffle by series serves
every window of a table and no window crosses from one series to another.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols) -> list:
    if cols is None:
        return []
    return [cols] if isinstance(cols, str) else list(cols)


def series_window(partition, order):
    return Window.partitionBy(*_cols(partition)).orderBy(*_cols(order))


def month_number(date) -> Column:
    """Months since year 0: consecutive calendar months differ by exactly 1."""
    date = F.col(date) if isinstance(date, str) else date
    return F.year(date) * 12 + F.month(date) - 1


def value_periods_back(value: str, partition, period_number, k: int) -> Column:
    """``value`` of the row exactly ``k`` periods earlier in the same series.

    A range frame on a period number, so a missing period gives NULL rather
    than the previous row's value.
    """
    w = Window.partitionBy(*_cols(partition)).orderBy(period_number).rangeBetween(-k, -k)
    return F.first(F.col(value)).over(w)


def trailing(fn, value: str, partition, order, rows: int) -> Column:
    """``fn(value)`` over this row and the ``rows - 1`` rows before it."""
    w = series_window(partition, order).rowsBetween(-(rows - 1), Window.currentRow)
    return fn(F.col(value)).over(w)


def lag_rows(value: str, partition, order, n: int) -> Column:
    return F.lag(F.col(value), n).over(series_window(partition, order))


def keep_best(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first row in ``order`` (a total order breaks ties).

    Spark plans a partial per-partition top-1 before the shuffle, so repeated
    keys are reduced map-side.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_best_rank", F.row_number().over(w)).filter("_best_rank = 1").drop("_best_rank")
