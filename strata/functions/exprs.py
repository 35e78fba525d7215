"""Column expressions used across the market and commerce jobs.

Everything here composes built-in functions, so it stays inside whole-stage
code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pct_change(value, base) -> Column:
    """``(value - base) / base * 100``; NULL unless ``base > 0``."""
    value, base = _col(value), _col(base)
    return F.when(base > 0, (value - base) / base * 100.0)


def ratio(part, whole) -> Column:
    """``part / whole``; NULL unless ``whole > 0``."""
    part, whole = _col(part), _col(whole)
    return F.when(whole > 0, part / whole)


def yyyy_mm_dd(text) -> Column:
    """Strict ``yyyy-MM-dd`` parse: other layouts and impossible dates are NULL."""
    return F.try_to_date(_col(text), "yyyy-MM-dd")


def lower_trim(text) -> Column:
    return F.lower(F.trim(_col(text)))


def upper_trim(text) -> Column:
    return F.upper(F.trim(_col(text)))


def digits_to_int(text) -> Column:
    """An all-digit text as an integer, else NULL."""
    text = _col(text)
    return F.when(text.rlike("^[0-9]+$"), text.try_cast("int"))


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month_start(ts) -> Column:
    return F.trunc(utc_date(ts), "month")


def utc_midnight(date) -> Column:
    """The instant 00:00 UTC of a date."""
    return F.timestamp_micros(F.unix_date(_col(date)).cast("long") * F.lit(MICROS_PER_DAY))


def money(value) -> Column:
    """A money amount as an exact decimal, so sums do not depend on order."""
    return _col(value).cast("decimal(24,6)")


def money_sum(value) -> Column:
    """Exact sum of money amounts, returned as double."""
    return F.sum(money(value)).cast("double")


def round2(value) -> Column:
    """Round half up to two decimals."""
    return F.round(_col(value), 2)


def threshold_label(value, cuts: Sequence[tuple[float, str]], top: str) -> Column:
    """Label by ascending upper bounds: the first ``(bound, label)`` with
    ``value < bound`` wins, else ``top``. NULL stays NULL."""
    value = _col(value)
    expr = None
    for bound, label in cuts:
        expr = F.when(value < bound, label) if expr is None else expr.when(value < bound, label)
    expr = expr.when(value.isNotNull(), top) if expr is not None else F.when(value.isNotNull(), top)
    return expr


def best_by(name, value, highest: bool = True) -> Column:
    """Aggregate: the ``name`` whose non-NULL ``value`` is highest (or lowest).

    Ties go to the smallest name; rows with a NULL value never win, and the
    result is NULL when no row has a value.
    """
    name, value = _col(name), _col(value)
    key = -value if highest else value
    return F.min_by(name, F.when(value.isNotNull() & name.isNotNull(), F.struct(key, name)))


def id_digest(name) -> Column:
    """16 bytes that tell ids apart, for shuffles that need no more of a long id."""
    return F.unhex(F.md5(_col(name)))


def distinct_ids(name) -> Column:
    """Aggregate: how many different non-NULL ids there are, told apart by their digests."""
    return F.count_distinct(id_digest(name))


def in_bitmap(bitmap, position) -> Column:
    """Whether the bit at ``position`` is set in a map made by ``bitmap_construct_agg``; NULL without a map."""
    bitmap, position = _col(bitmap), _col(position).cast("int")
    byte = F.conv(F.hex(F.substring(bitmap, F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, position % 8) == 1
