"""Column expressions shared by the jobs; all are built-in Spark expressions."""

from strata.functions.exprs import (
    best_by,
    digits_to_int,
    distinct_ids,
    id_digest,
    in_bitmap,
    lower_trim,
    money,
    money_sum,
    pct_change,
    ratio,
    round2,
    threshold_label,
    upper_trim,
    utc_date,
    utc_midnight,
    utc_month_start,
    yyyy_mm_dd,
)

__all__ = [
    "best_by",
    "digits_to_int",
    "distinct_ids",
    "id_digest",
    "in_bitmap",
    "lower_trim",
    "money",
    "money_sum",
    "pct_change",
    "ratio",
    "round2",
    "threshold_label",
    "upper_trim",
    "utc_date",
    "utc_midnight",
    "utc_month_start",
    "yyyy_mm_dd",
]
