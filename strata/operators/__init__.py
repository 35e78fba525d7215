"""Reusable DataFrame operators: quality rules, window frames and ranking."""

from strata.operators.frames import (
    keep_best,
    lag_rows,
    month_number,
    series_window,
    trailing,
    value_periods_back,
)
from strata.operators.quality import (
    broken_rules,
    count_side_output,
    expect_drop,
    expect_fail,
    expect_warn,
    violation_counts,
    warnings,
)
from strata.operators.ranking import (
    join_groups,
    numbered_top,
    percent_rank_by_value,
    quantile_by_counts,
    share_and_rank,
    top_and_bottom,
    with_anchor,
)

__all__ = [
    "broken_rules",
    "count_side_output",
    "expect_drop",
    "expect_fail",
    "expect_warn",
    "join_groups",
    "keep_best",
    "lag_rows",
    "month_number",
    "numbered_top",
    "percent_rank_by_value",
    "quantile_by_counts",
    "series_window",
    "share_and_rank",
    "top_and_bottom",
    "trailing",
    "value_periods_back",
    "violation_counts",
    "warnings",
    "with_anchor",
]
