"""Data-quality expectations: warn, drop and fail rules on a table's output.

A rule is a named SQL predicate. A row passes a rule only when the predicate is
true; a NULL result counts as a violation.

* ``expect_drop`` removes violating rows (a filter, pushed down by Catalyst).
* ``expect_fail`` aborts the job on the first violating row (``raise_error``).
* ``expect_warn`` keeps every row and attaches violation counts as observed
  metrics, filled in when the DataFrame is first computed; ``warnings(table)``
  returns them after an action.
* ``violation_counts`` computes the same counts as a DataFrame, in one pass.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

Rules = Mapping[str, str]

_WARNINGS: dict[str, Observation] = {}


def passes(predicate: str | Column) -> Column:
    expr = F.expr(predicate) if isinstance(predicate, str) else predicate
    return F.coalesce(expr, F.lit(False))


def all_pass(rules: Rules) -> Column:
    cond = F.lit(True)
    for predicate in rules.values():
        cond = cond & passes(predicate)
    return cond


def broken_rules(rules: Rules) -> Column:
    """The names of the rules that a row breaks, as an array."""
    return F.array_compact(F.array(*(F.when(~passes(p), F.lit(name)) for name, p in rules.items())))


def expect_drop(df: DataFrame, rules: Rules) -> DataFrame:
    """Keep only rows that pass every rule."""
    for predicate in rules.values():
        df = df.filter(predicate)  # a filter drops NULL results too, and a plain predicate reaches the scan
    return df


def expect_fail(df: DataFrame, rules: Rules, table: str) -> DataFrame:
    """Stop the job with an error naming the table and rule on any violation."""
    if not rules:
        return df
    check = None
    for name, predicate in rules.items():
        message = F.lit(f"expectation failed on {table}: {name} ({predicate})")
        broken = ~passes(predicate)
        check = F.when(broken, F.raise_error(message)) if check is None else check.when(
            broken, F.raise_error(message)
        )
    return df.filter(check.otherwise(F.lit(True)))


def expect_warn(df: DataFrame, rules: Rules, table: str, among: str | Column = "true") -> DataFrame:
    """Keep all rows; count violations of each rule as observed metrics.

    Only rows ``among`` which are checked are counted.
    """
    if not rules:
        return df
    observation = Observation(f"{table}_warn_{uuid.uuid4().hex[:8]}")
    checked = passes(among)
    metrics = [F.count_if(checked).alias("rows_checked")]
    metrics += [F.count_if(checked & ~passes(p)).alias(name) for name, p in rules.items()]
    _WARNINGS[table] = observation
    return df.observe(observation, *metrics)


def count_side_output(df: DataFrame, predicate: str | Column, table: str, name: str) -> DataFrame:
    """Attach an observed count of rows matching ``predicate`` (a quarantine tally)."""
    observation = Observation(f"{table}_{name}_{uuid.uuid4().hex[:8]}")
    _WARNINGS[f"{table}.{name}"] = observation
    return df.observe(observation, F.count_if(passes(predicate)).alias(name))


def warnings(table: str) -> dict:
    """Observed warning counts of the last computed ``expect_warn`` on ``table``."""
    observation = _WARNINGS.get(table)
    return dict(observation.get) if observation is not None else {}


def violation_counts(df: DataFrame, rules: Rules, table: str) -> DataFrame:
    """One row per rule: table_name, rule_name, rows_checked, rows_failed."""
    names = list(rules)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(~passes(rules[n])).alias(f"_f{i}") for i, n in enumerate(names)]
    entries = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(n).alias("rule_name"),
            F.col("_rows").alias("rows_checked"),
            F.col(f"_f{i}").alias("rows_failed"),
        )
        for i, n in enumerate(names)
    ]
    return df.agg(*aggs).select(F.inline(F.array(*entries)))
