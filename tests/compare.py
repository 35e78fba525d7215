"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from strata.oracle import APPROXIMATE_COLUMNS, CLOCK_COLUMNS
from strata.tables import HANDOVERS, RAW_TABLES


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in (*RAW_TABLES, HANDOVERS):
        path = os.path.join(base_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item"):
        return v.item()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    try:
        import decimal
        if isinstance(v, decimal.Decimal):
            return float(v)
    except ImportError:
        pass
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{v:.5e}"))
        else:
            out.append((2, repr(v)))
    return tuple(out)


def _same(a, b, rel=1e-6, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    return a == b


def compare(spark_df, con, sql: str, name: str, key: list[str] | None = None) -> None:
    """Assert the two results are equal as multisets (floats within tolerance)."""
    skip = CLOCK_COLUMNS | APPROXIMATE_COLUMNS.get(name, set())
    expected = con.execute(sql)
    exp_cols = [d[0] for d in expected.description]
    exp_rows = expected.fetchall()
    cols = [c for c in exp_cols if c not in skip]
    missing = [c for c in cols if c not in spark_df.columns]
    assert not missing, f"{name}: columns missing from the result: {missing}"
    got_rows = [tuple(_norm(r[c]) for c in cols) for r in spark_df.select(*cols).collect()]
    idx = [exp_cols.index(c) for c in cols]
    exp_rows = [tuple(_norm(r[i]) for i in idx) for r in exp_rows]
    assert len(got_rows) == len(exp_rows), f"{name}: {len(got_rows)} rows, expected {len(exp_rows)}"
    kidx = [cols.index(k) for k in key or []]

    def sort(row):
        return _key([row[i] for i in kidx]) + _key(row)

    got_rows.sort(key=sort)
    exp_rows.sort(key=sort)
    for g, e in zip(got_rows, exp_rows):
        for c, a, b in zip(cols, g, e):
            assert _same(a, b), f"{name}: column {c}: got {a!r}, expected {b!r}\n got row {g}\n expected {e}"
