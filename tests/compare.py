"""Helpers that compare a Spark result with a DuckDB result as multisets."""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck_for(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(data_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{f}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float) and math.isnan(v):
        return (1, "nan")
    if isinstance(v, (list, tuple, np.ndarray)):
        return (2, tuple(_norm(x) for x in v))
    if isinstance(v, (bytes, bytearray)):
        return (3, bytes(v).hex())
    if isinstance(v, dict):
        return (7, tuple((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (pd.Timestamp,)):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return (4, v.isoformat())
    if isinstance(v, decimal.Decimal):
        return (5, float(v))
    if isinstance(v, (np.integer,)):
        return (5, float(v))
    if isinstance(v, (int, float, np.floating)):
        return (5, float(v))
    if isinstance(v, bool):
        return (5, float(v))
    if hasattr(v, "isoformat"):
        t = pd.Timestamp(v)
        if t.tzinfo is not None:
            t = t.tz_convert("UTC").tz_localize(None)
        return (4, t.isoformat())
    return (6, str(v))


def _close(a, b, rel, abs_):
    if a[0] != b[0]:
        return False
    if a[0] == 5:
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_)
    if a[0] == 2:
        return len(a[1]) == len(b[1]) and all(_close(x, y, rel, abs_) for x, y in zip(a[1], b[1]))
    return a == b


def rows_of(pdf: pd.DataFrame, cols) -> list:
    out = [tuple(_norm(v) for v in row) for row in pdf[list(cols)].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: repr(r))


def _rows(table, cols) -> list:
    data = table.select(cols).to_pylist()
    out = [tuple(_norm(r[c]) for c in cols) for r in data]
    return sorted(out, key=lambda r: repr(r))


def assert_same(spark_table, duck_table, rel=1e-6, abs_=1e-9) -> None:
    """Compare two Arrow tables as multisets of rows (floats within tolerance)."""
    cols = list(spark_table.column_names)
    assert sorted(cols) == sorted(duck_table.column_names), (cols, list(duck_table.column_names))
    a, b = _rows(spark_table, cols), _rows(duck_table, cols)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if not all(_close(p, q, rel, abs_) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"
