"""Compare a Spark result with the same result computed by DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return [_norm(v) for v in value]
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return value.item()
    return value


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((v is None, str(v) if not isinstance(v, (int, float)) else v) for v in row)


def _same(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_same(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, dt.datetime) and isinstance(b, dt.date) and not isinstance(b, dt.datetime):
        return a.date() == b
    if isinstance(b, dt.datetime) and isinstance(a, dt.date) and not isinstance(a, dt.datetime):
        return b.date() == a
    return a == b


def assert_same_rows(spark_df, duck_rel, rel: float = 1e-9, abs_tol: float = 1e-6, columns=None):
    """Both results hold the same multiset of rows, numbers compared with a tolerance."""
    left = spark_df.toPandas()
    right = duck_rel.df()
    cols = columns or list(left.columns)
    assert list(right.columns)[: len(cols)] == cols or set(cols) <= set(right.columns), (
        f"column mismatch: spark {list(left.columns)} duckdb {list(right.columns)}"
    )
    a = sorted(_rows(left, cols), key=_sort_key)
    b = sorted(_rows(right, cols), key=_sort_key)
    assert len(a) == len(b), f"row count differs: spark {len(a)} duckdb {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if not all(_same(p, q, rel, abs_tol) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: spark {bad[0][0]} duckdb {bad[0][1]}"
