"""Comparison helpers for tests."""

from __future__ import annotations

import math
from collections import Counter

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def rows_of(df, columns=None) -> Counter:
    """A multiset of row tuples from a Spark or pandas DataFrame."""
    if not isinstance(df, pd.DataFrame):
        df = df.toPandas()
    columns = columns or list(df.columns)
    return Counter(tuple(_norm(v) for v in rec) for rec in df[columns].itertuples(index=False, name=None))


def assert_same_rows(actual, expected, columns=None):
    a, e = rows_of(actual, columns), rows_of(expected, columns)
    missing = e - a
    extra = a - e
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
