"""Small helpers to make and compare DataFrames in tests."""

from __future__ import annotations

import datetime as dt


def rows_of(df, cols=None):
    """Rows of a DataFrame as a sorted list of tuples (for order-free comparison)."""
    cols = cols or df.columns
    return sorted((tuple(r[c] for c in cols) for r in df.select(cols).collect()),
                  key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0)
                                      for x in t))


def make_changes(spark, rows):
    """A change feed from (seq, entity, op, target_id, body) tuples."""
    base = dt.datetime(2025, 1, 6)
    return spark.createDataFrame(
        [(s, base + dt.timedelta(minutes=s), e, o, t, b) for s, e, o, t, b in rows],
        "seq bigint, ts timestamp_ntz, entity string, op string, target_id bigint, body string")
