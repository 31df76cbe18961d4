"""Order-insensitive comparison of result tables."""

from __future__ import annotations

import datetime
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        return v.date().isoformat() if v.time() == datetime.time(0) else v.isoformat(sep=" ")
    if isinstance(v, datetime.date):
        return v.isoformat()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    pdf = pdf[list(columns)].astype(object)
    return [tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None)]


def _key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, round(v, 6)))
        elif v is None:
            out.append((0, 0))
        else:
            out.append((2, str(v)))
    return out


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, label: str = ""):
    assert list(actual.columns) == list(expected.columns), f"{label}: columns {list(actual.columns)} != {list(expected.columns)}"
    a = sorted(rows_of(actual, actual.columns), key=_key)
    e = sorted(rows_of(expected, expected.columns), key=_key)
    assert len(a) == len(e), f"{label}: {len(a)} rows != {len(e)} expected"
    for ra, re_ in zip(a, e):
        for va, ve, col in zip(ra, re_, actual.columns):
            if isinstance(va, float) or isinstance(ve, float):
                assert va is not None and ve is not None, f"{label}.{col}: {va!r} != {ve!r} in {ra} vs {re_}"
                assert math.isclose(float(va), float(ve), rel_tol=rel, abs_tol=1e-9), f"{label}.{col}: {va} != {ve} in {ra} vs {re_}"
            else:
                assert va == ve, f"{label}.{col}: {va!r} != {ve!r} in {ra} vs {re_}"
