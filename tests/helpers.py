"""Comparison helpers: run DuckDB SQL in DuckDB and compare with Spark."""

from __future__ import annotations

import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duck(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    try:
        return con.execute(sql).df()
    finally:
        con.close()


def _normalise(df: pd.DataFrame, digits: int) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if s.dtype == object:
            sample = s.dropna()
            if len(sample) and isinstance(sample.iloc[0], (list, tuple, np.ndarray)):
                out[c] = s.map(lambda v: None if v is None else str([str(x) for x in list(v)]))
                continue
            if len(sample) and hasattr(sample.iloc[0], "__float__") and not isinstance(sample.iloc[0], str):
                s = s.map(lambda v: None if v is None else float(v))
                out[c] = s
        if pd.api.types.is_float_dtype(out[c]) or pd.api.types.is_integer_dtype(out[c]):
            vals = out[c].astype(float)
            out[c] = vals.map(lambda v: None if pd.isna(v) else float(f"{v:.{digits}g}"))
        elif pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = out[c].astype("datetime64[us]").astype(str)
        else:
            out[c] = out[c].map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v)) else str(v))
    return out


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, digits: int = 9) -> None:
    """Same columns (by name, in order) and the same multiset of rows."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = _normalise(actual, digits)
    e = _normalise(expected, digits)
    key = list(a.columns)
    a = a.astype(str).sort_values(key).reset_index(drop=True)
    e = e.astype(str).sort_values(key).reset_index(drop=True)
    diff = (a != e).any(axis=1)
    if diff.any():
        i = int(np.argmax(diff.to_numpy()))
        raise AssertionError(f"first differing row {i}:\nactual   {a.iloc[i].to_dict()}\nexpected {e.iloc[i].to_dict()}")


def linkage(points: np.ndarray, method: str = "ward", weights: np.ndarray | None = None) -> list[tuple[int, int, float, int]]:
    """Agglomerative merges (left, right, height, size) by Lance-Williams updates.

    Leaves are 0..n-1 and merged clusters get ids n, n+1, ... (the usual
    linkage-matrix convention). Ward heights are the square-root Ward
    distances. ``weights`` give leaf sizes (e.g. members per cluster centre).
    """
    x = np.asarray(points, dtype=float)
    n = len(x)
    size = np.ones(n) if weights is None else np.asarray(weights, dtype=float)
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    if method == "ward":
        d = d ** 2
    np.fill_diagonal(d, np.inf)
    ids = list(range(n))
    alive = np.ones(n, dtype=bool)
    merges = []
    next_id = n
    for _ in range(n - 1):
        masked = np.where(alive[:, None] & alive[None, :], d, np.inf)
        i, j = np.unravel_index(np.argmin(masked), masked.shape)
        if i > j:
            i, j = j, i
        h = masked[i, j]
        si, sj = size[i], size[j]
        if method == "complete":
            new = np.maximum(d[i], d[j])
        elif method == "single":
            new = np.minimum(d[i], d[j])
        elif method == "average":
            new = (si * d[i] + sj * d[j]) / (si + sj)
        else:
            sk = size
            new = ((si + sk) * d[i] + (sj + sk) * d[j] - sk * h) / (si + sj + sk)
        merges.append((ids[i], ids[j], float(np.sqrt(h) if method == "ward" else h), int(si + sj)))
        d[i, :] = new
        d[:, i] = new
        d[i, i] = np.inf
        alive[j] = False
        d[j, :] = np.inf
        d[:, j] = np.inf
        size[i] = si + sj
        ids[i] = next_id
        next_id += 1
    return merges


def cut_tree(merges: list[tuple[int, int, float, int]], n: int, k: int) -> np.ndarray:
    """Flat labels 0..k-1 from the first n - k merges; labels follow the smallest leaf."""
    parent = list(range(2 * n))

    def find(a: int) -> int:
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for step, (a, b, _, _) in enumerate(merges[: max(n - k, 0)]):
        new = n + step
        parent[find(a)] = new
        parent[find(b)] = new
    roots = [find(i) for i in range(n)]
    order = {}
    for r in roots:
        order.setdefault(r, len(order))
    return np.array([order[r] for r in roots])
