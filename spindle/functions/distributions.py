"""Student t and F distribution functions in NumPy.

Used on aggregated statistics (one row per test or coefficient), either on
the driver for a handful of values or inside Arrow-batched pandas UDFs.
The incomplete beta function uses the standard continued fraction evaluated
with the modified Lentz method.
"""

from __future__ import annotations

import math

import numpy as np


def _betacf(a, b, x, iterations: int = 300):
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c = np.ones_like(x)
    d = 1.0 - qab * x / qap
    d = np.where(np.abs(d) < tiny, tiny, d)
    d = 1.0 / d
    h = d.copy()
    for m in range(1, iterations + 1):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < tiny, tiny, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < tiny, tiny, c)
        d = 1.0 / d
        h = h * d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < tiny, tiny, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < tiny, tiny, c)
        d = 1.0 / d
        delta = d * c
        h = h * delta
        if np.all(np.abs(delta - 1.0) < 1e-15):
            break
    return h


def betainc(a, b, x):
    """Regularised incomplete beta I_x(a, b), vectorised over all arguments."""
    a, b, x = np.broadcast_arrays(
        np.asarray(a, dtype=float), np.asarray(b, dtype=float), np.asarray(x, dtype=float)
    )
    out = np.full(x.shape, np.nan)
    ok = np.isfinite(a) & np.isfinite(b) & np.isfinite(x) & (a > 0) & (b > 0)
    out[ok & (x <= 0)] = 0.0
    out[ok & (x >= 1)] = 1.0
    mid = ok & (x > 0) & (x < 1)
    if mid.any():
        am, bm, xm = a[mid], b[mid], x[mid]
        lbeta = np.vectorize(math.lgamma)(am + bm) - np.vectorize(math.lgamma)(am) - np.vectorize(math.lgamma)(bm)
        front = np.exp(lbeta + am * np.log(xm) + bm * np.log1p(-xm))
        direct = xm < (am + 1.0) / (am + bm + 2.0)
        res = np.empty_like(xm)
        if direct.any():
            res[direct] = front[direct] * _betacf(am[direct], bm[direct], xm[direct]) / am[direct]
        flip = ~direct
        if flip.any():
            res[flip] = 1.0 - front[flip] * _betacf(bm[flip], am[flip], 1.0 - xm[flip]) / bm[flip]
        out[mid] = res
    return out


def t_two_sided_p(t, df):
    """Two-sided p-value of a Student t statistic."""
    t = np.asarray(t, dtype=float)
    df = np.asarray(df, dtype=float)
    with np.errstate(divide="ignore", invalid="ignore"):
        x = df / (df + t * t)
    p = betainc(df / 2.0, 0.5, x)
    p = np.where(np.isinf(t) & (df > 0), 0.0, p)
    return p


def t_cdf(t, df):
    t = np.asarray(t, dtype=float)
    half = 0.5 * t_two_sided_p(t, df)
    return np.where(t >= 0, 1.0 - half, half)


def t_quantile(q, df, iterations: int = 200):
    """Inverse of the Student t CDF by bisection (monotone, so always converges)."""
    q = np.asarray(q, dtype=float)
    df = np.asarray(df, dtype=float)
    q, df = np.broadcast_arrays(q, df)
    lo = np.full(q.shape, -1e6)
    hi = np.full(q.shape, 1e6)
    for _ in range(iterations):
        mid = 0.5 * (lo + hi)
        below = t_cdf(mid, df) < q
        lo = np.where(below, mid, lo)
        hi = np.where(below, hi, mid)
    out = 0.5 * (lo + hi)
    return np.where((df > 0) & (q > 0) & (q < 1), out, np.nan)


def f_sf(f, d1, d2):
    """Upper tail probability of the F distribution."""
    f = np.asarray(f, dtype=float)
    d1 = np.asarray(d1, dtype=float)
    d2 = np.asarray(d2, dtype=float)
    with np.errstate(divide="ignore", invalid="ignore"):
        x = d2 / (d2 + d1 * f)
    return betainc(d2 / 2.0, d1 / 2.0, x)
