"""Statistics: correlations, least squares, tests and distribution fits.

Everything is computed from one distributed aggregation of moments; only the
moments (a few numbers per model or group) reach the driver or a pandas UDF.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import mul

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spindle.functions import distributions as D


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation over rows where both are non-null.

    Null for fewer than two rows or a constant side (plain ``corr`` would
    divide by zero under ANSI mode).
    """
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    den = F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))
    return F.when(den > 0, F.regr_sxy(y, x) / den)


@F.pandas_udf(T.DoubleType())
def t_two_sided_p_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    """Two-sided Student t p-value, vectorised over Arrow batches."""
    p = D.t_two_sided_p(t.to_numpy(dtype=float, na_value=np.nan), df.to_numpy(dtype=float, na_value=np.nan))
    return pd.Series(p)


@F.pandas_udf(T.DoubleType())
def t_quantile_udf(q: pd.Series, df: pd.Series) -> pd.Series:
    """Student t quantile, vectorised over Arrow batches."""
    return pd.Series(D.t_quantile(q.to_numpy(dtype=float), df.to_numpy(dtype=float, na_value=np.nan)))


def centred_moments(df: DataFrame, columns: Sequence[str]) -> tuple[int, np.ndarray, np.ndarray]:
    """Row count, column means and the population covariance matrix of non-null rows.

    Two passes: the means (one small aggregation), then per-partition sums of
    products of mean-centred values (NumPy over Arrow batches) added up by
    matrix cell. Centring first keeps the sums well conditioned.
    """
    cols = list(columns)
    first = df.agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    n = int(first["n"] or 0)
    k = len(cols)
    if n == 0:
        return 0, np.full(k, np.nan), np.full((k, k), np.nan)
    means = np.array([first[f"m{i}"] for i in range(k)], dtype=float)

    def partial(batches):
        acc = np.zeros((k, k))
        for pdf in batches:
            if len(pdf):
                x = pdf[cols].to_numpy(dtype=np.float64) - means
                acc += x.T @ x
        yield pd.DataFrame({"i": np.arange(k * k, dtype="int64"), "v": acc.ravel()})

    sums = df.select(*cols).mapInPandas(partial, "i long, v double").groupBy("i").agg(F.sum("v").alias("v"))
    flat = np.zeros(k * k)
    for r in sums.collect():
        flat[r["i"]] = r["v"]
    return n, means, flat.reshape(k, k) / n


def ols(
    spark: SparkSession,
    df: DataFrame,
    label: str,
    features: Sequence[str],
    names: Sequence[str] | None = None,
    level: float = 0.95,
) -> DataFrame:
    """Ordinary least squares with an intercept, from one aggregation.

    Rows with any null among label and features are left out. Population
    covariances are merged pairwise across partitions (numerically stable);
    the (p+1)-sized normal equations are then solved on the driver.

    Returns one row per term ('intercept' first, then features) with coef,
    std_err, t_value, p_value, ci_low, ci_high, and r_squared, f_stat and n. With no
    more rows than features, all figures but n are null.
    """
    names = list(names or features)
    rows = df.select(*[F.col(c).cast("double").alias(c) for c in [label, *features]]).dropna()
    n, means, cov = centred_moments(rows, [label, *features])
    m = {"n": n, "vy": cov[0, 0] if n else None, "my": means[0] if n else None}
    for i in range(len(features)):
        m[f"m_{i}"] = means[i + 1]
        m[f"cy_{i}"] = cov[i + 1, 0]
        for j in range(i, len(features)):
            m[f"c_{i}_{j}"] = cov[i + 1, j + 1]
    p = len(features)
    n = int(m["n"] or 0)
    schema = (
        "term string, coef double, std_err double, t_value double, p_value double, "
        "ci_low double, ci_high double, r_squared double, f_stat double, n bigint"
    )
    if n <= p:
        return spark.createDataFrame([(term, *[None] * 8, n) for term in ["intercept", *names]], schema)
    cxx = np.empty((p, p))
    for i in range(p):
        for j in range(i, p):
            cxx[i, j] = cxx[j, i] = m[f"c_{i}_{j}"]
    cxy = np.array([m[f"cy_{i}"] for i in range(p)])
    mx = np.array([m[f"m_{i}"] for i in range(p)])
    beta = _solve(cxx, cxy)
    intercept = m["my"] - beta @ mx
    tss = n * m["vy"]
    rss = max(tss - n * (beta @ cxy), 0.0)
    dof = n - p - 1
    sigma2 = rss / dof if dof > 0 else np.nan
    scale = _spread(cxx)
    inv = np.linalg.pinv(n * cxx / np.outer(scale, scale)) / np.outer(scale, scale)
    var_b = sigma2 * np.diag(inv)
    var_a = sigma2 * (1.0 / n + mx @ inv @ mx)
    coefs = np.concatenate([[intercept], beta])
    se = np.sqrt(np.concatenate([[var_a], var_b]))
    with np.errstate(divide="ignore", invalid="ignore"):
        tv = coefs / se
        r2 = 1.0 - rss / tss if tss > 0 else np.nan
        f = ((tss - rss) / p) / (rss / dof) if dof > 0 and rss > 0 else np.nan
    pv = D.t_two_sided_p(tv, np.full_like(tv, dof))
    tcrit = float(D.t_quantile(0.5 + level / 2.0, dof)) if dof > 0 else np.nan
    out = []
    for term, c, s, t, pval in zip(["intercept", *names], coefs, se, tv, pv):
        out.append(
            (term, _f(c), _f(s), _f(t), _f(pval), _f(c - tcrit * s), _f(c + tcrit * s), _f(r2), _f(f), n)
        )
    return spark.createDataFrame(out, schema)


def _spread(cov: np.ndarray) -> np.ndarray:
    """Standard deviations from a covariance matrix; 1 for constant columns."""
    sd = np.sqrt(np.diag(cov))
    return np.where(sd > 0, sd, 1.0)


def _solve(cxx: np.ndarray, cxy: np.ndarray) -> np.ndarray:
    """Least-squares coefficients. Features are scaled first, so that one in small
    units isn't mistaken for rounding noise beside one in large units."""
    scale = _spread(cxx)
    return np.linalg.lstsq(cxx / np.outer(scale, scale), cxy / scale, rcond=None)[0] / scale


def with_interactions(df: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Add a column for every term 'a:b', the product of its columns."""
    products = {t: reduce(mul, [F.col(c).cast("double") for c in t.split(":")]) for t in terms if ":" in t}
    return df.withColumns(products) if products else df


def factor_model(spark: SparkSession, df: DataFrame, label: str, terms: Sequence[str]) -> DataFrame:
    """Coefficient table and sequential ANOVA of a least-squares model in one table.

    Terms may be interactions ('a:b'). Rows with a null are left out. One row per
    term, 'intercept' first, and a last row 'residual' with df and sum_sq only. With
    too few rows for the model its figures are null.
    """
    rows = with_interactions(df, terms).select(*[F.col(c).cast("double").alias(c) for c in [label, *terms]]).dropna()
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)  # read four times below
    try:
        n = rows.count()
        left = n - len(terms) - 1
        fit = {r["term"]: r for r in ols(spark, rows, label, terms).collect()}
        parts = {r["term"]: r for r in anova_sequential(spark, rows, label, terms).collect()} if n > len(terms) else {}
    finally:
        rows.unpersist()
    r2 = fit["intercept"]["r_squared"]
    figures = ["coef", "std_err", "t_value", "p_value", "ci_low", "ci_high"]
    out = []
    for term in ["intercept", *terms]:
        shares = [parts[term][c] for c in ("sum_sq", "f_value", "p_value")] if term in parts else [None] * 3
        out.append((term, *[fit[term][c] for c in figures], None if term == "intercept" else 1, *shares, r2, n))
    rest = parts["residual"]["sum_sq"] if parts else None
    out.append(("residual", *[None] * 6, left if left >= 0 else None, rest, None, None, r2, n))
    return spark.createDataFrame(
        out, ", ".join(["term string", *[f"{c} double" for c in figures], "df long, sum_sq double, f_value double, f_p_value double, r_squared double, n long"])
    )


def _f(x) -> float | None:
    x = float(x)
    return None if not np.isfinite(x) else x


def group_pairs(df: DataFrame, group: str, a: str, b: str) -> DataFrame:
    """Every ordered pair of the values of ``group``, each with itself included: the
    rows of a result that has one row per pair, whether or not the two share any data."""
    names = df.agg(F.array_sort(F.collect_set(group)).alias("names"))
    return names.select(F.explode("names").alias(a), "names").select(a, F.explode("names").alias(b))


def paired_t_tests(df: DataFrame, group: str, item: str, value: str) -> DataFrame:
    """Paired t-test for every two groups over the items both groups have.

    ``df`` holds one row per (group, item) with a value. Pairs are built per
    item with group_a < group_b, so work grows with items times the (small,
    fixed) number of group pairs; pairs without a common item have n = 0. Returns (group_a, group_b, n, mean_diff,
    t_stat, df, p_value); null where n < 2 or the differences are constant.
    """
    a = df.select(F.col(group).alias("group_a"), F.col(item).alias("__item"), F.col(value).alias("va"))
    b = df.select(F.col(group).alias("group_b"), F.col(item).alias("__item"), F.col(value).alias("vb"))
    d = a.join(b, "__item").where(F.col("group_a") < F.col("group_b"))
    d = d.withColumn("d", (F.col("va") - F.col("vb")).cast("double"))
    s = d.groupBy("group_a", "group_b").agg(
        F.count("d").alias("n"), F.avg("d").alias("mean_diff"), F.stddev_samp("d").alias("sd")
    )
    every = group_pairs(df, group, "group_a", "group_b").where("group_a < group_b")
    s = every.join(s, ["group_a", "group_b"], "left").fillna(0, ["n"])
    t = F.when((F.col("n") >= 2) & (F.col("sd") > 0), F.col("mean_diff") / (F.col("sd") / F.sqrt("n")))
    s = s.withColumn("t_stat", t).withColumn("df", F.when(F.col("n") >= 2, F.col("n") - 1).cast("long"))
    s = s.withColumn(
        "p_value",
        F.when(F.col("t_stat").isNotNull(), t_two_sided_p_udf(F.col("t_stat"), F.col("df").cast("double"))),
    )
    return s.select(
        "group_a", "group_b", F.col("n").cast("long"), "mean_diff",
        "t_stat", "df", "p_value",
    )


def weighted_dot(df: DataFrame, u: str, v: str, weight: str, by: Sequence[str] = ()) -> DataFrame:
    """sum(w * u * v) overall or per group."""
    e = F.sum(F.col(weight) * F.col(u) * F.col(v)).alias("dot")
    return df.groupBy(*by).agg(e) if by else df.agg(e)


def least_squares_trend(df: DataFrame, x: str, y: str, by: Sequence[str], weight: str | None = None,
                        horizon: float = 0.0) -> DataFrame:
    """Per series: (weighted) least-squares slope and intercept, and the value at max(x) + horizon."""
    w = F.col(weight) if weight else F.lit(1.0)
    d = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(*by, F.col(x).cast("double").alias("x"),
                                                                     F.col(y).cast("double").alias("y"), w.alias("w"))
    s = d.groupBy(*by).agg(
        F.sum("w").alias("sw"), F.sum(F.col("w") * F.col("x")).alias("sx"), F.sum(F.col("w") * F.col("y")).alias("sy"),
        F.sum(F.col("w") * F.col("x") * F.col("x")).alias("sxx"), F.sum(F.col("w") * F.col("x") * F.col("y")).alias("sxy"),
        F.max("x").alias("last_x"), F.count(F.lit(1)).alias("n"),
    )
    den = F.col("sw") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(den != 0, (F.col("sw") * F.col("sxy") - F.col("sx") * F.col("sy")) / den)
    s = s.withColumn("slope", slope).withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("sw"))
    return s.select(*by, "n", "slope", "intercept",
                    (F.col("intercept") + F.col("slope") * (F.col("last_x") + horizon)).alias("forecast"))


def normal_mle(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Maximum-likelihood normal fit: n, mean, sigma (population) and negative log-likelihood."""
    aggs = [F.count(value).alias("n"), F.avg(value).alias("mean"), F.stddev_pop(value).alias("sigma")]
    s = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    nll = F.when(F.col("sigma") > 0, F.col("n") * (0.5 * F.log(2 * np.pi * F.col("sigma") ** 2) + 0.5))
    return s.withColumn("nll", nll)


def anova_sequential(spark: SparkSession, df: DataFrame, label: str, terms: Sequence[str]) -> DataFrame:
    """Type I (sequential) ANOVA of an OLS fit with intercept: each term's sum of squares
    is the drop in residual sum of squares when it is added after the terms before it.

    One pass computes the covariance of label and terms; every nested fit is
    solved from that (terms+1)-sized matrix. Returns (term, df, sum_sq,
    mean_sq, f_value, p_value), with a final 'residual' row.
    """
    cols = [label, *terms]
    rows = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).dropna()
    n, _, cov = centred_moments(rows, cols)
    tss = n * cov[0, 0]

    def rss(k: int) -> float:
        if k == 0:
            return tss
        cxx, cxy = cov[1:k + 1, 1:k + 1], cov[1:k + 1, 0]
        beta = _solve(cxx, cxy)
        return max(tss - n * float(beta @ cxy), 0.0)

    steps = [rss(k) for k in range(len(terms) + 1)]
    resid_df = n - len(terms) - 1
    resid_ms = steps[-1] / resid_df if resid_df > 0 else float("nan")
    out = []
    for i, t in enumerate(terms):
        ss = steps[i] - steps[i + 1]
        f = ss / resid_ms if resid_ms and resid_ms > 0 else float("nan")
        p = float(D.f_sf(f, 1, resid_df)) if np.isfinite(f) else float("nan")
        out.append((t, 1, _f(ss), _f(ss), _f(f), _f(p)))
    out.append(("residual", int(resid_df), _f(steps[-1]), _f(resid_ms), None, None))
    return spark.createDataFrame(out, "term string, df int, sum_sq double, mean_sq double, f_value double, p_value double")
