"""Golden cases of single operators on small rows built here."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from spindle.functions.columns import duration_minutes, parse_date, row_sum, text_lengths
from spindle.operators import clean, evaluate, features, ranking, stats
from spindle.operators.clean import iqr_filter
from spindle.operators.graph import maximal_cliques
from spindle.operators.text import letters_only
from spindle.operators.timeseries import ewma, rolling_mean


def _series(spark, xs):
    return spark.createDataFrame([("s", i, float(x)) for i, x in enumerate(xs)], "k string, t int, x double")


def test_rolling_mean_partial_windows(spark):
    got = [r.m for r in _series(spark, [1, 2, 3, 4]).select(rolling_mean("x", "k", "t", 3, 1).alias("m")).orderBy(F.lit(1)).collect()]
    assert got == [1, 1.5, 2, 3]


def test_ewma_and_macd(spark):
    df = _series(spark, [3, 6, 9]).select("t", ewma("x", "k", "t", 5).alias("e5"), ewma("x", "k", "t", 15).alias("e15"))
    rows = sorted(df.collect(), key=lambda r: r.t)
    assert np.allclose([r.e5 for r in rows], [3, 4, 5.666667], atol=1e-6)
    assert np.allclose([r.e15 - r.e5 for r in rows], [0, -0.625, -1.588542], atol=1e-6)


def test_ewma_long_series_matches_recursion(spark):
    xs = np.random.default_rng(0).normal(size=700)
    df = _series(spark, xs).select("t", ewma("x", "k", "t", 15).alias("e"))
    got = np.array([r.e for r in sorted(df.collect(), key=lambda r: r.t)])
    y, a, ref = xs[0], 2 / 16, []
    for x in xs:
        y = (1 - a) * y + a * x if ref else x
        ref.append(y)
    assert np.allclose(got, ref, atol=1e-12)


def test_iqr_keeps_all(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,)], "v double")
    assert iqr_filter(df, ["v"]).count() == 4


def test_elapsed_minutes_over_midnight(spark):
    df = spark.createDataFrame([("2023-03-01 23:50:00", "2023-03-02 00:10:00")], "a string, b string").select(
        F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b"))
    assert df.select(duration_minutes("a", "b")).first()[0] == 20


def test_letters_only(spark):
    assert spark.range(1).select(letters_only(F.lit("Hi, 2U!"))).first()[0] == "hi   u "


def test_cliques_golden(spark):
    e = spark.createDataFrame([("A", "B"), ("B", "C"), ("A", "C"), ("C", "D")], "src string, dst string")
    assert sorted(list(r.members) for r in maximal_cliques(e).collect()) == [["A", "B", "C"], ["C", "D"]]


def test_normal_mle_and_weighted_dot(spark):
    df = spark.createDataFrame([(float(x),) for x in [2, 4, 4, 4, 5, 5, 7, 9]], "x double")
    r = stats.normal_mle(df, "x").first()
    assert r["mean"] == 5.0 and abs(r.sigma - 2.0) < 1e-12
    w = [1, 2, 1, 2, 1, 4, 4, 2, 1, 1, 4, 4]
    v = spark.createDataFrame([(1.0, 1.0, float(x)) for x in w], "u double, v double, w double")
    assert stats.weighted_dot(v, "u", "v", "w").first()[0] == 27


def test_classification_report_golden(spark):
    rows = [(0, 0)] * 97 + [(0, 1)] * 14 + [(1, 0)] * 18 + [(1, 1)] * 44
    df = spark.createDataFrame(rows, "y int, p int")
    rep = {r["class"]: r for r in evaluate.classification_report(df, "y", "p", [0, 1]).collect()}
    assert abs(rep[1].accuracy - 0.815029) < 1e-6
    assert abs(rep[1].precision - 0.758621) < 1e-6 and abs(rep[1].recall - 0.709677) < 1e-6


def test_cleaning_helpers(spark):
    df = spark.createDataFrame([(1, "?", "a NULL b"), (2, None, "ok"), (3, "x", None)], "id int, v string, t string")
    filled = clean.fill_missing(df, ["v"], "missing", sentinels=["?"]).orderBy("id").collect()
    assert [r.v for r in filled] == ["missing", "missing", "x"]
    assert sorted(r.id for r in clean.drop_marked_rows(df, ["t"], "NULL").collect()) == [2, 3]
    assert clean.drop_nulls(df).count() == 1 and clean.drop_nulls(df, min_non_null=3).count() == 1
    renamed = clean.rename_columns(spark.createDataFrame([(1,)], "`Rented Bike Count` int"), style="snake")
    assert renamed.columns == ["rented_bike_count"]


def test_feature_helpers(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 3.0), ("c", 5.0)], "g string, x double")
    oh = features.one_hot(df, ["g"]).columns
    assert oh == ["g", "x", "g_b", "g_c"]
    assert [r.g for r in features.label_encode(df, ["g"]).orderBy("x").collect()] == [0, 1, 2]
    assert [r.x for r in features.minmax_scale(df, "x", 10, 50).orderBy("x").collect()] == [10, 30, 50]
    unit = df.select(*features.l2_normalize(["x"])).collect()
    assert all(abs(r.x - 1) < 1e-12 for r in unit)


def test_ranking_helpers(spark):
    df = spark.createDataFrame([("m1", "x", 3), ("m1", "y", 3), ("m2", "z", 1)], "g string, i string, v int")
    assert ranking.argmax_with_ties(df, "v").count() == 2
    assert {r.g: r.i for r in ranking.favourite_per_group(df, "g", "i", "v").collect()} == {"m1": "x", "m2": "z"}
    assert ranking.set_difference(df.select("g"), df.where("v = 1").select("g")).count() == 1


def test_trend_and_text(spark):
    df = spark.createDataFrame([("s", 0.0, 1.0), ("s", 1.0, 3.0), ("s", 2.0, 5.0)], "k string, x double, y double")
    r = stats.least_squares_trend(df, "x", "y", ["k"], horizon=1).first()
    assert (r.slope, r.intercept, r.forecast) == (2.0, 1.0, 7.0)
    t = spark.range(1).select(text_lengths(F.lit("a bb  c")).alias("t")).first().t
    assert (t.chars, t.words) == (7, 3)
    assert spark.range(1).select(parse_date(F.lit("31/12/2019"), "dd/MM/yyyy")).first()[0].isoformat() == "2019-12-31"
    assert spark.range(1).select(row_sum([F.lit(1), F.lit(None).cast("int"), F.lit(2)])).first()[0] == 3


def test_cluster_agreement(spark):
    df = spark.createDataFrame([(0, 1), (0, 1), (0, 2), (1, 3)], "a int, b int")
    got = {r.a: (r.match, r.agreement) for r in evaluate.cluster_agreement(df, "a", "b").collect()}
    assert got[0] == (1, pytest.approx(2 / 3)) and got[1] == (3, 1.0)


def test_positions_in_groups_match_row_number(spark):
    from pyspark.sql import Window

    rng = np.random.default_rng(3)
    rows = [("hot", float(v)) for v in rng.permutation(3000)] + [("cold", float(v)) for v in rng.permutation(40)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = ranking.positions_in_groups(df, "g", "v", "pos", buckets=16)
    ref = df.withColumn("ref", F.row_number().over(Window.partitionBy("g").orderBy("v")))
    j = got.join(ref, ["g", "v"])
    assert j.count() == 3040 and j.where(F.col("pos") != F.col("ref")).count() == 0


def test_sequential_anova_matches_numpy(spark):
    rng = np.random.default_rng(5)
    x1, x2 = rng.normal(size=200), rng.normal(size=200)
    y = 1 + 2 * x1 + 0.5 * x1 * x2 + rng.normal(size=200)
    df = spark.createDataFrame([(float(a), float(b), float(a * b), float(c)) for a, b, c in zip(x1, x2, y)],
                               "x1 double, x2 double, x12 double, y double")
    got = stats.anova_sequential(spark, df, "y", ["x1", "x2", "x12"]).toPandas().set_index("term")

    def rss(cols):
        X = np.column_stack([np.ones(200)] + cols)
        r = y - X @ np.linalg.lstsq(X, y, rcond=None)[0]
        return r @ r

    seq = [rss([]), rss([x1]), rss([x1, x2]), rss([x1, x2, x1 * x2])]
    assert np.allclose(got.loc[["x1", "x2", "x12"], "sum_sq"], -np.diff(seq), rtol=1e-8)
    assert abs(got.loc["residual", "sum_sq"] - seq[-1]) < 1e-8
    assert got.loc["x1", "p_value"] < 1e-10


def test_binarize_cube_and_flatten(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id int, y string")
    assert features.label_binarize(df, "y").columns == ["id", "y", "is_a", "is_b", "is_c"]
    two = spark.createDataFrame([(1, "x"), (2, "y")], "id int, y string")
    assert features.label_binarize(two, "y").columns == ["id", "y", "is_y"]
    cube = spark.createDataFrame([(0, [[1.0, 2.0], [3.0, 4.0]], [5, 6])], "r int, s array<array<double>>, l array<int>")
    px = features.cube_to_pixels(cube, "r", "s", "l").orderBy("col").collect()
    assert [(p.col, list(p.spectrum), p.label) for p in px] == [(0, [1.0, 2.0], 5), (1, [3.0, 4.0], 6)]
    img = spark.createDataFrame([(7, [[[1.0, 2.0], [3.0, 4.0]]], (True,))],
                                "id int, t array<array<array<double>>>, a struct<smiling: boolean>")
    row = features.flatten_samples(img, "t", "a", "smiling").first()
    assert list(row.features) == [1.0, 2.0, 3.0, 4.0] and row.label == 1


def test_hash_mod_matches_python_md5(spark):
    import hashlib

    from spindle.functions.columns import hash_mod

    ids = list(range(-5, 300)) + [10**15 + 7]
    df = spark.createDataFrame([(i,) for i in ids], "id long")
    for m in (4, 5, 20, 97):
        got = {r.id: r.h for r in df.select("id", hash_mod("id", m).alias("h")).collect()}
        assert all(got[i] == int(hashlib.md5(str(i).encode()).hexdigest(), 16) % m for i in ids)
