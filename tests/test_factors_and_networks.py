"""Factor models, comparable series, the ferry network and cleaned sentences."""

import datetime as dt
from statistics import NormalDist

import numpy as np
import pytest

from spindle.operators import stats
from spindle.plans import  taxi, transit
from spindle.session import dataset_tag, job_path


def test_factor_model_with_interaction_and_very_different_units(spark):
    draw = np.random.default_rng(5)
    a, b, c = draw.normal(0, 1e6, 300), draw.normal(50, 20, 300), draw.normal(0, 1e-3, 300)
    y = 3 + 2e-6 * a + 0.1 * b + 1e-7 * a * b + 500 * c + draw.normal(0, 1, 300)
    rows = [tuple(map(float, r)) for r in zip(a, b, c, y)] + [(None, 1.0, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double, y double")
    found = {r["term"]: r for r in stats.factor_model(spark, df, "y", ["a", "b", "a:b", "c"]).collect()}
    x = np.column_stack([np.ones(300), a, b, a * b, c])
    scale = np.abs(x).max(axis=0)

    def left(k):
        beta = np.linalg.lstsq(x[:, :k] / scale[:k], y, rcond=None)[0]
        return beta / scale[:k], float(((y - x[:, :k] / scale[:k] @ beta) ** 2).sum())

    terms = ["intercept", "a", "b", "a:b", "c"]
    assert [found[t]["coef"] for t in terms] == pytest.approx(left(5)[0].tolist(), rel=1e-6)
    assert [found[t]["sum_sq"] for t in terms[1:]] == pytest.approx([left(k)[1] - left(k + 1)[1] for k in range(1, 5)], rel=1e-6, abs=1e-6)
    assert found["residual"]["df"] == 295 and found["residual"]["n"] == 300 and found["intercept"]["df"] is None
    few = stats.factor_model(spark, df.limit(0), "y", ["a", "a:b"]).collect()
    assert [r["coef"] for r in few] == [None] * 4 and few[0]["n"] == 0


def test_edges_join_neighbours_once_per_route(spark):
    routes = [("P - Q-R", "1.000"), ("R-Q-P-Q", "10"), ("P--P-S", "5"), ("T", "7"), ("P-Q", None), (None, "3")]
    table = spark.createDataFrame([(2020, *r) for r in routes], transit.ROUTE_SCHEMA)
    assert {tuple(r) for r in transit.stop_edges(table).collect()} == {("P", "Q", 2, 1010), ("Q", "R", 2, 1010), ("P", "S", 1, 5)}


def test_stored_stops_are_those_of_the_station_totals(spark, sf001):
    edges = transit.ferry_stop_network(spark, sf001)
    stops = spark.read.parquet(job_path(spark, "ferry-network", dataset_tag(sf001), "stops"))
    totals = transit.ferry_station_totals(spark, sf001)
    assert sorted(map(tuple, stops.collect()), key=str) == sorted(map(tuple, totals.select("station", "latitude", "longitude").collect()), key=str)
    ends = edges.select("stop_a").union(edges.select("stop_b")).distinct()
    assert edges.count() > 0 and ends.subtract(stops.select("stop")).count() == 0


def test_residual_quantiles_rise_together(spark, sf001):
    found = taxi.rental_residual_quantiles(spark, sf001).toPandas().sort_values(["sample_quantile", "rental_id"])
    assert found.rental_id.is_unique and len(found) > 1000
    assert found.sample_quantile.mean() == pytest.approx(0, abs=1e-9) and found.sample_quantile.std(ddof=0) == pytest.approx(1)
    n = len(found)
    assert found.theoretical_quantile.tolist() == pytest.approx([NormalDist().inv_cdf(i / (n + 1)) for i in range(1, n + 1)])
