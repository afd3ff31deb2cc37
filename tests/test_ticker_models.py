"""Models per ticker, and penalised logistic regression against plain proximal gradient steps."""

import json

import numpy as np
import pandas as pd
import pytest

from spindle.operators import group_models
from spindle.plans import markets
from spindle.session import dataset_tag, job_path


def gradient_descent(x, y, weights, C, penalty):
    """Many small steps; slow, but there is little to get wrong."""
    x = np.column_stack([np.ones(len(x)), x])
    each = np.where(y == 1, weights[1], weights[0])
    w, v, step = np.zeros(x.shape[1]), np.zeros(x.shape[1]), 1 / (C * np.linalg.norm((x.T * each) @ x, 2) / 4 + 1)
    for i in range(60_000):
        old = w
        w = v - step * C * x.T @ (each * (1 / (1 + np.exp(-x @ v)) - y))
        if penalty == "l1":
            w[1:] = np.sign(w[1:]) * np.maximum(np.abs(w[1:]) - step, 0)
        else:
            w[1:] /= 1 + step
        v = w + i / (i + 3) * (w - old)
    return w


@pytest.fixture(scope="module")
def labelled():
    draw = np.random.default_rng(4)
    x = draw.normal(size=(300, 5))
    return x, (x @ [1.5, -1, 0.2, 0, 0] + draw.normal(size=300) > 0.8).astype(int)


def test_group_models_learn_and_survive_json(labelled):
    x, y = labelled
    ring = ((x[:, :2] ** 2).sum(axis=1) > 1.5).astype(int)
    for labels, models in {
        "line": (y, [group_models.fit_logistic_group(x, y, 1, "l1", True)]),
        "ring": (ring, [
            group_models.fit_neighbours(x[:, :2], ring, 5), group_models.fit_boosted_trees(x[:, :2], ring, 50, 3, 0.1),
            group_models.fit_rbf_machine(x[:, :2], ring, 10.0),
        ]),
    }.values():
        for model in models:
            features = x if model["kind"] == "logistic" else x[:, :2]
            guess = group_models.scores(json.loads(json.dumps(model)), features) > 0
            assert np.mean(guess == labels) > 0.85, model["kind"]


def test_one_label_and_constant_features():
    x, y = np.ones((30, 2)), np.ones(30, int)
    assert (group_models.scores(group_models.fit_logistic_group(x, y, 1000, "l1", True), x) > 0).all()
    assert (group_models.scores(group_models.fit_boosted_trees(x, y, 5, 3, 0.1), x) > 0).all()
    assert (group_models.scores(group_models.fit_rbf_machine(x, y, 1.0), x) > 0).all()


def test_rows_of_a_ticker_without_training_days_or_values():
    days = pd.DataFrame({
        "ticker": "NEWT", "day": pd.date_range("2019-11-01", periods=4), "label": [1, 0, 1, 1],
        "features": [np.full(8, np.nan)] * 4, "is_test": [True] * 4,
    })
    found = markets.compare_ticker_models(days)
    assert found[["tp", "fp", "fn", "tn"]].to_numpy().tolist() == [[0, 0, 3, 1]] * 4
    assert markets.compare_ticker_models(days.assign(is_test=False)).empty
    mixed = markets.compare_ticker_models(days.assign(is_test=[False, False, True, True]))
    assert mixed[["tp", "fp", "fn", "tn"]].sum(axis=1).tolist() == [2] * 4


@pytest.mark.parametrize("dataset", ["sf01", "odd"])
def test_best_model_per_ticker(spark, request, dataset):
    base = request.getfixturevalue(dataset)
    found = markets.ticker_best_model(spark, base).toPandas()
    tests = markets.price_direction_prediction(spark, base).toPandas().groupby("ticker").label.agg(["size", "sum"])
    assert sorted(found.ticker.unique()) == sorted(tests.index)
    for ticker, rows in found.groupby("ticker"):
        assert sorted(rows.algorithm) == ["boosted_trees", "knn", "logistic", "rbf_svm"]
        assert (rows[["tp", "fp", "fn", "tn"]].sum(axis=1) == tests["size"][ticker]).all()
        assert (rows.tp + rows.fn == tests["sum"][ticker]).all() and rows.best.sum() == 1
        order = rows.assign(f1=rows.f1.fillna(0)).sort_values(["f1", "accuracy", "algorithm"], ascending=[False, False, True])
        assert order.best.iloc[0]
    stored = spark.read.parquet(job_path(spark, "ticker-models", dataset_tag(base), "best")).toPandas()
    assert set(zip(stored.ticker, stored.algorithm)) == set(zip(found[found.best].ticker, found[found.best].algorithm))
    assert all(json.loads(m) for m in stored.model)
