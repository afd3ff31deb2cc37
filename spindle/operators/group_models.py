"""Classifiers for the rows of one group, fitted with NumPy inside a grouped task.

For groups that stay small however many there are, such as the trading days of a
ticker. Labels are 0 and 1, features have no missing values. A fitted model is a
dictionary that JSON can hold, and ``scores`` gives positive values for label 1.
"""

from __future__ import annotations

import numpy as np

from spindle.operators.models import LogisticPath

#: Rows compared with all training rows at a time.
BLOCK = 256


def fit_logistic_group(x: np.ndarray, y: np.ndarray, C: float, penalty: str, balanced: bool) -> dict:
    """Penalised logistic regression; ``balanced`` gives both labels the same total weight."""
    ones = np.column_stack([np.ones(len(x)), x])
    path = LogisticPath(ones.shape[1], penalty, C)
    weights = label_weights(np.bincount(y, minlength=2)) if balanced else (1.0, 1.0)
    for _ in range(100):
        path.advance(*logistic_sums(ones, y, path.at, weights))
        if path.done:
            break
    return {"kind": "logistic", "coefficients": path.at.tolist()}


def label_weights(counts) -> tuple[float, float]:
    """Weights that give labels 0 and 1 half of the total each."""
    return tuple(float(sum(counts) / (2 * n)) if n else 1.0 for n in counts)


def logistic_sums(x: np.ndarray, y: np.ndarray, w: np.ndarray, weights: tuple[float, float]) -> tuple[float, np.ndarray, np.ndarray]:
    """Log-loss, its gradient and Hessian at ``w``; the first column of ``x`` is 1."""
    z = x @ w
    p = 0.5 * (1.0 + np.tanh(0.5 * z))
    each = np.where(y == 1, weights[1], weights[0])
    return float(each @ (np.logaddexp(0.0, z) - y * z)), x.T @ (each * (p - y)), (x.T * (each * p * (1.0 - p))) @ x


def fit_neighbours(x: np.ndarray, y: np.ndarray, k: int) -> dict:
    return {"kind": "neighbours", "rows": x.tolist(), "labels": y.tolist(), "k": k}


def fit_boosted_trees(x: np.ndarray, y: np.ndarray, rounds: int, depth: int, rate: float, bins: int = 32) -> dict:
    """Gradient boosting of full trees on log-loss; features are cut at quantiles."""
    edges = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    codes = np.column_stack([np.searchsorted(edges[:, j], x[:, j]) for j in range(x.shape[1])])
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    score, trees, width = np.full(len(y), start), [], x.shape[1]
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-score))
        slope, curve = p - y, p * (1 - p)
        node, splits = np.zeros(len(y), int), []
        for level in range(depth):
            place = ((node[:, None] * width + np.arange(width)) * bins + codes).ravel()
            left_g, left_h = (
                np.bincount(place, np.repeat(v, width), (1 << level) * width * bins).reshape(-1, width, bins).cumsum(axis=2)
                for v in (slope, curve)
            )
            all_g, all_h = left_g[:, :, -1:], left_h[:, :, -1:]
            gain = left_g**2 / (left_h + 1) + (all_g - left_g) ** 2 / (all_h - left_h + 1)
            best = gain[:, :, :-1].reshape(1 << level, -1).argmax(axis=1)
            feature, cut = best // (bins - 1), best % (bins - 1)
            splits.append([feature.tolist(), edges[cut, feature].tolist()])
            node = 2 * node + (codes[np.arange(len(y)), feature[node]] > cut[node])
        leaves = -rate * np.bincount(node, slope, 1 << depth) / (np.bincount(node, curve, 1 << depth) + 1)
        score = score + leaves[node]
        trees.append({"splits": splits, "leaves": leaves.tolist()})
    return {"kind": "boosted_trees", "start": start, "trees": trees}


def fit_rbf_machine(x: np.ndarray, y: np.ndarray, C: float, waves: int = 256, seed: int = 7) -> dict:
    """Least-squares support vector machine; random Fourier features stand for the RBF kernel."""
    draw = np.random.default_rng(seed)
    gamma = 1.0 / (x.shape[1] * max(float(x.var()), 1e-12))
    model = {
        "kind": "rbf_machine", "waves": draw.normal(0.0, np.sqrt(2 * gamma), (x.shape[1], waves)).tolist(),
        "shifts": draw.uniform(0.0, 2 * np.pi, waves).tolist(),
    }
    z = _waves(model, x)
    penalty = np.eye(waves + 1) / C
    penalty[-1, -1] = 1e-9
    return model | {"coefficients": np.linalg.solve(z.T @ z + penalty, z.T @ (2.0 * y - 1.0)).tolist()}


def _waves(model: dict, x: np.ndarray) -> np.ndarray:
    z = np.cos(x @ np.array(model["waves"]) + np.array(model["shifts"])) * np.sqrt(2 / len(model["shifts"]))
    return np.column_stack([z, np.ones(len(x))])


def scores(model: dict, x: np.ndarray) -> np.ndarray:
    """Positive for label 1; a tie of neighbours' votes is label 0."""
    if model["kind"] == "logistic":
        return model["coefficients"][0] + x @ np.array(model["coefficients"][1:])
    if model["kind"] == "rbf_machine":
        return _waves(model, x) @ np.array(model["coefficients"])
    if model["kind"] == "neighbours":
        rows, labels, out = np.array(model["rows"]), np.array(model["labels"]), []
        for first in range(0, len(x), BLOCK):
            far = ((x[first : first + BLOCK, None, :] - rows[None]) ** 2).sum(axis=2)
            out.append(labels[np.argsort(far, axis=1, kind="stable")[:, : model["k"]]].mean(axis=1) - 0.5)
        return np.concatenate(out) if out else np.zeros(0)
    total = np.full(len(x), model["start"])
    for tree in model["trees"]:
        node = np.zeros(len(x), int)
        for feature, cut in tree["splits"]:
            node = 2 * node + (x[np.arange(len(x)), np.array(feature)[node]] > np.array(cut)[node])
        total += np.array(tree["leaves"])[node]
    return total
