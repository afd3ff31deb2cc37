"""Post sentiment and price jobs against DuckDB SQL and NumPy."""

import numpy as np
import pytest

from spindle.functions import distributions as D
from spindle.plans import markets as m
from tests.helpers import assert_same_rows, duck

CASES = [
    (m.post_sentiment_scores, m.POST_SENTIMENT_SCORES_SQL),
    (m.daily_ticker_sentiment, m.DAILY_TICKER_SENTIMENT_SQL),
    (m.sentiment_price_features, m.SENTIMENT_PRICE_FEATURES_SQL),
    (m.ticker_log_returns, m.TICKER_LOG_RETURNS_SQL),
    (m.closed_higher_labels, m.CLOSED_HIGHER_LABELS_SQL),
    (m.aligned_closes, m.ALIGNED_CLOSES_SQL),
    (m.return_correlation_matrix, m.RETURN_CORRELATION_MATRIX_SQL),
    (m.best_gain_run, m.BEST_GAIN_RUN_SQL),
    (m.close_backtest_blocks, m.CLOSE_BACKTEST_BLOCKS_SQL),
    (m.post_text_cleaning, m.POST_TEXT_CLEANING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("dataset", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, dataset, job, sql):
    base = request.getfixturevalue(dataset)
    assert_same_rows(job(spark, base).toPandas(), duck(base, sql), digits=8)


def test_posts_per_hour_batch_form(spark, sf01):
    from spindle.sources.tables import read_table

    got = m.posts_per_ticker_hour(read_table(spark, sf01, "posts"), read_table(spark, sf01, "post_tickers"))
    assert_same_rows(got.toPandas(), duck(sf01, m.POSTS_PER_TICKER_HOUR_SQL))


def test_t_distribution_helpers():
    assert abs(float(D.t_quantile(0.975, 10)) - 2.228138852) < 1e-6
    assert abs(float(D.t_quantile(0.975, 1)) - 12.70620474) < 1e-5
    assert abs(float(D.t_two_sided_p(2.228138852, 10)) - 0.05) < 1e-8


def test_normal_fit_matches_numpy(spark, sf01):
    fit = m.return_normal_fit(spark, sf01).toPandas().set_index("ticker")
    r = m.ticker_log_returns(spark, sf01).toPandas().dropna()
    for t, g in r.groupby("ticker"):
        x = g.log_return.to_numpy()
        n, mu, sig = len(x), x.mean(), x.std()
        nll = np.sum(0.5 * np.log(2 * np.pi * sig**2) + (x - mu) ** 2 / (2 * sig**2))
        half = float(D.t_quantile(0.975, n - 1)) * x.std(ddof=1) / np.sqrt(n)
        row = fit.loc[t]
        assert np.allclose([row.n, row["mean"], row.sigma, row.nll, row.ci_low, row.ci_high],
                           [n, mu, sig, nll, mu - half, mu + half], rtol=1e-7)


def test_close_on_opens_matches_numpy(spark, sf01):
    fit = m.close_on_opens_ols(spark, sf01).toPandas().set_index("term")
    w = duck(sf01, m.ALIGNED_CLOSES_SQL.replace("close END", "open END").replace("QXRA, max(CASE WHEN ticker = 'QXRA' THEN open", "QXRA, max(CASE WHEN ticker = 'QXRA' THEN close"))
    px = duck(sf01, "SELECT ticker, trade_date, open, close FROM ticker_prices")
    wide_open = px.pivot(index="trade_date", columns="ticker", values="open")
    wide_close = px.pivot(index="trade_date", columns="ticker", values="close")
    d = wide_open[["VLNQ", "KOVA", "ZEPHR", "MIRTO"]].assign(y=wide_close["QXRA"]).dropna()
    X = np.column_stack([np.ones(len(d)), d[["VLNQ", "KOVA", "ZEPHR", "MIRTO"]].to_numpy()])
    beta, res, *_ = np.linalg.lstsq(X, d.y.to_numpy(), rcond=None)
    assert np.allclose(fit.loc[["intercept", "VLNQ", "KOVA", "ZEPHR", "MIRTO"], "coef"], beta, rtol=1e-6)
    resid = d.y.to_numpy() - X @ beta
    r2 = 1 - resid @ resid / np.sum((d.y - d.y.mean()) ** 2)
    assert abs(fit["r_squared"].iloc[0] - r2) < 1e-9
    assert int(fit["n"].iloc[0]) == len(d)
    assert w is not None


def test_approx_writers_within_tolerance(spark, sf01):
    got = m.approx_daily_writers(spark, sf01).toPandas()
    exact = duck(sf01, m.APPROX_DAILY_WRITERS_EXACT_SQL)
    got["day"] = got["day"].astype(str)
    exact["day"] = exact["day"].astype(str).str[:10]
    j = got.merge(exact, on=["ticker", "day"], suffixes=("", "_x"))
    assert len(j) == len(got) == len(exact)
    assert (j.posts == j.posts_x).all()
    assert ((j.writers - j.writers_x).abs() <= (0.05 * j.writers_x).clip(lower=1)).all()


def test_direction_prediction_laws(spark, sf01):
    got = m.price_direction_prediction(spark, sf01).toPandas()
    assert got.prediction.isin([0, 1]).all()
    assert (got.day.astype(str) >= "2019-10-01").all()
