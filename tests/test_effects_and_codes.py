"""Indicator effects, lead and lag of sentiment, text codes and year panels; small tables are made up."""

import numpy as np
import pandas as pd
import pytest

from spindle.operators.features import label_encode, value_codes
from spindle.plans import markets
from tests.helpers import duck


def test_effects_equal_a_dense_ridge(spark, sf001):
    found = markets.post_reach_effects(spark, sf001).toPandas()
    posts = markets.distinct_posts(spark, sf001).toPandas()
    links = markets.ticker_links(spark, sf001).toPandas()
    known = set(posts.tweet_id)
    names = [("writer", w) for w in posts.writer.unique()] + [("hour", str(h)) for h in range(24)] + [("ticker", t) for t in links.ticker.unique()]
    at = {n: i for i, n in enumerate(names)}
    row = {t: i for i, t in enumerate(posts.tweet_id)}
    x = np.zeros((len(posts), len(names)))
    for r in posts.itertuples():
        x[row[r.tweet_id], at["writer", r.writer]] = 1
        x[row[r.tweet_id], at["hour", str(r.post_date // 3600 % 24)]] = 1
    for r in links[links.tweet_id.isin(known)].itertuples():
        x[row[r.tweet_id], at["ticker", r.ticker]] = 1
    y = (posts.comment_num + posts.retweet_num + posts.like_num).to_numpy(float)
    z = np.column_stack([np.ones(len(x)), x])
    penalty = np.eye(z.shape[1])
    penalty[0, 0] = 0
    effect = np.linalg.solve(z.T @ z + penalty, z.T @ y)[1:]
    expected = {n: (x[:, i].sum(), effect[i]) for n, i in at.items() if x[:, i].any()}
    got = {(r.kind, r.value): (r.posts, r.effect) for r in found.itertuples()}
    assert got.keys() == expected.keys()
    assert np.allclose([got[n] for n in got], [expected[n] for n in got], atol=1e-4)
    assert abs(found[found.kind == "writer"].effect.sum()) < 1e-3 and abs(found[found.kind == "hour"].effect.sum()) < 1e-3


def test_lead_and_lag_equal_pandas(spark, sf01):
    found = markets.sentiment_return_lead_lag(spark, sf01).toPandas().set_index(["ticker", "lag"]).sort_index()
    prices = duck(sf01, "SELECT DISTINCT ticker, trade_date AS day, close FROM ticker_prices ORDER BY ticker, day")
    daily = markets.daily_ticker_sentiment(spark, sf01).toPandas()
    assert len(found) == 11 * prices.ticker.nunique()
    for ticker, px in prices.groupby("ticker"):
        days = pd.to_datetime(px.day).to_numpy()
        returns = np.log(px.close.to_numpy() / np.roll(px.close.to_numpy(), 1))
        returns[0] = np.nan
        own = daily[daily.ticker == ticker]
        when = pd.to_datetime(own.day).to_numpy()
        inside = (when >= days[0]) & (when <= days[-1])
        place = np.searchsorted(days, when[inside])
        total = np.bincount(place, own.s_compound[inside], len(days))
        count = np.bincount(place, own.posts[inside], len(days))
        mood = np.where(count > 0, total / np.maximum(count, 1), np.nan)
        for lag in range(-5, 6):
            later = np.full(len(days), np.nan)
            if lag >= 0:
                later[: len(days) - lag] = returns[lag:]
            else:
                later[-lag:] = returns[:lag]
            both = ~np.isnan(mood) & ~np.isnan(later)
            row = found.loc[(ticker, lag)]
            assert row.pairs == both.sum()
            assert row.correlation == pytest.approx(np.corrcoef(mood[both], later[both])[0, 1], abs=1e-9) and 0 <= row.p_value <= 1


def test_codes_of_more_values_than_a_plan_could_hold(spark):
    rows = spark.range(25_000).selectExpr("cast(id as string) AS a", "if(id % 7 = 0, null, concat('é', id % 3)) AS b").repartition(5)
    codes = {(r.column, r.value): r.code for r in value_codes(rows, ["a", "b"]).collect()}
    assert codes == {("a", v): i for i, v in enumerate(sorted(map(str, range(25_000))))} | {("b", f"é{i}"): i for i in range(3)}
    coded = label_encode(rows, ["a", "b"])
    assert coded.columns == ["a", "b"] and coded.select("a").distinct().count() == 25_000 and coded.where("b IS NULL").count() == 3572
    assert value_codes(rows.limit(0), ["a"]).count() == 0
