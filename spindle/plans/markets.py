"""Social posts about listed companies, their sentiment, and daily prices.

Posts are scored once (lexicon sentiment over whole bodies), aggregated per
ticker and day, and only then joined to the (small, daily) price table, so
price rows are never joined to individual posts.
"""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spindle.functions.columns import closed_higher, utc_day, utc_hour_start
from spindle.operators import group_models
from spindle.operators.clean import recode_values
from spindle.operators.effects import indicator_effects
from spindle.operators.stats import group_pairs, ols, pearson, t_quantile_udf, t_two_sided_p_udf
from spindle.operators.text import LETTER_RUNS, letters_only, lexicon_scores, tokens, without_stopwords
from spindle.operators.timeseries import (
    chronological_blocks,
    ewma,
    lead_value,
    log_return,
    max_sum_segment,
    rolling_mean,
)
from spindle.session import dataset_tag, job_path
from spindle.sources.sinks import write_table
from spindle.sources.tables import read_table, spread

# Word valences of the sentiment lexicon (word: valence).
SENTIMENT_LEXICON = {
    "great": 3.1, "strong": 2.3, "love": 3.2, "win": 2.8, "up": 1.0, "buy": 1.2,
    "bad": -2.5, "weak": -1.9, "loss": -2.1, "crash": -2.9, "down": -1.0, "sell": -1.2,
}
# Share classes reported under their main ticker.
TICKER_ALIASES = {"KOVAX": "KOVA"}
# Stop words removed from cleaned post tokens.
POST_STOPWORDS = ["a", "an", "the", "and", "or", "is", "to", "of", "in", "on", "it"]
# Tickers in the order their columns are laid out side by side.
TICKERS = ["QXRA", "VLNQ", "KOVA", "ZEPHR", "MIRTO"]
SCORES = ["neg", "neu", "pos", "compound"]


def distinct_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts with repeated deliveries removed (rows equal in tweet_id are copies)."""
    return read_table(spark, base_dir, "posts").dropDuplicates(["tweet_id"])


def scored_distinct_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct posts with their sentiment.

    Bodies are scored before the repeats are dropped: the scoring is the
    CPU-heavy step and runs spread over all task slots right after the scan,
    while the de-duplicating shuffle that follows is small. Repeats are exact
    copies, so they get the same scores.
    """
    return score_posts(spread(read_table(spark, base_dir, "posts"))).dropDuplicates(["tweet_id"])


def ticker_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (tweet_id, ticker) links with share classes merged."""
    links = read_table(spark, base_dir, "post_tickers")
    return links.select("tweet_id", recode_values("ticker_symbol", TICKER_ALIASES).alias("ticker")).distinct()


def score_posts(posts: DataFrame, text: str = "body") -> DataFrame:
    """Add struct column ``sentiment`` (neg, neu, pos, compound) to posts."""
    return posts.withColumn("sentiment", lexicon_scores(tokens(text, LETTER_RUNS), SENTIMENT_LEXICON))


def post_sentiment_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lexicon sentiment of each distinct post."""
    scored = scored_distinct_posts(spark, base_dir)
    return scored.select("tweet_id", *[F.col(f"sentiment.{s}").alias(s) for s in SCORES])


def daily_ticker_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Engagement-weighted daily sentiment sums and means per ticker."""
    posts = scored_distinct_posts(spark, base_dir).select(
        "tweet_id",
        utc_day("post_date").alias("day"),
        (1 + F.col("comment_num") + F.col("retweet_num") + F.col("like_num")).alias("engagement"),
        "sentiment",
    )
    joined = ticker_links(spark, base_dir).join(posts, "tweet_id")
    weighted = [(F.col(f"sentiment.{s}") * F.col("engagement")).alias(f"w_{s}") for s in SCORES]
    aggs = [F.count(F.lit(1)).alias("posts")]
    for s in SCORES:
        aggs += [F.sum(f"w_{s}").alias(f"s_{s}"), F.avg(f"w_{s}").alias(f"m_{s}")]
    return joined.select("ticker", "day", *weighted).groupBy("ticker", "day").agg(*aggs)


def prices(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ticker_prices").dropDuplicates(["ticker", "trade_date"])


def sentiment_price_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily sentiment on trading days with 5-row mean, 5/15-span EWMA and their difference.

    macd is slow minus fast (ewm15 - ewm5), the sign used by the source analysis.
    """
    daily = daily_ticker_sentiment(spark, base_dir)
    px = prices(spark, base_dir).select("ticker", F.col("trade_date").alias("day"), "close", "open")
    joined = daily.join(px, ["ticker", "day"])
    out = joined.select(
        "ticker", "day", "close", "open", "posts", "m_compound",
        rolling_mean("m_compound", "ticker", "day", 5).alias("sma5"),
        ewma("m_compound", "ticker", "day", 5).alias("ewm5"),
        ewma("m_compound", "ticker", "day", 15).alias("ewm15"),
    ).withColumn("macd", F.col("ewm15") - F.col("ewm5"))
    return out.select("ticker", "day", "close", "posts", "m_compound", "sma5", "ewm5", "ewm15", "macd")


DIRECTION_FEATURES = ["close", "posts", "m_compound", "sma5", "ewm5", "ewm15", "macd", "up"]
#: First day of the test rows of price directions.
TEST_START = "2019-10-01"


def direction_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Features of a ticker's day, and as label whether its next session closes above its open.

    The next session is the next row of the price table, with or without posts.
    """
    feats = sentiment_price_features(spark, base_dir)
    px = prices(spark, base_dir).select("ticker", F.col("trade_date").alias("day"), "open", "close")
    px = px.withColumn("up", F.coalesce(closed_higher("open", "close"), F.lit(0)))
    px = px.withColumn("label", lead_value("up", "ticker", "day")).where(F.col("label").isNotNull())
    rows = feats.drop("close").join(px, ["ticker", "day"]).where(F.col("sma5").isNotNull())
    return rows.select("ticker", "day", F.col("label").cast("int"), *[F.col(c).cast("double") for c in DIRECTION_FEATURES])


def price_direction_prediction(spark: SparkSession, base_dir: str, test_start: str = TEST_START) -> DataFrame:
    """Predict whether a ticker's next session closes above its open (time split)."""
    rows = direction_rows(spark, base_dir)
    train = rows.where(F.col("day") < F.lit(test_start).cast("date"))
    test = rows.where(F.col("day") >= F.lit(test_start).cast("date"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=DIRECTION_FEATURES, outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100),
    ])
    fitted = model.fit(train)
    scored = fitted.transform(test)
    return scored.select("ticker", "day", "label", F.col("prediction").cast("int").alias("prediction"))


#: Settings of the tuned logistic regression, in the order that decides between equals.
LOGISTIC_GRID = [
    {"penalty": penalty, "C": C, "balanced": balanced} for penalty in ("l1", "l2") for C in (1, 10, 100, 1000) for balanced in (False, True)
]
FOLDS = 5


#: How each algorithm is fitted, and its settings; without any they are tuned.
ALGORITHMS = {
    "logistic": (group_models.fit_logistic_group, None),
    "knn": (group_models.fit_neighbours, {"k": 20}),
    "boosted_trees": (group_models.fit_boosted_trees, {"rounds": 50, "depth": 3, "rate": 0.1}),
    "rbf_svm": (group_models.fit_rbf_machine, {"C": 1.0}),
}


def tune_logistic(x: np.ndarray, y: np.ndarray) -> dict:
    """The settings with the best accuracy over consecutive folds of the rows."""
    fold = np.arange(len(y)) * FOLDS // max(len(y), 1)
    right = np.zeros(len(LOGISTIC_GRID))
    for k in np.unique(fold):
        held = fold == k
        if held.all():
            break
        for i, settings in enumerate(LOGISTIC_GRID):
            model = group_models.fit_logistic_group(x[~held], y[~held], **settings)
            right[i] += np.sum((group_models.scores(model, x[held]) > 0) == y[held])
    return LOGISTIC_GRID[int(np.argmax(right))]


def compare_ticker_models(rows: pd.DataFrame) -> pd.DataFrame:
    """Confusion counts, settings and model of every algorithm for the days of one ticker.

    Features are scaled by the training rows; a missing one counts as their mean. Without
    training rows every prediction is 0.
    """
    rows = rows.sort_values("day")
    x, y, test = np.stack(rows["features"]).astype(float), rows["label"].to_numpy(), rows["is_test"].to_numpy()
    if not test.any():
        return pd.DataFrame(columns=["ticker", "algorithm", "tp", "fp", "fn", "tn", "settings", "model"])
    known = np.where(np.isfinite(x), x, np.nan)[~test]
    filled = np.isfinite(known).any(axis=0)
    mean, spread_ = np.zeros(x.shape[1]), np.ones(x.shape[1])
    mean[filled], spread_[filled] = np.nanmean(known[:, filled], axis=0), np.nanstd(known[:, filled], axis=0)
    x = np.nan_to_num((x - mean) / np.where(spread_ > 0, spread_, 1.0), posinf=0.0, neginf=0.0)
    out = []
    for algorithm, (fit, settings) in ALGORITHMS.items():
        model = None
        if (~test).any():
            settings = settings or tune_logistic(x[~test], y[~test])
            model = fit(x[~test], y[~test], **settings)
        guess = group_models.scores(model, x[test]) > 0 if model else np.zeros(test.sum(), bool)
        truth = y[test] == 1
        model = model and model | {"features": DIRECTION_FEATURES, "mean": mean.tolist(), "deviation": spread_.tolist()}
        counts = [int(np.sum(c)) for c in (guess & truth, guess & ~truth, ~guess & truth, ~guess & ~truth)]
        out.append((rows["ticker"].iloc[0], algorithm, *counts, json.dumps(settings), json.dumps(model)))
    return pd.DataFrame(out, columns=["ticker", "algorithm", "tp", "fp", "fn", "tn", "settings", "model"])


MODEL_COUNTS = "ticker string, algorithm string, tp bigint, fp bigint, fn bigint, tn bigint"


def ticker_best_model(spark: SparkSession, base_dir: str, test_start: str = TEST_START) -> DataFrame:
    """Four classifiers of the next session's direction per ticker, the best one marked.

    A ticker has one row for each trading day, so all its folds and settings are fitted
    in one task, and tickers in parallel. The best model of each ticker, its settings and
    the scaling of its features are stored as JSON.
    """
    rows = direction_rows(spark, base_dir).select(
        "ticker", "day", "label", F.array(*DIRECTION_FEATURES).alias("features"),
        (F.col("day") >= F.lit(test_start).cast("date")).alias("is_test"),
    )
    schema = f"{MODEL_COUNTS}, settings string, model string"
    folder = job_path(spark, "ticker-models", dataset_tag(base_dir))
    write_table(rows.groupBy("ticker").applyInPandas(compare_ticker_models, schema), f"{folder}/compared")
    compared = spark.read.schema(schema).parquet(f"{folder}/compared")

    def ratio(top, bottom):
        return F.when(bottom > 0, top / bottom)

    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    measured = compared.withColumns({
        "accuracy": ratio(tp + tn, tp + fp + fn + tn), "precision": ratio(tp, tp + fp), "recall": ratio(tp, tp + fn),
        "f1": ratio(2 * tp, 2 * tp + fp + fn),
    })
    order = Window.partitionBy("ticker").orderBy(F.coalesce("f1", F.lit(0.0)).desc(), F.desc("accuracy"), "algorithm")
    ranked = measured.withColumn("best", F.row_number().over(order) == 1)
    write_table(ranked.where("best").select("ticker", "algorithm", "settings", "model"), f"{folder}/best")
    return ranked.drop("settings", "model")


def ticker_log_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily log return of close per ticker; the first row of each ticker is dropped."""
    px = prices(spark, base_dir).select("ticker", "trade_date", "close")
    out = px.withColumn("log_return", log_return("close", "ticker", "trade_date")).withColumn(
        "__i", F.row_number().over(Window.partitionBy("ticker").orderBy("trade_date"))
    )
    return out.where(F.col("__i") > 1).select("ticker", "trade_date", "close", "log_return")


def sentiment_return_lead_lag(spark: SparkSession, base_dir: str, lags: int = 5) -> DataFrame:
    """Correlation of a ticker's sentiment with its returns some sessions later or earlier.

    Posts count for the first session on or after their day. Sentiment and returns are
    one row per ticker and session before they meet, once for each lag. Undefined
    figures are null.
    """
    sessions = ticker_log_returns_by_session(spark, base_dir)
    posts = scored_distinct_posts(spark, base_dir).select(
        "tweet_id", utc_day("post_date").alias("day"),
        (F.col("sentiment.compound") * (1 + F.col("comment_num") + F.col("retweet_num") + F.col("like_num"))).alias("weighted"),
    )
    daily = ticker_links(spark, base_dir).join(posts, "tweet_id").groupBy("ticker", "day").agg(
        F.sum("weighted").alias("total"), F.count("weighted").alias("posts")
    )
    # Days and sessions in one timeline: every day looks ahead to the next session.
    timeline = daily.withColumn("place", F.lit(None).cast("int")).unionByName(
        sessions.select("ticker", "day", F.lit(None).cast("double").alias("total"), F.lit(None).cast("long").alias("posts"), "place")
    )
    ahead = Window.partitionBy("ticker").orderBy("day", F.col("place").isNotNull()).rowsBetween(0, Window.unboundedFollowing)
    span = Window.partitionBy("ticker")
    placed = timeline.select(
        "ticker", "day", "total", "posts", F.first("place", ignorenulls=True).over(ahead).alias("place"),
        F.min(F.when(F.col("place").isNotNull(), F.col("day"))).over(span).alias("first_day"),
    ).where("posts IS NOT NULL AND day >= first_day")
    sentiment = placed.groupBy("ticker", "place").agg((F.sum("total") / F.sum("posts")).alias("sentiment"))
    shifted = sessions.select("ticker", "place").join(sentiment, ["ticker", "place"], "left").select(
        "ticker", "sentiment", "place", F.explode(F.sequence(F.lit(-lags), F.lit(lags))).alias("lag")
    ).withColumn("place", F.col("place") + F.col("lag"))
    pairs = shifted.join(sessions.select("ticker", "place", "log_return"), ["ticker", "place"], "left")
    both = F.col("sentiment").isNotNull() & F.col("log_return").isNotNull()
    x, y = F.when(both, F.col("sentiment")), F.when(both, F.col("log_return"))
    found = pairs.groupBy("ticker", "lag").agg(F.count_if(both).alias("pairs"), pearson(x, y).alias("correlation"))
    r, freedom = F.col("correlation"), F.col("pairs") - 2
    t = F.when((freedom > 0) & (F.abs(r) < 1), r * F.sqrt(freedom / (1 - r * r)))
    p = F.when(t.isNotNull(), t_two_sided_p_udf(t, freedom.cast("double"))).when((freedom > 0) & (F.abs(r) >= 1), 0.0)
    return found.select("ticker", "lag", "pairs", "correlation", p.alias("p_value"))


def ticker_log_returns_by_session(spark: SparkSession, base_dir: str) -> DataFrame:
    """All sessions of each ticker, numbered from 1, with their log return (none for the first)."""
    px = prices(spark, base_dir).select("ticker", F.col("trade_date").alias("day"), "close")
    order = Window.partitionBy("ticker").orderBy("day")
    return px.select("ticker", "day", log_return("close", "ticker", "day").alias("log_return"), F.row_number().over(order).alias("place"))


def post_reach_effects(spark: SparkSession, base_dir: str) -> DataFrame:
    """What writer, hour and tickers add to the reactions that a post gets.

    Ridge regression on a 0/1 indicator for every writer, hour of day and ticker, by
    ``indicator_effects``. Posts without a writer count as those of one.
    """
    posts = distinct_posts(spark, base_dir).select(
        "tweet_id", "writer", F.hour(utc_hour_start("post_date")).cast("string").alias("hour"),
        (F.col("comment_num") + F.col("retweet_num") + F.col("like_num")).cast("double").alias("reach"),
    )
    linked = ticker_links(spark, base_dir).where("ticker IS NOT NULL").groupBy("tweet_id").agg(F.collect_set("ticker").alias("tickers"))
    tickers = F.transform(F.coalesce("tickers", F.array()), lambda t: F.struct(F.lit("ticker").alias("kind"), t.alias("value")))
    hour = F.array(F.struct(F.lit("hour").alias("kind"), F.col("hour").alias("value")))
    rows = posts.join(linked, "tweet_id", "left").withColumn("indicators", F.array_sort(F.concat(hour, tickers)))
    return indicator_effects(spark, rows, "writer", "indicators", "reach").withColumnRenamed("rows", "posts")


def closed_higher_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flag sessions that closed above the open and carry the next session's flag."""
    px = prices(spark, base_dir).select("ticker", "trade_date", closed_higher("open", "close").alias("closed_higher"))
    out = px.withColumn("next_closed_higher", lead_value("closed_higher", "ticker", "trade_date"))
    return out.where(F.col("next_closed_higher").isNotNull()).select(
        "ticker", "trade_date", "closed_higher", F.col("next_closed_higher").cast("int")
    )


def aligned_closes(spark: SparkSession, base_dir: str, tickers: list[str] | None = None) -> DataFrame:
    """Closes of all tickers side by side, only on dates every ticker traded."""
    tickers = tickers or TICKERS
    px = prices(spark, base_dir)
    n_tickers = px.select("ticker").distinct().count()
    wide = px.groupBy("trade_date").agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.max(F.when(F.col("ticker") == t, F.col("close"))).alias(t) for t in tickers],
    )
    complete = wide.where(F.col("__n") == n_tickers)
    for t in tickers:
        complete = complete.where(F.col(t).isNotNull())
    return complete.select("trade_date", *tickers)


def _ranked(df: DataFrame, value: str, by: list[str]) -> DataFrame:
    # Average rank (ties share the mean rank) within each group.
    w = Window.partitionBy(*by).orderBy(value)
    ties = Window.partitionBy(*by, value)
    return df.withColumn(f"{value}_rank", F.rank().over(w) + (F.count(F.lit(1)).over(ties) - 1) / 2.0)


def return_correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson and Spearman correlation of daily log returns for every ticker pair."""
    returns = ticker_log_returns(spark, base_dir)
    every = group_pairs(returns, "ticker", "ticker_a", "ticker_b")
    r = returns.where(F.col("log_return").isNotNull())
    a = r.select(F.col("ticker").alias("ticker_a"), "trade_date", F.col("log_return").alias("ra"))
    b = r.select(F.col("ticker").alias("ticker_b"), "trade_date", F.col("log_return").alias("rb"))
    pairs = a.join(b, "trade_date")
    pairs = _ranked(_ranked(pairs, "ra", ["ticker_a", "ticker_b"]), "rb", ["ticker_a", "ticker_b"])
    found = pairs.groupBy("ticker_a", "ticker_b").agg(
        F.count(F.lit(1)).alias("n"),
        pearson("ra", "rb").alias("pearson"),
        pearson("ra_rank", "rb_rank").alias("spearman"),
    )
    return every.join(found, ["ticker_a", "ticker_b"], "left").fillna(0, ["n"])


def close_on_opens_ols(spark: SparkSession, base_dir: str, target: str = "QXRA") -> DataFrame:
    """OLS of one ticker's close on the other tickers' opens of the same day."""
    px = prices(spark, base_dir)
    others = [t for t in TICKERS if t != target]
    wide = px.groupBy("trade_date").agg(
        F.max(F.when(F.col("ticker") == target, F.col("close"))).alias("y"),
        *[F.max(F.when(F.col("ticker") == t, F.col("open"))).alias(t) for t in others],
    )
    return ols(spark, wide, "y", others)


def return_normal_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Maximum-likelihood normal fit of log returns per ticker with a t interval for the mean."""
    r = ticker_log_returns(spark, base_dir).where(F.col("log_return").isNotNull())
    s = r.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("log_return").alias("mean"),
        F.stddev_pop("log_return").alias("sigma"),
        F.stddev_samp("log_return").alias("s"),
    )
    nll = F.when(F.col("sigma") > 0, F.col("n") * (0.5 * F.log(2 * np.pi * F.col("sigma") ** 2) + 0.5))
    tcrit = F.when(F.col("n") >= 2, t_quantile_udf(F.lit(0.975), (F.col("n") - 1).cast("double")))
    half = tcrit * F.col("s") / F.sqrt("n")
    return s.select(
        "ticker", "n", "mean", "sigma", nll.alias("nll"),
        (F.col("mean") - half).alias("ci_low"), (F.col("mean") + half).alias("ci_high"),
    )


def best_gain_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ticker, the consecutive trading days with the largest summed close - open."""
    px = prices(spark, base_dir).select(
        "ticker", "trade_date",
        (F.col("close").cast("decimal(20,6)") - F.col("open").cast("decimal(20,6)")).alias("gain"),
    )
    best = max_sum_segment(px, "ticker", "trade_date", "gain")
    return best.select(
        "ticker", F.col("start").alias("start_date"), F.col("end").alias("end_date"), F.col("total").cast("double").alias("gain")
    )


def close_backtest_blocks(spark: SparkSession, base_dir: str, cutoff: str = "2019-09-01", blocks: int = 5) -> DataFrame:
    """Fit close on open before a cutoff, then score five later blocks per ticker."""
    px = prices(spark, base_dir).select("ticker", "trade_date", "open", "close")
    before = F.col("trade_date") < F.lit(cutoff).cast("date")
    fit = px.where(before).groupBy("ticker").agg(
        F.regr_slope("close", "open").alias("b"), F.regr_intercept("close", "open").alias("a")
    )
    later = px.where(~before).withColumn("block", chronological_blocks("ticker", "trade_date", blocks))
    scored = later.join(fit, "ticker").withColumn("p", F.col("a") + F.col("b") * F.col("open"))
    return scored.groupBy("ticker", F.col("block").cast("int").alias("block")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg((F.col("close") - F.col("p")) ** 2)).alias("rmse"),
        F.avg(F.abs(F.col("close") - F.col("p")) / F.abs(F.col("close"))).alias("mape"),
    )


def approx_daily_writers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct posts and approximate distinct writers per ticker and day."""
    posts = read_table(spark, base_dir, "posts").select("tweet_id", "writer", utc_day("post_date").alias("day"))
    joined = ticker_links(spark, base_dir).join(posts, "tweet_id")
    return joined.groupBy("ticker", "day").agg(
        F.countDistinct("tweet_id").alias("posts"),
        F.approx_count_distinct("writer", 0.01).alias("writers"),
    )


def post_text_cleaning(spark: SparkSession, base_dir: str) -> DataFrame:
    """Letters-only lower-case text and its tokens without stop words."""
    posts = distinct_posts(spark, base_dir).select("tweet_id", letters_only("body").alias("letters_only"))
    pieces = F.filter(F.split("letters_only", " "), lambda t: t != "")
    return posts.withColumn("tokens", without_stopwords(pieces, POST_STOPWORDS))


def posts_per_ticker_hour(posts: DataFrame, links: DataFrame) -> DataFrame:
    """Distinct posts and their engagement per ticker and UTC hour (batch form)."""
    p = posts.dropDuplicates(["tweet_id"]).select(
        "tweet_id", utc_hour_start("post_date").alias("window_start"),
        (1 + F.col("comment_num") + F.col("retweet_num") + F.col("like_num")).alias("engagement"),
    )
    links = links.select("tweet_id", recode_values("ticker_symbol", TICKER_ALIASES).alias("ticker")).distinct()
    return links.join(p, "tweet_id").groupBy("ticker", "window_start").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("engagement").cast("long").alias("engagement")
    )


# ---------------------------------------------------------------- expected results in DuckDB SQL

def _lexicon_case(var: str) -> str:
    whens = " ".join(f"WHEN '{w}' THEN {v}::DOUBLE" for w, v in SENTIMENT_LEXICON.items())
    return f"CASE {var} {whens} END"


_SCORED_POSTS = f"""
p AS (SELECT tweet_id, any_value(body) AS body, any_value(post_date) AS post_date,
             any_value(comment_num) AS comment_num, any_value(retweet_num) AS retweet_num,
             any_value(like_num) AS like_num FROM posts GROUP BY tweet_id),
v AS (SELECT *, list_transform(list_transform(regexp_extract_all(body, '\\p{{L}}+'), lambda x: lower(x)),
                               lambda x: {_lexicon_case('x')}) AS vals FROM p),
s AS (SELECT *, coalesce(list_sum(list_transform(vals, lambda x: coalesce(x, 0.0))), 0.0) AS s_,
             coalesce(list_sum(list_transform(vals, lambda x: CASE WHEN x > 0 THEN x ELSE 0.0 END)), 0.0) AS p_,
             coalesce(list_sum(list_transform(vals, lambda x: CASE WHEN x < 0 THEN -x ELSE 0.0 END)), 0.0) AS n_,
             len(list_filter(vals, lambda x: x IS NULL))::DOUBLE AS u_ FROM v),
scored AS (SELECT *, CASE WHEN p_ + n_ + u_ > 0 THEN n_ / (p_ + n_ + u_) ELSE 0.0 END AS neg,
                  CASE WHEN p_ + n_ + u_ > 0 THEN u_ / (p_ + n_ + u_) ELSE 0.0 END AS neu,
                  CASE WHEN p_ + n_ + u_ > 0 THEN p_ / (p_ + n_ + u_) ELSE 0.0 END AS pos,
                  CASE WHEN s_ = 0 THEN 0.0 ELSE s_ / sqrt(s_ * s_ + 15) END AS compound FROM s)
"""

POST_SENTIMENT_SCORES_SQL = f"WITH {_SCORED_POSTS} SELECT tweet_id, neg, neu, pos, compound FROM scored"

_DAILY = f"""{_SCORED_POSTS},
l AS (SELECT DISTINCT tweet_id, CASE WHEN ticker_symbol = 'KOVAX' THEN 'KOVA' ELSE ticker_symbol END AS ticker FROM post_tickers),
j AS (SELECT l.ticker, CAST(to_timestamp(scored.post_date) AT TIME ZONE 'UTC' AS DATE) AS day,
             (1 + comment_num + retweet_num + like_num) AS e, neg, neu, pos, compound
      FROM l JOIN scored ON l.tweet_id = scored.tweet_id),
daily AS (SELECT ticker, day, COUNT(*) AS posts,
       SUM(neg * e) AS s_neg, AVG(neg * e) AS m_neg, SUM(neu * e) AS s_neu, AVG(neu * e) AS m_neu,
       SUM(pos * e) AS s_pos, AVG(pos * e) AS m_pos, SUM(compound * e) AS s_compound, AVG(compound * e) AS m_compound
FROM j GROUP BY 1, 2)
"""

DAILY_TICKER_SENTIMENT_SQL = f"WITH {_DAILY} SELECT * FROM daily"


def _ewm_sum(span: int) -> str:
    a = 2.0 / (span + 1.0)
    return (f"SUM(CASE WHEN q.rn = 1 THEN pow({1 - a}, b.rn - 1) "
            f"ELSE {a} * pow({1 - a}, b.rn - q.rn) END * q.m_compound)")


SENTIMENT_PRICE_FEATURES_SQL = f"""WITH {_DAILY},
base AS (SELECT d.ticker, d.day, t.close, d.posts, d.m_compound,
                row_number() OVER (PARTITION BY d.ticker ORDER BY d.day) AS rn
         FROM daily d JOIN ticker_prices t ON t.ticker = d.ticker AND t.trade_date = d.day),
f AS (SELECT b.ticker, b.day, any_value(b.close) AS close, any_value(b.posts) AS posts,
             any_value(b.m_compound) AS m_compound,
             CASE WHEN any_value(b.rn) >= 5 THEN AVG(CASE WHEN q.rn > b.rn - 5 THEN q.m_compound END) END AS sma5,
             {_ewm_sum(5)} AS ewm5, {_ewm_sum(15)} AS ewm15
      FROM base b JOIN base q ON q.ticker = b.ticker AND q.rn <= b.rn GROUP BY b.ticker, b.day)
SELECT ticker, day, close, posts, m_compound, sma5, ewm5, ewm15, ewm15 - ewm5 AS macd FROM f
"""

TICKER_LOG_RETURNS_SQL = """
SELECT ticker, trade_date, close, CASE WHEN close > 0 AND prev > 0 THEN ln(close) - ln(prev) END AS log_return
FROM (SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY trade_date) AS prev,
             row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS rn FROM ticker_prices)
WHERE rn > 1
"""

CLOSED_HIGHER_LABELS_SQL = """
SELECT ticker, trade_date, closed_higher, next_closed_higher FROM (
  SELECT ticker, trade_date, CAST(CASE WHEN close > open THEN 1 ELSE 0 END AS INTEGER) AS closed_higher,
         CAST(lead(CASE WHEN close > open THEN 1 ELSE 0 END) OVER (PARTITION BY ticker ORDER BY trade_date) AS INTEGER)
           AS next_closed_higher
  FROM ticker_prices)
WHERE next_closed_higher IS NOT NULL
"""

ALIGNED_CLOSES_SQL = "SELECT trade_date, " + ", ".join(
    f"max(CASE WHEN ticker = '{t}' THEN close END) AS {t}" for t in TICKERS
) + """ FROM ticker_prices GROUP BY trade_date
HAVING COUNT(*) = (SELECT COUNT(DISTINCT ticker) FROM ticker_prices) AND """ + " AND ".join(
    f"max(CASE WHEN ticker = '{t}' THEN close END) IS NOT NULL" for t in TICKERS
)

RETURN_CORRELATION_MATRIX_SQL = f"""
WITH r AS ({TICKER_LOG_RETURNS_SQL}),
pr AS (SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, a.log_return AS ra, b.log_return AS rb
       FROM r a JOIN r b ON a.trade_date = b.trade_date
       WHERE a.log_return IS NOT NULL AND b.log_return IS NOT NULL),
rk AS (SELECT *, rank() OVER (PARTITION BY ticker_a, ticker_b ORDER BY ra)
                 + (COUNT(*) OVER (PARTITION BY ticker_a, ticker_b, ra) - 1) / 2.0 AS qa,
                 rank() OVER (PARTITION BY ticker_a, ticker_b ORDER BY rb)
                 + (COUNT(*) OVER (PARTITION BY ticker_a, ticker_b, rb) - 1) / 2.0 AS qb FROM pr)
SELECT ticker_a, ticker_b, COUNT(*) AS n,
  CASE WHEN regr_sxx(rb, ra) * regr_syy(rb, ra) > 0 THEN regr_sxy(rb, ra) / sqrt(regr_sxx(rb, ra) * regr_syy(rb, ra)) END AS pearson,
  CASE WHEN regr_sxx(qb, qa) * regr_syy(qb, qa) > 0 THEN regr_sxy(qb, qa) / sqrt(regr_sxx(qb, qa) * regr_syy(qb, qa)) END AS spearman
FROM rk GROUP BY 1, 2
"""

BEST_GAIN_RUN_SQL = """
WITH x AS (SELECT ticker, trade_date, CAST(close AS DECIMAL(20,6)) - CAST(open AS DECIMAL(20,6)) AS g,
                  row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS i FROM ticker_prices),
c AS (SELECT ticker, trade_date, i, SUM(g) OVER (PARTITION BY ticker ORDER BY i) AS s FROM x),
runs AS (SELECT e.ticker, b.trade_date AS start_date, e.trade_date AS end_date, b.i AS bi, e.i AS ei,
                e.s - COALESCE(p.s, 0) AS gain
         FROM c e JOIN c b ON b.ticker = e.ticker AND b.i <= e.i
         LEFT JOIN c p ON p.ticker = e.ticker AND p.i = b.i - 1)
SELECT ticker, start_date, end_date, CAST(gain AS DOUBLE) AS gain FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY gain DESC, bi, ei) AS rk FROM runs)
WHERE rk = 1
"""

CLOSE_BACKTEST_BLOCKS_SQL = """
WITH f AS (SELECT ticker, regr_slope(close, open) AS b, regr_intercept(close, open) AS a
           FROM ticker_prices WHERE trade_date < DATE '2019-09-01' GROUP BY ticker),
l AS (SELECT ticker, trade_date, open, close, ntile(5) OVER (PARTITION BY ticker ORDER BY trade_date) AS block
      FROM ticker_prices WHERE trade_date >= DATE '2019-09-01')
SELECT l.ticker, CAST(block AS INTEGER) AS block, COUNT(*) AS n,
       sqrt(AVG(pow(close - (a + b * open), 2))) AS rmse, AVG(abs(close - (a + b * open)) / abs(close)) AS mape
FROM l JOIN f ON f.ticker = l.ticker GROUP BY 1, 2
"""

POST_TEXT_CLEANING_SQL = """
WITH p AS (SELECT tweet_id, any_value(body) AS body FROM posts GROUP BY tweet_id),
c AS (SELECT tweet_id, lower(regexp_replace(body, '[^A-Za-z]', ' ', 'g')) AS letters_only FROM p)
SELECT tweet_id, letters_only,
       list_filter(string_split(letters_only, ' '),
                   lambda x: x <> '' AND x NOT IN ('a','an','the','and','or','is','to','of','in','on','it')) AS tokens
FROM c
"""

POSTS_PER_TICKER_HOUR_SQL = """
WITH p AS (SELECT tweet_id, any_value(post_date) AS post_date,
                  any_value(1 + comment_num + retweet_num + like_num) AS e FROM posts GROUP BY tweet_id),
l AS (SELECT DISTINCT tweet_id, CASE WHEN ticker_symbol = 'KOVAX' THEN 'KOVA' ELSE ticker_symbol END AS ticker FROM post_tickers)
SELECT l.ticker, CAST(to_timestamp(post_date - post_date % 3600) AT TIME ZONE 'UTC' AS TIMESTAMP) AS window_start,
       COUNT(*) AS posts, CAST(SUM(e) AS BIGINT) AS engagement
FROM l JOIN p ON p.tweet_id = l.tweet_id GROUP BY 1, 2
"""

APPROX_DAILY_WRITERS_EXACT_SQL = """
WITH l AS (SELECT DISTINCT tweet_id, CASE WHEN ticker_symbol = 'KOVAX' THEN 'KOVA' ELSE ticker_symbol END AS ticker FROM post_tickers)
SELECT l.ticker, CAST(to_timestamp(p.post_date) AT TIME ZONE 'UTC' AS DATE) AS day,
       COUNT(DISTINCT p.tweet_id) AS posts, COUNT(DISTINCT p.writer) AS writers
FROM l JOIN posts p ON p.tweet_id = l.tweet_id GROUP BY 1, 2
"""
