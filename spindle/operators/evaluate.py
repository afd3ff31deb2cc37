"""Evaluation: confusion counts, per-class reports, ROC curves, regression errors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spindle.operators.features import range_count, range_splits


def classification_report(df: DataFrame, label: str, prediction: str, classes: Sequence) -> DataFrame:
    """Per class: tp, fp, fn, support, precision, recall, f1 (0 where undefined) and accuracy."""
    y, p = F.col(label), F.col(prediction)
    aggs = [F.count(F.lit(1)).alias("__n"), F.count_if(y == p).alias("__right")]
    for i, c in enumerate(classes):
        aggs += [
            F.count_if((y == c) & (p == c)).alias(f"tp{i}"),
            F.count_if((y != c) & (p == c)).alias(f"fp{i}"),
            F.count_if((y == c) & (p != c)).alias(f"fn{i}"),
        ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(F.lit(c).alias("class"), F.col(f"tp{i}").alias("tp"), F.col(f"fp{i}").alias("fp"), F.col(f"fn{i}").alias("fn"))
        for i, c in enumerate(classes)
    ]
    out = wide.select(F.explode(F.array(*rows)).alias("s"), "__n", "__right").select("s.*", "__n", "__right")
    prec = F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp"))).otherwise(0.0)
    rec = F.when(F.col("tp") + F.col("fn") > 0, F.col("tp") / (F.col("tp") + F.col("fn"))).otherwise(0.0)
    out = out.withColumn("support", F.col("tp") + F.col("fn")).withColumn("precision", prec).withColumn("recall", rec)
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(0.0)
    acc = F.when(F.col("__n") > 0, F.col("__right") / F.col("__n"))
    return out.withColumn("f1", f1).withColumn("accuracy", acc).select(
        "class", "tp", "fp", "fn", "support", "precision", "recall", "f1", "accuracy"
    )


def accuracy_and_weighted_f1(df: DataFrame, label: str, prediction: str, classes: Sequence) -> DataFrame:
    """One row: n, accuracy and support-weighted F1 over the classes."""
    rep = classification_report(df, label, prediction, classes)
    return rep.agg(
        F.sum("support").alias("n"),
        F.first("accuracy").alias("accuracy"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("weighted_f1"),
    )


def roc_curve(spark: SparkSession, df: DataFrame, label: str, score: str) -> DataFrame:
    """ROC points per distinct score threshold (predict 1 when score >= t), plus t = +inf,
    and the trapezoid AUC on every row.

    Cumulative counts over thresholds in descending order are computed per
    score range (bounded list of quantile cuts) plus the totals of the ranges
    above, so no single task sorts all thresholds.
    """
    counts = df.groupBy(F.col(score).cast("double").alias("threshold")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg")
    )
    splits = range_splits(counts, "threshold", range_count(counts.count()))
    tagged = Bucketizer(splits=splits, inputCol="threshold", outputCol="__b").transform(counts)
    sizes = tagged.groupBy("__b").agg(F.sum("pos").alias("__p"), F.sum("neg").alias("__q"))
    above = Window.orderBy(F.col("__b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "__b", F.coalesce(F.sum("__p").over(above), F.lit(0)).alias("__op"),
        F.coalesce(F.sum("__q").over(above), F.lit(0)).alias("__oq"),
    )
    within = Window.partitionBy("__b").orderBy(F.col("threshold").desc()).rowsBetween(Window.unboundedPreceding, 0)
    cum = tagged.join(offsets, "__b").select(
        "threshold", "pos", "neg",
        (F.col("__op") + F.sum("pos").over(within)).alias("tp"),
        (F.col("__oq") + F.sum("neg").over(within)).alias("fp"),
    )
    totals = sizes.agg(F.sum("__p").alias("P"), F.sum("__q").alias("N")).first()
    P, N = float(totals["P"] or 0), float(totals["N"] or 0)
    tpr = (F.col("tp") / F.lit(P)) if P > 0 else F.lit(0.0)
    fpr = (F.col("fp") / F.lit(N)) if N > 0 else F.lit(0.0)
    prev_tpr = ((F.col("tp") - F.col("pos")) / F.lit(P)) if P > 0 else F.lit(0.0)
    prev_fpr = ((F.col("fp") - F.col("neg")) / F.lit(N)) if N > 0 else F.lit(0.0)
    pts = cum.select("threshold", fpr.alias("fpr"), tpr.alias("tpr"),
                     ((fpr - prev_fpr) * (tpr + prev_tpr) / 2).alias("__area"))
    auc = pts.agg(F.sum("__area")).first()[0]
    start = spark.createDataFrame([(float("inf"), 0.0, 0.0)], "threshold double, fpr double, tpr double")
    out = pts.select("threshold", "fpr", "tpr").unionByName(start)
    return out.withColumn("auc", F.lit(auc).cast("double"))


def regression_errors(df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()) -> DataFrame:
    """n, RMSE, MAE and MAPE per group; rows whose true value is 0 have no percentage error."""
    e = F.col(label) - F.col(prediction)
    aggs = [
        F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(e * e)).alias("rmse"), F.avg(F.abs(e)).alias("mae"),
        F.avg(F.try_divide(F.abs(e), F.abs(F.col(label)))).alias("mape"),
    ]
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def cluster_agreement(df: DataFrame, a: str, b: str) -> DataFrame:
    """For each cluster of labelling ``a``: size, its majority cluster in ``b`` and the share in it."""
    from spindle.operators.ranking import top_k

    pairs = df.groupBy(a, b).agg(F.count(F.lit(1)).alias("n"))
    sizes = pairs.groupBy(a).agg(F.sum("n").alias("size"))
    best = top_k(pairs, [a], [F.col("n").desc(), F.col(b)], 1).select(a, F.col(b).alias("match"), "n")
    return best.join(sizes, a).select(a, "size", "match", (F.col("n") / F.col("size")).alias("agreement"))
