"""Effects of 0/1 indicators on a number, when one kind of indicator has very many values."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.session import checkpointed

INDICATOR = "struct<kind: string, value: string>"


def indicator_effects(spark: SparkSession, df: DataFrame, group: str, indicators: str, target: str) -> DataFrame:
    """Least squares of ``target`` on an intercept and one 0/1 indicator per value, plus the
    sum of squared effects.

    Every row has one value of ``group`` (null is a value too), of which there may be any
    number, and an array ``indicators`` of (kind, value) with few different ones. A group's
    effect follows from the others: it is the sum of what they leave unexplained over the
    group's rows, divided by their number plus one. Put into the equations of the
    others, this leaves a system of their size, whose entries are sums over groups.
    Returns ``kind``, ``value``, ``rows`` with the indicator, and ``effect``.
    """
    # Rows with the same group and indicators count together; the intercept is an indicator of all.
    every = F.array(F.struct(F.lit("").alias("kind"), F.lit("").alias("value")))
    same = df.groupBy(F.col(group).alias("group"), F.concat(every, indicators).cast(f"array<{INDICATOR}>").alias("has")).agg(
        F.count("*").alias("n"), F.sum(target).alias("y")
    )
    same = checkpointed(same)
    per_group = checkpointed(
        same.select("group", "n", "y", F.explode("has").alias("i")).groupBy("group", "i").agg(F.sum("n").alias("n"), F.sum("y").alias("y"))
        .groupBy("group").agg(
            F.collect_list(F.struct("i", "n")).alias("counts"),
            F.max(F.when(F.col("i.kind") == "", F.col("n"))).alias("n"), F.max(F.when(F.col("i.kind") == "", F.col("y"))).alias("y"),
        )
    )
    pairs = same.select(F.explode("has").alias("a"), "has", "n").select("a", F.explode("has").alias("b"), F.col("n").cast("double").alias("v"))
    inner = per_group.select(F.explode("counts").alias("a"), "counts", "n").select("a", F.explode("counts").alias("b"), "n")
    inner = inner.select("a.i", F.col("b.i").alias("b"), (-F.col("a.n") * F.col("b.n") / (F.col("n") + 1)).alias("v")).withColumnRenamed("i", "a")
    system = pairs.unionByName(inner).groupBy("a", "b").agg(F.sum("v").alias("v")).collect()
    sums = same.select(F.explode("has").alias("a"), "y").unionByName(
        per_group.select(F.explode("counts").alias("c"), "n", "y").select(
            F.col("c.i").alias("a"), (-F.col("c.n") * F.col("y") / (F.col("n") + 1)).alias("y")
        )
    ).groupBy("a").agg(F.sum("y").alias("y")).collect()
    names = sorted((r["a"]["kind"], r["a"]["value"]) for r in sums)
    at = {name: i for i, name in enumerate(names)}
    matrix, right = np.diag([float(kind != "") for kind, _ in names]), np.zeros(len(names))
    for r in system:
        matrix[at[tuple(r["a"])], at[tuple(r["b"])]] += r["v"]
    for r in sums:
        right[at[tuple(r["a"])]] = r["y"]
    solved = np.linalg.lstsq(matrix, right, rcond=None)[0] if names else right
    effects = spark.createDataFrame([((k, v), float(e)) for (k, v), e in zip(names, solved)], f"i {INDICATOR}, effect double")
    counted = same.select("n", F.explode("has").alias("i")).groupBy("i").agg(F.sum("n").alias("rows")).where("i.kind <> ''")
    few = counted.join(effects, "i").select("i.kind", "i.value", "rows", "effect")
    left = per_group.select("group", "n", "y", F.explode("counts").alias("c")).select("group", "n", "y", F.col("c.i").alias("i"), F.col("c.n").alias("k"))
    many = left.join(effects, "i").groupBy("group").agg(
        F.max("n").alias("rows"), ((F.max("y") - F.sum(F.col("k") * F.col("effect"))) / (F.max("n") + 1)).alias("effect")
    )
    return few.unionByName(many.select(F.lit(group).alias("kind"), F.col("group").alias("value"), "rows", "effect"))
