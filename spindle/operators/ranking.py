"""Top-k, argmax and nearest-neighbour-in-group operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spindle.operators.features import range_count


def top_k(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows per group in the given order, with a 1-based rank.

    The order must break every tie. A ``row_number() <= k`` filter lets Spark
    keep only k rows per group on the map side before the shuffle, so a hot
    group never ships more than k rows per partition.
    """
    if by:
        w = Window.partitionBy(*by).orderBy(*order)
        return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
    # Global top-k: each partition keeps its k best, then the k best of those
    # (TakeOrderedAndProject); numbering runs over at most k rows.
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order)))


def positions_in_groups(df: DataFrame, group: str, value: str, position: str = "pos", buckets: int | None = None) -> DataFrame:
    """1-based position of each row by ``value`` inside its group, without sorting a
    whole group in one task.

    Each group's values are cut into ranges at approximate quantiles (a bounded
    list per group, as long as the table needs); rows are numbered within (group, range) and each range adds
    the row counts of the ranges below it. ``value`` should be unique per group.
    """
    buckets = buckets or range_count(df.count())
    probs = [i / buckets for i in range(1, buckets)]
    cuts = df.groupBy(group).agg(F.percentile_approx(value, probs, 10 * buckets).alias("__cuts"))
    tagged = df.join(cuts, group).withColumn(
        "__b", F.size(F.filter("__cuts", lambda c: c < F.col(value)))
    ).drop("__cuts")
    sizes = tagged.groupBy(group, "__b").agg(F.count(F.lit(1)).alias("__n"))
    below = Window.partitionBy(group).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(group, "__b", F.coalesce(F.sum("__n").over(below), F.lit(0)).alias("__off"))
    within = F.row_number().over(Window.partitionBy(group, "__b").orderBy(value))
    return tagged.join(offsets, [group, "__b"]).withColumn(position, F.col("__off") + within).drop("__b", "__off")


def nearest_in_group(
    df: DataFrame,
    group: str,
    id_col: str,
    value: str,
    k: int = 5,
) -> DataFrame:
    """For every row, the ``k`` other rows of its group closest in ``value``.

    Ranking is by |difference| ascending, then by smaller id; a row is never
    its own neighbour. Returns (id, rank, neighbor_id, distance).

    Exact without comparing all pairs: the k nearest can only come from the
    rows with the same value or with one of the k nearest distinct values on
    each side, and within one value only the k+1 smallest ids can be chosen.
    So candidates are built per distinct value, not per row.
    """
    base = df.select(F.col(group).alias("g"), F.col(id_col).alias("id"), F.col(value).alias("v"))
    # up to k+1 smallest ids per (group, value): partial top-k before the shuffle
    w_ids = Window.partitionBy("g", "v").orderBy("id")
    firsts = base.withColumn("r", F.row_number().over(w_ids)).where(F.col("r") <= k + 1).drop("r")
    # dense position of each distinct value inside its group, computed per value range
    values = positions_in_groups(base.select("g", "v").distinct(), "g", "v", "pos")
    offsets = values.select(
        "g", "v", F.explode(F.sequence(F.col("pos") - k, F.col("pos") + k)).alias("npos")
    )
    neighbour_values = offsets.join(
        values.select("g", F.col("pos").alias("npos"), F.col("v").alias("nv")), ["g", "npos"]
    ).drop("npos")
    candidates = neighbour_values.join(
        firsts.select("g", F.col("v").alias("nv"), F.col("id").alias("nid")), ["g", "nv"]
    )
    pairs = base.join(candidates, ["g", "v"]).where(F.col("id") != F.col("nid"))
    pairs = pairs.withColumn("distance", F.abs(F.col("v") - F.col("nv")))
    ranked = top_k(pairs, ["g", "id"], [F.col("distance"), F.col("nid")], k)
    return ranked.select(
        F.col("id").alias(id_col),
        F.col("rank").cast("int").alias("rank"),
        F.col("nid").alias(f"neighbor_{id_col}"),
        F.col("distance").cast("double").alias("distance"),
    )


def argmax_with_ties(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Every row at the maximum of ``value``, overall or per group."""
    if by:
        w = Window.partitionBy(*by)
        return df.withColumn("__m", F.max(value).over(w)).where(F.col(value) == F.col("__m")).drop("__m")
    top = df.agg(F.max(value)).first()[0]
    return df.where(F.col(value) == F.lit(top))


def favourite_per_group(df: DataFrame, group: str, item: str, score: str) -> DataFrame:
    """One best item per group (highest score, ties by item)."""
    return top_k(df, [group], [F.col(score).desc(), F.col(item)], 1).drop("rank")


def set_difference(df: DataFrame, other: DataFrame) -> DataFrame:
    """Distinct rows of ``df`` absent from ``other``."""
    return df.subtract(other)
