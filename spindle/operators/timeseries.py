"""Operators on ordered series: one long table keyed by (series, time).

Every window is partitioned by the series key, so each series is processed
in one task and different series run in parallel.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _w(key: Sequence[str] | str, order: Sequence[str] | str):
    key = [key] if isinstance(key, str) else list(key)
    order = [order] if isinstance(order, str) else list(order)
    return Window.partitionBy(*key).orderBy(*order)


def rolling_mean(x: str, key, order, n: int, min_periods: int | None = None) -> Column:
    """Trailing mean over the current and n-1 previous rows.

    Null until ``min_periods`` (default n) non-null values are in the frame.
    """
    frame = _w(key, order).rowsBetween(1 - n, 0)
    need = n if min_periods is None else min_periods
    return F.when(F.count(x).over(frame) >= need, F.avg(x).over(frame))


def ewma_frame_rows(span: float, tolerance: float = 1e-16) -> int:
    """Frame length after which older rows weigh less than ``tolerance``."""
    alpha = 2.0 / (span + 1.0)
    return int(math.ceil(math.log(tolerance) / math.log(1.0 - alpha))) + 1


def ewma(x: str, key, order, span: float, tolerance: float = 1e-16) -> Column:
    """Exponentially weighted mean: y0 = x0, y_t = (1-a) y_(t-1) + a x_t, a = 2/(span+1).

    The recurrence is folded over a bounded trailing frame seeded with its
    first value. While the frame still reaches the first row this is the
    exact recurrence; later, the seed's weight is below ``tolerance``. ``x``
    must be non-null.
    """
    alpha = 2.0 / (span + 1.0)
    rows = ewma_frame_rows(span, tolerance)
    values = F.collect_list(F.col(x).cast("double")).over(_w(key, order).rowsBetween(1 - rows, 0))
    return F.aggregate(
        F.slice(values, 2, rows), values[0], lambda acc, v: acc * F.lit(1.0 - alpha) + v * F.lit(alpha)
    )


def lead_value(x: str, key, order, offset: int = 1) -> Column:
    """Value of a later row of the same series (next row, not next calendar day)."""
    return F.lead(x, offset).over(_w(key, order))


def lag_value(x: str, key, order, offset: int = 1) -> Column:
    return F.lag(x, offset).over(_w(key, order))


def row_index(key, order) -> Column:
    return F.row_number().over(_w(key, order))


def log_return(price: str, key, order) -> Column:
    """ln(p_t) - ln(p_(t-1)); null if either price is not positive."""
    prev = lag_value(price, key, order)
    return F.when((F.col(price) > 0) & (prev > 0), F.log(F.col(price)) - F.log(prev))


def chronological_blocks(key, order, n: int) -> Column:
    """Consecutive blocks of near-equal size, larger blocks first (``ntile``)."""
    return F.ntile(n).over(_w(key, order))


def max_sum_segment(df: DataFrame, key, order: str, value: str) -> DataFrame:
    """Per series, the non-empty contiguous run with the largest sum.

    With prefix sums S_t, the best run ending at t starts after the smallest
    earlier prefix (the empty prefix 0 included). Ties go to the earliest
    start, then the shortest run. ``key`` is one column name or a list.
    Returns (key..., start, end, total) where start and end are ``order``
    values. ``value`` should be exact (decimal or integer) when ties matter.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(order)
    x = df.select(*keys, order, F.col(value).alias("__x")).withColumn("__i", F.row_number().over(w))
    x = x.withColumn("__S", F.sum("__x").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    prior = F.min(F.struct(F.col("__S").alias("s"), F.col("__i").alias("j"))).over(
        w.rowsBetween(Window.unboundedPreceding, -1)
    )
    zero = F.struct(F.lit(0).cast(x.schema["__S"].dataType).alias("s"), F.lit(0).alias("j"))
    # least() of structs compares (s, j) lexicographically: smallest prefix, then earliest
    x = x.withColumn("__best", F.when(prior.isNull(), zero).otherwise(F.least(prior, zero)))
    cand = x.select(
        *keys, order, "__i",
        (F.col("__S") - F.col("__best.s")).alias("__total"),
        (F.col("__best.j") + 1).alias("__start_i"),
    )
    best = cand.groupBy(*keys).agg(
        F.min(F.struct((-F.col("__total")).alias("neg"), F.col("__start_i").alias("s"), F.col("__i").alias("e"))).alias("b")
    ).select(*keys, (-F.col("b.neg")).alias("total"), F.col("b.s").alias("__si"), F.col("b.e").alias("__ei"))
    pos = x.select(*keys, "__i", F.col(order).alias("__o"))
    out = best.join(pos.withColumnRenamed("__i", "__si").withColumnRenamed("__o", "start"), [*keys, "__si"])
    out = out.join(pos.withColumnRenamed("__i", "__ei").withColumnRenamed("__o", "end"), [*keys, "__ei"])
    return out.select(*keys, "start", "end", "total")
