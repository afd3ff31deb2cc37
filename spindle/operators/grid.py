"""Best rectangle of a signed grid and its map position.

Points are summed into cells first, so the work depends on the grid shape
(rows x rows/2 x columns strip sums), not on the number of points.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spindle.operators.ranking import top_k
from spindle.operators.timeseries import max_sum_segment


def max_sum_rectangle(
    cells: DataFrame, keys: Sequence[str], row: str, col: str, value: str, n_rows: int, n_cols: int
) -> DataFrame:
    """Per grid, the rectangle of cells with the largest sum (2-D Kadane over row strips).

    Returns (keys..., max, top_row, bottom_row, left_col, right_col). Ties go
    to the lowest left, right, bottom, then top. When no rectangle has a
    positive sum, max is 0 and every bound is -1.
    """
    keys = list(keys)
    summed = cells.groupBy(*keys, F.col(row).alias("r"), F.col(col).alias("c")).agg(F.sum(value).alias("v"))
    grids = summed.select(*keys).distinct()
    full = grids.select(*keys, F.explode(F.sequence(F.lit(0), F.lit(n_rows - 1))).alias("r")).select(
        *keys, "r", F.explode(F.sequence(F.lit(0), F.lit(n_cols - 1))).alias("c")
    )
    filled = full.join(summed, [*keys, "r", "c"], "left").withColumn("v", F.coalesce("v", F.lit(0)).cast("long"))
    down = Window.partitionBy(*keys, "c").orderBy("r").rowsBetween(Window.unboundedPreceding, 0)
    prefix = filled.withColumn("P", F.sum("v").over(down))
    bottoms = prefix.select(*keys, "c", F.col("r").alias("bottom_row"), F.col("P").alias("Pb"))
    tops = prefix.select(*keys, "c", (F.col("r") + 1).alias("top_row"), F.col("P").alias("Pt")).where(
        F.col("top_row") < n_rows
    ).unionByName(full.where(F.col("r") == 0).select(*keys, "c", F.lit(0).alias("top_row"), F.lit(0).cast("long").alias("Pt")))
    strips = bottoms.join(tops, [*keys, "c"]).where(F.col("top_row") <= F.col("bottom_row")).select(
        *keys, "top_row", "bottom_row", "c", (F.col("Pb") - F.col("Pt")).alias("s")
    )
    runs = max_sum_segment(strips, [*keys, "top_row", "bottom_row"], "c", "s")
    best = top_k(
        runs, keys, [F.col("total").desc(), F.col("start"), F.col("end"), F.col("bottom_row"), F.col("top_row")], 1
    )
    pos = F.col("total") > 0
    return best.select(
        *keys,
        F.when(pos, F.col("total")).otherwise(F.lit(0)).cast("long").alias("max"),
        *[F.when(pos, F.col(c)).otherwise(F.lit(-1)).cast("int").alias(a) for c, a in
          [("top_row", "top_row"), ("bottom_row", "bottom_row"), ("start", "left_col"), ("end", "right_col")]],
    )


def cell_position(lower: float, upper: float, cells: int, lo_index, hi_index):
    """Lower edge of the middle cell of [lo_index, hi_index] on one axis."""
    size = (upper - lower) / cells
    return F.lit(lower) + F.floor((lo_index + hi_index) / 2) * F.lit(size)
