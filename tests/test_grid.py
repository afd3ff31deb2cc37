"""Best-rectangle golden cases."""

from pyspark.sql import functions as F

from spindle.operators.grid import cell_position, max_sum_rectangle
from spindle.operators.timeseries import max_sum_segment

GRID = [[60, 44, -41, 1], [60, -69, 97, -1], [0, -27, 34, 6], [-58, -5, -62, 96]]


def _cells(spark, grid):
    rows = [("g", r, c, v) for r, line in enumerate(grid) for c, v in enumerate(line)]
    return spark.createDataFrame(rows, "g string, r int, c int, v long")


def test_golden_rectangle_and_site(spark):
    best = max_sum_rectangle(_cells(spark, GRID), ["g"], "r", "c", "v", 4, 4)
    site = best.select(
        "*",
        cell_position(41.099686, 41.110912, 4, F.col("top_row"), F.col("bottom_row")).alias("lat"),
        cell_position(29.015362, 29.036613, 4, F.col("left_col"), F.col("right_col")).alias("lon"),
    ).first()
    assert (site["max"], site.top_row, site.bottom_row, site.left_col, site.right_col) == (170, 1, 3, 2, 3)
    assert abs(site.lat - 41.105299) < 1e-9 and abs(site.lon - 29.0259875) < 1e-9


def test_all_negative_grid(spark):
    best = max_sum_rectangle(_cells(spark, [[-1, -2], [-3, -4]]), ["g"], "r", "c", "v", 2, 2).first()
    assert (best["max"], best.top_row, best.bottom_row, best.left_col, best.right_col) == (0, -1, -1, -1, -1)


def test_segment_keeps_its_own_start(spark):
    df = spark.createDataFrame([("s", 0, 5), ("s", 1, -10), ("s", 2, 1)], "k string, i int, x long")
    r = max_sum_segment(df, "k", "i", "x").first()
    assert (r.start, r.end, r.total) == (0, 0, 5)
