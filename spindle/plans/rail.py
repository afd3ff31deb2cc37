"""Rail ridership jobs: coordinate repair, station totals, age-group
distributions and paired tests, and monthly line shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.functions.columns import normalise_code, repair_coordinate
from spindle.operators.aggregate import zero_filled_counts
from spindle.operators.stats import paired_t_tests
from spindle.sources.tables import read_table

COLUMNS = [
    "transaction_year", "transaction_month", "line", "station_name", "station_number", "town", "age_group",
    "passage_cnt", "passanger_cnt", "latitude", "longitude",
]


def rail_coordinate_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows with repaired double coordinates and trimmed upper-case line codes."""
    r = read_table(spark, base_dir, "rail_passages")
    return r.withColumns({
        "line": normalise_code("line"),
        "latitude": repair_coordinate("latitude"),
        "longitude": repair_coordinate("longitude"),
    }).select(*COLUMNS)


def rail_station_geo_totals(spark: SparkSession, base_dir: str, year: int = 2022) -> DataFrame:
    """Passages per station of one year with valid coordinates and a 10-50 display radius."""
    r = rail_coordinate_repair(spark, base_dir).where(
        (F.col("transaction_year") == year) & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )
    st = r.groupBy("station_number").agg(
        F.min("station_name").alias("station_name"), F.min("latitude").alias("latitude"),
        F.min("longitude").alias("longitude"), F.sum("passage_cnt").cast("long").alias("total"),
    )
    span = st.agg(F.min("total").alias("lo"), F.max("total").alias("hi")).first()
    lo, hi = span["lo"], span["hi"]
    if lo is None or hi == lo:
        radius = F.lit(10.0)
    else:
        radius = 10.0 + 40.0 * (F.col("total") - F.lit(lo)) / F.lit(hi - lo)
    return st.select(
        "station_number", "station_name", "latitude", "longitude", "total", radius.alias("radius")
    )


def rail_age_station_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """P(station | age group) from passenger weights, 0 for unseen pairs."""
    r = read_table(spark, base_dir, "rail_passages").withColumn("w", F.coalesce("passanger_cnt", F.lit(0)))
    grid = zero_filled_counts(r, "station_number", "age_group", weight="w", value_name="weight")
    sums = grid.groupBy("age_group").agg(F.sum("weight").alias("__total"))
    return grid.join(sums, "age_group").select(
        "age_group", "station_number", F.col("weight").cast("long"),
        F.when(F.col("__total") > 0, F.col("weight") / F.col("__total")).alias("p"),
    )


def rail_age_paired_tests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paired t-tests between every two age groups on station passenger totals."""
    r = read_table(spark, base_dir, "rail_passages")
    totals = r.groupBy("age_group", "station_number").agg(
        F.coalesce(F.sum("passanger_cnt"), F.lit(0)).alias("total")
    )
    return paired_t_tests(totals, "age_group", "station_number", "total")


def rail_monthly_line_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages and passengers per line and month, with each line's share of the month."""
    r = read_table(spark, base_dir, "rail_passages").withColumn("line", normalise_code("line"))
    per = r.groupBy("line", "transaction_year", "transaction_month").agg(
        F.sum("passage_cnt").cast("long").alias("passages"),
        F.coalesce(F.sum("passanger_cnt"), F.lit(0)).cast("long").alias("passengers"),
    )
    month = per.groupBy("transaction_year", "transaction_month").agg(F.sum("passages").alias("__all"))
    return per.join(month, ["transaction_year", "transaction_month"]).select(
        "line", "transaction_year", "transaction_month", "passages", "passengers",
        F.when(F.col("__all") != 0, F.col("passages") / F.col("__all")).alias("share"),
    )


# ---------------------------------------------------------------- expected results in DuckDB SQL

def _repair_sql(c: str) -> str:
    t = f"trim({c})"
    return (
        f"CASE WHEN {c} IS NULL OR upper({t}) = 'NULL' THEN NULL "
        f"WHEN regexp_matches({t}, '^[0-9]+$') THEN TRY_CAST(regexp_replace({t}, '^([0-9]{{2}})', '\\1.') AS DOUBLE) "
        f"ELSE TRY_CAST({t} AS DOUBLE) END"
    )


RAIL_COORDINATE_REPAIR_SQL = f"""
SELECT transaction_year, transaction_month, upper(trim(line)) AS line, station_name, station_number, town, age_group,
       passage_cnt, passanger_cnt, {_repair_sql('latitude')} AS latitude, {_repair_sql('longitude')} AS longitude
FROM rail_passages
"""

RAIL_STATION_GEO_TOTALS_SQL = f"""
WITH r AS ({RAIL_COORDINATE_REPAIR_SQL}),
s AS (SELECT station_number, min(station_name) AS station_name, min(latitude) AS latitude, min(longitude) AS longitude,
             SUM(passage_cnt) AS total
      FROM r WHERE transaction_year = 2022 AND latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1),
m AS (SELECT min(total) AS lo, max(total) AS hi FROM s)
SELECT station_number, station_name, latitude, longitude, CAST(total AS BIGINT) AS total,
       CASE WHEN hi = lo THEN 10.0 ELSE 10.0 + 40.0 * (total - lo) / (hi - lo) END AS radius FROM s, m
"""

RAIL_AGE_STATION_DISTRIBUTION_SQL = """
WITH a AS (SELECT DISTINCT age_group FROM rail_passages), s AS (SELECT DISTINCT station_number FROM rail_passages),
w AS (SELECT age_group, station_number, SUM(COALESCE(passanger_cnt, 0)) AS w FROM rail_passages GROUP BY 1, 2),
g AS (SELECT a.age_group, s.station_number, CAST(COALESCE(w.w, 0) AS BIGINT) AS weight
      FROM a CROSS JOIN s LEFT JOIN w ON w.age_group = a.age_group AND w.station_number = s.station_number)
SELECT age_group, station_number, weight,
       CASE WHEN SUM(weight) OVER (PARTITION BY age_group) > 0 THEN weight / SUM(weight) OVER (PARTITION BY age_group) END AS p
FROM g
"""

RAIL_AGE_PAIRED_TESTS_SQL = """
WITH t AS (SELECT age_group, station_number, COALESCE(SUM(passanger_cnt), 0) AS total FROM rail_passages GROUP BY 1, 2),
d AS (SELECT a.age_group AS group_a, b.age_group AS group_b, CAST(a.total - b.total AS DOUBLE) AS d
      FROM t a JOIN t b ON a.station_number = b.station_number AND a.age_group < b.age_group),
s AS (SELECT group_a, group_b, COUNT(*) AS n, AVG(d) AS mean_diff, stddev_samp(d) AS sd FROM d GROUP BY 1, 2)
SELECT group_a, group_b, n, mean_diff,
       CASE WHEN n >= 2 AND sd > 0 THEN mean_diff / (sd / sqrt(n)) END AS t_stat,
       CASE WHEN n >= 2 THEN n - 1 END AS df
FROM s
"""

RAIL_MONTHLY_LINE_TOTALS_SQL = """
WITH p AS (SELECT upper(trim(line)) AS line, transaction_year, transaction_month, CAST(SUM(passage_cnt) AS BIGINT) AS passages,
                  CAST(COALESCE(SUM(passanger_cnt), 0) AS BIGINT) AS passengers FROM rail_passages GROUP BY 1, 2, 3)
SELECT *, CASE WHEN SUM(passages) OVER (PARTITION BY transaction_year, transaction_month) <> 0
          THEN passages / SUM(passages) OVER (PARTITION BY transaction_year, transaction_month) END AS share FROM p
"""


def rail_growth_best_site(spark: SparkSession, base_dir: str, grid: int = 12) -> DataFrame:
    """Where ridership grows: the grid rectangle with the largest signed station vote sum.

    Each station with valid coordinates votes +1 if its passages rose from
    2021 to 2022, -1 if they fell, 0 otherwise. Stations are binned into a
    grid x grid map over their bounding box (row 0 in the south, column 0 in
    the west); the best rectangle is found by ``max_sum_rectangle`` and its
    site is the lower-left corner of its middle cell.
    """
    from spindle.operators.grid import cell_position, max_sum_rectangle

    r = rail_coordinate_repair(spark, base_dir).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    st = r.groupBy("station_number").agg(
        F.min("latitude").alias("lat"), F.min("longitude").alias("lon"),
        F.sum(F.when(F.col("transaction_year") == 2022, F.col("passage_cnt")).otherwise(0)).alias("p22"),
        F.sum(F.when(F.col("transaction_year") == 2021, F.col("passage_cnt")).otherwise(0)).alias("p21"),
    ).withColumn("vote", F.signum(F.col("p22") - F.col("p21")).cast("long"))
    b = st.agg(F.min("lat").alias("a"), F.max("lat").alias("b"), F.min("lon").alias("c"), F.max("lon").alias("d")).first()
    schema = ("max bigint, top_row int, bottom_row int, left_col int, right_col int, "
              "latitude double, longitude double, stations bigint")
    if b["a"] is None:
        return spark.createDataFrame([], schema)
    lat0, lat1, lon0, lon1 = float(b["a"]), float(b["b"]), float(b["c"]), float(b["d"])

    def cell(x, lo, hi):
        if hi <= lo:
            return F.lit(0)
        return F.least(F.floor((F.col(x) - F.lit(lo)) / F.lit((hi - lo) / grid)).cast("int"), F.lit(grid - 1))

    cells = st.select(F.lit("rail").alias("g"), cell("lat", lat0, lat1).alias("row"), cell("lon", lon0, lon1).alias("col"), "vote")
    best = max_sum_rectangle(cells, ["g"], "row", "col", "vote", grid, grid)
    found = F.col("max") > 0
    n = st.count()
    return best.select(
        "max", "top_row", "bottom_row", "left_col", "right_col",
        F.when(found, cell_position(lat0, lat1, grid, F.col("top_row"), F.col("bottom_row"))).alias("latitude"),
        F.when(found, cell_position(lon0, lon1, grid, F.col("left_col"), F.col("right_col"))).alias("longitude"),
        F.lit(n).cast("long").alias("stations"),
    )
