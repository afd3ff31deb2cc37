"""Taxi trip jobs: loading both fleets and the trip report.

The two fleets share a layout but name their time columns differently
(``tpep_`` for yellow, ``lpep_`` for green). Every job reads only the columns
it needs, gives the times canonical names, and tags the fleet, so one plan
covers both fleets. Aggregations run on zone ids first and join the (small)
zone lookup afterwards, so the trip rows themselves are never joined.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from statistics import NormalDist

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from spindle.functions.columns import duration_minutes, hash_mod, to_cents
from spindle.operators.aggregate import column_stats, endpoint_traffic, hourly_traffic, zero_filled_counts
from spindle.operators.clean import iqr_filter, resolve_columns
from spindle.operators.features import global_positions, scaling_stats, standardize, standardized
from spindle.operators.joins import lookup_roles
from spindle.operators.ranking import top_k
from spindle.operators.stats import ols, pearson
from spindle.session import dataset_tag, job_path
from spindle.sources.sinks import write_table
from spindle.sources.tables import read_table

FLEET_TABLES = {"yellow": "yellow_trips", "green": "green_trips"}
TIME_COLUMNS = {
    "pickup_ts": ["tpep_pickup_datetime", "lpep_pickup_datetime"],
    "dropoff_ts": ["tpep_dropoff_datetime", "lpep_dropoff_datetime"],
}
DOUBLE_COLUMNS = ["passenger_count", "trip_distance", "fare_amount", "tip_amount", "total_amount"]
NUMERIC_COLUMNS = {
    "yellow": ["VendorID", "passenger_count", "trip_distance", "PULocationID", "DOLocationID",
               "payment_type", "fare_amount", "total_amount"],
    "green": ["VendorID", "passenger_count", "trip_distance", "PULocationID", "DOLocationID",
              "payment_type", "fare_amount", "total_amount", "trip_type"],
}


def read_fleet(spark: SparkSession, base_dir: str, fleet: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One fleet with canonical time names (pickup_ts, dropoff_ts) and a fleet tag."""
    df = resolve_columns(read_table(spark, base_dir, FLEET_TABLES[fleet]), TIME_COLUMNS)
    if columns is not None:
        df = df.select(*columns)
    return df.withColumn("fleet", F.lit(fleet))


def read_fleets(spark: SparkSession, base_dir: str, columns: Sequence[str]) -> DataFrame:
    """Both fleets stacked, restricted to shared columns (pruned at the scan)."""
    return read_fleet(spark, base_dir, "yellow", columns).unionByName(read_fleet(spark, base_dir, "green", columns))


def read_zones(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "taxi_zones")


# ---------------------------------------------------------------- loading

def load_trip_fleets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Canonical trip table of both fleets with zone names, stored by fleet."""
    trips = read_fleets(
        spark, base_dir,
        ["pickup_ts", "dropoff_ts", "PULocationID", "DOLocationID", "fare_amount", "tip_amount"],
    )
    named = lookup_roles(
        trips, read_zones(spark, base_dir), "LocationID",
        {"pu": "PULocationID", "do": "DOLocationID"}, {"Zone": "zone", "Borough": "borough"},
    )
    out = named.select(
        "fleet", "pickup_ts", "dropoff_ts",
        F.col("PULocationID").alias("pu_location_id"), F.col("DOLocationID").alias("do_location_id"),
        "pu_zone", "pu_borough", "do_zone", "do_borough", "fare_amount", "tip_amount",
    )
    path = job_path(spark, "taxi", dataset_tag(base_dir), "trips")
    # The whole table is replaced, so a fleet without trips keeps no old ones.
    out.write.mode("overwrite").partitionBy("fleet").parquet(path)
    return spark.read.schema(out.schema).parquet(path).select(*out.columns)


# ---------------------------------------------------------------- report sections

def trip_fare_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Min, max, mean and non-null count of every double column, per fleet."""
    trips = read_fleets(spark, base_dir, DOUBLE_COLUMNS)
    return column_stats(trips, DOUBLE_COLUMNS, by=["fleet"])


def most_expensive_route(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Top routes by pickup/dropoff zone name with the largest exact fare total."""
    trips = read_fleets(spark, base_dir, ["PULocationID", "DOLocationID", "fare_amount"])
    by_ids = trips.groupBy("fleet", "PULocationID", "DOLocationID").agg(
        F.sum(to_cents("fare_amount")).alias("fare"), F.count(F.lit(1)).alias("n")
    )
    named = lookup_roles(
        by_ids, read_zones(spark, base_dir), "LocationID",
        {"pu": "PULocationID", "do": "DOLocationID"}, {"Zone": "zone"},
    )
    routes = named.groupBy("fleet", "pu_zone", "do_zone").agg(
        F.sum("fare").cast("decimal(18,2)").alias("total_fare"), F.sum("n").cast("long").alias("trips")
    )
    ranked = top_k(
        routes, ["fleet"],
        [F.col("total_fare").desc(), F.col("pu_zone").asc_nulls_last(), F.col("do_zone").asc_nulls_last()], k,
    )
    return ranked.select("fleet", F.col("rank").cast("int"), "pu_zone", "do_zone", "total_fare", "trips")


def busiest_zone_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Departures plus arrivals per zone name and fleet, busiest first."""
    trips = read_fleets(spark, base_dir, ["PULocationID", "DOLocationID"])
    by_id = endpoint_traffic(trips, "PULocationID", "DOLocationID", by=["fleet"])
    zones = read_zones(spark, base_dir).select(F.col("LocationID").cast("long").alias("location_id"), "Zone")
    out = (
        by_id.join(zones, "location_id")
        .groupBy("fleet", F.col("Zone").alias("zone"))
        .agg(F.sum("departures").cast("long").alias("departures"), F.sum("arrivals").cast("long").alias("arrivals"))
        .withColumn("traffic", F.col("departures") + F.col("arrivals"))
    )
    return out.orderBy(F.col("fleet"), F.col("traffic").desc(), F.col("zone"))


def top_pickup_areas(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The k pickup zone names with the most trips, per fleet."""
    trips = read_fleets(spark, base_dir, ["PULocationID"])
    by_id = trips.groupBy("fleet", "PULocationID").agg(F.count(F.lit(1)).alias("n"))
    zones = read_zones(spark, base_dir).select(F.col("LocationID").cast("long").alias("PULocationID"), "Zone")
    by_zone = by_id.join(zones, "PULocationID").groupBy("fleet", F.col("Zone").alias("zone")).agg(
        F.sum("n").cast("long").alias("trip_count")
    )
    ranked = top_k(by_zone, ["fleet"], [F.col("trip_count").desc(), F.col("zone")], k)
    return ranked.select("fleet", F.col("rank").cast("int"), "zone", "trip_count")


def longest_trips(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k trips with the longest elapsed time, per fleet."""
    trips = read_fleets(spark, base_dir, ["pickup_ts", "dropoff_ts", "PULocationID", "DOLocationID", "fare_amount"])
    timed = trips.where(F.col("pickup_ts").isNotNull() & F.col("dropoff_ts").isNotNull()).withColumn(
        "duration_minutes", duration_minutes("pickup_ts", "dropoff_ts")
    )
    ranked = top_k(
        timed, ["fleet"],
        [F.col("duration_minutes").desc(), "pickup_ts", "dropoff_ts", "PULocationID", "DOLocationID", "fare_amount"],
        k,
    )
    return ranked.select(
        "fleet", F.col("rank").cast("int"), "pickup_ts", "dropoff_ts",
        F.col("PULocationID").alias("pu_location_id"), F.col("DOLocationID").alias("do_location_id"),
        "fare_amount", "duration_minutes",
    )


def route_hour_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips per pickup zone id, dropoff zone id and pickup hour, per fleet."""
    trips = read_fleets(spark, base_dir, ["pickup_ts", "PULocationID", "DOLocationID"])
    return trips.groupBy(
        "fleet",
        F.col("PULocationID").alias("pu_location_id"),
        F.col("DOLocationID").alias("do_location_id"),
        F.hour("pickup_ts").cast("int").alias("pickup_hour"),
    ).agg(F.count(F.lit(1)).alias("trips"))


def busiest_route_per_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per fleet and pickup hour, the zone-id pair with the most trips."""
    counts = route_hour_counts(spark, base_dir).where(F.col("pickup_hour").isNotNull())
    best = top_k(counts, ["fleet", "pickup_hour"], [F.col("trips").desc(), "pu_location_id", "do_location_id"], 1)
    return best.select("fleet", "pickup_hour", "pu_location_id", "do_location_id", "trips")


def busiest_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trip starts plus trip ends per hour of day, per fleet."""
    trips = read_fleets(spark, base_dir, ["pickup_ts", "dropoff_ts"])
    out = hourly_traffic(trips, "pickup_ts", "dropoff_ts", by=["fleet"])
    return out.select("fleet", F.col("hour").cast("int"), "starts", "ends", "total")


def tip_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of tip with every other numeric column, per fleet, ascending."""
    parts = []
    for fleet, columns in NUMERIC_COLUMNS.items():
        df = read_fleet(spark, base_dir, fleet, [*columns, "tip_amount"])
        corr = df.agg(*[pearson(F.col(c).cast("double"), F.col("tip_amount")).alias(c) for c in columns])
        entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("correlation")) for c in columns]
        parts.append(corr.select(F.lit(fleet).alias("fleet"), F.explode(F.array(*entries)).alias("s")).select("fleet", "s.*"))
    longf = parts[0].unionByName(parts[1])
    ranked = top_k(longf, ["fleet"], [F.col("correlation").asc_nulls_last(), "column_name"], 1_000)
    return ranked.select("fleet", "column_name", "correlation", F.col("rank").cast("int"))


def taxi_trip_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """All report sections per fleet as rows of (fleet, section, rank, item, value)."""
    def section(df: DataFrame, name: str, rank, item, value) -> DataFrame:
        return df.select(
            "fleet", F.lit(name).alias("section"), rank.cast("int").alias("rank"),
            item.cast("string").alias("item"), value.cast("double").alias("value"),
        )

    stats = trip_fare_stats(spark, base_dir)
    stats_long = stats.select(
        "fleet", "column_name",
        F.explode(F.array(
            F.struct(F.lit("min").alias("k"), F.col("min_value").alias("v")),
            F.struct(F.lit("max").alias("k"), F.col("max_value").alias("v")),
            F.struct(F.lit("mean").alias("k"), F.col("mean_value").alias("v")),
            F.struct(F.lit("non_null").alias("k"), F.col("non_null").cast("double").alias("v")),
        )).alias("s"),
    )
    sections = [
        section(stats_long, "statistics", F.lit(None), F.concat_ws(":", "column_name", "s.k"), F.col("s.v")),
        section(most_expensive_route(spark, base_dir), "most_expensive_route", F.col("rank"),
                F.concat_ws(" -> ", F.coalesce("pu_zone", F.lit("?")), F.coalesce("do_zone", F.lit("?"))), F.col("total_fare")),
        section(top_k(busiest_zone_traffic(spark, base_dir), ["fleet"], [F.col("traffic").desc(), "zone"], 1),
                "busiest_zone", F.col("rank"), F.col("zone"), F.col("traffic")),
        section(top_pickup_areas(spark, base_dir), "top_pickup_areas", F.col("rank"), F.col("zone"), F.col("trip_count")),
        section(longest_trips(spark, base_dir), "longest_trips", F.col("rank"),
                F.concat_ws(" -> ", F.col("pickup_ts").cast("string"), F.col("dropoff_ts").cast("string")),
                F.col("duration_minutes")),
        section(busiest_route_per_hour(spark, base_dir), "crowded_places_per_hour", F.col("pickup_hour"),
                F.concat_ws(" -> ", "pu_location_id", "do_location_id"), F.col("trips")),
        section(busiest_hours(spark, base_dir), "busiest_hours", F.col("hour"), F.col("hour"), F.col("total")),
        section(tip_correlations(spark, base_dir), "tip_correlations", F.col("rank"), F.col("column_name"), F.col("correlation")),
    ]
    out = sections[0]
    for s in sections[1:]:
        out = out.unionByName(s)
    return out


# ---------------------------------------------------------------- cleaning and quality

def trip_dedup_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct yellow trips with a rejection reason; clean and rejected rows stored apart."""
    trips = read_table(spark, base_dir, "yellow_trips")
    distinct = trips.distinct()
    reason = (
        F.when(F.col("fare_amount") < 0, "negative_fare")
        .when(F.col("tpep_dropoff_datetime") < F.col("tpep_pickup_datetime"), "dropoff_before_pickup")
        .when(
            (F.col("tpep_pickup_datetime") < F.lit("2023-03-01 00:00:00").cast("timestamp_ntz"))
            | (F.col("tpep_pickup_datetime") >= F.lit("2023-04-01 00:00:00").cast("timestamp_ntz")),
            "outside_period",
        )
    )
    classified = distinct.withColumn("reason", reason).persist(StorageLevel.MEMORY_AND_DISK)
    clean_path, quarantine_path = (
        job_path(spark, "taxi", dataset_tag(base_dir), "yellow_clean"),
        job_path(spark, "taxi", dataset_tag(base_dir), "yellow_quarantine"),
    )
    try:
        write_table(classified.where(F.col("reason").isNull()).drop("reason"), clean_path)
        write_table(classified.where(F.col("reason").isNotNull()), quarantine_path)
    finally:
        classified.unpersist()
    clean = spark.read.parquet(clean_path).withColumn("reason", F.lit(None).cast("string"))
    return clean.unionByName(spark.read.parquet(quarantine_path))


def fare_iqr_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yellow trips inside the 1.5-IQR fences of fare, then of distance."""
    return iqr_filter(read_table(spark, base_dir, "yellow_trips"), ["fare_amount", "trip_distance"], 1.5)


def approx_fare_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate fare quartiles and median per pickup zone (yellow).

    ``percentile_approx`` merges quantile sketches across partitions, so a
    zone with a tenth of all trips is never gathered into one task.
    """
    trips = read_table(spark, base_dir, "yellow_trips").where(F.col("fare_amount").isNotNull())
    q = trips.groupBy(F.col("PULocationID").alias("pu_location_id")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("fare_amount", [0.25, 0.5, 0.75], 10_000).alias("q"),
    )
    return q.select("pu_location_id", "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))


def approx_distinct_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct dropoff zones and pickup days per pickup zone, per fleet."""
    trips = read_fleets(spark, base_dir, ["pickup_ts", "PULocationID", "DOLocationID"])
    return trips.groupBy("fleet", F.col("PULocationID").alias("pu_location_id")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.approx_count_distinct("DOLocationID", 0.01).alias("dropoff_zones"),
        F.approx_count_distinct(F.to_date("pickup_ts"), 0.01).alias("pickup_days"),
    )


def zone_pair_counts(spark: SparkSession, base_dir: str, min_trips: int = 10) -> DataFrame:
    """Directed zone pairs with at least ``min_trips`` trips across both fleets."""
    trips = read_fleets(spark, base_dir, ["PULocationID", "DOLocationID"])
    return (
        trips.groupBy(F.col("PULocationID").alias("src"), F.col("DOLocationID").alias("dst"))
        .agg(F.count(F.lit(1)).alias("trips"))
        .where(F.col("trips") >= min_trips)
    )


def borough_payment_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zero-filled trips by pickup borough and payment type (yellow)."""
    trips = read_table(spark, base_dir, "yellow_trips").select("PULocationID", "payment_type")
    by_id = trips.groupBy("PULocationID", "payment_type").agg(F.count(F.lit(1)).alias("n"))
    zones = read_zones(spark, base_dir).select(F.col("LocationID").cast("long").alias("PULocationID"), "Borough")
    joined = by_id.join(zones, "PULocationID")
    out = zero_filled_counts(joined, "Borough", "payment_type", weight="n", row_name="borough", value_name="trips")
    return out.select("borough", F.col("payment_type").cast("long"), F.col("trips").cast("long"))


def fare_share_by_payment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of yellow trips per payment type, in percent.

    The grand total is the table's row count (answered from Parquet metadata).
    """
    trips = read_table(spark, base_dir, "yellow_trips")
    total = trips.count()
    counts = trips.groupBy("payment_type").agg(F.count(F.lit(1)).alias("trips"))
    return counts.select("payment_type", "trips", (F.lit(100.0) * F.col("trips") / F.lit(max(total, 1))).alias("pct"))


def daily_fleet_fares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum and mean fare and tip per fleet and pickup day."""
    trips = read_fleets(spark, base_dir, ["pickup_ts", "fare_amount", "tip_amount"])
    return trips.groupBy("fleet", F.to_date("pickup_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("fare_amount").alias("s_fare"), F.avg("fare_amount").alias("m_fare"),
        F.sum("tip_amount").alias("s_tip"), F.avg("tip_amount").alias("m_tip"),
    )


def fare_distance_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """OLS of yellow fare on distance and elapsed minutes, with fit statistics."""
    trips = read_table(spark, base_dir, "yellow_trips").select(
        "fare_amount", "trip_distance",
        duration_minutes("tpep_pickup_datetime", "tpep_dropoff_datetime").alias("duration_minutes"),
    )
    fit = ols(spark, trips, "fare_amount", ["trip_distance", "duration_minutes"])
    return fit.select("term", "coef", "std_err", "t_value", "p_value", "r_squared", "n")


# ---------------------------------------------------------------- DuckDB SQL
# DuckDB statements over the raw tables (registered as views under their
# names) that state what the jobs above return; the tests compare both.

_BOTH_FLEETS = """
  SELECT 'yellow' AS fleet, tpep_pickup_datetime AS pickup_ts, tpep_dropoff_datetime AS dropoff_ts,
         passenger_count, trip_distance, PULocationID, DOLocationID, fare_amount, tip_amount, total_amount
  FROM yellow_trips
  UNION ALL
  SELECT 'green', lpep_pickup_datetime, lpep_dropoff_datetime,
         passenger_count, trip_distance, PULocationID, DOLocationID, fare_amount, tip_amount, total_amount
  FROM green_trips
"""

TRIP_FARE_STATS_SQL = f"WITH t AS ({_BOTH_FLEETS})\n" + "\nUNION ALL\n".join(
    f"SELECT fleet, '{c}' AS column_name, CAST(min({c}) AS DOUBLE) AS min_value, "
    f"CAST(max({c}) AS DOUBLE) AS max_value, avg({c}) AS mean_value, count({c}) AS non_null "
    f"FROM t GROUP BY fleet"
    for c in DOUBLE_COLUMNS
)

MOST_EXPENSIVE_ROUTE_SQL = f"""
WITH t AS ({_BOTH_FLEETS}),
r AS (
  SELECT fleet, pz.Zone AS pu_zone, dz.Zone AS do_zone,
         CAST(SUM(CAST(fare_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_fare, COUNT(*) AS trips
  FROM t LEFT JOIN taxi_zones pz ON t.PULocationID = pz.LocationID
         LEFT JOIN taxi_zones dz ON t.DOLocationID = dz.LocationID
  GROUP BY 1, 2, 3)
SELECT fleet, CAST(rk AS INTEGER) AS rank, pu_zone, do_zone, total_fare, trips FROM (
  SELECT *, row_number() OVER (PARTITION BY fleet
            ORDER BY total_fare DESC, pu_zone ASC NULLS LAST, do_zone ASC NULLS LAST) AS rk FROM r)
WHERE rk <= 10
"""

BUSIEST_ZONE_TRAFFIC_SQL = f"""
WITH t AS ({_BOTH_FLEETS}),
d AS (SELECT fleet, z.Zone AS zone, COUNT(*) AS n FROM t JOIN taxi_zones z ON t.PULocationID = z.LocationID GROUP BY 1, 2),
a AS (SELECT fleet, z.Zone AS zone, COUNT(*) AS n FROM t JOIN taxi_zones z ON t.DOLocationID = z.LocationID GROUP BY 1, 2)
SELECT COALESCE(d.fleet, a.fleet) AS fleet, COALESCE(d.zone, a.zone) AS zone,
       COALESCE(d.n, 0) AS departures, COALESCE(a.n, 0) AS arrivals,
       COALESCE(d.n, 0) + COALESCE(a.n, 0) AS traffic
FROM d FULL OUTER JOIN a ON d.fleet = a.fleet AND d.zone = a.zone
"""

TOP_PICKUP_AREAS_SQL = f"""
WITH t AS ({_BOTH_FLEETS}),
c AS (SELECT fleet, z.Zone AS zone, COUNT(*) AS trip_count
      FROM t JOIN taxi_zones z ON t.PULocationID = z.LocationID GROUP BY 1, 2)
SELECT fleet, CAST(rk AS INTEGER) AS rank, zone, trip_count FROM (
  SELECT *, row_number() OVER (PARTITION BY fleet ORDER BY trip_count DESC, zone) AS rk FROM c)
WHERE rk <= 5
"""

LONGEST_TRIPS_SQL = f"""
WITH t AS ({_BOTH_FLEETS}),
d AS (SELECT fleet, pickup_ts, dropoff_ts, PULocationID AS pu_location_id, DOLocationID AS do_location_id,
             fare_amount, epoch_us(dropoff_ts - pickup_ts) / 60000000.0 AS duration_minutes
      FROM t WHERE pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL)
SELECT fleet, CAST(rk AS INTEGER) AS rank, pickup_ts, dropoff_ts, pu_location_id, do_location_id,
       fare_amount, CAST(duration_minutes AS DOUBLE) AS duration_minutes FROM (
  SELECT *, row_number() OVER (PARTITION BY fleet ORDER BY duration_minutes DESC, pickup_ts, dropoff_ts,
         pu_location_id, do_location_id, fare_amount) AS rk FROM d)
WHERE rk <= 10
"""

ROUTE_HOUR_COUNTS_SQL = f"""
WITH t AS ({_BOTH_FLEETS})
SELECT fleet, PULocationID AS pu_location_id, DOLocationID AS do_location_id,
       CAST(hour(pickup_ts) AS INTEGER) AS pickup_hour, COUNT(*) AS trips
FROM t GROUP BY 1, 2, 3, 4
"""

BUSIEST_ROUTE_PER_HOUR_SQL = f"""
WITH c AS ({ROUTE_HOUR_COUNTS_SQL})
SELECT fleet, pickup_hour, pu_location_id, do_location_id, trips FROM (
  SELECT *, row_number() OVER (PARTITION BY fleet, pickup_hour
            ORDER BY trips DESC, pu_location_id, do_location_id) AS rk
  FROM c WHERE pickup_hour IS NOT NULL)
WHERE rk = 1
"""

BUSIEST_HOURS_SQL = f"""
WITH t AS ({_BOTH_FLEETS}),
s AS (SELECT fleet, CAST(hour(pickup_ts) AS INTEGER) AS hour, COUNT(*) AS n FROM t WHERE pickup_ts IS NOT NULL GROUP BY 1, 2),
e AS (SELECT fleet, CAST(hour(dropoff_ts) AS INTEGER) AS hour, COUNT(*) AS n FROM t WHERE dropoff_ts IS NOT NULL GROUP BY 1, 2)
SELECT COALESCE(s.fleet, e.fleet) AS fleet, COALESCE(s.hour, e.hour) AS hour,
       COALESCE(s.n, 0) AS starts, COALESCE(e.n, 0) AS ends, COALESCE(s.n, 0) + COALESCE(e.n, 0) AS total
FROM s FULL OUTER JOIN e ON s.fleet = e.fleet AND s.hour = e.hour
"""


def _tip_corr_sql() -> str:
    parts = []
    for fleet, columns in NUMERIC_COLUMNS.items():
        table = FLEET_TABLES[fleet]
        for c in columns:
            parts.append(
                f"SELECT '{fleet}' AS fleet, '{c}' AS column_name, "
                f"CASE WHEN regr_sxx(tip_amount, CAST({c} AS DOUBLE)) * regr_syy(tip_amount, CAST({c} AS DOUBLE)) > 0 "
                f"THEN regr_sxy(tip_amount, CAST({c} AS DOUBLE)) / sqrt(regr_sxx(tip_amount, CAST({c} AS DOUBLE)) "
                f"* regr_syy(tip_amount, CAST({c} AS DOUBLE))) END AS correlation FROM {table}"
            )
    body = "\nUNION ALL\n".join(parts)
    return (
        f"WITH c AS ({body})\n"
        "SELECT fleet, column_name, correlation, CAST(row_number() OVER (PARTITION BY fleet "
        "ORDER BY correlation ASC NULLS LAST, column_name) AS INTEGER) AS rank FROM c"
    )


TIP_CORRELATIONS_SQL = _tip_corr_sql()

TRIP_DEDUP_QUARANTINE_SQL = """
SELECT *, CASE WHEN fare_amount < 0 THEN 'negative_fare'
               WHEN tpep_dropoff_datetime < tpep_pickup_datetime THEN 'dropoff_before_pickup'
               WHEN tpep_pickup_datetime < TIMESTAMP '2023-03-01' OR tpep_pickup_datetime >= TIMESTAMP '2023-04-01'
                 THEN 'outside_period' END AS reason
FROM (SELECT DISTINCT * FROM yellow_trips)
"""

FARE_IQR_FILTER_SQL = """
WITH q1 AS (SELECT quantile_cont(fare_amount, 0.25) AS a, quantile_cont(fare_amount, 0.75) AS b FROM yellow_trips),
k1 AS (SELECT y.* FROM yellow_trips y, q1
       WHERE y.fare_amount IS NULL OR y.fare_amount BETWEEN q1.a - 1.5 * (q1.b - q1.a) AND q1.b + 1.5 * (q1.b - q1.a)),
q2 AS (SELECT quantile_cont(trip_distance, 0.25) AS a, quantile_cont(trip_distance, 0.75) AS b FROM k1)
SELECT k1.* FROM k1, q2
WHERE k1.trip_distance IS NULL OR k1.trip_distance BETWEEN q2.a - 1.5 * (q2.b - q2.a) AND q2.b + 1.5 * (q2.b - q2.a)
"""

ZONE_PAIR_COUNTS_SQL = f"""
WITH t AS ({_BOTH_FLEETS})
SELECT PULocationID AS src, DOLocationID AS dst, COUNT(*) AS trips FROM t GROUP BY 1, 2 HAVING COUNT(*) >= 10
"""

BOROUGH_PAYMENT_CROSSTAB_SQL = """
WITH j AS (SELECT z.Borough AS borough, y.payment_type FROM yellow_trips y JOIN taxi_zones z ON y.PULocationID = z.LocationID
           WHERE z.Borough IS NOT NULL AND y.payment_type IS NOT NULL),
b AS (SELECT DISTINCT borough FROM j), p AS (SELECT DISTINCT payment_type FROM j),
c AS (SELECT borough, payment_type, COUNT(*) AS n FROM j GROUP BY 1, 2)
SELECT b.borough, p.payment_type, COALESCE(c.n, 0) AS trips
FROM b CROSS JOIN p LEFT JOIN c ON c.borough = b.borough AND c.payment_type = p.payment_type
"""

FARE_SHARE_BY_PAYMENT_SQL = """
SELECT payment_type, COUNT(*) AS trips, 100.0 * COUNT(*) / SUM(COUNT(*)) OVER () AS pct
FROM yellow_trips GROUP BY payment_type
"""

DAILY_FLEET_FARES_SQL = f"""
WITH t AS ({_BOTH_FLEETS})
SELECT fleet, CAST(pickup_ts AS DATE) AS day, COUNT(*) AS trips, SUM(fare_amount) AS s_fare, AVG(fare_amount) AS m_fare,
       SUM(tip_amount) AS s_tip, AVG(tip_amount) AS m_tip
FROM t GROUP BY 1, 2
"""

LOAD_TRIP_FLEETS_SQL = f"""
WITH t AS ({_BOTH_FLEETS})
SELECT fleet, pickup_ts, dropoff_ts, PULocationID AS pu_location_id, DOLocationID AS do_location_id,
       pz.Zone AS pu_zone, pz.Borough AS pu_borough, dz.Zone AS do_zone, dz.Borough AS do_borough,
       fare_amount, tip_amount
FROM t LEFT JOIN taxi_zones pz ON t.PULocationID = pz.LocationID
       LEFT JOIN taxi_zones dz ON t.DOLocationID = dz.LocationID
"""

APPROX_EXACT_COUNTS_SQL = f"""
WITH t AS ({_BOTH_FLEETS})
SELECT fleet, PULocationID AS pu_location_id, COUNT(*) AS trips, COUNT(DISTINCT DOLocationID) AS dropoff_zones,
       COUNT(DISTINCT CAST(pickup_ts AS DATE)) AS pickup_days
FROM t GROUP BY 1, 2
"""


# ---------------------------------------------------------------- demand model

def hourly_demand(spark: SparkSession, base_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Yellow trips per pickup hour with calendar and trip-condition features, of all
    trips or of those from ``start`` to before ``end`` (ISO dates).

    Columns: hour_start, demand (trips), mean_distance, mean_passengers, hour (0-23)
    and weekday (1 = Sunday ... 7 = Saturday).
    """
    trips = read_table(spark, base_dir, "yellow_trips").where(F.col("tpep_pickup_datetime").isNotNull())
    if start:
        trips = trips.where(F.col("tpep_pickup_datetime") >= F.lit(start).cast("timestamp_ntz"))
    if end:
        trips = trips.where(F.col("tpep_pickup_datetime") < F.lit(end).cast("timestamp_ntz"))
    return trips.groupBy(F.date_trunc("hour", "tpep_pickup_datetime").alias("hour_start")).agg(
        F.count(F.lit(1)).cast("double").alias("demand"),
        F.avg("trip_distance").alias("mean_distance"),
        F.avg("passenger_count").alias("mean_passengers"),
    ).withColumns({
        "hour": F.hour("hour_start"),
        "weekday": F.dayofweek("hour_start"),
    })


def rental_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bikes rented per hour with weather and calendar features.

    Only functioning days count. The dew point follows temperature and humidity and is left out.
    """
    day = F.try_to_timestamp("date", F.lit("d/M/yyyy"))
    return read_table(spark, base_dir, "bike_rentals").where("functioning_day = 'Yes'").select(
        F.col("rental_id").alias("id"), F.col("rented_bike_count").cast("double").alias("demand"), "hour",
        F.dayofweek(day).alias("weekday"), *[F.col(c).cast("double").alias(c) for c in WEATHER],
        (F.col("holiday") == "Holiday").cast("double").alias("is_holiday"),
        *[(F.col("seasons") == s).cast("double").alias(s.lower()) for s in ("Spring", "Summer", "Autumn")],
    )


WEATHER = ["temperature", "humidity", "wind_speed", "visibility", "solar_radiation", "rainfall", "snowfall"]
RENTAL_FEATURES = [*WEATHER, "is_holiday", "spring", "summer", "autumn"]


def bike_rental_regression(spark: SparkSession, base_dir: str, alpha: float = 0.05) -> DataFrame:
    """Linear models of bikes rented per hour on weather and calendar, by ``compare_linear_models``."""
    return compare_linear_models(spark, rental_demand(spark, base_dir), RENTAL_FEATURES, alpha)


@F.pandas_udf(DoubleType())
def normal_quantile(p: pd.Series) -> pd.Series:
    """Quantile of the standard normal distribution."""
    return p.map(NormalDist().inv_cdf)


def rental_residual_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Are the errors of the bike rental model normal? One point of the quantile plot per
    training row: its standardised residual and the normal quantile of the residual's place."""
    rows, is_test, features = model_rows(rental_demand(spark, base_dir), RENTAL_FEATURES)
    train = standardize(rows.where(~is_test), features)
    error = F.col("demand") - fitted(ols(spark, train, "demand", features).collect())
    errors = train.select(F.col("id").alias("rental_id"), error.alias("sample_quantile"))
    place = (F.col("position") + 1) / F.lit(errors.count() + 1)
    placed = global_positions(errors, "sample_quantile", ["rental_id"]).withColumn("theoretical_quantile", normal_quantile(place))
    return standardize(placed, ["sample_quantile"]).select("rental_id", "sample_quantile", "theoretical_quantile")


def model_rows(data: DataFrame, numeric: list[str]) -> tuple[DataFrame, Column, list[str]]:
    """Rows for linear models of ``demand``, the condition for test rows and the features.

    Drops rows whose demand lies outside 1.5 IQR or that have a null; ``hour`` and
    ``weekday`` are one-hot encoded without their first level; a hash of ``id`` splits 75/25.
    """
    data = iqr_filter(data, ["demand"]).dropna()
    dummies = {f"hour_{h}": (F.col("hour") == h).cast("double") for h in range(1, 24)}
    dummies.update({f"weekday_{d}": (F.col("weekday") == d).cast("double") for d in range(2, 8)})
    return data.withColumns(dummies), hash_mod("id", 4) == 0, [*numeric, *dummies]


def fitted(coefficients: list[Row]) -> Column:
    """The value that the coefficients of a linear model give a row."""
    value = F.lit(0.0)
    for r in coefficients:
        value = value + F.lit(r["coef"] or 0.0) * (F.lit(1.0) if r["term"] == "intercept" else F.col(r["term"]))
    return value


def hourly_demand_regression(spark: SparkSession, base_dir: str, alpha: float = 0.05) -> DataFrame:
    """Linear models of taxi trips per hour on trip conditions and calendar, by ``compare_linear_models``."""
    data = hourly_demand(spark, base_dir).withColumn("id", F.col("hour_start").cast("string"))
    return compare_linear_models(spark, data, ["mean_distance", "mean_passengers"], alpha)


def compare_linear_models(spark: SparkSession, data: DataFrame, numeric: list[str], alpha: float) -> DataFrame:
    """Raw, standardised and p-value-pruned linear models of the column ``demand``.

    Rows, features and the split come from ``model_rows``. The standardised model uses training means and deviations; the
    pruned model refits without features whose p-value is above ``alpha``. Errors
    are in units of demand on the test rows.
    """
    from spindle.operators.evaluate import regression_errors

    data, is_test, features = model_rows(data, numeric)
    data = data.persist(StorageLevel.MEMORY_AND_DISK)  # every fit below reads these few columns
    train, test = data.where(~is_test), data.where(is_test)
    stats = scaling_stats(train, features)
    z = {c: standardized(c, stats) for c in features}
    models = {
        "raw": (train, test, features),
        "standardised": (train.withColumns(z), test.withColumns(z), features),
    }
    raw_fit = ols(spark, train, "demand", features)
    keep = [r["term"] for r in raw_fit.where((F.col("term") != "intercept") & (F.col("p_value") <= alpha)).collect()]
    models["pruned"] = (train, test, keep or numeric)
    rows = []
    for name, (tr, te, cols) in models.items():
        fit = ols(spark, tr, "demand", cols).collect()
        err = regression_errors(te.withColumn("p", fitted(fit)), "demand", "p").first()
        tss = te.agg(F.var_pop("demand")).first()[0] or 0.0
        r2 = 1.0 - (err["rmse"] ** 2) / tss if tss else None
        rows.append((name, len(cols), fit[0]["r_squared"], r2, err["rmse"], err["mape"], "+".join(cols)))
    data.unpersist()
    return spark.createDataFrame(
        rows,
        "model string, features int, train_r2 double, test_r2 double, test_rmse double, test_mape double, feature_list string",
    )


#: Days of trips that a forecast may use.
HISTORY_DAYS = 24


def zone_demand_forecast(spark: SparkSession, base_dir: str, start: str = "2023-03-25") -> DataFrame:
    """Trips per pickup zone and hour in the seven days from ``start``: real, a week before, and forecast.

    The forecast is halfway between the mean of the same weekday and hour and that of
    the same hour on all days. Trips are counted once, by zone, hour and weekday.
    """
    first = dt.date.fromisoformat(start)
    trips = None
    for fleet, table in FLEET_TABLES.items():
        rows = resolve_columns(read_table(spark, base_dir, table), TIME_COLUMNS)
        span = [F.lit(first + dt.timedelta(days=d)).cast("timestamp_ntz") for d in (-HISTORY_DAYS, 7)]
        rows = rows.where((F.col("pickup_ts") >= span[0]) & (F.col("pickup_ts") < span[1])).dropDuplicates()
        rows = rows.select(F.col("PULocationID").alias("zone_id"), F.hour("pickup_ts").alias("hour"), F.to_date("pickup_ts").alias("on"))
        trips = rows if trips is None else trips.unionByName(rows)
    after = F.date_diff("on", F.lit(first))
    counted = trips.withColumn("after", after).withColumn("ahead", F.pmod("after", F.lit(7))).groupBy("zone_id", "hour", "ahead").agg(
        F.count_if(F.col("after") >= 0).alias("trips"), F.count_if(F.col("after") == F.col("ahead") - 7).alias("last_week"),
        F.count_if(F.col("after") < 0).alias("past"),
    )
    zones = read_zones(spark, base_dir).select(F.col("LocationID").cast("long").alias("zone_id")).distinct()
    cells = zones.select("zone_id", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("ahead")).select(
        "zone_id", "ahead", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")
    )
    filled = cells.join(counted, ["zone_id", "hour", "ahead"], "left").fillna(0)
    weekdays = F.array(*[F.lit(len(range(ahead - 7, -HISTORY_DAYS - 1, -7))) for ahead in range(7)])
    same_weekday = F.col("past") / F.get(weekdays, F.col("ahead"))
    all_days = F.sum("past").over(Window.partitionBy("zone_id", "hour")) / HISTORY_DAYS
    return filled.select(
        "zone_id", F.date_add(F.lit(first), F.col("ahead")).alias("day"), "hour", "trips", "last_week",
        ((same_weekday + all_days) / 2).alias("forecast"),
    )


HOURLY_DEMAND_SQL = """
SELECT date_trunc('hour', tpep_pickup_datetime) AS hour_start, CAST(COUNT(*) AS DOUBLE) AS demand,
       AVG(trip_distance) AS mean_distance, AVG(passenger_count) AS mean_passengers,
       CAST(hour(date_trunc('hour', tpep_pickup_datetime)) AS INTEGER) AS hour,
       CAST(dayofweek(date_trunc('hour', tpep_pickup_datetime)) + 1 AS INTEGER) AS weekday
FROM yellow_trips
WHERE tpep_pickup_datetime IS NOT NULL
GROUP BY 1
"""
