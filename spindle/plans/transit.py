"""Station totals from ferry routes and map placemarks.

Routes arrive as delimited text: a route names its stops separated by '-',
and its trip count uses '.' as a thousands separator ('26.879' is 26879).
Every route adds its trips once to each station it stops at; stations are
located from KML placemarks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.functions.columns import parse_grouped_number, split_route
from spindle.operators.aggregate import membership_totals
from spindle.session import dataset_tag, job_path
from spindle.sources.files import PLACEMARK_SCHEMA, placemark_positions, read_delimited, read_placemarks
from spindle.sources.sinks import write_table
from spindle.sources.tables import read_table

ROUTE_SCHEMA = "year int, route string, trip_count string"
FOLDER_SCHEMA = f"Document struct<Folder: struct<Placemark: array<struct<{PLACEMARK_SCHEMA}>>>>"


def counted_routes(routes: DataFrame) -> DataFrame:
    """(stops, trips) of the routes that have a trip count; empty stops are removed."""
    stops = F.filter(split_route("route"), lambda s: s != "")
    return routes.select(stops.alias("stops"), parse_grouped_number("trip_count").alias("trips")).where("trips is not null")


def station_places(placemarks: DataFrame) -> DataFrame:
    """(station, place). Map files can name a station more than once; one of its positions is enough."""
    return placemarks.groupBy(F.regexp_replace("name", r"\s+", "").alias("station")).agg(
        F.min(F.struct("latitude", "longitude")).alias("place")
    )


def station_totals(placemarks: DataFrame, routes: DataFrame) -> DataFrame:
    """(station, latitude, longitude, total, busiest) from placemarks and routes."""
    totals = membership_totals(counted_routes(routes), "stops", "trips", "station")
    top = totals.agg(F.max("total")).first()[0]
    return totals.join(station_places(placemarks), "station", "left").select(
        "station", "place.latitude", "place.longitude", F.col("total").cast("long"), (F.col("total") == F.lit(top)).alias("busiest")
    )


def folder_placemarks(folders: DataFrame) -> DataFrame:
    """Names and positions in the folders' map files."""
    marks = folders.select(F.explode(F.from_xml("kml", FOLDER_SCHEMA)["Document"]["Folder"]["Placemark"]).alias("p"))
    return placemark_positions(marks.select("p.*"))


def ferry_station_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips per ferry station over all routes that stop there, with its position on the map."""
    folders = read_table(spark, base_dir, "ferries")
    return station_totals(folder_placemarks(folders), folders.select(F.inline("routes")))


def stop_edges(routes: DataFrame) -> DataFrame:
    """(stop_a, stop_b, routes, trips) for every two stops that are neighbours on a route.

    Edges have no direction, and a route counts once per edge however often it uses it.
    """
    steps = F.greatest(F.size("stops") - 1, F.lit(0))
    pairs = F.zip_with(
        F.slice("stops", 1, steps), F.slice("stops", 2, steps),
        lambda a, b: F.struct(F.least(a, b).alias("stop_a"), F.greatest(a, b).alias("stop_b")),
    )
    edges = counted_routes(routes).select("trips", F.inline(F.array_distinct(pairs))).where("stop_a != stop_b")
    return edges.groupBy("stop_a", "stop_b").agg(F.count("*").alias("routes"), F.sum("trips").alias("trips"))


def ferry_stop_network(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ferry network as two stored tables: ``edges``, which is returned, and ``stops``
    with the position of every stop on a counted route, also of those without an edge."""
    folders = read_table(spark, base_dir, "ferries")
    routes = folders.select(F.inline("routes"))
    stops = counted_routes(routes).select(F.explode("stops").alias("station")).distinct()
    stops = stops.join(station_places(folder_placemarks(folders)), "station", "left")
    folder = job_path(spark, "ferry-network", dataset_tag(base_dir))
    write_table(stops.select(F.col("station").alias("stop"), "place.latitude", "place.longitude"), f"{folder}/stops")
    write_table(stop_edges(routes), f"{folder}/edges")
    return spark.read.parquet(f"{folder}/edges")


def ferry_station_totals_from_files(spark: SparkSession, placemark_path: str, route_path: str,
                                    sep: str = ";", encoding: str = "UTF-8") -> DataFrame:
    """Parse the placemark and route files, then total trips per station."""
    return station_totals(
        read_placemarks(spark, placemark_path), read_delimited(spark, route_path, ROUTE_SCHEMA, sep=sep, encoding=encoding)
    )
