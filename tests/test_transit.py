"""Placemark parsing and station totals on small files written by the test."""

import os
import tempfile


from spindle.functions.columns import parse_grouped_number, repair_coordinate
from spindle.plans.transit import ferry_station_totals_from_files

# made-up placemarks and routes for the test
KML = """<?xml version="1.0" encoding="UTF-8"?><kml><Document>
<Placemark><name>A</name><LookAt><longitude>29.0</longitude><latitude>41.0</latitude></LookAt></Placemark>
<Placemark><name>B</name><Camera><longitude>29.1</longitude><latitude>41.1</latitude></Camera></Placemark>
<Placemark><name>C</name></Placemark>
</Document></kml>
"""
ROUTES = "year;route;trip_count\n2021;A - B - A;10\n2021;B-C;5\n2021;C - D;26.879\n"


def test_station_totals(spark):
    d = tempfile.mkdtemp(prefix="spindle-transit-")
    with open(os.path.join(d, "s.kml"), "w") as f:
        f.write(KML)
    with open(os.path.join(d, "r.csv"), "w") as f:
        f.write(ROUTES)
    got = {r.station: r for r in ferry_station_totals_from_files(spark, os.path.join(d, "s.kml"), os.path.join(d, "r.csv")).collect()}
    assert {k: v.total for k, v in got.items()} == {"A": 10, "B": 15, "C": 26884, "D": 26879}
    assert got["B"].latitude == 41.1 and got["C"].latitude is None
    assert got["C"].busiest and not got["A"].busiest


def test_grouped_numbers_and_coordinates(spark):
    df = spark.createDataFrame([("26.879", "410422"), ("512", "28.98"), (None, "NULL")], "n string, c string")
    rows = df.select(parse_grouped_number("n").alias("n"), repair_coordinate("c").alias("c")).collect()
    assert [r.n for r in rows] == [26879, 512, None]
    assert [r.c for r in rows] == [41.0422, 28.98, None]
