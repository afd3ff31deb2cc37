"""Results keep every row that their inputs call for. All rows are made up for the tests."""

import datetime as dt
import json
import os

import numpy as np
import pytest

from spindle.operators.stats import paired_t_tests
from spindle.plans import artists, markets, transit
from spindle.sources.tables import SCHEMAS
from tests.helpers import duck


def store(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))


def feed(location, **days):
    """A delivery; keyword names are days of May 2021, like d3."""
    data = [{"date": f"2021-05-0{day[1:]}", "new_cases": value} for day, value in days.items()]
    return json.dumps({"location": location, "continent": "x", "data": data})


def test_labels_come_from_the_next_session(spark, odd):
    got = markets.price_direction_prediction(spark, odd).toPandas()
    want = duck(odd, """
        SELECT ticker, trade_date AS day, lead(CASE WHEN close > open THEN 1 ELSE 0 END) OVER (PARTITION BY ticker ORDER BY trade_date) AS label
        FROM ticker_prices""")
    both = got.assign(day=got.day.astype(str)).merge(want.assign(day=want.day.astype(str).str[:10]), on=["ticker", "day"])
    assert len(both) == len(got) > 0 and (both.label_x == both.label_y).all()


def test_pairs_without_common_data_have_rows(spark, tmp_path):
    days = [dt.date(2021, 1, d) for d in range(1, 7)]
    price = lambda ticker, day, close: (ticker, day, 1.0, 1.0, 1.0, close, close, 1)
    rows = [price("A", d, 1.0 + i * i) for i, d in enumerate(days[:3])] + [price("B", d, 2.0 + i) for i, d in enumerate(days[3:])]
    store(spark, str(tmp_path), "ticker_prices", rows)
    got = {(r.ticker_a, r.ticker_b): (r.n, r.pearson) for r in markets.return_correlation_matrix(spark, str(tmp_path)).collect()}
    assert got[("A", "B")] == got[("B", "A")] == (0, None) and got[("A", "A")][0] == 2 and len(got) == 4
    groups = spark.createDataFrame([("x", 1, 5), ("y", 2, 6)], "g string, item int, v int")
    row = paired_t_tests(groups, "g", "item", "v").first()
    assert (row.group_a, row.group_b, row.n, row.t_stat, row.p_value) == ("x", "y", 0, None, None)


def test_artists_are_clustered_by_their_tags(spark, tmp_path):
    kinds = ["rock metal guitar", "jazz sax swing", "pop dance disco", "folk banjo string", "rap hip hop", "opera aria voice",
             "techno house bass", "punk noise fast"]
    rows = [
        (f"m{i:03}", f"artist {i}", None, None, None, None, "; ".join(kinds[i % 8].split()), 20_000.0 + i // 8, None, False)
        for i in range(160)
    ]
    store(spark, str(tmp_path), "artists", rows)
    got = artists.artist_tag_recommender(spark, str(tmp_path)).toPandas()
    number = lambda mbid: int(mbid[1:]) % 8
    assert got.cluster.nunique() > 4  # all have three tag words, so only the words tell them apart
    assert (got.mbid.map(number) == got.rec_mbid.map(number)).mean() > 0.5


def test_ferry_totals_count_each_stop_once(spark, tmp_path):
    mark = lambda name, place: f"<Placemark><name>{name}</name>{place}</Placemark>"
    at = "<longitude>29.5</longitude><latitude>41.5</latitude>"
    kml = (
        '<?xml version="1.0" encoding="UTF-8"?><kml xmlns="http://www.opengis.net/kml/2.2"><Document><Folder><name>F</name>'
        + mark("Old Pier", f"<LookAt>{at}</LookAt>") + mark("B", f"<Camera>{at}</Camera>") + mark("C", "") + "</Folder></Document></kml>"
    )
    routes = [(2020, "Old Pier - B - Old Pier", "1.500"), (2021, "B-C", "10"), (2021, None, "5"), (2021, "C-B", None)]
    store(spark, str(tmp_path), "ferries", [(1, kml, routes), (2, kml, [])])
    got = {r.station: r for r in transit.ferry_station_totals(spark, str(tmp_path)).collect()}
    assert {k: r.total for k, r in got.items()} == {"OldPier": 1500, "B": 1510, "C": 10}
    assert got["OldPier"].latitude == got["B"].latitude == 41.5 and got["C"].latitude is None and got["B"].busiest
