"""Jobs over empty tables, days without data and odd values; each table here is made up."""

import datetime as dt
import os

import pytest

from spindle.operators.stats import ols
from spindle.operators.text import sentences
from spindle.plans import  taxi
from spindle.sources.tables import SCHEMAS


@pytest.fixture()
def tables(spark, sf001, tmp_path):
    """A copy of the small tables in which ``replace`` puts others."""
    for name in os.listdir(sf001):
        os.symlink(os.path.join(sf001, name), tmp_path / name)

    def replace(name, rows):
        path = tmp_path / f"{name}.parquet"
        if path.is_symlink():
            path.unlink()
        spark.createDataFrame(rows, SCHEMAS[name]).write.mode("overwrite").parquet(str(path))
        return str(tmp_path)

    return replace


def feed(location, *days):
    objects = ", ".join(f'{{"date": "{day}", {values}}}' for day, values in days)
    return location, f'{{"location": "{location}", "data": [{objects}]}}', dt.datetime(2022, 1, 1)


def test_fleets_that_become_empty(spark, tables):
    when = dt.datetime(2023, 3, 1)
    yellow = (1, when, when, 1.0, 1.0, 1, 2, 1, 5.0, 0.0, 5.0)
    tables("green_trips", [])
    base = tables("yellow_trips", [yellow, yellow])
    assert [r.fleet for r in taxi.load_trip_fleets(spark, base).collect()] == ["yellow"] * 2
    tables("yellow_trips", [])
    assert taxi.load_trip_fleets(spark, base).count() == 0


def test_sentences_that_start_with_a_mark(spark):
    texts = {". Foo. Bar": [".", "Foo.", "Bar"], "?! A.b c!\n": ["?!", "A.b c!"], "... x": ["...", "x"], " \n": [], "no end\nhere": ["no end\nhere"]}
    rows = spark.createDataFrame([(t,) for t in [*texts, None]], "t string").select("t", sentences("t").alias("s")).collect()
    assert {r.t: r.s for r in rows} == texts | {None: []}


def test_too_few_rows_for_a_linear_model(spark):
    rows = spark.createDataFrame([(1.0, 2.0, 3.0), (2.0, 1.0, None)], "y double, a double, b double")
    found = ols(spark, rows, "y", ["a", "b"]).collect()
    assert [(r.term, r.coef, r.p_value, r.n) for r in found] == [(t, None, None, 1) for t in ("intercept", "a", "b")]
