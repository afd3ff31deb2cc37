"""Streaming jobs: equal to batch results, and restarts neither lose nor double-count."""

import os
import shutil
import tempfile

import pyarrow.parquet as pq

from spindle.plans.markets import POSTS_PER_TICKER_HOUR_SQL
from spindle.streaming import jobs
from tests.helpers import assert_same_rows, duck


def test_trip_pickups_equals_batch(spark, sf01):
    assert_same_rows(jobs.trip_pickups_stream(spark, sf01).toPandas(), duck(sf01, jobs.TRIP_PICKUPS_STREAM_SQL))


def test_game_events_equals_batch(spark, sf01):
    assert_same_rows(jobs.game_event_stream_counts(spark, sf01).toPandas(), duck(sf01, jobs.GAME_EVENT_STREAM_COUNTS_SQL))


def test_posts_per_ticker_equals_batch(spark, sf01):
    assert_same_rows(jobs.posts_per_ticker_stream(spark, sf01).toPandas(), duck(sf01, POSTS_PER_TICKER_HOUR_SQL))


def test_restart_counts_every_row_once(spark, sf01):
    """Feed the trips in two parts with a stop in between; the result equals the whole table."""
    src = tempfile.mkdtemp(prefix="spindle-stream-src-")
    table = pq.read_table(os.path.join(sf01, "yellow_trips.parquet"))
    half = table.num_rows // 2
    os.makedirs(os.path.join(src, "yellow_trips.parquet"))
    pq.write_table(table.slice(0, half), os.path.join(src, "yellow_trips.parquet", "part-0.parquet"))
    first = jobs.trip_pickups_stream(spark, src).toPandas()
    assert first.trips.sum() == half
    pq.write_table(table.slice(half), os.path.join(src, "yellow_trips.parquet", "part-1.parquet"))
    again = jobs.trip_pickups_stream(spark, src).toPandas()
    assert again.trips.sum() == table.num_rows
    rerun = jobs.trip_pickups_stream(spark, src).toPandas()
    assert_same_rows(rerun, again)
    assert_same_rows(again, duck(sf01, jobs.TRIP_PICKUPS_STREAM_SQL))
    shutil.rmtree(src)
