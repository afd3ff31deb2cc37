"""Declared schemas of the raw tables and a reader that applies them.

Reading with a declared schema skips inference, fails loudly on drift, and
lets the scan prune to the columns a job actually selects.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

YELLOW_TRIPS = (
    "VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count double, trip_distance double, PULocationID bigint, DOLocationID bigint, "
    "payment_type bigint, fare_amount double, tip_amount double, total_amount double"
)
GREEN_TRIPS = (
    "VendorID int, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, "
    "passenger_count double, trip_distance double, PULocationID bigint, DOLocationID bigint, "
    "payment_type bigint, fare_amount double, tip_amount double, total_amount double, trip_type int"
)
TAXI_ZONES = "LocationID int, Borough string, Zone string, service_zone string"
OUTBREAK_FEED = "location_code string, record string, fetched_at timestamp_ntz"
POSTS = (
    "tweet_id bigint, writer string, post_date bigint, body string, comment_num bigint, "
    "retweet_num bigint, like_num bigint"
)
POST_TICKERS = "tweet_id bigint, ticker_symbol string"
TICKER_PRICES = (
    "ticker string, trade_date date, open double, high double, low double, close double, "
    "adj_close double, volume bigint"
)
ARTISTS = (
    "mbid string, artist_mb string, artist_lastfm string, country_mb string, country_lastfm string, "
    "tags_mb string, tags_lastfm string, listeners_lastfm double, scrobbles_lastfm double, "
    "ambiguous_artist boolean"
)
SONG_LYRICS = "track_id bigint, artist string, song string, lyrics string, genre string"
RAIL_PASSAGES = (
    "transaction_year int, transaction_month int, line string, station_name string, "
    "station_number string, town string, age_group string, passage_cnt bigint, "
    "passanger_cnt bigint, latitude string, longitude string"
)
GAME_PLAYS = (
    "game_id bigint, eventnum int, game_date date, game_type string, period int, event_kind string, "
    "player1_name string, player1_team string, player2_name string, player2_team string, "
    "player3_name string, player3_team string, home_team string, away_team string, "
    "winning_team string, description string"
)
LOYALTY_MEMBERS = (
    "ID bigint, Balance bigint, Qual_miles bigint, cc1_miles bigint, cc2_miles bigint, "
    "cc3_miles bigint, Bonus_miles bigint, Bonus_trans bigint, Flight_miles_12mo bigint, "
    "Flight_trans_12 bigint, Days_since_enroll bigint, Award bigint"
)
DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
PAGES = "page_id bigint, url string, html string"
FERRIES = "folder_id bigint, kml string, routes array<struct<year: int, route: string, trip_count: string>>"
BIKE_RENTALS = (
    "rental_id bigint, date string, rented_bike_count bigint, hour int, temperature double, humidity bigint, "
    "wind_speed double, visibility bigint, dew_point double, solar_radiation double, rainfall double, "
    "snowfall double, seasons string, holiday string, functioning_day string"
)
COMPLAINTS = "complaint_id bigint, product string, issue string, timely_response string, narrative string"
LEXICON = "entry string, lemma string, label string"
EMBEDDINGS = "vec_id bigint, embedding array<float>, label int"

SCHEMAS = {
    "yellow_trips": YELLOW_TRIPS,
    "green_trips": GREEN_TRIPS,
    "taxi_zones": TAXI_ZONES,
    "outbreak_feed": OUTBREAK_FEED,
    "posts": POSTS,
    "post_tickers": POST_TICKERS,
    "ticker_prices": TICKER_PRICES,
    "artists": ARTISTS,
    "song_lyrics": SONG_LYRICS,
    "rail_passages": RAIL_PASSAGES,
    "game_plays": GAME_PLAYS,
    "loyalty_members": LOYALTY_MEMBERS,
    "documents": DOCUMENTS,
    "pages": PAGES,
    "embeddings": EMBEDDINGS,
    "ferries": FERRIES,
    "bike_rentals": BIKE_RENTALS,
    "complaints": COMPLAINTS,
    "lexicon": LEXICON,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of a raw table: ``<base_dir>/<name>.parquet``."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw Parquet table with its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all task slots when it arrived in fewer partitions.

    A large input already has at least one partition per file split, so this
    only adds a (round-robin) shuffle when the scan is smaller than the
    cluster's parallelism and the following per-row work (text parsing) is
    CPU-heavy.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df
