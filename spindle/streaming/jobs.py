"""Structured Streaming jobs over the raw tables.

Each job reads its tables as file streams with declared schemas, keeps its
progress in a checkpoint folder under the shared storage folder, and writes
to an output table there. Aggregating jobs run in update mode: every
micro-batch appends only the keys it changed to a change log (one partition
per batch), and the current result is each key's latest row, so a batch
costs what it changed, not the size of the whole result. Running a job again resumes from the checkpoint:
files already processed are not read again, so nothing is counted twice,
and a batch interrupted before its commit is replayed with the same input.

No watermark is set: every row, however late, must count in its own
window, so the state keeps every open key (pickup zone and hour, ticker and
hour, game and period) - bounded by the number of keys, not by rows. The
state store provider (RocksDB on a cluster) keeps that state on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.functions.columns import to_cents, utc_hour_start
from spindle.operators.clean import recode_values
from spindle.plans.markets import TICKER_ALIASES
from spindle.session import dataset_tag, is_directory, job_path
from spindle.sources.tables import SCHEMAS, table_path


def _stream_dir(spark: SparkSession, name: str, base_dir: str) -> str:
    return job_path(spark, "streams", f"{name}-{dataset_tag(base_dir)}")


def read_stream(spark: SparkSession, base_dir: str, name: str, batch_bytes: int = 8 << 30) -> DataFrame:
    """A raw table as a file stream, in file order, with its declared schema; a batch
    takes as many files as ``batch_bytes`` allows.

    The table is either a folder of Parquet files (new files are new input) or a
    single ``<name>.parquet`` file inside ``base_dir``.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxBytesPerTrigger", batch_bytes)
    path = table_path(base_dir, name)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)


def _run_until_caught_up(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _append_changes(path: str):
    """Write the rows a micro-batch updated as the change-log partition of that batch.

    Overwriting the batch's own partition makes a replayed batch (after a
    failure before its commit) replace, not duplicate, what it wrote.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def latest_values(spark: SparkSession, path: str, keys: list[str], values: list[str]) -> DataFrame:
    """Current value of every key: its row from the latest batch of the change log."""
    log = spark.read.parquet(path)
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("__v"))
    return latest.select(*keys, *[F.col(f"__v.{v}").alias(v) for v in values])


def pickups_by_zone_hour(trips: DataFrame) -> DataFrame:
    """Trips and exact fare totals per pickup zone and pickup hour (stream or batch)."""
    return trips.groupBy(
        F.col("PULocationID").alias("pu_location_id"),
        F.date_trunc("hour", "tpep_pickup_datetime").cast("timestamp_ntz").alias("window_start"),
    ).agg(F.count(F.lit(1)).alias("trips"), F.sum(to_cents("fare_amount")).cast("decimal(18,2)").alias("fare_total"))


def trip_pickups_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yellow trips per pickup zone and hour, updated as rows (also late ones) arrive."""
    root = _stream_dir(spark, "trip_pickups", base_dir)
    counts = pickups_by_zone_hour(read_stream(spark, base_dir, "yellow_trips"))
    writer = counts.writeStream.outputMode("update").foreachBatch(_append_changes(f"{root}/changes"))
    _run_until_caught_up(writer, f"{root}/checkpoint")
    return latest_values(spark, f"{root}/changes", ["pu_location_id", "window_start"], ["trips", "fare_total"])


def posts_per_ticker_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct posts and engagement per ticker and hour from streams of posts and links.

    Both streams drop repeats (all ids are remembered), then an inner
    stream-stream join emits each (post, ticker) pair exactly once, whichever
    side arrives first. The pairs land in an append-only table (exactly once
    through the file sink's log); the per-hour counts are a grouping of it.
    """
    root = _stream_dir(spark, "posts_per_ticker", base_dir)
    posts = read_stream(spark, base_dir, "posts").dropDuplicates(["tweet_id"]).select(
        "tweet_id", utc_hour_start("post_date").alias("window_start"),
        (1 + F.col("comment_num") + F.col("retweet_num") + F.col("like_num")).alias("engagement"),
    )
    links = read_stream(spark, base_dir, "post_tickers").select(
        "tweet_id", recode_values("ticker_symbol", TICKER_ALIASES).alias("ticker")
    ).dropDuplicates(["tweet_id", "ticker"])
    pairs = links.join(posts, "tweet_id")
    writer = pairs.writeStream.outputMode("append").format("parquet").option("path", f"{root}/pairs")
    _run_until_caught_up(writer, f"{root}/checkpoint")
    stored = spark.read.schema("tweet_id bigint, ticker string, window_start timestamp_ntz, engagement bigint").parquet(
        f"{root}/pairs"
    )
    return stored.groupBy("ticker", "window_start").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("engagement").cast("long").alias("engagement")
    )


def game_event_stream_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Play events per game, period and kind from a stream, with each finished game's winner."""
    root = _stream_dir(spark, "game_events", base_dir)
    plays = read_stream(spark, base_dir, "game_plays")
    counts = plays.groupBy("game_id", "period", "event_kind").agg(
        F.count(F.lit(1)).alias("events"),
        F.max(F.when(F.col("event_kind") == "end_game", F.col("winning_team"))).alias("kind_winner"),
    )
    writer = counts.writeStream.outputMode("update").foreachBatch(_append_changes(f"{root}/changes"))
    _run_until_caught_up(writer, f"{root}/checkpoint")
    current = latest_values(spark, f"{root}/changes", ["game_id", "period", "event_kind"], ["events", "kind_winner"])
    winners = current.groupBy("game_id").agg(F.max("kind_winner").alias("winning_team"))
    return current.join(winners, "game_id").select("game_id", "period", "event_kind", "events", "winning_team")


# ---------------------------------------------------------------- expected results in DuckDB SQL

TRIP_PICKUPS_STREAM_SQL = """
SELECT PULocationID AS pu_location_id, date_trunc('hour', tpep_pickup_datetime) AS window_start, COUNT(*) AS trips,
       CAST(SUM(CAST(fare_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS fare_total
FROM yellow_trips GROUP BY 1, 2
"""

GAME_EVENT_STREAM_COUNTS_SQL = """
WITH c AS (SELECT game_id, period, event_kind, COUNT(*) AS events FROM game_plays GROUP BY 1, 2, 3),
w AS (SELECT game_id, max(winning_team) AS winning_team FROM game_plays WHERE event_kind = 'end_game' GROUP BY 1)
SELECT c.game_id, c.period, c.event_kind, c.events, w.winning_team FROM c LEFT JOIN w ON w.game_id = c.game_id
"""
