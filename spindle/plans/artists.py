"""Music catalogue jobs: name cleaning, tag counts, nearest artists and a
tag-cluster recommender.

Neighbour search uses ``nearest_in_group``: candidates come from the few
nearest distinct listener counts, so no artist is compared with every other
artist of its country or cluster.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.functions.columns import is_ascii
from spindle.operators.features import scaling_stats, standardized
from spindle.operators.ranking import nearest_in_group
from spindle.session import dataset_tag, job_path
from spindle.sources.sinks import write_table
from spindle.sources.tables import read_table

MIN_LISTENERS = 10_000
MIN_TAG_WORDS = 3
CLUSTERS = 8
TAG_FEATURES = 4096


def distinct_artists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogue rows with repeats removed (rows equal in mbid are copies)."""
    return read_table(spark, base_dir, "artists").dropDuplicates(["mbid"])


def artist_name_cleaning(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lower-cased names of rows whose lower-cased name is all ASCII (repeats kept)."""
    a = read_table(spark, base_dir, "artists").select("mbid", F.lower("artist_mb").alias("name"), "listeners_lastfm")
    return a.where(F.col("name").isNotNull() & is_ascii("name")).select(
        "mbid", "name", F.col("listeners_lastfm").alias("listeners")
    )


def tag_list(c: str, sep: str = ";") -> F.Column:
    """Distinct trimmed, lower-cased, non-empty tags of a separated list."""
    parts = F.transform(F.split(F.coalesce(F.col(c), F.lit("")), sep), lambda t: F.lower(F.regexp_replace(t, r"^\s+|\s+$", "")))
    return F.array_distinct(F.filter(parts, lambda t: t != ""))


def artist_tag_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Artists per catalogue tag, largest first."""
    tags = distinct_artists(spark, base_dir).select(F.explode(tag_list("tags_mb")).alias("tag"))
    return tags.groupBy("tag").agg(F.count(F.lit(1)).alias("artists")).orderBy(F.col("artists").desc(), "tag")


def nearest_listener_artists(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The k other artists of the same country closest in listener count."""
    a = distinct_artists(spark, base_dir).where(F.col("country_mb").isNotNull() & F.col("listeners_lastfm").isNotNull())
    return nearest_in_group(a, "country_mb", "mbid", "listeners_lastfm", k)


def tag_words(c: str) -> F.Column:
    """Whitespace-separated lower-case words of a tag list, separators ignored."""
    words = F.split(F.lower(F.coalesce(F.col(c), F.lit(""))), r"[;\s]+")
    return F.filter(words, lambda w: w != "")


def artist_tag_recommender(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Cluster well-known artists by the words of their tags and popularity; recommend k per artist.

    An artist's features are the counts of its tag words, hashed to a fixed width
    that no number of tags outgrows, and its scaled log listeners.
    """
    a = distinct_artists(spark, base_dir).select(
        "mbid", F.lower("artist_mb").alias("name"), "listeners_lastfm", tag_words("tags_lastfm").alias("tag_words")
    )
    eligible = a.where(
        F.col("name").isNotNull() & is_ascii("name") & (F.col("listeners_lastfm") >= MIN_LISTENERS)
        & (F.size("tag_words") >= MIN_TAG_WORDS)
    ).withColumn("log_listeners", F.log1p("listeners_lastfm"))
    stats = scaling_stats(eligible, ["log_listeners"])
    scaled = eligible.withColumn("popularity", F.coalesce(standardized("log_listeners", stats), F.lit(0.0)))
    counted = HashingTF(numFeatures=TAG_FEATURES, inputCol="tag_words", outputCol="tag_counts").transform(scaled)
    data = VectorAssembler(inputCols=["tag_counts", "popularity"], outputCol="features").transform(counted)
    # With no more distinct points than clusters, every point is a cluster of its own.
    point = F.xxhash64(vector_to_array("features"))
    points = sorted(r[0] for r in data.select(point).distinct().limit(CLUSTERS + 1).collect())
    if len(points) <= CLUSTERS:
        own = F.array_position(F.lit(points or [0]), point) - 1
        labels = data.select("mbid", "name", "listeners_lastfm", own.cast("int").alias("cluster"))
    else:
        model = KMeans(k=CLUSTERS, seed=17, maxIter=100, featuresCol="features", predictionCol="cluster").fit(data)
        labels = model.transform(data).select("mbid", "name", "listeners_lastfm", F.col("cluster").cast("int"))
    labels_path = job_path(spark, "artists", dataset_tag(base_dir), "clusters")
    write_table(labels, labels_path)
    labels = spark.read.parquet(labels_path)
    recs = nearest_in_group(labels, "cluster", "mbid", "listeners_lastfm", k)
    names = labels.select(F.col("mbid").alias("neighbor_mbid"), F.col("name").alias("rec_name"))
    out = recs.join(labels.select("mbid", "name", "cluster"), "mbid").join(names, "neighbor_mbid").select(
        "mbid", "name", "cluster", "rank", F.col("neighbor_mbid").alias("rec_mbid"), "rec_name"
    )
    recs_path = job_path(spark, "artists", dataset_tag(base_dir), "recommendations")
    write_table(out, recs_path)
    return spark.read.parquet(recs_path)


# ---------------------------------------------------------------- expected results in DuckDB SQL

ARTIST_NAME_CLEANING_SQL = """
SELECT mbid, lower(artist_mb) AS name, listeners_lastfm AS listeners FROM artists
WHERE artist_mb IS NOT NULL AND NOT regexp_matches(lower(artist_mb), '[^\\x00-\\x7F]')
"""

ARTIST_TAG_COUNTS_SQL = """
WITH a AS (SELECT mbid, any_value(tags_mb) AS tags_mb FROM artists GROUP BY mbid),
t AS (SELECT DISTINCT mbid, lower(trim(unnest(string_split(tags_mb, ';')))) AS tag FROM a WHERE tags_mb IS NOT NULL)
SELECT tag, COUNT(*) AS artists FROM t WHERE tag <> '' GROUP BY tag
"""

NEAREST_LISTENER_ARTISTS_SQL = """
WITH a AS (SELECT mbid, any_value(country_mb) AS c, any_value(listeners_lastfm) AS v FROM artists GROUP BY mbid),
b AS (SELECT * FROM a WHERE c IS NOT NULL AND v IS NOT NULL),
p AS (SELECT x.mbid, y.mbid AS neighbor_mbid, abs(x.v - y.v) AS distance FROM b x JOIN b y ON x.c = y.c AND x.mbid <> y.mbid)
SELECT mbid, CAST(rk AS INTEGER) AS rank, neighbor_mbid, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY mbid ORDER BY distance, neighbor_mbid) AS rk FROM p) WHERE rk <= 5
"""
