"""News feeds: an index of articles that repeated loads keep up to date.

A feed is an RSS document as it was fetched. The same article comes back with every
fetch, often under a new title, so the index is merged by link.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.sources.sinks import merge_rows

FEED = "channel struct<item: array<struct<title: string, link: string, pubDate: string>>>"
ARTICLES = "link string, fetched_at timestamp, title string, published string, feed string"


def canonical_link(link: str | Column) -> Column:
    """A link without white space around it and without its ``#`` part; null if nothing is left."""
    cleaned = F.regexp_replace(F.trim(link), "#.*$", "")
    return F.when(cleaned != "", cleaned)


def feed_articles(feeds: DataFrame) -> DataFrame:
    """One row for each item of the fetched feeds (``feed``, ``fetched_at``, ``body``).

    Items without a link and documents that aren't RSS give no rows.
    """
    items = F.from_xml("body", FEED)["channel"]["item"]
    item = feeds.select("feed", F.col("fetched_at").cast("timestamp").alias("fetched_at"), F.explode(items).alias("item"))
    return item.select(
        canonical_link(F.col("item.link")).alias("link"), "fetched_at", F.trim("item.title").alias("title"),
        F.col("item.pubDate").alias("published"), "feed",
    ).where("link IS NOT NULL")


def load_feeds(feeds: DataFrame, path: str, parts: int = 64) -> int:
    """Merge fetched feeds into the index at ``path``; the number of its parts that changed.

    Loading a feed again changes nothing, and a title from an earlier fetch never
    replaces a later one.
    """
    return merge_rows(feed_articles(feeds), path, "link", "fetched_at", parts)


def article_index(spark: SparkSession, path: str, pages: DataFrame) -> DataFrame:
    """Every article of the index with the stored page of its link, null if there is none.

    Of several pages under one link, the one with the highest ``page_id`` counts.
    """
    articles = spark.read.schema(f"{ARTICLES}, part int").parquet(path).drop("part")
    stored = pages.select(canonical_link(F.col("url")).alias("link"), "page_id").where("link IS NOT NULL")
    return articles.join(stored.groupBy("link").agg(F.max("page_id").alias("page_id")), "link", "left")
