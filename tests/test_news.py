"""The article index; all feeds here are made up."""

import datetime as dt
import glob
import os

import pytest

from spindle.plans import news
from spindle.session import job_path


def feed(day, *items, name="site"):
    body = "".join(f"<item><title>{t}</title><link>{link}</link><pubDate>{day}</pubDate></item>" for link, t in items)
    return name, dt.datetime(2024, 1, day), f"<rss><channel><title>News</title>{body}</channel></rss>"


@pytest.fixture()
def load(spark):
    path = job_path(spark, "news-test", os.urandom(8).hex())

    def run(*feeds):
        changed = news.load_feeds(spark.createDataFrame(list(feeds), "feed string, fetched_at timestamp, body string"), path, parts=16)
        rows = spark.read.schema(f"{news.ARTICLES}, part int").parquet(path).collect()
        assert len({r.link for r in rows}) == len(rows)
        return changed, {r.link: r.title for r in rows}

    run.path = path
    return run


def files(path):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/part=*/*.parquet")}


def test_latest_title_wins_in_any_order(load):
    many = [(f"http://a/{i}", f"Old {i}") for i in range(40)]
    assert load(feed(2, *many))[1]["http://a/3"] == "Old 3"
    before = files(load.path)
    changed, titles = load(feed(3, ("http://a/3#top", "New &amp; better")), feed(1, ("http://a/4", "Oldest")))
    assert changed == 1 and titles["http://a/3"] == "New & better" and titles["http://a/4"] == "Old 4" and len(titles) == 40
    after = files(load.path)
    assert len(before.keys() - after.keys()) == 1, "other parts keep their files"
    assert load(feed(3, ("http://a/3#top", "New &amp; better")), feed(2, *many)) == (0, titles)
    assert files(load.path) == after


def test_odd_feeds(load):
    odd = [
        ("s", dt.datetime(2024, 1, 1), None), ("s", None, feed(1, ("http://a/0", "no time"))[2]), ("s", dt.datetime(2024, 1, 1), "not <xml"),
        ("s", dt.datetime(2024, 1, 1), "<rss><channel/></rss>"), feed(1, ("", "no link"), (" http://a/1 ", ""), ("http://a/2", "b"), ("http://a/2", "a")),
    ]
    changed, titles = load(*odd, feed(1, ("http://a/2", "b"), name="site"))
    assert sorted(titles) == ["http://a/1", "http://a/2"] and titles["http://a/2"] == "b"


def test_index_names_the_stored_page(spark, load):
    load(feed(1, ("http://a/1", "one"), ("http://a/2", "two")))
    pages = spark.createDataFrame([(1, "http://a/1"), (5, "http://a/1#x"), (2, None), (3, "http://b")], "page_id long, url string")
    found = {r.link: r.page_id for r in news.article_index(spark, load.path, pages).collect()}
    assert found == {"http://a/1": 5, "http://a/2": None}
