"""Importance resampling against a plain calculation with regular expressions."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from spindle.llm import resampling

SCHEMA = "rank string, text string, doc_id long, weight long"


def plain_features(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return words, Counter(crc32(f.encode()) % 10000 for f in words + [" ".join(p) for p in zip(words, words[1:])])


def brute_force(rows, target):
    docs = [(r[2], *plain_features(r[1])) for r in rows]
    s, t = sum((c for *_, c in docs), Counter()), sum((plain_features(x)[1] for x in target), Counter())
    big_s, big_t = s.total(), t.total()
    gain = [math.floor(1000 * math.log((t[b] + 1) * (big_s + 10000) / ((s[b] + 1) * (big_t + 10000)))) for b in range(10000)]
    out = []
    for doc_id, words, count in docs:
        n = count.total()
        weight = sum(gain[b] * k for b, k in count.items()) // n if n else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        out.append((doc_id, len(words), n, weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((r for r in out if r[1] >= 20), key=lambda r: (-r[4], -1 if r[0] is None else r[0]))
    rank = {r[0]: i + 1 for i, r in enumerate(able[: 25 * len(able) // 100])}
    return sorted(((r[0], r[2], r[3], r[4], rank.get(r[0])) for r in out), key=str)


@pytest.fixture(scope="module")
def target():
    return ["Grass is green, and the sky is blue. " * 9, None, "", "7 ümläut WORDS É"]


def test_same_as_plain_calculation(spark, target):
    draw = random.Random(2)
    words = "the sky green grass Blue ümläut É x1 7 漢字 and, is. market! stock; price_of oil".split()
    rows = [("clash", " ".join(draw.choice(words) for _ in range(draw.randint(0, 60))), i * 2, 5) for i in range(300)]
    rows += [("", None, 901, 0), ("", "", 903, 0), ("", "\x00 -- \n", 905, 0), ("", "long " * 50_000, 907, 0), ("", "null id " * 15, None, 0)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string")).collect()
    assert sorted((tuple(r) for r in found), key=str) == brute_force(rows, target)


def test_draws_towards_the_target(spark, target):
    near, far = "the sky is blue and grass is green " * 5, "market price of oil and of stock rose " * 5
    docs = spark.createDataFrame([("", near if i % 4 == 0 else far, i, 0) for i in range(400)], SCHEMA)
    found = resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string")).where("rank IS NOT NULL").collect()
    assert sorted(r["rank"] for r in found) == list(range(1, 101))
    assert sum(r.doc_id % 4 == 0 for r in found) > 70


def test_empty_tables_and_repeated_rows(spark, target):
    empty = spark.createDataFrame([], SCHEMA)
    assert resampling.resample(empty, empty).count() == 0
    same = spark.createDataFrame([("", "one two three " * 10, 4, 0)] * 8, SCHEMA)
    found = resampling.resample(same, empty).collect()
    assert sorted(r["rank"] for r in found if r["rank"]) == [1, 2] and len(found) == 8
