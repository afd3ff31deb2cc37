"""Importance resampling of documents towards a target collection.

Words and word pairs fall into a fixed number of buckets. A bucket that is more
frequent in the target than in the documents speaks for a document; random noise of
the Gumbel distribution turns the ranking by weight into a draw without replacement.

A table of 256 bytes lower-cases A-Z and blanks separators in UTF-8, so
``bytes.split`` gives the words. The checksum of a word seeds that of the pair it
begins, so no pair is ever put together as text.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.llm.components import checkpointed
from spindle.llm.text_rows import body, with_columns
from spindle.operators.features import global_positions

BUCKETS = 10_000
#: Longest run of words that is a feature.
LONGEST = 2
#: Shorter documents are never drawn.
MIN_WORDS = 20
#: Documents drawn of each hundred.
PERCENT = 25
SEED = 7

#: Digits, small letters and all bytes of other characters belong to words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def features(text: bytes) -> tuple[int, Iterator[int]]:
    """Number of words, and the bucket of every run of 1 to ``LONGEST`` words."""
    words = text.translate(WORD_BYTES).split()

    def buckets() -> Iterator[int]:
        hashes = list(map(crc32, words))
        yield from map(BUCKETS.__rmod__, hashes)
        spaced = [b" " + w for w in words]
        for length in range(1, LONGEST):
            hashes = list(map(crc32, spaced[length:], hashes))
            yield from map(BUCKETS.__rmod__, hashes)

    return len(words), buckets()


def count_features(rows: DataFrame, text: str = "text") -> Counter:
    """Features of all whole texts by bucket, at most ``BUCKETS`` numbers."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for value in batch.column(0):
                counts.update(features(value.as_py())[1])
        columns = [pa.array(counts.keys(), pa.int32()), pa.array(counts.values(), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=["bucket", "n"])

    counted = rows.select(body(text).alias("body")).mapInArrow(run, "bucket int, n long")
    return Counter({r["bucket"]: r["n"] for r in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect()})


def bucket_gains(source: Counter, target: Counter) -> list[int]:
    """Thousandths of the log ratio of a bucket's share in the target to that in the source, plus one each."""
    all_source, all_target = float(source.total() + BUCKETS), float(target.total() + BUCKETS)
    return [
        math.floor(1000 * math.log((target[b] + 1.0) * all_source / ((source[b] + 1.0) * all_target))) for b in range(BUCKETS)
    ]


def resample(docs: DataFrame, target: DataFrame, doc_id: str = "doc_id", text: str = "text", target_text: str = "text") -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document.

    The weight is the mean gain of a document's features, rounded down; the score adds
    the noise of its id. The ``PERCENT`` highest scores among documents of at least
    ``MIN_WORDS`` words are drawn and ranked from 1, ties to the smaller id; others
    have no rank. Null and empty texts have no features and weight 0. Repeated rows
    each take part; a null id has the noise of an empty one and comes first among ties.
    An empty target or table of documents is fine.
    """
    gains = bucket_gains(count_features(docs, text), count_features(target, target_text))

    def weigh(texts: list[bytes]) -> list[pa.Array]:
        out = []
        for words, buckets in map(features, texts):
            n = sum(max(0, words - k) for k in range(LONGEST))
            out.append((words, n, sum(map(gains.__getitem__, buckets)) // max(1, n)))
        return [pa.array(column, pa.int64()) for column in (zip(*out) if out else ([], [], []))]

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    weighed = with_columns(rows, ["doc_id"], weigh, "n_words long, n_features long, weight long")
    noise_id = F.concat(F.lit(f"{SEED}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draw = F.conv(F.substring(F.sha2(noise_id, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296.0)))
    scored = checkpointed(weighed.withColumn("score", F.col("weight") + noise))
    able = scored.where(F.col("n_words") >= MIN_WORDS)
    placed = global_positions(able.withColumn("descending", -F.col("score")), "descending", ["doc_id"])
    rank = F.when(F.col("position") < PERCENT * able.count() // 100, F.col("position") + 1)
    columns = ["doc_id", "n_features", "weight", "score"]
    return placed.select(*columns, rank.cast("long").alias("rank")).unionByName(
        scored.where(F.col("n_words") < MIN_WORDS).select(*columns, F.lit(None).cast("long").alias("rank"))
    )
