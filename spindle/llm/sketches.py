"""Document fingerprints: bottom-k sketches of hashed word shingles.

A sketch keeps the k smallest distinct shingle hashes of a text. Sketches of
parts merge into the sketch of the whole, and two sketches estimate how alike
their texts are, how much of one lies in the other, and how many distinct
shingles there are. With fewer than k distinct shingles all three are exact.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.llm.text_rows import SLICE, body, with_columns

SIZE, SHINGLE = 256, 5
BITS = 48


def sketch(text: bytes, size: int = SIZE, shingle: int = SHINGLE) -> np.ndarray:
    """The ``size`` smallest distinct 48-bit shingle hashes, ascending. A text of
    fewer words than a shingle is one shingle; a text without words has none."""
    words = text.split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    if not len(hashes):
        return hashes
    width = min(shingle, len(hashes))
    mixed = np.zeros(len(hashes) - width + 1, np.uint64)
    for i in range(width):
        mixed = (mixed ^ hashes[i : i + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return smallest(mixed >> np.uint64(64 - BITS), size)


def smallest(hashes: np.ndarray, size: int = SIZE) -> np.ndarray:
    return np.unique(hashes)[:size]


def merge(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> np.ndarray:
    """The sketch of two texts' shingles together."""
    return smallest(np.concatenate([a, b]), size)


def distinct_count(a: np.ndarray, size: int = SIZE) -> float:
    """Estimated number of distinct shingles."""
    return float(len(a)) if len(a) < size else (size - 1) * 2.0**BITS / (float(a[-1]) + 1)


def resemblance(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Estimated share of the joint shingles that both texts have; 1 if neither has any."""
    both = np.sort(np.concatenate([a, b]))
    again = both[1:] == both[:-1]
    union = both[np.concatenate([[True], ~again])] if len(both) else both
    if not len(union):
        return 1.0
    top = union[:size]
    return float(np.count_nonzero(again & (both[1:] <= top[-1])) / len(top))


def containment(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Estimated share of the shingles of ``a`` that ``b`` has too; 1 if ``a`` has none."""
    if not len(a):
        return 1.0
    shared = resemblance(a, b, size) * distinct_count(merge(a, b, size), size)
    return min(1.0, shared / distinct_count(a, size))


def as_text(a: np.ndarray) -> str:
    """The sketch as base64 of big-endian 6-byte numbers."""
    return base64.b64encode(a.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()).decode()


def from_text(value: str) -> np.ndarray:
    raw = np.frombuffer(base64.b64decode(value), np.uint8).reshape(-1, BITS // 8)
    return np.pad(raw, ((0, 0), (2, 0))).copy().view(">u8").ravel().astype(np.uint64)


def fingerprint_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` and the estimated ``n_shingles``, one row per
    row of ``docs``; equal texts have equal fingerprints, empty ones an empty one."""

    def measure(texts: list[bytes]) -> list[pa.Array]:
        made = [sketch(t) for t in texts]
        return [pa.array(map(as_text, made), pa.string()), pa.array(map(distinct_count, made), pa.float64())]

    return with_columns(docs, [doc_id], measure, "fingerprint string, n_shingles double", text)


def compare_with_next(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of every document, of its edited text and of the next document.

    The next document is the one with the next larger id (after the last: the
    first). The edited text is the text with its last floor(n/2) code points
    replaced by as many from the start of the next text, or all if it is shorter.
    Null texts are empty; rows with equal ids follow each other by a hash of their
    text, rows without an id come last. An empty table gives no rows.

    Documents are dealt by id ranges of about equal size, each to one partition.
    The first document of a range is also sent to the range before it, so every
    text crosses the network once and no partition waits for another.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), body(text).alias("body"))
    cuts = sorted(set(rows.approxQuantile("id", [k / parts for k in range(1, parts)], 0.1 / parts)))
    ranged = Bucketizer(
        splits=[float("-inf"), *(cuts or [0.0]), float("inf")], inputCol="at", outputCol="bucket", handleInvalid="keep"
    ).transform(rows.withColumn("at", F.coalesce(F.col("id").cast("double"), F.lit(float("nan")))))
    ranged = ranged.select("id", "body", F.col("bucket").cast("int").alias("bucket"))

    # One row per range, so this list is as long as there are partitions.
    heads = ranged.groupBy("bucket").agg(F.min("id").alias("id")).orderBy("bucket").collect()
    before = [(heads[i].id, heads[i - 1].bucket, i == 0) for i in range(len(heads))]
    sent = F.broadcast(spark.createDataFrame(before, "head long, earlier int, wraps boolean"))
    dealt = (
        ranged.join(sent, F.col("id").eqNullSafe(F.col("head")), "left")
        .select(
            "id", "body",
            F.explode(
                F.filter(
                    F.array(
                        F.struct(F.col("bucket").alias("bucket"), F.lit(False).alias("follows")),
                        F.struct(F.col("earlier").alias("bucket"), F.lit(True).alias("follows")),
                    ),
                    lambda x: x["bucket"].isNotNull(),
                )
            ).alias("to"),
        )
        .select("id", "body", "to.*")
        .repartitionById(len(cuts or [0.0]) + 2, F.col("bucket"))
        .sortWithinPartitions("follows", F.col("id").asc_nulls_last(), F.xxhash64("body"))
        .select("id", "body", "follows")
    )
    names = [
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next",
        "n_shingles", "contained_in_edited",
    ]

    def finish(row: tuple, after: tuple) -> tuple:
        (number, words, own), (_, following, others) = row, after
        half = len(words) // 2
        edited = (words[: len(words) - half] + following[:half]).encode()
        changed = sketch(edited)
        return (
            number, len(words), hashlib.sha256(edited).hexdigest(), as_text(own), as_text(changed),
            resemblance(own, changed), resemblance(own, others), distinct_count(own), containment(own, changed),
        )

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(list(zip(names, [pa.int64(), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 4])))
        last, done, out = None, False, []
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                for number, raw, follows in zip(*(c.to_pylist() for c in batch.slice(start, SLICE).columns)):
                    if done:
                        continue
                    row = (number, raw.decode("utf-8", "replace"), sketch(raw))
                    if last is not None:
                        out.append(finish(last, row))
                    last, done = row, follows
                if out:
                    yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in out], schema=schema)
                    out = []

    return dealt.mapInArrow(
        compare,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double, n_shingles double, contained_in_edited double",
    )
