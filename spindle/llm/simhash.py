"""Near-duplicate documents by SimHash and bit-sliced comparison.

A fingerprint has 64 bits, each the majority vote of the shingle hashes. Two
fingerprints link if they differ in few bits. To find all links, the bits are
cut into more blocks than may differ, so linked fingerprints share a whole block
and meet in that block's bucket. There, fingerprints are stored as vertical bit
planes, 64 of them to a machine word; carry-save counters add up the differing
bits of 64 pairs at once, and words whose pairs all exceed the radius are left.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindle.llm.components import checkpointed, components
from spindle.llm.text_rows import with_columns

SHINGLE, RADIUS, SEED = 4, 4, 42
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
#: Distinct fingerprints of a hot bucket that are compared in one piece.
PIECE = 2048
#: Rows of small buckets that are compared together.
TOGETHER = 768


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """The SimHash of a text as a signed 64-bit number; 0 if it has no words."""
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle, len(words))
    parts = map(b" ".join, zip(*(words[i:] for i in range(width))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, parts, repeat(SEED)), np.uint64, len(words) - width + 1)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 8192):
        bits = np.unpackbits(hashes[i : i + 8192].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint_documents(docs: DataFrame, keep: list[str], text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """The columns ``keep`` and ``print``, the fingerprint of each row's whole text."""
    return with_columns(
        docs, keep, lambda texts: [pa.array([fingerprint(t, shingle) for t in texts], pa.int64())], "print long", text
    )


def near_pairs(prints: np.ndarray, radius: int = RADIUS) -> tuple[np.ndarray, np.ndarray]:
    """Positions i < j of all fingerprints that differ in at most ``radius`` bits."""
    n = len(prints)
    words = -(-n // 64)
    bits = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    padded = np.ascontiguousarray(np.pad(bits, ((0, words * 64 - n), (0, 0))).T)
    planes = np.packbits(padded, axis=1, bitorder="little").view("<u8")
    flip = np.where(bits.T.astype(bool), ALL, np.uint64(0))
    # A block is one fingerprint against one word of 64 later ones.
    blocks = words - np.arange(n) // 64
    row = np.repeat(np.arange(n), blocks)
    word = np.arange(len(row)) - np.repeat(np.cumsum(blocks) - words, blocks)
    # Lanes at or before the row's own place and behind the last fingerprint are over from the start.
    over = np.zeros(len(row), np.uint64)
    own = word == row // 64
    over[own] = ALL >> (np.uint64(63) - (row[own] % 64).astype(np.uint64))
    if n % 64:
        over[word == words - 1] |= ALL << np.uint64(n % 64)
    counter = [np.zeros(len(row), np.uint64) for _ in range(max(1, radius.bit_length()))]
    for bit in range(0, 64, 2):
        one, two = planes[bit][word] ^ flip[bit][row], planes[bit + 1][word] ^ flip[bit + 1][row]
        half = counter[0] ^ one
        carry = (counter[0] & one) | (half & two)
        counter[0] = half ^ two
        for k in range(1, len(counter)):
            counter[k], carry = counter[k] ^ carry, counter[k] & carry
        over |= carry
        if bit >= 14 and bit % 8 == 6:
            above, equal = np.zeros_like(over), np.full_like(over, ALL)
            for k in reversed(range(len(counter))):
                if radius >> k & 1:
                    equal &= counter[k]
                else:
                    above |= equal & counter[k]
                    equal &= ~counter[k]
            over |= above
            open_ = over != ALL
            row, word, over, counter = row[open_], word[open_], over[open_], [c[open_] for c in counter]
            if not len(row):
                break
    lanes = np.unpackbits((~over).astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    at, lane = np.nonzero(lanes)
    return row[at], word[at] * 64 + lane


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest position connected to each of ``n`` positions by the pairs."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def _block_keys(radius: int, matching: int) -> Column:
    """One (table, key) for every choice of ``matching`` among ``radius + matching`` blocks of bits."""
    blocks = radius + matching
    edge = [round(64 * i / blocks) for i in range(blocks + 1)]
    keys = []
    for table, chosen in enumerate(combinations(range(blocks), matching)):
        key = F.lit(0).cast("long")
        for i in chosen:
            width = edge[i + 1] - edge[i]
            cut = F.shiftrightunsigned("print", edge[i]).bitwiseAND(F.lit((1 << width) - 1))
            key = F.shiftleft(key, width).bitwiseOR(cut)
        keys.append(F.struct(F.lit(table).alias("table"), key.alias("key")))
    return F.array(*keys)


def near_links(prints: DataFrame, radius: int = RADIUS, matching: int | None = None) -> DataFrame:
    """Edges ``a``, ``b`` that connect exactly the fingerprints that links connect.

    ``prints`` holds distinct fingerprints in ``print``. Every bucket returns at
    most one edge for each of its rows, to the smallest fingerprint connected
    there, never all pairs. ``matching`` blocks must agree for a comparison; by
    default as many as keep an average bucket below a thousand fingerprints, which
    changes the work and not the result. Buckets above ``PIECE`` rows are cut into
    pieces, and every pair of pieces is a task's group of its own.
    """
    if matching is None:
        count, matching = prints.count(), 1
        while count >> (64 * matching // (radius + matching)) > 1000:
            matching += 1
    keyed = prints.select("print", F.inline(_block_keys(radius, matching)))
    large = keyed.groupBy("table", "key").count().where(F.col("count") > PIECE)
    large = large.select("table", "key", F.ceil(F.col("count") / PIECE).cast("int").alias("pieces"))
    own = F.pmod(F.xxhash64("print"), F.col("pieces")).cast("int")
    dealt = (
        keyed.join(large, ["table", "key"], "left")
        .withColumn("own", F.coalesce(own, F.lit(0)))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("pieces") - 1, F.lit(0)))))
        .select("print", "table", "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .select("print", F.xxhash64("table", "key", "low", "high").alias("bucket"))
    )

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Whole buckets are compared together; links across buckets are true links too."""
        held: list[np.ndarray] = []
        kept, size = None, 0

        def flush(rows: np.ndarray) -> pa.RecordBatch:
            values = np.unique(rows)
            a, b = near_pairs(values.view(np.uint64), radius)
            root = local_roots(len(values), a, b)
            moved = root != np.arange(len(values))
            return pa.RecordBatch.from_arrays([pa.array(values[moved]), pa.array(values[root[moved]])], names=["a", "b"])

        for batch in batches:
            value, bucket = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            starts = np.flatnonzero(np.diff(bucket)) + 1
            for chunk, name in zip(np.split(value, starts), bucket[np.concatenate([[0], starts])] if len(bucket) else []):
                if size >= TOGETHER and name != kept:
                    yield flush(np.concatenate(held))
                    held, size = [], 0
                held.append(chunk)
                kept, size = name, size + len(chunk)
        if held:
            yield flush(np.concatenate(held))

    return dealt.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(compare, "a long, b long")


def link_documents(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE, radius: int = RADIUS
) -> DataFrame:
    """``doc_id``, ``print``, ``component_id``, ``root`` and ``digest``, one row per row of ``docs``.

    ``component_id`` is the smallest id that links reach, the document's own
    included; ``root`` is the component's smallest fingerprint and ``digest`` a hash
    of the text. Null and empty texts have fingerprint 0 and link like any other.
    Copies are grouped before any comparison. Rows without an id take part;
    ``component_id`` is null only where no linked row has an id.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), _digest(text).alias("digest"), F.col(text).alias("text"))
    prints = checkpointed(fingerprint_documents(rows, ["doc_id", "digest"], "text", shingle))
    groups = checkpointed(prints.groupBy("print").agg(F.min("doc_id").alias("first")))
    roots = components(near_links(groups.select("print"), radius))
    linked = groups.join(roots, groups["print"] == roots["node"]).select("print", "first", "root")
    lowest = linked.groupBy("root").agg(F.min("first").alias("component_id"))
    linked = linked.join(lowest, "root").select("print", "component_id", "root")
    whole = groups.join(linked, "print", "left").select(
        "print", F.coalesce("component_id", "first").alias("component_id"), F.coalesce("root", "print").alias("root")
    )
    return prints.join(whole, "print").select("doc_id", "print", "component_id", "root", "digest")


def _digest(text: str) -> Column:
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def keep_one_of_each(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE, radius: int = RADIUS
) -> DataFrame:
    """One row of each component of near-duplicates, with all its columns: the
    row with the smallest id (rows without an id only where there is no other)."""
    found = link_documents(docs, doc_id, text, shingle, radius)
    first = F.min(F.struct(F.isnull("doc_id").alias("none"), "doc_id", "digest")).alias("first")
    chosen = found.groupBy("root").agg(first).select(F.col("first.doc_id").alias("__id"), F.col("first.digest").alias("__of"))
    marked = docs.withColumn("__digest", _digest(text))
    kept = marked.join(
        chosen.distinct(), marked[doc_id].eqNullSafe(F.col("__id")) & (F.col("__digest") == F.col("__of")), "left_semi"
    )
    return kept.dropDuplicates([doc_id, "__digest"]).select(*docs.columns)
