"""Spelling variants: frequent words one edit apart, found through a reduced alphabet.

Letters are hashed to a few symbols. Every word lists the whole one-edit
neighbourhood of its reduced form, far smaller than over the real alphabet, and
meets the words whose reduced form is in it. Only then are the original strings
compared. Words travel as numbers until that last step, so even a word of a million
letters costs a row of two numbers per neighbour.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.llm.components import checkpointed

#: One text in so many loses a letter in a given word, which makes misspellings to find.
DAMAGE = 199
MIN_LETTERS, MIN_COUNT = 6, 5
#: A form has at least this many times the occurrences of its variant.
RATIO = 5
#: Symbols that letters are hashed to. More symbols mean longer neighbourhoods and fewer false candidates.
SYMBOLS = 8
#: Different words that a task counts before it hands its counts on.
COUNTED = 400_000
#: Letters whose neighbours are made in one go, and rows handed on together.
POSITIONS = 100_000

#: Latin-1 bytes: A-Z become small, letters from À to ÿ stay, everything else separates words.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))


def words_of(text: str | None, doc_id: int | None, min_letters: int = MIN_LETTERS) -> list[bytes]:
    """The words of one text in Latin-1, those that the text damages short of one letter.

    ``crc32("<doc_id>:<word>")`` decides: a multiple of ``DAMAGE`` deletes the letter at
    that number modulo the word's length. A null id counts as empty.
    """
    runs = [r for r in (text or "").encode("latin-1", "replace").translate(LETTERS).split() if len(r) >= min_letters]
    plain = runs if text and text.isascii() else [r if r.isascii() else r.decode("latin-1").encode() for r in runs]
    seed = crc32(b"%s:" % (b"" if doc_id is None else b"%d" % doc_id))
    hashes = np.fromiter(map(crc32, plain, repeat(seed)), np.uint32, len(runs))
    for i in np.flatnonzero(hashes % DAMAGE == 0).tolist():
        cut = int(hashes[i]) % len(runs[i])
        runs[i] = runs[i][:cut] + runs[i][cut + 1 :]
    return [r for r in runs if len(r) >= min_letters]


def count_words(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``word`` and its occurrences ``n`` over all whole texts."""

    def rows(counts: Counter) -> pa.RecordBatch:
        words = pa.array([w.decode("latin-1") for w in counts], pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], names=["word", "n"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for number, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                counts.update(words_of(body.as_py(), number))
                if len(counts) > COUNTED:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return source.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def reduced(word: str) -> np.ndarray:
    """The word's letters as symbols from 1 to ``SYMBOLS``."""
    return np.frombuffer(word.encode("latin-1"), np.uint8).astype(np.uint64) % np.uint64(SYMBOLS) + np.uint64(1)


#: Reduced words are numbers in this base, modulo 2^64: exact up to 20 letters, a hash beyond.
BASE = np.uint64(SYMBOLS + 1)
#: Undoes a multiplication by ``BASE``, which is odd.
SHIFT_DOWN = np.uint64(pow(SYMBOLS + 1, -1, 1 << 64))


def _suffix_keys(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``place[i]`` weighs a symbol with i symbols after it; ``after[i]`` is the key of the word from letter i on."""
    place = np.cumprod(np.concatenate([[1], np.full(len(symbols), BASE)]).astype(np.uint64))
    after = np.zeros(len(symbols) + 1, np.uint64)
    after[:-1] = np.cumsum(symbols[::-1] * place[:-1], dtype=np.uint64)[::-1]
    return place, after


def neighbour_keys(symbols: np.ndarray) -> Iterator[np.ndarray]:
    """Keys of the reduced word and of every reduced word one edit away, each once."""
    size = len(symbols)
    place, after = _suffix_keys(symbols)
    letters = np.arange(1, SYMBOLS + 1, dtype=np.uint64)
    around = np.concatenate([[0], symbols, [0]]).astype(np.uint64)
    yield after[:1]
    for start in range(0, size + 1, POSITIONS):
        at = np.arange(start, min(start + POSITIONS, size + 1))
        before, here = after[0] - after[at], around[at + 1]
        # One more letter; if it equals the next one, it counts there.
        longer = (before * BASE + after[at])[:, None] + letters * place[size - at][:, None]
        yield longer[letters != here[:, None]]
        at, before, here = (x[: size - start] for x in (at, before, here))
        other = after[0] + (letters - here[:, None]) * place[size - 1 - at][:, None]
        yield other[letters != here[:, None]]
        # One letter less; in a run of equal letters, the first one.
        yield (before * SHIFT_DOWN + after[at + 1])[here != around[at]]


def _with_keys(counts: DataFrame) -> DataFrame:
    """``word`` and ``n`` with the ``key`` of the reduced word."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [_suffix_keys(reduced(word.as_py()))[1][0] for word in batch.column(0)]
            key = pa.array(np.array(keys, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([*batch.columns, key], names=["word", "n", "key"])

    return counts.select("word", "n").mapInArrow(run, "word string, n long, key long")


def _neighbours(words: DataFrame) -> DataFrame:
    """``id`` of a word and ``key``, one row for every member of its neighbourhood."""

    def rows(made: list[tuple[int, np.ndarray]]) -> pa.RecordBatch:
        ids = np.repeat([number for number, _ in made], [len(part) for _, part in made])
        key = np.concatenate([part for _, part in made]).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(key)], names=["id", "key"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made, size = [], 0
        for batch in batches:
            for number, word in zip(batch.column(0).to_pylist(), batch.column(1)):
                for part in neighbour_keys(reduced(word.as_py())):
                    made.append((number, part))
                    size += len(part)
                    if size > POSITIONS:
                        yield rows(made)
                        made, size = [], 0
        if made:
            yield rows(made)

    return words.select("id", "word").mapInArrow(run, "id long, key long")


def near_words(counts: DataFrame) -> DataFrame:
    """``word``, ``n``, ``n_near``, ``form`` and ``form_n`` of every row of ``counts`` (``word``, ``n``).

    Words are near if one inserted, deleted or replaced letter tells them apart. The
    form is the near word with most occurrences, the smallest of equals, if it has
    ``RATIO`` times those of the word.
    """
    words = checkpointed(_with_keys(counts).withColumn("id", F.monotonically_increasing_id()))
    near = words.select("key", F.col("word").alias("near"), F.col("n").alias("near_n"))
    # Every word meets itself, so the joins lose none.
    met = _neighbours(words).join(near, "key").drop("key").join(words.select("id", "word", "n"), "id")
    pairs = met.withColumn("edits", F.levenshtein("word", "near", 1)).where("edits >= 0")
    other = F.col("edits") == 1
    best = F.min(F.when(other, F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))))
    found = pairs.groupBy("id").agg(F.first("word").alias("word"), F.first("n").alias("n"), F.count_if(other).alias("n_near"), best.alias("best"))
    form = F.when(-F.col("best.n") >= RATIO * F.col("n"), F.struct(F.col("best.word").alias("word"), (-F.col("best.n")).alias("n")))
    return found.withColumn("form", form).select("word", "n", "n_near", F.col("form.word").alias("form"), F.col("form.n").alias("form_n"))


def with_roots(words: DataFrame) -> DataFrame:
    """``words`` with ``root``, the last word that forms lead to from ``word``.

    Every pass doubles the distance covered. Occurrences grow ``RATIO`` times at each
    form, so chains are short and cannot turn back.
    """
    roots = checkpointed(words.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = checkpointed(roots.join(onward, "root", "left"))
        if longer.where("next IS NOT NULL").isEmpty():
            break
        roots = longer.select("word", F.coalesce("next", "root").alias("root"))
    return words.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of every frequent word.

    All whole texts count, repeated rows each time. Null and empty texts have no words,
    a null id counts as an empty one, and other columns play no part. Without a frequent
    word there are no rows.
    """
    words = checkpointed(near_words(count_words(docs, doc_id, text).where(F.col("n") >= MIN_COUNT)))
    return with_roots(words).select("word", "form", "root", "n", "n_near", "form_n")
