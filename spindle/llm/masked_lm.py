"""Masked pseudo-likelihood of documents.

A small network predicts every word from the two words on each side of it. The
score of a document is the sum of the log-probabilities of all its words. Words
are hashed to 4,096 codes. The network predicts a word's code, as three digits of
base 16, each given the digits before it; which word of that code it is follows
from how often the corpus has each of them. These counts cover every word of the
corpus, grow with its vocabulary and stay in a distributed table.

Training passes over every word of every document once. Each partition starts
from the shared weights, learns from its own documents and returns its weights;
the weights are averaged by word count in a tree, so only model-sized arrays
reach the Spark driver, however many partitions there are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.llm.components import checkpointed
from spindle.llm.text_rows import BODY, SLICE, body

CODES, EDGE = 4096, 4096
WIDTH, HIDDEN, SIDES = 8, 32, (-2, -1, 1, 2)
BATCH, RATE = 4096, 0.08
#: Bytes of text that are scored with one table of word counts.
PART = 16 << 20

Weights = dict[str, np.ndarray]


def fresh_weights(seed: int = 17) -> Weights:
    """Start weights; the same on every call with the same seed."""
    draw = np.random.default_rng(seed)
    shapes = {
        "embed": (CODES + 1, WIDTH), "inner": (len(SIDES) * WIDTH, HIDDEN), "inner_bias": (HIDDEN,),
        "first": (HIDDEN, 16), "second": (HIDDEN, 16), "third": (HIDDEN, 16),
        "first_bias": (1, 16), "second_bias": (16, 16), "third_bias": (256, 16),
    }
    return {
        name: np.zeros(shape, np.float32) if "bias" in name else draw.normal(0, 0.2, shape).astype(np.float32)
        for name, shape in shapes.items()
    }


def encode(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words, their codes with two edge codes around each text, the
    positions of the words among the codes, and the number of words of each text."""
    split = [t.split() for t in texts]
    counts = np.fromiter(map(len, split), np.int64, len(split))
    total = int(counts.sum())
    words = np.fromiter((h for line in split for h in map(xxhash.xxh64_intdigest, line)), np.uint64, total).view(np.int64)
    codes = np.full(total + 2 * len(split) + 2, EDGE, np.int32)
    at = np.arange(total) + np.repeat(2 * np.arange(len(split)) + 2, counts)
    codes[at] = words & (CODES - 1)
    return words, codes, at, counts


def _forward(w: Weights, codes: np.ndarray, at: np.ndarray):
    """Inputs, hidden layer, digit probabilities and log-probability of the words at ``at``."""
    around = np.stack([codes[at + s] for s in SIDES], axis=1)
    x = w["embed"][around].reshape(len(at), -1)
    hidden = np.tanh(x @ w["inner"] + w["inner_bias"])
    target = codes[at]
    rows = np.arange(len(at))
    heads, score = [], np.zeros(len(at), np.float32)
    for name, given, digit in (
        ("first", np.zeros_like(target), target >> 8), ("second", target >> 8, target >> 4 & 15), ("third", target >> 4, target & 15),
    ):
        logits = hidden @ w[name] + w[name + "_bias"][given]
        logits -= logits.max(axis=1, keepdims=True)
        odds = np.exp(logits)
        total = odds.sum(axis=1, keepdims=True)
        score += logits[rows, digit] - np.log(total[:, 0])
        heads.append((name, given, digit, odds / total))
    return around, x, hidden, heads, score


def _step(w: Weights, seen: Weights, codes: np.ndarray, at: np.ndarray) -> None:
    """One Adagrad step on the words at ``at``, in place."""
    around, x, hidden, heads, _ = _forward(w, codes, at)
    n, rows = len(at), np.arange(len(at))
    grads, back = {}, np.zeros_like(hidden)
    for name, given, digit, error in heads:
        error[rows, digit] -= 1
        error /= n
        grads[name] = hidden.T @ error
        cells = (given[:, None] * 16 + np.arange(16)).ravel()
        shape = w[name + "_bias"].shape
        grads[name + "_bias"] = np.bincount(cells, error.ravel(), shape[0] * 16).reshape(shape)
        back += error @ w[name].T
    back *= 1 - hidden * hidden
    grads["inner"], grads["inner_bias"] = x.T @ back, back.sum(axis=0)
    to_words = (back @ w["inner"].T).reshape(-1, WIDTH)
    flat = around.ravel()
    grads["embed"] = np.stack([np.bincount(flat, to_words[:, d], CODES + 1) for d in range(WIDTH)], axis=1)
    for name, grad in grads.items():
        seen[name] += grad * grad
        w[name] -= (RATE * grad / np.sqrt(seen[name] + 1e-10)).astype(np.float32)


def _pack(w: Weights) -> np.ndarray:
    return np.concatenate([w[name].ravel() for name in sorted(w)])


def _unpack(flat: np.ndarray, like: Weights) -> Weights:
    out, start = {}, 0
    for name in sorted(like):
        out[name] = flat[start : start + like[name].size].reshape(like[name].shape).astype(np.float32)
        start += like[name].size
    return out


def train(docs: DataFrame, text: str = "text", rounds: int = 2) -> Weights:
    """Fit the network on every word of ``docs``.

    The documents are dealt into ``rounds`` parts by a hash of their text; each
    part is learnt from the averaged weights of the part before. Null and empty
    texts add nothing, repeated rows count each time, and a table without words
    leaves the start weights.
    """
    weights = fresh_weights()
    source = docs.select(body(text).alias(BODY))
    for k in range(rounds):
        part = source.where(F.pmod(F.xxhash64(BODY), F.lit(rounds)) == k)
        start = weights

        def learn(batches: Iterable[pa.RecordBatch], start: Weights = start) -> Iterator[pa.RecordBatch]:
            w = {name: value.copy() for name, value in start.items()}
            seen = {name: np.full(value.shape, 1e-8) for name, value in w.items()}
            words = 0
            for batch in batches:
                for first in range(0, batch.num_rows, SLICE):
                    _, codes, at, _ = encode(batch.column(0).slice(first, SLICE).to_pylist())
                    at = np.random.default_rng(len(at)).permutation(at)
                    for i in range(0, len(at), BATCH):
                        _step(w, seen, codes, at[i : i + BATCH])
                    words += len(at)
            if words:
                yield pa.RecordBatch.from_pydict({"weights": [_pack(w).tobytes()], "words": [words]})

        def add(total, row):
            return total[0] + np.frombuffer(row[0], np.float32) * np.float32(row[1]), total[1] + row[1]

        learnt = part.mapInArrow(learn, "weights binary, words long").rdd
        total, words = learnt.treeAggregate((np.float32(0), 0), add, lambda a, b: (a[0] + b[0], a[1] + b[1]))
        if words:
            weights = _unpack(total / np.float32(words), weights)
    return weights


def pseudo_likelihood(
    texts: list[bytes], weights: Weights, known: np.ndarray | None = None, shares: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Number of words and summed log-probability of each text.

    ``known`` holds ascending word hashes and ``shares`` the log-probability of each
    among the words of its code. Without them, codes are scored instead of words.
    """
    words, codes, at, counts = encode(texts)
    scores = np.concatenate(
        [_forward(weights, codes, at[i : i + BATCH])[-1] for i in range(0, len(at), BATCH)] or [np.zeros(0, np.float32)]
    )
    if known is not None and len(words):
        scores = scores + shares[np.searchsorted(known, words)]
    return counts, np.bincount(np.repeat(np.arange(len(counts)), counts), scores, len(counts))


def count_words(parts: DataFrame) -> DataFrame:
    """``part``, ``word`` (a hash) and ``n`` for every distinct word of each part; the
    rows of a part lie together in ``parts`` (``part`` and the text)."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, words, n = None, np.zeros(0, np.int64), np.zeros(0, np.int64)

        def made() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(words), current)), pa.array(words), pa.array(n)], names=["part", "word", "n"])

        for batch in batches:
            part = batch.column(0).to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
            for first, last in zip(edges, edges[1:]):
                if first == last:
                    continue
                if part[first] != current:
                    if len(words):
                        yield made()
                    current, words, n = part[first], words[:0], n[:0]
                more, times = np.unique(encode(batch.column(1).slice(first, last - first).to_pylist())[0], return_counts=True)
                words, place = np.unique(np.concatenate([words, more]), return_inverse=True)
                n = np.bincount(place, np.concatenate([n, times]), len(words)).astype(np.int64)
        if len(words):
            yield made()

    return parts.mapInArrow(count, "part long, word long, n long")


def score_documents(docs: DataFrame, weights: Weights, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``log_likelihood`` (summed over the whole text)
    and ``mean_log_likelihood`` per word, one row per row of ``docs``.

    A null or empty text has no words, the sum 0 and a null mean; an empty table
    gives no rows. Documents are dealt into parts of about ``PART`` bytes by a hash.
    Each part's words are counted, the counts are added up over all parts, and every
    part gets back the words that it has, so no task holds the whole vocabulary.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias(doc_id), body(text).alias(BODY))
    size = rows.agg(F.sum(F.octet_length(BODY))).first()[0] or 0
    rows = rows.select(F.pmod(F.xxhash64(doc_id, BODY), F.lit(size // PART + 1)).alias("part"), F.col(doc_id), BODY)

    counts = checkpointed(count_words(rows.select("part", BODY).repartition("part").sortWithinPartitions("part")))
    code = F.col("word").bitwiseAND(F.lit(CODES - 1))
    totals = counts.groupBy("word").agg(F.sum("n").alias("n")).withColumn("code", code)
    of_code = counts.groupBy(code.alias("code")).agg(F.sum("n").alias("total"))  # one row per code
    shares = totals.join(F.broadcast(of_code), "code").select("word", F.log(F.col("n") / F.col("total")).alias("share"))
    known = counts.select("part", "word").join(shares, "word").select("part", "word", "share")

    def score(texts: pa.Table, words: pa.Table) -> pa.Table:
        order = np.argsort(words["word"].to_numpy())
        hashes, share = words["word"].to_numpy()[order], words["share"].to_numpy()[order]
        made = [(np.zeros(0, np.int64), np.zeros(0))]
        for first in range(0, len(texts), SLICE):
            made.append(pseudo_likelihood(texts[BODY].slice(first, SLICE).to_pylist(), weights, hashes, share))
        n, sums = (np.concatenate(column) for column in zip(*made))
        mean = pa.array(sums / np.maximum(n, 1), mask=n == 0)
        return pa.table({doc_id: texts[doc_id], "n_words": n, "log_likelihood": sums, "mean_log_likelihood": mean})

    schema = f"`{doc_id}` long, n_words long, log_likelihood double, mean_log_likelihood double"
    return rows.groupBy("part").cogroup(known.groupBy("part")).applyInArrow(score, schema)
