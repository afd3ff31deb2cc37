"""Quality rules with risk-controlled thresholds.

Two fixed base rules reject very short texts and texts that mostly repeat
themselves. Further rules compare a measure with a cutoff, and the cutoffs are
chosen on labelled documents: within a stratum, a rule's cutoff may be used only
if an exact binomial test shows that it rejects at most a given share of good
documents. Cutoffs are tested from the most lenient one on until one fails, which
needs no correction along the way; across rules and strata the error level is
divided by their number. A rule without a safe cutoff rejects nothing.
"""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.functions.distributions import betainc
from spindle.llm.components import checkpointed
from spindle.llm.text_rows import with_columns
from spindle.session import job_path

MIN_WORDS, MAX_REPEATED = 50, 50
#: Good documents that all rules together may reject in a stratum, and the chance to be wrong about it.
RISK, ERROR = 0.04, 0.05
#: Poor documents that a cutoff must reject to be worth one good document.
WORTH = 10

SYMBOLS, CAPITALS = b"#*$%&|<>", bytes(range(65, 91))

#: Measure of each rule; larger is worse. Levels are steps of the given width.
RULES = {
    "symbols_per_word": ("n_symbols / n_words", 0.02),
    "capitals_per_char": ("n_capitals / word_chars", 0.02),
    "repeated_words": ("n_repeat_words / n_words", 0.02),
    "duplicate_lines": ("n_dup_lines / n_lines", 0.02),
}
LEVELS = 50
MEASURES = [
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals",
]


def measure(text: bytes) -> tuple[int, ...]:
    """The counts named in ``MEASURES`` for one whole text."""
    words = text.split()
    n = len(words)
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    joined = b"".join(words)
    repeated = 0
    if n > 3:
        h = np.fromiter(map(hash, words), np.int64, n).view(np.uint64)
        windows = (h[:-2] * np.uint64(0x9E3779B97F4A7C15) ^ h[1:-1]) * np.uint64(0xC2B2AE3D27D4EB4F) ^ h[2:]
        order = np.argsort(windows)
        again = np.diff(windows[order]) == 0
        starts = order[np.concatenate([again, [False]]) | np.concatenate([[False], again])]
        covered = np.zeros(n, bool)
        for shift in range(3):
            covered[starts + shift] = True
        repeated = int(covered.sum())
    return (
        n, len(joined.decode("utf-8", "replace")), len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)), repeated, len(lines), len(joined) - len(joined.translate(None, CAPITALS)),
    )


def measured(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep``, the counts of every whole text and ``base_failed``."""

    def run(texts: list[bytes]) -> list[pa.Array]:
        rows = np.array([measure(t) for t in texts], np.int64).reshape(len(texts), len(MEASURES))
        return [pa.array(column) for column in rows.T]

    counted = with_columns(docs, keep, run, ", ".join(f"{m} long" for m in MEASURES), text)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return counted.withColumn("base_failed", failed)


def _level(rule: str):
    value, width = RULES[rule]
    top, bottom = value.split(" / ")
    share = F.when(F.col(bottom) > 0, F.col(top) / F.col(bottom)).otherwise(0.0)
    return F.least(F.ceil(share / width), F.lit(LEVELS)).cast("int")


def rejects_at_most(rejected: np.ndarray, total: int, risk: float) -> np.ndarray:
    """Probability of ``rejected`` or fewer of ``total`` if the true share were ``risk``:
    the exact p-value of the claim that the share is larger."""
    rejected = np.asarray(rejected, float)
    tail = betainc(np.maximum(total - rejected, 1e-9), rejected + 1, 1 - risk)
    return np.where(rejected >= total, 1.0, tail)


def choose_cutoff(good: np.ndarray, left_good: np.ndarray, left_poor: np.ndarray, risk: float, error: float) -> int | None:
    """The level above which to reject, from documents counted by level.

    ``good`` counts all good documents and decides which cutoffs are safe. Of these,
    the one is taken that best separates the poor from the good among the documents
    that no other rule rejects yet; the most lenient of equals, and none if there is
    nothing to gain.
    """
    over_good, left_over, over_poor = (x.sum() - np.cumsum(x) for x in (good, left_good, left_poor))
    best, gain = None, 0.0
    for level in range(LEVELS - 1, -1, -1):
        if rejects_at_most(over_good[level], int(good.sum()), risk) > error:
            break
        now = over_poor[level] - WORTH * left_over[level]
        if now > gain:
            best, gain = level, now
    return best


def fit_cutoffs(counted: DataFrame, labels: DataFrame, stratum: str = "lang", doc_id: str = "doc_id") -> DataFrame:
    """``stratum`` and one cutoff level per rule (null: never reject).

    ``counted`` comes from ``measured``; ``labels`` has ``doc_id`` and ``quality``
    (1 good, 0 poor; others are ignored). Labelled documents that the base rules
    reject say nothing about these rules and are left out. A null stratum is one of
    its own. The table is written to shared storage, so its size is known to later
    joins. A stratum's table has a row for every combination of levels that occurs, at
    most 51 to the power of the number of rules and mostly a few hundred.
    """
    spark = counted.sparkSession
    known = labels.where("quality in (0, 1)").groupBy(F.col("doc_id").alias("__id")).agg(F.min("quality").alias("quality"))
    counts = checkpointed(
        counted.where(~F.col("base_failed"))
        .select(F.col(doc_id).alias("__id"), F.coalesce(F.col(stratum), F.lit("")).alias("stratum"), *[_level(r).alias(r) for r in RULES])
        .join(known, "__id")
        .groupBy("stratum", *RULES)
        .agg(F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("poor"))
    )
    tests = max(1, counts.select("stratum").distinct().count()) * len(RULES)

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        out, left = {"stratum": rows["stratum"].iloc[0]}, rows
        for rule in RULES:
            good, left_good, left_poor = (
                np.bincount(of[rule], of[side], LEVELS + 1) for of, side in ((rows, "good"), (left, "good"), (left, "poor"))
            )
            out[rule] = choose_cutoff(good, left_good, left_poor, RISK / len(RULES), ERROR / tests)
            if out[rule] is not None:
                left = left[left[rule] <= out[rule]]
        return pd.DataFrame([out]).astype({rule: "Int32" for rule in RULES})

    cutoffs = counts.groupBy("stratum").applyInPandas(choose, "stratum string, " + ", ".join(f"{r} int" for r in RULES))
    path = job_path(spark, "quality-cutoffs", uuid.uuid4().hex)
    cutoffs.coalesce(1).write.parquet(path)
    return spark.read.parquet(path)


def judged(counted: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """``counted`` with ``kept``: false if a base rule or a cutoff of the stratum rejects the row."""
    named = cutoffs.select(F.col("stratum").alias("__stratum"), *[F.col(r).alias(f"__{r}") for r in RULES])
    joined = counted.join(named, F.coalesce(F.col(stratum), F.lit("")) == F.col("__stratum"), "left")
    rejected = F.col("base_failed")
    for rule in RULES:
        rejected = rejected | F.coalesce(_level(rule) > F.col(f"__{rule}"), F.lit(False))
    return joined.withColumn("kept", ~rejected).select(*counted.columns, "kept")
