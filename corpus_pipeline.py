"""Documents to packed training sequences, in four stages.

Each stage takes ``(spark, docs, base_dir)`` and works on all rows that the one
before kept; ``run`` writes every result as Parquet to shared storage and reads it
back for the next stage, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.llm import packing, quality, secret_scan, simhash
from spindle.llm.jobs import read_labels, vocabulary
from spindle.session import job_path
from spindle.sources.tables import read_table


def drop_poor_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    counted = quality.measured(docs, ["doc_id", "lang"])
    cutoffs = quality.fit_cutoffs(counted, read_labels(spark, base_dir))
    # The whole row travels as one column, so no column of its own can clash with a measure.
    rows = docs.select(F.struct("*").alias("row"), "lang", "text")
    return quality.judged(quality.measured(rows, ["row", "lang"]), cutoffs).where("kept").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, with secrets masked in their texts."""
    return secret_scan.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of all documents with their places in training sequences."""
    return packing.pack_documents(docs, vocabulary("word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``base_dir``."""
    docs = read_table(spark, base_dir, "documents")
    folder = job_path(spark, "corpus-pipeline", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
