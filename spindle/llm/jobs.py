"""The operators applied to whole tables, as jobs of ``(spark, base_dir)``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.llm import (
    archives, byte_bpe, extraction, harmonic, masked_lm, packing, pseudonyms, quality, resampling, secret_scan, simhash, sketches,
    spelling,
)
from spindle.session import job_path
from spindle.sources.tables import read_table

LABELS = "doc_id bigint, quality int, toxic int"
BENCHMARK = "item_id bigint, text string"
#: Session setting with the secret key of pseudonyms.
KEY_SETTING = "spindle.pseudonyms.key"


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.schema(LABELS).parquet(os.path.join(base_dir, "labels.parquet"))


def document_likelihood(spark: SparkSession, base_dir: str) -> DataFrame:
    """Masked pseudo-log-likelihood of every document under a network trained on all of them."""
    docs = read_table(spark, base_dir, "documents")
    return masked_lm.score_documents(docs, masked_lm.train(docs))


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bottom-k sketch of every document, compared with an edited text and the next document."""
    return sketches.compare_with_next(read_table(spark, base_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash of every document and the smallest document that links reach."""
    found = simhash.link_documents(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def pseudonymised_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with personal data replaced by format-preserving pseudonyms."""
    key = spark.conf.get(KEY_SETTING, "unkeyed")
    return pseudonyms.pseudonymise(read_table(spark, base_dir, "documents").select("doc_id", "text"), key)


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document: counts of the basic kinds and the places of all."""
    found = secret_scan.find_secrets(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    kinds = F.transform("secrets", lambda s: s["kind"])
    base = F.filter("secrets", lambda s: s["rank"] < len(secret_scan.BASE_RULES))
    return found.select(
        "doc_id", *[(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in secret_scan.BASE_RULES],
        F.sha2(secret_scan.span_text(base), 256).alias("base_sha256"), secret_scan.span_text(F.col("secrets")).alias("spans"),
    )


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality measures of every document and the verdict of the rules."""
    counted = quality.measured(read_table(spark, base_dir, "documents"), ["doc_id", "lang"])
    judged = quality.judged(counted, quality.fit_cutoffs(counted, read_labels(spark, base_dir)))
    return judged.select("doc_id", *quality.MEASURES, "base_failed", "kept")


def page_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages as seekable web archives and read them back."""
    folder = job_path(spark, "web-archives", uuid.uuid4().hex)
    index = archives.write_bundles(read_table(spark, base_dir, "pages"), folder)
    return archives.read_bundles(index).drop("payload")


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document, and the text that they decode to, as hashes."""
    return byte_bpe.encode_documents(read_table(spark, base_dir, "documents"), vocabulary("byte_bpe_multi_50k.tiktoken"))


def page_main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page."""
    return extraction.extract_pages(read_table(spark, base_dir, "pages"))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place of every document in training sequences of 4,096 tokens."""
    return packing.pack_documents(read_table(spark, base_dir, "documents"), vocabulary("word_bpe_49k.json"))


def spelling_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequent words of all documents with the more frequent words that they are variants of."""
    return spelling.spelling_variants(read_table(spark, base_dir, "documents"))


def harmonic_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place of every document in training sequences of 2,048 tokens, without padding."""
    return harmonic.pack_documents(read_table(spark, base_dir, "documents"), vocabulary("byte_bpe_50k.tiktoken"))


def resampled_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quarter of the documents, drawn towards the words of the benchmark texts."""
    target = spark.read.schema(BENCHMARK).parquet(os.path.join(base_dir, "benchmark.parquet"))
    return resampling.resample(read_table(spark, base_dir, "documents"), target)
