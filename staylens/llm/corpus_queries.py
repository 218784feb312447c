"""Every corpus operation applied to the standard tables.

Each function takes a session and the folder that holds ``documents``, ``pages`` and
``benchmark`` as Parquet, works on whole tables and returns one DataFrame.  Digest
columns make large results (texts, tokens) comparable without returning them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import bpe, leaks, licenses, passages, phrases, pieces, pii, quality, sharding, simhash, suffixes, urls
from .common import read, whole_text

SHARDS = 16
WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard and slot of every document among sixteen shards, and its shard among seventeen."""
    text = whole_text("text")
    slim = read(spark, base_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    placed = sharding.number_slots(sharding.assign_shards(slim, ["doc_id"], SHARDS))
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_groups(read(spark, base_dir, "documents"), shingle_words=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items found in documents, with their distance in word edits."""
    return leaks.find_leaks(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, a digest and the places of personal data in every document."""
    found = pii.find_spans(read(spark, base_dir, "documents").select("doc_id", "text"))
    kinds = list(pii.FORMATS)
    return found.select(
        "doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in kinds],
        F.sha2(pii.listed(kinds).cast("binary"), 256).alias("base_sha256"),
        pii.listed([*kinds, pii.DISCOVERED]).alias("spans"))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    judged = urls.judge_urls(read(spark, base_dir, "pages").select("page_id", "url"))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licenses named in every document."""
    return licenses.scan_licenses(read(spark, base_dir, "documents"))


def token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count and digests of the tokens and the decoded text of every document."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)
    coded = bpe.encode_documents(read(spark, base_dir, "documents"), vocabulary)
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality counts of every document and whether it is kept."""
    judged = quality.judge(read(spark, base_dir, "documents").select("doc_id", "text", "lang", "source"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept")


def repeated_word_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without the 35-word passages that repeat."""
    cut = passages.drop_repeated_passages(read(spark, base_dir, "documents"), width=35)
    return cut.select(F.col("id").alias("doc_id"), "n_words", "n_removed",
                      F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def repeated_byte_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that repeat."""
    cut = suffixes.drop_repeated_strings(read(spark, base_dir, "documents"), width=200)
    return cut.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans",
                      F.sha2("kept", 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 most telling phrases of two or three words in every language."""
    return phrases.collocations(read(spark, base_dir, "documents"))


def piece_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of pieces, and digests of the pieces and the decoded text, of every document."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], PIECE_VOCABULARY)
    coded = pieces.encode_documents(read(spark, base_dir, "documents"), vocabulary)
    listed = F.concat_ws(" ", F.col("ids").cast("array<string>"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(listed.cast("binary"), 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
