"""Corpus jobs over a folder of tables, with production parameters.

Each takes the session and the folder that holds ``documents``, ``benchmark`` and ``conversations``
as Parquet, works on every row and the whole text, and returns one row per document, piece or pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstream.llm import (
    alignment, contamination, filter_audit, licenses, line_dedup, near_duplicates, packing, quality, secret_scan, simhash,
    substring_dedup, tokens,
)
from ledgerstream.session import bound_batches
from ledgerstream.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
SEQUENCE_TOKENS = 1024


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents, in a session that sends whole texts to Python workers in small batches."""
    bound_batches(spark)
    return read_table(spark, sf_dir, "documents")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as token sequences of at most 1024, one row per piece, with a checksum of its ids."""
    pieces = packing.pack(read_documents(spark, sf_dir), tokens.tokenizer_path(VOCABULARY), SEQUENCE_TOKENS)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark passages in every document: hit words, items found and their digest."""
    docs = contamination.find_passages(
        read_documents(spark, sf_dir).select("doc_id", "text"), read_table(spark, sf_dir, "benchmark"), "found")
    names = F.array_sort(F.transform("found.item_ids", lambda i: i.cast("string")))
    return docs.select(
        "doc_id", "found.n_words", "found.n_hit", F.size("found.item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", names), 256).alias("items_sha256"), (F.col("found.n_hit") > 0).alias("contaminated"),
        "found.item_ids", "found.spans")


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one training sequence."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return read_documents(spark, sf_dir).select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
        tokens.token_count(spark, F.col("text"), tokens.tokenizer_path(VOCABULARY)).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    docs = read_documents(spark, sf_dir).select("doc_id", "lang", "source", "text")
    return quality.judge(docs, "quality").select("doc_id", "quality.*")


def _joined(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)))


def secrets_found(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: counts of the known forms, a digest of them, and all spans."""
    docs = read_documents(spark, sf_dir).select("doc_id", secret_scan.find_secrets(F.col("text")).alias("found"))
    kinds = F.transform("found", lambda s: s.kind)
    counts = [F.size(F.filter(kinds, F.lit(kind).__eq__)).cast("long").alias(f"n_{kind}") for kind in secret_scan.KINDS]
    known = F.filter("found", lambda s: s.kind != "entropy")
    return docs.select("doc_id", *counts[:3], F.sha2(_joined(known), 256).alias("base_sha256"),
                       _joined(F.col("found")).alias("spans"), counts[3])


def licenses_found(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences that every document names or quotes, and the known sentences that show it."""
    return read_documents(spark, sf_dir).select("doc_id", licenses.find_licenses(F.col("text")).alias("f")).select("doc_id", "f.*")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles, and the one kept of each."""
    return near_duplicates.group_near_duplicates(read_documents(spark, sf_dir), shingle_words=3, percent=85)


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the blocks of lines that an earlier one has too, and which lines went."""
    docs = read_documents(spark, sf_dir).select("doc_id", "text")
    return line_dedup.remove_repeated_lines(docs, removed="removed_lines")


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document once strings of 50 bytes that an earlier one has too are removed."""
    docs = substring_dedup.remove_repeated_bytes(read_documents(spark, sf_dir).select("doc_id", "text"))
    removed = F.reduce("removed", F.lit(0).cast("long"), lambda total, s: total + s.end - s.start)
    return docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), removed.alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def fingerprint_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprints of all documents, and groups of those that differ in at most three bits."""
    docs = simhash.group_by_fingerprint(read_documents(spark, sf_dir))
    return docs.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def filter_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What five text filters remove from each source, in every order they can be applied."""
    failed = filter_audit.failed_filters(read_documents(spark, sf_dir))
    return filter_audit.audit_orders(failed, read_table(spark, sf_dir, "labels"))


def token_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, judged by how usual each pair of ids is."""
    docs = alignment.align_tokens(
        read_documents(spark, sf_dir).select("doc_id", "text"), tokens.tokenizer_path(VOCABULARY), tokens.tokenizer_path(PIECES))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return alignment.judge_links(docs.withColumn("groups_sha256", digest).drop("text", "groups"))
