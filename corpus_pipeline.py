"""From raw documents to packed training sequences: filter, deduplicate, decontaminate and pack.

Each stage takes the session, the documents that the stage before kept, and the folder of tables.  All
but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerstream.llm import contamination, line_dedup, near_duplicates, packing, quality, queries, tokens
from ledgerstream.session import bound_batches, new_run_dir
from ledgerstream.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or stand out in their language and source."""
    bound_batches(spark)
    return quality.keep_good(docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete blocks of lines that an earlier document has; documents left without words go."""
    bound_batches(spark)
    return line_dedup.remove_repeated_lines(docs).where(r"text rlike '\\S'")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with at least 80 % of five-word shingles in common."""
    bound_batches(spark)
    return near_duplicates.drop_near_duplicates(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of benchmark items out of the texts."""
    bound_batches(spark)
    return contamination.remove_passages(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences, one row per piece with its ids."""
    bound_batches(spark)
    return packing.pack(docs, tokens.tokenizer_path(queries.VOCABULARY), queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality rules", filter_quality),
    ("line dedup", remove_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``.  Each result but the last is written to the shared work folder and read again."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for name, stage in STAGES[:-1]:
        path = f"{folder}/{name.replace(' ', '_')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, sf_dir)
