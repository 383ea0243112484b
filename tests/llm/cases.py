"""Small documents with odd rows, made up for the tests, and the stored sample tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, found string, n_words string"

PROSE = " ".join(f"plain{i} words{i % 17} stand{i % 5} here," for i in range(40)) + " and end."


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """One document per text, with columns whose names clash with those of the operators."""
    return spark.createDataFrame([(i, t, "en", "web", len(t or ""), "x", None) for i, t in enumerate(texts)], SCHEMA)


ODD_TEXTS = [
    PROSE, None, "", " ", "\n\n", "a", PROSE, "é" * 30 + " ü b", "x" * 70_000, "<|endoftext|> a  b \n c", PROSE + " more",
    "word " * 30_000, "  \x1c tab\tand\x0bmore", "Ça va? 你好 世界 привет мир",
]
