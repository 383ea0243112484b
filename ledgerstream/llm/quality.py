"""Quality rules whose thresholds follow each language and source instead of fixed cutoffs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerstream.llm import textscan as T
from ledgerstream.session import checkpointed

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_capitals long, n_marks long"
_LEAD = (np.arange(256) & 0xC0) != 0x80
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CAPITALS = np.isin(np.arange(256), range(65, 91))
_MARKS = np.isin(np.arange(256), list(b"!?;:\"'()[]{}/\\~^=+_-"))
_NOT_BREAK = np.arange(256) != 10

#: Rates watched for outliers: a count, what it is divided by, and the least excess over the group's upper
#: quartile that counts as an outlier.
RATES = {
    "symbol_rate": ("n_symbols", "n_words", 0.1),
    "repeat_rate": ("n_repeat_words", "n_words", 0.2),
    "capital_rate": ("n_capitals", "word_chars", 0.2),
    "mark_rate": ("n_marks", "n_words", 0.5),
    "word_length": ("word_chars", "n_words", 4.0),
}
#: A rate is an outlier beyond the upper quartile by this many times the distance between the quartiles.
SPREAD = 4.0
#: Sources with fewer documents in a language take the thresholds of the whole language.
LEAST_DOCUMENTS = 100
#: Size parameter of the sketches: ranks are right within about 0.7 %.
SKETCH_K = 400
#: Thresholds of at most this many groups (about 100 bytes each) are broadcast; more are joined by shuffling.
BROADCAST_GROUPS = 50_000


def _repeated(values: np.ndarray, later_only: bool = False) -> np.ndarray:
    """Which values occur twice or more; with ``later_only`` not the first of them."""
    order = np.argsort(values, kind="stable")
    same = values[order][1:] == values[order][:-1]
    out = np.zeros(len(values), bool)
    out[order[1:][same]] = True
    if not later_only:
        out[order[:-1][same]] = True
    return out


def measure_texts(texts: pa.Array) -> pa.Array:
    """The counts of MEASURES for each whole text; a null or empty text has zeros."""
    columns = [[] for _ in range(7)]
    for _, data, offsets in T.chunks(texts):
        starts, ends, first = T.runs(data, offsets, T.NOT_SPACE)
        count = len(offsets) - 1

        def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[bounds])

        owner = T.owners(first)
        grams = T.ngram_hashes(T.span_hashes(data, starts, ends), 3)
        inner = owner[: len(grams)] == owner[2:] if len(owner) > 2 else np.zeros(0, bool)
        at = np.flatnonzero(inner)
        twice = at[_repeated(T.mix(grams[at] + owner[at].astype(np.uint64)))]
        repeats = np.zeros(len(starts), bool)
        for k in range(3):
            repeats[twice + k] = True

        line_starts, line_ends, line_first = T.runs(data, offsets, _NOT_BREAK)
        line_owner = T.owners(line_first)
        filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
        lines = T.mix(T.span_hashes(data, line_starts, line_ends) + line_owner.astype(np.uint64))
        copies = np.zeros(len(lines), bool)
        copies[filled] = _repeated(lines[filled], later_only=True)

        for column, values in zip(columns, (
                np.diff(first), per_text(T.NOT_SPACE[data] & _LEAD[data], offsets), per_text(_SYMBOLS[data], offsets),
                per_text(copies, line_first), per_text(repeats, first), per_text(_CAPITALS[data], offsets),
                per_text(_MARKS[data], offsets))):
            assert len(values) == count
            column.append(values)
    names = [field.split()[0] for field in MEASURES.split(", ")]
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate(c) if c else np.empty(0, np.int64), pa.int64()) for c in columns], names)


def measures(text: Column) -> Column:
    """The counts that the rules use, as a struct: words, their characters, symbols, repeated lines and words."""
    return F.arrow_udf(measure_texts, MEASURES)(text.cast("string"))


def base_failed(struct: str) -> Column:
    """Under 50 words, or more than half of the words in repeated three-word windows."""
    words = F.col(f"{struct}.n_words")
    return (words < 50) | (100 * F.col(f"{struct}.n_repeat_words") > 50 * words)


def _rate(struct: str, name: str) -> Column:
    count, whole, _ = RATES[name]
    return F.try_divide(F.col(f"{struct}.{count}").cast("double"), F.col(f"{struct}.{whole}"))


def learn_thresholds(measured: DataFrame, struct: str) -> DataFrame:
    """The highest usual value of each rate per lang and source, from mergeable quantile sketches.

    Every task sketches what it reads, so that a source with a third of all rows costs no more than
    others.  The sketches of a language are merged from those of its sources, which are written once,
    so that texts are measured once.
    """
    rates = measured.select("lang", "source", *[_rate(struct, r).alias(r) for r in RATES])
    sources = checkpointed(rates.groupBy("lang", "source").agg(  # texts without words have null rates, which count for nothing
        F.count("word_length").alias("n"), *[F.kll_sketch_agg_double(r, SKETCH_K).alias(r) for r in RATES]).where("n > 0"))
    languages = sources.groupBy("lang").agg(*[F.kll_merge_agg_double(r, SKETCH_K).alias(r) for r in RATES])

    def limit(name: str) -> Column:
        sketch = F.when(F.col("s.n") >= LEAST_DOCUMENTS, F.col(f"s.{name}")).otherwise(F.col(f"l.{name}"))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        return (high + F.greatest(F.lit(RATES[name][2]), SPREAD * (high - low))).alias(name)

    return sources.alias("s").join(languages.alias("l"), F.col("s.lang").eqNullSafe(F.col("l.lang"))).select(
        "s.lang", "s.source", *[limit(r) for r in RATES])


def judge(docs: DataFrame, column: str) -> DataFrame:
    """Add to each document, as struct ``column``, its measures, base_failed, kept and the rates out of bounds.

    A document is kept if it passes the base rules and none of its rates exceeds the threshold of its
    lang and source.  Null or empty texts fail; null languages and sources form groups of their own.
    The sketches choose at random which values they keep, so a rate right at a threshold may be
    judged differently in another run.
    """
    raw = "_measured"
    limits = checkpointed(learn_thresholds(docs.select("lang", "source", measures(F.col("text")).alias(raw)), raw))
    limits = limits.select(F.struct("lang", "source").alias("_group"), F.struct(*RATES).alias("_limits"))
    if limits.count() <= BROADCAST_GROUPS:
        limits = F.broadcast(limits)
    marked = docs.withColumn(raw, measures(F.col("text"))).join(
        limits, F.struct("lang", "source").eqNullSafe(F.col("_group")), "left")
    outliers = F.array_compact(F.array(*[F.when(_rate(raw, r) > F.col(f"_limits.{r}"), F.lit(r)) for r in RATES]))
    failed = base_failed(raw)
    return marked.withColumn(column, F.struct(
        f"{raw}.*", failed.alias("base_failed"), (~failed & (F.size(outliers) == 0)).alias("kept"),
        outliers.alias("outliers"))).drop(raw, "_group", "_limits")


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that ``judge`` keeps, with their columns as they were."""
    return judge(docs, "_quality").where("_quality.kept").drop("_quality")
