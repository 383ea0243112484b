"""What each text filter removes, keeps and repeats in every order of filters, from a sparse document-term matrix."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerstream.llm import textscan as T
from ledgerstream.session import checkpointed

#: Bytes of text behind one shard of the matrix.
SHARD_BYTES = 4 << 20
_CAPITALS = np.isin(np.arange(256), range(65, 91))


def _shards(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Rows of the matrix for some texts at a time: which texts, bounds, terms and counts."""
    for at, data, offsets in T.chunks(texts, SHARD_BYTES):
        starts, ends, first = T.runs(data, offsets, T.NOT_SPACE)
        letters = np.ascontiguousarray(data[T.NOT_SPACE[data]])
        bounds = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
        words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(letters)])
        coded = words.dictionary_encode()
        width = max(1, len(coded.dictionary))
        cells, counts = np.unique(T.owners(first) * width + coded.indices.to_numpy(), return_counts=True)
        ids = np.array([xxh64_intdigest(w) for w in coded.dictionary.to_pylist()], np.uint64).view(np.int64)
        yield slice(at, at + len(offsets) - 1), np.searchsorted(cells // width, np.arange(len(offsets))), ids[cells % width], counts


def term_matrix(docs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The sparse document-term matrix of ``text`` in shards: keys, bounds, terms, counts.

    ``keys`` lists the ``keys`` columns of a shard's documents as structs.  Row i of a shard has the cells from
    bounds[i] to bounds[i + 1], each with the id of a word (``terms``) and how often the document has it
    (``counts``).  Words are parted by ASCII white space and compared as written.  A word's id in the dictionary is
    its 64-bit hash, so that all shards agree on it without looking it up.  Should two words of a document share
    an id, they still have a cell each.  Null texts have no words.
    """
    docs = docs.select(F.struct(*keys).alias("key"), F.col("text").cast("string").alias("text"))
    kind = docs.schema["key"].dataType.simpleString()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, bounds, terms, counts in _shards(batch.column("text")):
                columns = batch.column("key")[rows], pa.array(bounds, pa.int32()), pa.array(terms), pa.array(counts, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns], ["keys", "bounds", "terms", "counts"])

    return docs.mapInArrow(build, f"keys array<{kind}>, bounds array<int>, terms array<long>, counts array<int>")


def word_totals(matrix: DataFrame) -> DataFrame:
    """The key columns of each document with n_words, its row sum, and n_distinct, its number of cells."""
    @F.arrow_udf("array<struct<n_words:long,n_distinct:long>>")
    def rows(bounds: pa.Array, terms: pa.Array, counts: pa.Array) -> pa.Array:
        out = []
        for b, t, c in zip(bounds, terms, counts):
            b, upto = b.values.to_numpy(), np.concatenate([[0], np.cumsum(c.values.to_numpy(), dtype=np.int64)])
            assert b[-1] == len(t.values)
            out.append([{"n_words": n, "n_distinct": d} for n, d in zip(np.diff(upto[b]).tolist(), np.diff(b).tolist())])
        return pa.array(out, pa.list_(pa.struct([("n_words", pa.int64()), ("n_distinct", pa.int64())])))

    return matrix.select(F.inline(F.arrays_zip("keys", rows("bounds", "terms", "counts").alias("totals")))).select("keys.*", "totals.*")


def _capitals(text: Column) -> Column:
    def count(texts: pa.Array) -> pa.Array:
        found = [np.diff(np.concatenate([[0], np.cumsum(_CAPITALS[data], dtype=np.int64)])[offsets]) for _, data, offsets in T.chunks(texts)]
        return pa.array(np.concatenate(found or [np.empty(0, np.int64)]), pa.int64())

    return F.arrow_udf(count, "long")(text)


def failed_filters(docs: DataFrame) -> DataFrame:
    """doc_id, source and failed, the letters of the filters that each document fails, of:

    A, under 50 words; B, under 65 % distinct words; C, over 5 % capitals A-Z; D, any of ``#$%&*|``; E, the
    text of a document with a smaller id.  A null text counts as an empty one.  Of documents without an id
    none repeats another.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.select("doc_id", "source", text.alias("text"))
    flagged = docs.select(
        "doc_id", "source", "text", F.unhex(F.sha2("text", 256)).alias("digest"),
        (100 * _capitals(F.col("text")) > 5 * F.length("text")).alias("c"), F.col("text").rlike(r"[#$%&*|]").alias("d"))
    measured = checkpointed(word_totals(term_matrix(flagged, ["doc_id", "source", "digest", "c", "d"])))
    # joined by id, not by text, as a text may have any number of copies
    first = measured.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).where("doc_id is not null").withColumn("first", F.lit(True))
    fails = {
        "A": F.col("n_words") < 50, "B": 100 * F.col("n_distinct") < 65 * F.col("n_words"), "C": F.col("c"), "D": F.col("d"),
        "E": F.col("doc_id").isNotNull() & F.col("first").isNull()}
    return measured.join(first, ["doc_id", "digest"], "left").select(
        "doc_id", "source", F.concat(*[F.when(c, F.lit(name)).otherwise("") for name, c in fails.items()]).alias("failed"))


def audit_orders(failed: DataFrame, labels: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """Document counts for each source (``part``), order of the filters and step.

    kept: left after the step; removed: by it; redundant: failing its filter, but removed before; unique_fails:
    failing no other filter; good_lost and toxic_lost: removed, with that label; shapley: what its filter
    removes over all orders.  Documents are first counted by part and failed filters, a few rows for each
    part, from which all orders follow.  A null source is the empty part.
    """
    labels = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    kinds = failed.join(labels, "doc_id", "left").groupBy(F.coalesce("source", F.lit("")).alias("part"), "failed").agg(
        F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    orders = ["".join(p) for p in permutations(filters)]
    steps = kinds.withColumn("filter_order", F.explode(F.lit(orders))).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))))
    name = F.substring("filter_order", F.col("step"), F.lit(1))
    gone, fails = F.expr("translate(failed, left(filter_order, step - 1), '') <> failed"), F.contains("failed", name)

    def total(count: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(count)).otherwise(0))

    counts = steps.groupBy("part", "filter_order", "step").agg(
        total("n", ~gone & ~fails).alias("kept"), total("n", ~gone & fails).alias("removed"), total("n", gone & fails).alias("redundant"),
        total("n", F.col("failed") == name).alias("unique_fails"), total("good", ~gone & fails).alias("good_lost"),
        total("toxic", ~gone & fails).alias("toxic_lost"))
    return counts.withColumn("shapley", F.expr("sum(removed) over (partition by part, substring(filter_order, step, 1))"))
