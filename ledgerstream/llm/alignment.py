"""Which tokens of two vocabularies cover the same text, and how usual each pair of their ids is in the corpus."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstream.llm import tokens
from ledgerstream.session import checkpointed, new_run_dir

#: The most frequent pairs of ids are broadcast up to this number (about 50 MB); the others are joined by shuffling.
BROADCAST_PAIRS = 1_000_000
#: Characters of text that are encoded together.
BATCH_CHARS = 1 << 20
#: Groups with up to this many links are written out link by link, larger ones by how often each id occurs.
FEW_LINKS = 4096

ALIGNED = pa.struct([
    ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups", pa.string()),
    ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int64()))])


class Vocabulary:
    """The encoder of a vocabulary and the bytes of each of its ids."""

    def __init__(self, encode: Callable[[list[str]], list], spelt: list[bytes]):
        self.encode, self.spelt = encode, pa.array(spelt, pa.large_binary())

    def ends(self, ids: np.ndarray) -> tuple[bytes, list[int]]:
        """The bytes that the ids spell, and where each id ends in them."""
        found = self.spelt.take(pa.array(ids))
        _, ends, data = found.buffers()
        return data.to_pybytes() if len(ids) else b"", np.frombuffer(ends, np.int64)[1: len(ids) + 1].tolist()


@lru_cache(2)
def byte_level(definition: str) -> Vocabulary:
    """A byte-level ``tokenizers`` vocabulary, for which special strings are plain text."""
    letters, ids = tokens.byte_letters(), json.loads(definition)["model"]["vocab"]
    spelt = [b""] * (max(ids.values()) + 1)
    for token, i in ids.items():
        spelt[i] = b"".join(letters[c].to_bytes() if c in letters else c.encode() for c in token)
    return Vocabulary(tokens.encoder(definition, special=False), spelt)


@lru_cache(2)
def pieces(model: bytes) -> Vocabulary:
    """A ``sentencepiece`` model, whose byte pieces stand for single bytes and whose lower bar is a space."""
    from sentencepiece import SentencePieceProcessor

    held = SentencePieceProcessor(model_proto=model)
    names = [held.id_to_piece(i) for i in range(held.get_piece_size())]
    return Vocabulary(lambda texts: held.encode(texts, num_threads=1), [
        bytes([int(n[3:5], 16)]) if held.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)])


@lru_cache(1)
def _names(count: int) -> np.ndarray:
    """All ids below ``count`` in decimal, each followed by a comma, by a bar and by a semicolon."""
    return np.array([f"{i}{mark}" for i in range(count) for mark in ",|;"], object)


def common_ends(a: list[int], b: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of each list lie before every place where tokens of both end, from the places where each ends.

    The ends of A are a dictionary, in which those of B, in order, are looked up.
    """
    index = dict(zip(a, range(1, len(a) + 1)))
    found = np.fromiter(map(index.get, b, repeat(0)), np.int64, len(b))
    common = np.flatnonzero(found)
    return found[common], common + 1


def align(text: bytes, a: np.ndarray, b: np.ndarray, one: Vocabulary, other: Vocabulary) -> dict:
    """Groups of ids that cover the same bytes of ``text``, and the linked pairs of ids, as ALIGNED has them.

    There are none if either list does not spell the text.
    """
    (spelt_a, ends_a), (spelt_b, ends_b) = one.ends(a), other.ends(b)
    if spelt_a != text or spelt_b != text:
        a = b = np.empty(0, np.int64)
        ends_a = ends_b = []
    (stop_a, stop_b), places = common_ends(ends_a, ends_b), [np.arange(len(x)) for x in (a, b)]
    size_a, size_b = np.diff(stop_a, prepend=0), np.diff(stop_b, prepend=0)
    start_a, start_b, links = stop_a - size_a, stop_b - size_b, size_a * size_b

    # in the list of all ids, those of a group's A tokens come before those of its B tokens
    shown = np.empty(len(a) + len(b), np.int64)
    at_a, at_b = places[0] + np.repeat(start_b, size_a), places[1] + np.repeat(stop_a, size_b)
    shown[at_a], shown[at_b] = 3 * a, 3 * b
    shown[at_a[stop_a - 1]] += 1
    shown[at_b[stop_b - 1]] += 2

    few = np.flatnonzero(links <= FEW_LINKS)
    group = np.repeat(few, links[few])
    step = np.arange(len(group)) - np.repeat(np.cumsum(links[few]) - links[few], links[few])
    codes = [a[start_a[group] + step // size_b[group]] << 32 | b[start_b[group] + step % size_b[group]]]
    times = [np.ones(len(group), np.int64)]
    for g in np.flatnonzero(links > FEW_LINKS):
        x, n = np.unique(a[start_a[g]: stop_a[g]], return_counts=True)
        y, m = np.unique(b[start_b[g]: stop_b[g]], return_counts=True)
        codes.append((x[:, None] << 32 | y).ravel())
        times.append((n[:, None] * m).ravel())
    pairs, place = np.unique(np.concatenate(codes), return_inverse=True)
    total = np.zeros(len(pairs), np.int64)
    np.add.at(total, place, np.concatenate(times))
    names = _names(max(len(one.spelt), len(other.spelt)))
    return {"n_a": len(a), "n_b": len(b), "n_groups": len(links), "n_links": int(links.sum()), "groups": "".join(names[shown].tolist())[:-1],
            "pairs": pairs, "times": total}


def _batches(texts: pa.Array) -> Iterator[list[str]]:
    batch, size = [], 0
    for text in texts:
        batch.append(text.as_py() or "")
        size += len(batch[-1])
        if size >= BATCH_CHARS:
            yield batch
            batch, size = [], 0
    yield batch


def align_tokens(docs: DataFrame, byte_level_path: str, pieces_path: str) -> DataFrame:
    """Add to each document how the tokens of both vocabularies line up in a space and its ``text``.

    Vocabulary A is a byte-level ``tokenizers`` file, B a ``sentencepiece`` model, which adds the space itself.
    Neither adds special tokens, and their strings in a text are plain text.  Columns: n_a and n_b, the tokens;
    groups, ``a1,a2|b1;a3|b2,b3`` with all ids in order, cut wherever tokens of both end together, and their number
    n_groups; n_links, the pairs of an A and a B token of one group; pairs, the distinct pairs of ids linked, as
    A id * 2^32 + B id, and ``times``, how often each occurs.  Texts that are null, empty or not spelt exactly by
    the tokens of both have no tokens.
    """
    spark = docs.sparkSession
    file_a, file_b = tokens.shared_file(spark, byte_level_path), tokens.shared_file(spark, pieces_path)

    @F.arrow_udf("n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<long>")
    def aligned(texts: pa.Array) -> pa.Array:
        one, other = byte_level(file_a.value.decode()), pieces(file_b.value)
        out = []
        for batch in _batches(texts):
            ids = one.encode([" " + t for t in batch]), other.encode(batch)
            out.append(pa.array([align(f" {t}".encode() if t else b"", *(np.array(i if t else [], np.int64) for i in of_text), one, other)
                                 for t, *of_text in zip(batch, *ids)], ALIGNED))
        return pa.chunked_array(out, ALIGNED).combine_chunks()

    kept = [c for c in docs.columns if c not in (*ALIGNED.names, "_aligned")]
    return docs.select(*kept, aligned(F.col("text").cast("string")).alias("_aligned")).select(*kept, "_aligned.*")


def judge_links(aligned: DataFrame) -> DataFrame:
    """Replace pairs and times by n_best and count_sum, from how many documents of the corpus hold each pair linked.

    n_best counts the links whose pair has the highest count of all pairs with its A id, ties included;
    count_sum adds up the counts of all links.  The documents are written once, so that no text is encoded
    twice.  Rows that share an id count as documents of their own.
    """
    spark, path = aligned.sparkSession, new_run_dir(aligned.sparkSession, "alignment")
    aligned.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    docs = spark.read.parquet(path)
    links = docs.select("_row", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")
    counts = checkpointed(links.groupBy("pair").agg(F.count("*").alias("n")).withColumn("a", F.shiftright("pair", 32)))
    highest = counts.groupBy("a").agg(F.max("n").alias("highest"))
    counts = checkpointed(counts.join(highest, "a").select("pair", "n", (F.col("n") == F.col("highest")).alias("best"), F.log2("n").cast("int").alias("level")))

    # pairs of 2 ** level documents and more are few enough to broadcast; no other pair has a large share of the links
    level, held = 64, 0
    for row in sorted(counts.groupBy("level").count().collect(), reverse=True):
        held += row["count"]
        if held > BROADCAST_PAIRS:
            break
        level = row.level
    frequent, rare = F.broadcast(counts.where(F.col("level") >= level)), counts.where(F.col("level") < level)
    sums = [F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum")]
    totals = links.join(frequent, "pair").groupBy("_row").agg(*sums)
    if held > BROADCAST_PAIRS:
        others = links.join(frequent, "pair", "left_anti").join(rare, "pair").groupBy("_row").agg(*sums)
        totals = totals.unionByName(others).groupBy("_row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return docs.drop("pairs", "times").join(totals, "_row", "left").drop("_row").fillna(0, ["n_best", "count_sum"])
