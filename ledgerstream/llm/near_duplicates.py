"""Near-duplicate documents by fast similarity sketches, banding and exact comparison of word shingles."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerstream.functions.components import connected_components
from ledgerstream.llm import textscan as T
from ledgerstream.session import checkpointed

#: Sketch values per band.  The number of bands follows from the threshold and the share of links that may be missed.
BAND_ROWS, MISSED = 5, 1e-6
#: Ids of documents to compare are broadcast up to this number (24 MB); beyond, documents are joined by shuffling.
BROADCAST_IDS = 1_000_000
#: Once the sets not yet linked form at most this many pairs for each place in a bucket, the bitmaps of all are compared at once.
PAIRS_PER_MEMBER = 4096
#: When all are compared, members of a bucket are met in parts of about this many, each a piece of work of its own.
PART = 4096
#: Documents compared with each other travel together, in blocks of about this many shingles (512 KB).
BLOCK = 1 << 16
#: 64-bit words of the parity bitmap of a set.
PARITY_WORDS = 8
_LOW = np.uint64(0xFFFFFFFF)
_32 = np.uint64(32)


def band_count(percent: int) -> int:
    """Bands after which two documents right at the threshold share none with probability MISSED."""
    return math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** BAND_ROWS))


def shingle_sets(texts: pa.Array, size: int):
    """For each text the sorted distinct hashes of its runs of ``size`` words; of all its words if it has fewer."""
    for _, data, offsets in T.chunks(texts):
        lower = T.LOWER[data]
        starts, ends, first = T.runs(lower, offsets, T.NOT_SPACE)
        words = T.span_hashes(lower, starts, ends)
        grams = T.ngram_hashes(words, size)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= size:
                yield np.unique(grams[a: b - size + 1])
            else:
                yield T.ngram_hashes(words[a:b], b - a) if b > a else np.empty(0, np.uint64)


def sketch(members: np.ndarray, bins: int) -> np.ndarray:
    """A similarity sketch of a non-empty set: two sets agree in each bin with probability near their similarity.

    In round i every member draws a bin and a value between i and i + 1, and each bin keeps the least.
    Rounds stop when all bins are filled, usually after a few draws per bin; bins that ``bins`` rounds
    leave empty take the least value of a further round of their own, so that every bin fills.
    """
    filled = np.full(bins, np.iinfo(np.uint64).max, np.uint64)
    at = 0
    while at < bins and (empty := filled == np.iinfo(np.uint64).max).any():
        rounds = np.arange(at, min(bins, at + 1 + int(bins * math.log(bins) / len(members))), dtype=np.uint64)
        drawn = T.mix(members[None, :] ^ T.mix(rounds + np.uint64(1))[:, None])
        values = (rounds[:, None] << _32) | (drawn >> _32)
        np.minimum.at(filled, (((drawn & _LOW) * np.uint64(bins)) >> _32).astype(np.int64).ravel(), values.ravel())
        at += len(rounds)
    for j in np.flatnonzero(filled == np.iinfo(np.uint64).max):
        own = np.array([bins + j], np.uint64)
        filled[j] = (own[0] << _32) | (T.mix(members ^ T.mix(own + np.uint64(1))).min() >> _32)
    return filled


def parity(members: np.ndarray) -> np.ndarray:
    """A bitmap in which every member flips one bit: two sets differ in at least as many members as their bitmaps in bits."""
    flips = np.bincount((members & np.uint64(64 * PARITY_WORDS - 1)).astype(np.int64), minlength=64 * PARITY_WORDS)
    return np.packbits((flips & 1).astype(np.uint8)).view(np.int64)


def _may_link(percent: int) -> str:
    """SQL condition that no linked pair fails: ``size`` and ``parity`` against those of ``chosen``."""
    differing = " + ".join(f"bit_count(parity[{i}] ^ chosen.parity[{i}])" for i in range(PARITY_WORDS))
    return (f"100 * least(size, chosen.size) >= {percent} * greatest(size, chosen.size)"
            f" and {100 + percent} * ({differing}) <= {100 - percent} * (size + chosen.size)")


def _signatures(size: int, bands: int) -> Column:
    kind = pa.struct([("n_shingles", pa.int64()), ("content", pa.binary()), ("parity", pa.list_(pa.int64())), ("bands", pa.list_(pa.int64()))])

    def sign(texts: pa.Array) -> pa.Array:
        rows = []
        for members in shingle_sets(texts, size):
            content, keys = None, []
            if len(members):
                content = np.array([members.sum(), T.mix(members).sum()], np.uint64).tobytes()
                values = T.mix(sketch(members, bands * BAND_ROWS)).reshape(bands, BAND_ROWS)
                keys = T.mix((values * T._powers(0xD6E8FEB86659FD93, BAND_ROWS)).sum(axis=1)).view(np.int64)
            rows.append({"n_shingles": len(members), "content": content, "parity": parity(members), "bands": keys})
        return pa.array(rows, kind)

    return F.arrow_udf(sign, "n_shingles long, content binary, parity array<long>, bands array<long>")(F.col("text").cast("string"))


def _sets(size: int) -> Column:
    return F.arrow_udf(lambda texts: pa.array([np.sort(s.view(np.int64)) for s in shingle_sets(texts, size)], pa.list_(pa.int64())),
                       "array<long>")(F.col("text").cast("string"))


def _with_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Join whole documents to a list of ids, which is broadcast if it is short enough."""
    return docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc_id", how)


def _orders_and_blocks(members: DataFrame) -> DataFrame:
    """For each document an order, in which sets are chosen, and a block, in which sets travel.

    The document that meets most others comes first: of near copies, the one that they were made from.  A
    block is shared by those that meet the same first document in a bucket.  Large groups are split and small
    ones put together, to about BLOCK shingles.
    """
    homes = members.groupBy("doc_id").agg(F.min("low").alias("home"), F.min("size").alias("size"), (-F.sum("n")).alias("order"))
    sizes = homes.groupBy("home").agg(F.sum("size").alias("held"))
    few = (F.sum("held") / BLOCK + 1).cast("long")
    total = sizes.agg(few).first()[0] or 1
    part = F.when(F.col("held") > BLOCK, F.xxhash64("home", F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("held") / BLOCK)))).otherwise(
        F.pmod(F.xxhash64("home"), F.lit(total)))
    return homes.join(sizes, "home").select("doc_id", "order", part.alias("block"))


def _labels(links: DataFrame, orders: DataFrame) -> DataFrame:
    """For each linked document (``node``) a ``label``: of those that it is linked with and itself, the one chosen first."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both.unionByName(both.select("a", F.col("a").alias("b")))
    return near.join(orders, F.col("b") == F.col("doc_id")).groupBy(F.col("a").alias("node")).agg(F.min(F.struct("order", "b")).alias("l")).select(
        "node", F.col("l.b").alias("label"))


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are alike enough.  ``key`` names their two blocks, for which a set travels only once."""
    needed = pairs.select("key", F.explode(F.array("a", "b")).alias("doc_id")).distinct().join(sets, "doc_id").select(
        F.col("key").alias("held_key"), "doc_id", "set")

    def compare(rows: pa.Table, held: pa.Table) -> pa.Table:
        own = {}
        for batch in held.select(["doc_id", "set"]).to_batches():
            for doc, members in zip(batch.column(0).to_pylist(), batch.column(1)):
                own[doc] = members.values.to_numpy()
        keep = []
        for a, b in zip(rows["a"].to_pylist(), rows["b"].to_pylist()):
            x, y = sorted((own[a], own[b]), key=len)
            alike = 100 * len(x) >= percent * len(y)
            if alike:
                common = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
                alike = 100 * common >= percent * (len(x) + len(y) - common)
            keep.append(alike)
        return rows.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    kind = pairs.schema["a"].dataType.simpleString()
    return pairs.groupBy("key").cogroup(needed.groupBy("held_key")).applyInArrow(compare, f"a {kind}, b {kind}")


def group_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Words are parted by ASCII white space and compared in lower case (A-Z).  Documents are linked if
    100 * common shingles >= ``percent`` * all shingles of the two; component_id is the smallest doc_id
    reachable over links, and the document with that id is the one kept.  A document without words
    is linked with nothing; so is one without an id, whose component_id is null and which is kept.
    Rows that share an id count as one document.

    Equal sets are first reduced to one.  In each bucket of equal bands, every set is compared in full
    with a few chosen ones, which then leave the bucket; buckets whose sets are all linked are done.
    The number chosen grows each round until the sets not yet linked form few pairs, or a round has
    linked less than half of them; then all are compared.  So no link within a bucket is lost, while copies and linked documents are not paired.
    Pairs whose sizes or parity bitmaps already show too many differences are left out before that.
    """
    signed = checkpointed(docs.select("doc_id", _signatures(shingle_words, band_count(percent)).alias("s")).select("doc_id", "s.*"))
    first = signed.where("content is not null").groupBy("content").agg(F.min("doc_id").alias("first_id"))
    same = signed.select("doc_id", "n_shingles", "content").join(first, "content", "left").drop("content")
    distinct = signed.join(first.select(F.col("first_id").alias("doc_id")).distinct(), "doc_id", "left_semi")
    members = distinct.select("doc_id", F.col("n_shingles").alias("size"), "parity", F.posexplode("bands").alias("band", "key"))
    shared = members.groupBy("band", "key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("*").alias("n")).where("low < high")
    members = checkpointed(members.join(shared.select("band", "key", "low", "n"), ["band", "key"]).select(
        "doc_id", "size", "parity", F.xxhash64("band", "key").alias("bucket"), "low", "n"))
    orders = checkpointed(_orders_and_blocks(members))
    members = checkpointed(members.join(orders, "doc_id"))
    sets = checkpointed(_with_ids(docs.select("doc_id", "text"), orders.select("doc_id"), "left_semi").select(
        "doc_id", _sets(shingle_words).alias("set")))

    links, before, width, labelled = None, None, 1, members.withColumn("label", F.col("doc_id")).withColumn("linked", F.col("n"))
    while True:
        if width > 1:
            members = members.select("doc_id", "size", "parity", "order", "block", "bucket")
            labelled = members.withColumn("label", F.col("doc_id")) if links is None else members.join(
                _labels(links, orders.drop("block")), F.col("doc_id") == F.col("node"), "left").withColumn("label", F.coalesce("label", "doc_id")).drop("node")
            sizes = labelled.groupBy("bucket", "label").count().groupBy("bucket").agg(
                F.sum("count").alias("n"), F.sum(F.col("count") * F.col("count")).alias("linked"))
            labelled = checkpointed(labelled.join(sizes.where("n * n > linked"), "bucket"))
        n, unlinked = labelled.agg(F.count("*"), F.sum("n") - F.sum(F.col("linked") / F.col("n"))).first()
        if not n:
            break
        last = width > 1 and (unlinked <= PAIRS_PER_MEMBER * n or 2 * unlinked > before)
        before = unlinked
        if last:
            parts = F.ceil(F.col("n") / PART)
            chosen = labelled.select("bucket", F.struct("doc_id", "label", "size", "parity", "block").alias("chosen"),
                                     F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part"))
            met = labelled.withColumn("part", F.pmod(F.xxhash64("doc_id"), parts)).join(chosen, ["bucket", "part"]).where("doc_id < chosen.doc_id")
        else:
            chosen = labelled.groupBy("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(width)).alias("part")).agg(
                F.min(F.struct("order", "doc_id", "label", "size", "parity", "block")).alias("chosen")).select("bucket", "chosen")
            met = labelled.join(chosen, "bucket")
        pairs = met.where(
            f"label <> chosen.label and {_may_link(percent)}").select(
            F.xxhash64(F.least("block", "chosen.block"), F.greatest("block", "chosen.block")).alias("key"),
            F.least("doc_id", "chosen.doc_id").alias("a"), F.greatest("doc_id", "chosen.doc_id").alias("b")).distinct()
        found = checkpointed(_linked(pairs, sets, percent))
        if not found.isEmpty():
            links = found if links is None else links.unionByName(found)
        if last:
            break
        members = labelled.join(chosen.select("bucket", F.col("chosen.doc_id").alias("doc_id")), ["bucket", "doc_id"], "left_anti")
        width *= 8
    component = F.col("first_id")
    if links is not None:
        same = same.join(connected_components(links), F.col("first_id") == F.col("node"), "left")
        component = F.coalesce("component", "first_id")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce(component, "doc_id"))
    return same.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without those that repeat a document with a smaller id; columns stay as they are."""
    extra = checkpointed(group_near_duplicates(docs, shingle_words, percent).where("not kept").select("doc_id").distinct())
    return _with_ids(docs, extra, "left_anti").select(*docs.columns)
