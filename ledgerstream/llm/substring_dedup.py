"""Removal of long byte strings that an earlier document has too, by a sparse suffix index.

Of every ``LENGTH`` bytes in a row, the index holds the suffix that begins with the least hashed KEY
bytes.  Equal strings choose equal suffixes, so that any common string of that length meets in the
index, which has about one entry for 16 bytes of text instead of one for each byte.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstream.llm import textscan as T
from ledgerstream.session import checkpointed

LENGTH, CHOICES = 50, 32
KEY = LENGTH - CHOICES + 1
#: Bytes around an entry that strings through it can reach.
REACH = CHOICES - 1 + LENGTH
_SEGMENT = 1 << 20
#: Up to this many entries or spans (about 40 MB) are broadcast to the documents; beyond, documents are joined by shuffling.
BROADCAST_ENTRIES = 10_000_000
_NONE = 0xFF  # in no UTF-8 text


def _keys(data: np.ndarray, places: np.ndarray, bits: int) -> np.ndarray:
    return (T.span_hashes(data, places, places + KEY) >> np.uint64(64 - bits)).astype(np.int64)


def index_places(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places of the entries of the index in texts that follow each other in ``data``."""
    found = []
    ends = np.repeat(offsets[1:], np.diff(offsets))
    for base in range(0, len(data) - LENGTH + 1, _SEGMENT):
        part = data[base: base + _SEGMENT + LENGTH - 1]
        starts = np.arange(len(part) - KEY + 1)
        least = T.span_hashes(part, starts, starts + KEY)
        place = starts.astype(np.int32)
        step = 1
        while step < CHOICES:  # least of 1, 2, 4 ... places from each start on, the first of equal ones
            right = least[step:] < least[:-step]
            place = np.where(right, place[step:], place[:-step])
            least = np.where(right, least[step:], least[:-step])
            step *= 2
        windows = np.arange(len(place))
        found.append(np.unique(place[windows + base + LENGTH <= ends[base: base + len(place)]]).astype(np.int64) + base)
    return np.unique(np.concatenate(found)) if found else np.empty(0, np.int64)


def _entries(docs: DataFrame, bits: int) -> DataFrame:
    """All entries of the index: key, a hash of the bytes in reach within the text, id and place."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for row, data, offsets in T.chunks(batch.column(1)):
                places = index_places(data, offsets)
                owner = np.searchsorted(offsets, places, "right") - 1
                starts = np.maximum(places - CHOICES + 1, offsets[owner])
                reach = T.span_hashes(data, starts, np.minimum(places + LENGTH, offsets[owner + 1]))
                yield pa.RecordBatch.from_arrays([
                    pa.array(_keys(data, places, bits)), pa.array(T.mix(reach + (places - starts).astype(np.uint64)).view(np.int64)),
                    pa.array(ids[row + owner]), pa.array((places - offsets[owner]).astype(np.int32))], ["key", "reach", "id", "place"])

    return docs.mapInArrow(scan, "key long, reach long, id long, place int")


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of entries in order of key, reach and id: those repeated in full, and those to compare in part.

    An entry whose whole reach occurs under a smaller id is ``whole``.  Of the others, those that share
    their key with another reach are left to compare.
    """
    last = None  # key, reach, smallest id with both, and whether the key has had several reaches
    held = []  # entries not whole of the last key, while it has had one reach
    for batch in batches:
        if not batch.num_rows:
            continue
        key, reach, ids, place = (batch.column(k).to_numpy() for k in range(4))
        new_key = np.concatenate([[True], key[1:] != key[:-1]])
        new_reach = new_key | np.concatenate([[True], reach[1:] != reach[:-1]])
        smallest = ids[new_reach]
        several = np.add.reduceat(new_reach.astype(np.int64), np.flatnonzero(new_key)) > 1
        if last and key[0] == last[0]:
            if reach[0] == last[1]:
                smallest[0] = last[2]
            several[0] |= last[3] or reach[0] != last[1]
            out = held if several[0] else []
            held = [] if several[0] or several.size > 1 else held
        else:
            out, held = [], []
        whole = ids > smallest[np.cumsum(new_reach) - 1]
        group = np.cumsum(new_key) - 1
        out = [*out, (ids[whole], place[whole], True), *[(ids[k], place[k], False) for k in [~whole & several[group]]]]
        if not several[-1]:
            rest = ~whole & (group == group[-1])
            held = [*held, (ids[rest], place[rest], False)]
        last = key[-1], reach[-1], smallest[-1], several[-1]
        yield pa.RecordBatch.from_arrays([
            pa.array(np.concatenate([o[0] for o in out])), pa.array(np.concatenate([o[1] for o in out])),
            pa.array(np.concatenate([np.full(len(o[0]), o[2]) for o in out]))], ["id", "place", "whole"])


def _whole_spans(places: pa.Array) -> pa.Array:
    """Merged spans in reach of the places of each text."""
    rows = []
    for own in places:
        at = np.sort(own.values.to_numpy())
        breaks = np.flatnonzero(at[1:] - CHOICES + 1 > at[:-1] + LENGTH)
        starts, ends = at[np.concatenate([[0], breaks + 1])], at[np.concatenate([breaks, [-1]])]
        rows.append([{"start": max(0, a - CHOICES + 1), "end": b + LENGTH} for a, b in zip(starts.tolist(), ends.tolist())])
    return pa.array(rows, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))


def _surroundings(bits: int):
    """For each text and its shared places: the entries with the bytes around them."""
    kind = pa.list_(pa.struct([("key", pa.int64()), ("place", pa.int32()), ("around", pa.binary())]))

    def cut(texts: pa.Array, places: pa.Array) -> pa.Array:
        rows = []
        for text, own in zip(texts, places):
            data = np.frombuffer(text.as_py().encode(), np.uint8)
            at = np.sort(own.values.to_numpy())
            padded = np.concatenate([np.full(CHOICES - 1, _NONE, np.uint8), data, np.full(LENGTH, _NONE, np.uint8)])
            around = np.lib.stride_tricks.sliding_window_view(padded, REACH)[at]
            rows.append([{"key": k, "place": p, "around": a.tobytes()} for k, p, a in zip(_keys(data, at, bits).tolist(), at.tolist(), around)])
        return pa.array(rows, kind)

    return F.arrow_udf(cut, "array<struct<key:long,place:int,around:binary>>")


def _matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of entries in order of key and id, the bytes covered by strings that a smaller id has too."""
    last, seen, first = None, np.empty(0, np.uint64), np.empty(0, np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        key, ids, place = (batch.column(k).to_numpy() for k in range(3))
        around = np.frombuffer(b"".join(batch.column(3).to_pylist()), np.uint8)
        starts = (np.arange(len(key))[:, None] * REACH + np.arange(CHOICES)).ravel()
        strings = T.span_hashes(around, starts, starts + LENGTH)
        absent = np.concatenate([[0], np.cumsum(around == _NONE)])
        whole = absent[starts + LENGTH] == absent[starts]
        if key[0] != last:
            seen, first = seen[:0], first[:0]
        owner = np.repeat(ids, CHOICES)
        hashes, holders = np.concatenate([seen, strings]), np.concatenate([first, owner])
        order = np.lexsort((holders, hashes))
        heads = np.concatenate([[True], hashes[order][1:] != hashes[order][:-1]])
        smallest = np.empty(len(hashes), np.int64)
        smallest[order] = holders[order][heads][np.cumsum(heads) - 1]
        covered = ((smallest[len(seen):] < owner) & whole).reshape(-1, CHOICES)
        rows = np.flatnonzero(covered.any(axis=1))
        begin = place[rows] - (CHOICES - 1) + covered[rows].argmax(axis=1)
        end = place[rows] + LENGTH - covered[rows][:, ::-1].argmax(axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(ids[rows]), pa.array(begin.astype(np.int32)), pa.array(end.astype(np.int32))],
                                         ["id", "start", "end"])
        keep = np.concatenate([np.full(len(seen), key[0] == key[-1]), np.repeat(key == key[-1], CHOICES)])
        seen, at = np.unique(hashes[keep], return_index=True)
        last, first = key[-1], smallest[keep][at]


def find_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Spans of each document covered by strings of LENGTH bytes that also start in one with a smaller id.

    Returns id and spans, an array of start and end in the UTF-8 text; spans may overlap, and end beyond it.  Documents
    without an id or a text take no part.  Strings are judged on the texts as they are.
    """
    texts = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(62, max(24, math.ceil(math.log2(size + 1)) + 3))  # few equal keys by chance
    shared = _entries(texts, bits).repartition("key").sortWithinPartitions("key", "reach", "id").mapInArrow(
        _shared, "id long, place int, whole boolean")
    places = checkpointed(shared.groupBy("id").agg(
        F.collect_list(F.when(F.col("whole"), F.col("place"))).alias("whole"),
        F.collect_list(F.when(~F.col("whole"), F.col("place"))).alias("places")))
    entries = _joined(texts, places.where(F.size("places") > 0).select("id", "places"), "places", "inner").select(
        "id", F.explode(_surroundings(bits)("text", "places")).alias("e"))
    found = entries.select("e.key", "id", "e.place", "e.around").repartition("key").sortWithinPartitions("key", "id").mapInArrow(
        _matches, "id long, start int, end int")
    whole = places.where(F.size("whole") > 0).select("id", F.inline(F.arrow_udf(_whole_spans, "array<struct<start:int,end:int>>")("whole")))
    return found.unionByName(whole).groupBy("id").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))


def _joined(texts: DataFrame, lists: DataFrame, column: str, how: str) -> DataFrame:
    total = lists.agg(F.sum(F.size(column))).first()[0] or 0
    return texts.join(F.broadcast(lists) if total <= BROADCAST_ENTRIES else lists, "id", how)


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = []
    for text, own in zip(texts, spans):
        if not own.is_valid:
            rows.append(None)
            continue
        data, kept, removed, at = text.as_py().encode(), [], [], 0
        for span in own.as_py():
            span["end"] = min(span["end"], len(data))
            if removed and span["start"] <= removed[-1]["end"]:
                removed[-1]["end"] = max(removed[-1]["end"], span["end"])
            else:
                removed.append(span)
        for span in removed:
            kept.append(data[at: span["start"]])
            at = span["end"]
        rows.append({"kept": b"".join([*kept, data[at:]]), "removed": removed})
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    return pa.array(rows, pa.struct([("kept", pa.binary()), ("removed", pa.list_(span))]))


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Each document with ``kept``, its remaining bytes, and ``removed``, the maximal spans taken out.

    A string of LENGTH bytes stays only where it starts in the document with the smallest id.  Bytes
    may be cut within a character.  A null text counts as empty; documents without an id and short
    ones keep all.  Other columns are kept, except those with the names of the results.
    """
    spans = checkpointed(find_repeated_bytes(docs)).withColumnRenamed("spans", "_spans")
    kept = [c for c in docs.columns if c not in ("kept", "removed")]
    marked = _joined(docs.select(*kept, F.col("doc_id").cast("long").alias("id")) if "id" not in kept else docs.select(
        *[F.col(c).alias("_own_id") if c == "id" else F.col(c) for c in kept], F.col("doc_id").cast("long").alias("id")), spans, "_spans", "left")
    cut = F.arrow_udf(_cut, "kept binary, removed array<struct<start:int,end:int>>")(
        F.when(F.col("_spans").isNotNull(), F.col("text")), F.col("_spans"))
    return marked.withColumn("_cut", cut).select(
        *[F.col("_own_id").alias("id") if c == "id" else F.col(c) for c in kept],
        F.coalesce("_cut.kept", F.encode(F.coalesce(F.col("text"), F.lit("")), "UTF-8")).alias("kept"),
        F.coalesce("_cut.removed", F.array().cast("array<struct<start:int,end:int>>")).alias("removed"))
