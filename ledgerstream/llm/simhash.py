"""Near-duplicate documents by SimHash fingerprints, compared as bit planes of 64 fingerprints at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerstream.functions.components import connected_components
from ledgerstream.llm import textscan as T
from ledgerstream.session import checkpointed

HASH_SEED = 42
#: Fingerprints that share bits are compared in one piece up to this number; larger groups are parted by further bits.
#: At least 2 ** (radius + 1), so that a larger group has a free bit for each part.
GROUP = 2048
#: Fingerprints laid out as bit planes at a time, and words of 64 distances counted at a time.
LAID_OUT, COUNTED = 1 << 16, 1 << 15
#: Hashes whose bits are counted at a time, and planes added between two looks at which words can be abandoned.
HASHES, PLANES = 1 << 16, 8
_ALL = np.uint64(2**64 - 1)


def _bits(values: np.ndarray) -> np.ndarray:
    """One row of 64 bits for each value, the lowest first."""
    return np.unpackbits(np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def fingerprints(texts: pa.Array, size: int = 3) -> np.ndarray:
    """The fingerprint of each text: a bit is 1 if it is set in over half of the hashes of its runs of ``size`` words.

    Repeated runs count each time; a text with fewer words is one run, and one without words has fingerprint 0.
    """
    out = [np.empty(0, np.uint64)]
    for _, data, offsets in T.chunks(texts):
        starts, ends, first = T.runs(data, offsets, T.NOT_SPACE)
        # the words in lower case, each followed by a single space
        after = np.cumsum(ends - starts + 1)
        letters = np.ones(after[-1] if len(after) else 0, bool)
        letters[after - 1] = False
        joined = np.full(len(letters), 0x20, np.uint8)
        joined[letters] = T.LOWER[data[T.NOT_SPACE[data]]]
        joined = joined.tobytes()

        words = np.diff(first)
        runs = np.where(words > 0, np.maximum(words - size + 1, 1), 0)
        owner = np.repeat(np.arange(len(runs)), runs)
        begin = first[owner] + np.arange(len(owner)) - (np.cumsum(runs) - runs)[owner]
        stop = after[begin + np.minimum(size, words[owner]) - 1] - 1
        begin = after[begin] - (ends - starts + 1)[begin]

        ones = np.zeros((len(runs), 64), np.int64)
        for at in range(0, len(owner), HASHES):
            part = slice(at, at + HASHES)
            hashes = np.array([xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(begin[part].tolist(), stop[part].tolist())], np.uint64)
            edges = np.flatnonzero(np.diff(owner[part], prepend=-1))
            ones[owner[part][edges]] += np.add.reduceat(_bits(hashes), edges, axis=0, dtype=np.int64)
        out.append(np.packbits(2 * ones > runs[:, None], axis=1, bitorder="little").view(np.uint64).ravel())
    return np.concatenate(out)


def fingerprint(text: Column, size: int = 3) -> Column:
    """The SimHash fingerprint of each whole text, as a signed long."""
    return F.arrow_udf(lambda texts: pa.array(fingerprints(texts, size).view(np.int64)), "long")(text.cast("string"))


def close_pairs(prints: np.ndarray, stops: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places i < j of all fingerprints of one group that differ in at most ``radius`` bits.

    Groups lie one after the other; ``stops`` names for each fingerprint the end of its group.  Bit b of
    64 neighbours is one word of plane b, so that a few bitwise steps bring 64 distances forward: two
    planes and the lowest counter bit are added at once, and only their carry moves on.  Counters start
    so high that they overflow beyond the radius; a word is abandoned once all its distances have.
    """
    count, width = len(prints), radius.bit_length()
    padded = np.zeros(-(-count // 64) * 64, np.uint64)
    padded[:count] = prints
    planes = np.packbits(np.ascontiguousarray(_bits(padded).T), axis=1, bitorder="little").view(np.uint64)
    own = np.where(_bits(prints).T == 1, _ALL, np.uint64(0))
    place = np.arange(count)
    low, words = (place + 1) // 64, np.maximum((stops - 1) // 64 - (place + 1) // 64 + 1, 0)
    upto = np.cumsum(words)
    row = 0
    while row < count:
        last = max(row + 1, int(np.searchsorted(upto, upto[row] - words[row] + COUNTED, "right")))
        i = np.repeat(place[row:last], words[row:last])
        w = low[i] + np.arange(len(i)) - (upto[i] - words[i] - (upto[row] - words[row]))
        row = last
        skip, keep = np.maximum(i + 1 - 64 * w, 0), np.minimum(stops[i] - 64 * w, 64)
        real = keep > skip
        i, w, skip, keep = i[real], w[real], skip[real].astype(np.uint64), keep[real].astype(np.uint64)
        over = ~((_ALL << skip) & (_ALL >> (np.uint64(64) - keep)))
        start = 2**width - 1 - radius
        counters = [np.full(len(i), _ALL if start >> k & 1 else 0, np.uint64) for k in range(width)]
        for plane in range(0, 64, 2):
            one, other = (planes[b, w] ^ own[b, i] for b in (plane, plane + 1))
            if width:
                either = one ^ other
                carry = (one & other) | (either & counters[0])
                counters[0] ^= either
                for k in range(1, width):
                    counters[k], carry = counters[k] ^ carry, counters[k] & carry
                over |= carry
            else:
                over |= one | other
            if plane % PLANES == PLANES - 2:
                open_ = over != _ALL
                i, w, over, counters = i[open_], w[open_], over[open_], [c[open_] for c in counters]
        at, lane = np.nonzero(_bits(~over))
        yield i[at], 64 * w[at] + lane


def join_groups(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after the links between places ``a`` and ``b``: the smallest place that each can reach."""
    while len(a):
        one, other = labels[a], labels[b]
        apart = one != other
        a, b, one, other = a[apart], b[apart], one[apart], other[apart]
        np.minimum.at(labels, np.maximum(one, other), np.minimum(one, other))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def _masks(mask: int, radius: int) -> list[int]:
    """``mask`` with one of radius + 1 parts of its free bits added: close fingerprints agree in one of the parts.

    Masks are signed longs.
    """
    free = [b for b in range(64) if not mask >> b & 1]
    masks = [mask | sum(1 << b for b in free[k:: radius + 1]) for k in range(radius + 1)]
    return [m - (m >> 63 << 64) if m > 0 else m for m in masks]


def link_fingerprints(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links (a, b) between ids that join all distinct fingerprints within ``radius`` bits: ``id`` and ``fingerprint``.

    Fingerprints are grouped by the bits under a mask.  While a group is large, its members are copied into
    radius + 1 groups that share further bits; a group with few free bits left cannot be large, so that no task
    grows with the data and no pair is lost.  Of each group as many links return as join its members.
    """
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(0).value_lengths().to_numpy()
            ends = np.cumsum(sizes)
            row = 0
            while row < len(sizes):
                begin = int(ends[row] - sizes[row])
                last = max(row + 1, int(np.searchsorted(ends, begin + LAID_OUT, "right")))
                members = batch.column(0).slice(row, last - row).flatten()
                stops = np.repeat(ends[row:last] - begin, sizes[row:last])
                row, labels = last, np.arange(len(members))
                for a, b in close_pairs(members.field("fingerprint").to_numpy().view(np.uint64), stops, radius):
                    labels = join_groups(labels, a, b)
                moved = np.flatnonzero(labels != np.arange(len(members)))
                ids = members.field("id")
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(moved)), ids.take(pa.array(labels[moved]))], ["a", "b"])

    kind = prints.schema["id"].dataType.simpleString()
    found = None
    rows = prints.select("id", "fingerprint", F.lit(0).cast("long").alias("mask"), F.lit(0).cast("long").alias("shared"))
    while True:
        large = checkpointed(rows.groupBy("mask", "shared").count().where(F.col("count") > GROUP).drop("count"))
        masks = [r.mask for r in large.select("mask").distinct().collect()]
        small = rows.join(large, ["mask", "shared"], "left_anti") if masks else rows
        groups = small.groupBy("mask", "shared").agg(F.collect_list(F.struct("id", "fingerprint")).alias("members"))
        pairs = groups.where("size(members) > 1").select("members").mapInArrow(links, f"a {kind}, b {kind}")
        found = pairs if found is None else found.unionByName(pairs)
        if not masks:
            return found.distinct()
        finer = F.create_map(*[x for m in masks for x in (F.lit(m).cast("long"), F.array(*[F.lit(n).cast("long") for n in _masks(m, radius)]))])
        rows = rows.join(large, ["mask", "shared"], "left_semi").select("id", "fingerprint", F.explode(finer[F.col("mask")]).alias("mask")).select(
            "id", "fingerprint", "mask", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("shared"))


def group_by_fingerprint(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """One row per document: doc_id, fingerprint (a signed long) and component_id.

    Words are parted by ASCII white space and compared in lower case (A-Z).  Documents are linked if their
    fingerprints differ in at most ``radius`` bits; component_id is the smallest doc_id reachable over links.
    Null and empty texts have fingerprint 0 and are linked like any other.  A document without an id links
    nothing and has no component_id.  Rows that share an id count as one document.
    """
    marked = checkpointed(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")))
    first = checkpointed(marked.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("id")))
    groups = connected_components(link_fingerprints(first, radius))
    owners = first.join(groups, F.col("id") == F.col("node"), "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return marked.join(owners, "fingerprint", "left").select(
        "doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))
