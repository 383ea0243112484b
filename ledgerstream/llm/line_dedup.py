"""Removal of passages that an earlier document has too, by aligning documents that share a short run of lines."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstream.session import checkpointed

#: The fewest words of a common block that is removed, so that short stock phrases stay.
BLOCK_WORDS = 25
#: Up to this many removed lines (16 MB) are broadcast to the documents; beyond, documents are joined by shuffling.
BROADCAST_LINES = 1_000_000
#: Runs of lines are hashed as polynomials of their lines' hashes, modulo a prime.
PRIME, BASE = (1 << 61) - 1, 1_174_815_923_640_271_193


def shortest_runs(words: list[int], least: int) -> list[tuple[int, int]]:
    """First and last places of the shortest runs of lines with ``least`` words, from each line on and back from each line.

    A block of at least ``least`` words is covered by those of its runs that lie within it.  In order, no
    run ends before the one in front of it.
    """
    runs, end, total = set(), 0, 0
    for first, own in enumerate(words):
        while end < len(words) and total < least:
            total, end = total + words[end], end + 1
        if total >= least:
            runs.add((first, end - 1))
        total -= own
    first = total = 0
    for last, own in enumerate(words):
        total += own
        while total - words[first] >= least:
            total, first = total - words[first], first + 1
        if total >= least:
            runs.add((first, last))
    return sorted(runs)


def hashed_runs(lines: list[int], words: list[int], least: int) -> list[dict[str, int]]:
    """The shortest runs with a hash of their lines each, in time that does not depend on their lengths."""
    before, powers = [0], [1]
    for line in lines:
        before.append((before[-1] * BASE + line) % PRIME)
        powers.append(powers[-1] * BASE % PRIME)
    return [{"run": (before[j + 1] - before[i] * powers[j + 1 - i]) % PRIME, "from": i, "to": j} for i, j in shortest_runs(words, least)]


def align(one: list[int], other: list[int]) -> list[tuple[int, int]]:
    """Patience diff: pairs of places of equal lines, in order in both.

    Equal lines at both ends match first.  What remains is cut at the longest ordered chain of lines
    that occur once on either side, and each gap is aligned in turn.
    """
    matched, gaps = [], [(0, len(one), 0, len(other))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and one[a] == other[c]:
            matched.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and one[b - 1] == other[d - 1]:
            b, d = b - 1, d - 1
            matched.append((b, d))
        if a == b or c == d:
            continue
        left, right = Counter(one[a:b]), Counter(other[c:d])
        places = {line: j for j, line in enumerate(other[c:d], c) if right[line] == 1}
        ends, piles, before = [], [], {}
        for i in range(a, b):
            if left[one[i]] == 1 and (j := places.get(one[i])) is not None:
                pile = bisect_left(ends, j)
                before[i, j] = piles[pile - 1] if pile else None
                ends[pile:pile + 1], piles[pile:pile + 1] = [j], [(i, j)]
        link = piles[-1] if piles else None
        while link:
            i, j = link
            matched.append(link)
            gaps.append((i + 1, b, j + 1, d))
            b, d = i, j
            link = before[link]
        if piles:
            gaps.append((a, b, c, d))
    return sorted(matched)


def common_blocks(later: list[int], earlier: list[int], words: list[int], least: int) -> list[int]:
    """Places in ``later`` of aligned blocks, without a gap in either document, of at least ``least`` words."""
    out, block = [], []
    for pair in [*align(later, earlier), None]:
        if block and pair != (block[-1][0] + 1, block[-1][1] + 1):
            if sum(words[i] for i, _ in block) >= least:
                out.extend(i for i, _ in block)
            block = []
        block.append(pair)
    return out


def find_repeated_lines(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Lines of each document to remove: doc_id, text_hash and lines, the places of its lines, from 0.

    These are all blocks of at least ``block_words`` words, without a gap in either document, that any
    earlier document has.  Each short run of lines leads by its hash to the first document that has it,
    and a document is aligned once with each of these, so that a common line alone pairs nothing.  Runs that
    stand elsewhere in the earlier document, which no alignment in order finds, are removed as they are.
    Lines are compared without white space at their ends.
    """
    def runs(hashes: pa.Array, words: pa.Array) -> pa.Array:
        return pa.array([hashed_runs(h.as_py(), n.as_py(), block_words) for h, n in zip(hashes, words)],
                        pa.list_(pa.struct([("run", pa.int64()), ("from", pa.int32()), ("to", pa.int32())])))

    def remove(later: pa.Array, earlier: pa.Array, words: pa.Array, shared: pa.Array) -> pa.Array:
        out = []
        for own, other, n, found in zip(later.to_pylist(), earlier.to_pylist(), words.to_pylist(), shared.to_pylist()):
            gone = set(common_blocks(own, other, n, block_words))
            reach = 0
            for run in sorted(found, key=lambda r: r["from"]):
                gone.update(range(max(reach, run["from"]), run["to"] + 1))
                reach = max(reach, run["to"] + 1)
            out.append(sorted(gone))
        return pa.array(out, pa.list_(pa.int32()))

    lines = F.transform(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(" \t\x0b\f\r")))
    texts = docs.where("doc_id is not null and text is not null").select(
        F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc"), lines.alias("l")).select(
        "doc", F.transform("l", lambda x: F.xxhash64(x)).alias("hashes"),
        F.transform("l", lambda x: F.when(x == "", 0).otherwise(F.size(F.split(x, r"\s+")))).alias("words"))
    held = checkpointed(texts.withColumn("runs", F.arrow_udf(runs, "array<struct<run:long,from:int,to:int>>")("hashes", "words")).where(
        "size(runs) > 0").dropDuplicates(["doc"]))
    rows = held.select("doc", F.inline("runs"))
    first = rows.groupBy("run").agg(F.min("doc").alias("earlier"), F.max("doc.doc_id").alias("last")).where("earlier.doc_id < last").drop("last")
    pairs = rows.join(first, "run").where("earlier.doc_id < doc.doc_id").groupBy("doc", "earlier").agg(
        F.collect_list(F.struct("from", "to")).alias("shared"))
    both = pairs.join(held.select("doc", "hashes", "words"), "doc").join(
        held.select(F.col("doc").alias("earlier"), F.col("hashes").alias("other")), "earlier")
    found = both.select("doc", F.arrow_udf(remove, "array<int>")("hashes", "other", "words", "shared").alias("lines"))
    return found.groupBy("doc").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("lines")))).alias("lines")).select("doc.*", "lines")


def remove_repeated_lines(docs: DataFrame, block_words: int = BLOCK_WORDS, removed: str | None = None) -> DataFrame:
    """Documents without the blocks of lines that a document with a smaller id has too.

    All rows and columns are kept; ``text`` loses the lines.  A copy keeps its lines only in the
    document with the smallest id, so that an exact copy ends up empty.  Null or empty texts and
    documents without an id stay as they are; repeated rows are not compared with each other.
    ``removed`` names a column to add with the places of the removed lines.
    """
    found = checkpointed(find_repeated_lines(docs, block_words)).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("lines").alias("_lines"))
    total = found.agg(F.sum(F.size("_lines"))).first()[0] or 0
    marked = docs.join(F.broadcast(found) if total <= BROADCAST_LINES else found,
                       (F.col("doc_id") == F.col("_id")) & (F.xxhash64("text") == F.col("_hash")), "left")

    @F.arrow_udf("string")
    def without(texts: pa.Array, gone: pa.Array) -> pa.Array:
        rest = []
        for text, places in zip(texts, gone):
            held = set(places.as_py() or ())
            rest.append("\n".join([x for i, x in enumerate(text.as_py().split("\n")) if i not in held]) if held else None)
        return pa.array(rest, pa.string())

    changed = F.col("_lines").isNotNull()
    out = marked.withColumn("text", F.when(changed, without(F.when(changed, F.col("text")), F.col("_lines"))).otherwise(F.col("text")))
    if removed:
        out = out.withColumn(removed, F.coalesce("_lines", F.array().cast("array<int>")))
    return out.drop("_id", "_hash", "_lines")
