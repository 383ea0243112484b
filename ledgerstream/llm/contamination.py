"""Finding and removing passages of benchmark items in training documents."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ledgerstream.llm import textscan as T
from ledgerstream.session import checkpointed

WINDOW = 10
#: Benchmark windows held by each Python worker at once (about 150 bytes each).  A larger benchmark is scanned in blocks.
BLOCK_WINDOWS = 500_000
_FILTER_BITS = 22
FOUND = "n_words long, n_hit long, item_ids array<{id}>, spans array<struct<start:int,end:int>>, text string"


def _item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Distinct normalised windows of the items: item_id, words (joined by spaces) and their number n."""
    text = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.filter(F.split(text, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", -1), lambda w: w != "")
    items = benchmark.select("item_id", words.alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(0), F.greatest(F.size("w") - window, F.lit(0)))
    return items.select("item_id", F.explode(F.transform(
        starts, lambda i: F.array_join(F.slice("w", i + 1, window), " "))).alias("words")).distinct()


class WindowIndex:
    """A set of normalised windows, searched by hash and confirmed by their words."""

    def __init__(self, rows: list[tuple]):
        texts = sorted({words for _, words in rows})
        self.items = defaultdict(list)
        for item, words in rows:
            self.items[words.encode()].append(item)
        data, offsets = (next(T.chunks(pa.array(texts), 1 << 40))[1:] if texts else (np.empty(0, np.uint8), np.zeros(1, int)))
        starts, ends, first = T.runs(data, offsets, T.LETTERS)
        words, counts = T.span_hashes(data, starts, ends), np.diff(first)
        self.hashes, self.filters = {}, {}
        for n in np.unique(counts).tolist():
            hashes = np.unique(T.ngram_hashes(words, n)[first[:-1][counts == n]])
            seen = np.zeros(1 << _FILTER_BITS, bool)
            seen[hashes >> np.uint64(64 - _FILTER_BITS)] = True
            self.hashes[n], self.filters[n] = hashes, seen

    def scan(self, texts: pa.Array, earlier: list | None, cut: bool) -> list[dict]:
        """For each text its words, hit words, items found, byte spans hit and, if ``cut``, the text without them."""
        found = []
        for row, data, offsets in T.chunks(texts):
            lower = T.LOWER[data]
            starts, ends, first = T.runs(lower, offsets, T.LETTERS)
            words = T.span_hashes(lower, starts, ends)
            owner = T.owners(first)
            edges = np.zeros(len(starts) + 1, np.int64)
            items = defaultdict(set)
            for n, hashes in self.hashes.items():
                grams = T.ngram_hashes(words, n)
                maybe = np.flatnonzero(self.filters[n][grams >> np.uint64(64 - _FILTER_BITS)])
                maybe = maybe[(owner[maybe] == owner[maybe + n - 1]) & np.isin(grams[maybe], hashes)]
                for i in maybe.tolist():
                    known = self.items.get(b" ".join(lower[s:e].tobytes() for s, e in zip(starts[i: i + n], ends[i: i + n])))
                    if known:
                        edges[i] += 1
                        edges[i + n] -= 1
                        items[int(owner[i])].update(known)
            hit = np.cumsum(edges[:-1]) > 0
            if earlier:  # spans of other blocks of the benchmark
                for k in range(len(first) - 1):
                    for span in (earlier[row + k] or {}).get("spans") or ():
                        a, b = np.searchsorted(starts, [offsets[k] + span["start"], offsets[k] + span["end"]])
                        hit[a:b] = True
            total = np.concatenate([[0], np.cumsum(hit)])
            for k in range(len(first) - 1):
                a, b = int(first[k]), int(first[k + 1])
                n_hit = int(total[b] - total[a])
                spans = []
                if n_hit:
                    step = np.diff(np.concatenate([[0], hit[a:b].astype(np.int8), [0]]))
                    spans = [{"start": int(starts[a + s] - offsets[k]), "end": int(ends[a + e - 1] - offsets[k])}
                             for s, e in zip(np.flatnonzero(step > 0), np.flatnonzero(step < 0))]
                    items[k].update(((earlier and earlier[row + k]) or {}).get("item_ids") or ())
                text = None
                if cut and n_hit:
                    kept, at = [], int(offsets[k])
                    for span in spans:
                        kept.append(data[at: offsets[k] + span["start"]].tobytes())
                        at = int(offsets[k]) + span["end"]
                    text = b"".join([*kept, data[at: offsets[k + 1]].tobytes()]).decode()
                found.append({"n_words": b - a, "n_hit": n_hit, "item_ids": sorted(items[k] - {None}) if n_hit else [],
                              "spans": spans, "text": text})
        return found


def find_passages(docs: DataFrame, benchmark: DataFrame, column: str, window: int = WINDOW, cut: bool = False,
                  block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """Add to each document, as struct ``column``, the benchmark passages in its whole text.

    Words are runs of digits, letters and characters beyond ASCII, compared in lower case (A-Z).  A
    word is hit if it lies in any occurrence of ``window`` consecutive words of an item; an item of
    fewer words counts as a whole.  The struct holds n_words, n_hit, item_ids (distinct, sorted),
    spans (byte ranges of hit words in the UTF-8 text) and, where ``cut`` is set and words are hit,
    the text without those spans.  A null text has no words; items without words are never found, and
    items without an id only mark words.  The benchmark's windows are broadcast in blocks of at
    most about ``block_windows``, each scanned over all documents.
    """
    spark = docs.sparkSession
    windows = _item_windows(benchmark, window).withColumn("h", F.xxhash64("item_id", "words"))
    blocks = max(1, -(-windows.count() // block_windows))
    schema = FOUND.format(id=benchmark.schema["item_id"].dataType.simpleString())
    for block in range(blocks):
        rows = [(r.item_id, r.words) for r in windows.where(F.pmod("h", F.lit(blocks)) == block).collect()]
        index = spark.sparkContext.broadcast(WindowIndex(rows))
        docs = docs.withColumn(column, _scan(index, schema, cut, F.col("text"), F.col(column) if block else None))
        if block < blocks - 1:
            docs = checkpointed(docs)  # so that a worker holds one block at a time
    return docs


def _scan(index, schema: str, cut: bool, text: Column, earlier: Column | None) -> Column:
    kind = to_arrow_type(StructType.fromDDL(schema))
    if earlier is None:
        return F.arrow_udf(lambda texts: pa.array(index.value.scan(texts, None, cut), kind), schema)(text.cast("string"))
    return F.arrow_udf(lambda texts, found: pa.array(index.value.scan(texts, found.to_pylist(), cut), kind), schema)(
        text.cast("string"), earlier)


def remove_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, whole_documents: bool = False) -> DataFrame:
    """Documents without benchmark passages: the hit spans are cut out, or the whole documents dropped.

    All columns are kept, in order; clean documents stay as they are, null texts included.
    """
    found = "_found_passages"
    marked = find_passages(docs, benchmark, found, window, cut=not whole_documents)
    if whole_documents:
        return marked.where(F.col(f"{found}.n_hit") == 0).drop(found)
    return marked.withColumn("text", F.when(F.col(f"{found}.n_hit") > 0, F.col(f"{found}.text")).otherwise(F.col("text"))).drop(found)
