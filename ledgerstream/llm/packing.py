"""Packing of tokenized documents into training windows of equal length by multiway differencing."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstream.llm.tokens import encoder, shared_file

#: Documents' ends shorter than a window are balanced in pools of this many windows, in pieces of at most
#: PIECE tokens; SPARE tokens of each window are left free, so that balanced windows rarely exceed capacity.
POOL_WINDOWS, PIECE, SPARE = 16, 128, 12
_TASK_SEQUENCES = 1 << 40
_OUTPUT_BYTES = 4 << 20


def balance(sizes: list[int], windows: int) -> list[tuple[int, list[int]]]:
    """Deal items to ``windows`` windows of near-equal size: each window's size and items.

    Karmarkar-Karp differencing: every item begins as a partition of its own.  The two partitions
    with the largest imbalance merge, the fullest windows of one with the emptiest of the other.
    """
    queue = [(-size, item, [(0, ())] * (windows - 1) + [(size, (item,))]) for item, size in enumerate(sizes)]
    heapq.heapify(queue)
    serial = len(sizes)
    while len(queue) > 1:
        one, other = heapq.heappop(queue)[2], heapq.heappop(queue)[2]
        merged = sorted(((a[0] + b[0], (a[1], b[1])) for a, b in zip(one, reversed(other))), key=lambda w: w[0])
        heapq.heappush(queue, (merged[0][0] - merged[-1][0], serial, merged))
        serial += 1

    def items(tree) -> Iterator[int]:
        stack = [tree]
        while stack:
            node = stack.pop()
            if isinstance(node, tuple):
                stack.extend(node)
            else:
                yield node

    return [(size, list(items(tree))) for size, tree in queue[0][2]] if queue else []


def fill_windows(sizes: list[int], capacity: int) -> list[list[int]]:
    """Items by window, none beyond capacity; the number of windows rises until all fit."""
    windows = max(1, -(-sum(sizes) // capacity))
    while True:
        dealt = balance(sizes, windows)
        if all(size <= capacity for size, _ in dealt):
            return [items for _, items in dealt if items]
        windows += 1


def pack(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 0) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens with little padding.

    A document's ids are those of its whole text (null: none) and ``end_id``.  Full windows are cut
    off first; the ends are balanced by differencing.  Each task packs what it reads, so that no row
    is shuffled and a large source spreads over tasks.  Returns one row for each piece: doc_id (may
    be null), start (its first id's place in the document), length, ids (little-endian unsigned
    32-bit), doc_tokens, sequence_id and offset there.  Repeated rows are packed each; other columns
    are left out.
    """
    vocabulary = shared_file(docs.sparkSession, tokenizer)
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_id {doc_type}, start long, length long, ids binary, doc_tokens long, "
              "sequence_id long, offset long")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary.value.decode())
        sequence = TaskContext.get().partitionId() * _TASK_SEQUENCES
        pool, pooled, out, size = [], 0, [], 0  # a piece: document id, start, ids, tokens of the document
        target = POOL_WINDOWS * (capacity - SPARE) if capacity > 4 * SPARE else POOL_WINDOWS * capacity

        def place(pieces: list[tuple]) -> None:
            nonlocal sequence, size
            offset = 0
            for doc, start, ids, total in pieces:
                out.append((doc, start, len(ids), ids.tobytes(), total, sequence, offset))
                offset += len(ids)
            size += 4 * offset
            sequence += 1

        def flush() -> pa.RecordBatch:
            nonlocal size
            columns = list(zip(*out))
            arrays = [pa.array(columns[0], ids_type)] + [
                pa.array(c, pa.binary() if k == 2 else pa.int64()) for k, c in enumerate(columns[1:])]
            out.clear()
            size = 0
            return pa.RecordBatch.from_arrays(
                arrays, ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        ids_type = pa.int64()
        for batch in batches:
            ids_type = batch.column(0).type
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encode([text.as_py() or ""])[0], np.uint32(end_id)).astype("<u4")
                whole = len(ids) - len(ids) % capacity
                for start in range(0, whole, capacity):
                    place([(doc, start, ids[start: start + capacity], len(ids))])
                for start in range(whole, len(ids), PIECE):
                    pool.append((doc, start, ids[start: start + PIECE], len(ids)))
                    pooled += len(pool[-1][2])
                while pooled >= target:
                    taken, filled = [], 0
                    rest = iter(pool)
                    for piece in rest:
                        room = target - filled
                        if len(piece[2]) > room:
                            if room:
                                taken.append((piece[0], piece[1], piece[2][:room], piece[3]))
                            pool = [(piece[0], piece[1] + room, piece[2][room:], piece[3]), *rest]
                            break
                        taken.append(piece)
                        filled += len(piece[2])
                    else:
                        pool = []
                    pooled -= target
                    for items in fill_windows([len(p[2]) for p in taken], capacity):
                        place([taken[i] for i in items])
                if size >= _OUTPUT_BYTES:
                    yield flush()
        for items in fill_windows([len(p[2]) for p in pool], capacity) if pool else ():
            place([pool[i] for i in items])
        if out:
            yield flush()

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(rows, schema)
