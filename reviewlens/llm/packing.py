"""Packing documents into training sequences by Karmarkar-Karp multiway differencing.

Full sequences are cut from each document as it comes. What remains is cut into grains, and the
grains of many documents are balanced over a set of windows: every grain starts as a partial
partition of its own, and the two partial partitions with the largest imbalance are merged again
and again so that the fullest window of one meets the emptiest of the other. The windows end up
nearly equal, and just under the sequence length. If one is over it, the set gets one more
window and is balanced anew.

Work stays inside the tasks that read the documents: nothing is shuffled, and a task holds one
set of windows at a time. Each task may leave its last set partly full.

Defined results: a null text counts as empty, so its document is the end id alone; repeated rows
and keys are packed as documents of their own; an empty table gives no pieces, and columns
beside the key and the text are ignored.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.encoding import with_end, worker_encoder
from reviewlens.llm.words import runs

# Windows balanced together, and the ids each leaves free on average so that small differences
# between them stay within the sequence length.
WINDOWS = 16
SLACK = 4
# The largest grain. One document in ``GRADED`` is cut by halves down to ``FINE`` ids instead: its
# small grains are what evens out the windows.
GRAIN = 512
GRADED = 3
FINE = 8

_PIECES = (
    "key bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, ids array<int>"
)
_TASK_BITS = 33  # sequences of one task are numbered below this bit, as in Spark's increasing ids


def balance(sizes: list[int], windows: int) -> list[list[int]]:
    """Deal items into ``windows`` groups of nearly equal total size; gives their indices."""
    if windows == 1 or not sizes:
        return [list(range(len(sizes)))] + [[] for _ in range(windows - 1)]
    heap = []
    for item, size in enumerate(sizes):
        loads = np.zeros(windows, np.int64)
        loads[0] = size
        heap.append((-size, item, loads, [[item]] + [[] for _ in range(windows - 1)]))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, at, one, groups = heapq.heappop(heap)
        _, _, two, more = heapq.heappop(heap)
        loads = one + two[::-1]
        groups = [a + b for a, b in zip(groups, reversed(more), strict=True)]
        by = np.argsort(-loads, kind="stable")
        loads = loads[by]
        heapq.heappush(heap, (int(loads[-1] - loads[0]), at, loads, [groups[i] for i in by]))
    return heap[0][3]


def fill(sizes: list[int], capacity: int) -> list[list[int]]:
    """Balance items over as few windows as hold them all within ``capacity``."""
    windows = max(1, -(-sum(sizes) // capacity))
    while True:
        groups = balance(sizes, windows)
        if all(sum(sizes[i] for i in group) <= capacity for group in groups):
            return [group for group in groups if group]
        windows += 1


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 1024,
    key: str = "doc_id",
    text: str = "text",
    with_ids: bool = True,
) -> DataFrame:
    """One row per piece of a document: where it starts there, and its sequence and offset in it.

    Every whole text is encoded and closed with ``end_id``; each id lies in exactly one piece, and
    a sequence's pieces fill it without gaps from offset 0. ``with_ids=False`` leaves out the ids.
    """

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = worker_encoder(tokenizer_file)
        sequence = TaskContext.get().partitionId() << _TASK_BITS
        rows: list[tuple] = []
        grains: list[tuple] = []  # (key, start, ids, document's ids)
        held = count = 0
        room = WINDOWS * max(1, capacity - SLACK)

        def put(piece: tuple, sequence: int, offset: int) -> None:
            name, start, ids, total = piece
            check = zlib.crc32(ids.tobytes())
            rows.append((name, start, len(ids), check, total, sequence, offset, ids if with_ids else None))

        def settle() -> int:
            groups = fill([len(g[2]) for g in grains], capacity)
            for i, group in enumerate(groups):
                offset = 0
                for g in sorted(group):
                    put(grains[g], sequence + i, offset)
                    offset += len(grains[g][2])
            return len(groups)

        def out() -> pd.DataFrame:
            frame = pd.DataFrame(rows, columns=[c.split(" ")[0] for c in _PIECES.split(", ")])
            frame["key"] = frame["key"].astype("Int64")
            rows.clear()
            return frame

        for frame in frames:
            texts = frame["text"].tolist()
            names = [None if pd.isna(k) else int(k) for k in frame["key"].tolist()]
            for begin, end in runs(texts):
                ids, sizes = with_end(*encoder.encode(texts[begin:end]), end_id)
                ids, at = ids.astype("<i4"), 0
                for name, size in zip(names[begin:end], sizes.tolist(), strict=True):
                    own, start = ids[at : at + size], 0
                    at += size
                    while size - start >= capacity:
                        put((name, start, own[start : start + capacity], size), sequence, 0)
                        start, sequence = start + capacity, sequence + 1
                    count += 1
                    while start < size:
                        grain = GRAIN if count % GRADED else max(FINE, (size - start + 1) // 2)
                        stop = min(size, start + grain, start + room - held)
                        grains.append((name, start, own[start:stop], size))
                        held, start = held + stop - start, stop
                        if held == room:
                            sequence += settle()
                            grains, held = [], 0
                yield out()
        if grains:
            settle()
            yield out()

    rows = documents.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
    pieces = rows.mapInPandas(pack, _PIECES).withColumnRenamed("key", key)
    return pieces if with_ids else pieces.drop("ids")
