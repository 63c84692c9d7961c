"""Pack token sequences into fixed rows for training, with little padding.

Sequences are placed longest first, each into the fullest row that still has
room for it (best-fit decreasing). A segment tree over the free capacities
answers which row that is: its leaves say which capacities exist, and a
descent finds the smallest one that suffices. Sequences longer than a row are
cut into full rows and a rest; the pieces carry their place, so nothing is lost.

Every task packs blocks of at most ``BLOCK_TOKENS`` tokens of its own
partition, so memory is bounded and no shuffle is needed; the last row of a
block is the only one that block boundaries can leave half empty.

A row of the result holds, as little-endian arrays in binary columns:

- ``ids``: the row's token ids, padded to the row length;
- ``positions``: each token's place in its segment, 0 again where one begins;
- ``cu_seqlens``: cumulative segment lengths, 0 first, as variable-length
  attention takes them;

and ``doc_ids`` and ``doc_offsets``, which say for each segment where it comes from.

Defined cases: null and empty sequences take no place; rows repeated in the
input are packed as often; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROW_LENGTH = 2048
BLOCK_TOKENS = 4 << 20
PACKED = pa.schema(
    [
        ("ids", pa.binary()),
        ("positions", pa.binary()),
        ("cu_seqlens", pa.binary()),
        ("n_tokens", pa.int32()),
        ("doc_ids", pa.list_(pa.int64())),
        ("doc_offsets", pa.list_(pa.int64())),
    ]
)
PACKED_DDL = "ids binary, positions binary, cu_seqlens binary, n_tokens int, doc_ids array<long>, doc_offsets array<long>"


class FreeSpace:
    """Open rows by free capacity, with a segment tree that finds the tightest fit."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.filled = bytearray(2 * self.size)
        self.rows: list[list[int]] = [[] for _ in range(self.size)]

    def put(self, row: int, free: int) -> None:
        self.rows[free].append(row)
        at = free + self.size
        while at and not self.filled[at]:
            self.filled[at] = 1
            at //= 2

    def take(self, need: int) -> tuple[int, int] | None:
        """A row with the least free capacity of at least ``need``, and that capacity."""
        at, tree = need + self.size, self.filled
        if not tree[at]:
            # Up until a subtree to the right holds something, then down its left side.
            while at > 1 and (at & 1 or not tree[at + 1]):
                at //= 2
            if at <= 1:
                return None
            at += 1
            while at < self.size:
                at = 2 * at if tree[2 * at] else 2 * at + 1
        free = at - self.size
        row = self.rows[free].pop()
        if not self.rows[free]:
            tree[at] = 0
            at //= 2
            while at and not (tree[2 * at] or tree[2 * at + 1]):
                tree[at] = 0
                at //= 2
        return row, free


def best_fit_rows(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The row of each segment; ``sizes`` are at most ``capacity``."""
    rows = np.zeros(len(sizes), np.int64)
    space, n = FreeSpace(capacity), 0
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        row, free = space.take(size) or (n, capacity)
        n += row == n
        rows[i] = row
        if free > size:
            space.put(row, free - size)
    return rows


def pack_block(ids: np.ndarray, sizes: np.ndarray, doc_ids: pa.Array, row_length: int, pad: int, kind: type) -> pa.RecordBatch:
    """Rows packed from sequences that lie one after the other in ``ids``."""
    pieces = -(-sizes // row_length)
    owner = np.repeat(np.arange(len(sizes)), pieces)
    offset = (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * row_length
    size = np.minimum(sizes[owner] - offset, row_length)
    row = best_fit_rows(size, row_length)
    order = np.argsort(row, kind="stable")
    row, owner, offset, size = row[order], owner[order], offset[order], size[order]
    n = int(row[-1]) + 1
    first = np.searchsorted(row, np.arange(n + 1))
    ends = np.cumsum(size)
    into = ends - size - (ends - size)[first[:-1]][row]
    within = np.arange(ends[-1]) - np.repeat(ends - size, size)
    target = np.repeat(row * row_length + into, size) + within
    source = np.repeat((np.cumsum(sizes) - sizes)[owner] + offset, size) + within
    matrix, positions = np.full(n * row_length, pad, kind), np.zeros(n * row_length, np.uint16 if row_length <= 1 << 16 else np.uint32)
    matrix[target], positions[target] = ids[source], within
    closed = [np.append(into[a:b], into[b - 1] + size[b - 1]).astype("<i4") for a, b in zip(first[:-1], first[1:], strict=True)]
    lists = pa.array(first.astype(np.int32))

    def cells(flat: np.ndarray) -> pa.Array:
        width = row_length * flat.itemsize
        return pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(np.arange(n + 1, dtype=np.int32) * width), pa.py_buffer(flat)])

    return pa.RecordBatch.from_arrays(
        [
            cells(matrix),
            cells(positions),
            pa.array([c.tobytes() for c in closed], pa.binary()),
            pa.array([int(c[-1]) for c in closed], pa.int32()),
            pa.ListArray.from_arrays(lists, doc_ids.take(pa.array(owner))),
            pa.ListArray.from_arrays(lists, pa.array(offset)),
        ],
        schema=PACKED,
    )


def pack_sequences(sequences: DataFrame, row_length: int = ROW_LENGTH, pad: int = 0, wide: bool = False) -> DataFrame:
    """Packed rows of ``sequences`` (doc_id, ids); ids are stored as uint16, or as uint32 if ``wide``; one that doesn't fit is an error."""
    kind = np.uint32 if wide else np.uint16

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, pa.Array]] = []
        tokens = 0

        def packed() -> pa.RecordBatch:
            ids, sizes, docs = zip(*held, strict=True)
            held.clear()
            return pack_block(np.concatenate(ids), np.concatenate(sizes), pa.concat_arrays(docs), row_length, pad, kind)

        for batch in batches:
            docs, lists = batch.column("doc_id"), batch.column("ids")
            sizes, at = pc.list_value_length(lists).to_numpy().astype(np.int64), 0
            ends = np.cumsum(sizes)
            # The cast fails on an id that doesn't fit.
            flat = lists.flatten().cast(pa.from_numpy_dtype(kind)).to_numpy()
            while at < len(sizes):
                begin = ends[at] - sizes[at]
                to = max(at + 1, int(np.searchsorted(ends, begin + BLOCK_TOKENS - tokens, "right")))
                held.append((flat[begin : ends[to - 1]], sizes[at:to], docs.slice(at, to - at)))
                tokens += int(ends[to - 1] - begin)
                at = to
                if tokens >= BLOCK_TOKENS or at < len(sizes):
                    yield packed()
                    tokens = 0
        if held:
            yield packed()

    filled = sequences.where(F.size("ids") > 0).select(F.col("doc_id").cast("long").alias("doc_id"), "ids")
    return filled.mapInArrow(pack, PACKED_DDL)
