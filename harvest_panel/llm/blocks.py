"""Sorted rows of a task, taken in blocks that never part a group."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_ROWS = 1 << 15


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int = BLOCK_ROWS) -> Iterator[pa.Table]:
    """The rows of ``batches``, which are sorted by ``key``, in tables of about ``rows`` rows that hold whole groups."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        if size + len(keys) >= rows and size:
            # Up to the last place where a group ends; the open group waits for more of its rows.
            begins = np.flatnonzero(np.append(held[-1].column(key)[-1].as_py(), keys[:-1]) != keys)
            if len(begins):
                yield pa.Table.from_batches([*held, batch.slice(0, begins[-1])])
                batch, held, size = batch.slice(begins[-1]), [], 0
        held.append(batch)
        size += batch.num_rows
    if held:
        yield pa.Table.from_batches(held)
