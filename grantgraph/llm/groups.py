"""Work through sorted partitions in Arrow tables that hold whole groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def changes(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Positions of the rows where a new group begins; ``keys`` are whole numbers, never NULL."""
    new = np.zeros(table.num_rows, dtype=bool)
    if table.num_rows:
        new[0] = True
    for key in keys:
        values = table.column(key).to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], rows: int = 20_000) -> Iterator[pa.Table]:
    """Yield tables of about ``rows`` rows in which every group of ``keys`` is complete.

    The batches must come sorted by ``keys``. One table holds at least one group, so callers
    bound the size of their groups.
    """
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        held.append(batch)
        count += batch.num_rows
        if count >= rows:
            table = pa.Table.from_batches(held)
            starts = changes(table, keys)
            if len(starts) > 1:
                yield table.slice(0, starts[-1])
                held = table.slice(starts[-1]).to_batches()
                count = table.num_rows - starts[-1]
    if count:
        yield pa.Table.from_batches(held)
