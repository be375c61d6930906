"""Leave out rows early whose id a later join would drop anyway.

A bitmap of fixed size holds the hashes of the wanted ids and goes to all tasks, so that the
texts of other rows aren't shuffled. It lets some unwanted rows pass; the join still decides.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26
SMALL = 1_000_000  # rows of a few numbers each that are sent whole to every executor
_CHUNK = 1 << 15  # bits in one of Spark's bitmaps


def _place(id: str) -> Column:
    return F.pmod(F.xxhash64(id), F.lit(BITS))


def id_bitmap(rows: DataFrame, id: str = "id", hashed: bool = False) -> Broadcast:
    """The bitmap of all ids in ``rows``. Ids that are hashes (``hashed``) are found by their lowest bits."""
    place = (F.pmod(id, F.lit(BITS)) if hashed else _place(id)) + 1
    chunks = rows.groupBy(F.bitmap_bucket_number(place).alias("chunk")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bitmap = np.zeros(BITS // 8, dtype=np.uint8)
    for chunk, bits in chunks.toLocalIterator():
        bitmap[(chunk - 1) * _CHUNK // 8 : chunk * _CHUNK // 8] = np.frombuffer(bits, dtype=np.uint8)
    return rows.sparkSession.sparkContext.broadcast(bitmap)


def found_in(bits: np.ndarray, values: np.ndarray) -> pa.Array:
    """Which of the values have a bit set at the place that their lowest bits give."""
    place = values & (BITS - 1)
    return pa.array((bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool))


def in_bitmap(
    rows: DataFrame, bitmap: Broadcast, found: bool = True, id: str = "id",
    then: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] | None = None, schema: str | None = None,
) -> DataFrame:
    """The rows whose id may be in the bitmap, or (``found`` false) those whose id surely isn't.

    ``then``, with the ``schema`` of its result, works on the rows' batches in the same Python task.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            there = found_in(bitmap.value, batch.column(batch.num_columns - 1).to_numpy())
            yield batch.select(list(range(batch.num_columns - 1))).filter(there if found else pc.invert(there))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return then(keep(batches)) if then else keep(batches)

    return rows.withColumn("place in bitmap", _place(id)).mapInArrow(work, schema or rows.schema)


def small(rows: DataFrame) -> DataFrame:
    """Mark a narrow table for a broadcast join if it has ``SMALL`` rows at most.

    The other side, with its texts, then isn't shuffled. A larger table is joined as usual.
    """
    return F.broadcast(rows) if rows.limit(SMALL + 1).count() <= SMALL else rows
