"""Remove every byte range of ``WINDOW`` bytes that occurs more than once in a collection.

A suffix order of the whole collection would show the repeats, but takes as many rounds as the
longest text has bytes. So texts are first cut into zones that can be compared on their own:

1. Of the ``GRAM``-byte strings in a window, the one with the smallest hash is its anchor. Equal
   windows have equal anchors at equal places. Consecutive windows with one anchor form a zone.
2. Zones whose anchor occurs once hold no repeat. Zones with equal bytes repeat in full.
3. What is left are different zones under one anchor: a repeat begins or ends there. Aligned, they are
   a small collection of short strings whose Burrows-Wheeler order is built column by column:
   each round inserts one symbol of every string and updates the order and the common prefixes
   of neighbours. A window is repeated if it matches a neighbour in full.

Spark's sorted shuffle files take the place of the external files that hold the collection
between rounds. Very many zones under one anchor are not gathered; their windows are counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantgraph.llm.groups import whole_groups
from grantgraph.llm.membership import found_in, id_bitmap, in_bitmap
from grantgraph.llm.text import RangeHashes, pieces
from grantgraph.session import cut_lineage

WINDOW = 200
GRAM = 32
REACH = WINDOW - GRAM  # how far the anchor can lie behind a window's start
CROWD = 50_000  # distinct zones under one anchor beyond which windows are counted instead
FREQUENT = 10_000  # a zone that makes up one in so many rows is frequent, so there are at most as many

RANGES = "array<struct<start:int,end:int>>"


def find_zones(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row, first byte, distance to the anchor, size, anchor hash and content hash of every zone."""
    hashes = RangeHashes(data)
    grams = np.arange(max(0, len(data) - GRAM + 1))
    codes = hashes.of(grams, grams + GRAM)
    n = len(data) - WINDOW + 1
    if n <= 0:
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(6))
    # The smallest of each REACH + 1 neighbours, the leftmost of equals: the position fills the low bits.
    width, low = REACH + 1, np.uint64((1 << 28) - 1)
    ranked = np.full(-(-len(codes) // width) * width, ~np.uint64(0))
    ranked[: len(codes)] = codes & ~low | grams.astype(np.uint64) & low
    blocks = ranked.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    anchors = (np.minimum(behind[:n], ahead[REACH : REACH + n]) & low).astype(np.int64)

    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:n]
    inside = np.arange(n) + WINDOW <= offsets[1:][rows]
    begins = np.ones(n, dtype=bool)
    begins[1:] = (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1]) | ~inside[:-1]
    first = np.flatnonzero(begins & inside)
    ends = np.ones(n, dtype=bool)
    ends[:-1] = begins[1:] | ~inside[1:]
    last = np.flatnonzero(ends & inside)
    at = anchors[first]
    return rows[first], first - offsets[rows[first]], at - first, last + WINDOW - first, codes[at], hashes.of(first, last + WINDOW)


FIRST, LEAD, SIZE = "shiftright(place, 20)", "cast(shiftright(place, 10) & 1023 as int)", "cast(place & 1023 as int)"


def _zone_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, data, offsets in pieces(batch.column(1)):
            row, first, lead, size, anchor, content = find_zones(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(row + start)),
                    *(pa.array(x.astype(np.int64)) for x in (first << 20 | lead << 10 | size, anchor, content)),
                ],
                names=["id", "place", "anchor", "content"],
            )


def repeated_windows(rows: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Which windows of these aligned strings equal another string's window in the same columns.

    ``rows`` has a string per row, padded with the byte 255, which UTF-8 never holds. Round ``c``
    inserts every string's symbol ``c``: a stable sort by it turns the order by the symbols up
    to ``c - 1``, latest first, into the order up to ``c``. ``since`` is the column where the match of
    a string with the one before it in that order begins.
    """
    count, width = rows.shape
    found = np.zeros((count, max(0, width - window + 1)), dtype=bool)
    order, since = np.arange(count), np.zeros(count + 1, dtype=np.int32)
    columns = np.ascontiguousarray(rows.T)
    for c in range(width):
        symbols = columns[c][order]
        step = np.argsort(symbols, kind="stable")
        symbols, order = symbols[step], order[step]
        match = np.maximum.reduceat(since, step + 1)[:-1]
        since = np.full(count + 1, c + 1, dtype=np.int32)
        since[1:-1] = np.where(symbols[1:] == symbols[:-1], match, c + 1)
        start = c - window + 1
        if start >= 0:
            equal = since <= start
            found[order, start] = equal[:-1] | equal[1:]
    return found & (rows[:, : found.shape[1]] != 255) & (rows[:, window - 1 :] != 255)


def _aligned(table: pa.Table) -> np.ndarray:
    """The zones' bytes, a row each, with their anchors in one column."""
    contents = pc.cast(table.column("bytes"), pa.large_binary()).combine_chunks()
    offsets = np.frombuffer(contents.buffers()[1], dtype=np.int64)[contents.offset : contents.offset + len(contents) + 1]
    data = np.frombuffer(contents.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    sizes = np.diff(offsets)
    rows = np.full((len(contents), REACH + WINDOW), 255, dtype=np.uint8)
    begin = np.arange(len(contents)) * rows.shape[1] + REACH - table.column("lead").to_numpy()
    rows.ravel()[np.repeat(begin - (offsets[:-1] - offsets[0]), sizes) + np.arange(len(data))] = data
    return rows


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, ["anchor"]):
        found = np.pad(repeated_windows(_aligned(table)), ((0, 0), (1, 1))).astype(np.int8)
        turns = np.diff(found, axis=1)
        (row, start), (_, end) = np.nonzero(turns == 1), np.nonzero(turns == -1)
        shift = REACH - table.column("lead").to_numpy()[row]
        ranges = pa.StructArray.from_arrays(
            [pa.array((start - shift).astype(np.int32)), pa.array((end - 1 + WINDOW - shift).astype(np.int32))], names=["start", "end"]
        )
        bounds = pa.array(np.searchsorted(row, np.arange(table.num_rows + 1)).astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [table.column("id").combine_chunks(), table.column("place").combine_chunks(), pa.ListArray.from_arrays(bounds, ranges)],
            names=["id", "place", "ranges"],
        )


def _window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for every window of the given zones, with its hash and its start from the zone's."""
    for batch in batches:
        for row, value in enumerate(batch.column("bytes")):
            data = np.frombuffer(value.as_buffer(), dtype=np.uint8)
            starts = np.arange(len(data) - WINDOW + 1)
            hashes = RangeHashes(data).of(starts, starts + WINDOW)
            same = pa.array(np.full(len(starts), row))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(x).take(same) for x in ("id", "place", "anchor")), pa.array(starts.astype(np.int32)), pa.array(hashes.astype(np.int64))],
                names=["id", "place", "anchor", "start", "window"],
            )


def _zone_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the zones listed in ``parts`` out of each text."""
    for batch in batches:
        for row, (text, parts) in enumerate(zip(batch.column("text"), batch.column("parts").to_pylist())):
            data = text.as_buffer()
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(pa.array([row] * len(parts), pa.int64())),
                    *(pa.array([x[k] for x in parts], t) for k, t in (("place", pa.int64()), ("anchor", pa.int64()), ("lead", pa.int32()))),
                    pa.array([data[x["first"] : x["first"] + x["size"]].to_pybytes() for x in parts], pa.binary()),
                ],
                names=["id", "place", "anchor", "lead", "bytes"],
            )


def _copied(zones: DataFrame, kinds: DataFrame) -> DataFrame:
    """The zones whose bytes occur more than once.

    Frequent ones are few, so every task gets their list; what is left to shuffle has no hot key.
    """
    key, least = ["anchor", "content"], zones.count() / FREQUENT
    copies = kinds.where("n > 1")
    frequent = F.broadcast(copies.where(F.col("n") >= least).select(key))
    others = zones.join(frequent, key, "left_anti").join(copies.where(F.col("n") < least).select(key), key, "left_semi")
    return zones.join(frequent, key, "left_semi").unionByName(others)


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """For each ``id`` of docs (id, text) with repeats, its repeated byte ranges; they may overlap."""
    kind = docs.schema["id"].dataType.simpleString()
    schema = f"id {kind}, place long, anchor long, content long"
    anchors = id_bitmap(docs.mapInArrow(_zone_rows, schema).groupBy("anchor").count().where("count > 1"), "anchor", hashed=True)

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for zones in _zone_rows(batches):
            yield zones.filter(found_in(anchors.value, zones.column("anchor").to_numpy()))

    zones = cut_lineage(docs.mapInArrow(shared, schema))
    holder = F.min(F.when(F.col("id").isNotNull(), F.struct("id", "place")))
    kinds = cut_lineage(zones.groupBy("anchor", "content").agg(F.count("*").alias("n"), holder.alias("at")))
    crowds = kinds.groupBy("anchor").count().where("count > 1").select("anchor", (F.col("count") > CROWD).alias("crowd"))
    mixed = cut_lineage(kinds.join(crowds, "anchor").select("at.*", "anchor", "crowd"))
    holders = in_bitmap(docs, id_bitmap(mixed))

    def strings(which: str) -> DataFrame:
        part = F.struct("place", F.expr(FIRST).alias("first"), F.expr(LEAD).alias("lead"), F.expr(SIZE).alias("size"), "anchor")
        parts = mixed.where(which).groupBy("id").agg(F.collect_list(part).alias("parts"))
        return holders.join(parts, "id").select("id", "text", "parts").mapInArrow(_zone_bytes, f"id {kind}, place long, anchor long, lead int, bytes binary")

    few = strings("not crowd").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_repeats, f"id {kind}, place long, ranges {RANGES}")
    windows = strings("crowd").mapInArrow(_window_rows, f"id {kind}, place long, anchor long, start int, window long")
    twice = windows.groupBy("anchor", "window").count().where("count > 1").select("anchor", "window")
    many = windows.join(twice, ["anchor", "window"]).groupBy("id", "place").agg(
        F.collect_list(F.struct("start", (F.col("start") + WINDOW).alias("end"))).alias("ranges")
    )
    full = F.array(F.struct(F.lit(0).alias("start"), F.expr(SIZE).alias("end")))
    first = F.expr(FIRST).cast("int")
    moved = F.transform("ranges", lambda x: F.struct((x.start + first).alias("start"), (x.end + first).alias("end")))
    return (
        _copied(zones, kinds).select("id", "place", full.alias("ranges"))
        .unionByName(few.where(F.size("ranges") > 0)).unionByName(many)
        .select("id", moved.alias("ranges")).groupBy("id").agg(F.flatten(F.collect_list("ranges")).alias("ranges"))
    )


def _split(rows: DataFrame, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` (with an id) that may hold repeats, joined with their ranges, and the others, never shuffled."""
    ranges = cut_lineage(repeated_ranges(docs))
    bitmap = id_bitmap(ranges)
    return in_bitmap(rows, bitmap).join(ranges, "id", "left"), in_bitmap(rows, bitmap, found=False)


def _merged(ranges: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the ranges' union, in order."""
    own = ranges.values if ranges.is_valid else None
    if own is None or not len(own):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    start, end = (own.field(x).to_numpy() for x in (0, 1))
    order = np.argsort(start, kind="stable")
    start, end = start[order], np.maximum.accumulate(end[order])
    new = np.flatnonzero(np.concatenate(([True], start[1:] > end[:-1])))
    return start[new], end[np.append(new[1:], len(end)) - 1]


def _without(data: pa.Buffer, start: np.ndarray, end: np.ndarray) -> bytes:
    edges = zip(np.concatenate(([0], end)).tolist(), np.append(start, data.size).tolist())
    return b"".join(data[a:b].to_pybytes() for a, b in edges)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, removed = [], []
        for text, ranges in zip(batch.column(1), batch.column(2)):
            start, end = _merged(ranges)
            kept.append(_without(text.as_buffer(), start, end))
            removed.append([{"start": a, "end": b} for a, b in zip(start.tolist(), end.tolist())])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(kept, pa.binary()), pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
            names=["id", "kept", "removed"],
        )


def _read(docs: DataFrame, id: str, text: str) -> DataFrame:
    return docs.select(F.col(id).alias("id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))


def remove_repeats(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut all repeated byte ranges out of every text: no first copy stays.

    Returns ``id``, kept (the remaining bytes joined, which may end within a character) and removed
    (the byte ranges cut out, merged, in order). A range counts as repeated if its ``WINDOW`` bytes
    also start anywhere else in the input, in the same text too. NULL counts as empty; rows with
    a NULL id stay whole. Rows that share an id must be copies. Other columns are not read.
    """
    kind = docs.schema[id].dataType.simpleString()
    docs = _read(docs, id, text)
    some, none = _split(docs, docs)
    some = some.select("id", "text", "ranges").mapInArrow(_remove, f"id {kind}, kept binary, removed {RANGES}")
    none = none.select("id", F.col("text").cast("binary").alias("kept"), F.array().cast(RANGES).alias("removed"))
    return some.unionByName(none).withColumnRenamed("id", id)


def _rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [
            _without(text.as_buffer(), *_merged(ranges)).decode("utf-8", "ignore") if ranges.is_valid else text.as_py()
            for text, ranges in zip(batch.column(1), batch.column(2))
        ]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["rest", "text"])


def drop_repeats(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with all their columns, and texts without the ranges that ``remove_repeats`` finds.

    What a cut leaves of a character goes too. Texts without repeats, NULL ones among them, stay
    as they are.
    """
    rest = F.struct(*(F.col(f"`{x}`") for x in docs.columns if x != text))
    rows = docs.select(rest.alias("rest"), F.col(text).cast("string").alias("text"), F.col(id).alias("id"))
    some, none = _split(rows, _read(docs, id, text))
    kind = rows.schema["rest"].dataType.simpleString()
    found = some.select("rest", "text", "ranges").mapInArrow(_rewrite, f"rest {kind}, text string").unionByName(none.select("rest", "text"))
    return found.select(*(F.col("text").alias(x) if x == text else F.col("rest")[x].alias(x) for x in docs.columns))
