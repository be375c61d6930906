"""Find documents that hold benchmark passages, also in another order, by greedy string tiling.

Documents stream through once. A benchmark item is looked at only where the runs of ``SHORTEST``
words that a document shares with it cover enough of its words; tiles can't cover more. There,
the longest match between words of both sides that aren't covered yet is marked as a tile,
again and again, until no match of ``SHORTEST`` words is left. Matches are found by rolling hashes of
ever shorter runs. An item is leaked if tiles cover enough of its words.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantgraph.llm.text import RangeHashes, pieces, shingles, words

SHORTEST = 3
BLOCK_WORDS = 1_000_000  # words of benchmark items that are sent to the tasks at a time
SHARED_RUNS = 1_000_000  # runs shared with items that are looked at together


def free_runs(free: np.ndarray, size: int) -> np.ndarray:
    """Starts of all runs of ``size`` free words."""
    covered = np.concatenate(([0], np.cumsum(~free)))
    return np.flatnonzero(covered[size:] == covered[:-size]) if size <= len(free) else np.zeros(0, dtype=np.int64)


def matches(item: np.ndarray, text: np.ndarray, free: np.ndarray, open_: np.ndarray, size: int) -> list[tuple[int, int, int]]:
    """Longest matches of ``size`` free words or more: (-words, start in item, start in text).

    Runs meet by their Karp-Rabin hashes. Those that continue a match to their left are part of it.
    """
    own, there = free_runs(free, size), free_runs(open_, size)
    codes = RangeHashes(np.arange(len(text)), text).of(there, there + size)
    order = np.argsort(codes, kind="stable")
    there, codes = there[order], codes[order]
    wanted = RangeHashes(np.arange(len(item)), item).of(own, own + size)
    bounds = (np.searchsorted(codes, wanted, side).tolist() for side in ("left", "right"))
    starts, places = [], []
    for at, first, last in zip(own.tolist(), *bounds):
        if first < last:
            met = there[first:last]
            if at and free[at - 1]:
                met = met[(met == 0) | ~open_[met - 1] | (text[met - 1] != item[at - 1])]
            starts.append(np.full(len(met), at))
            places.append(met)
    if not starts:
        return []
    starts, places = np.concatenate(starts), np.concatenate(places)
    lengths = np.zeros(len(starts), dtype=np.int64)
    going = np.arange(len(starts))
    while len(going):
        a, b = starts[going] + lengths[going], places[going] + lengths[going]
        inside = (a < len(item)) & (b < len(text))
        going, a, b = going[inside], a[inside], b[inside]
        going = going[free[a] & open_[b] & (item[a] == text[b])]
        lengths[going] += 1
    long = lengths >= size
    return list(zip((-lengths[long]).tolist(), starts[long].tolist(), places[long].tolist()))


def tiles(item: np.ndarray, text: np.ndarray, shortest: int = SHORTEST) -> list[tuple[int, int, int]]:
    """Cover ``item`` greedily by matches with ``text``: (start in item, start in text, words).

    The longest match comes first, of equals the one that starts first in the item, then in the
    text. No word of either side is used twice: what others leave of a match waits for its turn.
    """
    item, text = item.astype(np.uint64), text.astype(np.uint64)
    free, open_, found = np.ones(len(item), dtype=bool), np.ones(len(text), dtype=bool), []
    size = max(shortest, min(len(item), len(text), 20))
    while size >= shortest:
        queue = matches(item, text, free, open_, size)
        heapq.heapify(queue)
        left = int(free.sum())
        while queue and left >= size:
            length, at, there = heapq.heappop(queue)
            both = free[at : at - length] & open_[there : there - length]
            if both.all():
                free[at : at - length] = open_[there : there - length] = False
                found.append((at, there, -length))
                left += length
                continue
            edges = np.flatnonzero(np.diff(np.concatenate(([False], both, [False])))).tolist()
            for start, end in zip(edges[::2], edges[1::2]):
                if end - start >= size:
                    heapq.heappush(queue, (start - end, at + start, there + start))
        size = size - 1 if size <= 2 * shortest else size // 2
    return found


class Seeds:
    """Runs of ``size`` words, sorted by hash, with the items that hold them and their places there."""

    def __init__(self, items: list[np.ndarray], numbers: list[int], size: int):
        self.size = size
        runs = [shingles(items[k], np.array([0, len(items[k])]), size)[0] for k in numbers]
        values = np.concatenate(runs)
        order = np.argsort(values, kind="stable")
        self.values = values[order]
        self.owner = np.repeat(numbers, [len(x) for x in runs])[order]
        self.place = np.concatenate([np.arange(len(x)) for x in runs])[order]
        self.likely = np.zeros(1 << 22, dtype=bool)
        self.likely[self.values >> np.uint64(42)] = True

    def shared(self, hashes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Text, item, item's words in shared runs, for every two that share any; and the words in such runs."""
        values, ends = shingles(hashes, bounds, self.size)
        hits = np.flatnonzero(self.likely[values >> np.uint64(42)])
        first = np.searchsorted(self.values, values[hits], "left")
        met = first < len(self.values)
        met[met] = self.values[first[met]] == values[hits[met]]
        hits, first = hits[met], first[met]
        text = np.searchsorted(ends, hits, "right") - 1
        near = np.zeros(len(hashes) + 1, dtype=np.int64)
        at = hits - ends[text] + bounds[text]
        np.add.at(near, at, 1)
        np.add.at(near, at + self.size, -1)
        near = np.cumsum(near[:-1]) > 0
        text, first = np.divmod(np.unique(text * len(self.values) + first), len(self.values))
        count = np.searchsorted(self.values, self.values[first], "right") - first
        total = np.cumsum(count)
        last = np.searchsorted(text, text, "right") - 1  # a text's runs stay together
        parts = np.flatnonzero(np.diff(total[last] // SHARED_RUNS, prepend=-1)) if len(text) else []
        for a, b in zip(parts, [*parts[1:], len(text)]):
            run = np.repeat(first[a:b] - total[a:b] + count[a:b], count[a:b]) + np.arange(total[a] - count[a], total[b - 1])
            pair = np.repeat(text[a:b], count[a:b]) << 32 | self.owner[run]
            order = np.lexsort((self.place[run], pair))
            pair, place = pair[order], self.place[run][order]
            new = np.diff(pair, prepend=-1) != 0
            covered = np.where(new, self.size, np.minimum(self.size, np.diff(place, prepend=0)))
            begin = np.flatnonzero(new)
            yield pair[begin] >> 32, pair[begin] & 0xFFFFFFFF, np.add.reduceat(covered, begin), near


class Items:
    """A block of benchmark items: their words, and the seeds that lead to them."""

    def __init__(self, rows: list[tuple[object, np.ndarray]]):
        self.ids = [x for x, _ in rows]
        self.words = [x for _, x in rows]
        self.sizes = np.array([len(x) for x in self.words])
        seed = np.minimum(self.sizes, SHORTEST)
        self.seeds = [Seeds(self.words, np.flatnonzero(seed == size).tolist(), int(size)) for size in np.unique(seed)]

    def leaks(self, texts: pa.Array, coverage: float) -> Iterator[tuple[int, int, float]]:
        """Row of the text, number of the item, covered share of its words."""
        for row, data, offsets in pieces(texts):
            starts, _, hashes = words(data, offsets)
            bounds = np.searchsorted(starts, offsets)
            for seeds in self.seeds:
                for text, item, covered, near in seeds.shared(hashes, bounds):
                    enough = covered / self.sizes[item] >= coverage
                    for t, i in zip(text[enough].tolist(), item[enough].tolist()):
                        own = near[bounds[t] : bounds[t + 1]]
                        kept = own.copy()
                        kept[1:] |= own[:-1]  # one word after each stretch stands for what is left out
                        there = np.where(own, hashes[bounds[t] : bounds[t + 1]], 0)[kept]
                        share = sum(n for *_, n in tiles(self.words[i], there, seeds.size)) / len(self.words[i])
                        if share >= coverage:
                            yield row + t, i, share


def blocks(benchmark: DataFrame, id: str, text: str) -> Iterator[Items]:
    """Read the benchmark in blocks of bounded size. Items without words are left out."""
    rows, size = [], 0
    for key, value in benchmark.select(id, F.col(text).cast("string")).distinct().toLocalIterator():
        for _, data, offsets in pieces(pa.array([value], pa.string())):
            found = words(data, offsets)[2]
            if len(found):
                rows.append((key, found))
                size += len(found)
        if size >= BLOCK_WORDS:
            yield Items(rows)
            rows, size = [], 0
    if rows:
        yield Items(rows)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, coverage: float = 0.8,
    id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """Every document with each benchmark item that it leaks.

    Returns doc_id, item_id and coverage, the share of the item's words under tiles. Words are
    runs without white space, A-Z lower-cased. Items of fewer than ``SHORTEST`` words leak where a
    text holds them whole. NULL and empty texts leak nothing, and neither do such items; an empty
    benchmark gives no rows. The benchmark is worked through in blocks of bounded size, each
    held against all documents.
    """
    key, item_key = docs.schema[id].dataType.simpleString(), benchmark.schema[item_id].dataType.simpleString()
    read = docs.select(F.col(id), F.col(text).cast("string"))
    schema = f"doc_id {key}, item_id {item_key}, coverage double"
    found = docs.sparkSession.createDataFrame([], schema)
    for block in blocks(benchmark, item_id, item_text):
        items = docs.sparkSession.sparkContext.broadcast(block)

        def leaks(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = list(items.value.leaks(batch.column(1), coverage))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array([x[0] for x in rows], pa.int64())),
                        pa.array([items.value.ids[x[1]] for x in rows]).cast(item_type),
                        pa.array([x[2] for x in rows], pa.float64()),
                    ],
                    names=["doc_id", "item_id", "coverage"],
                )

        item_type = pa.array(block.ids).type
        found = found.unionByName(read.mapInArrow(leaks, schema))
    return found


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, coverage: float = 0.8,
    text: str = "text", item_id: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """The documents that leak no benchmark item, with all their columns."""
    at = docs.columns.index(text)
    for block in blocks(benchmark, item_id, item_text):
        items = docs.sparkSession.sparkContext.broadcast(block)

        def clean(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, dtype=bool)
                keep[[x[0] for x in items.value.leaks(batch.column(at), coverage)]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
