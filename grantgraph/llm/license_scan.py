"""Find licence notices in texts: MinHash retrieves them, exact shingles confirm them.

Templates are cut into parts of up to ``STEP`` words, texts into windows of twice that which
overlap by half, so every part of a notice lies within a window. A window and a part meet if
the smallest hash agrees in one of ``BANDS`` bands. Even for the shortest part, a single shingle,
that fails once in a thousand times only. Templates shorter than a shingle are looked up as they are.

Punctuation separates words here, so that quotes, brackets and comment signs don't hide a notice.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantgraph.llm.text import SPACE, mix, pieces, shingles, words

SHINGLE = 5
STEP = 8
BANDS = math.ceil(math.log(0.001) / math.log(1 - 1 / (2 * STEP - SHINGLE + 1)))
APART = SPACE.copy()
APART[[k for k in range(128) if not chr(k).isalnum()]] = True
_FACTORS = mix(np.arange(1, BANDS + 1, dtype=np.uint64)) | np.uint64(1)


class Templates:
    """Licence texts with the band values of their parts."""

    def __init__(self, texts: Mapping[str, str | Sequence[str]]):
        self.names, self.shingles, keys, owners = [], [], [], []
        self.short: dict[int, list[tuple[np.uint64, str]]] = {}
        for name, text in ((name, x) for name, given in texts.items() for x in ([given] if isinstance(given, str) else given)):
            for _, data, offsets in pieces(pa.array([text], pa.string())):
                hashes = words(data, offsets, APART)[2]
                found = shingles(hashes, np.array([0, len(hashes)]), SHINGLE)[0]
                if len(hashes) < SHINGLE:
                    if len(hashes):
                        self.short.setdefault(len(hashes), []).append((found[0], name))
                    continue
                parts = np.arange(0, max(1, len(found)), STEP - SHINGLE + 1)
                keys.append(np.stack([np.minimum.reduceat(found * factor, parts) for factor in _FACTORS]))
                owners.append(np.full(len(parts), len(self.names)))
                self.names.append(name)
                self.shingles.append(np.unique(found))
        self.keys = np.concatenate(keys, axis=1) if keys else np.zeros((BANDS, 0), dtype=np.uint64)
        self.owners = np.concatenate(owners) if owners else np.zeros(0, dtype=np.int64)
        self.known = np.unique(np.concatenate(self.shingles)) if keys else np.zeros(0, dtype=np.uint64)

    def find(self, texts: pa.Array, containment: float) -> Iterator[tuple[int, str, float, int, int]]:
        """Row, licence, contained share of its shingles, and the byte range that holds them."""
        for row, data, offsets in pieces(texts):
            starts, ends, hashes = words(data, offsets, APART)
            if not len(starts):
                continue
            first_word = np.searchsorted(starts, offsets)
            # By text: share, start, end, number of shingles found, and licence.
            places: dict[int, set[tuple[float, int, int, int, str]]] = {}

            def keep(own: int, name: str, share: float, a: int, b: int, count: int) -> None:
                """Note a notice from word a to word b, with the punctuation that follows it."""
                end = int(ends[b])
                while end < offsets[own + 1] and not SPACE[data[end]] and APART[data[end]]:
                    end += 1
                places.setdefault(own, set()).add((share, int(starts[a] - offsets[own]), int(end - offsets[own]), count, name))

            for size, templates in self.short.items():
                values, bounds = shingles(hashes, first_word, size)
                for at in np.flatnonzero(np.isin(values, np.array([key for key, _ in templates]))):
                    own = int(np.searchsorted(bounds, at, "right")) - 1
                    a = first_word[own] + at - bounds[own]
                    for key, name in templates:
                        if key == values[at]:
                            keep(own, name, 1.0, a, a + size - 1, 1)
            values, bounds = shingles(hashes, first_word, SHINGLE)
            counts = -(-np.diff(bounds) // STEP)
            cuts = np.repeat(bounds[:-1], counts) + STEP * (np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts))
            text = np.repeat(np.arange(len(counts)), counts)
            last = np.append(text[1:] != text[:-1], True)
            there = np.logical_or.reduceat(np.isin(values, self.known), cuts)
            there[:-1] |= there[1:] & ~last[:-1]
            likely = np.flatnonzero(there)
            met = set()
            for factor, keys in zip(_FACTORS, self.keys):
                low = np.minimum.reduceat(values * factor, cuts)
                low[:-1] = np.where(last[:-1], low[:-1], np.minimum(low[:-1], low[1:]))
                for at in likely[np.isin(low[likely], keys)]:
                    met.update((int(at), int(owner)) for owner in self.owners[keys == low[at]])
            for at, owner in met:
                template, own = self.shingles[owner], int(text[at])
                begin = max(bounds[own], cuts[at] - len(template))
                end = min(bounds[own + 1], cuts[at] + 2 * STEP + len(template))
                there = np.flatnonzero(np.isin(values[begin:end], template)) + begin
                count = len(np.unique(values[there]))
                share = count / len(template)
                if share >= containment:
                    a, b = there[[0, -1]] - bounds[own] + first_word[own]
                    keep(own, self.names[owner], share, a, min(b + SHINGLE, first_word[own + 1]) - 1, count)
            for own, met_there in sorted(places.items()):
                begins, stops, counts = np.array([x[1:4] for x in met_there]).T
                best: dict[str, tuple[float, int, int]] = {}
                for share, begin, end, count, name in met_there:
                    # A notice found in part is another one's if that explains more of the same place.
                    if share == 1 or not ((counts > count) & (begins < end) & (begin < stops)).any():
                        best[name] = min(best.get(name, (0.0, 0, 0)), (-share, begin, end))
                for name, (share, begin, end) in sorted(best.items()):
                    yield row + own, name, -share, begin, end


def find_licenses(docs: DataFrame, templates: Mapping[str, str | Sequence[str]], containment: float = 0.8, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document with each licence whose notice it holds.

    ``templates`` maps each licence's name to its notice or notices. Returns doc_id, license,
    containment (share of the notice's distinct five-word shingles that are found together) and
    the byte range, start and end, of the best place. Capitals, white space and punctuation don't
    matter. NULL, empty and blank texts hold nothing; a notice under five words must be there in
    full. Of notices that overlap, one that is there only in part gives way to one with more.
    """
    kind = docs.schema[id].dataType.simpleString()
    known = docs.sparkSession.sparkContext.broadcast(Templates(templates))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(zip(*known.value.find(batch.column(1), containment))) or [()] * 5
            types = pa.string(), pa.float64(), pa.int64(), pa.int64()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(found[0], pa.int64())), *(pa.array(x, t) for x, t in zip(found[1:], types))],
                names=["doc_id", "license", "containment", "start", "end"],
            )

    return docs.select(F.col(id), F.col(text).cast("string")).mapInArrow(
        scan, f"doc_id {kind}, license string, containment double, start long, end long"
    )
