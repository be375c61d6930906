"""Byte-pair encoding of whole texts with a given vocabulary, and decoding.

The vocabulary is a ``tokenizers`` JSON file of a lower-casing BPE model with byte-level symbols
and word ends, as ``word_bpe_49k.json``. Ids and decoded texts equal that library's, which
isn't needed here.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CACHED_WORDS = 200_000
BATCH_CHARS = 2_000_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself, or one from U+0100 on."""
    kept = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b if b in kept else next(others)) for b in range(256)]


class BytePairs(dict):
    """Encoder and decoder; as a dictionary it keeps the ids of words that it has met."""

    def __init__(self, vocabulary: str):
        super().__init__()
        content = json.loads(vocabulary)
        model = content["model"]
        ids = model["vocab"]
        self.end = model["end_of_word_suffix"] or ""
        self.ids = ids
        self.merges = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.merges[ids[left], ids[right]] = rank, ids[left + right]
        self.tokens = {i: token for token, i in ids.items()}
        self.special = {x["content"]: x["id"] for x in content["added_tokens"]}
        self.tokens.update({i: token for token, i in self.special.items()})
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        splits = content["pre_tokenizer"]["pretokenizers"]
        self.words = regex.compile(next(x["pattern"]["Regex"] for x in splits if x["type"] == "Split"))
        self.symbols = byte_symbols()

    def __missing__(self, word: str) -> list[int]:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = found = self.merge(word)
        return found

    def merge(self, word: str) -> list[int]:
        """Merge the word's symbols, lowest rank first and leftmost among equals.

        The symbols form a doubly linked list and possible merges wait in a heap. A merge that
        has since lost one of its symbols is stale and skipped.
        """
        symbols = [self.symbols[b] for b in word.encode()]
        symbols[-1] += self.end
        ids: list[int | None] = [self.ids[x] for x in symbols]
        after = [*range(1, len(ids)), -1]
        before = [*range(-1, len(ids) - 1)]
        heap: list[tuple[int, int, int, int, int]] = []

        def offer(at: int, right: int) -> None:
            if at >= 0 and right >= 0 and (merge := self.merges.get((ids[at], ids[right]))):
                heapq.heappush(heap, (merge[0], at, ids[at], ids[right], merge[1]))

        for at in range(len(ids) - 1):
            offer(at, at + 1)
        while heap:
            _, at, left, right, merged = heapq.heappop(heap)
            gone = after[at]
            if ids[at] != left or gone < 0 or ids[gone] != right:
                continue
            ids[at], ids[gone] = merged, None
            after[at] = after[gone]
            if after[at] >= 0:
                before[after[at]] = at
            offer(before[at], at)
            offer(at, after[at])
        return [x for x in ids if x is not None]

    def encode(self, text: str) -> list[int]:
        """Token ids of a text; marks of special tokens in it become those tokens."""
        found: list[int] = []
        for part in self.marks.split(text) if self.marks else [text]:
            if part in self.special:
                found.append(self.special[part])
            elif part:
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                found.extend(chain.from_iterable(map(self.__getitem__, self.words.findall(part))))
        return found

    def decode(self, ids: Iterable[int]) -> str:
        """The vocabulary's strings joined by blanks; this vocabulary names no other decoder."""
        return " ".join(map(self.tokens.__getitem__, ids))


def encode_documents(docs: DataFrame, vocabulary_file: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text, and decode it again.

    Returns ``id``, token_ids (array of int) and decoded (the text that the tokens stand for).
    NULL and empty texts have no tokens and an empty decoded text. ``vocabulary_file`` is read
    where this is called and sent to the tasks; other columns are not read.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = BytePairs(vocabulary.value)

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            ids, tokens, decoded = zip(*rows)
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, kind), pa.array(tokens, pa.list_(pa.int32())), pa.array(decoded, pa.string())],
                names=["id", "token_ids", "decoded"],
            )

        for given in batches:
            kind, rows, size = given.column(0).type, [], 0
            for key, value in zip(given.column(0).to_pylist(), given.column(1)):
                tokens = pairs.encode(value.as_py() or "")
                rows.append((key, tokens, pairs.decode(tokens)))
                size += len(rows[-1][2])
                if size >= BATCH_CHARS:
                    yield batch(rows)
                    rows, size = [], 0
            if rows:
                yield batch(rows)

    kind = docs.schema[id].dataType.simpleString()
    found = docs.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text")).mapInArrow(
        encode, f"id {kind}, token_ids array<int>, decoded string"
    )
    return found.withColumnRenamed("id", id)
