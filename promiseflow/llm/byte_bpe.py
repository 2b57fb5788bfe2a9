"""Byte-level BPE over whole texts, equal to the usual encoder of such vocabularies.

A text is cut into pre-tokens by the split pattern. Each different pre-token of
a batch is looked up in two tiers: a minimal perfect hash over the vocabulary
resolves those that are one token; the rest are merged byte by byte, lowest
rank first, with a heap over a linked list.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from promiseflow.session import ship_package

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Different pre-tokens whose ids a worker keeps between batches.
REMEMBERED = 400_000


class PerfectHash:
    """Minimal perfect hash of a fixed set of byte strings to 0 .. n-1, by hash and displace.

    Keys fall into buckets; for each bucket, largest first, a seed is sought that
    sends its keys to free slots. A lookup costs one hash and one comparison.
    """

    def __init__(self, keys: list[bytes]) -> None:
        self.size = len(keys)
        self.buckets = max(1, self.size // 4)
        codes = [xxhash.xxh3_64_intdigest(k) for k in keys]
        groups: list[list[int]] = [[] for _ in range(self.buckets)]
        for i, code in enumerate(codes):
            groups[code % self.buckets].append(i)
        self.seeds = [0] * self.buckets
        self.keys: list[bytes | None] = [None] * self.size
        self.values = [0] * self.size
        for bucket in sorted(range(self.buckets), key=lambda b: -len(groups[b])):
            seed = 0
            while True:
                slots = {self._slot(codes[i], seed) for i in groups[bucket]}
                if len(slots) == len(groups[bucket]) and all(self.keys[s] is None for s in slots):
                    break
                seed += 1
            self.seeds[bucket] = seed
            for i in groups[bucket]:
                slot = self._slot(codes[i], seed)
                self.keys[slot], self.values[slot] = keys[i], i

    def _slot(self, code: int, seed: int) -> int:
        x = ((code >> 20) ^ (seed * 0x9E3779B97F4A7C15)) * 0xD6E8FEB86659FD93 & 0xFFFFFFFFFFFFFFFF
        return (x >> 32) * self.size >> 32

    def get(self, key: bytes) -> int:
        """Position of the key in the list it was built from, or -1."""
        if not self.size:
            return -1
        code = xxhash.xxh3_64_intdigest(key)
        slot = self._slot(code, self.seeds[code % self.buckets])
        return self.values[slot] if self.keys[slot] == key else -1


class ByteBPE:
    """Encoder and decoder for one vocabulary of byte strings with ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN) -> None:
        self.pattern = regex.compile(pattern)
        tokens = sorted(ranks, key=ranks.get)
        self.hash = PerfectHash(tokens)
        self.ids = [ranks[t] for t in tokens]
        self.tokens = {ranks[t]: t for t in tokens}
        self.ranks = ranks
        self.known: dict[str, tuple[int, ...]] = {}

    def merge(self, piece: bytes) -> tuple[int, ...]:
        """Ids of a byte string: join the neighbours of lowest rank, leftmost first, until none can be joined."""
        n = len(piece)
        ranks = self.ranks
        after, before, part = list(range(1, n + 1)), list(range(-1, n - 1)), [piece[i:i + 1] for i in range(n)]
        heap = [(r, i, 2) for i in range(n - 1) if (r := ranks.get(piece[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, size = heapq.heappop(heap)
            j = after[i]
            if part[i] is None or j >= n or len(part[i]) + len(part[j]) != size:
                continue
            part[i] += part[j]
            part[j] = None
            after[i] = after[j]
            if after[j] < n:
                before[after[j]] = i
                both = part[i] + part[after[j]]
                if (r := ranks.get(both)) is not None:
                    heapq.heappush(heap, (r, i, len(both)))
            if before[i] >= 0:
                both = part[before[i]] + part[i]
                if (r := ranks.get(both)) is not None:
                    heapq.heappush(heap, (r, before[i], len(both)))
        return tuple(ranks[p] for p in part if p is not None)

    def piece(self, text: str) -> tuple[int, ...]:
        """Ids of one pre-token."""
        data = text.encode()
        found = self.hash.get(data)
        return (self.ids[found],) if found >= 0 else self.merge(data)

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """Ids of each whole text."""
        known = self.known
        for text in texts:
            ids: list[int] = []
            for found in self.pattern.finditer(text or ""):
                part = found[0]
                own = known.get(part)
                if own is None:
                    own = self.piece(part)
                    if len(part) < 64:
                        if len(known) >= REMEMBERED:
                            known.clear()
                        known[part] = own
                ids += own
            yield np.array(ids, np.int32)

    def decode(self, ids: Iterable[int]) -> bytes:
        """Bytes of a sequence of ids."""
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def load(path: str) -> ByteBPE:
    """Encoder for a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return ByteBPE({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines) if token})


def _share(docs: DataFrame, path: str) -> str:
    """Give the executors a copy of the rank file; return its name there."""
    ship_package(docs.sparkSession)
    docs.sparkSession.sparkContext.addFile(path)
    return os.path.basename(path)


def encode_texts(docs: DataFrame, ranks: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the token ids of each whole text as an array of integers.

    ``ranks`` is the path of the rank file on the machine that builds the plan.
    No special tokens are recognised or added. A null or empty text has no ids.
    All rows and other columns stay; a column named as ``ids`` is replaced.
    """
    name = _share(docs, ranks)
    kept = docs.drop(ids)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(SparkFiles.get(name))
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                found = list(bpe.encode(part.column(part.schema.get_field_index(text)).to_pylist()))
                offsets = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int32)
                values = pa.ListArray.from_arrays(offsets, np.concatenate(found))
                yield pa.RecordBatch.from_arrays([*part.columns, values], [*part.schema.names, ids])

    return kept.mapInArrow(encoded, StructType([*kept.schema, StructField(ids, ArrayType(IntegerType()))]))


def decode_ids(docs: DataFrame, ranks: str, ids: str = "token_ids", data: str = "decoded") -> DataFrame:
    """Add the bytes that each array of ids stands for; null ids give null."""
    name = _share(docs, ranks)
    kept = docs.drop(data)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(SparkFiles.get(name))
        size = max(bpe.tokens, default=-1) + 1
        words = pa.array([bpe.tokens.get(i) for i in range(size)], pa.binary())
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                lists = part.column(part.schema.get_field_index(ids))
                found = pa.ListArray.from_arrays(
                    pc.add(lists.offsets, pa.scalar(-lists.offsets[0].as_py(), pa.int32())),
                    words.take(lists.flatten()))
                value = pc.if_else(lists.is_valid(), pc.binary_join(found, pa.scalar(b"", pa.binary())), None)
                yield pa.RecordBatch.from_arrays([*part.columns, value], [*part.schema.names, data])

    return kept.mapInArrow(decoded, StructType([*kept.schema, StructField(data, BinaryType())]))
