"""Benchmark passages in documents, found within an edit budget.

Each benchmark item may differ from a passage by a share of its words. An item
split into one piece more than that budget has at least one piece intact in the
passage, so exact hits of pieces show where to look, and the bit-parallel edit
distance of Myers decides. Words are compared in lower case.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from promiseflow.llm import words as W
from promiseflow.session import ship_package

#: Word edits allowed per word of an item; items with fewer words carry no evidence.
BUDGET, LEAST_WORDS = 0.2, 5
#: Characters of benchmark text that one pass over the documents looks for.
BLOCK = 8 << 20
#: Words of a piece that are looked up; the rest of a piece is compared on a hit.
SEED_WORDS = 4


class Piece(NamedTuple):
    """A piece of an item: where it starts and how many words it has."""

    item: int
    at: int
    size: int


def distance(pattern: np.ndarray, text: np.ndarray, most: int) -> tuple[int, int]:
    """Least edit distance of a pattern to any run of the text, and where that run ends; above ``most``: -1, -1."""
    m = len(pattern)
    where: dict[int, int] = defaultdict(int)
    for i, word in enumerate(pattern.tolist()):
        where[word] |= 1 << i
    full, top = (1 << m) - 1, 1 << (m - 1)
    up, down, score, best = full, 0, m, (-1, -1)
    least = most + 1
    for j, word in enumerate(text.tolist()):
        eq = where.get(word, 0)
        x = eq | down
        d = (((x & up) + up) ^ up) | x
        right, left = down | ~(d | up) & full, up & d
        score += bool(right & top) - bool(left & top)
        right, left = right << 1 & full, left << 1 & full
        up, down = left | ~(d | right) & full, right & d
        if score < least:
            least, best = score, (score, j + 1)
    return best


class Index:
    """Pieces of a block of benchmark items by the hash of their first words."""

    def __init__(self, items: list[tuple[object, str]], budget: float) -> None:
        text = pc.utf8_lower(pa.array([t for _, t in items], pa.large_string()))
        words = W.find_words(*W.text_bytes(text))
        ends = np.searchsorted(words.row, np.arange(len(items) + 1))
        self.ids = [i for i, _ in items]
        self.codes = [words.code[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
        self.edits = [int(len(c) * budget) for c in self.codes]
        found: dict[int, dict[int, list[Piece]]] = defaultdict(lambda: defaultdict(list))
        for i, codes in enumerate(self.codes):
            if len(codes) >= LEAST_WORDS:
                cuts = np.linspace(0, len(codes), self.edits[i] + 2).astype(int)
                for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                    size = min(SEED_WORDS, b - a)
                    run = W.Words(np.zeros(size, np.int64), None, None, codes[a:a + size])
                    found[size][int(W.shingles(run, size)[0][0])].append(Piece(i, int(a), int(b - a)))
        self.pieces = {size: dict(by) for size, by in found.items()}
        self.seeds = {size: np.sort(np.array(list(by), np.uint64)) for size, by in found.items()}

    def search(self, words: W.Words) -> Iterator[tuple[int, object, int, int, int]]:
        """Row, item, edits, first and last word of the best match of each item in each row."""
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        tried: set[tuple[int, int]] = set()
        for size, seeds in self.seeds.items():
            codes, first = W.shingles(words, size)
            at = np.searchsorted(seeds, codes)
            hit = np.flatnonzero(seeds[np.minimum(at, len(seeds) - 1)] == codes)
            for code, start in zip(codes[hit].tolist(), first[hit].tolist(), strict=True):
                for item, offset, length in self.pieces[size][code]:
                    pattern, most = self.codes[item], self.edits[item]
                    if (item, start - offset) in tried or not np.array_equal(
                            words.code[start:start + length], pattern[offset:offset + length]):
                        continue
                    tried.add((item, start - offset))
                    row = int(words.row[start])
                    low, high = np.searchsorted(words.row, [row, row + 1])
                    begin = max(int(low), start - offset - most)
                    edits, stop = distance(pattern, words.code[begin:min(int(high), start - offset + len(pattern) + most)], most)
                    if edits >= 0 and (edits, begin + stop - int(low)) < best.get((row, item), (most + 1, 0, 0)):
                        best[row, item] = (edits, begin + stop - int(low), len(pattern))
        for (row, item), (edits, stop, size) in sorted(best.items()):
            yield row, self.ids[item], edits, max(0, stop - size), stop


def _blocks(items: DataFrame) -> Iterator[list[tuple[object, str]]]:
    block, size = [], 0
    for item, text in items.select("item_id", "text").where("text is not null").toLocalIterator():
        block.append((item, text))
        size += len(text)
        if size >= BLOCK:
            yield block
            block, size = [], 0
    yield block


def find_leaks(docs: DataFrame, items: DataFrame, budget: float = BUDGET) -> DataFrame:
    """Every document and benchmark item that occurs in it: one row per pair.

    ``docs`` needs doc_id and text, ``items`` item_id and text. Returns doc_id,
    item_id, edits (word edits of the best match), and the match's first_word and
    end_word, about. The benchmark is sent to the executors in blocks of limited
    size, and each block is held against all documents. Null texts match nothing,
    neither do items under five words; repeated rows are reported each.
    """
    ship_package(docs.sparkSession)
    item_arrow = to_arrow_type(items.schema["item_id"].dataType)
    item_type, doc_type = dict(items.dtypes)["item_id"], dict(docs.dtypes)["doc_id"]

    def search(block: list[tuple[object, str]]) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = Index(shared.value, budget)
            for batch in W.pieces(batches, "text"):
                words = W.find_words(*W.text_bytes(pc.utf8_lower(batch.column(1))))
                rows = list(index.search(words))
                if rows:
                    row, item, *numbers = zip(*rows, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(row)), pa.array(item, item_arrow), *(pa.array(n, pa.int64()) for n in numbers)],
                        ["doc_id", "item_id", "edits", "first_word", "end_word"])

        return docs.select("doc_id", "text").mapInArrow(
            found, f"doc_id {doc_type}, item_id {item_type}, edits bigint, first_word bigint, end_word bigint")

    return reduce(DataFrame.union, map(search, _blocks(items)))


def remove_leaks(docs: DataFrame, items: DataFrame, budget: float = BUDGET) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    leaked = W.unused("leaked", docs)
    leaks = find_leaks(docs, items, budget).select(F.col("doc_id").alias(leaked)).distinct()
    return docs.join(leaks, docs["doc_id"] == leaks[leaked], "left_anti")
