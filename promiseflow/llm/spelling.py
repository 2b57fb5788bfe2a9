"""Spelling variants: words of a corpus that are one letter away from a far more frequent word.

Words one edit apart agree in two of the three pieces of the shorter word, so
each word is dealt to the groups of words with the same two pieces. A task packs
the words of its groups into lanes of 64 bits and slices them: one bit set per
position and letter says which lanes have that letter there. Each word then
runs along the slices, all lanes of a block at once, and carries the lanes
that match so far without an error, with one letter replaced, and with one
letter put in (these read the slices one position later).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promiseflow.session import materialize, ship_package

LETTERS = "A-Za-zÀ-ÿ"
#: Rows of the groups that are sliced together.
ROWS = 100_000
_ALL = np.uint64(2**64 - 1)


def word_counts(docs: DataFrame, text: str = "text", least_length: int = 7, least_count: int = 2) -> DataFrame:
    """Words of whole texts, with only A-Z put in lower case, and how often they occur (word, n)."""
    word = F.explode(F.regexp_extract_all(F.col(f"`{text}`").cast("string"), F.lit(f"[{LETTERS}]{{{least_length},}}"), F.lit(0)))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    plain = F.when(F.col("word").rlike("[A-Z]"), F.translate("word", capitals, capitals.lower())).otherwise(F.col("word"))
    return (docs.select(word.alias("word")).select(plain.alias("word"))
            .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count))


def _groups(size: Column, least_length: int) -> Column:
    """The groups of a word, as (size, pieces): with words as short as itself, and with words one letter shorter."""
    def kept(shorter: Column) -> list[Column]:
        one, two = F.floor(shorter / 3).cast("int"), F.floor(2 * shorter / 3).cast("int")
        word = F.col("word")
        pieces = [F.concat(F.lit("1 "), F.substring(word, size - shorter + one + 1, shorter)),
                  F.concat(F.lit("2 "), F.substring(word, F.lit(1), one), F.lit(" "), F.substring(word, size - shorter + two + 1, shorter)),
                  F.concat(F.lit("3 "), F.substring(word, F.lit(1), two))]
        return [F.struct(shorter.alias("size"), piece.alias("pieces")) for piece in pieces]

    return F.when(size > least_length, F.array(*kept(size), *kept(size - 1))).otherwise(F.array(*kept(size)))


def near_pairs(words: np.ndarray, group: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of places (a, b) of one group where b is a with one letter replaced or put in.

    ``words`` has a row of ``size`` + 1 letters per word, ending in 0 if the word
    has only ``size``; equal groups stand together.
    """
    letters, code = np.unique(words, return_inverse=True)
    code = code.reshape(words.shape)
    n, blocks = len(words), -(-len(words) // 64)
    lane = np.arange(n)
    bit = np.uint64(1) << (lane % 64).astype(np.uint64)
    slices = np.zeros((size + 1, len(letters), blocks), np.uint64)
    for place in range(size + 1):
        np.add.at(slices[place], (code[:, place], lane // 64), bit)
    asks = np.flatnonzero(words[:, size] == 0)
    if not len(asks):
        return asks, asks
    shorter = slices[size, 0]
    begins = np.searchsorted(group, group[asks], "left") // 64
    count = (np.searchsorted(group, group[asks], "right") - 1) // 64 - begins + 1
    pairs = [(np.zeros(0, np.int64),) * 2]
    limits = np.searchsorted(np.cumsum(count), np.arange(0, count.sum() + ROWS, ROWS))
    for start, stop in zip(limits, [*limits[1:], len(asks)]):
        if start == stop:
            continue
        some = count[start:stop]
        ask = np.repeat(asks[start:stop], some)
        block = np.arange(some.sum()) + np.repeat(begins[start:stop] - np.cumsum(some) + some, some)
        same = np.full(len(ask), _ALL)
        replaced = np.zeros(len(ask), np.uint64)
        longer = np.zeros(len(ask), np.uint64)
        for place in range(size):
            letter = code[ask, place]
            here = slices[place, letter, block]
            longer = (longer | same) & slices[place + 1, letter, block]
            replaced = replaced & here | same & ~here
            same &= here
        near = replaced & shorter[block] | (longer | same) & ~shorter[block]
        hit = np.flatnonzero(near)
        row, place = np.nonzero(np.unpackbits(near[hit].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        a, b = ask[hit[row]], block[hit[row]] * 64 + place
        own = b < n
        a, b = a[own], b[own]
        own = group[a] == group[b]
        pairs.append((a[own], b[own]))
    return tuple(np.concatenate(side) for side in zip(*pairs))


def _begins(rows: pa.Table) -> np.ndarray:
    """Which rows begin a group."""
    new = np.ones(len(rows), bool)
    for name in ("size", "pieces"):
        column = rows[name]
        differs = pc.not_equal(column[1:], column[:-1]).to_numpy()
        new[1:] = differs if name == "size" else new[1:] | differs
    return new


def _near_words(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """Near words within whole groups, each pair both ways."""
    group = np.cumsum(_begins(rows))
    together = np.flatnonzero(np.bincount(group)[group] > 1)
    rows, group = rows.take(together), group[together]
    size = rows["size"].to_numpy()
    for length in np.unique(size):
        own = np.flatnonzero(size == length)
        part = rows.take(own)
        letters = np.array(part["word"].to_pylist(), f"U{length + 1}").view(np.uint32).reshape(-1, length + 1)
        a, b = near_pairs(letters, group[own], int(length))
        longer = letters[b, length] != 0  # a longer word doesn't ask itself
        a, b = np.concatenate([a, b[longer]]), np.concatenate([b, a[longer]])
        near = part.take(b)
        yield from pa.table({"word": part["word"].take(a), "near": near["word"], "near_n": near["n"]}).to_batches(ROWS)


def near_words(words: DataFrame, least_length: int = 7) -> DataFrame:
    """All pairs of words (word, near, near_n) that differ by one letter put in, left out or replaced, both ways.

    ``words`` holds each word of ``least_length`` letters or more once, with its count n.
    A group holds only words that differ in less than half of their letters.
    """
    ship_package(words.sparkSession)
    dealt = (words.select("word", "n", F.explode(_groups(F.length("word"), least_length)).alias("group"))
             .select("word", "n", "group.size", "group.pieces")
             .repartition("size", "pieces").sortWithinPartitions("size", "pieces"))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, enough = None, ROWS
        for batch in batches:
            held = pa.concat_tables([held, pa.Table.from_batches([batch])]) if held else pa.Table.from_batches([batch])
            if len(held) >= enough:
                last = int(np.flatnonzero(_begins(held))[-1])
                yield from _near_words(held[:last])
                held = held[last:]  # the last group may go on
                enough = max(ROWS, 2 * len(held))
        if held:
            yield from _near_words(held)

    return dealt.mapInArrow(found, "word string, near string, near_n bigint").dropDuplicates(["word", "near"])


def spelling_variants(words: DataFrame, times: int = 10, least_length: int = 7) -> DataFrame:
    """The usual form of each word: its most frequent near word, if that occurs ``times`` as often at least.

    Takes and keeps the words of ``word_counts``. Adds form and form_n (null without such a
    word), n_near (how many near words there are) and root: where the forms of forms end, the word
    itself without a form. Of equally frequent near words the first in code-point order is taken.
    """
    words = materialize(words, "words")
    near = near_words(words, least_length).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    often = -F.col("best.less") >= times * F.col("n")
    found = materialize(words.join(near, "word", "left").select(
        "word", F.when(often, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(often, -F.col("best.less")).alias("form_n")), "word-forms")
    # Counts grow ``times``-fold along the forms, which bounds their number; each round doubles the way gone.
    most = found.agg(F.max("n")).first()[0] or 1
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(1.0, math.log(most, times))))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = materialize(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "word-roots")
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
