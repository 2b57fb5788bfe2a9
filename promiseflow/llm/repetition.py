"""Stretches of text that repeat themselves: the same words over and over, with any period.

A run is a stretch of words with a smallest period q that no neighbour can join.
Runs of at least four periods are sought, octave by octave (q from P to 2P - 1,
P a power of two):

* The words of a document are dealt into overlapping tiles around every P-th
  word. Tiles are solved on their own: the Z-function at the boundary says for
  which q the P words on each side equal those q words later. A long enough run
  has such a tile wherever it begins.
* A tile whose neighbour lacks that period finds where the run begins or ends.
  Only these ends leave the tiles, two per run, whatever its length.
* A shuffle by document and period brings the two ends of each run together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from promiseflow.llm.words import find_words, mix, pieces, text_bytes
from promiseflow.session import materialize, ship_package

#: A run has at least so many words and so many periods; the tiles rely on three periods or more.
LEAST_WORDS, LEAST_PERIODS = 6, 4
_STEP = np.uint64(0x9E3779B97F4A7C15)
_ENDS = pa.list_(pa.struct([("period", pa.int64()), ("place", pa.int64())]))
_ENDS_DDL = "array<struct<period: bigint, place: bigint>>"
_RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def tile_ends(words: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Ends of all runs in the words of some texts, as (first, period, place) with ``first`` the index of the text's first word.

    ``words`` has a code per word, ``row`` the text that holds it. For every run
    there are two entries: where it begins, and the first place whose word differs
    from the one a period later.
    """
    n = len(words)
    begins = np.flatnonzero(np.diff(row, prepend=-1))
    sizes = np.diff(np.append(begins, n))
    first, after = np.repeat(begins, sizes), np.repeat(begins + sizes, sizes)
    found: list[tuple[int, int, int]] = []
    root = np.zeros(n, np.int64)  # smallest period at the boundary of a tile, as far as known
    block, reach = words, 1       # hashes of the ``reach`` words from each place on
    while n and LEAST_PERIODS * reach <= sizes.max() and 3 * reach <= n:
        pair = mix(block[:-reach] * _STEP + block[reach:])  # the words on both sides of a boundary
        agree = pair[reach:] == np.repeat(pair[::reach], reach)[:len(pair) - reach]
        later = np.flatnonzero(agree) + reach
        left = later - later % reach - reach
        inside = first[left] == first[later + 2 * reach - 1]
        later, left = later[inside], left[inside]
        period = later - left
        # A multiple of the period found before says nothing new.
        known = root[left + reach]
        new = (known == 0) | (pair[left] != pair[left + known]) | (pair[later - known] != pair[later])
        left, period = left[new], period[new]
        root[left + reach] = period

        def full(at: np.ndarray) -> np.ndarray:
            ok = (at >= first[left]) & (at + period + 2 * reach <= after[left])
            at = np.where(ok, at, left)
            return ok & (pair[at] == pair[at + period])

        for i in np.flatnonzero(~full(left - reach)):
            a, q = int(left[i]), int(period[i])
            low = max(a - reach, int(first[a]))
            differ = np.flatnonzero(words[low:a] != words[low + q:a + q])
            found.append((int(first[a]), q, low + int(differ[-1]) + 1 if len(differ) else low))
        for i in np.flatnonzero(~full(left + reach)):
            a, q = int(left[i]) + 2 * reach, int(period[i])
            high = min(a + reach, int(after[a - 1]) - q)
            differ = np.flatnonzero(words[a:high] != words[a + q:high + q])
            found.append((int(first[a - 1]), q, a + int(differ[0]) if len(differ) else high))
        block, reach = pair, 2 * reach
    return np.array(found, np.int64).reshape(-1, 3)


def _solve(column: pa.Array) -> pa.Array:
    """Ends of the runs of each text, as a list of period and word number."""
    words = find_words(*text_bytes(column))
    sizes = np.bincount(words.row, minlength=len(column))
    begins = np.cumsum(sizes) - sizes
    octave = np.ceil(np.log2(np.maximum(sizes, 1))).astype(int)[words.row]
    parts = [np.zeros((0, 3), np.int64)]
    for size in np.unique(octave):  # texts of like length go through the same octaves
        own = np.flatnonzero(octave == size)
        ends = tile_ends(words.code[own], words.row[own])
        row = words.row[own[ends[:, 0]]]
        parts.append(np.column_stack([row, ends[:, 1], ends[:, 2] - ends[:, 0]]))
    ends = np.concatenate(parts)
    ends = ends[np.argsort(ends[:, 0], kind="stable")]
    offsets = np.searchsorted(ends[:, 0], np.arange(len(column) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([ends[:, 1], ends[:, 2]], fields=list(_ENDS.value_type)))


def _without(text: str | None, runs: list[dict] | None) -> str:
    """The words of a text, one space apart, without those that a run repeats."""
    words = (text or "").encode().split()
    if runs:
        keep = np.ones(len(words), bool)
        for run in runs:
            keep[run["start"] + run["period"]:run["start"] + run["length"]] = False
        words = [words[i] for i in np.flatnonzero(keep)]
    return b" ".join(words).decode()


def collapse_repetition(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the runs of every whole text, and the text with each run cut to its first period.

    ``runs`` lists start (a word number from 0), length and period, all in words, by start and
    period; ``collapsed`` has the words left, one space apart. Words are what stands between spaces
    and the control characters 9 to 13. A null or empty text has no runs and collapses to an empty
    one. All rows, repeated ones too, and all columns stay; columns named ``runs`` or ``collapsed``
    are replaced.

    Texts with runs are written to the shared folder once; the others pass through.
    """
    spark = docs.sparkSession
    ship_package(spark)
    others = [c for c in docs.columns if c not in (text, "runs", "collapsed")]
    # Other columns travel in one struct, so that their names can't clash with those used here.
    packed = docs.select(F.struct(F.lit(0).alias("0"), *(F.col(f"`{c}`") for c in others)).alias("rest"),
                         F.col(f"`{text}`").cast("string").alias("text"))

    def solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in pieces(batches, "text"):
            texts = part.column(1)
            ends = _solve(texts)
            words = [_without(t, None) if a == b else None
                     for t, a, b in zip(texts.to_pylist(), ends.offsets.to_numpy(), ends.offsets.to_numpy()[1:])]
            yield pa.RecordBatch.from_arrays([*part.columns, ends, pa.array(words, pa.string())],
                                             ["rest", "text", "ends", "collapsed"])

    schema = StructType([*packed.schema, *StructType.fromDDL(f"ends {_ENDS_DDL}, collapsed string")])
    tiled = packed.mapInArrow(solved, schema)
    plain = tiled.where("size(ends) = 0").select("rest", "text", F.array().cast(_RUNS).alias("runs"), "collapsed")

    repeating = materialize(tiled.where("size(ends) > 0").drop("collapsed").withColumn("id", F.monotonically_increasing_id()),
                            "repeating-texts")
    runs = join_ends(repeating.select("id", F.inline("ends")))
    # Runs of one text: never more than it has words.
    runs = runs.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("start", "length", "period"))).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in pieces(batches, "text"):
            words = map(_without, part.column(1).to_pylist(), part.column(2).to_pylist())
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(words, pa.string())], ["rest", "text", "runs", "collapsed"])

    repeating = (repeating.join(runs, "id", "left")
                 .select("rest", "text", F.coalesce("runs", F.array().cast(_RUNS)).alias("runs")))
    repeating = repeating.mapInArrow(cut, StructType([*repeating.schema, StructField("collapsed", StringType())]))
    return plain.unionByName(repeating).select(
        *(F.col("text").alias(c) if c == text else F.col("rest")[c].alias(c) for c in docs.columns if c == text or c in others),
        "runs", "collapsed")


def join_ends(ends: DataFrame) -> DataFrame:
    """Runs (id, start, length, period) from their ends (id, period, place).

    Two runs of one text and period never overlap by a whole period, so in order
    of place their ends alternate: one begins, the same one ends.
    """
    order = Window.partitionBy("id", "period").orderBy("place")
    return (ends.withColumn("number", F.row_number().over(order)).withColumn("stop", F.lead("place").over(order))
            .where("number % 2 = 1")
            .select("id", F.col("place").alias("start"), (F.col("stop") - F.col("place") + F.col("period")).alias("length"), "period")
            .where(F.col("length") >= F.greatest(F.lit(LEAST_WORDS), LEAST_PERIODS * F.col("period"))))
