"""Passages that recur across documents, found by compact windows.

The tokens are runs of five words. A compact window is a stretch of a text whose
subsequences all have the same smallest token under a hash: one node of the
text's Cartesian tree. Passages of fifty words and a similarity of 0.8 differ in one
place at most, and longer ones share more between their differences, so two of them
always have an unbroken run of tokens in common (``common_run``). The smallest token
of that run is the same in both texts, and half of the run lies on one side of it at
least: that half is the signature under which windows are grouped. One hash is enough
to bring every such pair together.

Each window is paired with the first and the nearest earlier document of its group.
Pairs of windows that lie along each other join into intervals, whose tokens are
then fetched from the texts and compared. Windows that this doesn't link to the first
one of their group are then paired with all others of the group in the same way.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promiseflow.llm import words as W
from promiseflow.session import materialize, ship_package

SHINGLE, SIMILARITY, LEAST_WORDS = 5, 0.8, 50
_PLACE = np.uint64((1 << 28) - 1)


def common_run(width: int, similarity: float = SIMILARITY) -> int:
    """Length of an unbroken run of tokens that two similar passages of ``width`` tokens or more share at least.

    A place where the texts differ costs one side ``SHINGLE`` - 1 tokens at least, and the other one more.
    """
    def run(size: int) -> int:
        breaks = 0
        while size - (SHINGLE - 1) * (breaks + 1) >= similarity * (size + SHINGLE * (breaks + 1)):
            breaks += 1
        return math.ceil((size - SHINGLE * breaks) / (breaks + 1))

    return min(run(size) for size in range(width, 4 * width))


def compact_windows(code: np.ndarray, row: np.ndarray, width: int) -> np.ndarray:
    """Windows (first, centre, last) of all runs of ``width`` tokens that share their smallest token, the centre.

    ``row`` keeps texts apart. Places count from the start of ``code``.
    """
    if len(row) < width:
        return np.zeros((0, 3), np.int64)
    least = W.mix(code + np.uint64(1)) & ~_PLACE | np.arange(len(code), dtype=np.uint64)
    done = 1
    while 2 * done <= width:
        least = np.minimum(least[:-done], least[done:])
        done *= 2
    if width > done:
        least = np.minimum(least[:len(least) - width + done], least[width - done:])
    start = np.flatnonzero(row[:len(row) - width + 1] == row[width - 1:])
    centre = (least[start] & _PLACE).astype(np.int64)
    new = np.flatnonzero(np.diff(centre, prepend=-1))
    return np.column_stack([start[new], centre[new], start[np.append(new[1:], len(start)) - 1] + width - 1])


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of some texts, and the text of each."""
    words = W.find_words(*W.text_bytes(texts))
    code, first = W.shingles(words, SHINGLE)
    return code, words.row[first]


def _signatures(width: int):
    """Windows of each text under the half runs on both sides of their smallest tokens."""
    run = common_run(width)
    half = run // 2

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.pieces(batches, "text"):
            code, row = _tokens(batch.column(1))
            long = np.bincount(row, minlength=batch.num_rows)[row] >= width
            code, row = code[long], row[long]
            first, centre, last = compact_windows(code, row, run).T
            if not len(centre):
                continue
            begins = np.searchsorted(row, row[centre])
            # A sum of spread codes with the place in the half run stands for its tokens in order.
            for side, inside in ((0, centre + half <= last), (-half, centre - half >= first)):
                at = centre[inside]
                key = np.zeros(len(at), np.uint64)
                for i in range(half + 1):
                    key = W.mix(key + code[at + side + i])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.view(np.int64)), batch.column(0).take(pa.array(row[at])), pa.array(at - begins[inside], pa.int32())],
                    ["key", "doc_id", "place"])

    return found


def _grouped(windows: DataFrame) -> DataFrame:
    """Windows that share their signature with another document, each with the first and the nearest earlier window of its group."""
    group, row = Window.partitionBy("key"), F.struct("doc_id", "place")
    earlier = group.orderBy("doc_id").rangeBetween(Window.unboundedPreceding, -1)
    return (windows.select("key", "doc_id", "place", F.min(row).over(earlier).alias("first"), F.max(row).over(earlier).alias("near"),
                           F.max("doc_id").over(group).alias("last"))
            .where("first is not null or last > doc_id").drop("last"))


def _near_hits(grouped: DataFrame) -> DataFrame:
    """Each window with the first and the nearest earlier one of its group."""
    return (grouped.where("first is not null").select("doc_id", "place", F.explode(F.array_distinct(F.array("first", "near"))).alias("other"))
            .select("doc_id", "place", F.col("place").alias("end"), F.col("other.doc_id").alias("match_id"),
                    F.col("other.place").alias("match_place"), F.col("other.place").alias("match_end")).distinct())


def _other_hits(grouped: DataFrame, found: DataFrame, width: int) -> DataFrame:
    """Windows that no shared passage links to the first one of their group, with all other documents of the group.

    Linked windows are linked to each other by the first one; a link may lead over the nearest earlier window. Windows of
    one document within ``width`` count as one.
    """
    shared = found.select(F.col("doc_id").alias("of"), F.col("match_id").alias("to"), "first_word", "end_word")

    def inside(other: str) -> Column:
        return ((F.col("doc_id") == F.col("of")) & (F.col(f"{other}.doc_id") == F.col("to"))
                & F.col("place").between(F.col("first_word"), F.col("end_word")))

    alone = materialize(grouped.where("first is not null").join(shared, inside("first"), "left_anti"), "passage-windows-alone")
    linked = (alone.join(shared, inside("near"), "left_semi")
              .join(alone.select("key", F.struct("doc_id", "place").alias("near")), ["key", "near"], "left_anti"))
    spans = (F.min("place").alias("place"), F.max("place").alias("end"))
    bucket = F.floor(F.col("place") / width).alias("bucket")
    alone = alone.join(linked.select("key", "doc_id", "place"), ["key", "doc_id", "place"], "left_anti").groupBy("key", "doc_id", bucket).agg(
        *spans, F.first("first.doc_id").alias("first_id"))
    others = grouped.groupBy("key", "doc_id", bucket).agg(*spans).select(
        "key", F.col("doc_id").alias("match_id"), F.col("place").alias("match_place"), F.col("end").alias("match_end"))
    both = alone.join(others, "key").where("doc_id != match_id and match_id != first_id")
    own, other = ("doc_id", "place", "end"), ("match_id", "match_place", "match_end")
    later = F.col("doc_id") > F.col("match_id")
    return both.select(*(F.when(later, F.col(x)).otherwise(F.col(y)).alias(x) for x, y in zip(own, other)),
                       *(F.when(later, F.col(y)).otherwise(F.col(x)).alias(y) for x, y in zip(own, other))).distinct()


def _pairs(hits: DataFrame, width: int) -> DataFrame:
    """Intervals (doc_id, start, stop, match_id, match_start, match_stop), in tokens, that may hold a shared passage."""
    shift = F.col("match_place") - F.col("place")
    along = Window.partitionBy("doc_id", "match_id").orderBy("far", "place", "match_place")
    # Hits of one interval lie along each other: near in the text, and about as far from their counterparts.
    new = (F.col("place") - F.lag("place").over(along) > 2 * width) | (F.abs(shift - F.lag(shift).over(along)) > width // 4)
    return (hits.withColumn("far", F.floor(shift / width)).withColumn("new", F.coalesce(new, F.lit(True)).cast("int"))
            .withColumn("interval", F.sum("new").over(along)).groupBy("doc_id", "match_id", "interval")
            .agg(*(f(c).alias(name) for c, f, name in (("place", F.min, "start"), ("end", F.max, "stop"),
                                                       ("match_place", F.min, "match_start"), ("match_end", F.max, "match_stop"))))
            # A passage reaches past its first and last window by less than its own length.
            .select("doc_id", "match_id", *(F.greatest(F.col(c) + add, F.lit(0)).alias(c) for c, add in (
                ("start", -width), ("stop", width), ("match_start", -width), ("match_stop", width)))))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokens of each wanted interval of each text."""
    for batch in W.pieces(batches, "text"):
        code, row = _tokens(batch.column(1))
        begins = np.searchsorted(row, np.arange(batch.num_rows + 1))
        docs, wanted = batch.column(0).to_pylist(), batch.column(2).to_pylist()
        for i, intervals in enumerate(wanted):
            own = code[begins[i]:begins[i + 1]].astype(np.uint32)
            yield pa.RecordBatch.from_arrays(
                [pa.array([docs[i]] * len(intervals)), pa.array([x["start"] for x in intervals], pa.int32()),
                 pa.array([x["stop"] for x in intervals], pa.int32()),
                 pa.array([own[x["start"]:x["stop"] + 1].tobytes() for x in intervals], pa.binary())],
                ["doc_id", "start", "stop", "tokens"])


def shared_passages(own: np.ndarray, other: np.ndarray, width: int, similarity: float = SIMILARITY) -> list[tuple[int, int, int]]:
    """Passages of ``width`` tokens or more that two token sequences share: first and end in ``own``, first in ``other``."""
    order = np.argsort(other, kind="stable")
    at = np.minimum(np.searchsorted(other[order], own), len(other) - 1)
    place = order[at]
    known = other[place] == own
    # Every run of ``width`` tokens that could be similar to some run of the other text.
    need = math.ceil(similarity * width)
    count = np.concatenate([[0], np.cumsum(known)])
    good = np.flatnonzero(count[width:] - count[:-width] >= need)
    out = []
    for part in np.split(good, np.flatnonzero(np.diff(good) > 1) + 1):
        if not len(part):
            continue
        inside = np.flatnonzero(known[part[0]:part[-1] + width]) + part[0]
        for first, last in ((inside[0], inside[-1]), *((i, i + width - 1) for i in part[::max(1, width // 8)])):
            here = inside[(inside >= first) & (inside <= last)]
            # Where the other passage lies: a repeated token may point elsewhere, so the middle decides.
            low = int(np.median(place[here] - here)) + int(first)
            slack = width // 4
            a, b = np.unique(own[first:last + 1]), np.unique(other[max(low - slack, 0):low + last - first + 1 + slack])
            both = np.intersect1d(a, b, assume_unique=True)
            span = np.flatnonzero(np.isin(other[max(low - slack, 0):low + last - first + 1 + slack], both))
            if not len(span) or last - first + 1 < need:
                continue
            b = np.unique(other[max(low - slack, 0) + span[0]:max(low - slack, 0) + span[-1] + 1])
            if len(both) >= similarity * (len(a) + len(b) - len(both)) and max(last - first, span[-1] - span[0]) + 1 >= width:
                out.append((int(first), int(last) + 1, max(low - slack, 0) + int(span[0])))
                break
    return out


def _verified(width: int):
    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, match, start, match_start, own, other in zip(*(c.to_pylist() for c in batch.columns)):
                for first, end, place in shared_passages(np.frombuffer(own, np.uint32), np.frombuffer(other, np.uint32), width):
                    rows.append((doc, start + first, start + end + SHINGLE - 1, match, match_start + place))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                                 ["doc_id", "first_word", "end_word", "match_id", "match_word"])

    return verified


def repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Passages of at least ``least_words`` words that a document shares with an earlier one.

    ``docs`` needs a whole-number doc_id and text. One row per passage: doc_id,
    first_word, end_word, and the earlier document with its first word
    (match_id, match_word). A passage in many documents is reported against some of
    them, the earliest as a rule; the others are reached over these. Shorter and null texts and rows
    without doc_id take no part; rows that share a doc_id count as one document,
    whose text is the greatest of theirs.
    """
    ship_package(docs.sparkSession)
    width = least_words - SHINGLE + 1
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    windows = rows.mapInArrow(_signatures(width), "key bigint, doc_id bigint, place int")
    grouped = materialize(_grouped(windows), "passage-windows")
    found = materialize(_compared(rows, _near_hits(grouped), width), "passages")
    return found.union(_compared(rows, _other_hits(grouped, found, width), width)).distinct()


def _compared(rows: DataFrame, hits: DataFrame, width: int) -> DataFrame:
    """Passages that the texts share around some hits."""
    pairs = materialize(_pairs(hits, width), "passage-pairs")
    sides = pairs.select("doc_id", "start", "stop").union(pairs.select("match_id", "match_start", "match_stop")).distinct()
    wanted = sides.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("wanted"))
    tokens = rows.join(wanted, "doc_id").select("doc_id", "text", "wanted").mapInArrow(_cut, "doc_id bigint, start int, stop int, tokens binary")
    others = tokens.toDF("match_id", "match_start", "match_stop", "match_tokens")
    both = pairs.join(tokens, ["doc_id", "start", "stop"]).join(others, ["match_id", "match_start", "match_stop"])
    return (both.select("doc_id", "match_id", "start", "match_start", "tokens", "match_tokens")
            .mapInArrow(_verified(width), "doc_id bigint, first_word bigint, end_word bigint, match_id bigint, match_word bigint")
            .distinct())
