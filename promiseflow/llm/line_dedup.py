"""Lines that repeat earlier lines of the corpus, by an exact set-similarity join.

A line is the set of its words. Lines whose sets have a Jaccard similarity of at
least the threshold must share one of their rarest words, so each line is dealt
to the few words of its prefix only. Length and position then rule out most
candidates, and the sets decide. A line goes if any earlier line matches it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from promiseflow.llm import words as W
from promiseflow.session import materialize, ship_package

SIMILARITY = 0.8
#: Cells that count words by hash, in this many chunks: 16 MB at any corpus size.
CELLS, CHUNKS = 1 << 24, 64
#: Lists of lines of up to so many numbers are broadcast, some 30 MB; longer ones are joined by a shuffle.
SMALL = 2_000_000
#: What a set leaves under each word of its prefix: its code and size, the word's place in it, and a sketch of it.
MEMBER = np.dtype([("code", "<i8"), ("sketch", "<u8", 2), ("place", "<u4"), ("size", "<u4")])
#: Up to so many candidates of a set are tried one by one, without a search for those whose places fit.
FEW = 16
#: Sets are dealt in groups of about so many prefix words, so that each word is sent once a group.
GROUP = 500_000


def _lines(column: pa.Array) -> tuple[W.Words, np.ndarray, np.ndarray]:
    """Words of a text column, the line number within the column of each word, and the first line of each row."""
    data, offsets = W.text_bytes(column)
    words = W.find_words(data, offsets)
    breaks = np.flatnonzero(data == 10)
    first = np.searchsorted(breaks, offsets[:-1]) + np.arange(len(column))
    ended = np.diff(np.searchsorted(words.start, breaks), prepend=0, append=len(words.start))
    return words, np.repeat(np.arange(len(ended)), ended) + words.row, first


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each cell is hit by the words of a task."""
    total = np.zeros(CELLS, np.uint32)
    for batch in W.pieces(batches, "text"):
        words, _, _ = _lines(batch.column(0))
        np.add.at(total, (words.code >> np.uint64(40)).view(np.int64), np.uint32(1))
    yield from _chunks(total, range(CHUNKS))


def _chunks(total: np.ndarray, chunks: range | list[int]) -> Iterator[pa.RecordBatch]:
    size = CELLS // CHUNKS
    for k, chunk in enumerate(chunks):
        own = total[k * size:(k + 1) * size]
        cells = np.flatnonzero(own).astype(np.uint32)
        if len(cells):
            yield pa.RecordBatch.from_pydict({"chunk": pa.array([chunk], pa.int32()), "cells": [cells.tobytes()],
                                              "counts": [own[cells].tobytes()]})


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the counts of each chunk; rows come sorted by chunk."""
    now, total = -1, np.zeros(CELLS // CHUNKS, np.uint32)
    for batch in batches:
        for chunk, cells, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if chunk != now:
                yield from _chunks(total, [now])
                now, total = chunk, np.zeros(CELLS // CHUNKS, np.uint32)
            own = np.frombuffer(cells, np.uint32)
            total[own] += np.minimum(np.frombuffer(counts, np.uint32), np.uint32(2**32 - 1) - total[own])
    yield from _chunks(total, [now])


def word_ranks(docs: DataFrame) -> np.ndarray:
    """A rank by frequency, 0 to 255, for every cell of word hashes; 1 means the word occurs once.

    Its size is fixed, so it can go to all executors however large the corpus is.
    """
    schema = "chunk int, cells binary, counts binary"
    own = docs.select("text").mapInArrow(_counted, schema).withColumn("salt", F.spark_partition_id() % 16)
    own = own.repartition("chunk", "salt").sortWithinPartitions("chunk").drop("salt").mapInArrow(_summed, schema)
    rows = own.repartition("chunk").sortWithinPartitions("chunk").mapInArrow(_summed, schema)
    ranks = np.zeros(CELLS, np.uint8)
    size = CELLS // CHUNKS
    for chunk, cells, counts in rows.toLocalIterator():
        n = np.frombuffer(counts, np.uint32).astype(float)
        # Exact up to 64, then in steps of an eighth of a doubling.
        rank = np.where(n <= 64, n, 64 + 8 * np.log2(np.maximum(n, 64) / 64))
        ranks[chunk * size + np.frombuffer(cells, np.uint32).astype(np.int64)] = np.minimum(rank, 255)
    return ranks


def _sketches(row: np.ndarray, code: np.ndarray, rows: int) -> np.ndarray:
    """128 bits per row, each set if an odd number of the row's words fall into its group.

    Two sets differ in at least as many words as their sketches in bits.
    """
    odd = np.bincount(row * 128 + (code & np.uint64(127)).view(np.int64), minlength=rows * 128).astype(np.uint8) & 1
    return np.packbits(odd.reshape(-1, 128), axis=1)


def _binary(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """A binary column whose values of the given sizes follow each other in ``data``."""
    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data))])


def _bytes(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary column without nulls, and the size of each value."""
    whole = pa.concat_arrays(column.cast(pa.large_binary()).chunks)
    ends = np.frombuffer(whole.buffers()[1], np.int64)[whole.offset:whole.offset + len(whole) + 1]
    return np.frombuffer(whole.buffers()[2], np.uint8)[ends[0]:ends[-1]], np.diff(ends)


def _order(line: np.ndarray, rank: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Sorts by line, rank and code; by one packed number where the bits left for the code tell all words apart."""
    bits = int(line[-1]).bit_length() if len(line) else 0
    packed = (line.astype(np.uint64) << np.uint64(63 - bits) << np.uint64(1)) | (rank.astype(np.uint64) << np.uint64(56 - bits)) | (code >> np.uint64(8 + bits))
    order = np.argsort(packed)
    same = packed[order[1:]] == packed[order[:-1]]
    return order if (code[order[1:]] == code[order[:-1]])[same].all() else np.lexsort((code, rank, line))


def _prefix_size(size: np.ndarray, similarity: float) -> np.ndarray:
    """How many of a set's rarest words a similar set must share at least one of."""
    return size - np.ceil(similarity * size - 1e-9).astype(np.int64) + 1


def line_sets(docs: DataFrame, ranks: np.ndarray, similarity: float = SIMILARITY) -> DataFrame:
    """One row per line with words: doc_id, line, code and size of its word set, and its prefix.

    ``prefix`` holds the last words of the set's prefix, those that occur more than
    once in the corpus, in codes of four bytes, and ``sketch`` stands for the whole
    set. Both are empty for a set that the same task has met before.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: set[int] = set()
        for batch in W.pieces(batches, "text"):
            words, line, first = _lines(batch.column(1))
            rank = shared.value[words.code >> np.uint64(40)]
            order = _order(line, rank, words.code)
            line, code, rank, row = line[order], words.code[order], rank[order], words.row[order]
            new = np.ones(len(line), bool)
            new[1:] = (line[1:] != line[:-1]) | (code[1:] != code[:-1])
            line, code, rank, row = line[new], code[new], rank[new], row[new]
            start = np.flatnonzero(np.diff(line, prepend=-1))
            if not len(start):
                continue
            size = np.diff(np.append(start, len(line)))
            whole = np.add.reduceat(W.mix(code), start).view(np.int64)
            fresh = np.zeros(len(start), bool)
            for i, one in enumerate(whole.tolist()):
                if one not in met:
                    met.add(one)
                    fresh[i] = True
            own = np.repeat(np.arange(len(start)), size)
            place = np.arange(len(line)) - start[own]
            prefix = (place < _prefix_size(size, similarity)[own]) & (rank > 1) & fresh[own]
            dealt = np.bincount(own[prefix], minlength=len(start))
            sketch = _sketches(own, code, len(start))[dealt > 0]
            keys = (code[prefix] >> np.uint64(32)).astype("<u4").view(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row[start])), pa.array(line[start] - first[row[start]], pa.int64()),
                 pa.array(whole), pa.array(size, pa.int64()), _binary(sketch, np.where(dealt, 16, 0)), _binary(keys, 4 * dealt)],
                ["doc_id", "line", "code", "size", "sketch", "prefix"])

    return docs.select("doc_id", "text").mapInArrow(
        found, f"doc_id {dict(docs.dtypes)['doc_id']}, line bigint, code bigint, size bigint, sketch binary, prefix binary")


def _line_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The word sets of chosen lines of each text, in full codes."""
    for batch in W.pieces(batches, "text"):
        chosen = []
        for text, numbers in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            lines = text.split("\n") if text else []
            chosen += [lines[i] for i in numbers if i < len(lines)]
        words, line, _ = _lines(pa.array(chosen, pa.string()))
        order = np.lexsort((words.code, line))
        line, code = line[order], words.code[order]
        new = np.append(True, (line[1:] != line[:-1]) | (code[1:] != code[:-1]))[:len(line)]
        line, code = line[new], code[new]
        start = np.flatnonzero(np.diff(line, prepend=-1))
        if len(start):
            size = np.diff(np.append(start, len(line)))
            yield pa.RecordBatch.from_arrays([pa.array(np.add.reduceat(W.mix(code), start).view(np.int64)), _binary(code.view(np.uint8), 8 * size)],
                                             ["code", "words"])


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of whole buckets, without repeated sets; rows come sorted by key, equal sets of a bucket together."""
    def once(rows: pa.Table) -> pa.Table:
        key, code = rows["key"].to_numpy(), rows["code"].to_numpy()
        return rows.filter(pa.array(np.concatenate([[True], (key[1:] != key[:-1]) | (code[1:] != code[:-1])])))

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        key = batch.column(0).to_numpy()
        last = int(np.searchsorted(key, key[-1]))
        if held and held[-1].column(0)[-1].as_py() != key[-1]:
            yield once(pa.Table.from_batches([*held, batch.slice(0, last)]))
            held = []
        elif last:
            yield once(pa.Table.from_batches([batch.slice(0, last)]))
        held.append(batch.slice(last))
    if held:
        yield once(pa.Table.from_batches(held))


def _dealt(similarity: float):
    """Deal every set to the words of its prefix; one row per word and group of sets."""
    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, words = [], 0
        for batch in batches:
            held.append(batch)
            words += batch.column("prefix").nbytes // 4
            if words >= GROUP:
                yield grouped(pa.Table.from_batches(held))
                held, words = [], 0
        if sum(b.num_rows for b in held):
            yield grouped(pa.Table.from_batches(held))

    def grouped(sets: pa.Table) -> pa.RecordBatch:
        size = sets["size"].to_numpy()
        data, count = _bytes(sets["prefix"])
        key, count = data.view("<u4"), count // 4
        own = np.repeat(np.arange(len(size)), count)
        members = np.empty(len(own), MEMBER)
        members["code"], members["size"] = sets["code"].to_numpy()[own], size[own]
        members["place"] = np.arange(len(own)) + (_prefix_size(size, similarity) - np.cumsum(count))[own]
        members["sketch"] = _bytes(sets["sketch"])[0].view("<u8").reshape(-1, 2)[own]
        order = np.argsort(key, kind="stable")
        key = key[order].astype(np.int64)
        new = np.flatnonzero(np.diff(key, prepend=-1))
        return pa.RecordBatch.from_arrays(
            [pa.array(key[new]), _binary(members[order].view(np.uint8), MEMBER.itemsize * np.diff(np.append(new, len(key))))], ["key", "members"])

    return dealt


class _Rows:
    """Sets of whole buckets, by row number."""

    def __init__(self, key: np.ndarray, place: np.ndarray, size: np.ndarray, sketch: np.ndarray, similarity: float):
        at, new = np.arange(len(key)), np.flatnonzero(np.diff(key, prepend=key[:1] ^ 1))
        self.bucket = np.repeat(np.arange(len(new)), np.diff(np.append(new, len(key))))
        self.before = at - new[self.bucket]
        self.place, self.size, self.sketch, self.similarity = place, size, sketch, similarity

    def need(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Words that two sets must share to be similar enough."""
        return np.ceil(self.similarity / (1 + self.similarity) * (self.size[a] + self.size[b]) - 1e-9)

    def may_match(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether lengths, positions of the shared word and sketches leave room for a match.

        The word counts as the first that the two share: a match comes up under that one in any case.
        """
        size, place, need = self.size, self.place, self.need(a, b)
        most = np.minimum(size[a] - place[a], size[b] - place[b])
        out = (most >= need) & (np.minimum(size[a], size[b]) >= self.similarity * np.maximum(size[a], size[b]) - 1e-9)
        some = np.flatnonzero(out)
        a, b = a[some], b[some]
        apart = np.bitwise_count(self.sketch[a] ^ self.sketch[b]).sum(1, dtype=np.int64)
        out[some] = apart <= size[a] + size[b] - 2 * need[some]
        return out

    def find(self, keep: np.ndarray, larger: bool) -> None:
        """Mark rows that may match another one of their bucket; rows are in order of bucket, size and place.

        Rows not yet marked look among the rows before them or, with ``larger``, among
        the marked rows after them. For each size of partner only the places that
        leave room for a match are tried, and these rows stand together.
        """
        size, place, bits = self.size, self.place, int(self.size.max()).bit_length()
        packed = (self.bucket << bits | size) << bits | place
        # Rows with few others of fitting size before them meet all of these at once.
        least = np.ceil(self.similarity * size - 1e-9).astype(np.int64)
        before = np.arange(len(size)) - np.searchsorted(packed, (self.bucket << bits | least) << bits)
        many = before > FEW
        if larger:
            many = np.bincount(self.bucket, many)[self.bucket] > 0
        else:
            some = np.flatnonzero((before > 0) & ~many)
            for step in range(1, FEW + 1):
                some = some[before[some] >= step]
                near = some[self.may_match(some - step, some)]
                keep[near] = keep[near - step] = True
        left, step = np.flatnonzero(~keep & many), 0
        while len(left):
            other = size[left] + step if larger else size[left] - step
            fits = np.minimum(size[left], other) >= self.similarity * np.maximum(size[left], other) - 1e-9
            left, other = left[fits], other[fits]
            need = np.ceil(self.similarity / (1 + self.similarity) * (size[left] + other) - 1e-9).astype(np.int64)
            some = np.flatnonzero(need <= np.minimum(size[left] - place[left], other))
            row, least = left[some], (self.bucket[left[some]] << bits | other[some]) << bits
            at, stop = np.searchsorted(packed, least), np.searchsorted(packed, least + (other - need)[some], "right")
            if not step:
                at, stop = (np.maximum(at, row + 1), stop) if larger else (at, np.minimum(stop, row))
            while len(go := np.flatnonzero(~keep[row] & (at < stop))):
                row, at, stop = row[go], at[go], stop[go]
                tried = np.flatnonzero(keep[at]) if larger else slice(None)
                a, b = at[tried], row[tried]
                near = self.may_match(a, b)
                keep[a[near]] = keep[b[near]] = True
                at = at + 1
            left, step = left[~keep[left]], step + 1


def _promising(similarity: float):
    """Sets of each bucket that may match another one of it; rows come sorted by key."""
    def promising(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, members = np.zeros(0, np.int64), np.zeros(0, MEMBER)
        for batch in batches:
            if batch.num_rows:
                data, count = _bytes(pa.chunked_array([batch.column(1)]))
                key = np.concatenate([key, np.repeat(batch.column(0).to_numpy(), count // MEMBER.itemsize)])
                members = np.concatenate([members, data.view(MEMBER)])
                last = int(np.searchsorted(key, key[-1]))
                yield from within(key[:last], members[:last])
                key, members = key[last:], members[last:]
        yield from within(key, members)

    def within(key: np.ndarray, members: np.ndarray) -> Iterator[pa.RecordBatch]:
        if not len(key):
            return
        order = np.lexsort((members["code"], members["place"], members["size"], key))
        key, members = key[order], members[order]
        other = (key[1:] != key[:-1])
        new = np.append(True, other | (members["code"][1:] != members["code"][:-1]))
        key, members = key[new], members[new]
        alone = np.append(True, key[1:] != key[:-1]) & np.append(key[1:] != key[:-1], True)
        key, members = key[~alone], members[~alone]
        if not len(key):
            return
        size, place = members["size"].astype(np.int64), members["place"].astype(np.int64)
        rows = _Rows(key, place, size, np.ascontiguousarray(members["sketch"]), similarity)
        keep = np.zeros(len(key), bool)
        rows.find(keep, larger=False)
        rows.find(keep, larger=True)
        yield pa.RecordBatch.from_arrays([pa.array(key[keep]), pa.array(members["code"][keep]), pa.array(place[keep])], ["key", "code", "place"])

    return promising


def _matched(similarity: float):
    """Sets of each bucket that match an earlier one of it; buckets come in corpus order."""
    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _buckets(batches):
            data, size = _bytes(table["words"])
            code, size = data.view("<u8"), size // 8
            own = np.repeat(np.arange(len(size)), size)
            start = np.cumsum(size) - size
            number = np.unique(code, return_inverse=True)[1]  # one for each different word
            every = np.sort(own << 32 | number)
            rows = _Rows(table["key"].to_numpy(), table["place"].to_numpy(), size, _sketches(own, code, len(size)).view(np.uint64), similarity)
            gone = np.zeros(len(table), bool)
            step, left = 1, np.flatnonzero(rows.before)
            # Rows still without a match meet the row so many places before them.
            while len(left):
                near = left[rows.may_match(left - step, left)]
                for b in np.array_split(near, len(near) // 20_000 + 1) if len(near) else ():
                    n = size[b]
                    pair = np.repeat(np.arange(len(b)), n)
                    word = number[np.arange(len(pair)) + (start[b] - np.cumsum(n) + n)[pair]]
                    sought = (b - step)[pair] << 32 | word
                    same = every[np.minimum(np.searchsorted(every, sought), len(every) - 1)] == sought
                    gone[b] = np.bincount(pair, same, len(b)) >= rows.need(b - step, b)
                step += 1
                left = left[~gone[left] & (rows.before[left] >= step)]
            yield from table.select(["first"]).filter(pa.array(gone)).to_batches()

    return matched


def _lines_by_document(lines: DataFrame, doc: str, name: str) -> DataFrame:
    """Gather doc_id and line into one list per document; marked to be broadcast if the lists are short in all."""
    lists = materialize(lines.groupBy(F.col("doc_id").alias(doc)).agg(F.collect_set(F.col("line").cast("int")).alias(name)), "line-lists")
    numbers = lists.agg(F.sum(F.size(name) + 3)).first()[0] or 0
    return F.broadcast(lists) if numbers <= SMALL else lists


def repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """doc_id and line (from 0) of every line that an earlier one matches; order is by doc_id, then line."""
    ship_package(docs.sparkSession)
    lines = materialize(line_sets(docs, word_ranks(docs), similarity), "line-sets")
    own = F.struct("doc_id", "line")
    # Several tasks may have dealt a set; one of these lines stands for it.
    first = lines.groupBy("code").agg(F.min(own).alias("first"), F.min(F.when(F.expr("prefix <> x''"), own)).alias("holder"), F.count("*").alias("n"))
    equal = lines.select("doc_id", "line", "code").join(first.where("n > 1"), "code").where("struct(doc_id, line) > first").select("doc_id", "line")
    dealt = lines.where("prefix <> x''").select("code", "size", "sketch", "prefix").mapInArrow(_dealt(similarity), "key bigint, members binary")
    some = dealt.repartition("key").sortWithinPartitions("key").mapInArrow(_promising(similarity), "key bigint, code bigint, place bigint")
    some = materialize(some.join(first.drop("n"), "code"), "promising-lines")
    # Only these lines are read again, for all their words.
    holders = _lines_by_document(some.select("holder.*"), "holder", "lines")
    words = (docs.select("doc_id", "text").join(holders, F.col("doc_id").eqNullSafe(F.col("holder"))).select("text", "lines")
             .mapInArrow(_line_words, "code bigint, words binary"))
    near = (some.join(words, "code").select("key", "code", "place", "words", "first").repartition("key")
            .sortWithinPartitions("key", "first", "code", "place")
            .mapInArrow(_matched(similarity), f"first {dict(some.dtypes)['first']}"))
    return equal.union(near.select("first.*")).distinct()


def remove_repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Take repeated lines out of ``text``; add n_removed, how many went.

    Lines without words always stay. A document keeps its row even if no line is left; null texts stay null. Rows
    that share a doc_id lose the lines found repeated in any of them, and rows
    without one stay whole. Other columns stay, but one named n_removed is replaced.
    """
    doc, lines = W.unused("doc", docs), W.unused("lines", docs)
    gone = _lines_by_document(repeated_lines(docs, similarity), doc, lines)
    rows = docs.drop("n_removed").join(gone, F.col("doc_id") == F.col(doc), "left").drop(doc)
    others = [c for c in rows.columns if c not in ("text", lines)]

    def shortened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *kept, text, gone = batch.columns
            texts, counts = [], []
            for t, numbers in zip(text.to_pylist(), gone.to_pylist(), strict=True):
                out = set(numbers or ())
                own = t.split("\n") if t and out else []
                stay = [x for i, x in enumerate(own) if i not in out]
                texts.append("\n".join(stay) if own else t)
                counts.append(len(own) - len(stay))
            yield pa.RecordBatch.from_arrays([*kept, pa.array(texts, pa.string()), pa.array(counts, pa.int64())],
                                             [*others, "text", "n_removed"])

    schema = StructType([*(rows.schema[c] for c in others), StructField("text", StringType()), StructField("n_removed", LongType())])
    return rows.select(*others, "text", lines).mapInArrow(shortened, schema).select(*docs.drop("n_removed").columns, "n_removed")
