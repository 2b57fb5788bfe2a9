"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Links are found by the general pigeonhole principle: the 64 bits are grouped
into partitions, correlated bits together, and each partition gets a threshold
of its own so that a close pair must be within the threshold of at least one.
Dynamic programming picks the thresholds with the fewest expected comparisons.
Fingerprints are dealt into buckets by these keys; a bucket's members are
compared in place and leave only a spanning forest of links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promiseflow.llm.components import connected_components
from promiseflow.session import materialize, ship_package

SHINGLE, DISTANCE, SEED = 3, 3, 42
#: Fingerprints from which the bits' correlation and the number of comparisons are estimated.
SAMPLE = 20_000
#: Buckets with more fingerprints are dealt again by further bits.
LARGEST = 5_000


def fingerprint(text: str | None, size: int = SHINGLE) -> int:
    """SimHash of a text: a bit is set if it is set in over half of the shingles' hashes.

    Shingles are runs of ``size`` words with A-Z in lower case; fewer words form
    one shingle, and a text without words has fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(size)), strict=False) if len(words) >= size else [words]
    codes = np.array([xxhash.xxh64_intdigest(b" ".join(r), SEED) for r in runs], np.uint64)
    count = np.zeros(64, np.int64)
    for at in range(0, len(codes), 1 << 16):
        part = codes[at:at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        count += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(count * 2 > len(codes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, size: int = SHINGLE) -> DataFrame:
    """doc_id and fingerprint (as a signed long) of every row of ``docs``."""
    ship_package(docs.sparkSession)

    def computed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.array([fingerprint(t, size) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes.view(np.int64))], ["doc_id", "bits"])

    return docs.select("doc_id", "text").mapInArrow(computed, f"doc_id {dict(docs.dtypes)['doc_id']}, bits bigint")


def bit_partitions(sample: np.ndarray, parts: int) -> list[int]:
    """Masks of ``parts`` disjoint groups that cover all bits, correlated bits together."""
    bits = np.unpackbits(sample.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(float)
    bits -= bits.mean(0) if len(bits) else 0
    norm = np.sqrt((bits ** 2).sum(0)) + 1e-9
    alike = np.abs(bits.T @ bits) / np.outer(norm, norm)
    free, masks = list(range(64)), []
    for left in range(parts, 0, -1):
        group = [free.pop(0)]
        while len(group) < -(-(len(free) + len(group)) // left) and free:
            group.append(free.pop(int(np.argmax(alike[np.ix_(free, group)].sum(1)))))
        masks.append(sum(1 << b for b in group))
    return masks


def thresholds(sample: np.ndarray, masks: list[int], rows: int, distance: int) -> tuple[float, list[int]]:
    """Expected cost and threshold of each partition; -1 leaves a partition out.

    The thresholds plus one sum to ``distance`` plus one, so no close pair escapes.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for mask in masks:
        _, count = np.unique(sample & np.uint64(mask), return_counts=True)
        equal = max(float((count * (count - 1.0)).sum()) / max(1, len(sample) * (len(sample) - 1)), 2.0 ** -mask.bit_count())
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for own in range(-1, distance - used + 1):
                keys = sum(comb(mask.bit_count(), i) for i in range(own + 1))
                # A key costs about as much as a hundred comparisons in a bucket.
                total = cost + keys * rows + 0.01 * keys * rows * rows * equal
                if used + own + 1 not in step or total < step[used + own + 1][0]:
                    step[used + own + 1] = (total, [*chosen, own])
        best = step
    return best[distance + 1]


def _keys(sample: np.ndarray, rows: int, distance: int) -> list[tuple[int, int]]:
    """(partition mask, flipped bits) of every key under which a fingerprint is dealt."""
    plans = [(thresholds(sample, masks, rows, distance), masks)
             for masks in (bit_partitions(sample, n) for n in range(1, distance + 2))]
    (_, chosen), masks = min(plans)
    keys = []
    for mask, most in zip(masks, chosen, strict=True):
        bits = [b for b in range(64) if mask >> b & 1]
        keys += [(mask, sum(1 << b for b in flipped)) for n in range(most + 1) for flipped in combinations(bits, n)]
    return keys


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _split(mask: int, parts: int) -> list[int]:
    """The bits outside ``mask``, dealt into ``parts`` masks."""
    rest = [b for b in range(64) if not mask >> b & 1]
    return [sum(1 << b for b in rest[i::parts]) for i in range(parts)]


def _bucket_links(distance: int):
    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = [np.zeros(0, np.int64)] * 3
        for batch in batches:
            rows = [np.concatenate([a, b.to_numpy()]) for a, b in zip(rest, batch.columns, strict=True)]
            cut = np.flatnonzero(np.diff(rows[0])) + 1
            last = int(cut[-1]) if len(cut) else 0
            rest = [x[last:] for x in rows]
            yield from within([x[:last] for x in rows], cut[:-1])
        yield from within(rest, np.zeros(0, np.int64))

    def within(rows: list[np.ndarray], cut: np.ndarray) -> Iterator[pa.RecordBatch]:
        found: list[tuple[np.ndarray, int]] = []
        _, bits, nodes = rows
        for start, stop in zip([0, *cut], [*cut, len(bits)], strict=True):
            left, ids = bits[start:stop], nodes[start:stop]  # by node, smallest first
            while len(left) > 1:
                root, frontier, left, ids = int(ids[0]), [left[0]], left[1:], ids[1:]
                while frontier and len(left):
                    near = np.bitwise_count((left ^ frontier.pop()).view(np.uint64)) <= distance
                    if near.any():
                        found.append((ids[near], root))
                        frontier += list(left[near])
                        left, ids = left[~near], ids[~near]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([x for x, _ in found])),
                                              pa.array(np.repeat([r for _, r in found], [len(x) for x, _ in found]))], ["a", "b"])

    return linked


def close_links(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links (a, b) that join all nodes of ``prints`` (node, bits) at most ``distance`` bits apart.

    ``bits`` must not repeat. Close pairs are joined directly or through others
    that are close. A bucket above the size limit, such as a large group of near
    copies, is dealt again by the bits that its key leaves open, until it fits.
    """
    rows = prints.count()
    part = min(1.0, 1.2 * SAMPLE / max(rows, 1))
    sample = np.array([r.bits for r in prints.sample(part, seed=1).select("bits").limit(SAMPLE).collect()], np.int64).view(np.uint64)
    keys = F.array(*(F.struct(F.lit(_signed(m)).alias("mask"), F.lit(_signed(f)).alias("flip")) for m, f in _keys(sample, rows, distance)))
    dealt = prints.select("node", "bits", F.explode(keys).alias("k")).select(
        F.xxhash64("k.mask", F.col("bits").bitwiseXOR(F.col("k.flip")).bitwiseAND(F.col("k.mask"))).alias("key"),
        "bits", "node", F.col("k.mask").alias("mask"))
    links = None
    while True:
        dealt = materialize(dealt, "fingerprint-keys")
        large = materialize(dealt.groupBy("key", "mask").count().where(F.col("count") > LARGEST), "large-buckets")
        masks = [r.mask for r in large.select("mask").distinct().collect()]  # at most one per key pattern
        masks = [m for m in masks if 64 - (m & (1 << 64) - 1).bit_count() > 12]  # few bits left: small already
        large = large.where(F.col("mask").isin(masks)).select("key")
        found = (dealt.join(large, "key", "left_anti").select("key", "bits", "node").repartition("key")
                 .sortWithinPartitions("key", "node").mapInArrow(_bucket_links(distance), "a bigint, b bigint"))
        links = found if links is None else links.union(found)
        if not masks:
            return links
        again = F.create_map(*(x for m in masks for x in (
            F.lit(m), F.array(*(F.lit(_signed(p)) for p in _split(m & (1 << 64) - 1, distance + 1))))))
        dealt = dealt.join(large, "key", "left_semi").withColumn("more", F.explode(again[F.col("mask")])).select(
            F.xxhash64("key", "more", F.col("bits").bitwiseAND(F.col("more"))).alias("key"), "bits", "node",
            F.col("mask").bitwiseOR(F.col("more")).alias("mask"))


def near_duplicates(docs: DataFrame, size: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """One row per document with its fingerprint and component.

    ``docs`` needs a whole-number doc_id and text; other columns are ignored.
    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id, the
    smallest doc_id reachable over links of at most ``distance`` bits. Texts
    without words share fingerprint zero. Rows without doc_id are returned
    without a component unless their fingerprint also belongs to a document.
    """
    prints = materialize(fingerprints(docs, size), "fingerprints")
    nodes = materialize(prints.groupBy("bits").agg(F.min(F.col("doc_id").cast("long")).alias("node")).where("node is not null"), "nodes")
    roots = connected_components(close_links(nodes, distance))
    nodes = nodes.join(roots, "node", "left").select("bits", F.coalesce("root", "node").alias("component_id"))
    return prints.join(nodes, "bits", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
