"""Quality rules whose thresholds follow the data.

Each document gets counts over its whole text. Instead of one fixed cutoff per
signal, the spread of the signal among documents of the same language and
source decides what is unusual there: every group keeps a quantile
sketch per signal, which counts values in buckets of fixed relative width, so that
sketches merge to the same result in any order. The smaller a group is the more the
merged sketch of its language (and of the whole table) counts, and a document is rejected when a signal lies far above
its group's usual range.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promiseflow.llm import words as W
from promiseflow.session import materialize, ship_package

SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals")
#: Signals of a document, high when it is junk, and the least excess over the median that counts as unusual.
SIGNALS = {
    "symbol_share": ("n_symbols / word_chars", 0.03),
    "repeat_line_share": ("n_dup_lines / n_lines", 0.2),
    "repeat_word_share": ("n_repeat_words / n_words", 0.1),
    "capital_share": ("n_capitals / word_chars", 0.3),
    "word_length": ("word_chars / n_words", 5.0),
}
#: Signals that most documents lack have no spread below the median; this upper quantile tells how common they are.
#: Symbols may mark more than a tenth of a source as junk; the worst repetition is out before, by the base rules.
UPPER = {"symbol_share": 0.8, "repeat_line_share": 0.9, "repeat_word_share": 0.9}
#: How far the usual range reaches above the median, in distances between the median and an outer quantile.
FENCE = 6.0
#: Quantiles are right to about one part in so many.
PRECISION = 100
#: A group of so many documents counts as much as its language does, and a language of this size as much as the table.
EVEN_GROUP = 100


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS.encode())] = True
    capital = np.zeros(256, bool)
    capital[65:91] = True
    for batch in W.pieces(batches, "text"):
        key, lang, source, text = batch.columns
        data, offsets = W.text_bytes(text)
        words = W.find_words(data, offsets)
        rows = len(text)
        gram, first = W.shingles(words, 3)
        own = W.mix(gram ^ W.mix(words.row[first].astype(np.uint64) + np.uint64(1)))
        order = np.argsort(own)
        same = own[order[1:]] == own[order[:-1]]
        again = first[order[np.append(same, False) | np.append(False, same)]] if len(order) else first
        repeated = np.zeros(len(words.row), bool)
        for i in range(3):
            repeated[again + i] = True
        lines = [[x for x in t.split("\n") if x.strip(" \t\r\v\f")] if t else [] for t in text.to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [key, lang, source] + [pa.array(x, pa.int64()) for x in (
                np.bincount(words.row, minlength=rows),
                W.sums(~W.WHITE[data] & ((data & 0xC0) != 0x80), offsets),
                W.sums(symbol[data], offsets),
                [len(x) for x in lines],
                [len(x) - len(set(x)) for x in lines],
                np.bincount(words.row[repeated], minlength=rows),
                W.sums(capital[data], offsets))],
            ["doc_id", "lang", "source", *COUNTS])


def quality_counts(docs: DataFrame) -> DataFrame:
    """Counts over each whole text: words, symbols, repeated lines and repeated three-word runs.

    Null and empty texts count zero everywhere. Other columns are left out.
    """
    ship_package(docs.sparkSession)
    kinds = {f.name: f.dataType.simpleString() for f in docs.schema}
    schema = ", ".join([f"doc_id {kinds['doc_id']}", "lang string", "source string", *(f"{c} bigint" for c in COUNTS)])
    return docs.select("doc_id", F.col("lang").cast("string"), F.col("source").cast("string"), "text").mapInArrow(
        _counted, schema)


def base_failed() -> Column:
    """Too few words, or over half of them in three-word runs that the text repeats."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def quantile_sketches(rows: DataFrame, names: list[str], by: list[str]) -> DataFrame:
    """How many values of each signal fall into each bucket, per group; values up to zero share one bucket."""
    bucket = F.array(*(F.struct(F.lit(s).alias("signal"), F.when(F.col(s) > 0, F.ceil(F.log(F.col(s)) * PRECISION)).alias("bucket")) for s in names))
    return rows.select(*by, F.explode(bucket).alias("b")).groupBy(*by, "b.signal", "b.bucket").agg(F.count("*").alias("n"))


def quantiles(sketches: DataFrame, names: list[str], by: list[str]) -> DataFrame:
    """Merge sketches into one per group of ``by``; give n and the low, mid and high quantile of every signal."""
    group = Window.partitionBy(*by, "signal")
    merged = sketches.groupBy(*by, "signal", "bucket").agg(F.sum("n").alias("n"))
    ranked = merged.withColumns({"total": F.sum("n").over(group), "upto": F.sum("n").over(group.orderBy(F.col("bucket").asc_nulls_first()))})
    value = F.coalesce(F.exp((F.col("bucket") - 0.5) / PRECISION), F.lit(0.0))
    return ranked.groupBy(*by).agg(F.max("total").alias("n"), *(
        F.min(F.when((F.col("signal") == s) & (F.col("upto") >= q * F.col("total")), value)).alias(f"{s}_{part}")
        for s in names for part, q in (("low", 0.1), ("mid", 0.5), ("high", UPPER.get(s, 0.9)))))


def thresholds(signals: DataFrame, fence: float = FENCE, even: int = EVEN_GROUP) -> DataFrame:
    """Highest usual value of every signal per language and source, from quantile sketches that merge.

    One row per (lang, source), null values included, with ``<signal>_high``: the
    median plus ``fence`` times the distance between the median and the nearer of
    the outer deciles, so that a tenth or more of junk doesn't stretch the range.
    For the signals in ``UPPER`` it is the distance to their upper quantile.
    """
    names = list(SIGNALS)
    sketches = materialize(quantile_sketches(signals, names, ["lang", "source"]), "quality-sketches")
    by_source, by_lang = quantiles(sketches, names, ["lang", "source"]), quantiles(sketches, names, ["lang"])
    joined = (by_source.alias("own").join(by_lang.alias("lang"), F.col("own.lang").eqNullSafe(F.col("lang.lang")))
              .join(quantiles(sketches, names, []).alias("table")))

    def blended(signal: str, part: str) -> Column:
        own, lang, table = (F.col(f"{x}.{signal}_{part}") for x in ("own", "lang", "table"))
        return mixed(F.col("own.n"), own, mixed(F.col("lang.n"), lang, table))

    def mixed(n: Column, own: Column, wider: Column) -> Column:
        # By the square of the size, so that a large group is judged almost by itself.
        trust = 1 / (1 + F.pow(even / n, F.lit(2.0)))
        return trust * own + (1 - trust) * wider

    ranges = []
    for s in names:
        low, mid, high = (blended(s, part) for part in ("low", "mid", "high"))
        spread = high - mid if s in UPPER else F.least(mid - low, high - mid)
        reach = F.greatest(fence * spread, F.lit(SIGNALS[s][1]))
        ranges.append((mid + reach).alias(f"{s}_high"))
    return joined.select("own.lang", "own.source", *ranges)


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """One row per document: its counts, whether the base rules reject it, and whether it is kept.

    ``docs`` needs doc_id, text, lang and source; further columns are ignored.
    Documents that fail the base rules don't shape the thresholds. An empty or
    null text has no words and fails. Repeated rows each get their own verdict.
    """
    counts = quality_counts(docs).withColumn("base_failed", base_failed())
    counts = materialize(counts, "quality-counts").withColumns(
        {s: F.coalesce(F.try_divide(*(F.col(x) for x in rule.split(" / "))), F.lit(0.0))
         for s, (rule, _) in SIGNALS.items()})
    usual = thresholds(counts.where(~F.col("base_failed")))
    inside = F.lit(True)
    for s in SIGNALS:
        inside &= F.col(s) <= F.col(f"u.{s}_high")
    return (counts.alias("c")
            .join(usual.alias("u"), F.col("c.lang").eqNullSafe(F.col("u.lang"))
                  & F.col("c.source").eqNullSafe(F.col("u.source")), "left")
            .select("c.doc_id", *COUNTS, "base_failed", *SIGNALS,
                    (~F.col("base_failed") & F.coalesce(inside, F.lit(True))).alias("kept")))
