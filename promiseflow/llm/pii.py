"""Personal data in texts: patterns propose, checksums confirm, context scores.

Everything is a DataFrame expression. A pattern's matches come with their gaps
(the text split by the same pattern), whose lengths add up to each match's
place in code points. All patterns run in time linear in the text: repeated
groups are possessive, and a run of characters is tried from its start only.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Kind(NamedTuple):
    """One kind of personal data."""

    name: str
    pattern: str     # Java regular expression that proposes spans
    hint: str        # cheap pattern without which a text can't hold the kind
    score: float     # trust in a confirmed span without context
    context: str     # words that speak for the kind when they stand nearby
    required: float  # spans below this score are dropped


#: Reported in this order where spans start together. The first four keep every confirmed span.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@",
         0.9, "mail|contact|write", 0.0),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]", 0.7, "ip|host|server|address", 0.0),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", r"[0-9][\x20-]?[0-9]", 0.7, "card|visa|credit|pay", 0.0),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", 0.7, "phone|tel|call|mobile|fax", 0.0),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
         r"[A-Z]{2}[0-9]{2}", 0.9, "iban|account|bank", 0.5),
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", r"[0-9]-[0-9]{2}-[0-9]",
         0.3, "ssn|social|security|tax", 0.5),
)
BASE = ("email", "ip", "card", "phone")
#: Code points of the blocks that a text is cut into, so that looking around a span doesn't read the whole text.
BLOCK = 256
#: Code points before and after a span in which context words count, and what they add to the score.
CONTEXT_CHARS, CONTEXT_SCORE = 40, 0.3


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    numbers = F.transform(F.split(F.reverse(digits), ""), lambda d: d.cast("int"))
    doubled = F.transform(numbers, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))) % 10 == 0


def mod97(code: Column) -> Column:
    """Whether an account number, country code first, leaves 1 when divided by 97."""
    moved = F.concat(F.substring(code, 5, 64), F.substring(code, 1, 4))
    return F.aggregate(F.split(moved, ""), F.lit(0), lambda a, c: F.when(
        c.rlike("[0-9]"), (a * 10 + c.cast("int")) % 97).when(
        c.rlike("[A-Z]"), (a * 100 + F.ascii(c) - 55) % 97).otherwise(a)) == 1


def confirmed(kind: str, found: Column) -> Column:
    """Whether a proposed span passes the checks of its kind."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(found, r"\."), lambda p: F.length(F.ltrim(p, F.lit("0"))).between(0, 3)
                        & (F.right(p, F.lit(3)).cast("int") <= 255))
    if kind == "card":
        return F.length(digits).between(14, 19) & luhn(digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    if kind == "iban":
        code = F.replace(found, F.lit(" "))
        return F.length(code).between(15, 34) & mod97(code)
    return F.lit(True)


def _cut(blocks: Column, start: Column, size: Column) -> Column:
    """Up to ``BLOCK`` code points of a text from ``start`` (from 0), given its blocks."""
    first = F.floor(start / BLOCK).cast("int")
    two = F.concat(F.coalesce(F.get(blocks, first), F.lit("")), F.coalesce(F.get(blocks, first + 1), F.lit("")))
    return F.substring(two, start - first * BLOCK + 1, size)


def _spans(text: Column, rank: int, kind: Kind) -> Column:
    """Confirmed spans of one kind as an array of (start, rank, end, kind, score)."""
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    gaps = F.split(text, kind.pattern, -1)
    zero = F.struct(F.lit(0).alias("at"), F.array().cast(
        "array<struct<start:int,rank:int,end:int,kind:string,score:double>>").alias("spans"))

    def add(done: Column, pair: Column, blocks: Column) -> Column:
        start = done["at"] + F.length(pair["gap"])
        end = start + F.length(pair["found"])
        low = F.greatest(start - CONTEXT_CHARS, F.lit(0))
        near = F.lower(F.concat_ws(" ", _cut(blocks, low, start - low), _cut(blocks, end, F.lit(CONTEXT_CHARS))))
        score = kind.score + F.when(near.rlike(rf"\b(?:{kind.context})"), CONTEXT_SCORE).otherwise(0.0)
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                        F.lit(kind.name).alias("kind"), F.least(score, F.lit(1.0)).alias("score"))
        keep = confirmed(kind.name, pair["found"]) & (score >= kind.required)
        return F.struct(end.alias("at"), F.when(keep, F.array_append(done["spans"], span)).otherwise(
            done["spans"]).alias("spans"))

    pairs = F.zip_with(F.slice(gaps, 1, F.size(found)), found,
                       lambda g, m: F.struct(g.alias("gap"), m.alias("found")))
    # As the only element of an array, the blocks are cut once a text, not once a span.
    blocks = F.array(F.regexp_extract_all(text, F.lit(rf"(?s).{{1,{BLOCK}}}"), F.lit(0)))
    spans = F.transform(blocks, lambda b: F.aggregate(pairs, zero, lambda done, pair: add(done, pair, b), lambda done: done["spans"]))
    return F.when(text.rlike(kind.hint), spans[0]).otherwise(zero["spans"])


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``pii``: the personal data of each whole text, ordered by start, then kind.

    Each span has start, rank, end (code points, end exclusive), kind and score.
    Spans of different kinds may overlap; those of one kind never do. A null or
    empty text has none. All rows and other columns stay; a column named ``pii``
    is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumn("pii", F.array_sort(F.concat(*(_spans(whole, i, k) for i, k in enumerate(KINDS)))))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
