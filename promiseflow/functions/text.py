"""Text cleaning expressions: white-space trimming, null tokens, header names.

All are built-in Column expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property, in code point order:
# U+0009..U+000D, U+0020, U+0085, U+00A0, U+1680, U+2000..U+200A, U+2028,
# U+2029, U+202F, U+205F, U+3000.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Text values that stand for a missing value in the exports (case-sensitive).
NULL_TOKENS = ("", "nan", "NaN", "None", "NaT")

# Missing-value tokens of a delimited-text reader: a whole field equal to one
# of these is read as null.
CSV_NULL_TOKENS = (
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null", "None",
    "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)


def trim_ws(col: Column | str) -> Column:
    """Remove surrounding Unicode white space (tabs and no-break spaces too)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c, F.lit(WHITESPACE))


def null_tokens(col: Column | str, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """Null for values equal to one of the tokens, else the value."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~c.isin(*tokens), c)


def clean_text(col: Column | str) -> Column:
    """Trim, then turn null tokens into nulls."""
    return null_tokens(trim_ws(col))


def is_null_token(col: Column | str) -> Column:
    """True for a non-null value that is a null token after trimming."""
    return trim_ws(col).isin(*NULL_TOKENS)


_PY_WS = re.compile(f"[{re.escape(WHITESPACE)}]+")


def standard_name(name: str) -> str:
    """Normalise a column header.

    Strip surrounding white space, lower-case, turn each space and each hyphen
    into an underscore, then delete line breaks.
    """
    out = name.strip(WHITESPACE).lower().replace(" ", "_").replace("-", "_")
    return out.replace("\r", "").replace("\n", "")


def standard_name_of(header: Column) -> Column:
    """``standard_name`` for headers in a column."""
    return F.regexp_replace(F.translate(F.lower(trim_ws(header)), " -", "__"), "[\r\n]", "")
