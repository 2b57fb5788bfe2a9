"""Numeric expressions: NaN handling and the text shapes of integers and decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_SHAPE = r"^[+-]?[0-9]+$"
DECIMAL_SHAPE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def nan_to_null(col: Column | str) -> Column:
    """A double with NaN turned into null, so it never wins max or greatest."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)


def is_integer_text(col: Column) -> Column:
    """Optionally signed digits that fit in 64 bits."""
    return col.rlike(INTEGER_SHAPE) & col.try_cast("bigint").isNotNull()


def is_decimal_text(col: Column) -> Column:
    """Signed decimal, optional exponent; no suffix, infinity or nan."""
    return col.rlike(DECIMAL_SHAPE)
