"""Read the order-book tables by declared schema.

A table is read lazily from ``<folder>/<name>.parquet``, its headers are
standardised, its required columns are checked and its declared columns are
cast to the declared types. Column pruning and filters still reach the Parquet
scan because everything after the read is a projection.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import standard_name
from ..schemas import REQUIRED_COLUMNS, SCHEMAS, TABLES, MissingColumnError


class DuplicateColumnError(ValueError):
    """Two headers of one table standardise to the same name."""


def check_headers(headers: list[str], table: str) -> list[str]:
    """Standard names of a table's headers; fail if two collide. Empty headers name no column."""
    seen: dict[str, str] = {}
    names = [standard_name(h) for h in headers]
    for original, new in zip(headers, names):
        if new and new in seen:
            raise DuplicateColumnError(
                f"table {table!r}: columns {seen[new]!r} and {original!r} both standardise to {new!r}")
        seen[new] = original
    return names


def standardize_columns(df: DataFrame, table: str = "table") -> DataFrame:
    """Rename every column to its standard name; fail if two collide."""
    return df.toDF(*check_headers(df.columns, table))


def check_required(df: DataFrame, table: str) -> None:
    """Raise naming the table and column when a required column is absent."""
    present = set(df.columns)
    for column in REQUIRED_COLUMNS.get(table, ()):
        if column not in present:
            raise MissingColumnError(table, column)


def conform(df: DataFrame, table: str) -> DataFrame:
    """Standardise headers, check required columns, cast declared columns.

    Declared columns that are absent and not required are left out; columns
    outside the declared schema are dropped.
    """
    df = standardize_columns(df, table)
    check_required(df, table)
    present = set(df.columns)
    cols = [F.col(f.name).cast(f.dataType).alias(f.name)
            for f in SCHEMAS[table].fields if f.name in present]
    return df.select(*cols)


def read_table(spark: SparkSession, folder: str, table: str, like: str | None = None) -> DataFrame:
    """One order-book table from ``<folder>/<table>.parquet``, by its own schema or that of the table ``like``."""
    return conform(spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet"), like or table)


def read_tables(spark: SparkSession, folder: str, tables: Iterable[str] = TABLES) -> dict[str, DataFrame]:
    """The named tables of a folder, each conformed to its declared schema."""
    return {t: read_table(spark, folder, t) for t in tables}
