"""Column profiles of the exported tables: trimming, null tokens, numeric shapes.

Each profile is one global aggregation per table: every column's counters are
computed in a single scan with partial aggregation, then unpivoted with
``stack`` into one row per column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import parse_request_date
from ..functions.numeric import is_decimal_text, is_integer_text
from ..functions.text import clean_text, is_null_token, standard_name, trim_ws
from ..schemas import REQUIRED_COLUMNS
from .cleaning import clean_frame, is_date_name


def _string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def _per_column(table: str, df: DataFrame, columns: list[str], measures: dict[str, callable],
                types: dict[str, str]) -> DataFrame | None:
    if not columns:
        return None
    aggs = []
    for i, c in enumerate(columns):
        for name, fn in measures.items():
            aggs.append(fn(F.col(c)).alias(f"m{i}_{name}"))
    row = df.agg(*aggs)
    names = list(measures)
    pieces = ", ".join(
        f"'{c}', " + ", ".join(f"m{i}_{n}" for n in names) for i, c in enumerate(columns))
    out_cols = ", ".join(["column_name"] + names)
    stacked = row.select(F.expr(f"stack({len(columns)}, {pieces}) AS ({out_cols})"))
    return stacked.select(F.lit(table).alias("table_name"), "column_name",
                          *[F.col(n).cast(types[n]).alias(n) for n in names])


def _union(parts: list[DataFrame | None]) -> DataFrame:
    return reduce(DataFrame.unionByName, [p for p in parts if p is not None])


def trim_text_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Per text column: non-null values and values changed by trimming."""
    measures = {"non_null": lambda c: F.count(c),
                "changed": lambda c: F.count(F.when(c != trim_ws(c), 1))}
    types = {"non_null": "bigint", "changed": "bigint"}
    return _union([_per_column(t, df, _string_columns(df), measures, types) for t, df in tables.items()])


def null_token_normalize(tables: dict[str, DataFrame]) -> DataFrame:
    """Per text column: values already null and values that are null tokens."""
    measures = {"nulls": lambda c: F.count(F.when(c.isNull(), 1)),
                "tokens": lambda c: F.count(F.when(is_null_token(c), 1))}
    types = {"nulls": "bigint", "tokens": "bigint"}
    return _union([_per_column(t, df, _string_columns(df), measures, types) for t, df in tables.items()])


def clean_tables_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, columns and null cells of every table after cleaning (dates left as text)."""
    parts = []
    for table, df in tables.items():
        cleaned = clean_frame(df, parse_dates=False)
        nulls = reduce(lambda a, b: a + b,
                       [F.count(F.when(F.col(c).isNull(), 1)) for c in cleaned.columns])
        parts.append(cleaned.agg(F.count(F.lit(1)).alias("rows"), nulls.alias("null_cells"))
                     .select(F.lit(table).alias("table_name"), "rows",
                             F.lit(len(cleaned.columns)).cast("bigint").alias("columns"),
                             F.col("null_cells").cast("bigint").alias("null_cells")))
    return _union(parts)


def parse_day_first_dates(sequenced_orders: DataFrame) -> DataFrame:
    """Each distinct trimmed request-date text, its parsed date and its row count."""
    raw = trim_ws("cr_duedate")
    return (sequenced_orders.where(F.col("cr_duedate").isNotNull())
            .groupBy(raw.alias("raw_text")).agg(F.count(F.lit(1)).alias("rows"))
            .select("raw_text", parse_request_date("raw_text").alias("parsed"), "rows"))


def infer_numeric_columns(text_tables: dict[str, DataFrame]) -> DataFrame:
    """Infer bigint, double or string for each non-date column of all-text tables."""
    def inferred(n: Column, ints: Column, decs: Column) -> Column:
        return (F.when((n > 0) & (ints == n), "bigint").when((n > 0) & (decs == n), "double")
                .otherwise("string"))

    parts = []
    for table, df in text_tables.items():
        cols = [c for c in df.columns if not is_date_name(c)]
        if not cols:
            continue
        measures = {
            "n": lambda c: F.count(clean_text(c)),
            "ints": lambda c: F.count(F.when(is_integer_text(clean_text(c)), 1)),
            "decs": lambda c: F.count(F.when(is_decimal_text(clean_text(c)), 1)),
        }
        types = {"n": "bigint", "ints": "bigint", "decs": "bigint"}
        counts = _per_column(table, df, cols, measures, types)
        parts.append(counts.select("table_name", "column_name",
                                   inferred(F.col("n"), F.col("ints"), F.col("decs")).alias("inferred")))
    return _union(parts)


def column_name_report(spark: SparkSession, headers: dict[str, list[str]]) -> DataFrame:
    """(table, original header, standard name) for every header of every table."""
    rows = [(t, h, standard_name(h)) for t, hs in headers.items() for h in hs]
    return spark.createDataFrame(rows, "table_name string, original_name string, standard_name string")


def required_columns_check(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """(table, required column, present) after header standardisation."""
    rows = []
    for table, required in REQUIRED_COLUMNS.items():
        present = {standard_name(c) for c in tables[table].columns} if table in tables else set()
        rows.extend((table, c, c in present) for c in required)
    return spark.createDataFrame(rows, "table_name string, column_name string, present boolean")


# Reference statements in DuckDB SQL over the raw tables.
def _profile_sql(kind: str) -> str:
    from ..schemas import SCHEMAS
    from .cleaning import TRIM_SQL
    parts = []
    for table, schema in SCHEMAS.items():
        for f in schema.fields:
            if not isinstance(f.dataType, T.StringType):
                continue
            c = f.name
            trimmed = TRIM_SQL.format(c=c)
            if kind == "trim":
                parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, count({c}) AS non_null, "
                             f"count(*) FILTER (WHERE {c} <> {trimmed}) AS changed FROM {table}")
            else:
                parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
                             f"count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
                             f"count(*) FILTER (WHERE {trimmed} IN ('', 'nan', 'NaN', 'None', 'NaT')) AS tokens "
                             f"FROM {table}")
    return "\nUNION ALL\n".join(parts)


def _clean_report_sql() -> str:
    from ..schemas import SCHEMAS
    from .cleaning import _sql_kind, clean_view_sql
    parts = []
    for table, schema in SCHEMAS.items():
        cols = [(f.name, _sql_kind(f.dataType)) for f in schema.fields]
        nulls = " + ".join(f"count(*) FILTER (WHERE {f.name} IS NULL)" for f in schema.fields)
        parts.append(f"SELECT '{table}' AS table_name, count(*) AS rows, {len(cols)} AS columns, "
                     f"{nulls} AS null_cells FROM ({clean_view_sql(table, cols, parse_dates=False)})")
    return "\nUNION ALL\n".join(parts)


CLEAN_TABLES_REPORT_SQL = _clean_report_sql()
TRIM_TEXT_COLUMNS_SQL = _profile_sql("trim")
NULL_TOKEN_NORMALIZE_SQL = _profile_sql("tokens")


def _parse_dates_sql() -> str:
    from .cleaning import PARSE_DATE_SQL, TRIM_SQL
    tokens_null = "(CASE WHEN raw_text IN ('', 'nan', 'NaN', 'None', 'NaT') THEN NULL ELSE raw_text END)"
    parsed = PARSE_DATE_SQL.format(t=tokens_null)
    trimmed = TRIM_SQL.format(c="cr_duedate")
    return (f"SELECT raw_text, {parsed} AS parsed, rows FROM (SELECT {trimmed} AS raw_text, count(*) AS rows "
            "FROM sequenced_orders WHERE cr_duedate IS NOT NULL GROUP BY 1)")


PARSE_DAY_FIRST_DATES_SQL = _parse_dates_sql()
