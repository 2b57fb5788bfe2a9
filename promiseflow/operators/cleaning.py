"""Cleaning projections applied to every table before any join.

Text is trimmed of surrounding Unicode white space, then the tokens ``''``,
``nan``, ``NaN``, ``None`` and ``NaT`` become null (case-sensitive, case kept).
Double NaN becomes null. Text columns whose name contains ``date`` or
``timestamp`` are read as day-first dates. No row is dropped: each function is
one projection that Catalyst fuses into the scan's codegen stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import parse_request_date
from ..functions.numeric import nan_to_null
from ..functions.text import clean_text


def is_date_name(name: str) -> bool:
    return "date" in name or "timestamp" in name


def clean_frame(df: DataFrame, parse_dates: bool = True) -> DataFrame:
    """Clean every column of one table by its type and name."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = parse_request_date(c) if parse_dates and is_date_name(f.name) else clean_text(c)
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = nan_to_null(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def clean_tables(tables: dict[str, DataFrame], parse_dates: bool = True) -> dict[str, DataFrame]:
    """Clean each table of a catalog; row counts are unchanged."""
    return {name: clean_frame(df, parse_dates) for name, df in tables.items()}


def clean_sequenced_orders(sequenced_orders: DataFrame) -> DataFrame:
    """Sequenced lines with trimmed codes, real nulls and parsed request dates."""
    return clean_frame(sequenced_orders).select("order_id", "item_id", "cr_duedate", "seq", "plant_id")


# Reference statement of the cleaning rule for one text column, in DuckDB SQL.
# ``{c}`` is the column. The character list is the Unicode White_Space set.
TRIM_SQL = ("trim({c}, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)"
            "||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)"
            "||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))")
CLEAN_TEXT_SQL = ("(CASE WHEN " + TRIM_SQL + " IN ('', 'nan', 'NaN', 'None', 'NaT') THEN NULL ELSE "
                  + TRIM_SQL + " END)")
PARSE_DATE_SQL = (
    "(CASE WHEN regexp_matches({t}, '^\\d{{1,2}}-\\d{{1,2}}-\\d{{4}}$') "
    "OR regexp_matches({t}, '^\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}$') "
    "OR regexp_matches({t}, '^\\d{{1,2}}\\.\\d{{1,2}}\\.\\d{{4}}$') "
    "THEN try_cast(split_part(regexp_replace({t}, '[/.]', '-', 'g'), '-', 3) || '-' "
    "|| lpad(split_part(regexp_replace({t}, '[/.]', '-', 'g'), '-', 2), 2, '0') || '-' "
    "|| lpad(split_part(regexp_replace({t}, '[/.]', '-', 'g'), '-', 1), 2, '0') AS DATE) "
    "WHEN regexp_matches({t}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') THEN try_cast({t} AS DATE) "
    "WHEN regexp_matches({t}, '^\\d{{8}}$') THEN try_cast(substr({t}, 1, 4) || '-' || substr({t}, 5, 2) "
    "|| '-' || substr({t}, 7, 2) AS DATE) END)")


def clean_text_sql(column: str) -> str:
    return CLEAN_TEXT_SQL.format(c=column)


def parse_date_sql(column: str) -> str:
    return PARSE_DATE_SQL.format(t=clean_text_sql(column))


def _nan_sql(column: str) -> str:
    return f"(CASE WHEN isnan({column}) THEN NULL ELSE {column} END)"


def clean_view_sql(table: str, columns: list[tuple[str, str]], parse_dates: bool = True) -> str:
    """DuckDB ``SELECT`` cleaning one raw table; columns are (name, kind)."""
    parts = []
    for name, kind in columns:
        if kind == "string":
            expr = parse_date_sql(name) if parse_dates and is_date_name(name) else clean_text_sql(name)
        elif kind == "double":
            expr = _nan_sql(name)
        else:
            expr = name
        parts.append(f"{expr} AS {name}")
    return f"SELECT {', '.join(parts)} FROM {table}"


def _sql_kind(dtype) -> str:
    if isinstance(dtype, T.StringType):
        return "string"
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return "double"
    return "other"


def cleaned_table_ctes() -> str:
    """DuckDB CTEs ``c_<table>``: each raw table view cleaned by the rules above."""
    from ..schemas import SCHEMAS
    parts = []
    for table, schema in SCHEMAS.items():
        cols = [(f.name, _sql_kind(f.dataType)) for f in schema.fields]
        parts.append(f"c_{table} AS ({clean_view_sql(table, cols)})")
    return ",\n".join(parts)


CLEANED_TABLES_CTES = cleaned_table_ctes()

CLEAN_SEQUENCED_ORDERS_SQL = (
    "WITH " + CLEANED_TABLES_CTES
    + "\nSELECT order_id, item_id, cr_duedate, seq, plant_id FROM c_sequenced_orders")
