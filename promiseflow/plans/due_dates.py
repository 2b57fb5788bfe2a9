"""The due-date job: eleven tables in, a promised date per order line out.

Read by declared schema -> clean -> order load (direct or bill-of-materials)
-> running queue per resource -> line maxima and bottleneck -> top residual
buffer -> buffer join -> load-based and buffer-based dates -> final date.
The load rows are written once on the way, for the queue; no table is collected.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from ..operators.cleaning import clean_tables
from ..operators.dates import buffer_due_date, fol_due_date, final_due_date, in_report_order
from ..operators.lines import top_residual_buffer
from ..operators.load import order_load
from ..operators.queue import running_fol, running_fol_by_order
from ..schemas import TABLES
from ..session import configure
from ..sources.tables import read_tables


def load_clean(spark: SparkSession, folder: str, tables: Iterable[str] = TABLES) -> dict[str, DataFrame]:
    """Read the named tables by declared schema and clean them."""
    configure(spark)
    return clean_tables(read_tables(spark, folder, tables))


def fol_rows(t: dict[str, DataFrame], bom: bool = True, nulls: str = "propagate") -> DataFrame:
    """Load rows of the chosen mode with their running queue position."""
    return running_fol(order_load(t, bom), t["fol_data"], nulls=nulls)


def top_lines(t: dict[str, DataFrame], bom: bool = True, nulls: str = "propagate") -> DataFrame:
    return top_residual_buffer(fol_rows(t, bom, nulls))


def fol_dates(t: dict[str, DataFrame], as_of: dt.date, bom: bool = True, nulls: str = "propagate") -> DataFrame:
    return fol_due_date(top_lines(t, bom, nulls), t["item_plant_buffers"], as_of)


def buffer_dates(t: dict[str, DataFrame], as_of: dt.date, bom: bool = True, nulls: str = "propagate") -> DataFrame:
    return buffer_due_date(fol_dates(t, as_of, bom, nulls), as_of)


def promises(t: dict[str, DataFrame], as_of: dt.date, bom: bool = True, nulls: str = "propagate") -> DataFrame:
    """Promise date of every sequenced line."""
    return final_due_date(buffer_dates(t, as_of, bom, nulls))


def due_dates(t: dict[str, DataFrame], as_of: dt.date, bom: bool = True, nulls: str = "propagate") -> DataFrame:
    """Promise date of every sequenced line, sorted by seq (nulls last), order_id, item_id."""
    return in_report_order(promises(t, as_of, bom, nulls))


def promises_from(fol: DataFrame, item_plant_buffers: DataFrame, as_of: dt.date, by: tuple[str, ...] = ()) -> DataFrame:
    """Promise dates from queue rows; columns in ``by`` tell apart runs computed together."""
    dated = buffer_due_date(fol_due_date(top_residual_buffer(fol, by), item_plant_buffers, as_of, by), as_of, by)
    return final_due_date(dated, by)


def promises_by_order(t: dict[str, DataFrame], as_of: dt.date, orders: Mapping[str, Sequence[str]], bom: bool = True,
                      nulls: str = "zero") -> DataFrame:
    """Promise dates under several named queue orders, computed in one pass; ``queue_order`` tells them apart."""
    fol = running_fol_by_order(order_load(t, bom), t["fol_data"], orders, nulls=nulls)
    return promises_from(fol, t["item_plant_buffers"], as_of, ("queue_order",))


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write a result table, replacing earlier output at ``path``.

    The commit protocol publishes files only when the job succeeds, and a
    rerun overwrites whatever a stopped run left, so a rerun always leaves
    exactly one complete output.
    """
    df.write.mode("overwrite").format(fmt).save(path)
    return path
