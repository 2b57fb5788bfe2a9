"""Promise dates of each line: load-based, buffer-based and final.

``fol_duedate = as_of + floor(max_load/1440 + max_fol/1440
+ residual_buffer * production_buffer + 1)`` days; ``buffer_duedate = as_of +
floor(procurement_buffer + production_buffer)`` days; the final ``due_date`` is
the latest of the customer date and the two computed dates, each first taken
as its maximum over the line's rows. Columns named in ``by`` are carried along and
tell apart runs computed together, such as several queue orders.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import add_whole_days
from .lines import line_ctes
from .queue import SUPPLIED

FOL_DATE_COLUMNS = ("order_id", "item_id", "cr_duedate", "seq", "residual_buffer", "procurement_buffer",
                    "production_buffer", "ccr_code_with_max_fol", "fol_duedate")
BUFFER_DATE_COLUMNS = FOL_DATE_COLUMNS + ("buffer_duedate",)
DUE_DATE_COLUMNS = BUFFER_DATE_COLUMNS + ("due_date",)


def attach_item_buffers(top_lines: DataFrame, item_plant_buffers: DataFrame) -> DataFrame:
    """Left join buffers on plant and item; each matching buffer row gives a row."""
    buffers = item_plant_buffers.select(
        F.col("org_code").alias("_org"), F.col("item_number").alias("_item"),
        "procurement_buffer", "production_buffer")
    return (top_lines.join(buffers, (top_lines["plant_code"] == buffers["_org"])
                           & (top_lines["item_id"] == buffers["_item"]), "left")
            .drop("_org", "_item"))


def fol_due_date(top_lines: DataFrame, item_plant_buffers: DataFrame, as_of: dt.date, by: tuple[str, ...] = ()) -> DataFrame:
    """Load-based promise date per line and buffer row."""
    days = (F.col("max_orderload_on_ccr") / 1440.0 + F.col("max_fol_on_ccr") / 1440.0
            + F.col("residual_buffer") * F.col("production_buffer") + 1.0)
    return (attach_item_buffers(top_lines, item_plant_buffers)
            .withColumn("fol_duedate", add_whole_days(as_of, days))
            .select(*by, *FOL_DATE_COLUMNS))


def buffer_due_date(fol_dates: DataFrame, as_of: dt.date, by: tuple[str, ...] = ()) -> DataFrame:
    """Adds the buffer-based promise date; no extra day."""
    days = F.col("procurement_buffer") + F.col("production_buffer")
    return fol_dates.withColumn("buffer_duedate", add_whole_days(as_of, days)).select(*by, *BUFFER_DATE_COLUMNS)


def final_due_date(buffer_dates: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Adds ``due_date``: latest of the three candidates, each maximised per line.

    ``greatest`` skips nulls, so the result is null only when all three are.
    Rows keep their multiplicity.
    """
    line = Window.partitionBy(*by, "order_id", "item_id")
    due = F.greatest(F.max("cr_duedate").over(line), F.max("fol_duedate").over(line),
                     F.max("buffer_duedate").over(line))
    return buffer_dates.withColumn("due_date", due).select(*by, *DUE_DATE_COLUMNS)


def in_report_order(due: DataFrame) -> DataFrame:
    """Sorted by seq (nulls last), order_id, item_id."""
    return due.orderBy(*(F.col(c).asc_nulls_last() for c in ("seq", "order_id", "item_id")))


def one_per_line(due: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Each line once, however many buffer rows it has, with its request date and promise date."""
    return due.groupBy(*by, "order_id", "item_id").agg(F.max("cr_duedate").alias("cr_duedate"), F.max("due_date").alias("due_date"))


def due_date_changes(prior: DataFrame, current: DataFrame) -> DataFrame:
    """How each line's promise date moved between two due-date tables.

    ``change`` is added or removed for a line of only one table, else later, earlier or same by
    the two dates, dated or undated when just the new or just the old one exists.
    """
    before = one_per_line(prior).select("order_id", "item_id", F.col("due_date").alias("prior_due_date"), F.lit(True).alias("_before"))
    now = one_per_line(current).select("order_id", "item_id", "due_date", F.lit(True).alias("_now"))
    old, new = F.col("prior_due_date"), F.col("due_date")
    change = (F.when(F.col("_before").isNull(), "added").when(F.col("_now").isNull(), "removed")
              .when(old.eqNullSafe(new), "same").when(old.isNull(), "dated").when(new.isNull(), "undated")
              .when(new > old, "later").otherwise("earlier"))
    return before.join(now, ["order_id", "item_id"], "full").select(
        "order_id", "item_id", "prior_due_date", "due_date", F.date_diff("due_date", "prior_due_date").cast("long").alias("shift_days"),
        change.alias("change"))


# Reference statements in DuckDB SQL. ``$AS_OF`` stands for the run date as
# ``yyyy-mm-dd`` text.
def _add_days_sql(days: str) -> str:
    return (f"CASE WHEN floor(round({days}, 9)) BETWEEN (DATE '0001-01-01' - DATE '$AS_OF') "
            f"AND (DATE '9999-12-31' - DATE '$AS_OF') "
            f"THEN DATE '$AS_OF' + CAST(floor(round({days}, 9)) AS INTEGER) END")


def date_ctes(bom: bool = True, nulls: str = "propagate", order_by: Sequence[str] = SUPPLIED) -> str:
    fol_days = ("max_orderload_on_ccr / 1440.0 + max_fol_on_ccr / 1440.0 "
                "+ residual_buffer * production_buffer + 1.0")
    return line_ctes(bom, nulls, order_by) + f""",
fol_dates AS (
  SELECT t.order_id, t.item_id, t.cr_duedate, t.seq, t.residual_buffer, b.procurement_buffer,
         b.production_buffer, t.ccr_code_with_max_fol,
         {_add_days_sql(fol_days)} AS fol_duedate
  FROM top_lines t LEFT JOIN c_item_plant_buffers b ON t.plant_code = b.org_code AND t.item_id = b.item_number),
buffer_dates AS (
  SELECT *, {_add_days_sql("procurement_buffer + production_buffer")} AS buffer_duedate FROM fol_dates),
final_dates AS (
  SELECT *, greatest(max(cr_duedate) OVER l, max(fol_duedate) OVER l, max(buffer_duedate) OVER l) AS due_date
  FROM buffer_dates WINDOW l AS (PARTITION BY order_id, item_id))"""


def due_dates_sql(bom: bool = True, nulls: str = "propagate") -> str:
    return (f"WITH {date_ctes(bom, nulls)}\nSELECT {', '.join(DUE_DATE_COLUMNS)} FROM final_dates\n"
            "ORDER BY seq ASC NULLS LAST, order_id ASC NULLS LAST, item_id ASC NULLS LAST")


FOL_DUE_DATE_SQL = f"WITH {date_ctes()}\nSELECT {', '.join(FOL_DATE_COLUMNS)} FROM fol_dates"
BUFFER_DUE_DATE_SQL = f"WITH {date_ctes()}\nSELECT {', '.join(BUFFER_DATE_COLUMNS)} FROM buffer_dates"
DUE_DATES_BOM_SQL = due_dates_sql(bom=True)
DUE_DATES_DIRECT_SQL = due_dates_sql(bom=False)
DUE_DATES_NULLS_ZERO_SQL = due_dates_sql(bom=True, nulls="zero")

DUE_DATE_REPORT_SQL = (
    f"WITH {date_ctes()}\n"
    "SELECT order_id, item_id, strftime(cr_duedate, '%Y-%m-%d') AS cr_duedate, seq, residual_buffer, "
    "procurement_buffer, production_buffer, ccr_code_with_max_fol, "
    "strftime(fol_duedate, '%Y-%m-%d') AS fol_duedate, strftime(buffer_duedate, '%Y-%m-%d') AS buffer_duedate, "
    "strftime(due_date, '%d-%m-%Y') AS due_date FROM final_dates\n"
    "ORDER BY seq ASC NULLS LAST, order_id ASC NULLS LAST, item_id ASC NULLS LAST")

# The earlier run: the sequence exported before, a week earlier.
_PRIOR_CTES = (date_ctes(nulls="zero").replace("FROM sequenced_orders", "FROM prior_sequenced_orders")
               .replace("DATE '$AS_OF'", "(DATE '$AS_OF' - 7)"))
DUE_DATE_CHANGES_SQL = f"""SELECT order_id, item_id, b.due_date AS prior_due_date, n.due_date,
       CAST(n.due_date - b.due_date AS BIGINT) AS shift_days,
       CASE WHEN b.here IS NULL THEN 'added' WHEN n.here IS NULL THEN 'removed'
            WHEN b.due_date IS NULL AND n.due_date IS NULL THEN 'same'
            WHEN b.due_date IS NULL THEN 'dated' WHEN n.due_date IS NULL THEN 'undated'
            WHEN n.due_date > b.due_date THEN 'later' WHEN n.due_date < b.due_date THEN 'earlier' ELSE 'same' END AS change
FROM (WITH {_PRIOR_CTES} SELECT DISTINCT order_id, item_id, due_date, 1 AS here FROM final_dates) b
FULL JOIN (WITH {date_ctes(nulls="zero")} SELECT DISTINCT order_id, item_id, due_date, 1 AS here FROM final_dates) n
USING (order_id, item_id)"""
