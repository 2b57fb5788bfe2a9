"""Per-line summaries of the queue: maxima, bottleneck and top residual buffer.

A line is ``(order_id, item_id)``. Lines are small (their resources times
batches), so one hash partitioning by the line key serves every step, and all
window functions share one partitioning and ordering so Spark sorts once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .queue import SUPPLIED, fol_ctes

LINE = ("order_id", "item_id")

PROFILE_COLUMNS = ("order_id", "item_id", "cr_duedate", "seq", "plant_code", "ccr_id", "ccr_code",
                   "residual_buffer", "orderload_on_ccr", "fol_in_days", "fol_on_ccr",
                   "max_orderload_on_ccr", "max_fol_on_ccr", "ccr_code_with_max_fol")

TOP_COLUMNS = ("order_id", "item_id", "cr_duedate", "seq", "plant_code", "residual_buffer",
               "max_orderload_on_ccr", "max_fol_on_ccr", "ccr_code_with_max_fol")


def _has_line() -> Column:
    return F.col("order_id").isNotNull() & F.col("item_id").isNotNull()


def _bottleneck_key() -> Column:
    """Orders a line's rows: deepest queue first, then lowest seq, then lowest ccr_id."""
    fol = F.col("fol_on_ccr")
    return F.struct(fol.isNull().alias("k0"), F.coalesce(-fol, F.lit(0.0)).alias("k1"),
                    F.col("seq").isNull().alias("k2"), F.coalesce(F.col("seq"), F.lit(0)).alias("k3"),
                    F.col("ccr_id").isNull().alias("k4"), F.coalesce(F.col("ccr_id"), F.lit(0)).alias("k5"),
                    F.col("ccr_code").alias("code"))


def _bottleneck(agg: Column, max_fol: Column) -> Column:
    return F.when(max_fol.isNotNull(), agg.getField("code"))


def line_maxima(fol_rows: DataFrame) -> DataFrame:
    """Largest load and largest queue position per line (nulls skipped)."""
    return (fol_rows.where(_has_line()).groupBy(*LINE)
            .agg(F.max("orderload_on_ccr").alias("max_orderload_on_ccr"),
                 F.max("fol_on_ccr").alias("max_fol_on_ccr")))


def bottleneck_ccr(fol_rows: DataFrame) -> DataFrame:
    """Resource code of each line's deepest queue; null when every FOL is null."""
    return (fol_rows.where(_has_line()).groupBy(*LINE)
            .agg(F.min(_bottleneck_key()).alias("_b"), F.max("fol_on_ccr").alias("_m"))
            .select(*LINE, _bottleneck(F.col("_b"), F.col("_m")).alias("ccr_code_with_max_fol")))


def _with_line_summary(fol_rows: DataFrame, order: list[Column], by: tuple[str, ...] = ()) -> DataFrame:
    w = Window.partitionBy(*by, *LINE).orderBy(*order)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    max_fol = F.max("fol_on_ccr").over(whole)
    return (fol_rows
            .withColumn("max_orderload_on_ccr", F.max("orderload_on_ccr").over(whole))
            .withColumn("max_fol_on_ccr", max_fol)
            .withColumn("ccr_code_with_max_fol", _bottleneck(F.min(_bottleneck_key()).over(whole), max_fol))
            .withColumn("_rn", F.row_number().over(w)))


def _residual_order() -> list[Column]:
    return [F.col("residual_buffer").desc_nulls_last(), F.col("seq").asc_nulls_last(),
            F.col("ccr_id").asc_nulls_last()]


def fol_profile(fol_rows: DataFrame) -> DataFrame:
    """Every queue row with its line's maxima and bottleneck attached."""
    keyed = _with_line_summary(fol_rows.where(_has_line()), _residual_order()).drop("_rn")
    unkeyed = (fol_rows.where(~_has_line())
               .withColumn("max_orderload_on_ccr", F.lit(None).cast("double"))
               .withColumn("max_fol_on_ccr", F.lit(None).cast("double"))
               .withColumn("ccr_code_with_max_fol", F.lit(None).cast("string")))
    return keyed.select(*PROFILE_COLUMNS).unionByName(unkeyed.select(*PROFILE_COLUMNS))


def top_residual_buffer(fol_rows: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per line: the row with the largest residual buffer over its resources.

    Ties go to the lowest seq, then the lowest ccr_id. Computed in the same
    window pass as the line maxima and bottleneck. With ``by``, a line has a row
    for each value of these columns, such as the queue orders being compared.
    """
    summary = _with_line_summary(fol_rows.where(_has_line()), _residual_order(), by)
    return summary.where(F.col("_rn") == 1).select(*by, *TOP_COLUMNS)


# Reference statements in DuckDB SQL, over the ``fol`` CTE of the queue statements.
def line_ctes(bom: bool = True, nulls: str = "propagate", order_by: Sequence[str] = SUPPLIED) -> str:
    return fol_ctes(bom, nulls, order_by) + """,
line_summary AS (
  SELECT order_id, item_id, max(orderload_on_ccr) AS max_orderload_on_ccr, max(fol_on_ccr) AS max_fol_on_ccr,
         CASE WHEN max(fol_on_ccr) IS NOT NULL THEN
           first(ccr_code ORDER BY fol_on_ccr DESC NULLS LAST, seq ASC NULLS LAST, ccr_id ASC NULLS LAST)
         END AS ccr_code_with_max_fol
  FROM fol WHERE order_id IS NOT NULL AND item_id IS NOT NULL GROUP BY order_id, item_id),
profile AS (
  SELECT f.*, s.max_orderload_on_ccr, s.max_fol_on_ccr, s.ccr_code_with_max_fol
  FROM fol f LEFT JOIN line_summary s ON f.order_id = s.order_id AND f.item_id = s.item_id),
top_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id, item_id
            ORDER BY residual_buffer DESC NULLS LAST, seq ASC NULLS LAST, ccr_id ASC NULLS LAST) AS r_pos
  FROM profile WHERE order_id IS NOT NULL AND item_id IS NOT NULL),
top_lines AS (SELECT * FROM top_ranked WHERE r_pos = 1)"""


LINE_MAXIMA_SQL = (f"WITH {line_ctes()}\n"
                   "SELECT order_id, item_id, max_orderload_on_ccr, max_fol_on_ccr FROM line_summary")
BOTTLENECK_CCR_SQL = f"WITH {line_ctes()}\nSELECT order_id, item_id, ccr_code_with_max_fol FROM line_summary"
FOL_PROFILE_SQL = f"WITH {line_ctes()}\nSELECT {', '.join(PROFILE_COLUMNS)} FROM profile"
TOP_RESIDUAL_BUFFER_SQL = f"WITH {line_ctes()}\nSELECT {', '.join(TOP_COLUMNS)} FROM top_lines"
