"""Running queue depth (FOL) on each resource.

A resource's queue is its load rows in queue order: by default ``seq``, else any
list of SQL expressions over the load rows, then always ``order_id``, ``item_id``
and the load, all ascending with nulls last. The first row of a queue gets the
opening backlog ``fol_in_days * 1440``; every later row adds its own load. Under
``nulls="propagate"`` a missing backlog, or a null load after the first row, voids
that row and every later one; under ``nulls="zero"`` both count as 0.

A window per resource would run each queue in one task, and one resource is on
most routes. So every queue, small or large, is a prefix sum in two levels:

1. The load rows are written once to the shared work folder. About one row in
   ``RANGE_ROWS``, chosen by its hash, splits its queue there: ranges have about
   that many rows each, whatever the keys look like.
2. One aggregate per range totals loads and null counts before any shuffle; a
   running sum over these few rows gives each range's offset.
3. One shuffle by queue and range, and a window per range, finish the sum.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from .. import session

MINUTES_PER_DAY = 1440.0

#: Rows of a queue that one task sums up, on average; more if there were more than ``MOST_RANGES`` ranges.
RANGE_ROWS = 100_000
MOST_RANGES = 2**15

FOL_COLUMNS = ("order_id", "item_id", "cr_duedate", "seq", "plant_code", "ccr_id", "ccr_code",
               "residual_buffer", "orderload_on_ccr", "fol_in_days", "fol_on_ccr")

FROM_ZERO_COLUMNS = ("order_id", "item_id", "cr_duedate", "seq", "plant_code", "ccr_id", "ccr_code",
                     "residual_buffer", "orderload_on_ccr", "fol_on_ccr")

LOAD = "orderload_on_ccr"
SUPPLIED = ("seq",)


def queue_order(order_by: Sequence[str] = SUPPLIED) -> list[Column]:
    """The full queue order: the given SQL expressions, then order, item and load."""
    return [F.expr(e) for e in (*order_by, "order_id", "item_id", LOAD)]


def place(order: list[Column]) -> Column:
    """A row's place in queue order as one comparable value that sorts nulls last."""
    return F.struct(*(part for c in order for part in (c.isNull(), c)))


def split_queues(rows: DataFrame, queue: list[str], order: list[Column], range_rows: int, ranges: int = MOST_RANGES) -> DataFrame:
    """Add ``_range``, which numbers stretches of about ``range_rows`` rows along each queue.

    ``ranges`` is about how many there are in all. The splits of all queues are one sorted list that every
    task holds once; were they joined to the rows, each row would carry a list that grows with its queue.
    """
    at_queue = place([*map(F.col, queue), *order])
    splits = (rows.where(F.pmod(F.xxhash64(*queue, *order), F.lit(range_rows)) == 0)
              .select(F.array_sort(F.collect_set(at_queue))).scalar())
    rows = rows.withColumns({"_place": at_queue, "_range": F.lit(0)})
    # Binary search: how many splits come up to the row's place. With more splits than steps reach, the last range is longer.
    for step in (2**i for i in reversed(range((4 * ranges + 60).bit_length()))):
        passed = F.get(splits, F.col("_range") + (step - 1)) <= F.col("_place")
        rows = rows.withColumn("_range", F.col("_range") + F.when(passed, step).otherwise(0))
    return rows.drop("_place")


def queue_sums(rows: DataFrame, queue: list[str], order: list[Column], *, exclude_first: bool, inclusive: bool,
               range_rows: int | None = None) -> DataFrame:
    """Prefix sums of the load along each queue, as ``_qsum``, and of its nulls, as ``_qnulls``.

    ``inclusive`` counts rows up to and including the current one, otherwise
    only earlier rows. ``exclude_first`` leaves out the queue's first row.
    """
    written = Observation()
    rows = session.materialize(rows.observe(written, F.count(F.lit(1)).alias("rows")), "load-rows")
    range_rows = range_rows or max(RANGE_ROWS, written.get["rows"] // MOST_RANGES)
    ranged = split_queues(rows, queue, order, range_rows, written.get["rows"] // range_rows)
    load, missing = F.col(LOAD), F.col(LOAD).isNull().cast("long")
    totals = ranged.groupBy(*queue, "_range").agg(
        F.sum(load).alias("_sum"), F.sum(missing).alias("_nulls"), F.min(F.struct(place(order).alias("_key"), LOAD)).alias("_first"))
    along = Window.partitionBy(*queue).orderBy("_range")
    before = along.rowsBetween(Window.unboundedPreceding, -1)
    first = F.first(f"_first.{LOAD}").over(before)
    sum_before, nulls_before = F.coalesce(F.sum("_sum").over(before), F.lit(0.0)), F.coalesce(F.sum("_nulls").over(before), F.lit(0))
    begins = F.row_number().over(along) == 1
    if exclude_first:
        sum_before -= F.coalesce(first, F.lit(0.0))
        nulls_before -= F.when(~begins & first.isNull(), 1).otherwise(0)
    # One row per range.
    offsets = totals.select(*queue, "_range", begins.alias("_begins"), sum_before.alias("_sum_before"),
                            nulls_before.alias("_nulls_before"))
    within = Window.partitionBy(*queue, "_range").orderBy(*(c.asc_nulls_last() for c in order))
    frame = within.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    counts = ~(F.col("_begins") & (F.row_number().over(within) == 1)) if exclude_first else F.lit(True)
    return (ranged.join(F.broadcast(offsets), [*queue, "_range"], "left")
            .withColumn("_counts", counts)
            .withColumn("_qsum", F.col("_sum_before") + F.coalesce(F.sum(F.when(F.col("_counts"), load)).over(frame), F.lit(0.0)))
            .withColumn("_qnulls", F.col("_nulls_before") + F.coalesce(F.sum(F.when(F.col("_counts"), missing)).over(frame), F.lit(0))))


def _depth(nulls: str) -> Column:
    """Queue depth in minutes from the opening backlog and the sums along the queue."""
    opening = F.col("fol_in_days") * F.lit(MINUTES_PER_DAY)
    if nulls == "propagate":
        return F.when(F.col("_qnulls") == 0, opening + F.col("_qsum"))
    if nulls == "zero":
        return F.coalesce(opening, F.lit(0.0)) + F.col("_qsum")
    raise ValueError(f"unknown null policy {nulls!r}")


def running_fol(load_rows: DataFrame, fol_data: DataFrame, *, nulls: str = "propagate", order_by: Sequence[str] = SUPPLIED,
                range_rows: int | None = None) -> DataFrame:
    """Queue position in minutes per load row, from the resource's opening backlog."""
    depth = _depth(nulls)
    rows = load_rows.join(fol_data.select("ccr_id", "fol_in_days"), "ccr_id", "left").select(*FOL_COLUMNS[:-1])
    df = queue_sums(rows, ["ccr_id"], queue_order(order_by), exclude_first=True, inclusive=True, range_rows=range_rows)
    return df.withColumn("fol_on_ccr", depth).select(*FOL_COLUMNS)


def running_fol_by_order(load_rows: DataFrame, fol_data: DataFrame, orders: Mapping[str, Sequence[str]], *,
                         nulls: str = "propagate", also: Sequence[str] = ()) -> DataFrame:
    """``running_fol`` under several named queue orders at once, told apart by the column ``queue_order``.

    Each load row stands once in every order's queue; one prefix sum serves them all. ``also`` names
    further columns of the load rows that the orders use.
    """
    depth = _depth(nulls)
    rows = (load_rows.join(fol_data.select("ccr_id", "fol_in_days"), "ccr_id", "left").select(*FOL_COLUMNS[:-1], *also)
            .withColumn("queue_order", F.explode(F.array(*map(F.lit, orders)))))
    own = [F.when(F.col("queue_order") == name, F.expr(e)) for name, order_by in orders.items() for e in order_by]
    df = queue_sums(rows, ["queue_order", "ccr_id"], own + queue_order(()), exclude_first=True, inclusive=True)
    return df.withColumn("fol_on_ccr", depth).select("queue_order", *FOL_COLUMNS)


def positions(rows: DataFrame, order_by: Sequence[str], name: str) -> DataFrame:
    """Number rows from 1 in the given order, then by order and item, without sorting them in one task."""
    rows = rows.withColumns({"_all": F.lit(0), LOAD: F.lit(1.0)})
    df = queue_sums(rows, ["_all"], queue_order(order_by), exclude_first=False, inclusive=True)
    return df.withColumn(name, F.col("_qsum").cast("long")).select(*(c for c in rows.columns if c not in ("_all", LOAD, name)), name)


def running_fol_from_zero(load_rows: DataFrame) -> DataFrame:
    """Work ahead of each row on its resource code, without an opening backlog.

    The sum of all earlier loads of the same ``ccr_code`` queue, nulls skipped,
    0.0 for the first row; rows without a ``ccr_code`` get null.
    """
    df = queue_sums(load_rows.select(*FROM_ZERO_COLUMNS[:-1]), ["ccr_code"], queue_order(), exclude_first=False, inclusive=False)
    fol = F.when(F.col("ccr_code").isNotNull(), F.col("_qsum"))
    return df.withColumn("fol_on_ccr", fol).select(*FROM_ZERO_COLUMNS)


# Reference statements in DuckDB SQL. ``{load}`` names a CTE of load rows
# (``direct_load`` or ``bom_load`` from the load statements).
def queue_order_sql(order_by: Sequence[str] = SUPPLIED) -> str:
    return ", ".join(f"{e} ASC NULLS LAST" for e in (*order_by, "order_id", "item_id", LOAD))


def fol_ctes(bom: bool = True, nulls: str = "propagate", order_by: Sequence[str] = SUPPLIED) -> str:
    from .load import LOAD_CTES
    load = "bom_load" if bom else "direct_load"
    if nulls == "propagate":
        fol = "CASE WHEN q_nulls = 0 THEN fol_in_days * 1440.0 + coalesce(q_sum, 0.0) END"
    else:
        fol = "coalesce(fol_in_days, 0.0) * 1440.0 + coalesce(q_sum, 0.0)"
    return LOAD_CTES + f""",
fol_base AS (
  SELECT l.*, f.fol_in_days,
         row_number() OVER (PARTITION BY l.ccr_id ORDER BY {queue_order_sql(order_by)}) AS q_pos
  FROM {load} l LEFT JOIN c_fol_data f ON l.ccr_id = f.ccr_id),
fol_sums AS (
  SELECT *,
         sum(CASE WHEN q_pos > 1 THEN orderload_on_ccr END) OVER w AS q_sum,
         sum(CASE WHEN q_pos > 1 AND orderload_on_ccr IS NULL THEN 1 ELSE 0 END) OVER w AS q_nulls
  FROM fol_base
  WINDOW w AS (PARTITION BY ccr_id ORDER BY q_pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
fol AS (SELECT *, {fol} AS fol_on_ccr FROM fol_sums)"""


def running_fol_sql(bom: bool = True, nulls: str = "propagate") -> str:
    return f"WITH {fol_ctes(bom, nulls)}\nSELECT {', '.join(FOL_COLUMNS)} FROM fol"


def running_fol_from_zero_sql(bom: bool = True) -> str:
    from .load import LOAD_CTES
    load = "bom_load" if bom else "direct_load"
    return f"""WITH {LOAD_CTES}
SELECT {', '.join(FROM_ZERO_COLUMNS[:-1])},
       CASE WHEN ccr_code IS NOT NULL THEN coalesce(sum(orderload_on_ccr) OVER (
         PARTITION BY ccr_code ORDER BY {queue_order_sql()}
         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) END AS fol_on_ccr
FROM {load}"""


RUNNING_FOL_SQL = running_fol_sql()
RUNNING_FOL_FROM_ZERO_SQL = running_fol_from_zero_sql()
