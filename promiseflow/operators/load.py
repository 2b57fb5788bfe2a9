"""Order load on each route resource: joins and load arithmetic.

Inputs are cleaned tables (see :mod:`promiseflow.operators.cleaning`). Every
join is an equi-join. None checks key uniqueness, so repeated keys multiply
rows; null keys never match.

Join order is chosen for scale. A sequenced line picks up its item and plant
while it is still one row, then expands into its order's route resources.
Every growing join after the expansion (pending quantity, finished-good
allocation, component load) is keyed by ``order_id`` first, so all of them can
share one hash partitioning of the widest table. The resource, plant, route and
touch-time tables are fixed-size master data that Spark broadcasts by its size
threshold; the item catalogue grows and is broadcast only while it is small.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CCR_ATTRS = ("ccr_id", "ccr_code", "ccr_name", "capacity_per_day", "working_hours_per_day",
             "schedule_horizon", "fol_horizon", "residual_buffer")

TOUCH_TIME_COLUMNS = ("item_code", "ccr_code", "ccr_name", "ccr_id", "touch_time_in_mins",
                      "capacity_per_day", "working_hours_per_day", "schedule_horizon", "fol_horizon",
                      "residual_buffer")

ROUTE_COLUMNS = ("order_id", "item_id", "ccr_code", "route_id", "ccr_id")

LINE_COLUMNS = ("order_id", "item_id", "cr_duedate", "seq", "plant_id", "plant_code", "route_id",
                "ccr_id", "ccr_code", "residual_buffer", "item_code", "item_type_id",
                "touch_time_in_mins")

DIRECT_COLUMNS = LINE_COLUMNS + ("pending_ccr_qty", "orderload_on_ccr")

BOM_COLUMNS = LINE_COLUMNS + ("order_remaining", "orderload_on_ccr_due_to_fg",
                              "orderload_on_ccr_due_to_sfg", "orderload_on_ccr")

COMPONENT_ROW_COLUMNS = ("order_id", "item_code", "plant_code", "parent_code", "batch_id",
                         "order_remaining", "ccr_id", "ccr_code", "touch_time_in_mins", "orderload_sfg")


def _type_ccr(ccr_item_type_map: DataFrame, ccr_master: DataFrame) -> DataFrame:
    """Touch time of each item type on each known resource, with resource attributes."""
    return (ccr_item_type_map.select("item_type_id", "ccr_id", "touch_time_in_mins")
            .join(ccr_master.select(*CCR_ATTRS), "ccr_id"))


def item_ccr_touch_times(item_master: DataFrame, ccr_item_type_map: DataFrame,
                         ccr_master: DataFrame) -> DataFrame:
    """Every resource an item's type can run on, with touch time (inner joins)."""
    items = item_master.select("item_code", "item_type_id")
    return (items.join(_type_ccr(ccr_item_type_map, ccr_master), "item_type_id")
            .select(*TOUCH_TIME_COLUMNS))


def by_order(df: DataFrame) -> DataFrame:
    """Hash-partition rows by ``order_id``.

    Every growing join after the route expansion is keyed by ``order_id``
    first, so partitioning each input once by it lets all those joins and the
    component aggregate run without further exchanges, and puts the row
    expansions (route resources, component resources) after the shuffle,
    spread over all tasks instead of the scan's splits.
    """
    return df.repartition("order_id")


def route_expansion(order_data: DataFrame, route_details: DataFrame, ccr_master: DataFrame) -> DataFrame:
    """Each open order line expanded into the known resources of its route."""
    return (by_order(order_data.select("order_id", "item_id", "route_id"))
            .join(route_details.select("route_id", "ccr_id"), "route_id")
            .join(ccr_master.select("ccr_id", "ccr_code"), "ccr_id")
            .select(*ROUTE_COLUMNS))


Stage = Callable[[str, DataFrame], DataFrame]


def as_is(name: str, df: DataFrame) -> DataFrame:
    """What to do with a named intermediate table when nothing is kept of it."""
    return df


def sequenced_line_rows(t: dict[str, DataFrame], stage: Stage = as_is) -> DataFrame:
    """Sequenced lines joined to every route resource of their order, enriched.

    A line takes the route rows of every order_data line of its order (all
    lines of an order share all routes). Lines whose order has no known route
    resource drop out here. Each enrichment passes through ``stage``, which may
    write it and return the written table.
    """
    seq = t["sequenced_orders"].select("order_id", "item_id", "cr_duedate", "seq", "plant_id")
    items = t["item_master"].select("item_code", "item_type_id")
    lines = stage("line_item_types", seq.join(items, seq["item_id"] == items["item_code"], "left"))
    lines = by_order(stage("line_plants", lines.join(t["plant_master"].select("plant_id", "plant_code"), "plant_id", "left")))
    routes = stage("route_expansion", route_expansion(t["order_data"], t["route_details"], t["ccr_master"])).select(
        "order_id", "route_id", "ccr_id", "ccr_code")
    rows = stage("line_routes", lines.join(routes, "order_id"))
    rows = stage("line_resources", rows.join(t["ccr_master"].select("ccr_id", "residual_buffer"), "ccr_id", "left"))
    touch = t["ccr_item_type_map"].select("item_type_id", "ccr_id", "touch_time_in_mins")
    return stage("line_touch_times", rows.join(touch, ["item_type_id", "ccr_id"], "left").select(*LINE_COLUMNS))


def order_load_direct(t: dict[str, DataFrame], stage: Stage = as_is) -> DataFrame:
    """Load in minutes per sequenced line and route resource from pending quantity.

    ``orderload_on_ccr = pending_ccr_qty / touch_time_in_mins``, null when
    either is null or the touch time is 0.
    """
    qty = by_order(t["order_data"].select("order_id", "item_id", "pending_ccr_qty"))
    rows = stage("line_quantities", sequenced_line_rows(t, stage).join(qty, ["order_id", "item_id"], "left"))
    return stage("order_load", rows.withColumn("orderload_on_ccr", F.try_divide("pending_ccr_qty", "touch_time_in_mins"))
                 .select(*DIRECT_COLUMNS))


def component_load_rows(t: dict[str, DataFrame]) -> DataFrame:
    """Component load per allocation row and every resource its item type runs on.

    No route is consulted. Rows with a touch time of exactly 0 are dropped,
    rows with a null touch time stay. The item lookup is an equi-join that AQE
    splits when one component dominates; the type-to-resource expansion is a
    broadcast of fixed-size master data.
    """
    comp = t["component_allocations"].select("order_id", "item_code", "plant_code", "parent_code",
                                             "batch_id", "order_remaining")
    items = t["item_master"].select("item_code", "item_type_id")
    return (by_order(comp.join(items, "item_code"))
            .join(_type_ccr(t["ccr_item_type_map"], t["ccr_master"]), "item_type_id")
            .where(~F.col("touch_time_in_mins").eqNullSafe(0.0))
            .withColumn("orderload_sfg", F.try_divide("order_remaining", "touch_time_in_mins"))
            .select(*COMPONENT_ROW_COLUMNS))


def component_load_by_ccr(t: dict[str, DataFrame], stage: Stage = as_is) -> DataFrame:
    """Total component load per (order_id, ccr_code, plant_code); 0.0 when all null.

    The component rows come partitioned by order, which spreads a very common
    component over all tasks, and are summed up there without another shuffle.
    """
    keys = ["order_id", "ccr_code", "plant_code"]
    return stage("component_load_by_ccr", stage("component_load_rows", component_load_rows(t)).dropna(subset=keys)
                 .groupBy(*keys)
                 .agg(F.coalesce(F.sum("orderload_sfg"), F.lit(0.0)).alias("orderload_on_ccr_due_to_sfg")))


def order_load_bom(t: dict[str, DataFrame], stage: Stage = as_is) -> DataFrame:
    """Finished-good load from allocated batches plus the order's component load.

    Each matching batch gives its own row. The finished-good part is 0.0 when
    the touch time is null or 0; the component part is 0.0 when the order has
    none on that resource, so component load off the route is lost.
    """
    alloc = by_order(t["order_allocations"].select("order_id", "item_code", "plant_code", "order_remaining"))
    sfg = component_load_by_ccr(t, stage)
    touch = F.col("touch_time_in_mins")
    fg = F.when(touch.isNotNull() & (touch != 0.0),
                F.try_divide(F.col("order_remaining"), touch)).otherwise(F.lit(0.0))
    rows = stage("line_allocations", sequenced_line_rows(t, stage).join(alloc, ["order_id", "item_code", "plant_code"], "left")
                 .withColumn("orderload_on_ccr_due_to_fg", fg))
    return stage("order_load", rows.join(sfg, ["order_id", "ccr_code", "plant_code"], "left")
                 .withColumn("orderload_on_ccr_due_to_sfg",
                             F.coalesce(F.col("orderload_on_ccr_due_to_sfg"), F.lit(0.0)))
                 .withColumn("orderload_on_ccr",
                             F.col("orderload_on_ccr_due_to_fg") + F.col("orderload_on_ccr_due_to_sfg"))
                 .select(*BOM_COLUMNS))


def order_load(t: dict[str, DataFrame], bom: bool = True, stage: Stage = as_is) -> DataFrame:
    """Load rows of either mode."""
    return order_load_bom(t, stage) if bom else order_load_direct(t, stage)


# Reference statements in DuckDB SQL over the raw tables, registered as views
# under their table names. The CTEs build on the cleaned tables.
def _load_ctes() -> str:
    from .cleaning import CLEANED_TABLES_CTES
    return CLEANED_TABLES_CTES + """,
touch AS (
  SELECT i.item_code, c.ccr_code, c.ccr_name, c.ccr_id, m.touch_time_in_mins, c.capacity_per_day,
         c.working_hours_per_day, c.schedule_horizon, c.fol_horizon, c.residual_buffer
  FROM c_item_master i JOIN c_ccr_item_type_map m ON i.item_type_id = m.item_type_id
  JOIN c_ccr_master c ON m.ccr_id = c.ccr_id),
routes AS (
  SELECT o.order_id, o.item_id, c.ccr_code, o.route_id, r.ccr_id
  FROM c_order_data o JOIN c_route_details r ON o.route_id = r.route_id
  JOIN c_ccr_master c ON r.ccr_id = c.ccr_id),
line_rows AS (
  SELECT s.order_id, s.item_id, s.cr_duedate, s.seq, s.plant_id, p.plant_code, r.route_id, r.ccr_id,
         r.ccr_code, c.residual_buffer, i.item_code, i.item_type_id, m.touch_time_in_mins
  FROM c_sequenced_orders s JOIN routes r ON s.order_id = r.order_id
  LEFT JOIN c_ccr_master c ON r.ccr_id = c.ccr_id
  LEFT JOIN c_item_master i ON s.item_id = i.item_code
  LEFT JOIN c_ccr_item_type_map m ON i.item_type_id = m.item_type_id AND r.ccr_id = m.ccr_id
  LEFT JOIN c_plant_master p ON s.plant_id = p.plant_id),
direct_load AS (
  SELECT l.*, o.pending_ccr_qty,
         CASE WHEN l.touch_time_in_mins <> 0 THEN o.pending_ccr_qty / l.touch_time_in_mins END AS orderload_on_ccr
  FROM line_rows l LEFT JOIN c_order_data o ON l.order_id = o.order_id AND l.item_id = o.item_id),
comp_rows AS (
  SELECT a.order_id, a.item_code, a.plant_code, a.parent_code, a.batch_id, a.order_remaining, t.ccr_id,
         t.ccr_code, t.touch_time_in_mins, a.order_remaining / t.touch_time_in_mins AS orderload_sfg
  FROM c_component_allocations a JOIN touch t ON a.item_code = t.item_code
  WHERE t.touch_time_in_mins IS DISTINCT FROM 0),
comp_by_ccr AS (
  SELECT order_id, ccr_code, plant_code, coalesce(sum(orderload_sfg), 0.0) AS orderload_on_ccr_due_to_sfg
  FROM comp_rows WHERE order_id IS NOT NULL AND ccr_code IS NOT NULL AND plant_code IS NOT NULL
  GROUP BY order_id, ccr_code, plant_code),
bom_parts AS (
  SELECT l.*, a.order_remaining,
         CASE WHEN l.touch_time_in_mins IS NOT NULL AND l.touch_time_in_mins <> 0
              THEN a.order_remaining / l.touch_time_in_mins ELSE 0.0 END AS orderload_on_ccr_due_to_fg,
         coalesce(g.orderload_on_ccr_due_to_sfg, 0.0) AS orderload_on_ccr_due_to_sfg
  FROM line_rows l
  LEFT JOIN c_order_allocations a
    ON l.order_id = a.order_id AND l.item_code = a.item_code AND l.plant_code = a.plant_code
  LEFT JOIN comp_by_ccr g ON l.order_id = g.order_id AND l.ccr_code = g.ccr_code AND l.plant_code = g.plant_code),
bom_load AS (
  SELECT *, orderload_on_ccr_due_to_fg + orderload_on_ccr_due_to_sfg AS orderload_on_ccr FROM bom_parts)"""


LOAD_CTES = _load_ctes()

ITEM_CCR_TOUCH_TIMES_SQL = f"WITH {LOAD_CTES}\nSELECT {', '.join(TOUCH_TIME_COLUMNS)} FROM touch"
ROUTE_EXPANSION_SQL = f"WITH {LOAD_CTES}\nSELECT {', '.join(ROUTE_COLUMNS)} FROM routes"
ORDER_LOAD_DIRECT_SQL = f"WITH {LOAD_CTES}\nSELECT {', '.join(DIRECT_COLUMNS)} FROM direct_load"
COMPONENT_LOAD_ROWS_SQL = f"WITH {LOAD_CTES}\nSELECT {', '.join(COMPONENT_ROW_COLUMNS)} FROM comp_rows"
COMPONENT_LOAD_BY_CCR_SQL = f"WITH {LOAD_CTES}\nSELECT * FROM comp_by_ccr"
ORDER_LOAD_BOM_SQL = f"WITH {LOAD_CTES}\nSELECT {', '.join(BOM_COLUMNS)} FROM bom_load"
