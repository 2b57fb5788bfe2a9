"""Route validation: do a finished good's route resources match its components'?

Every set here is a ``collect_set`` of resource codes, so a group's state is
bounded by the number of resources however many rows feed it, and partial
aggregation merges sets before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .load import BOM_COLUMNS, _type_ccr

MISMATCH_REMARK = "Parent Child route mismatch"


def parent_ccr_sets(load_rows: DataFrame) -> DataFrame:
    """Sorted distinct route resources of each (order_id, item_code) of the load rows."""
    return (load_rows.where(F.col("item_code").isNotNull() & F.col("ccr_code").isNotNull())
            .groupBy("order_id", "item_code")
            .agg(F.array_sort(F.collect_set("ccr_code")).alias("parent_ccrs")))


def component_ccr_sets(t: dict[str, DataFrame]) -> DataFrame:
    """Sorted distinct resources the components of each order can run on.

    Components are reduced to distinct (order, item type) pairs before the
    type-to-resource expansion, so a very common component is looked up once
    per order rather than once per allocation row.
    """
    pairs = t["component_allocations"].select("order_id", "item_code").distinct()
    types = (pairs.join(t["item_master"].select("item_code", "item_type_id"), "item_code")
             .select("order_id", "item_type_id").distinct())
    return (types.join(_type_ccr(t["ccr_item_type_map"], t["ccr_master"]), "item_type_id")
            .where(F.col("order_id").isNotNull() & F.col("ccr_code").isNotNull())
            .groupBy("order_id")
            .agg(F.array_sort(F.collect_set(F.col("ccr_code").cast("string"))).alias("sfg_ccrs")))


def route_containment(parent_sets: DataFrame, component_sets: DataFrame) -> DataFrame:
    """``is_valid`` when every route resource of the line is a component resource."""
    contained = F.size(F.array_except("parent_ccrs", "sfg_ccrs")) == 0
    return (parent_sets.join(component_sets, "order_id", "left")
            .withColumn("is_valid", F.coalesce(contained, F.lit(False)))
            .select("order_id", "item_code", "parent_ccrs", "sfg_ccrs", "is_valid"))


def route_valid_orders(load_rows: DataFrame, containment: DataFrame) -> DataFrame:
    """Load rows of orders with at least one valid line."""
    valid = containment.where(F.col("is_valid")).select("order_id")
    return load_rows.join(valid, "order_id", "left_semi").select(*BOM_COLUMNS)


def route_mismatches(load_rows: DataFrame, containment: DataFrame) -> DataFrame:
    """Load rows of orders with at least one invalid line, with a remark."""
    invalid = containment.where(~F.col("is_valid")).select("order_id")
    return (load_rows.join(invalid, "order_id", "left_semi")
            .withColumn("remarks", F.lit(MISMATCH_REMARK))
            .select(*BOM_COLUMNS, "remarks"))


def mapped_items(t: dict[str, DataFrame]) -> DataFrame:
    """Distinct item codes with a touch-time row on at least one known resource."""
    types = _type_ccr(t["ccr_item_type_map"], t["ccr_master"]).select("item_type_id").distinct()
    return t["item_master"].join(types, "item_type_id", "left_semi").select("item_code").distinct()


def unmapped_item_lines(t: dict[str, DataFrame]) -> DataFrame:
    """Sequenced lines whose item has no touch time on any resource."""
    seq = t["sequenced_orders"].select("order_id", "item_id", "cr_duedate", "seq", "plant_id")
    items = mapped_items(t)
    return seq.join(items, seq["item_id"] == items["item_code"], "left_anti")


# Reference statements in DuckDB SQL.
def _route_ctes() -> str:
    from .load import LOAD_CTES
    return LOAD_CTES + """,
parent_sets AS (
  SELECT order_id, item_code, list_sort(list(DISTINCT ccr_code)) AS parent_ccrs FROM bom_load
  WHERE item_code IS NOT NULL AND ccr_code IS NOT NULL GROUP BY order_id, item_code),
comp_sets AS (
  SELECT p.order_id, list_sort(list(DISTINCT CAST(t.ccr_code AS VARCHAR))) AS sfg_ccrs
  FROM (SELECT DISTINCT order_id, item_code FROM c_component_allocations) p
  JOIN touch t ON p.item_code = t.item_code
  WHERE p.order_id IS NOT NULL AND t.ccr_code IS NOT NULL GROUP BY p.order_id),
containment AS (
  SELECT p.order_id, p.item_code, p.parent_ccrs, c.sfg_ccrs,
         coalesce(list_has_all(c.sfg_ccrs, p.parent_ccrs), false) AS is_valid
  FROM parent_sets p LEFT JOIN comp_sets c ON p.order_id = c.order_id)"""


ROUTE_CTES = _route_ctes()
PARENT_CCR_SETS_SQL = f"WITH {ROUTE_CTES}\nSELECT * FROM parent_sets"
COMPONENT_CCR_SETS_SQL = f"WITH {ROUTE_CTES}\nSELECT * FROM comp_sets"
ROUTE_CONTAINMENT_SQL = f"WITH {ROUTE_CTES}\nSELECT * FROM containment"
ROUTE_VALID_ORDERS_SQL = (f"WITH {ROUTE_CTES}\nSELECT {', '.join(BOM_COLUMNS)} FROM bom_load "
                          "WHERE order_id IN (SELECT order_id FROM containment WHERE is_valid)")
ROUTE_MISMATCHES_SQL = (f"WITH {ROUTE_CTES}\nSELECT {', '.join(BOM_COLUMNS)}, "
                        f"'{MISMATCH_REMARK}' AS remarks FROM bom_load "
                        "WHERE order_id IN (SELECT order_id FROM containment WHERE NOT is_valid)")
UNMAPPED_ITEM_LINES_SQL = (f"WITH {ROUTE_CTES}\nSELECT order_id, item_id, cr_duedate, seq, plant_id "
                           "FROM c_sequenced_orders s WHERE NOT EXISTS "
                           "(SELECT 1 FROM touch t WHERE t.item_code = s.item_id)")
