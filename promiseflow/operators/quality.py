"""Data-quality reports and quarantines over the cleaned order book.

Each report is a handful of aggregations and semi/anti joins; nothing is
collected, and every per-key count uses partial aggregation before its shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .lines import top_residual_buffer
from .load import component_load_by_ccr, order_load_bom

# Keys whose repeats multiply join results, per table.
DUPLICATE_KEYS: dict[str, tuple[str, ...]] = {
    "item_master": ("item_code",),
    "item_plant_buffers": ("org_code", "item_number"),
    "ccr_item_type_map": ("item_type_id", "ccr_id"),
    "route_details": ("route_id", "ccr_id"),
    "order_data": ("order_id", "item_id"),
    "sequenced_orders": ("order_id", "item_id"),
    "fol_data": ("ccr_id",),
    "ccr_master": ("ccr_id",),
}

# Child-to-parent references between the order-book tables:
# (child table, child column, parent table, parent column).
RELATIONS: tuple[tuple[str, str, str, str], ...] = (
    ("order_data", "route_id", "route_details", "route_id"),
    ("route_details", "ccr_id", "ccr_master", "ccr_id"),
    ("ccr_item_type_map", "ccr_id", "ccr_master", "ccr_id"),
    ("fol_data", "ccr_id", "ccr_master", "ccr_id"),
    ("sequenced_orders", "plant_id", "plant_master", "plant_id"),
    ("sequenced_orders", "item_id", "item_master", "item_code"),
    ("order_data", "item_id", "item_master", "item_code"),
    ("order_allocations", "item_code", "item_master", "item_code"),
    ("component_allocations", "item_code", "item_master", "item_code"),
    ("component_allocations", "plant_code", "plant_master", "plant_code"),
    ("item_plant_buffers", "item_number", "item_master", "item_code"),
)


def undated_lines(t: dict[str, DataFrame]) -> DataFrame:
    """Distinct sequenced lines whose order has no usable route, with the reason.

    A line gets load rows exactly when its order has a route-expansion row, so
    the reason is decided per order: no order rows, no known route, or no
    known resource on any of its routes.
    """
    routes = t["route_details"].select("route_id").distinct().withColumn("_route", F.lit(True))
    known = (t["route_details"].join(t["ccr_master"].select("ccr_id"), "ccr_id", "left_semi")
             .select("route_id").distinct().withColumn("_known", F.lit(True)))
    status = (t["order_data"].select("order_id", "route_id")
              .join(routes, "route_id", "left").join(known, "route_id", "left")
              .groupBy("order_id")
              .agg(F.max(F.coalesce("_route", F.lit(False))).alias("_has_route"),
                   F.max(F.coalesce("_known", F.lit(False))).alias("_has_ccr")))
    lines = t["sequenced_orders"].select("order_id", "item_id").distinct()
    reason = (F.when(F.col("_has_route").isNull(), "no_order_rows")
              .when(~F.col("_has_route"), "no_route").otherwise("no_known_ccr"))
    return (lines.join(status, "order_id", "left")
            .where(~F.coalesce(F.col("_has_ccr"), F.lit(False)))
            .select("order_id", "item_id", reason.alias("reason")))


def duplicate_key_report(t: dict[str, DataFrame]) -> DataFrame:
    """Key values held by two or more rows, with their count of distinct whole rows."""
    parts = []
    for table, keys in DUPLICATE_KEYS.items():
        df = t[table]
        whole = F.struct(*[F.col(c) for c in df.columns])
        grouped = (df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
                   .groupBy(*keys)
                   .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct(whole).alias("distinct_rows"))
                   .where(F.col("copies") >= 2))
        parts.append(grouped.select(
            F.lit(table).alias("table_name"),
            F.concat_ws("|", *[F.col(k).cast("string") for k in keys]).alias("key_text"),
            "copies", "distinct_rows"))
    return reduce(DataFrame.unionByName, parts)


def zero_touch_time_report(t: dict[str, DataFrame], direct_load: DataFrame) -> DataFrame:
    """(item type, resource) pairs with a null or zero touch time, and the lines they touch."""
    touch = F.col("touch_time_in_mins")
    bad = (t["ccr_item_type_map"].where(touch.isNull() | (touch == 0.0))
           .groupBy("item_type_id", "ccr_id").agg(F.count(F.lit(1)).alias("bad_rows")))
    affected = (direct_load.select("item_type_id", "ccr_id", "order_id", "item_id")
                .join(bad.select("item_type_id", "ccr_id"), ["item_type_id", "ccr_id"], "left_semi")
                .groupBy("item_type_id", "ccr_id")
                .agg(F.count_distinct(F.struct("order_id", "item_id")).alias("affected_lines")))
    return (bad.join(affected, ["item_type_id", "ccr_id"], "left")
            .select("item_type_id", "ccr_id", "bad_rows",
                    F.coalesce("affected_lines", F.lit(0)).cast("bigint").alias("affected_lines")))


def missing_buffer_lines(top_lines: DataFrame, item_plant_buffers: DataFrame) -> DataFrame:
    """Promised lines with no buffer row for their plant and item."""
    buffers = item_plant_buffers.select(F.col("org_code").alias("_org"), F.col("item_number").alias("_item"))
    return (top_lines.join(buffers, (top_lines["plant_code"] == buffers["_org"])
                           & (top_lines["item_id"] == buffers["_item"]), "left_anti")
            .select("order_id", "item_id", "plant_code"))


def referential_integrity_report(t: dict[str, DataFrame]) -> DataFrame:
    """Per child>parent relation: child rows with a key, unmatched rows, unmatched keys."""
    parts = []
    for child, ccol, parent, pcol in RELATIONS:
        keys = t[parent].select(F.col(pcol).alias("_k")).where(F.col("_k").isNotNull()).distinct()
        rows = t[child].select(F.col(ccol).alias("_c")).where(F.col("_c").isNotNull())
        matched = rows.join(keys.withColumn("_m", F.lit(True)), rows["_c"] == keys["_k"], "left")
        parts.append(matched.agg(
            F.count(F.lit(1)).alias("child_rows"),
            F.count(F.when(F.col("_m").isNull(), 1)).alias("unmatched_rows"),
            F.count_distinct(F.when(F.col("_m").isNull(), F.col("_c"))).alias("unmatched_keys"))
            .select(F.lit(f"{child}.{ccol}>{parent}.{pcol}").alias("relation"),
                    "child_rows", "unmatched_rows", "unmatched_keys"))
    return reduce(DataFrame.unionByName, parts)


def bad_request_dates(raw_sequenced: DataFrame) -> DataFrame:
    """Sequenced rows whose request date cannot be read, keeping the original text."""
    from ..functions.dates import parse_request_date
    from ..functions.text import clean_text
    return (raw_sequenced
            .where(parse_request_date("cr_duedate").isNull())
            .select(clean_text("order_id").alias("order_id"), clean_text("item_id").alias("item_id"),
                    F.col("cr_duedate").alias("raw_text"), "seq", "plant_id"))


def sequence_conflicts(sequenced: DataFrame) -> DataFrame:
    """Distinct lines whose queue position is missing or shared with another line."""
    triples = sequenced.select("order_id", "item_id", "seq").distinct()
    sharing = triples.where(F.col("seq").isNotNull()).groupBy("seq").agg(F.count(F.lit(1)).alias("sharing"))
    shared = (triples.join(sharing.where(F.col("sharing") > 1), "seq")
              .select("order_id", "item_id", "seq", F.lit("shared_seq").alias("issue"), "sharing"))
    missing = (triples.where(F.col("seq").isNull())
               .select("order_id", "item_id", "seq", F.lit("null_seq").alias("issue"),
                       F.lit(0).cast("bigint").alias("sharing")))
    return shared.unionByName(missing)


def unknown_component_items(t: dict[str, DataFrame]) -> DataFrame:
    """Component allocation rows whose item is null or missing from the catalogue."""
    comp = t["component_allocations"]
    items = t["item_master"].select(F.col("item_code").alias("_code")).where(F.col("_code").isNotNull())
    return comp.join(items, comp["item_code"] == items["_code"], "left_anti")


def lost_component_load(t: dict[str, DataFrame], bom_load: DataFrame | None = None) -> DataFrame:
    """Component load on resources that are on no route of its order."""
    keys = ["order_id", "ccr_code", "plant_code"]
    load = order_load_bom(t) if bom_load is None else bom_load
    return component_load_by_ccr(t).join(load.select(*keys), keys, "left_anti")


# Reference statements in DuckDB SQL.
def _quality_ctes() -> str:
    from .lines import line_ctes
    return line_ctes()


def _duplicate_sql() -> str:
    from ..schemas import SCHEMAS
    parts = []
    for table, keys in DUPLICATE_KEYS.items():
        cols = ", ".join(f.name for f in SCHEMAS[table].fields)
        key_text = " || '|' || ".join(f"CAST({k} AS VARCHAR)" for k in keys)
        nonnull = " AND ".join(f"{k} IS NOT NULL" for k in keys)
        parts.append(
            f"SELECT '{table}' AS table_name, {key_text} AS key_text, count(*) AS copies, "
            f"count(DISTINCT struct_pack({cols})) AS distinct_rows FROM c_{table} WHERE {nonnull} "
            f"GROUP BY {', '.join(keys)} HAVING count(*) >= 2")
    return "\nUNION ALL\n".join(parts)


def _integrity_sql() -> str:
    parts = []
    for child, ccol, parent, pcol in RELATIONS:
        parts.append(
            f"SELECT '{child}.{ccol}>{parent}.{pcol}' AS relation, count(*) AS child_rows, "
            f"count(*) FILTER (WHERE p.k IS NULL) AS unmatched_rows, "
            f"count(DISTINCT c.{ccol}) FILTER (WHERE p.k IS NULL) AS unmatched_keys "
            f"FROM c_{child} c LEFT JOIN (SELECT DISTINCT {pcol} AS k FROM c_{parent} WHERE {pcol} IS NOT NULL) p "
            f"ON c.{ccol} = p.k WHERE c.{ccol} IS NOT NULL")
    return "\nUNION ALL\n".join(parts)


QUALITY_CTES = _quality_ctes()

UNDATED_LINES_SQL = f"""WITH {QUALITY_CTES},
status AS (
  SELECT o.order_id,
         bool_or(coalesce(o.route_id IN (SELECT route_id FROM c_route_details), false)) AS has_route,
         bool_or(coalesce(o.route_id IN (SELECT r.route_id FROM c_route_details r JOIN c_ccr_master c ON r.ccr_id = c.ccr_id), false)) AS has_ccr
  FROM c_order_data o GROUP BY o.order_id)
SELECT l.order_id, l.item_id,
       CASE WHEN s.has_route IS NULL THEN 'no_order_rows' WHEN NOT s.has_route THEN 'no_route'
            ELSE 'no_known_ccr' END AS reason
FROM (SELECT DISTINCT order_id, item_id FROM c_sequenced_orders) l
LEFT JOIN status s ON l.order_id = s.order_id
WHERE NOT coalesce(s.has_ccr, false)"""

DUPLICATE_KEY_REPORT_SQL = f"WITH {QUALITY_CTES}\n{_duplicate_sql()}"

ZERO_TOUCH_TIME_REPORT_SQL = f"""WITH {QUALITY_CTES},
bad AS (SELECT item_type_id, ccr_id, count(*) AS bad_rows FROM c_ccr_item_type_map
        WHERE touch_time_in_mins IS NULL OR touch_time_in_mins = 0 GROUP BY item_type_id, ccr_id)
SELECT b.item_type_id, b.ccr_id, b.bad_rows,
       (SELECT count(*) FROM (SELECT DISTINCT order_id, item_id FROM direct_load d
         WHERE d.item_type_id = b.item_type_id AND d.ccr_id = b.ccr_id)) AS affected_lines
FROM bad b"""

MISSING_BUFFER_LINES_SQL = f"""WITH {QUALITY_CTES}
SELECT order_id, item_id, plant_code FROM top_lines t
WHERE NOT EXISTS (SELECT 1 FROM c_item_plant_buffers b WHERE b.org_code = t.plant_code AND b.item_number = t.item_id)"""

REFERENTIAL_INTEGRITY_REPORT_SQL = f"WITH {QUALITY_CTES}\n{_integrity_sql()}"

def _bad_dates_sql() -> str:
    from .cleaning import clean_text_sql, parse_date_sql
    return (f"SELECT {clean_text_sql('order_id')} AS order_id, {clean_text_sql('item_id')} AS item_id, "
            f"cr_duedate AS raw_text, seq, plant_id FROM sequenced_orders "
            f"WHERE {parse_date_sql('cr_duedate')} IS NULL")


BAD_REQUEST_DATES_SQL = _bad_dates_sql()

SEQUENCE_CONFLICTS_SQL = f"""WITH {QUALITY_CTES},
triples AS (SELECT DISTINCT order_id, item_id, seq FROM c_sequenced_orders),
sharing AS (SELECT seq, count(*) AS sharing FROM triples WHERE seq IS NOT NULL GROUP BY seq)
SELECT t.order_id, t.item_id, t.seq, 'shared_seq' AS issue, s.sharing
FROM triples t JOIN sharing s ON t.seq = s.seq WHERE s.sharing > 1
UNION ALL
SELECT order_id, item_id, seq, 'null_seq' AS issue, 0 AS sharing FROM triples WHERE seq IS NULL"""

UNKNOWN_COMPONENT_ITEMS_SQL = f"""WITH {QUALITY_CTES}
SELECT * FROM c_component_allocations a
WHERE a.item_code IS NULL OR NOT EXISTS (SELECT 1 FROM c_item_master i WHERE i.item_code = a.item_code)"""

LOST_COMPONENT_LOAD_SQL = f"""WITH {QUALITY_CTES}
SELECT * FROM comp_by_ccr g WHERE NOT EXISTS (
  SELECT 1 FROM bom_load l WHERE l.order_id = g.order_id AND l.ccr_code = g.ccr_code AND l.plant_code = g.plant_code)"""
