"""Declared schemas of the eleven order-book tables and their required columns.

Every input is read by these schemas. Required columns are the ones a due-date
calculation reads; a table missing one stops the run with the table and column
named. Other declared columns are carried when present.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, B = T.StringType(), T.LongType(), T.DoubleType(), T.BooleanType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "plant_master": _schema(("plant_id", L), ("plant_code", S), ("plant_name", S), ("is_valid", B)),
    "ccr_master": _schema(
        ("ccr_id", L), ("ccr_code", S), ("ccr_name", S), ("capacity_per_day", D),
        ("working_hours_per_day", D), ("schedule_horizon", L), ("fol_horizon", L),
        ("residual_buffer", D), ("ccr_group_id", L), ("dept_id", L), ("plant_id", L),
        ("ccr_type", S)),
    "route_details": _schema(("route_id", L), ("ccr_id", L), ("step_no", L)),
    "ccr_item_type_map": _schema(("item_type_id", L), ("ccr_id", L), ("touch_time_in_mins", D)),
    "fol_data": _schema(("ccr_id", L), ("fol_in_days", D)),
    "item_master": _schema(("item_code", S), ("item_type_id", L), ("item_desc", S), ("uom", S),
                           ("item_class", S)),
    "item_plant_buffers": _schema(("org_code", S), ("org_name", S), ("item_number", S),
                                  ("procurement_buffer", D), ("production_buffer", D)),
    "order_data": _schema(("order_id", S), ("item_id", S), ("pending_ccr_qty", D), ("route_id", L),
                          ("plant_id", L), ("ccr_id", L)),
    "sequenced_orders": _schema(("order_id", S), ("item_id", S), ("cr_duedate", S), ("seq", L),
                                ("plant_id", L)),
    "order_allocations": _schema(("order_id", S), ("item_code", S), ("plant_code", S),
                                 ("batch_id", L), ("lot_no", S), ("alloc_qty", D),
                                 ("order_remaining", D), ("updated_at", TS)),
    "component_allocations": _schema(("order_id", S), ("item_code", S), ("plant_code", S),
                                     ("parent_code", S), ("batch_id", L), ("lot_no", S),
                                     ("alloc_qty", D), ("order_remaining", D), ("updated_at", TS)),
}

# Columns the due-date calculation reads, per table.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "plant_master": ("plant_id", "plant_code"),
    "ccr_master": ("ccr_id", "ccr_code", "residual_buffer"),
    "route_details": ("route_id", "ccr_id"),
    "ccr_item_type_map": ("item_type_id", "ccr_id", "touch_time_in_mins"),
    "fol_data": ("ccr_id", "fol_in_days"),
    "item_master": ("item_code", "item_type_id"),
    "item_plant_buffers": ("org_code", "item_number", "procurement_buffer", "production_buffer"),
    "order_data": ("order_id", "item_id", "pending_ccr_qty", "route_id"),
    "sequenced_orders": ("order_id", "item_id", "cr_duedate", "seq", "plant_id"),
    "order_allocations": ("order_id", "item_code", "plant_code", "order_remaining"),
    "component_allocations": ("order_id", "item_code", "plant_code", "order_remaining"),
}

TABLES: tuple[str, ...] = tuple(SCHEMAS)

# Tables the direct (no bill of materials) calculation reads.
DIRECT_TABLES: tuple[str, ...] = (
    "sequenced_orders", "order_data", "route_details", "ccr_master", "item_master",
    "ccr_item_type_map", "plant_master", "fol_data", "item_plant_buffers")


class MissingColumnError(ValueError):
    """A table, or one file of it, lacks a column the calculation needs."""

    def __init__(self, table: str, column: str, file: str | None = None):
        super().__init__((f"file {file!r} of " if file else "") + f"table {table!r} has no required column {column!r}")
        self.table = table
        self.column = column
