"""Run a reference statement in DuckDB over the Parquet tables of a folder."""

from __future__ import annotations

import duckdb

TABLE_NAMES = ("plant_master", "ccr_master", "route_details", "ccr_item_type_map", "fol_data",
               "item_master", "item_plant_buffers", "order_data", "sequenced_orders", "prior_sequenced_orders",
               "order_allocations", "component_allocations")


def connect(folder: str, tables=TABLE_NAMES) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def run(con: duckdb.DuckDBPyConnection, sql: str, as_of: str = "2026-10-01") -> list[tuple]:
    return con.execute(sql.replace("$AS_OF", as_of)).fetchall()
