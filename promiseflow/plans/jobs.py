"""Runnable jobs: each reads the order-book tables of a folder and returns a DataFrame.

Every job takes ``(spark, folder)`` plus keyword options. ``as_of`` defaults
to today's date, like a planner running the job in the morning. Jobs whose
purpose is an output table (the due-date table, quarantines, the report file)
write it, replacing earlier output, and return the table as read back; the
default output location is a fresh folder under the cluster's checkpoint
directory.
"""

from __future__ import annotations

import datetime as dt
import warnings
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import day_first_text, iso_text
from ..functions.text import clean_text
from ..operators import bom as B
from ..operators import dates as D
from ..operators import history as H
from ..operators import lines as LN
from ..operators import load as LD
from ..operators import profiling as PR
from ..operators import quality as Q
from ..operators import queue as QU
from ..operators import reports as R
from ..operators import routes as RT
from ..operators.cleaning import clean_frame, clean_tables
from ..operators.cleaning import clean_sequenced_orders as _clean_seq
from ..schemas import DIRECT_TABLES, TABLES
from ..session import configure, is_dir, list_dirs, list_entries, materialize, scratch_path
from ..sources.tables import read_table, read_tables
from ..sources.typed import load_typed
from .due_dates import fol_rows, load_clean, promises, promises_by_order, write_table
from .sequencing import sequence_lines

REPORT_SCHEMA = ("order_id string, item_id string, cr_duedate string, seq bigint, residual_buffer double, "
                 "procurement_buffer double, production_buffer double, ccr_code_with_max_fol string, "
                 "fol_duedate string, buffer_duedate string, due_date string")


def _today(as_of: dt.date | None) -> dt.date:
    return as_of if as_of is not None else dt.date.today()


def _out(spark: SparkSession, output: str | None, name: str) -> str:
    return output if output is not None else scratch_path(spark, name)


def _written(spark: SparkSession, df: DataFrame, output: str | None, name: str) -> DataFrame:
    path = write_table(df, _out(spark, output, name))
    return spark.read.parquet(path)


LOAD_TABLES = ("sequenced_orders", "order_data", "route_details", "ccr_master", "item_master",
               "ccr_item_type_map", "plant_master")
BOM_LOAD_TABLES = LOAD_TABLES + ("order_allocations", "component_allocations")
COMPONENT_TABLES = ("component_allocations", "item_master", "ccr_item_type_map", "ccr_master")


def _fol(spark, folder, bom=True, nulls="propagate"):
    t = load_clean(spark, folder, (BOM_LOAD_TABLES if bom else LOAD_TABLES) + ("fol_data",))
    return fol_rows(t, bom, nulls)


# Cleaning and lookups.
def clean_sequenced_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Sequenced lines with trimmed codes, nulls and parsed request dates."""
    configure(spark)
    return _clean_seq(read_tables(spark, folder, ("sequenced_orders",))["sequenced_orders"])


def item_ccr_touch_times(spark: SparkSession, folder: str) -> DataFrame:
    t = load_clean(spark, folder, ("item_master", "ccr_item_type_map", "ccr_master"))
    return LD.item_ccr_touch_times(t["item_master"], t["ccr_item_type_map"], t["ccr_master"])


def route_expansion(spark: SparkSession, folder: str) -> DataFrame:
    t = load_clean(spark, folder, ("order_data", "route_details", "ccr_master"))
    return LD.route_expansion(t["order_data"], t["route_details"], t["ccr_master"])


# Loads.
def order_load_direct(spark: SparkSession, folder: str) -> DataFrame:
    return LD.order_load_direct(load_clean(spark, folder, LOAD_TABLES))


def order_load_bom(spark: SparkSession, folder: str) -> DataFrame:
    return LD.order_load_bom(load_clean(spark, folder, BOM_LOAD_TABLES))


def component_load_rows(spark: SparkSession, folder: str) -> DataFrame:
    return LD.component_load_rows(load_clean(spark, folder, COMPONENT_TABLES))


def component_load_by_ccr(spark: SparkSession, folder: str) -> DataFrame:
    return LD.component_load_by_ccr(load_clean(spark, folder, COMPONENT_TABLES))


# Queue and lines.
def running_fol(spark: SparkSession, folder: str, bom: bool = True) -> DataFrame:
    return _fol(spark, folder, bom)


def running_fol_from_zero(spark: SparkSession, folder: str, bom: bool = True) -> DataFrame:
    t = load_clean(spark, folder, BOM_LOAD_TABLES if bom else LOAD_TABLES)
    return QU.running_fol_from_zero(LD.order_load(t, bom))


def line_maxima(spark: SparkSession, folder: str, bom: bool = True) -> DataFrame:
    return LN.line_maxima(_fol(spark, folder, bom))


def bottleneck_ccr(spark: SparkSession, folder: str, bom: bool = True) -> DataFrame:
    return LN.bottleneck_ccr(_fol(spark, folder, bom))


def fol_profile(spark: SparkSession, folder: str, bom: bool = True) -> DataFrame:
    return LN.fol_profile(_fol(spark, folder, bom))


def top_residual_buffer(spark: SparkSession, folder: str, bom: bool = True) -> DataFrame:
    return LN.top_residual_buffer(_fol(spark, folder, bom))


# Dates.
def fol_due_date(spark: SparkSession, folder: str, bom: bool = True, as_of: dt.date | None = None) -> DataFrame:
    t = load_clean(spark, folder, TABLES if bom else DIRECT_TABLES)
    top = LN.top_residual_buffer(fol_rows(t, bom))
    return D.fol_due_date(top, t["item_plant_buffers"], _today(as_of))


def buffer_due_date(spark: SparkSession, folder: str, bom: bool = True, as_of: dt.date | None = None) -> DataFrame:
    return D.buffer_due_date(fol_due_date(spark, folder, bom, as_of), _today(as_of))


def _due(spark, folder, bom=True, nulls="propagate", as_of=None) -> DataFrame:
    t = load_clean(spark, folder, TABLES if bom else DIRECT_TABLES)
    return promises(t, _today(as_of), bom, nulls)


def _due_written(spark, folder, bom, nulls, as_of, output, name) -> DataFrame:
    return D.in_report_order(_written(spark, _due(spark, folder, bom, nulls, as_of), output, name))


def due_dates_bom(spark: SparkSession, folder: str, as_of: dt.date | None = None,
                  output: str | None = None) -> DataFrame:
    """Flagship: promise dates counting component load; written, then read back sorted."""
    return _due_written(spark, folder, True, "propagate", as_of, output, "due_dates_bom")


def due_dates_direct(spark: SparkSession, folder: str, as_of: dt.date | None = None,
                     output: str | None = None) -> DataFrame:
    return _due_written(spark, folder, False, "propagate", as_of, output, "due_dates_direct")


def due_dates_nulls_zero(spark: SparkSession, folder: str, as_of: dt.date | None = None,
                         output: str | None = None) -> DataFrame:
    return _due_written(spark, folder, True, "zero", as_of, output, "due_dates_nulls_zero")


def due_date_report_frame(due: DataFrame) -> DataFrame:
    """The planners' report: ISO text for three dates, day-first text for ``due_date``."""
    return due.select(
        "order_id", "item_id", iso_text("cr_duedate").alias("cr_duedate"), "seq", "residual_buffer",
        "procurement_buffer", "production_buffer", "ccr_code_with_max_fol",
        iso_text("fol_duedate").alias("fol_duedate"), iso_text("buffer_duedate").alias("buffer_duedate"),
        day_first_text("due_date").alias("due_date"))


def write_csv_report(df: DataFrame, path: str) -> str:
    """Delimited text with a header row, replacing any earlier report at ``path``."""
    from ..sources.csv import write_csv
    return write_csv(df, path)


def due_date_report(spark: SparkSession, folder: str, as_of: dt.date | None = None,
                    output: str | None = None) -> DataFrame:
    """Write the report file and return it as read back, in report order."""
    path = write_csv_report(due_date_report_frame(D.in_report_order(_due(spark, folder, True, "propagate", as_of))),
                            _out(spark, output, "due_date_report"))
    return D.in_report_order(spark.read.schema(REPORT_SCHEMA).option("header", True).option("escape", '"').csv(path))


# Analytics.
def ccr_queue_summary(spark: SparkSession, folder: str, bom: bool = True) -> DataFrame:
    return R.ccr_queue_summary(_fol(spark, folder, bom))


def bottleneck_counts(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> DataFrame:
    return R.bottleneck_counts(_due(spark, folder, as_of=as_of))


def due_date_driver_mix(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> DataFrame:
    return R.due_date_driver_mix(_due(spark, folder, as_of=as_of))


def ccr_capacity_days(spark: SparkSession, folder: str) -> DataFrame:
    """Queue depth of every resource in days of its own capacity, so resources compare on one scale."""
    t = load_clean(spark, folder, BOM_LOAD_TABLES + ("fol_data",))
    return R.ccr_capacity_days(fol_rows(t, True, "zero"), t["ccr_master"], t["fol_data"])


def line_slack_report(spark: SparkSession, folder: str, as_of: dt.date | None = None, output: str | None = None) -> DataFrame:
    """Where capacity would move promises: slack and gain per line, in a folder per bottleneck resource.

    ``output`` gets two tables: ``lines``, and ``bottlenecks`` with each
    resource's number of lines and total gain.
    """
    output = _out(spark, output, "line_slack_report")
    slack = R.line_slack_report(_due(spark, folder, True, "zero", as_of))
    # The folder's column is a copy, so the report keeps its own column and type.
    (slack.withColumn("bottleneck", F.col("ccr_code_with_max_fol"))
     .write.mode("overwrite").partitionBy("bottleneck").parquet(f"{output}/lines"))
    lines = spark.read.schema(slack.schema).parquet(f"{output}/lines").select(*slack.columns)
    write_table(R.slack_by_bottleneck(lines), f"{output}/bottlenecks")
    return lines


def queue_order_comparison(spark: SparkSession, folder: str, as_of: dt.date | None = None,
                           orders: Mapping[str, Sequence[str]] = R.QUEUE_ORDERS) -> DataFrame:
    """How many lines would be promised late, and by how many days, under each way to queue the order book."""
    return R.queue_order_comparison(promises_by_order(load_clean(spark, folder), _today(as_of), orders))


def ccr_work_list(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> DataFrame:
    """What each resource is due to finish within its schedule horizon, with the day."""
    t = load_clean(spark, folder, BOM_LOAD_TABLES + ("fol_data",))
    return R.ccr_work_list(fol_rows(t, True, "zero"), t["ccr_master"], _today(as_of))


def due_date_change_log(spark: SparkSession, folder: str, as_of: dt.date | None = None, prior_as_of: dt.date | None = None,
                        log: str | None = None) -> DataFrame:
    """How promise dates moved since the run on the export before; added to a lasting log.

    ``prior_as_of`` defaults to a week before ``as_of``. ``log`` is a folder of one table, partitioned by
    the two dates: comparisons of other dates stay, the one of these dates is replaced. Returns
    this comparison as the log has it.
    """
    as_of = _today(as_of)
    prior_as_of = prior_as_of or as_of - dt.timedelta(days=7)
    t = load_clean(spark, folder)
    earlier = t | {"sequenced_orders": clean_frame(read_table(spark, folder, "prior_sequenced_orders", like="sequenced_orders"))}
    changes = D.due_date_changes(promises(earlier, prior_as_of, True, "zero"), promises(t, as_of, True, "zero"))
    return log_changes(changes, _out(spark, log, "due_date_change_log"), prior_as_of, as_of)


def log_changes(changes: DataFrame, log: str, prior_as_of: dt.date, as_of: dt.date) -> DataFrame:
    """Put one comparison in its own partition of the log, in place of an earlier one of the same dates; read it back."""
    path = write_table(changes, f"{log}/prior_as_of={prior_as_of}/as_of={as_of}")
    return changes.sparkSession.read.schema(changes.schema).parquet(path)


def ccr_speedup_gain(spark: SparkSession, folder: str, as_of: dt.date | None = None, speedup: float = 2.0) -> DataFrame:
    """Where extra capacity pays: lateness that goes if one resource alone worked faster."""
    t = load_clean(spark, folder)
    fol = materialize(fol_rows(t, True, "zero"), "queue")
    return R.ccr_speedup_gain(fol, LN.top_residual_buffer(fol), t["item_plant_buffers"], t["ccr_master"], _today(as_of), speedup)


def component_shortage_impact(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> DataFrame:
    """Promises at risk if a component runs short."""
    t = load_clean(spark, folder)
    components = t["component_allocations"]
    return R.component_shortage_impact(components, B.bom_root_items(components), promises(t, _today(as_of), True, "zero"))


def add_export(spark: SparkSession, history: str, sequenced_orders: DataFrame, day: dt.date) -> None:
    """Add one cleaned sequencer export to the request history in the folder ``history``.

    ``open/day=D`` has the open runs after the export of that day, ``ended/day=D`` those it ended. An export
    that the history has already changes nothing; exports come in order of their days.
    """
    days = sorted(n.removeprefix("day=") for n in list_dirs(spark, f"{history}/open")) if is_dir(spark, f"{history}/open") else []
    if f"{day}" in days:
        return
    if days and days[-1] > f"{day}":
        raise ValueError(f"the history has an export of {days[-1]}, later than {day}")
    stated = H.stated_requests(sequenced_orders)
    before = (spark.read.parquet(f"{history}/open/day={days[-1]}") if days
              else stated.withColumn("valid_from", F.lit(day)).where("false"))
    now, ended = H.extend_history(before, stated, day)
    write_table(ended, f"{history}/ended/day={day}")
    write_table(now, f"{history}/open/day={day}")  # last: only now does the export count as added


def read_history(spark: SparkSession, history: str) -> DataFrame:
    """All runs of the request history; those of the newest export have no ``valid_to``."""
    newest = max(list_dirs(spark, f"{history}/open"))
    now = spark.read.parquet(f"{history}/open/{newest}").withColumn("valid_to", F.lit(None).cast("date"))
    return now.unionByName(spark.read.parquet(f"{history}/ended").drop("day"))


def request_date_history(spark: SparkSession, folder: str, as_of: dt.date | None = None, prior_as_of: dt.date | None = None,
                         history: str | None = None) -> DataFrame:
    """Requested date and plant of each line over the two exports, a week apart by default; kept in ``history``."""
    configure(spark)
    as_of, history = _today(as_of), _out(spark, history, "request_date_history")
    for table, day in (("prior_sequenced_orders", prior_as_of or as_of - dt.timedelta(days=7)), ("sequenced_orders", as_of)):
        add_export(spark, history, _clean_seq(read_table(spark, folder, table, like="sequenced_orders")), day)
    return read_history(spark, history)


def sequence_order_book(spark: SparkSession, folder: str, as_of: dt.date | None = None, output: str | None = None) -> DataFrame:
    """New queue positions that bring total lateness down.

    ``output`` gets ``sequenced_orders.parquet``, the exported lines with their new positions, for the next run.
    """
    t = load_clean(spark, folder)
    lines = _written(spark, sequence_lines(t, _today(as_of))[0], None, "positions")
    exported = read_table(spark, folder, "sequenced_orders")
    keys = lines.select(F.col("order_id").alias("_order"), F.col("item_id").alias("_item"), F.col("seq").alias("_seq"))
    placed = exported.join(keys, (clean_text("order_id") == F.col("_order")) & (clean_text("item_id") == F.col("_item")), "left")
    write_table(placed.withColumn("seq", F.col("_seq")).select(*exported.columns), f"{_out(spark, output, 'sequenced')}/sequenced_orders.parquet")
    return lines


def late_against_request(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> DataFrame:
    return R.late_against_request(_due(spark, folder, as_of=as_of))


def top_late_lines(spark: SparkSession, folder: str, as_of: dt.date | None = None, n: int = 100) -> DataFrame:
    return R.top_late_lines(R.late_against_request(_due(spark, folder, as_of=as_of)), n)


def due_month_profile(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> DataFrame:
    return R.due_month_profile(_due(spark, folder, as_of=as_of))


def ccr_load_by_week(spark: SparkSession, folder: str) -> DataFrame:
    return R.ccr_load_by_week(LD.order_load_bom(load_clean(spark, folder, BOM_LOAD_TABLES)))


def order_level_due_date(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> DataFrame:
    return R.order_level_due_date(_due(spark, folder, as_of=as_of))


def item_type_load_share(spark: SparkSession, folder: str) -> DataFrame:
    return R.item_type_load_share(LD.order_load_direct(load_clean(spark, folder, LOAD_TABLES)))


def component_demand_by_item(spark: SparkSession, folder: str) -> DataFrame:
    return R.component_demand_by_item(load_clean(spark, folder, ("component_allocations",))["component_allocations"])


def approx_orders_per_ccr(spark: SparkSession, folder: str) -> DataFrame:
    return R.approx_orders_per_ccr(LD.order_load_bom(load_clean(spark, folder, BOM_LOAD_TABLES)))


def approx_load_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return R.approx_load_quantiles(LD.order_load_bom(load_clean(spark, folder, BOM_LOAD_TABLES)))


def approx_slip_quantiles(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> DataFrame:
    return R.approx_slip_quantiles(_due(spark, folder, as_of=as_of))


def heavy_component_items(spark: SparkSession, folder: str) -> DataFrame:
    return R.heavy_component_items(load_clean(spark, folder, ("component_allocations",))["component_allocations"])


# Bills of materials.
def bom_levels(spark: SparkSession, folder: str) -> DataFrame:
    return B.bom_levels(load_clean(spark, folder, ("component_allocations",))["component_allocations"])


def bom_root_items(spark: SparkSession, folder: str) -> DataFrame:
    return B.bom_root_items(load_clean(spark, folder, ("component_allocations",))["component_allocations"])


# Route checks.
def parent_ccr_sets(spark: SparkSession, folder: str) -> DataFrame:
    return RT.parent_ccr_sets(LD.order_load_bom(load_clean(spark, folder, BOM_LOAD_TABLES)))


def component_ccr_sets(spark: SparkSession, folder: str) -> DataFrame:
    return RT.component_ccr_sets(load_clean(spark, folder, COMPONENT_TABLES))


def _containment(t: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    load = LD.order_load_bom(t)
    return load, RT.route_containment(RT.parent_ccr_sets(load), RT.component_ccr_sets(t))


def route_containment(spark: SparkSession, folder: str) -> DataFrame:
    return _containment(load_clean(spark, folder, BOM_LOAD_TABLES))[1]


def route_valid_orders(spark: SparkSession, folder: str) -> DataFrame:
    return RT.route_valid_orders(*_containment(load_clean(spark, folder, BOM_LOAD_TABLES)))


def route_mismatches(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Quarantine of route mismatches, written as its own table."""
    df = RT.route_mismatches(*_containment(load_clean(spark, folder, BOM_LOAD_TABLES)))
    return _written(spark, df, output, "route_mismatches")


def unmapped_item_lines(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    t = load_clean(spark, folder, ("sequenced_orders", "item_master", "ccr_item_type_map", "ccr_master"))
    return _written(spark, RT.unmapped_item_lines(t), output, "unmapped_item_lines")


# Data quality.
def undated_lines(spark: SparkSession, folder: str) -> DataFrame:
    return Q.undated_lines(load_clean(spark, folder, ("sequenced_orders", "order_data", "route_details",
                                                      "ccr_master")))


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    t = clean_tables(read_tables(spark, folder, tuple(Q.DUPLICATE_KEYS)), parse_dates=False)
    return Q.duplicate_key_report(t)


def zero_touch_time_report(spark: SparkSession, folder: str) -> DataFrame:
    t = load_clean(spark, folder, LOAD_TABLES)
    return Q.zero_touch_time_report(t, LD.order_load_direct(t))


def missing_buffer_lines(spark: SparkSession, folder: str) -> DataFrame:
    t = load_clean(spark, folder, TABLES)
    return Q.missing_buffer_lines(LN.top_residual_buffer(fol_rows(t, True)), t["item_plant_buffers"])


def referential_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    return Q.referential_integrity_report(load_clean(spark, folder))


def bad_request_dates(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    configure(spark)
    raw = read_tables(spark, folder, ("sequenced_orders",))["sequenced_orders"]
    return _written(spark, Q.bad_request_dates(raw), output, "bad_request_dates")


def sequence_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return Q.sequence_conflicts(load_clean(spark, folder, ("sequenced_orders",))["sequenced_orders"])


def unknown_component_items(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    t = load_clean(spark, folder, ("component_allocations", "item_master"))
    return _written(spark, Q.unknown_component_items(t), output, "unknown_component_items")


def lost_component_load(spark: SparkSession, folder: str) -> DataFrame:
    return Q.lost_component_load(load_clean(spark, folder, BOM_LOAD_TABLES))


# Profiles of the raw exports.
def _raw(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    configure(spark)
    return read_tables(spark, folder)


def trim_text_columns(spark: SparkSession, folder: str) -> DataFrame:
    return PR.trim_text_columns(_raw(spark, folder))


def null_token_normalize(spark: SparkSession, folder: str) -> DataFrame:
    return PR.null_token_normalize(_raw(spark, folder))


def clean_tables_report(spark: SparkSession, folder: str) -> DataFrame:
    return PR.clean_tables_report(_raw(spark, folder))


def parse_day_first_dates(spark: SparkSession, folder: str) -> DataFrame:
    return PR.parse_day_first_dates(_raw(spark, folder)["sequenced_orders"])


def required_columns_check(spark: SparkSession, folder: str) -> DataFrame:
    """Which required columns each table carries; raises when any is missing."""
    configure(spark)
    raw = {t: spark.read.parquet(f"{folder.rstrip('/')}/{t}.parquet") for t in TABLES}
    report = PR.required_columns_check(spark, raw)
    read_tables(spark, folder)
    return report


def stage_audit_exports(spark: SparkSession, folder: str, as_of: dt.date | None = None,
                        output: str | None = None, bom: bool = True) -> DataFrame:
    """Write every stage of a due-date run as its own table; return stage row counts."""
    from .audit import export_stages
    t = load_clean(spark, folder, TABLES if bom else DIRECT_TABLES)
    return export_stages(spark, t, _out(spark, output, "stage_audit"), _today(as_of), bom)


def load_typed_exports(spark: SparkSession, export_folder: str, table: str = "sequenced_orders", quarantine: str | None = None) -> DataFrame:
    """A table's rows from its text and workbook exports, with real types.

    Values that can't be read are written to the folder ``quarantine``, with file, column and original text.
    """
    configure(spark)
    rows, unreadable = load_typed(spark, export_folder, table)
    write_table(unreadable, _out(spark, quarantine, "unreadable-values"))
    return rows


def due_dates_from_exports(spark: SparkSession, export_folder: str, as_of: dt.date | None = None,
                           bom: bool = True, output: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Promise dates straight from a folder of ``NAME.csv`` / ``NAME.xlsx`` exports.

    Text is preferred over workbooks. Values that can't be read as their declared type count as
    missing; they are listed with table, file, column and original text in the folder ``quarantine``, and a
    warning tells how many there are. The table is written and read back in report order.
    """
    configure(spark)
    found = set(list_entries(spark, export_folder))
    loaded = {name: load_typed(spark, export_folder, name, ("csv",) if f"{name}.csv" in found else ("xlsx",))
              for name in (TABLES if bom else DIRECT_TABLES)}
    unreadable = _written(spark, reduce(DataFrame.unionByName, [bad.withColumn("table", F.lit(name)) for name, (_, bad) in loaded.items()]),
                          quarantine, "unreadable-values")
    if number := unreadable.count():
        warnings.warn(f"{number} values of {export_folder!r} can't be read and count as missing", stacklevel=2)
    t = clean_tables({name: rows for name, (rows, _) in loaded.items()})
    return D.in_report_order(_written(spark, promises(t, _today(as_of), bom), output, "due_dates_from_exports"))
