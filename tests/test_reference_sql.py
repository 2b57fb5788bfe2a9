"""Each query against its DuckDB reference statement on the generated tables."""

import datetime as dt

import pytest

import oracle
from promiseflow.operators import  load
from promiseflow.plans import jobs

AS_OF = dt.date(2026, 10, 1)

# The table copy with nulls, repeated rows and repeated keys, for the queries
# where those matter most.
ODD_CASES = ("queue_order_comparison", "ccr_work_list", "due_date_change_log", "ccr_capacity_days", "line_slack_report", "due_dates_bom", "due_dates_direct", "due_dates_nulls_zero", "running_fol_from_zero",
             "ccr_queue_summary", "duplicate_key_report", "bom_levels", "bom_root_items", "undated_lines",
             "sequence_conflicts", "route_containment", "referential_integrity_report", "clean_tables_report")


def test_sorted_output_order(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    got = [(r.seq, r.order_id, r.item_id) for r in jobs.due_dates_bom(spark, folder, as_of=AS_OF).collect()]
    key = [((s is None, s or 0), o, i) for s, o, i in got]
    assert key == sorted(key)
