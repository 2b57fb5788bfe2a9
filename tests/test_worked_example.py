"""A hand-computed example in both modes, plus edge cases around it.

All rows are made up for the test. Codes, plants and quantities are small so
every load, queue position and date can be checked by hand.
"""

import datetime as dt

from pyspark.sql import functions as F

from promiseflow.operators.cleaning import clean_tables
from promiseflow.operators.queue import running_fol
from promiseflow.operators.load import order_load_direct
from promiseflow.plans.due_dates import due_dates
from promiseflow.schemas import SCHEMAS

AS_OF = dt.date(2025, 10, 17)


def _frame(spark, table, rows, **fixed):
    names = [f.name for f in SCHEMAS[table].fields]
    full = [tuple(r.get(n, fixed.get(n)) for n in names) for r in rows]
    return spark.createDataFrame(full, SCHEMAS[table])


def example(spark, **changes):
    d = {
        "item_master": [dict(item_code="A", item_type_id=10), dict(item_code="B", item_type_id=20),
                        dict(item_code="S", item_type_id=30)],
        "ccr_master": [dict(ccr_id=1, ccr_code="CUT", residual_buffer=0.25),
                       dict(ccr_id=2, ccr_code="WELD", residual_buffer=0.5),
                       dict(ccr_id=3, ccr_code="PAINT", residual_buffer=0.75)],
        "item_plant_buffers": [dict(org_code="P1", item_number="A", procurement_buffer=3.0, production_buffer=4.0),
                               dict(org_code="P1", item_number="B", procurement_buffer=10.0, production_buffer=2.0)],
        "ccr_item_type_map": [dict(item_type_id=10, ccr_id=1, touch_time_in_mins=0.5),
                              dict(item_type_id=10, ccr_id=2, touch_time_in_mins=0.25),
                              dict(item_type_id=20, ccr_id=1, touch_time_in_mins=1.0),
                              dict(item_type_id=20, ccr_id=3, touch_time_in_mins=0.5),
                              dict(item_type_id=30, ccr_id=1, touch_time_in_mins=2.0),
                              dict(item_type_id=30, ccr_id=2, touch_time_in_mins=0.5)],
        "order_data": [dict(order_id="O1", item_id="A", pending_ccr_qty=720.0, route_id=1),
                       dict(order_id="O2", item_id="B", pending_ccr_qty=1440.0, route_id=2),
                       dict(order_id="O3", item_id="A", pending_ccr_qty=1440.0, route_id=1),
                       dict(order_id="O4", item_id="A", pending_ccr_qty=100.0, route_id=9)],
        "order_allocations": [dict(order_id="O1", item_code="A", plant_code="P1", order_remaining=720.0, batch_id=1),
                              dict(order_id="O2", item_code="B", plant_code="P1", order_remaining=720.0, batch_id=2),
                              dict(order_id="O3", item_code="A", plant_code="P1", order_remaining=1260.0, batch_id=3)],
        "component_allocations": [dict(order_id="O1", item_code="S", plant_code="P1", order_remaining=1440.0, batch_id=4),
                                  dict(order_id="O2", item_code="S", plant_code="P1", order_remaining=2880.0, batch_id=5)],
        "sequenced_orders": [dict(order_id="O1", item_id="A", cr_duedate="30-11-2025", seq=1, plant_id=1),
                             dict(order_id="O2", item_id="B", cr_duedate="20-10-2025", seq=2, plant_id=1),
                             dict(order_id="O3", item_id="A", cr_duedate="20-10-2025", seq=3, plant_id=1),
                             dict(order_id="O4", item_id="A", cr_duedate="20-10-2025", seq=4, plant_id=1)],
        "fol_data": [dict(ccr_id=1, fol_in_days=1.0), dict(ccr_id=2, fol_in_days=2.0), dict(ccr_id=3, fol_in_days=0.5)],
        "plant_master": [dict(plant_id=1, plant_code="P1")],
        "route_details": [dict(route_id=1, ccr_id=1), dict(route_id=1, ccr_id=2),
                          dict(route_id=2, ccr_id=1), dict(route_id=2, ccr_id=3)],
    }
    d.update(changes)
    return clean_tables({t: _frame(spark, t, rows) for t, rows in d.items()})


def dates_of(df):
    return {(r.order_id, r.item_id): (r.ccr_code_with_max_fol, r.residual_buffer, r.fol_duedate,
                                      r.buffer_duedate, r.due_date) for r in df.collect()}


D = dt.date


def test_direct_mode(spark):
    got = dates_of(due_dates(example(spark), AS_OF, bom=False))
    assert got == {
        ("O1", "A"): ("WELD", 0.5, D(2025, 10, 24), D(2025, 10, 24), D(2025, 11, 30)),
        ("O2", "B"): ("CUT", 0.75, D(2025, 10, 23), D(2025, 10, 29), D(2025, 10, 29)),
        ("O3", "A"): ("WELD", 0.5, D(2025, 10, 30), D(2025, 10, 24), D(2025, 10, 30)),
    }


def test_bom_mode(spark):
    got = dates_of(due_dates(example(spark), AS_OF, bom=True))
    assert got == {
        ("O1", "A"): ("WELD", 0.5, D(2025, 10, 26), D(2025, 10, 24), D(2025, 11, 30)),
        ("O2", "B"): ("CUT", 0.75, D(2025, 10, 23), D(2025, 10, 29), D(2025, 10, 29)),
        ("O3", "A"): ("WELD", 0.5, D(2025, 10, 29), D(2025, 10, 24), D(2025, 10, 29)),
    }


def test_queue_positions(spark):
    t = example(spark)
    fol = running_fol(order_load_direct(t), t["fol_data"])
    got = {(r.order_id, r.ccr_code): r.fol_on_ccr for r in fol.collect()}
    assert got == {("O1", "CUT"): 1440.0, ("O1", "WELD"): 2880.0, ("O2", "CUT"): 2880.0,
                   ("O2", "PAINT"): 720.0, ("O3", "CUT"): 5760.0, ("O3", "WELD"): 8640.0}


def test_missing_backlog_voids_queue(spark):
    t = example(spark, fol_data=[dict(ccr_id=2, fol_in_days=2.0), dict(ccr_id=3, fol_in_days=0.5)])
    load = order_load_direct(t)
    voided = {(r.order_id, r.ccr_code): r.fol_on_ccr for r in running_fol(load, t["fol_data"]).collect()}
    assert voided[("O1", "CUT")] is None and voided[("O3", "CUT")] is None
    zero = {(r.order_id, r.ccr_code): r.fol_on_ccr
            for r in running_fol(load, t["fol_data"], nulls="zero").collect()}
    assert [zero[("O1", "CUT")], zero[("O2", "CUT")], zero[("O3", "CUT")]] == [0.0, 1440.0, 4320.0]
    got = dates_of(due_dates(t, AS_OF, bom=False))
    assert got[("O2", "B")][0] == "PAINT"


def test_null_load_after_first_row_voids_rest(spark):
    od = [dict(order_id="O1", item_id="A", pending_ccr_qty=720.0, route_id=1),
          dict(order_id="O2", item_id="B", pending_ccr_qty=None, route_id=2),
          dict(order_id="O3", item_id="A", pending_ccr_qty=1440.0, route_id=1)]
    t = example(spark, order_data=od)
    fol = {(r.order_id, r.ccr_code): r.fol_on_ccr
           for r in running_fol(order_load_direct(t), t["fol_data"]).collect()}
    assert fol[("O1", "CUT")] == 1440.0 and fol[("O2", "CUT")] is None and fol[("O3", "CUT")] is None
    assert fol[("O2", "PAINT")] == 720.0
    assert dates_of(due_dates(t, AS_OF, bom=False))[("O2", "B")][2] is None


def test_tied_backlog_goes_to_lowest_seq(spark):
    t = example(spark, fol_data=[dict(ccr_id=1, fol_in_days=1.0), dict(ccr_id=2, fol_in_days=1.0),
                                 dict(ccr_id=3, fol_in_days=0.5)])
    assert dates_of(due_dates(t, AS_OF, bom=False))[("O1", "A")][0] == "CUT"


def test_duplicate_buffer_rows_multiply(spark):
    buffers = [dict(org_code="P1", item_number="A", procurement_buffer=3.0, production_buffer=4.0),
               dict(org_code="P1", item_number="B", procurement_buffer=10.0, production_buffer=2.0),
               dict(org_code="P1", item_number="B", procurement_buffer=20.0, production_buffer=2.0)]
    rows = [r for r in due_dates(example(spark, item_plant_buffers=buffers), AS_OF, bom=False).collect()
            if r.order_id == "O2"]
    assert len(rows) == 2 and {r.due_date for r in rows} == {D(2025, 11, 8)}


def test_export_dirt_is_cleaned(spark):
    # Made-up dirty export: padded codes, tabs, no-break spaces and null tokens.
    seq = [dict(order_id=" O1\t", item_id="A ", cr_duedate=" 30/11/2025 ", seq=1, plant_id=1),
           dict(order_id="O2", item_id="B", cr_duedate="2025-10-20", seq=2, plant_id=1),
           dict(order_id="O3", item_id="A", cr_duedate="20.10.2025", seq=3, plant_id=1),
           dict(order_id="nan", item_id="A", cr_duedate="NaT", seq=5, plant_id=1)]
    got = dates_of(due_dates(example(spark, sequenced_orders=seq), AS_OF, bom=False))
    assert set(got) == {("O1", "A"), ("O2", "B"), ("O3", "A")}
    assert got[("O1", "A")][4] == D(2025, 11, 30)


def test_result_ignores_input_order_and_partitioning(spark):
    t = example(spark)
    t2 = dict(t, sequenced_orders=t["sequenced_orders"].repartition(3).orderBy(F.rand(7)))
    a = sorted(map(tuple, due_dates(t, AS_OF).collect()))
    b = sorted(map(tuple, due_dates(t2, AS_OF).collect()))
    assert a == b


def test_due_date_never_before_a_candidate(spark):
    for r in due_dates(example(spark), AS_OF, bom=True).collect():
        for c in (r.cr_duedate, r.fol_duedate, r.buffer_duedate):
            assert c is None or r.due_date >= c


def test_zero_policy_never_promises_earlier(spark, data_dir):
    from promiseflow.plans.due_dates import load_clean
    t = load_clean(spark, f"{data_dir}/sf0.001")
    as_of = dt.date(2026, 10, 1)
    strict = {(r.order_id, r.item_id): r.fol_duedate for r in due_dates(t, as_of).collect()}
    zero = {(r.order_id, r.item_id): r.fol_duedate for r in due_dates(t, as_of, nulls="zero").collect()}
    assert strict.keys() == zero.keys()
    assert all(zero[k] >= v for k, v in strict.items() if v is not None and zero[k] is not None)
