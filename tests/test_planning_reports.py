"""Speed-up gains, component shortages and request histories; all orders are made up for the test."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from promiseflow.operators.dates import buffer_due_date, final_due_date, fol_due_date, one_per_line
from promiseflow.operators.lines import top_residual_buffer
from promiseflow.operators.queue import running_fol
from promiseflow.operators.reports import ccr_speedup_gain, component_shortage_impact
from promiseflow.plans.jobs import add_export, read_history

DAY = dt.date(2026, 10, 1)


def day(n):
    return None if n is None else DAY + dt.timedelta(days=n)


def test_speedup_gain_equals_running_every_queue_again(spark):
    rng = random.Random(8)
    rows = [(f"o{i}", "i", day(rng.choice([None, rng.randint(0, 9)])) if i % 4 else None, i, "P", ccr, f"C{ccr}", 0.5,
             rng.choice([None, 100.0 * rng.randint(0, 30)])) for i in range(25) for ccr in rng.sample([1, 2, 3], rng.randint(1, 3))]
    load = spark.createDataFrame(rows, "order_id string, item_id string, cr_duedate date, seq long, plant_code string, ccr_id long, "
                                       "ccr_code string, residual_buffer double, orderload_on_ccr double").cache()
    backlog = spark.createDataFrame([(1, 2.0), (2, None), (3, 1.0)], "ccr_id long, fol_in_days double")
    buffers = spark.createDataFrame([("P", "i", 1.0, 1.0), ("P", "i", 1.0, 2.0)],
                                    "org_code string, item_number string, procurement_buffer double, production_buffer double")
    master = spark.createDataFrame([(c, f"C{c}") for c in (1, 2, 3, 4)], "ccr_id long, ccr_code string")

    def lateness(ccr=None, speedup=1.0):
        scale = F.when(F.col("ccr_id").eqNullSafe(F.lit(ccr)), speedup).otherwise(1.0)
        fol = running_fol(load.withColumn("orderload_on_ccr", F.col("orderload_on_ccr") / scale),
                          backlog.withColumn("fol_in_days", F.col("fol_in_days") / scale), nulls="zero")
        due = final_due_date(buffer_due_date(fol_due_date(top_residual_buffer(fol), buffers, DAY), DAY))
        dated = due.where("fol_duedate is not null").select("order_id").distinct()
        return {r.order_id: max((r.due_date - r.cr_duedate).days, 0)
                for r in one_per_line(due).where("cr_duedate is not null").join(dated, "order_id", "left_semi").collect()}

    fol = running_fol(load, backlog, nulls="zero")
    gain = {r.ccr_id: r[2:] for r in ccr_speedup_gain(fol, top_residual_buffer(fol), buffers, master, DAY, 4.0).collect()}
    base = lateness()
    for ccr in (1, 2, 3):
        own = lateness(ccr, 4.0)
        assert gain[ccr] == (sum(base[o] > 0 == own[o] for o in base), sum(base[o] - own[o] for o in base))
    assert gain[4] == (0, 0) and max(gain.values()) > (0, 0)
    assert {r[2:] for r in ccr_speedup_gain(fol, top_residual_buffer(fol), buffers, master, DAY, 1.0).collect()} == {(0, 0)}


def test_history_grows_by_one_export_at_a_time(spark, tmp_path):
    store = f"file://{tmp_path}/history"

    def export(n, lines):
        """Lines as order -> (request day, plant); each stands twice, the second time later in the queue with other values."""
        rows = [(o, "i", day(asked), 1, plant) for o, (asked, plant) in lines.items()]
        rows += [(o, "i", day(50), 2, 9) for o in lines] + [(None, "i", None, 1, 1)]
        add_export(spark, store, spark.createDataFrame(rows, "order_id string, item_id string, cr_duedate date, seq long, plant_id long"), day(n))

    def runs():
        return sorted(((r.order_id, r.cr_duedate, r.plant_id, r.valid_from, r.valid_to) for r in read_history(spark, store).collect()), key=str)

    export(0, {"stays": (None, 1), "moves": (3, 1), "leaves": (4, 1)})
    export(7, {"stays": (None, 1), "moves": (None, 1), "new": (5, 2)})
    expected = sorted([("stays", None, 1, day(0), None), ("moves", day(3), 1, day(0), day(7)), ("moves", None, 1, day(7), None),
                       ("leaves", day(4), 1, day(0), day(7)), ("new", day(5), 2, day(7), None)], key=str)
    assert runs() == expected
    export(7, {"stays": (1, 1)})
    export(0, {})
    assert runs() == expected  # exports added before change nothing
    with pytest.raises(ValueError):
        export(3, {})
    export(14, {"leaves": (4, 1), "stays": (None, 1)})
    assert ("leaves", day(4), 1, day(14), None) in runs() and ("leaves", day(4), 1, day(0), day(7)) in runs()
    assert sum(r[4] is None for r in runs()) == 2
