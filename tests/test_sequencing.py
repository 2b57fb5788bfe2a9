"""New queue positions: every line once, and no later in all than the orders they are chosen from."""

import datetime as dt

from promiseflow.operators.cleaning import clean_frame
from promiseflow.operators.queue import positions
from promiseflow.operators.reports import queue_order_comparison
from promiseflow.plans import jobs
from promiseflow.plans.due_dates import load_clean, promises_by_order

DAY = dt.date(2026, 10, 1)


def test_positions_count_up_in_order(spark):
    rows = [(f"o{i:03d}", "i", None if i % 7 == 0 else i % 10) for i in range(500)]
    found = positions(spark.createDataFrame(rows, "order_id string, item_id string, k long").repartition(5), ("k",), "n").collect()
    expected = sorted(rows, key=lambda r: (r[2] is None, r[2] or 0, r[0]))
    assert [tuple(r)[:3] for r in sorted(found, key=lambda r: r.n)] == expected
    assert sorted(r.n for r in found) == list(range(1, 501))


def test_new_sequence_is_whole_and_not_later(spark, data_dir, tmp_path):
    folder, output = f"{data_dir}/sf0.001", f"file://{tmp_path}/next"
    lines = jobs.sequence_order_book(spark, folder, DAY, output)
    t = load_clean(spark, folder)
    known = t["sequenced_orders"].dropna(subset=["order_id", "item_id"]).select("order_id", "item_id").distinct()
    n = known.count()
    assert sorted(r.seq for r in lines.collect()) == list(range(1, n + 1))
    assert lines.join(known, ["order_id", "item_id"]).count() == n
    # The written copy is the export with new positions, and the next run is as late as promised at most.
    copy = spark.read.parquet(f"{output}/sequenced_orders.parquet")
    before = spark.read.parquet(f"{folder}/sequenced_orders.parquet")
    assert copy.drop("seq").exceptAll(before.drop("seq").select(copy.drop("seq").columns)).count() == 0 and copy.count() == before.count()

    def late(tables, orders):
        return {r.queue_order: r.late_days for r in queue_order_comparison(promises_by_order(tables, DAY, orders)).collect()}

    old = late(t, {"supplied": ("seq",), "customer_date": ("cr_duedate", "seq")})
    new = late(t | {"sequenced_orders": clean_frame(copy)}, {"new": ("seq",)})
    assert new["new"] <= 1.01 * min(old.values())
