"""Comparisons of promise dates and work lists on rows computed by hand; all orders are made up for the test."""

import datetime as dt

from promiseflow.operators.dates import due_date_changes
from promiseflow.operators.reports import ccr_work_list, queue_order_comparison
from promiseflow.plans.jobs import log_changes

DAY = dt.date(2026, 10, 1)
DUE = "order_id string, item_id string, cr_duedate date, due_date date"


def day(n):
    return None if n is None else DAY + dt.timedelta(days=n)


def due_table(spark, dates):
    """Lines with the given promise dates; each stands twice, as a line with two buffer rows does."""
    return spark.createDataFrame([(o, "FG1", None, day(n)) for o, n in dates.items()] * 2, DUE)


def test_changes_name_how_each_line_moved(spark):
    before = due_table(spark, {"gone": 1, "later": 1, "earlier": 5, "same": 2, "never": None, "lost": 3, "found": None})
    now = due_table(spark, {"new": 1, "later": 4, "earlier": 3, "same": 2, "never": None, "lost": None, "found": 3})
    got = {r.order_id: (r.prior_due_date, r.due_date, r.shift_days, r.change) for r in due_date_changes(before, now).collect()}
    assert got == {
        "gone": (day(1), None, None, "removed"), "new": (None, day(1), None, "added"),
        "later": (day(1), day(4), 3, "later"), "earlier": (day(5), day(3), -2, "earlier"), "same": (day(2), day(2), 0, "same"),
        "never": (None, None, None, "same"), "lost": (day(3), None, None, "undated"), "found": (None, day(3), None, "dated")}
    # Swapping the runs swaps the dates and turns the shifts round.
    back = {r.order_id: (r.due_date, r.prior_due_date, None if r.shift_days is None else -r.shift_days)
            for r in due_date_changes(now, before).collect()}
    assert back == {order: row[:3] for order, row in got.items()}


def test_log_replaces_only_the_same_comparison(spark, tmp_path):
    log = f"file://{tmp_path}/log"
    one, two = due_table(spark, {"a": 1, "b": 1}), due_table(spark, {"a": 2})
    log_changes(due_date_changes(one, two), log, day(-7), day(0))
    log_changes(due_date_changes(two, one), log, day(0), day(7))
    again = log_changes(due_date_changes(two, two), log, day(-7), day(0))
    assert [(r.order_id, r.change) for r in again.collect()] == [("a", "same")]
    assert {(r.prior_as_of, r.as_of, r.order_id, r.change) for r in spark.read.parquet(log).collect()} == {
        (day(-7), day(0), "a", "same"), (day(0), day(7), "a", "earlier"), (day(0), day(7), "b", "added")}
    log_changes(due_date_changes(two, two).where("false"), log, day(-7), day(0))
    assert spark.read.parquet(log).count() == 2


def test_comparison_counts_a_line_once(spark):
    rows = [("a", "o1", "i", day(1), day(4)), ("a", "o1", "i", day(1), day(4)), ("a", "o2", "i", None, day(4)),
            ("a", "o3", "i", day(4), day(4)), ("a", "o4", "i", day(0), None), ("b", "o1", "i", day(1), day(1))]
    df = spark.createDataFrame(rows, f"queue_order string, {DUE}")
    assert sorted(map(tuple, queue_order_comparison(df).collect())) == [("a", 4, 1, 3), ("b", 1, 0, 0)]


def test_work_list_ends_at_the_horizon(spark):
    rows = [(1, "C1", "o1", "i", 10.0, 0.0), (1, "C1", "o1", "i", None, 1439.0), (1, "C1", "o2", "i", 5.0, 1440.0),
            (1, "C1", None, "i", 5.0, 0.0), (1, "C1", "o3", "i", None, 2880.0), (2, "C2", "o3", "i", None, 2879.9999999999)]
    fol = spark.createDataFrame(rows, "ccr_id long, ccr_code string, order_id string, item_id string, orderload_on_ccr double, fol_on_ccr double")

    def listed(horizon):
        master = spark.createDataFrame([(1, horizon), (2, horizon)], "ccr_id long, schedule_horizon long")
        return {(r.ccr_id, r.order_id): (r.load_minutes, r.done_minutes, r.work_date) for r in ccr_work_list(fol, master, DAY).collect()}

    assert listed(2) == {(1, "o1"): (10.0, 1439.0, day(0)), (1, "o2"): (5.0, 1440.0, day(1))}
    assert listed(0) == {}
    # A longer horizon only adds rows; a sum a hair under two days counts as two.
    assert listed(3) == listed(2) | {(1, "o3"): (None, 2880.0, day(2)), (2, "o3"): (None, 2879.9999999999, day(2))}
