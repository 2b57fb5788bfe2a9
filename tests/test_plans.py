"""Shape of the physical plans: no cartesian products, no Python in the date plan."""

import datetime as dt

from promiseflow.operators.load import order_load_bom
from promiseflow.plans.due_dates import due_dates, load_clean

BAD = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_due_date_plan_shape(spark, data_dir):
    t = load_clean(spark, f"{data_dir}/sf0.001")
    plan = _plan(due_dates(t, dt.date(2026, 10, 1), bom=True))
    assert not any(b in plan for b in BAD)
    assert "Window" in plan and "rangepartitioning" in plan


def test_order_joins_share_one_partitioning(spark, data_dir):
    t = load_clean(spark, f"{data_dir}/sf0.001")
    plan = _plan(order_load_bom(t))
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and all("hashpartitioning(order_id" in line for line in exchanges)
    assert not any(b in plan for b in BAD)
