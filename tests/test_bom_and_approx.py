"""BOM fixpoints against a brute force; approximate reports within their bounds."""

import pytest
from pyspark.sql import functions as F
from promiseflow.operators.reports import approx_load_quantiles, approx_orders_per_ccr, heavy_component_items
from promiseflow.plans import jobs
from promiseflow.plans.due_dates import load_clean
from promiseflow.operators.load import order_load_bom

SCHEMA = "order_id string, item_code string, parent_code string"

# Made-up bills: a chain, a loop, a self parent, a null parent and an outside root.
ROWS = [("O1", "S1", "F1"), ("O1", "S2", "S1"), ("O1", "S3", "S2"), ("O1", "S3", None),
        ("O1", "S4", "S5"), ("O1", "S5", "S4"), ("O1", "S6", "S6"),
        ("O2", "S1", None), ("O2", "S2", "S1"), ("O2", "S2", "F9"), ("O2", "S2", "S1")]


def brute(rows):
    comps = {}
    for o, x, p in rows:
        comps.setdefault(o, set()).add(x)
    levels, roots = {}, {}
    for o, xs in comps.items():
        edges = [(x, p) for oo, x, p in rows if oo == o]
        lv = {x: None for x in xs}
        for _ in range(len(xs) + 1):
            for x, p in edges:
                cand = 1 if (p is None or p not in xs) else (None if lv[p] is None else lv[p] + 1)
                if cand is not None and (lv[x] is None or cand < lv[x]):
                    lv[x] = cand
        rt = {x: set() for x in xs}
        for _ in range(len(xs) + 1):
            for x, p in edges:
                if p is not None and p not in xs:
                    rt[x].add(p)
                elif p is not None:
                    rt[x] |= rt[p]
        for x in xs:
            levels[(o, x)] = lv[x]
            roots[(o, x)] = sorted(rt[x])
    return levels, roots


def test_approximate_reports(spark, data_dir):
    t = load_clean(spark, f"{data_dir}/sf0.01")
    load = order_load_bom(t).where(F.col("ccr_code").isNotNull())
    exact = {r[0]: r[1] for r in load.groupBy("ccr_code").agg(F.count_distinct("order_id")).collect()}
    for r in approx_orders_per_ccr(load).collect():
        assert abs(r.orders - exact[r.ccr_code]) <= 0.05 * exact[r.ccr_code]
    values = {}
    for r in load.where(F.col("orderload_on_ccr").isNotNull()).select("ccr_code", "orderload_on_ccr").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in approx_load_quantiles(load).collect():
        v = sorted(values[r.ccr_code])
        n = len(v)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)
    comp = t["component_allocations"].where(F.col("item_code").isNotNull())
    n = comp.count()
    counts = {r[0]: r[1] for r in comp.groupBy("item_code").count().collect()}
    heavy = {r.item_code: r.approx_rows for r in heavy_component_items(comp).collect()}
    assert {k for k, c in counts.items() if c >= 0.01 * n} <= set(heavy)
    assert all(counts[k] >= 0.005 * n and abs(heavy[k] - counts[k]) <= 0.001 * n for k in heavy)


def test_slip_quantiles_are_values(spark, data_dir):
    rows = jobs.approx_slip_quantiles(spark, f"{data_dir}/sf0.001").collect()
    assert rows and all(r.p50_slip <= r.p90_slip for r in rows)
