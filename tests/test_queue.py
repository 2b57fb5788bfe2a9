"""The two-level prefix sum agrees with a brute force."""

import random

import pytest
from pyspark.sql import functions as F

from promiseflow.operators.queue import (queue_order, running_fol, running_fol_by_order, running_fol_from_zero,
                                         split_queues)
from promiseflow.session import configure

SCHEMA = ("ccr_id long, ccr_code string, order_id string, item_id string, seq long, orderload_on_ccr double, "
          "cr_duedate date, plant_code string, residual_buffer double")


def made_up_rows(n, seed):
    # Made-up queue rows: a hot resource, ties on seq, null seq, null loads, exact repeats.
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        ccr = 1 if rng.random() < 0.6 else rng.randint(2, 5)
        seq = None if rng.random() < 0.05 else rng.randint(1, n // 3)
        load = None if rng.random() < 0.03 else float(rng.randint(0, 64)) / 4
        rows.append((ccr, f"C{ccr}", f"SO{rng.randint(1, n):06d}", f"FG{rng.randint(1, 9)}", seq, load,
                     None, "P1", 0.5))
    rows += rows[: n // 20]
    return rows


def last(*values):
    """Sort key with nulls last."""
    return tuple((v is None, 0 if v is None else v) for v in values)


def supplied(r):
    return last(r[4], r[2], r[3], r[5])


def brute_force(rows, fol_days, order=supplied):
    queues = {}
    for r in rows:
        queues.setdefault(r[0], []).append(r)
    out = []
    for ccr, q in queues.items():
        q.sort(key=order)
        opening = fol_days.get(ccr)
        total, void = 0.0, opening is None
        for k, r in enumerate(q):
            if k > 0:
                if r[5] is None:
                    void = True
                else:
                    total += r[5]
            out.append((ccr, r[2], r[3], r[4], r[5], None if void else opening * 1440 + total))
    return in_order(out)


def in_order(rows):
    # Rows tied on every ordering column may exchange values, so results are compared as multisets.
    return sorted(map(tuple, rows), key=lambda x: last(*x))


@pytest.mark.parametrize("range_rows", [None, 1, 20])
def test_queue_matches_brute_force(spark, range_rows):
    rows = made_up_rows(400, range_rows or 2)
    df = spark.createDataFrame(rows, SCHEMA)
    fol = spark.createDataFrame([(1, 2.0), (2, 0.5), (3, None), (4, 1.0)], "ccr_id long, fol_in_days double")
    expected = brute_force(rows, {1: 2.0, 2: 0.5, 4: 1.0})
    got = running_fol(df, fol, range_rows=range_rows)
    assert in_order(got.select("ccr_id", "order_id", "item_id", "seq", "orderload_on_ccr", "fol_on_ccr").collect()) == expected


def test_several_queue_orders_at_once(spark):
    rows = made_up_rows(300, 5)
    df = spark.createDataFrame(rows, SCHEMA)
    fol = spark.createDataFrame([(c, 1.0) for c in range(1, 6)], "ccr_id long, fol_in_days double")
    orders = {"supplied": ("seq",), "last_first": ("-seq",), "small_first": ("orderload_on_ccr", "seq")}
    keys = {"supplied": supplied, "last_first": lambda r: last(None if r[4] is None else -r[4], r[2], r[3], r[5]),
            "small_first": lambda r: last(r[5], r[4], r[2], r[3])}
    got = running_fol_by_order(df, fol, orders).cache()
    assert got.count() == 3 * len(rows)
    for name, order_by in orders.items():
        expected = brute_force(rows, dict.fromkeys(range(1, 6), 1.0), keys[name])
        for found in (got.where(F.col("queue_order") == name), running_fol(df, fol, order_by=order_by)):
            assert in_order(found.select("ccr_id", "order_id", "item_id", "seq", "orderload_on_ccr", "fol_on_ccr").collect()) == expected


def test_from_zero_counts_the_work_ahead(spark):
    rows = [r for r in dict.fromkeys(made_up_rows(300, 3))]
    got = {tuple(r)[:3]: r.fol_on_ccr for r in running_fol_from_zero(spark.createDataFrame(rows, SCHEMA))
           .select("ccr_id", "order_id", F.struct("item_id", "seq", "orderload_on_ccr"), "fol_on_ccr").collect()}
    order = sorted(rows, key=lambda r: ((r[4] is None, r[4] or 0), r[2], r[3], (r[5] is None, r[5] or 0.0)))
    ahead = {}
    for r in order:
        assert got[r[0], r[2], (r[3], r[4], r[5])] == ahead.get(r[0], 0.0)
        ahead[r[0]] = ahead.get(r[0], 0.0) + (r[5] or 0.0)


def test_queue_never_falls_for_non_negative_loads(spark):
    rows = [r for r in made_up_rows(300, 4) if r[5] is not None]
    df = spark.createDataFrame(rows, SCHEMA)
    fol = spark.createDataFrame([(c, 1.0) for c in range(1, 6)], "ccr_id long, fol_in_days double")
    got = running_fol(df, fol).collect()
    by = {}
    for r in got:
        by.setdefault(r.ccr_id, []).append(r)
    for q in by.values():
        q.sort(key=lambda r: ((r.seq is None, r.seq or 0), r.order_id, r.item_id, r.orderload_on_ccr))
        values = [r.fol_on_ccr for r in q]
        assert all(a <= b for a, b in zip(values, values[1:]))


def test_hot_queue_without_positions_is_split(spark):
    # Made-up rows of one resource, all without seq and with ids that start alike.
    rows = [(1, "C1", f"SO00000000{i:05d}", "FG1", None, 1.0, None, "P1", 0.5) for i in range(3000)]
    df = spark.createDataFrame(rows, SCHEMA)
    sizes = [r["count"] for r in split_queues(df, ["ccr_id"], queue_order(), 100).groupBy("_range").count().collect()]
    assert len(sizes) > 15 and max(sizes) < 1000
    fol = spark.createDataFrame([(1, 0.0)], "ccr_id long, fol_in_days double")
    got = running_fol(df, fol, range_rows=100).orderBy("order_id").collect()
    assert [r.fol_on_ccr for r in got] == [float(i) for i in range(3000)]


def test_load_rows_are_shuffled_once(spark):
    fol = spark.createDataFrame([(1, 0.0)], "ccr_id long, fol_in_days double")
    df = running_fol(spark.createDataFrame(made_up_rows(50, 6), SCHEMA), fol)
    plan = df._jdf.queryExecution().executedPlan().toString().splitlines()
    # Only the load rows have a request date; totals and splits are shuffled without it.
    assert sum("Exchange" in above and "cr_duedate" in below for above, below in zip(plan, plan[1:])) == 1


def test_rows_carry_no_list_of_their_queue_splits(spark):
    rows = spark.range(3000).select((F.col("id") % 3).alias("ccr_id"), F.col("id").alias("seq"))
    ranged = split_queues(rows, ["ccr_id"], [F.col("seq")], 20)
    assert "Join" not in ranged._jdf.queryExecution().optimizedPlan().toString()
    ends = ranged.groupBy("ccr_id", "_range").agg(F.min("seq").alias("first"), F.max("seq").alias("last")).orderBy("ccr_id", "_range").collect()
    assert len(ends) > 60 and all(a.ccr_id < b.ccr_id or a.last < b.first for a, b in zip(ends, ends[1:]))


def test_tasks_stay_small_when_tables_grow(spark):
    configure(spark)
    dealt = spark.range(10_000_000).select(F.xxhash64("id").alias("order_id")).repartition("order_id")
    assert dealt.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 1_200_000


def test_large_files_are_read_in_pieces(spark, tmp_path):
    configure(spark)
    spark.range(6_000_000).select(F.xxhash64("id").alias("order_id")).coalesce(1).write.parquet(f"{tmp_path}/rows")
    spark.conf.set("spark.sql.files.minPartitionNum", "1")  # as if the tables were large for the cores
    try:
        assert spark.read.parquet(f"{tmp_path}/rows").rdd.getNumPartitions() >= 3
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
