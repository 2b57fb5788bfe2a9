"""Planner-facing analytics over loads, queues and promise dates.

All are grouped aggregations with partial (map-side) aggregation; windows run
only over already-aggregated tables; the approximate ones use HyperLogLog++
and the Greenwald-Khanna quantile sketch, whose state per group is bounded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .dates import buffer_due_date, date_ctes, final_due_date, fol_due_date, one_per_line
from .queue import place, queue_order

LATE_COLUMNS = ("order_id", "item_id", "seq", "cr_duedate", "due_date", "slip_days")


def ccr_queue_summary(fol_rows: DataFrame) -> DataFrame:
    """Per resource: queue length, lines, total and voided load, opening and final depth."""
    last = F.max(F.struct(place(queue_order()).alias("k"), F.col("fol_on_ccr").isNull().alias("void"),
                          F.col("fol_on_ccr").alias("fol")))  # among equal last rows a voided one is the last
    line = F.when(F.col("order_id").isNotNull() & F.col("item_id").isNotNull(),
                  F.struct("order_id", "item_id"))
    return (fol_rows.groupBy("ccr_id")
            .agg(F.max("ccr_code").alias("ccr_code"),
                 F.count(F.lit(1)).alias("queue_rows"),
                 F.count_distinct(line).alias("lines"),
                 F.sum("orderload_on_ccr").alias("total_load"),
                 F.count(F.when(F.col("orderload_on_ccr").isNull(), 1)).alias("null_loads"),
                 (F.max("fol_in_days") * 1440.0).alias("opening_minutes"),
                 last.getField("fol").alias("final_fol")))


def ccr_capacity_days(fol_rows: DataFrame, ccr_master: DataFrame, fol_data: DataFrame) -> DataFrame:
    """Depth of every resource's queue in days of its own capacity and of its own working hours.

    ``fol_rows`` are queue rows in which missing values count as zero. A resource
    without any has its opening backlog only. A capacity that is not a positive
    number gives null.
    """
    def per(divisor):
        return F.when((divisor > 0) & ~F.isnan(divisor), F.col("queue_minutes") / divisor)

    depth = ccr_queue_summary(fol_rows).select("ccr_id", "final_fol")
    opening = fol_data.groupBy("ccr_id").agg((F.max("fol_in_days") * 1440.0).alias("opening"))
    return (ccr_master.select("ccr_id", "ccr_code", "capacity_per_day", "working_hours_per_day").distinct()
            .join(depth, "ccr_id", "left").join(opening, "ccr_id", "left")
            .withColumn("queue_minutes", F.coalesce("final_fol", "opening", F.lit(0.0))).drop("final_fol", "opening")
            .withColumn("capacity_days", per(F.col("capacity_per_day")))
            .withColumn("working_days", per(F.col("working_hours_per_day") * 60.0)))


def line_slack_report(due: DataFrame) -> DataFrame:
    """Per order line: days between load-based and customer date, and days its promise would gain without load."""
    other = F.greatest("cr_duedate", "buffer_duedate")
    return (due.groupBy("order_id", "item_id")
            .agg(*[F.max(c).alias(c) for c in ("ccr_code_with_max_fol", "cr_duedate", "fol_duedate", "due_date", "buffer_duedate")])
            .withColumn("slack_days", F.datediff("cr_duedate", "fol_duedate").cast("bigint"))
            .withColumn("gain_days", F.datediff("due_date", other).cast("bigint")).drop("buffer_duedate"))


def slack_by_bottleneck(slack: DataFrame) -> DataFrame:
    """Lines of each bottleneck resource and the days they would gain in all."""
    return slack.groupBy("ccr_code_with_max_fol").agg(F.count(F.lit(1)).alias("lines"), F.sum("gain_days").alias("gain_days"))


#: Ways to queue the order book, as SQL expressions over the load rows that come before order and item.
QUEUE_ORDERS = {
    "supplied": ("seq",),
    "customer_date": ("cr_duedate", "seq"),
    "shortest_load": ("round(orderload_on_ccr, 6)", "seq"),
}


def queue_order_comparison(due_by_order: DataFrame) -> DataFrame:
    """Lines, late lines and days late in all under each queue order; a line counts once."""
    late = F.col("due_date") > F.col("cr_duedate")
    return one_per_line(due_by_order, ("queue_order",)).groupBy("queue_order").agg(
        F.count("*").alias("lines"), F.count_if(late).alias("late_lines"),
        F.coalesce(F.sum(F.when(late, F.date_diff("due_date", "cr_duedate"))), F.lit(0)).cast("long").alias("late_days"))


def ccr_work_list(fol_rows: DataFrame, ccr_master: DataFrame, as_of: dt.date) -> DataFrame:
    """Lines that each resource should finish within its schedule horizon, with the day.

    A line is done on a resource when the queue is worked off up to its last row there. Rows
    without order or item aren't listed, though the lines behind them wait for their load.
    """
    days = F.floor(F.round(F.col("done_minutes") / 1440.0, 9))
    return (fol_rows.dropna(subset=["order_id", "item_id"]).groupBy("ccr_id", "ccr_code", "order_id", "item_id")
            .agg(F.sum("orderload_on_ccr").alias("load_minutes"), F.max("fol_on_ccr").alias("done_minutes"))
            .join(ccr_master.select("ccr_id", "schedule_horizon"), "ccr_id")
            .where(days < F.col("schedule_horizon"))
            .withColumn("work_date", F.date_add(F.lit(as_of), days.cast("int"))).drop("schedule_horizon"))


def ccr_speedup_gain(fol_rows: DataFrame, top_lines: DataFrame, item_plant_buffers: DataFrame, ccr_master: DataFrame,
                     as_of: dt.date, speedup: float = 2.0) -> DataFrame:
    """Late lines and late days that would go if one resource alone worked ``speedup`` times as fast.

    A faster resource divides its own loads and queue depths and leaves all others as they are. So a
    line's dates follow from its largest values on the other resources, and no queue is run again.
    Expects queues in which nulls count as zero.
    """
    line, run = ["order_id", "item_id"], ("faster",)
    own = fol_rows.dropna(subset=line).groupBy(*line, "ccr_id").agg(F.max("orderload_on_ccr").alias("load"), F.max("fol_on_ccr").alias("fol"))
    others = Window.partitionBy(*line).orderBy("ccr_id")
    before, after = others.rowsBetween(Window.unboundedPreceding, -1), others.rowsBetween(1, Window.unboundedFollowing)

    def largest(c: str) -> Column:
        return F.greatest(F.max(c).over(before), F.max(c).over(after), F.col(c) / speedup)

    runs = own.select(*line, F.col("ccr_id").alias("faster"), largest("load").alias("max_orderload_on_ccr"), largest("fol").alias("max_fol_on_ccr"))
    faster = top_lines.drop("max_orderload_on_ccr", "max_fol_on_ccr").join(runs, line)
    both = top_lines.withColumn("faster", F.lit(None).cast("bigint")).unionByName(faster)
    due = final_due_date(buffer_due_date(fol_due_date(both, item_plant_buffers, as_of, run), as_of, run), run)
    late = (due.groupBy(*run, *line).agg(F.max("cr_duedate").alias("asked"), F.max("due_date").alias("due"), F.max("fol_duedate").alias("queued"))
            .where("asked is not null").withColumn("days", F.greatest(F.date_diff("due", "asked"), F.lit(0))))
    base = late.where("faster is null and queued is not null").select(*line, F.col("days").alias("base_days"))
    gain = late.where("faster is not null").join(base, line).groupBy("faster").agg(
        F.count_if((F.col("base_days") > 0) & (F.col("days") == 0)).alias("late_lines_saved"), F.sum(F.col("base_days") - F.col("days")).alias("late_days_saved"))
    return ccr_master.join(gain, F.col("ccr_id") == F.col("faster"), "left").select(
        "ccr_id", "ccr_code", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("late_lines_saved", "late_days_saved")))


def component_shortage_impact(component_allocations: DataFrame, roots: DataFrame, due: DataFrame) -> DataFrame:
    """Promised lines that each component feeds, with what is still to make of it and the line's date.

    ``roots`` has the top-level items of each component. A component none of whose roots is a promised
    line of its order feeds all lines of the order.
    """
    lines = one_per_line(due).select("order_id", "item_id", "due_date")
    components = (component_allocations.dropna(subset=["order_id", "item_code"]).dropDuplicates(["order_id", "item_code", "batch_id"])
                  .groupBy("order_id", "item_code").agg(F.sum("order_remaining").alias("order_remaining")))
    fed = roots.select("order_id", "item_code", F.explode("roots").alias("item_id")).join(lines, ["order_id", "item_id"])
    rest = components.select("order_id", "item_code").join(fed, ["order_id", "item_code"], "left_anti").join(lines, "order_id")
    return fed.unionByName(rest).join(components, ["order_id", "item_code"]).select(
        F.col("item_code").alias("component_code"), "order_id", "item_id", "order_remaining", "due_date")


def bottleneck_counts(due: DataFrame) -> DataFrame:
    """Lines each resource bottlenecks, and how many of those its queue date sets."""
    line = F.struct("order_id", "item_id")
    fol_set = F.when(F.col("due_date") == F.col("fol_duedate"), line)
    return (due.where(F.col("ccr_code_with_max_fol").isNotNull())
            .groupBy("ccr_code_with_max_fol")
            .agg(F.count_distinct(line).alias("lines"), F.count_distinct(fol_set).alias("fol_set_lines")))


def due_date_driver_mix(due: DataFrame) -> DataFrame:
    """How many rows each candidate date sets, plus rows without a queue date and all rows."""
    d = F.col("due_date")
    counts = due.agg(
        F.count(F.when(d == F.col("cr_duedate"), 1)).alias("customer"),
        F.count(F.when(d == F.col("fol_duedate"), 1)).alias("fol"),
        F.count(F.when(d == F.col("buffer_duedate"), 1)).alias("buffer"),
        F.count(F.when(F.col("fol_duedate").isNull(), 1)).alias("fol_null"),
        F.count(F.lit(1)).alias("all"))
    return counts.select(F.expr(
        "stack(5, 'customer', customer, 'fol', fol, 'buffer', buffer, 'fol_null', fol_null, 'all', `all`) "
        "AS (driver, rows)"))


def late_against_request(due: DataFrame) -> DataFrame:
    """Rows promised later than requested, with the slip in calendar days."""
    return (due.where(F.col("cr_duedate").isNotNull() & (F.col("due_date") > F.col("cr_duedate")))
            .withColumn("slip_days", F.datediff("due_date", "cr_duedate").cast("bigint"))
            .select(*LATE_COLUMNS))


def top_late_lines(late: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most delayed rows; a top-k, planned as a per-partition take-ordered."""
    return late.orderBy(F.col("slip_days").desc(), F.col("seq").asc_nulls_last(),
                        F.col("order_id").asc_nulls_last(), F.col("item_id").asc_nulls_last()).limit(n)


def due_month_profile(due: DataFrame) -> DataFrame:
    """Rows, late rows and customer-set rows per month of the promise date."""
    d, cr = F.col("due_date"), F.col("cr_duedate")
    return (due.where(d.isNotNull())
            .groupBy(F.trunc(d, "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(cr.isNotNull() & (cr < d), 1)).alias("late_rows"),
                 F.count(F.when(d == cr, 1)).alias("customer_rows")))


def ccr_load_by_week(load_rows: DataFrame) -> DataFrame:
    """Load minutes per resource and week (Monday start) of the request date."""
    return (load_rows.where(F.col("ccr_code").isNotNull() & F.col("cr_duedate").isNotNull())
            .groupBy("ccr_code", F.date_trunc("week", "cr_duedate").cast("date").alias("week_start"))
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("orderload_on_ccr").alias("load_minutes")))


def order_level_due_date(due: DataFrame) -> DataFrame:
    """Promise of each whole order: its latest line date and earliest request date."""
    return (due.groupBy("order_id")
            .agg(F.count_distinct("item_id").alias("lines"), F.max("due_date").alias("latest_due_date"),
                 F.min("cr_duedate").alias("earliest_cr_duedate")))


def item_type_load_share(direct_load: DataFrame) -> DataFrame:
    """Share of each resource's load per item type; shares of a resource sum to 1."""
    per_type = (direct_load.where(F.col("ccr_code").isNotNull() & F.col("item_type_id").isNotNull())
                .groupBy("ccr_code", "item_type_id")
                .agg(F.sum("orderload_on_ccr").alias("load_minutes")))
    total = F.sum("load_minutes").over(Window.partitionBy("ccr_code"))
    return per_type.withColumn("share", F.try_divide(F.col("load_minutes"), total))


def component_demand_by_item(component_allocations: DataFrame) -> DataFrame:
    """Open component demand per item and plant; the hot component is partially aggregated."""
    return (component_allocations.where(F.col("item_code").isNotNull() & F.col("plant_code").isNotNull())
            .groupBy("item_code", "plant_code")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("order_id").alias("orders"),
                 F.sum("order_remaining").alias("remaining"), F.max("updated_at").alias("last_update")))


def approx_orders_per_ccr(load_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct orders per resource code (HyperLogLog++)."""
    return (load_rows.where(F.col("ccr_code").isNotNull()).groupBy("ccr_code")
            .agg(F.approx_count_distinct("order_id", rsd).alias("orders")))


def approx_load_quantiles(load_rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of the row load per resource code."""
    q = F.percentile_approx("orderload_on_ccr", [0.5, 0.9, 0.99], accuracy)
    return (load_rows.where(F.col("ccr_code").isNotNull() & F.col("orderload_on_ccr").isNotNull())
            .groupBy("ccr_code").agg(q.alias("_q"))
            .select("ccr_code", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def approx_slip_quantiles(due: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of slip days per bottleneck resource."""
    slip = F.datediff("due_date", "cr_duedate").cast("double")
    q = F.percentile_approx(slip, [0.5, 0.9], accuracy)
    return (due.where(F.col("cr_duedate").isNotNull() & F.col("due_date").isNotNull()
                      & F.col("ccr_code_with_max_fol").isNotNull())
            .groupBy("ccr_code_with_max_fol").agg(q.alias("_q"))
            .select("ccr_code_with_max_fol", F.col("_q")[0].alias("p50_slip"), F.col("_q")[1].alias("p90_slip")))


def heavy_component_items(component_allocations: DataFrame, share: float = 0.01) -> DataFrame:
    """Component items holding at least ``share`` of all allocation rows.

    Counts are exact: one partially aggregated count per item, compared with
    the total from a scalar subquery, so no group is ever gathered in one task.
    """
    rows = component_allocations.where(F.col("item_code").isNotNull())
    total = rows.select(F.count(F.lit(1))).scalar()
    return (rows.groupBy("item_code").agg(F.count(F.lit(1)).alias("approx_rows"))
            .where(F.col("approx_rows") >= F.lit(share) * total))


# Reference statements in DuckDB SQL over the due-date, queue and load CTEs.
REPORT_CTES = date_ctes()

CCR_QUEUE_SUMMARY_SQL = f"""WITH {REPORT_CTES}
SELECT ccr_id, max(ccr_code) AS ccr_code, count(*) AS queue_rows,
       count(DISTINCT CASE WHEN order_id IS NOT NULL AND item_id IS NOT NULL THEN (order_id, item_id) END) AS lines,
       sum(orderload_on_ccr) AS total_load, count(*) FILTER (WHERE orderload_on_ccr IS NULL) AS null_loads,
       max(fol_in_days) * 1440.0 AS opening_minutes, first(fol_on_ccr ORDER BY q_pos DESC) AS final_fol
FROM fol GROUP BY ccr_id"""

CCR_CAPACITY_DAYS_SQL = f"""WITH {date_ctes(nulls="zero")},
depth AS (SELECT ccr_id, first(fol_on_ccr ORDER BY q_pos DESC) AS final_fol FROM fol GROUP BY ccr_id),
opening AS (SELECT ccr_id, max(fol_in_days) * 1440.0 AS opening FROM c_fol_data GROUP BY ccr_id),
minutes AS (
  SELECT DISTINCT m.ccr_id, ccr_code, capacity_per_day, working_hours_per_day, coalesce(final_fol, opening, 0.0) AS queue_minutes
  FROM c_ccr_master m LEFT JOIN depth d ON m.ccr_id = d.ccr_id LEFT JOIN opening o ON m.ccr_id = o.ccr_id)
SELECT *, CASE WHEN capacity_per_day > 0 AND NOT isnan(capacity_per_day) THEN queue_minutes / capacity_per_day END AS capacity_days,
       CASE WHEN working_hours_per_day > 0 AND NOT isnan(working_hours_per_day)
            THEN queue_minutes / (working_hours_per_day * 60) END AS working_days
FROM minutes"""

LINE_SLACK_REPORT_SQL = f"""WITH {date_ctes(nulls="zero")}
SELECT order_id, item_id, max(ccr_code_with_max_fol) AS ccr_code_with_max_fol, max(cr_duedate) AS cr_duedate,
       max(fol_duedate) AS fol_duedate, max(due_date) AS due_date,
       CAST(max(cr_duedate) - max(fol_duedate) AS BIGINT) AS slack_days,
       CAST(max(due_date) - greatest(max(cr_duedate), max(buffer_duedate)) AS BIGINT) AS gain_days
FROM final_dates GROUP BY order_id, item_id"""

BOTTLENECK_COUNTS_SQL = f"""WITH {REPORT_CTES}
SELECT ccr_code_with_max_fol, count(DISTINCT (order_id, item_id)) AS lines,
       count(DISTINCT CASE WHEN due_date = fol_duedate THEN (order_id, item_id) END) AS fol_set_lines
FROM final_dates WHERE ccr_code_with_max_fol IS NOT NULL GROUP BY ccr_code_with_max_fol"""

DUE_DATE_DRIVER_MIX_SQL = f"""WITH {REPORT_CTES}
SELECT 'customer' AS driver, count(*) FILTER (WHERE due_date = cr_duedate) AS rows FROM final_dates
UNION ALL SELECT 'fol', count(*) FILTER (WHERE due_date = fol_duedate) FROM final_dates
UNION ALL SELECT 'buffer', count(*) FILTER (WHERE due_date = buffer_duedate) FROM final_dates
UNION ALL SELECT 'fol_null', count(*) FILTER (WHERE fol_duedate IS NULL) FROM final_dates
UNION ALL SELECT 'all', count(*) FROM final_dates"""

LATE_AGAINST_REQUEST_SQL = f"""WITH {REPORT_CTES}
SELECT order_id, item_id, seq, cr_duedate, due_date, CAST(due_date - cr_duedate AS BIGINT) AS slip_days
FROM final_dates WHERE cr_duedate IS NOT NULL AND due_date > cr_duedate"""

TOP_LATE_LINES_SQL = f"""WITH {REPORT_CTES}
SELECT order_id, item_id, seq, cr_duedate, due_date, CAST(due_date - cr_duedate AS BIGINT) AS slip_days
FROM final_dates WHERE cr_duedate IS NOT NULL AND due_date > cr_duedate
ORDER BY slip_days DESC, seq ASC NULLS LAST, order_id ASC NULLS LAST, item_id ASC NULLS LAST LIMIT 100"""

DUE_MONTH_PROFILE_SQL = f"""WITH {REPORT_CTES}
SELECT CAST(date_trunc('month', due_date) AS DATE) AS month, count(*) AS rows,
       count(*) FILTER (WHERE cr_duedate IS NOT NULL AND cr_duedate < due_date) AS late_rows,
       count(*) FILTER (WHERE due_date = cr_duedate) AS customer_rows
FROM final_dates WHERE due_date IS NOT NULL GROUP BY 1"""

CCR_LOAD_BY_WEEK_SQL = f"""WITH {REPORT_CTES}
SELECT ccr_code, CAST(date_trunc('week', cr_duedate) AS DATE) AS week_start, count(*) AS rows,
       sum(orderload_on_ccr) AS load_minutes
FROM bom_load WHERE ccr_code IS NOT NULL AND cr_duedate IS NOT NULL GROUP BY 1, 2"""

ORDER_LEVEL_DUE_DATE_SQL = f"""WITH {REPORT_CTES}
SELECT order_id, count(DISTINCT item_id) AS lines, max(due_date) AS latest_due_date,
       min(cr_duedate) AS earliest_cr_duedate
FROM final_dates GROUP BY order_id"""

ITEM_TYPE_LOAD_SHARE_SQL = f"""WITH {REPORT_CTES},
per_type AS (SELECT ccr_code, item_type_id, sum(orderload_on_ccr) AS load_minutes FROM direct_load
             WHERE ccr_code IS NOT NULL AND item_type_id IS NOT NULL GROUP BY 1, 2)
SELECT ccr_code, item_type_id, load_minutes,
       CASE WHEN sum(load_minutes) OVER (PARTITION BY ccr_code) <> 0
            THEN load_minutes / sum(load_minutes) OVER (PARTITION BY ccr_code) END AS share
FROM per_type"""

COMPONENT_DEMAND_BY_ITEM_SQL = f"""WITH {REPORT_CTES}
SELECT item_code, plant_code, count(*) AS rows, count(DISTINCT order_id) AS orders,
       sum(order_remaining) AS remaining, max(updated_at) AS last_update
FROM c_component_allocations WHERE item_code IS NOT NULL AND plant_code IS NOT NULL GROUP BY 1, 2"""

QUEUE_ORDER_COMPARISON_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS queue_order, count(*) AS lines, count(*) FILTER (WHERE due_date > cr_duedate) AS late_lines,
       CAST(coalesce(sum(due_date - cr_duedate) FILTER (WHERE due_date > cr_duedate), 0) AS BIGINT) AS late_days
FROM (WITH {date_ctes(nulls="zero", order_by=order_by)} SELECT DISTINCT order_id, item_id, cr_duedate, due_date FROM final_dates)"""
    for name, order_by in QUEUE_ORDERS.items())

CCR_WORK_LIST_SQL = f"""WITH {date_ctes(nulls="zero")},
work AS (
  SELECT ccr_id, ccr_code, order_id, item_id, sum(orderload_on_ccr) AS load_minutes, max(fol_on_ccr) AS done_minutes
  FROM fol WHERE order_id IS NOT NULL AND item_id IS NOT NULL GROUP BY ALL)
SELECT w.*, DATE '$AS_OF' + CAST(floor(round(done_minutes / 1440.0, 9)) AS INTEGER) AS work_date
FROM work w JOIN ccr_master m ON w.ccr_id = m.ccr_id
WHERE floor(round(done_minutes / 1440.0, 9)) < m.schedule_horizon"""
