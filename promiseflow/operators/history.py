"""What each export of the sequencer said about a line, kept as a dated history.

A run is an unbroken row of exports that state the same request date and plant for
a line. Open runs belong to the newest export; a run that ends is never touched
again. So adding an export writes the open runs anew and only adds ended ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LINE, STATED = ("order_id", "item_id"), ("cr_duedate", "plant_id")


def stated_requests(sequenced_orders: DataFrame) -> DataFrame:
    """One request date and plant per line: those of its first row by seq, request date and plant, nulls last."""
    first = Window.partitionBy(*LINE).orderBy(*(F.col(c).asc_nulls_last() for c in ("seq", *STATED)))
    return (sequenced_orders.dropna(subset=LINE).withColumn("_row", F.row_number().over(first))
            .where("_row = 1").select(*LINE, *STATED))


def extend_history(open_runs: DataFrame, stated: DataFrame, day: dt.date) -> tuple[DataFrame, DataFrame]:
    """Open runs after an export of ``day``, and the runs that it ends."""
    now, before = stated.alias("now"), open_runs.alias("before")
    here, there = F.col("now.order_id").isNotNull(), F.col("before.order_id").isNotNull()
    same = here & there
    for c in STATED:
        same &= F.col(f"now.{c}").eqNullSafe(F.col(f"before.{c}"))
    both = now.join(before, [F.col(f"now.{c}") == F.col(f"before.{c}") for c in LINE], "full")
    begins = F.when(same, F.col("before.valid_from")).otherwise(F.lit(day))
    return (both.where(here).select("now.*", begins.alias("valid_from")),
            both.where(there & ~same).select("before.*", F.lit(day).alias("valid_to")))
