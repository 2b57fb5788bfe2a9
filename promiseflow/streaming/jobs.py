"""Structured Streaming jobs over folders of exported files.

Sources are file streams over a landing folder (one table's files, picked by
a glob); every job runs with a checkpoint, so a restart after a stop resumes
at the first unprocessed file without losing or double-counting rows.

Sinks:

* Append streams (de-duplicated rows) use the Parquet file sink, which commits
  each micro-batch exactly once through the checkpoint's metadata log.
* Update-mode aggregates write each micro-batch's changed rows to
  ``<sink>/epoch=<id>`` with ``foreachBatch``; a replayed epoch overwrites its
  own folder, so the write is idempotent. The current table is the latest
  row per key across epochs (:func:`read_upserts`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.cleaning import clean_frame
from ..operators.load import order_load_direct
from ..plans.due_dates import due_dates
from ..schemas import SCHEMAS
from ..session import configure, list_dirs, scratch_path
from ..sources.tables import read_tables

LINE_KEYS = ("order_id", "item_code", "plant_code")


def file_stream(spark: SparkSession, folder: str, table: str, files_per_trigger: int = 1,
                glob: str = "*.parquet") -> DataFrame:
    """Stream one table's Parquet files from a landing folder, a few files per micro-batch."""
    return (spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", files_per_trigger)
            .option("pathGlobFilter", glob).parquet(folder))


# Transformations (streaming DataFrame in, streaming DataFrame out).
def dedup_allocations(stream: DataFrame) -> DataFrame:
    """Each distinct allocation row once, however far apart its repeats arrive.

    Rows equal in ``batch_id`` are copies, so the de-duplication state holds
    one key per batch rather than whole rows.
    """
    return stream.dropDuplicates(["batch_id"])


def fg_remaining(stream: DataFrame) -> DataFrame:
    """Running stock still to make per line and plant; each batch counted once."""
    rows = clean_frame(stream).dropDuplicates(["batch_id"])
    keyed = rows.where(F.col("order_id").isNotNull() & F.col("item_code").isNotNull()
                       & F.col("plant_code").isNotNull())
    return (keyed.groupBy(*LINE_KEYS)
            .agg(F.count("batch_id").alias("batches"), F.sum("order_remaining").alias("order_remaining"),
                 F.max("updated_at").alias("last_updated_at")))


def hourly_allocation_volume(stream: DataFrame) -> DataFrame:
    """Rows and remaining quantity per plant and clock hour of ``updated_at``.

    No watermark: a late row still updates its hour. The state is one row per
    (hour, plant), which grows with the calendar, not with the data.
    """
    rows = clean_frame(stream).where(F.col("plant_code").isNotNull())
    return (rows.groupBy(F.window("updated_at", "1 hour").getField("start").alias("window_start"), "plant_code")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("order_remaining").alias("remaining")))


def ccr_direct_load(sequenced_stream: DataFrame, static: dict[str, DataFrame]) -> DataFrame:
    """Running direct load per resource code from streamed sequenced lines."""
    t = dict(static, sequenced_orders=clean_frame(sequenced_stream))
    load = order_load_direct(t).where(F.col("ccr_code").isNotNull())
    return load.groupBy("ccr_code").agg(F.count(F.lit(1)).alias("rows"),
                                        F.sum("orderload_on_ccr").alias("total_load"))


# Sinks.
def _epoch_writer(sink: str):
    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink.rstrip('/')}/epoch={epoch}")
    return write


def read_upserts(spark: SparkSession, sink: str, keys: tuple[str, ...]) -> DataFrame:
    """Current table of an upsert log: the latest epoch's row for every key."""
    log = spark.read.parquet(sink)
    latest = Window.partitionBy(*keys).orderBy(F.col("epoch").desc())
    return log.withColumn("_rn", F.row_number().over(latest)).where(F.col("_rn") == 1).drop("_rn", "epoch")


def keep_state_on_disk(spark: SparkSession) -> None:
    """Hold the state of new streams in RocksDB, so it may outgrow memory; a stream started before keeps its own store."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def run_upserts(stream: DataFrame, sink: str, checkpoint: str) -> None:
    """Run an update-mode aggregate over all available input into an upsert log."""
    keep_state_on_disk(stream.sparkSession)
    query = (stream.writeStream.outputMode("update").foreachBatch(_epoch_writer(sink))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def run_append(stream: DataFrame, sink: str, checkpoint: str) -> None:
    """Run an append stream over all available input into a Parquet table."""
    keep_state_on_disk(stream.sparkSession)
    query = (stream.writeStream.outputMode("append").format("parquet").option("path", sink)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def _paths(spark: SparkSession, name: str, sink: str | None, checkpoint: str | None) -> tuple[str, str]:
    return (sink or scratch_path(spark, f"{name}-table"), checkpoint or scratch_path(spark, f"{name}-checkpoint"))


# Jobs: each runs over everything available in the landing folder and returns its table.
def allocation_stream_dedup(spark: SparkSession, landing: str, sink: str | None = None,
                            checkpoint: str | None = None, files_per_trigger: int = 1) -> DataFrame:
    configure(spark)
    sink, checkpoint = _paths(spark, "allocation_dedup", sink, checkpoint)
    run_append(dedup_allocations(file_stream(spark, landing, "component_allocations", files_per_trigger)),
               sink, checkpoint)
    return spark.read.schema(SCHEMAS["component_allocations"]).parquet(sink)


def fg_allocation_stream(spark: SparkSession, landing: str, sink: str | None = None,
                         checkpoint: str | None = None, files_per_trigger: int = 1) -> DataFrame:
    configure(spark)
    sink, checkpoint = _paths(spark, "fg_allocation", sink, checkpoint)
    run_upserts(fg_remaining(file_stream(spark, landing, "order_allocations", files_per_trigger)), sink, checkpoint)
    return read_upserts(spark, sink, LINE_KEYS)


def allocation_hourly_stream(spark: SparkSession, landing: str, sink: str | None = None,
                             checkpoint: str | None = None, files_per_trigger: int = 1) -> DataFrame:
    configure(spark)
    sink, checkpoint = _paths(spark, "allocation_hourly", sink, checkpoint)
    run_upserts(hourly_allocation_volume(file_stream(spark, landing, "component_allocations", files_per_trigger)),
                sink, checkpoint)
    return read_upserts(spark, sink, ("window_start", "plant_code"))


STATIC_LOAD_TABLES = ("order_data", "route_details", "ccr_master", "item_master", "ccr_item_type_map",
                      "plant_master")


def ccr_load_stream(spark: SparkSession, landing: str, masters: str, sink: str | None = None,
                    checkpoint: str | None = None, files_per_trigger: int = 1) -> DataFrame:
    """Sequenced lines streamed from ``landing``; masters read from ``masters``."""
    configure(spark)
    sink, checkpoint = _paths(spark, "ccr_load", sink, checkpoint)
    static = {k: clean_frame(v) for k, v in read_tables(spark, masters, STATIC_LOAD_TABLES).items()}
    run_upserts(ccr_direct_load(file_stream(spark, landing, "sequenced_orders", files_per_trigger), static),
                sink, checkpoint)
    return read_upserts(spark, sink, ("ccr_code",))


def due_dates_stream(spark: SparkSession, landing: str, masters: str, as_of: dt.date | None = None,
                     sink: str | None = None, checkpoint: str | None = None,
                     files_per_trigger: int = 1) -> DataFrame:
    """Promise dates kept current as sequenced lines arrive.

    Each micro-batch lands its new lines (idempotently, per epoch), then
    re-queues every resource from all lines landed so far and writes the full
    date table as that epoch's version: a new line can move every later line
    on each resource it touches. The result is the latest complete version.
    """
    configure(spark)
    run_date = as_of or dt.date.today()
    sink, checkpoint = _paths(spark, "due_dates_stream", sink, checkpoint)
    landed = f"{sink.rstrip('/')}/landed"
    versions = f"{sink.rstrip('/')}/versions"
    static_names = tuple(n for n in SCHEMAS if n != "sequenced_orders")
    static = {k: clean_frame(v) for k, v in read_tables(spark, masters, static_names).items()}

    def refresh(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{landed}/epoch={epoch}")
        landed_schema = T.StructType(SCHEMAS["sequenced_orders"].fields + [T.StructField("epoch", T.LongType())])
        lines = (spark.read.schema(landed_schema).parquet(landed)
                 .where(F.col("epoch") <= epoch).drop("epoch"))
        t = dict(static, sequenced_orders=clean_frame(lines))
        due_dates(t, run_date).write.mode("overwrite").parquet(f"{versions}/epoch={epoch}")

    query = (file_stream(spark, landing, "sequenced_orders", files_per_trigger)
             .writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    epochs = [int(d.split("=", 1)[1]) for d in list_dirs(spark, versions) if d.startswith("epoch=")]
    return spark.read.parquet(f"{versions}/epoch={max(epochs)}")
