"""Session settings the due-date plans rely on, and the shared work folder.

The plans are written declaratively and leave physical choices to Catalyst and
adaptive query execution. A few settings make those choices hold at scale:

* AQE on, with skew-join splitting, so a hot item or plant key in a sort-merge
  join is split across tasks instead of landing in one. Partitions stay small
  however large the tables: rows expand several-fold after the order shuffle
  (route and component resources), so a task sorts far more than the bytes it
  reads. Shuffles start with many partitions, which are joined up to 8 MB.
* Files are read in pieces of 16 MB: load rows pack so well that a task with
  128 MB of them would hold gigabytes while it deals them out.
* ``requireAllClusterKeysForCoPartition`` off, so joins whose keys all start
  with ``order_id`` reuse one hash partitioning by ``order_id`` instead of
  re-shuffling the widest intermediate table for every join.
* Session time zone UTC, so dates and naive timestamps never shift.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

PLAN_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64KB",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8MB",
    "spark.sql.files.maxPartitionBytes": "16MB",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32MB",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.session.timeZone": "UTC",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the plans are tuned for; ship the code to executors."""
    for key, value in PLAN_SETTINGS.items():
        spark.conf.set(key, value)
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors."""
    ship_code(spark, os.path.dirname(os.path.abspath(__file__)))


_SHIPPED: set[tuple[str, str]] = set()


def ship_code(spark: SparkSession, package_dir: str) -> None:
    """Make a Python package importable in executors, as ``--py-files`` would.

    Steps that run Python in executors (workbook decoding) import this code
    there. When the package is already importable on the workers nothing is
    needed; otherwise it is zipped once per application and added with
    ``addPyFile``.
    """
    key = (spark.sparkContext.applicationId, package_dir)
    if key in _SHIPPED:
        return
    _SHIPPED.add(key)
    name = os.path.basename(package_dir.rstrip("/"))
    base = work_dir(spark)
    folder = local_path(base) if base.startswith("file:") or base.startswith("/") else tempfile.mkdtemp()
    target = f"{folder}/code-{uuid.uuid4().hex[:12]}"
    os.makedirs(target, exist_ok=True)
    archive = f"{target}/{name}.zip"
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(package_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.join(name, os.path.relpath(full, package_dir)))
    spark.sparkContext.addPyFile(archive)


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Uses the cluster's ``spark.checkpoint.dir`` (or the directory already set
    on the context). When neither is set, a session on one machine gets a fresh
    folder; on a cluster that is an error, as executors couldn't see it.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="promiseflow-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared work folder for one run's output."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df, name: str):
    """Write ``df`` once as a Parquet table in the shared work folder and read it back.

    Cuts the lineage (a lost executor re-reads files instead of recomputing
    the plan) and computes the plan in one job, where an eager reliable
    checkpoint computes it once to count and again to write.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can open the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the cluster file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Names of the plain files directly inside a folder on the cluster file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isFile())


def list_entries(spark: SparkSession, folder: str) -> list[str]:
    """Names of all files and sub-folders directly inside a folder on the cluster file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath))


def list_dirs(spark: SparkSession, folder: str) -> list[str]:
    """Names of the sub-folders directly inside a folder on the cluster file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


__all__ = ["PLAN_SETTINGS", "configure", "ship_package", "ship_code", "work_dir", "scratch_path", "materialize", "local_path",
           "exists", "list_files", "list_entries", "list_dirs", "is_dir"]
