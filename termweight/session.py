"""Spark session settings and the shared working folder.

Jobs that store tables (count tables, TF tables, indexes, streaming state)
write them under one shared folder. On a cluster that folder is the one the
cluster names in ``spark.checkpoint.dir``; the library reads it from the
session and never invents a machine-local folder there. Only a local session
without that setting gets a fresh private folder of its own.
"""

from __future__ import annotations

import gc
import os
import tempfile
import uuid
from contextvars import ContextVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Settings every job in this package is written for: adaptive execution
# (runtime partition coalescing, broadcast conversion of small join sides
# measured at run time, skewed-partition splitting) and UTC timestamps.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str | None = None, app_name: str = "termweight",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    ``master`` is left to the launcher when None. The Spark UI stays off:
    batch jobs here do not need a web server.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for stored tables and streaming checkpoints.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set, a local session gets a new private folder that is
    also registered as its checkpoint folder; a cluster session raises,
    because a folder on one machine is not visible to the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        ctx_dir = spark.sparkContext.getCheckpointDir()
        if ctx_dir:
            root = ctx_dir
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every "
                "executor can reach (HDFS, S3, ...) before running stored jobs"
            )
        root = tempfile.mkdtemp(prefix="termweight-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_folder(spark: SparkSession, *parts: str) -> str:
    """Folder ``<shared root>/termweight/<parts...>`` for a job's outputs."""
    return "/".join([shared_root(spark), "termweight", *parts])


def new_job_folder(spark: SparkSession, *parts: str) -> str:
    """A new folder below a job's own, so that a later run leaves earlier results readable."""
    return job_folder(spark, *parts, uuid.uuid4().hex)


def local_path(path: str) -> str | None:
    """The plain file-system path for ``file:`` or bare paths, else None."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return path


def folder_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a finished Spark write (its _SUCCESS marker).

    Spark resolves a read's paths when the DataFrame is defined, so reading
    the marker fails at once when it is missing; nothing is scanned.
    """
    try:
        spark.read.text(path + "/_SUCCESS")
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a tables folder."""
    return os.path.join(tables_dir, f"{name}.parquet")


class TemporaryTables:
    """Deletes the tables that ``cut_lineage`` stores within a ``with`` block when it ends.

    ``keep`` stores a table that outlives the block. Results that still read
    deleted tables can't be used after it, so what a job returns must be kept.
    The files of shuffles that nothing refers to any more are freed as well.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._paths: list[str] = []

    def __enter__(self) -> TemporaryTables:
        self._outer = _temporary.get()
        _temporary.set(self)
        return self

    def __exit__(self, *error: object) -> None:
        _temporary.set(self._outer)
        jvm = self._spark.sparkContext._jvm
        for path in self._paths:
            folder = jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        gc.collect()
        jvm.System.gc()

    def add(self, path: str) -> None:
        self._paths.append(path)

    def keep(self, df: DataFrame) -> DataFrame:
        """Store ``df`` beyond this block, as ``cut_lineage`` would have outside it."""
        _temporary.set(self._outer)
        try:
            return cut_lineage(df)
        finally:
            _temporary.set(self)


_temporary: ContextVar[TemporaryTables | None] = ContextVar("temporary_tables", default=None)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame that later steps read several times.

    Writes it as a Parquet table in a new folder of the shared folder and
    reads it back, so the stored rows survive the loss of an executor, the
    plan below them is not recomputed for every later use, and later scans
    read columnar files with statistics.
    """
    spark = df.sparkSession
    path = job_folder(spark, "lineage", uuid.uuid4().hex)
    tables = _temporary.get()
    if tables:
        tables.add(path)
    df.write.parquet(path)
    return spark.read.parquet(path)
