"""Where jobs keep intermediate and output data.

On a cluster ``spark.checkpoint.dir`` names a shared folder (HDFS, object
store).  Jobs read it from the session; only when it is unset do they fall
back to a folder under ``spark.sql.warehouse.dir``, which is shared by the
catalog as well, and register that as the checkpoint folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

LISTING_TASKS_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
LISTING_TASKS = 100
# Without these, Hadoop writes a checksum file beside each file on a local disk and starts a process to set its permissions.
PLAIN_LOCAL_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}


@contextmanager
def session_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Hold the session's settings at these values, then put the former ones back."""
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def writing_many_folders(spark: SparkSession) -> Iterator[None]:
    """Write a table of many small folders at less cost for each; other storage than local disks is written as ever.

    Spark lists such a table with up to 10,000 tasks, which take longer to start than the folders to list.  Unless
    the session sets their number it becomes ``LISTING_TASKS``, and stays so for whoever reads the table later.
    """
    if spark.conf.get(LISTING_TASKS_KEY, None) is None:
        spark.conf.set(LISTING_TASKS_KEY, str(LISTING_TASKS))
    with session_settings(spark, PLAIN_LOCAL_FILES):
        yield


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set from the warehouse only when unset."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        path = warehouse.rstrip("/") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(path)
        path = spark.sparkContext.getCheckpointDir() or path
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, inside the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored_copy(rows: DataFrame, name: str) -> DataFrame:
    """The rows computed once, kept in the shared folder and read back from there.

    Like a checkpoint this cuts the plan, so a table can be overwritten from rows that were read from
    it; as compressed columns the copy takes a fraction of a checkpoint's space.
    """
    path = run_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if a file or folder is there, on any storage that Spark reads."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def local_path(spark: SparkSession, path: str) -> str | None:
    """The path as Python's own file functions take it, if it lies on a disk and not in a store of its own."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.makeQualified(found).toUri().getPath() if files.getUri().getScheme() == "file" else None


def mark_complete(spark: SparkSession, path: str) -> None:
    """Leave the marker that Spark's own writes leave in a folder once all rows are there."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(marker).close()


def fresh_database(prefix: str) -> str:
    """A database name no earlier run has used."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
