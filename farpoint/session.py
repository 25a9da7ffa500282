"""Session helpers: where a job may write its own intermediate tables.

Jobs that write (sinks, saved models, stream checkpoints) put their output
under the shared folder the cluster names in ``spark.checkpoint.dir``, never
a machine-local temporary folder.  Each run takes a fresh sub-folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return folder.rstrip("/")


# Folders this process created with ``work_folder``: the only ones it may replace.
_MADE_HERE: set[str] = set()


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    folder = f"{shared_folder(spark)}/farpoint/{purpose}-{uuid.uuid4().hex}"
    _MADE_HERE.add(folder)
    return folder


def made_here(path: str) -> bool:
    """Whether a path lies in a folder this run created, so replacing it loses nothing else."""
    path = path.rstrip("/")
    return any(path == f or path.startswith(f + "/") for f in _MADE_HERE)


def save_mode(spark: SparkSession, path: str, requested: str) -> str:
    """The save mode to use: existing data is replaced only inside folders this run made.

    Other existing data is never deleted; asking to overwrite it is an error,
    so the caller removes it deliberately.  A folder that doesn't exist yet has
    nothing to lose.
    """
    if requested != "overwrite" or made_here(path):
        return requested
    if path_exists(spark, path):
        raise PermissionError(f"{path} holds data that this run did not make; remove it first or write to a new folder")
    return "errorifexists"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system that holds it."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder that this run made; the target must not exist yet."""
    if not made_here(source) or path_exists(spark, target):
        raise PermissionError(f"cannot move {source} to {target}")
    paths = [spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p) for p in (source, target)]
    fs = paths[0].getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(paths[1].getParent())
    if not fs.rename(*paths):
        raise OSError(f"could not move {source} to {target}")


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Existing paths that match a glob pattern, on the file system that holds them."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The same rows, read from a new table in the shared folder.

    Lost executors don't lose it, and the planner knows its size.
    """
    folder = work_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
