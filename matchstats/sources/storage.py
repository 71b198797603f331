"""Materialising intermediate results that several later jobs read."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(df: DataFrame) -> str | None:
    """The session's checkpoint folder: the context's, else the ``spark.checkpoint.dir`` setting."""
    sc = df.sparkSession.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = df.sparkSession.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def result_folder(spark: SparkSession, name: str) -> str:
    """A new folder for the tables that a job writes, under the session's checkpoint folder.

    Where none is set, only a local session gets a temporary folder instead.
    """
    base = checkpoint_dir(spark.range(1))
    if not base:
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
        base = tempfile.mkdtemp(prefix="matchstats-")
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


EXPORT_FORMAT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "multiLine": True}
"""Exported text keeps outer spaces and line breaks, and a quote inside a value is doubled."""


def export_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as comma-separated text with a header, replacing an earlier export."""
    df.write.mode("overwrite").options(**EXPORT_FORMAT).csv(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    With a checkpoint folder configured (a shared folder on a cluster) the rows
    are written there, so a lost executor does not force the whole upstream plan
    to rerun. Without one the rows are persisted in memory and on local disk.
    """
    if checkpoint_dir(df):
        return df.checkpoint(eager=True)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept


class Scratch:
    """Parquet tables of one iterative job, in a new folder under the session's checkpoint folder.

    A table read back carries nothing of the plan that made it, so that hundreds of
    iterations plan as fast as the first one, and Spark sees its true size and columns.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = result_folder(spark, name)
        self.saved = 0

    def save(self, df: DataFrame) -> DataFrame:
        """Compute ``df`` now and return it as read back."""
        self.saved += 1
        path = f"{self.folder}/{self.saved}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self) -> None:
        """Remove the tables that were saved; nothing may read them any more."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def kept_for_rewrite(df: DataFrame) -> Iterator[DataFrame]:
    """The rows of ``df``, saved so that the tables it was read from may be overwritten meanwhile.

    The copy is removed at the end, so a table rewritten again and again takes no more room.
    Needs a checkpoint folder: rows only cached could be recomputed from files
    that the rewrite has already replaced.
    """
    if not checkpoint_dir(df):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before rewriting a table in place")
    copy = Scratch(df.sparkSession, "rewrite")
    try:
        yield copy.save(df)
    finally:
        copy.drop()
