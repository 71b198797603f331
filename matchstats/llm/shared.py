"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Batches that Python steps get: a long text may stand in a thousand neighbouring rows.
BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000", "spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    Where none is set, a local session gets a new temporary folder; on a cluster
    the executors could not see such a folder, so an error is raised there.
    """
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
        folder = tempfile.mkdtemp(prefix="matchstats-llm-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


class Workspace:
    """Parquet tables of one operator run.

    A saved table cuts the lineage, survives lost executors, and lets Spark see
    the true size of what follows. ``drop`` frees a table that nothing reads any more.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = f"{shared_folder(spark)}/llm-{uuid.uuid4().hex}"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Compute ``df`` now; Python steps in it get small batches, as rows may hold long texts."""
        before = {setting: self.spark.conf.get(setting) for setting in BATCHES}
        try:
            for setting, value in BATCHES.items():
                self.spark.conf.set(setting, value)
            df.write.parquet(self.path(name))
        finally:
            for setting, value in before.items():
                self.spark.conf.set(setting, value)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def drop(self, *names: str) -> None:
        jvm = self.spark.sparkContext._jvm
        for name in names:
            path = jvm.org.apache.hadoop.fs.Path(self.path(name))
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
