"""Numbering rows in order without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchstats.llm.shared import Workspace


def number_rows(
    work: Workspace, name: str, rows: DataFrame, order: Sequence[str | Column], group: str | None = None, size: str | None = None
) -> DataFrame:
    """Add ``position``, counted from 0 by ``order`` within each value of ``group``.

    With ``size`` also ``before``, the sum of that column over the earlier rows of the group.
    The rows are cut into ranges of (group, order), so that a group with most of the rows lies
    in many tasks; each range is then placed by the totals of the ranges before it. ``group``
    must not be null. The sorted rows are saved under ``name``, as equal rows could otherwise
    change places when a lost task runs again.
    """
    keys = [] if group is None else [group]
    ranges = rows.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    ranges = work.save(ranges.select("*", F.spark_partition_id().alias("_range"), F.monotonically_increasing_id().alias("_at")), name)
    summed = F.lit(0) if size is None else F.col(size)
    totals = ranges.groupBy(*keys, "_range").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"), F.sum(summed).alias("_size"))
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        *keys, "_range", "_first",
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows"), F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_size"),
    )
    placed = ranges.join(totals, [*keys, "_range"]).withColumn("position", F.col("_rows") + F.col("_at") - F.col("_first"))
    if size is not None:
        within = Window.partitionBy(*keys, "_range").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
        placed = placed.withColumn("before", F.col("_size") + F.coalesce(F.sum(size).over(within), F.lit(0)))
    return placed.drop("_range", "_at", "_first", "_rows", "_size")
