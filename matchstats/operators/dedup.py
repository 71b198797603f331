"""Deduplication of delivered result rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchstats.operators.id_filter import split_by_ids


def latest_deliveries(deliveries: DataFrame, key: str = "match_id", order: str = "loaded_at") -> DataFrame:
    """One row per ``key``: the delivery with the greatest ``order`` value.

    Rows that share ``key`` and ``order`` are identical copies, so the choice among
    them does not matter. Keys are counted first, so that only rows whose key may come
    again are shuffled and sorted whole; all others stay where they are. The filter on
    ``row_number() = 1`` lets Spark insert a partial group limit before the shuffle, so
    even a key delivered millions of times sends at most one row per input partition
    across the network.
    """
    repeated = deliveries.groupBy(key).agg(F.count(F.lit(1)).alias("_deliveries")).where(F.col("_deliveries") > 1)
    again, once = split_by_ids(deliveries, repeated, key)
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    latest = again.withColumn("_delivery_rank", F.row_number().over(w)).where(F.col("_delivery_rank") == 1)
    return latest.drop("_delivery_rank").unionByName(once)
