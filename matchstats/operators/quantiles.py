"""Exact medians without gathering a whole group into one task.

A sketch (``percentile_approx``) brackets the middle ranks of each group; an
exact count of the values below the bracket and the distinct values inside it
then pins the true middle values. Only the bracket's few distinct values are
ranked per group. If the sketch ever failed to bracket the ranks, that group
falls back to ranking all of its distinct values, so the answer stays exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_median(
    values: DataFrame, value: str, groups: Sequence[str] = (), accuracy: int = 10000, few_groups: bool = True
) -> DataFrame:
    """``groups`` plus ``median``: the middle value, or the mean of the two middle values.

    With ``few_groups`` the per-group statistics are broadcast to the values, so
    the rows of a big group stay spread over many tasks; pass False when there
    are very many groups.
    """
    groups = list(groups)
    key = groups if groups else ["_all"]
    vals = values.select(*groups, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    if not groups:
        vals = vals.withColumn("_all", F.lit(0))
    margin = 3.0 / accuracy
    stats = (
        vals.groupBy(*key)
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.percentile_approx("_v", F.array(F.lit(max(0.0, 0.5 - margin)), F.lit(min(1.0, 0.5 + margin))), accuracy).alias("_b"),
        )
        .select(
            *key,
            "_n",
            F.floor((F.col("_n") + 1) / 2).alias("_k1"),
            (F.floor(F.col("_n") / 2) + 1).alias("_k2"),
            F.col("_b")[0].alias("_lo"),
            F.col("_b")[1].alias("_hi"),
        )
    )
    def side(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if few_groups else df

    tagged = vals.join(side(stats), key)
    check = (
        tagged.groupBy(*key)
        .agg(
            F.count_if(F.col("_v") < F.col("_lo")).alias("_below"),
            F.count_if(F.col("_v") <= F.col("_hi")).alias("_upto"),
        )
        .join(stats, key)
        .withColumn("_ok", (F.col("_below") < F.col("_k1")) & (F.col("_upto") >= F.col("_k2")))
        .select(*key, "_k1", "_k2", "_lo", "_hi", "_ok", F.when(F.col("_ok"), F.col("_below")).otherwise(F.lit(0)).alias("_base"))
    )
    window_vals = (
        vals.join(side(check), key)
        .where(~F.col("_ok") | F.col("_v").between(F.col("_lo"), F.col("_hi")))
        .groupBy(*key, "_v")
        .agg(F.count(F.lit(1)).alias("_c"), F.first("_base").alias("_base"), F.first("_k1").alias("_k1"), F.first("_k2").alias("_k2"))
    )
    w = Window.partitionBy(*key).orderBy("_v")
    ranked = window_vals.withColumn("_cum", F.col("_base") + F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    picked = ranked.groupBy(*key).agg(
        F.min(F.when(F.col("_cum") >= F.col("_k1"), F.col("_v"))).alias("_v1"),
        F.min(F.when(F.col("_cum") >= F.col("_k2"), F.col("_v"))).alias("_v2"),
    )
    out = picked.select(*key, ((F.col("_v1") + F.col("_v2")) / 2).alias("median"))
    return out.drop("_all") if not groups else out
