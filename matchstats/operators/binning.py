"""Equal-width histograms whose bins follow each group's own range."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def equal_width_histogram(
    values: DataFrame, value: str, bins: int, groups: Sequence[str] = (), few_groups: bool = True
) -> DataFrame:
    """Counts of ``value`` in ``bins`` equal bins from the group minimum to maximum.

    Bin k holds lo + (k-1)w <= x < lo + kw and the last bin also holds the maximum.
    When the minimum equals the maximum the range is widened by 0.5 on each side.
    Every bin of every non-empty group is emitted, empty bins with count 0. The
    bin grid comes from a generator over the per-group bounds, not from a join.
    With ``few_groups`` the per-group bounds (one row per group, and the output
    already holds ``bins`` rows per group) are broadcast, so a large group is
    never sent to a single task by the join; pass False when there are very
    many groups.
    """
    groups = list(groups)
    key = groups if groups else ["_all"]
    vals = values.select(*groups, F.col(value).alias("_x")).where(F.col("_x").isNotNull())
    if not groups:
        vals = vals.withColumn("_all", F.lit(0))
    bounds = (
        vals.groupBy(*key)
        .agg(F.min("_x").alias("_min"), F.max("_x").alias("_max"))
        .select(
            *key,
            F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5).otherwise(F.col("_min")).alias("_lo"),
            F.when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5).otherwise(F.col("_max")).alias("_hi"),
        )
        .withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins)
    )
    guess = F.floor((F.col("_x") - F.col("_lo")) / F.col("_w")).cast("int") + 1

    def lower_of(b):
        return F.col("_lo") + (b - 1) * F.col("_w")

    adjusted = (
        F.when(F.col("_x") < lower_of(F.col("_g")), F.col("_g") - 1)
        .when(F.col("_x") >= lower_of(F.col("_g") + 1), F.col("_g") + 1)
        .otherwise(F.col("_g"))
    )
    counts = (
        vals.join(F.broadcast(bounds) if few_groups else bounds, key)
        .withColumn("_g", guess)
        .withColumn("bin", F.least(F.greatest(adjusted, F.lit(1)), F.lit(bins)))
        .groupBy(*key, "bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    grid = bounds.select(*key, "_lo", "_w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = (
        grid.join(counts, [*key, "bin"], "left")
        .select(
            *groups,
            F.col("bin").cast("int").alias("bin"),
            (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("lower"),
            (F.col("_lo") + F.col("bin") * F.col("_w")).alias("upper"),
            F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        )
    )
    return out
