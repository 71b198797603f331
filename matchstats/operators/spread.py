"""Dispersion of a player's win rates across surfaces."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def surface_spread(rates: DataFrame, keys: Sequence[str], min_matches: int, min_surfaces: int = 2) -> DataFrame:
    """Summarise the surfaces of each ``keys`` group that have at least ``min_matches`` rows.

    ``rates`` is long form (``keys``, ``surface``, ``matches``, ``win_rate``). Groups
    with fewer than ``min_surfaces`` such surfaces are dropped. Outputs the sample
    and population deviation of the rates, their range, and the best and worst
    surface with ties going to the alphabetically first surface.
    """
    kept = rates.where(F.col("matches") >= min_matches)
    return (
        kept.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("n_surfaces"),
            F.stddev_samp("win_rate").alias("dev"),
            F.stddev_pop("win_rate").alias("dev_pop"),
            F.max("win_rate").alias("best_rate"),
            F.min("win_rate").alias("worst_rate"),
            F.min_by("surface", F.struct(-F.col("win_rate"), F.col("surface"))).alias("best_surface"),
            F.min_by("surface", F.struct(F.col("win_rate"), F.col("surface"))).alias("worst_surface"),
        )
        .where(F.col("n_surfaces") >= min_surfaces)
        .withColumn("range", F.col("best_rate") - F.col("worst_rate"))
    )
