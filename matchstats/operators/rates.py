"""Win counts and rates by arbitrary keys, in long and wide form."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchstats import MAIN_SURFACES
from matchstats.functions.columns import ratio


def win_rates(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``wins``, ``matches`` and ``win_rate`` per ``keys`` over player rows with a ``won`` column.

    A plain grouped aggregate: Spark combines partial counts before the shuffle,
    so a player holding a large share of rows costs no more than any other key.
    """
    return (
        rows.groupBy(*keys)
        .agg(F.sum("won").cast("long").alias("wins"), F.count(F.lit(1)).alias("matches"))
        .withColumn("win_rate", ratio("wins", "matches"))
    )


def surface_columns(surfaces: Sequence[str] = MAIN_SURFACES, surface_col: str = "surface") -> list:
    """Aggregate expressions for ``matches_<S>`` and ``wins_<S>`` per surface (zero-filled)."""
    exprs = []
    for s in surfaces:
        on_s = F.col(surface_col) == s
        exprs.append(F.count_if(on_s).alias(f"matches_{s}"))
        exprs.append(F.coalesce(F.sum(F.when(on_s, F.col("won"))), F.lit(0)).cast("long").alias(f"wins_{s}"))
    return exprs


def wide_surface_profile(rows: DataFrame, keys: Sequence[str], surfaces: Sequence[str] = MAIN_SURFACES) -> DataFrame:
    """One row per ``keys``: zero-filled ``matches_<S>``, ``wins_<S>``, ``win_rate_<S>`` and totals.

    One aggregation with conditional counts replaces a pivot, so the output
    columns are fixed whatever surfaces the data holds.
    """
    out = rows.groupBy(*keys).agg(
        *surface_columns(surfaces),
        F.count(F.lit(1)).alias("total_matches"),
        F.sum("won").cast("long").alias("total_wins"),
    )
    for s in surfaces:
        out = out.withColumn(f"win_rate_{s}", F.coalesce(ratio(f"wins_{s}", f"matches_{s}"), F.lit(0.0)))
    return out
