"""Player identity helpers: one display name per player id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def earliest_name(rows: DataFrame, date_col: str = "tourney_date", tiebreak: str = "match_id") -> DataFrame:
    """``player_id``, ``player_name`` and ``first_match_id`` from each player's earliest row.

    Earliest means the smallest (date, match_id) with null dates last. A grouped
    ``min_by`` keeps one candidate per player in each partition before the shuffle.
    """
    order = F.struct(F.col(date_col).isNull(), F.col(date_col), F.col(tiebreak))
    best = F.min_by(F.struct(F.col("player_name"), F.col(tiebreak).alias("first_match_id")), order)
    return rows.groupBy("player_id").agg(best.alias("_first")).select(
        "player_id", F.col("_first.player_name").alias("player_name"), F.col("_first.first_match_id").alias("first_match_id")
    )
