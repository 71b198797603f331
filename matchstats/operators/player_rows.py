"""Unpivot a match into a winner row and a loser row."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Per-side columns copied into each player row: output name -> input suffix.
SIDE_COLUMNS = {"player_id": "id", "player_name": "name", "age": "age", "rank": "rank"}


def player_match_rows(
    matches: DataFrame,
    carry: Iterable[str] = ("match_id", "surface", "tourney_level", "tourney_date"),
    sides: Iterable[str] = ("player_id", "player_name", "age"),
) -> DataFrame:
    """Two rows per match, one per player, with ``won`` 1 for the winner and 0 for the loser.

    ``carry`` names match-level columns copied to both rows; ``sides`` names per-side
    columns (see ``SIDE_COLUMNS``). A single generator over one scan, no join.
    """
    sides = list(sides)

    def side(prefix: str, won: int):
        fields = [F.col(f"{prefix}_{SIDE_COLUMNS[s]}").alias(s) for s in sides]
        return F.struct(*fields, F.lit(won).alias("won"))

    return matches.select(*carry, F.inline(F.array(side("winner", 1), side("loser", 0))))
