"""The match and player-row tables every analysis starts from."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchstats import MAIN_SURFACES
from matchstats.functions.columns import match_date
from matchstats.operators.dedup import latest_deliveries
from matchstats.operators.player_rows import player_match_rows
from matchstats.sources.storage import materialize
from matchstats.sources.tables import read_match_results


LATEST_MARK = "_latest_delivery"
"""Marker column of rows already reduced to one latest delivery per match."""
ANALYSIS_COLUMNS = (
    "match_id",
    "loaded_at",
    "surface",
    "tourney_level",
    "tourney_date",
    "round",
    "winner_id",
    "winner_name",
    "winner_age",
    "winner_rank",
    "loser_id",
    "loser_name",
    "loser_age",
    "loser_rank",
)
"""Columns the surface, age, career and upset analyses read from a match."""


def distinct_matches(deliveries: DataFrame) -> DataFrame:
    """One row per match_id: its latest delivery (copies agree on results).

    Rows from :func:`latest_matches` are already one per match and pass through
    without another shuffle.
    """
    if LATEST_MARK in deliveries.columns:
        return deliveries.drop(LATEST_MARK)
    return latest_deliveries(deliveries, "match_id", "loaded_at")


def latest_matches(deliveries: DataFrame, columns: Sequence[str] | None = ANALYSIS_COLUMNS) -> DataFrame:
    """The latest delivery of every match, computed and materialised once for a multi-result job.

    A job that derives many results from the same deliveries would otherwise
    read and shuffle the whole delivered table once per result. Here the
    deliveries are deduplicated once, pruned to ``columns`` (all when None) and
    written to the checkpoint folder; the rows carry a marker so that every
    later :func:`distinct_matches` passes them through unchanged.
    """
    latest = latest_deliveries(deliveries, "match_id", "loaded_at")
    if columns is not None:
        latest = latest.select(*columns)
    return materialize(latest.withColumn(LATEST_MARK, F.lit(True)))


def main_surface_matches(deliveries: DataFrame) -> DataFrame:
    """Matches on exactly Hard, Clay or Grass, with parsed ``date`` and ``season``.

    Surface spelling is compared exactly ('hard' and 'Hard ' are dropped). Rows with
    a bad or missing date stay, with a null date and season.
    """
    m = distinct_matches(deliveries).where(F.col("surface").isin(*MAIN_SURFACES))
    return m.select(
        "match_id",
        "surface",
        "tourney_level",
        "tourney_date",
        match_date("tourney_date").alias("date"),
        F.year(match_date("tourney_date")).alias("season"),
        "winner_id",
        "winner_name",
        "winner_age",
        "winner_rank",
        "loser_id",
        "loser_name",
        "loser_age",
        "loser_rank",
    )


def ranked_matches(deliveries: DataFrame) -> DataFrame:
    """Main-surface matches with a valid date and both ranks: the upset model's input."""
    m = main_surface_matches(deliveries)
    return m.where(
        F.col("date").isNotNull() & F.col("winner_rank").isNotNull() & F.col("loser_rank").isNotNull()
    ).select("match_id", "date", "season", "surface", "winner_id", "loser_id", "winner_rank", "loser_rank")


def player_match_records(deliveries: DataFrame) -> DataFrame:
    """A winner row and a loser row for every distinct match, with no filters."""
    m = distinct_matches(deliveries)
    rows = player_match_rows(m, carry=("match_id", "surface", "tourney_level", "tourney_date"))
    return rows.select(
        "match_id",
        "player_id",
        "player_name",
        "age",
        "surface",
        "tourney_level",
        match_date("tourney_date").alias("date"),
        F.year(match_date("tourney_date")).alias("year"),
        F.col("won").cast("int").alias("won"),
    )


def aged_player_rows(deliveries: DataFrame, main_only: bool = False) -> DataFrame:
    """Player rows with a known age; all surfaces, or only main ones when ``main_only``.

    Null-surface rows are kept here because career totals and positions count them;
    per-surface measures drop them afterwards.
    """
    m = distinct_matches(deliveries)
    if main_only:
        m = m.where(F.col("surface").isin(*MAIN_SURFACES))
    rows = player_match_rows(m, carry=("match_id", "surface", "tourney_level", "tourney_date"))
    return rows.where(F.col("age").isNotNull())


def run_main_surface_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return main_surface_matches(read_match_results(spark, data_dir))


def run_ranked_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranked_matches(read_match_results(spark, data_dir))


def run_player_match_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return player_match_records(read_match_results(spark, data_dir))


LATEST_CTE = """latest AS (
  SELECT * FROM match_results
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY loaded_at DESC) = 1
)"""

PLAYER_ROWS_CTE = """pm AS (
  SELECT match_id, surface, tourney_level, tourney_date, winner_id AS player_id,
         winner_name AS player_name, winner_age AS age, 1 AS won FROM latest
  UNION ALL
  SELECT match_id, surface, tourney_level, tourney_date, loser_id, loser_name, loser_age, 0 FROM latest
)"""

MAIN_SURFACE_MATCHES_SQL = f"""
WITH {LATEST_CTE}
SELECT match_id, surface, tourney_level, tourney_date,
       try_strptime(CAST(tourney_date AS VARCHAR), '%Y%m%d')::DATE AS date,
       CAST(year(try_strptime(CAST(tourney_date AS VARCHAR), '%Y%m%d')) AS INTEGER) AS season,
       winner_id, winner_name, winner_age, winner_rank, loser_id, loser_name, loser_age, loser_rank
FROM latest WHERE surface IN ('Hard', 'Clay', 'Grass')
"""

RANKED_MATCHES_SQL = f"""
SELECT match_id, date, season, surface, winner_id, loser_id, winner_rank, loser_rank
FROM ({MAIN_SURFACE_MATCHES_SQL})
WHERE date IS NOT NULL AND winner_rank IS NOT NULL AND loser_rank IS NOT NULL
"""

PLAYER_MATCH_RECORDS_SQL = f"""
WITH {LATEST_CTE}, {PLAYER_ROWS_CTE}
SELECT match_id, player_id, player_name, age, surface, tourney_level,
       try_strptime(CAST(tourney_date AS VARCHAR), '%Y%m%d')::DATE AS date,
       CAST(year(try_strptime(CAST(tourney_date AS VARCHAR), '%Y%m%d')) AS INTEGER) AS year,
       won
FROM pm
"""
