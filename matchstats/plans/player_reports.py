"""Everything the age and career studies know about a player, in one record.

Each study result becomes rows (player, one entry of one list). All of them are gathered by
a single grouping on the player, instead of one join for each result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchstats.functions.columns import bracket_order, last_name, name_heading, name_slug
from matchstats.plans import careers
from matchstats.plans.matches import latest_matches
from matchstats.sources.storage import materialize
from matchstats.sources.tables import read_match_results

SUMMARY = ("player_name", "total_matches", "min_age", "max_age", "first_season", "last_season")


def _sections(deliveries: DataFrame) -> dict[str, tuple[DataFrame, Sequence[Column], Sequence[str]]]:
    """Each list of the report: its rows, their order and their fields."""
    trajectory = materialize(careers.player_trajectory(deliveries))
    surface, bracket = F.col("surface"), bracket_order("age_bracket")
    spread = ("best_surface", "best_rate", "worst_surface", "worst_rate")
    return {
        "surface_record": (careers.player_surface_record(deliveries), [surface], ("surface", "matches", "wins", "win_rate")),
        "age_record": (careers.player_age_record(deliveries), [bracket, surface], ("age_bracket", "surface", "matches", "win_rate")),
        "specialization": (careers.player_specialization_trend(deliveries), [bracket], ("age_bracket", "total_matches", "dev", *spread)),
        "best_surfaces": (careers.career_surface_shifts(deliveries), [bracket], ("age_bracket", "total_matches", *spread[:2])),
        "seasons": (trajectory, [F.col("season"), surface], ("season", "surface", "matches", "win_rate")),
        "changes": (careers.year_over_year_change(trajectory), [surface, F.col("season")], ("surface", "season", "prev_season", "change")),
        "wins_losses": (careers.wins_losses_by_surface(deliveries), [surface], ("surface", "wins", "losses")),
        "majors": (careers.grand_slam_record(deliveries), [surface.isNotNull(), F.coalesce(surface, F.lit(""))], ("surface", "wins", "losses")),
    }


def player_report(deliveries: DataFrame) -> DataFrame:
    """One record per player with a known age: career span, name forms, and a list for each study result.

    Lists are sorted and empty where a result has no rows for the player. Players with the
    same name stay apart. The deliveries are deduplicated once for all results.
    """
    deliveries = latest_matches(deliveries)
    rows = careers.player_career_summary(deliveries).select("player_id", F.struct(*SUMMARY).alias("summary"))
    sections = _sections(deliveries)
    for name, (result, order, fields) in sections.items():
        entry = F.struct(F.struct(*[c.alias(f"_{i}") for i, c in enumerate(order)]).alias("at"), F.struct(*fields).alias("entry"))
        rows = rows.unionByName(result.select("player_id", entry.alias(name)), allowMissingColumns=True)
    lists = [F.transform(F.array_sort(F.collect_list(name)), lambda x: x["entry"]).alias(name) for name in sections]
    players = rows.groupBy("player_id").agg(F.max("summary").alias("summary"), *lists).where(F.col("summary").isNotNull())
    names = [last_name("summary.player_name").alias("last_name"), name_slug("summary.player_name").alias("slug"), name_heading("summary.player_name").alias("heading")]
    return players.select("player_id", "summary.player_name", *names, *[f"summary.{c}" for c in SUMMARY[1:]], *sections)


def run_player_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return player_report(read_match_results(spark, data_dir))
