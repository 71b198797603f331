"""Filling gaps in delivered results from the tournament calendar and the player biographies.

The analyses drop matches with an unknown surface, date or age. Much of what is missing is
known elsewhere: the calendar has each event's surface and start, the biographies have
birth dates. Valid delivered values never change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchstats.functions.columns import match_date
from matchstats.plans.ingest import VALID_SURFACES
from matchstats.plans.matches import LATEST_CTE, distinct_matches
from matchstats.sources.storage import result_folder
from matchstats.sources.tables import PLAYER_BIOS, TOURNAMENTS, read_match_results, read_table

DAYS_A_YEAR = 365.25
REPAIR_COLUMNS = ["match_id", "surface", "match_date", "winner_age", "loser_age", "repaired"]


def known_surface(c: str) -> Column:
    """The valid spelling of a surface, whatever its case and outer white space; null if it is none."""
    plain = F.lower(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))
    return F.coalesce(*[F.when(plain == surface.lower(), surface) for surface in VALID_SURFACES])


def repair_matches(deliveries: DataFrame, tournaments: DataFrame, bios: DataFrame) -> DataFrame:
    """The latest delivery of every match with gaps filled, ``match_date`` and a list ``repaired`` of what was.

    A surface is repaired from its own misspelling or the event's surface, a date from the
    event's start, an age from the player's birth date on the match date. What can't be
    repaired is null. All other columns stay as delivered.
    """
    events = tournaments.select("tourney_id", known_surface("surface").alias("_event_surface"), match_date("start_date").alias("_event_date"))
    rows = distinct_matches(deliveries).join(events, "tourney_id", "left")
    rows = rows.withColumn("match_date", F.coalesce(match_date("tourney_date"), "_event_date"))
    repaired = {"surface": F.coalesce(known_surface("surface"), "_event_surface"), "match_date": F.col("match_date")}
    differs = {"surface": ~repaired["surface"].eqNullSafe(F.col("surface")), "match_date": match_date("tourney_date").isNull()}
    for side in ("winner", "loser"):
        born = bios.select(F.col("player_id").alias(f"{side}_id"), match_date("dob").alias(f"_{side}_born"))
        rows = rows.join(born, f"{side}_id", "left")
        days = F.date_diff("match_date", f"_{side}_born")
        given = F.nanvl(F.col(f"{side}_age"), F.lit(None).cast("double"))
        repaired[f"{side}_age"] = F.coalesce(given, F.when(days >= 0, F.round(days / DAYS_A_YEAR, 1)))
        differs[f"{side}_age"] = given.isNull()
    names = F.array_compact(F.array(*[F.when(differs[c] & repaired[c].isNotNull(), c) for c in repaired]))
    kept = [repaired[c].alias(c) if c in repaired else F.col(c) for c in deliveries.columns if c not in ("match_date", "repaired")]
    return rows.select(*kept, "match_date", names.alias("repaired"))


def repair_to(deliveries: DataFrame, tournaments: DataFrame, bios: DataFrame, out_dir: str) -> DataFrame:
    """Write the repaired match table to ``out_dir``, replacing an earlier one, and return it as read back."""
    repair_matches(deliveries, tournaments, bios).write.mode("overwrite").parquet(out_dir)
    return deliveries.sparkSession.read.parquet(out_dir)


def run_match_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = read_match_results(spark, data_dir), read_table(spark, data_dir, TOURNAMENTS), read_table(spark, data_dir, PLAYER_BIOS)
    return repair_to(*tables, result_folder(spark, "repaired-matches")).select(*REPAIR_COLUMNS)


_SURFACE = "CASE lower(regexp_replace({0}, '^\\s+|\\s+$', '', 'g')) WHEN 'hard' THEN 'Hard' WHEN 'clay' THEN 'Clay' WHEN 'grass' THEN 'Grass' WHEN 'carpet' THEN 'Carpet' END"
_DAY = "try_strptime(CAST({0} AS VARCHAR), '%Y%m%d')::DATE"
_AGE = """CASE WHEN {0}_age IS NOT NULL AND NOT isnan({0}_age) THEN {0}_age
               WHEN {0}_born <= match_date THEN round(date_diff('day', {0}_born, match_date) / 365.25, 1) END"""

MATCH_REPAIR_JOB_SQL = f"""
WITH {LATEST_CTE},
found AS (
  SELECT m.*, coalesce({_SURFACE.format("m.surface")}, {_SURFACE.format("t.surface")}) AS fixed_surface,
         {_DAY.format("m.tourney_date")} AS delivered_date, {_DAY.format("t.start_date")} AS event_date,
         coalesce(delivered_date, event_date) AS match_date, {_DAY.format("w.dob")} AS winner_born, {_DAY.format("l.dob")} AS loser_born
  FROM latest m LEFT JOIN tournaments t ON t.tourney_id = m.tourney_id
  LEFT JOIN player_bios w ON w.player_id = m.winner_id LEFT JOIN player_bios l ON l.player_id = m.loser_id),
fixed AS (SELECT *, {_AGE.format("winner")} AS fixed_winner_age, {_AGE.format("loser")} AS fixed_loser_age FROM found)
SELECT match_id, fixed_surface AS surface, match_date, fixed_winner_age AS winner_age, fixed_loser_age AS loser_age,
       list_filter([CASE WHEN fixed_surface IS NOT NULL AND fixed_surface IS DISTINCT FROM surface THEN 'surface' END,
                    CASE WHEN match_date IS NOT NULL AND delivered_date IS NULL THEN 'match_date' END,
                    CASE WHEN fixed_winner_age IS NOT NULL AND (winner_age IS NULL OR isnan(winner_age)) THEN 'winner_age' END,
                    CASE WHEN fixed_loser_age IS NOT NULL AND (loser_age IS NULL OR isnan(loser_age)) THEN 'loser_age' END],
                   lambda x: x IS NOT NULL) AS repaired
FROM fixed
"""
