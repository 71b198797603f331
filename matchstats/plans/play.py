"""How matches went: sets, points won on serve and return, and how rested the players came."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchstats import MAIN_SURFACES
from matchstats.functions.columns import ratio
from matchstats.plans.matches import LATEST_CTE, distinct_matches
from matchstats.sources.storage import materialize, result_folder
from matchstats.sources.tables import MATCH_TIMES, read_match_results, read_table

SET = r"([0-9]{1,2})-([0-9]{1,2})(?:\(([0-9]{1,2})\))?"
"""A set as printed: the winner's games, the loser's, and the tie-break points if there was one."""
READABLE = rf"^ *(?:W/O|{SET}(?: +{SET})*(?: +(?:RET|DEF))?) *$"
WEEK_SECONDS = 168 * 3600


def set_results(deliveries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(sets, unreadable): a row for each set of every readable score, and the scores that can't be read.

    A walkover is readable and has no sets.
    """
    m = distinct_matches(deliveries).select("match_id", "surface", "score")
    readable = F.coalesce(F.col("score").rlike(READABLE), F.lit(False))
    ending = F.nullif(F.regexp_extract("score", "(RET|DEF) *$", 1), F.lit(""))
    sets = m.where(readable).select("match_id", "surface", ending.alias("ending"), F.posexplode(F.regexp_extract_all("score", F.lit(SET), F.lit(0))).alias("_at", "_set"))

    def part(k: int) -> Column:
        return F.nullif(F.regexp_extract("_set", SET, k), F.lit("")).cast("int")

    sets = sets.select(
        "match_id", (F.col("_at") + 1).alias("set_number"), "surface",
        part(1).alias("winner_games"), part(2).alias("loser_games"), part(3).alias("tiebreak_points"), "ending",
    )
    return sets, m.where(~readable).select("match_id", "score")


def set_results_to(deliveries: DataFrame, out_dir: str) -> DataFrame:
    """Write the sets and the quarantined scores under ``out_dir``, and return the sets as read back."""
    sets, unreadable = set_results(deliveries)
    sets.write.mode("overwrite").parquet(f"{out_dir}/sets")
    unreadable.write.mode("overwrite").parquet(f"{out_dir}/unreadable_scores")
    return deliveries.sparkSession.read.parquet(f"{out_dir}/sets")


def serve_return_by_surface(deliveries: DataFrame) -> DataFrame:
    """Share of points won when serving and returning per (player, main surface), and its edge over the player's average.

    Matches whose point counts are missing or contradict one another are left out. The
    averages come from the same per-surface sums, so a player's rows are read once.
    """
    counts = {side: (F.col(f"{side}_svpt"), F.col(f"{side}_1stWon"), F.col(f"{side}_2ndWon")) for side in "wl"}
    valid = F.col("surface").isin(*MAIN_SURFACES)
    for served, first, second in counts.values():
        valid &= (served >= 0) & (first >= 0) & (second >= 0) & (first + second <= served)

    def side(player: str, own: str, other: str) -> Column:
        (served, first, second), (faced, lost_first, lost_second) = counts[own], counts[other]
        points = {"serve_points": served, "serve_won": first + second, "return_points": faced, "return_won": faced - lost_first - lost_second}
        return F.struct(F.col(player).alias("player_id"), *[c.cast("long").alias(name) for name, c in points.items()])

    rows = distinct_matches(deliveries).where(valid).select("surface", F.inline(F.array(side("winner_id", "w", "l"), side("loser_id", "l", "w"))))
    points = ["serve_points", "serve_won", "return_points", "return_won"]
    sums = rows.groupBy("player_id", "surface").agg(F.count(F.lit(1)).alias("matches"), *[F.sum(c).alias(c) for c in points])
    own = Window.partitionBy("player_id")
    rates = {f"{kind}_rate": ratio(f"{kind}_won", f"{kind}_points") for kind in ("serve", "return")}
    edges = {f"{kind}_edge": rates[f"{kind}_rate"] - ratio(F.sum(f"{kind}_won").over(own), F.sum(f"{kind}_points").over(own)) for kind in ("serve", "return")}
    return sums.select("player_id", "surface", "matches", "serve_points", "return_points", *[c.alias(name) for name, c in (rates | edges).items()])


def wall_clock_micros(c: str) -> Column:
    """Microseconds from 1970 to a local time as stored, whatever the session's time zone and its clock changes."""
    since = F.col(c) - F.lit("1970-01-01").cast("timestamp_ntz")
    days, hours, minutes, seconds = (F.extract(F.lit(unit), since) for unit in ("DAY", "HOUR", "MINUTE", "SECOND"))
    return (((days.cast("long") * 24 + hours) * 60 + minutes) * 60_000_000 + seconds * 1_000_000).cast("long")


def player_workload(deliveries: DataFrame, times: DataFrame) -> DataFrame:
    """Per match and player the rest since the previous match, and matches and minutes of the week before.

    Only matches that started strictly earlier count. Rows are first summed by start, and
    starts are dealt to weeks: whatever lies in the week before a start is in its own week or
    the one before, so each window holds two weeks of a player and not a career.
    """
    m = distinct_matches(deliveries).where("winner_id != loser_id").select("match_id", "winner_id", "loser_id", "minutes")
    m = m.join(times.where("started_at IS NOT NULL"), "match_id")
    sides = [F.struct(F.col(f"{side}_id").alias("player_id"), F.lit(won).alias("won")) for side, won in (("winner", 1), ("loser", 0))]
    rows = materialize(m.select("match_id", "started_at", "minutes", F.inline(F.array(*sides))))
    starts = rows.groupBy("player_id", "started_at").agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("minutes"), F.lit(0)).alias("minutes"))
    starts = materialize(starts.withColumn("at", wall_clock_micros("started_at")).withColumn("week", F.floor(F.col("at") / (WEEK_SECONDS * 1_000_000))))
    spread = starts.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("later")).withColumn("week", F.col("week") + F.col("later"))
    before = Window.partitionBy("player_id", "week").orderBy("at").rangeBetween(-WEEK_SECONDS * 1_000_000, -1)
    sums = {out: F.coalesce(F.sum(c).over(before), F.lit(0)).cast("long") for out, c in (("matches_7d", "n"), ("minutes_7d", "minutes"))}
    week = spread.withColumns(sums).where("later = 0")
    latest = starts.groupBy("player_id", "week").agg(F.max("at").alias("last"))
    earlier = latest.withColumn("last_before", F.lag("last").over(Window.partitionBy("player_id").orderBy("week"))).drop("last")
    in_week = Window.partitionBy("player_id", "week").orderBy("at")
    previous = starts.select("player_id", "week", "at", F.lag("at").over(in_week).alias("previous")).join(earlier, ["player_id", "week"])
    rest = (F.col("at") - F.coalesce("previous", "last_before")) / F.lit(3_600_000_000.0)
    found = week.join(previous.select("player_id", "at", rest.alias("rest_hours")), ["player_id", "at"])
    found = rows.join(found.select("player_id", "started_at", "rest_hours", *sums), ["player_id", "started_at"])
    return found.select("match_id", "player_id", "won", "started_at", "rest_hours", *sums)


def run_set_results_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return set_results_to(read_match_results(spark, data_dir), result_folder(spark, "set-results"))


def run_serve_return_by_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    return serve_return_by_surface(read_match_results(spark, data_dir))


def run_player_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    return player_workload(read_match_results(spark, data_dir), read_table(spark, data_dir, MATCH_TIMES))


SET_RESULTS_JOB_SQL = f"""
WITH {LATEST_CTE},
words AS (SELECT match_id, surface, list_filter(string_split(score, ' '), lambda x: x <> '') AS w FROM latest),
parts AS (SELECT *, CASE WHEN w[-1] IN ('RET', 'DEF') THEN w[-1] END AS ending, CASE WHEN w[-1] IN ('RET', 'DEF') THEN w[:-2] ELSE w END AS sets FROM words),
good AS (SELECT * FROM parts WHERE len(sets) > 0 AND len(list_filter(sets, lambda x: NOT regexp_full_match(x, '[0-9]{{1,2}}-[0-9]{{1,2}}([(][0-9]{{1,2}}[)])?'))) = 0),
rows AS (SELECT match_id, surface, ending, unnest(sets) AS s, generate_subscripts(sets, 1) AS k FROM good)
SELECT match_id, CAST(k AS INTEGER) AS set_number, surface, CAST(regexp_extract(s, '^([0-9]+)-', 1) AS INTEGER) AS winner_games,
       CAST(regexp_extract(s, '-([0-9]+)', 1) AS INTEGER) AS loser_games, TRY_CAST(regexp_extract(s, '[(]([0-9]+)', 1) AS INTEGER) AS tiebreak_points, ending
FROM rows
"""

SERVE_RETURN_BY_SURFACE_SQL = f"""
WITH {LATEST_CTE},
valid AS (SELECT * FROM latest WHERE surface IN ('Hard', 'Clay', 'Grass') AND least(w_svpt, w_1stWon, w_2ndWon, l_svpt, l_1stWon, l_2ndWon) >= 0
            AND w_svpt IS NOT NULL AND w_1stWon IS NOT NULL AND w_2ndWon IS NOT NULL AND l_svpt IS NOT NULL AND l_1stWon IS NOT NULL AND l_2ndWon IS NOT NULL
            AND w_1stWon + w_2ndWon <= w_svpt AND l_1stWon + l_2ndWon <= l_svpt),
points AS (SELECT surface, winner_id AS player_id, w_svpt AS sp, w_1stWon + w_2ndWon AS sw, l_svpt AS rp, l_svpt - l_1stWon - l_2ndWon AS rw FROM valid
           UNION ALL SELECT surface, loser_id, l_svpt, l_1stWon + l_2ndWon, w_svpt, w_svpt - w_1stWon - w_2ndWon FROM valid),
mean AS (SELECT player_id, sum(sw) / nullif(sum(sp), 0) AS s, sum(rw) / nullif(sum(rp), 0) AS r FROM points GROUP BY player_id)
SELECT player_id, surface, count(*) AS matches, CAST(sum(sp) AS BIGINT) AS serve_points, CAST(sum(rp) AS BIGINT) AS return_points,
       sum(sw) / nullif(sum(sp), 0) AS serve_rate, sum(rw) / nullif(sum(rp), 0) AS return_rate,
       sum(sw) / nullif(sum(sp), 0) - any_value(s) AS serve_edge, sum(rw) / nullif(sum(rp), 0) - any_value(r) AS return_edge
FROM points JOIN mean USING (player_id) GROUP BY player_id, surface
"""

PLAYER_WORKLOAD_SQL = f"""
WITH {LATEST_CTE},
m AS (SELECT match_id, winner_id, loser_id, minutes, started_at FROM latest JOIN match_times USING (match_id) WHERE started_at IS NOT NULL AND winner_id <> loser_id),
p AS (SELECT match_id, winner_id AS player_id, 1 AS won, started_at, minutes FROM m UNION ALL SELECT match_id, loser_id, 0, started_at, minutes FROM m)
SELECT a.match_id, a.player_id, CAST(a.won AS INTEGER) AS won, a.started_at,
       date_diff('microsecond', max(b.started_at), a.started_at) / 3600000000.0 AS rest_hours,
       count(b.match_id) FILTER (WHERE b.started_at >= a.started_at - INTERVAL 168 HOUR) AS matches_7d,
       CAST(coalesce(sum(b.minutes) FILTER (WHERE b.started_at >= a.started_at - INTERVAL 168 HOUR), 0) AS BIGINT) AS minutes_7d
FROM p a LEFT JOIN p b ON a.player_id = b.player_id AND b.started_at < a.started_at
GROUP BY a.match_id, a.player_id, a.won, a.started_at
"""
