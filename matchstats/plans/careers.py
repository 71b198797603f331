"""Players and careers: identities, per-player records, specialists and career phases.

Players are keyed by id; the display name is the one printed on the player's
earliest row, so namesakes stay apart and a renamed player stays whole.
Career order is (event date, nulls last; then match_id) and is numbered with
the chunked positions of :mod:`matchstats.operators.career`, so a very active
player is never sorted in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchstats import MAIN_SURFACES
from matchstats.functions.columns import age_bracket, ratio, round_half_even, season_from_prefix
from matchstats.operators.career import career_positions
from matchstats.operators.identity import earliest_name
from matchstats.operators.player_rows import player_match_rows
from matchstats.operators.rates import win_rates
from matchstats.operators.spread import surface_spread
from matchstats.operators.topk import top_k, top_k_per_group
from matchstats.plans.age import _AGED_CTE
from matchstats.plans.matches import LATEST_CTE, PLAYER_ROWS_CTE, aged_player_rows, distinct_matches, latest_matches
from matchstats.sources.storage import materialize
from matchstats.sources.tables import read_match_results


def all_player_rows(deliveries: DataFrame) -> DataFrame:
    """Winner and loser rows of every distinct match, with no filters."""
    return player_match_rows(distinct_matches(deliveries), carry=("match_id", "surface", "tourney_level", "tourney_date"))


def player_display_name(deliveries: DataFrame) -> DataFrame:
    """One display name per player id: the name on the player's earliest match."""
    return earliest_name(all_player_rows(deliveries))


def player_name_variants(deliveries: DataFrame) -> DataFrame:
    """Ids printed under several names, and names printed for several ids."""
    pairs = all_player_rows(deliveries).select("player_id", "player_name").distinct()
    by_id = (
        pairs.groupBy("player_id")
        .agg(F.array_sort(F.collect_list("player_name")).alias("names"), F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= 2)
        .select(
            F.lit("id_many_names").alias("kind"),
            F.col("player_id").alias("value_id"),
            F.lit(None).cast("string").alias("value_name"),
            "names",
            F.lit(None).cast("array<bigint>").alias("ids"),
            "n",
        )
    )
    by_name = (
        pairs.where(F.col("player_name").isNotNull())
        .groupBy("player_name")
        .agg(F.array_sort(F.collect_list("player_id")).alias("ids"), F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= 2)
        .select(
            F.lit("name_many_ids").alias("kind"),
            F.lit(None).cast("bigint").alias("value_id"),
            F.col("player_name").alias("value_name"),
            F.lit(None).cast("array<string>").alias("names"),
            "ids",
            "n",
        )
    )
    return by_id.unionByName(by_name)


def _named(df: DataFrame, names: DataFrame) -> DataFrame:
    return df.join(names.select("player_id", "player_name"), "player_id")


def player_surface_record(deliveries: DataFrame) -> DataFrame:
    """Matches, wins and rounded rate per (player, surface), aged rows on non-null surfaces."""
    rows = aged_player_rows(deliveries)
    rates = win_rates(rows.where(F.col("surface").isNotNull()), ["player_id", "surface"])
    return _named(rates, earliest_name(rows)).select(
        "player_id", "player_name", "surface", "matches", "wins", round_half_even("win_rate", 3).alias("win_rate")
    )


def player_age_record(deliveries: DataFrame) -> DataFrame:
    """Matches and rounded rate per (player, age bracket, surface)."""
    rows = aged_player_rows(deliveries).where(F.col("surface").isNotNull()).withColumn("age_bracket", age_bracket("age"))
    rates = win_rates(rows, ["player_id", "age_bracket", "surface"])
    return rates.select("player_id", "age_bracket", "surface", "matches", round_half_even("win_rate", 3).alias("win_rate"))


def _bracket_rates(deliveries: DataFrame):
    rows = aged_player_rows(deliveries).withColumn("age_bracket", age_bracket("age"))
    totals = rows.groupBy("player_id", "age_bracket").agg(F.count(F.lit(1)).alias("total_matches"))
    rates = win_rates(rows.where(F.col("surface").isNotNull()), ["player_id", "age_bracket", "surface"])
    return totals, rates


def player_specialization_trend(deliveries: DataFrame, min_total: int = 20, min_surface_matches: int = 10) -> DataFrame:
    """Spread of well-sampled surface rates per (player, age bracket) with enough matches."""
    totals, rates = _bracket_rates(deliveries)
    spread = surface_spread(rates, ["player_id", "age_bracket"], min_surface_matches)
    return (
        totals.where(F.col("total_matches") >= min_total)
        .join(spread, ["player_id", "age_bracket"])
        .select(
            "player_id", "age_bracket", "total_matches", "dev", "range", "n_surfaces",
            "best_surface", "best_rate", "worst_surface", "worst_rate",
        )
    )


def career_surface_shifts(deliveries: DataFrame, min_total: int = 30, min_surface_matches: int = 10) -> DataFrame:
    """Best surface per busy (player, age bracket), among surfaces played ``min_surface_matches`` times."""
    totals, rates = _bracket_rates(deliveries)
    spread = surface_spread(rates, ["player_id", "age_bracket"], min_surface_matches, min_surfaces=1)
    return (
        totals.where(F.col("total_matches") >= min_total)
        .join(spread, ["player_id", "age_bracket"])
        .select("player_id", "age_bracket", "total_matches", "best_surface", "best_rate")
    )


def player_trajectory(deliveries: DataFrame) -> DataFrame:
    """Matches and rounded rate per (player, season prefix, surface)."""
    rows = aged_player_rows(deliveries).where(F.col("surface").isNotNull())
    rows = rows.withColumn("season", season_from_prefix("tourney_date")).where(F.col("season").isNotNull())
    rates = win_rates(rows, ["player_id", "season", "surface"])
    return rates.select("player_id", "season", "surface", "matches", round_half_even("win_rate", 3).alias("win_rate"))


def year_over_year_change(trajectory: DataFrame) -> DataFrame:
    """Change of rounded main-surface rate since the player's previous active season.

    Active seasons are numbered on a (player, season) table, which holds at most
    one row per season a player played, so the per-player window stays small.
    """
    seasons = trajectory.select("player_id", "season").distinct()
    prev = seasons.withColumn("prev_season", F.lag("season").over(Window.partitionBy("player_id").orderBy("season")))
    cur = trajectory.where(F.col("surface").isin(*MAIN_SURFACES)).join(prev, ["player_id", "season"])
    before = trajectory.select(
        "player_id", "surface", F.col("season").alias("prev_season"), F.col("win_rate").alias("prev_rate")
    )
    return cur.join(before, ["player_id", "surface", "prev_season"]).select(
        "player_id", "surface", "season", "prev_season", (F.col("win_rate") - F.col("prev_rate")).alias("change")
    )


def wins_losses_by_surface(deliveries: DataFrame) -> DataFrame:
    """Wins and losses per (player, non-null surface as delivered), no age filter."""
    rows = all_player_rows(deliveries).where(F.col("surface").isNotNull())
    return rows.groupBy("player_id", "surface").agg(
        F.count_if(F.col("won") == 1).alias("wins"), F.count_if(F.col("won") == 0).alias("losses")
    )


def grand_slam_record(deliveries: DataFrame, level: str = "G") -> DataFrame:
    """Wins and losses at major events per surface, plus a total row (surface null) per player."""
    rows = all_player_rows(deliveries).where(F.col("tourney_level") == level)
    agg = rows.rollup("player_id", "surface").agg(
        F.count_if(F.col("won") == 1).alias("wins"),
        F.count_if(F.col("won") == 0).alias("losses"),
        F.grouping("player_id").alias("_gp"),
        F.grouping("surface").alias("_gs"),
    )
    keep = (F.col("_gp") == 0) & ((F.col("_gs") == 1) | F.col("surface").isNotNull())
    return agg.where(keep).select("player_id", "surface", "wins", "losses")


def most_active_players(deliveries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` (id, name) groups with most aged player rows."""
    counts = aged_player_rows(deliveries).groupBy("player_id", "player_name").agg(F.count(F.lit(1)).alias("total_matches"))
    order = [F.col("total_matches").desc(), F.col("player_id"), F.col("player_name")]
    return top_k(counts, order, k).select("rank", "player_id", "player_name", "total_matches")


def player_career_summary(deliveries: DataFrame) -> DataFrame:
    """Match count, age range and first and last season per player."""
    rows = aged_player_rows(deliveries).withColumn("season", season_from_prefix("tourney_date"))
    stats = rows.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("total_matches"),
        F.min("age").alias("min_age"),
        F.max("age").alias("max_age"),
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
    )
    return _named(stats, earliest_name(rows)).select(
        "player_id", "player_name", "total_matches", "min_age", "max_age", "first_season", "last_season"
    )


def gated_spread(deliveries: DataFrame, min_total: int = 50, min_surface_matches: int = 10) -> DataFrame:
    """Best and worst well-sampled surface per busy player and the gap between them."""
    rows = aged_player_rows(deliveries)
    totals = rows.groupBy("player_id").agg(F.count(F.lit(1)).alias("total_matches")).where(F.col("total_matches") >= min_total)
    rates = win_rates(rows.where(F.col("surface").isNotNull()), ["player_id", "surface"])
    spread = surface_spread(rates, ["player_id"], min_surface_matches)
    return _named(totals.join(spread, "player_id"), earliest_name(rows)).select(
        "player_id", "player_name", "total_matches", "best_surface", "best_rate", "worst_surface", "worst_rate",
        F.col("range").alias("spread"),
    )


def widest_gated_spread(spread: DataFrame, k: int = 15) -> DataFrame:
    order = [F.col("spread").desc(), F.col("player_id")]
    return top_k(spread, order, k).select("rank", "player_id", "player_name", "best_surface", "worst_surface", "spread", "total_matches")


def narrowest_gated_spread(spread: DataFrame, k: int = 10, min_total: int = 100) -> DataFrame:
    order = [F.col("spread").asc(), F.col("player_id")]
    busy = spread.where(F.col("total_matches") >= min_total)
    return top_k(busy, order, k).select("rank", "player_id", "player_name", "best_surface", "worst_surface", "spread", "total_matches")


def positioned_rows(deliveries: DataFrame, min_rows: int) -> DataFrame:
    """Aged player rows of players with at least ``min_rows`` rows, numbered in career order.

    The player rows feed both the in-chunk numbering and the chunk sizes, so
    they are materialised once rather than rebuilt from the deliveries twice.
    """
    rows = materialize(aged_player_rows(deliveries))
    return career_positions(rows).where(F.col("career_rows") >= min_rows)


def career_half_improvement(deliveries: DataFrame, min_rows: int = 100, min_half_matches: int = 5) -> DataFrame:
    """Main-surface win rate in the second career half minus the first, per active player."""
    rows = positioned_rows(deliveries, min_rows)
    first = F.col("position") <= F.floor(F.col("career_rows") / 2)
    per = (
        rows.where(F.col("surface").isin(*MAIN_SURFACES))
        .groupBy("player_id", "surface")
        .agg(
            F.count_if(first).alias("first_matches"),
            F.count_if(~first).alias("second_matches"),
            F.sum(F.when(first, F.col("won"))).alias("_w1"),
            F.sum(F.when(~first, F.col("won"))).alias("_w2"),
        )
        .where((F.col("first_matches") >= min_half_matches) & (F.col("second_matches") >= min_half_matches))
        .withColumn("first_half", ratio("_w1", "first_matches"))
        .withColumn("second_half", ratio("_w2", "second_matches"))
    )
    names = earliest_name(aged_player_rows(deliveries))
    return _named(per, names).select(
        "player_id", "player_name", "surface", "first_half", "second_half",
        (F.col("second_half") - F.col("first_half")).alias("improvement"), "first_matches", "second_matches",
    )


def top_improvers(improvement: DataFrame, k: int = 5) -> DataFrame:
    top = top_k_per_group(improvement, ["surface"], [F.col("improvement").desc(), F.col("player_id")], k)
    return top.select("surface", "rank", "player_id", "player_name", "improvement")


def top_decliners(improvement: DataFrame, k: int = 5) -> DataFrame:
    top = top_k_per_group(improvement, ["surface"], [F.col("improvement").asc(), F.col("player_id")], k)
    return top.select("surface", "rank", "player_id", "player_name", "improvement")


def preference_development(
    deliveries: DataFrame, min_rows: int = 100, early_rows: int = 50, min_surface_matches: int = 5
) -> DataFrame:
    """Surface spread and best surface in the first ``early_rows`` matches and in the rest.

    Mean ages have ten decimals: further ones depend on the order in which the ages are added.
    """
    rows = positioned_rows(deliveries, min_rows).withColumn(
        "period", F.when(F.col("position") <= early_rows, "early").otherwise("later")
    )
    ages = rows.groupBy("player_id", "period").agg(round_half_even(F.avg("age"), 10).alias("avg_age"))
    rates = win_rates(rows.where(F.col("surface").isNotNull()), ["player_id", "period", "surface"])
    spread = surface_spread(rates, ["player_id", "period"], min_surface_matches)
    names = earliest_name(aged_player_rows(deliveries))
    return _named(spread.join(ages, ["player_id", "period"]), names).select(
        "player_id", "player_name", "period", "avg_age", F.col("range").alias("spread"), "best_surface"
    )


def spread_by_period(preferences: DataFrame) -> DataFrame:
    return preferences.groupBy("period").agg(F.avg("spread").alias("avg_spread"), F.count(F.lit(1)).alias("n_players"))


def _paired_periods(preferences: DataFrame) -> DataFrame:
    return preferences.groupBy("player_id").agg(
        F.first("player_name").alias("player_name"),
        F.max(F.when(F.col("period") == "early", F.col("best_surface"))).alias("early_best"),
        F.max(F.when(F.col("period") == "later", F.col("best_surface"))).alias("later_best"),
        F.count_if(F.col("period") == "early").alias("_e"),
        F.count_if(F.col("period") == "later").alias("_l"),
    ).where((F.col("_e") > 0) & (F.col("_l") > 0))


def best_surface_change_rate(preferences: DataFrame) -> DataFrame:
    """Share of players with both periods whose best surface changed."""
    paired = _paired_periods(preferences)
    return paired.agg(
        F.count(F.lit(1)).alias("n_players"), F.count_if(F.col("early_best") != F.col("later_best")).alias("n_changed")
    ).select("n_players", "n_changed", F.try_divide(100.0 * F.col("n_changed"), F.col("n_players")).alias("pct"))


def changed_surface_examples(preferences: DataFrame, k: int = 10) -> DataFrame:
    changed = _paired_periods(preferences).where(F.col("early_best") != F.col("later_best"))
    return top_k(changed, [F.col("player_name"), F.col("player_id")], k).select(
        "rank", "player_id", "player_name", "early_best", "later_best"
    )


def head_to_head_by_surface(deliveries: DataFrame) -> DataFrame:
    """Wins of either player in every pair that met, per surface and, with a null surface, in total.

    ``player_a`` is the lower id. Surfaces count as delivered; matches of a player against the same id are left out.
    """
    a_won = F.col("winner_id") < F.col("loser_id")
    met = distinct_matches(deliveries).where("winner_id != loser_id").groupBy(
        F.least("winner_id", "loser_id").alias("player_a"), F.greatest("winner_id", "loser_id").alias("player_b"), "surface"
    )
    by_surface = met.agg(F.count_if(a_won).alias("wins_a"), F.count_if(~a_won).alias("wins_b"))
    pair = F.explode(F.array(F.struct(F.col("surface"), F.lit(False).alias("total")), F.struct(F.lit(None).cast("string").alias("surface"), F.lit(True).alias("total"))))
    rows = by_surface.select("player_a", "player_b", pair.alias("at"), "wins_a", "wins_b")
    rows = rows.where("at.total OR at.surface IS NOT NULL").groupBy("player_a", "player_b", F.col("at.surface").alias("surface"))
    return rows.agg(F.sum("wins_a").alias("wins_a"), F.sum("wins_b").alias("wins_b"))


def run_head_to_head_by_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    return head_to_head_by_surface(read_match_results(spark, data_dir))


HEAD_TO_HEAD_BY_SURFACE_SQL = f"""
WITH {LATEST_CTE},
met AS (SELECT least(winner_id, loser_id) AS player_a, greatest(winner_id, loser_id) AS player_b, surface,
               CAST(winner_id < loser_id AS BIGINT) AS a_won FROM latest WHERE winner_id <> loser_id)
SELECT player_a, player_b, surface, CAST(sum(a_won) AS BIGINT) AS wins_a, CAST(sum(1 - a_won) AS BIGINT) AS wins_b
FROM met WHERE surface IS NOT NULL GROUP BY player_a, player_b, surface
UNION ALL
SELECT player_a, player_b, NULL, CAST(sum(a_won) AS BIGINT), CAST(sum(1 - a_won) AS BIGINT) FROM met GROUP BY player_a, player_b
"""


def run_player_display_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return player_display_name(read_match_results(spark, data_dir))


def run_player_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return player_name_variants(read_match_results(spark, data_dir))


def run_player_surface_record(spark: SparkSession, data_dir: str) -> DataFrame:
    return player_surface_record(latest_matches(read_match_results(spark, data_dir)))


def run_player_age_record(spark: SparkSession, data_dir: str) -> DataFrame:
    return player_age_record(read_match_results(spark, data_dir))


def run_player_specialization_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return player_specialization_trend(latest_matches(read_match_results(spark, data_dir)))


def run_career_surface_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return career_surface_shifts(latest_matches(read_match_results(spark, data_dir)))


def run_player_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    return player_trajectory(read_match_results(spark, data_dir))


def run_year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return year_over_year_change(player_trajectory(read_match_results(spark, data_dir)))


def run_wins_losses_by_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    return wins_losses_by_surface(read_match_results(spark, data_dir))


def run_grand_slam_record(spark: SparkSession, data_dir: str) -> DataFrame:
    return grand_slam_record(read_match_results(spark, data_dir))


def run_most_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return most_active_players(read_match_results(spark, data_dir))


def run_player_career_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return player_career_summary(read_match_results(spark, data_dir))


def run_gated_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    return gated_spread(latest_matches(read_match_results(spark, data_dir)))


def run_widest_gated_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    return widest_gated_spread(gated_spread(latest_matches(read_match_results(spark, data_dir))))


def run_narrowest_gated_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    return narrowest_gated_spread(gated_spread(latest_matches(read_match_results(spark, data_dir))))


def run_career_half_improvement(spark: SparkSession, data_dir: str) -> DataFrame:
    return career_half_improvement(latest_matches(read_match_results(spark, data_dir)))


def run_top_improvers(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_improvers(career_half_improvement(latest_matches(read_match_results(spark, data_dir))))


def run_top_decliners(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_decliners(career_half_improvement(latest_matches(read_match_results(spark, data_dir))))


def run_preference_development(spark: SparkSession, data_dir: str) -> DataFrame:
    return preference_development(latest_matches(read_match_results(spark, data_dir)))


def run_spread_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread_by_period(preference_development(latest_matches(read_match_results(spark, data_dir))))


def run_best_surface_change_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return best_surface_change_rate(preference_development(latest_matches(read_match_results(spark, data_dir))))


def run_changed_surface_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return changed_surface_examples(preference_development(latest_matches(read_match_results(spark, data_dir))))


# DuckDB statements of the same results, compared with the code in the tests.

_NAMES_CTE = """names AS (SELECT player_id, arg_min(player_name, (tourney_date IS NULL, tourney_date, match_id)) AS display_name
          FROM aged GROUP BY player_id)"""

PLAYER_DISPLAY_NAME_SQL = f"""
WITH {LATEST_CTE}, {PLAYER_ROWS_CTE}
SELECT player_id, arg_min(player_name, (tourney_date IS NULL, tourney_date, match_id)) AS player_name,
       arg_min(match_id, (tourney_date IS NULL, tourney_date, match_id)) AS first_match_id
FROM pm GROUP BY player_id
"""

PLAYER_NAME_VARIANTS_SQL = f"""
WITH {LATEST_CTE}, {PLAYER_ROWS_CTE}, pairs AS (SELECT DISTINCT player_id, player_name FROM pm)
SELECT 'id_many_names' AS kind, player_id AS value_id, CAST(NULL AS VARCHAR) AS value_name,
       list_sort(list(player_name)) AS names, CAST(NULL AS BIGINT[]) AS ids, count(*) AS n
FROM pairs GROUP BY player_id HAVING count(*) >= 2
UNION ALL
SELECT 'name_many_ids', NULL, player_name, NULL, list_sort(list(player_id)), count(*)
FROM pairs WHERE player_name IS NOT NULL GROUP BY player_name HAVING count(*) >= 2
"""

PLAYER_SURFACE_RECORD_SQL = f"""
WITH {_AGED_CTE}, {_NAMES_CTE}
SELECT player_id, display_name AS player_name, surface, count(*) AS matches, CAST(sum(won) AS BIGINT) AS wins,
       round_even(1000.0 * sum(won) / count(*), 0) / 1000 AS win_rate
FROM surf_aged JOIN names USING (player_id) GROUP BY player_id, display_name, surface
"""

PLAYER_AGE_RECORD_SQL = f"""
WITH {_AGED_CTE}
SELECT player_id, age_bracket, surface, count(*) AS matches, round_even(1000.0 * sum(won) / count(*), 0) / 1000 AS win_rate
FROM surf_aged GROUP BY ALL
"""

_SPREAD_SQL = """
  SELECT {keys}, count(*) AS n_surfaces, stddev_samp(rate) AS dev, max(rate) - min(rate) AS range,
         arg_min(surface, (-rate, surface)) AS best_surface, max(rate) AS best_rate,
         arg_min(surface, (rate, surface)) AS worst_surface, min(rate) AS worst_rate
  FROM (SELECT {keys}, surface, sum(won) / count(*) AS rate, count(*) AS n FROM {rows} WHERE surface IS NOT NULL GROUP BY ALL)
  WHERE n >= {min_n} GROUP BY {keys} HAVING count(*) >= {min_s}"""

PLAYER_SPECIALIZATION_TREND_SQL = f"""
WITH {_AGED_CTE},
tot AS (SELECT player_id, age_bracket, count(*) AS total_matches FROM aged GROUP BY ALL HAVING count(*) >= 20),
sp AS ({_SPREAD_SQL.format(keys='player_id, age_bracket', rows='aged', min_n=10, min_s=2)})
SELECT player_id, age_bracket, total_matches, dev, range, n_surfaces, best_surface, best_rate, worst_surface, worst_rate
FROM tot JOIN sp USING (player_id, age_bracket)
"""

CAREER_SURFACE_SHIFTS_SQL = f"""
WITH {_AGED_CTE},
tot AS (SELECT player_id, age_bracket, count(*) AS total_matches FROM aged GROUP BY ALL HAVING count(*) >= 30),
sp AS ({_SPREAD_SQL.format(keys='player_id, age_bracket', rows='aged', min_n=10, min_s=1)})
SELECT player_id, age_bracket, total_matches, best_surface, best_rate FROM tot JOIN sp USING (player_id, age_bracket)
"""

_TRAJECTORY_CTE = f"""{_AGED_CTE},
traj AS (SELECT player_id, TRY_CAST(substr(CAST(tourney_date AS VARCHAR), 1, 4) AS INTEGER) AS season, surface,
                count(*) AS matches, round_even(1000.0 * sum(won) / count(*), 0) / 1000 AS win_rate
         FROM surf_aged WHERE tourney_date IS NOT NULL GROUP BY ALL)"""

PLAYER_TRAJECTORY_SQL = f"WITH {_TRAJECTORY_CTE} SELECT * FROM traj"

YEAR_OVER_YEAR_CHANGE_SQL = f"""
WITH {_TRAJECTORY_CTE},
act AS (SELECT player_id, season, lag(season) OVER (PARTITION BY player_id ORDER BY season) AS prev_season
        FROM (SELECT DISTINCT player_id, season FROM traj))
SELECT c.player_id, c.surface, c.season, a.prev_season, c.win_rate - p.win_rate AS change
FROM traj c JOIN act a ON c.player_id = a.player_id AND c.season = a.season
JOIN traj p ON p.player_id = c.player_id AND p.season = a.prev_season AND p.surface = c.surface
WHERE c.surface IN ('Hard', 'Clay', 'Grass')
"""

WINS_LOSSES_BY_SURFACE_SQL = f"""
WITH {LATEST_CTE}, {PLAYER_ROWS_CTE}
SELECT player_id, surface, count(*) FILTER (WHERE won = 1) AS wins, count(*) FILTER (WHERE won = 0) AS losses
FROM pm WHERE surface IS NOT NULL GROUP BY ALL
"""

GRAND_SLAM_RECORD_SQL = f"""
WITH {LATEST_CTE}, {PLAYER_ROWS_CTE}, g AS (SELECT * FROM pm WHERE tourney_level = 'G')
SELECT player_id, surface, count(*) FILTER (WHERE won = 1) AS wins, count(*) FILTER (WHERE won = 0) AS losses
FROM g WHERE surface IS NOT NULL GROUP BY ALL
UNION ALL
SELECT player_id, NULL, count(*) FILTER (WHERE won = 1), count(*) FILTER (WHERE won = 0) FROM g GROUP BY player_id
"""

MOST_ACTIVE_PLAYERS_SQL = f"""
WITH {_AGED_CTE}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, player_id, player_name) AS INTEGER) AS rank,
       player_id, player_name, count(*) AS total_matches
FROM aged GROUP BY player_id, player_name ORDER BY total_matches DESC, player_id, player_name LIMIT 20
"""

PLAYER_CAREER_SUMMARY_SQL = f"""
WITH {_AGED_CTE}, {_NAMES_CTE}
SELECT player_id, display_name AS player_name, count(*) AS total_matches, min(age) AS min_age, max(age) AS max_age,
       min(TRY_CAST(substr(CAST(tourney_date AS VARCHAR), 1, 4) AS INTEGER)) AS first_season,
       max(TRY_CAST(substr(CAST(tourney_date AS VARCHAR), 1, 4) AS INTEGER)) AS last_season
FROM aged JOIN names USING (player_id) GROUP BY player_id, display_name
"""

_GATED_CTE = f"""{_AGED_CTE}, {_NAMES_CTE},
tot AS (SELECT player_id, count(*) AS total_matches FROM aged GROUP BY ALL HAVING count(*) >= 50),
sp AS ({_SPREAD_SQL.format(keys='player_id', rows='aged', min_n=10, min_s=2)}),
gated AS (SELECT player_id, display_name AS player_name, total_matches, best_surface, best_rate, worst_surface, worst_rate, range AS spread
          FROM tot JOIN sp USING (player_id) JOIN names USING (player_id))"""

GATED_SPREAD_SQL = f"WITH {_GATED_CTE} SELECT * FROM gated"

WIDEST_GATED_SPREAD_SQL = f"""
WITH {_GATED_CTE}
SELECT CAST(row_number() OVER (ORDER BY spread DESC, player_id) AS INTEGER) AS rank, player_id, player_name,
       best_surface, worst_surface, spread, total_matches FROM gated ORDER BY spread DESC, player_id LIMIT 15
"""

NARROWEST_GATED_SPREAD_SQL = f"""
WITH {_GATED_CTE}
SELECT CAST(row_number() OVER (ORDER BY spread, player_id) AS INTEGER) AS rank, player_id, player_name,
       best_surface, worst_surface, spread, total_matches FROM gated WHERE total_matches >= 100
ORDER BY spread, player_id LIMIT 10
"""

_POSITIONED_CTE = f"""{_AGED_CTE}, {_NAMES_CTE},
pos AS (SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY tourney_date NULLS LAST, match_id) AS position,
               count(*) OVER (PARTITION BY player_id) AS career_rows FROM aged),
active AS (SELECT * FROM pos WHERE career_rows >= 100)"""

_IMPROVEMENT_CTE = f"""{_POSITIONED_CTE},
halves AS (SELECT player_id, surface,
                  count(*) FILTER (WHERE position <= career_rows // 2) AS first_matches,
                  count(*) FILTER (WHERE position > career_rows // 2) AS second_matches,
                  sum(won) FILTER (WHERE position <= career_rows // 2) AS w1,
                  sum(won) FILTER (WHERE position > career_rows // 2) AS w2
           FROM active WHERE surface IN ('Hard', 'Clay', 'Grass') GROUP BY ALL),
imp AS (SELECT player_id, display_name AS player_name, surface, w1 / first_matches AS first_half, w2 / second_matches AS second_half,
               w2 / second_matches - w1 / first_matches AS improvement, first_matches, second_matches
        FROM halves JOIN names USING (player_id) WHERE first_matches >= 5 AND second_matches >= 5)"""

CAREER_HALF_IMPROVEMENT_SQL = f"WITH {_IMPROVEMENT_CTE} SELECT * FROM imp"

TOP_IMPROVERS_SQL = f"""
WITH {_IMPROVEMENT_CTE}
SELECT surface, CAST(row_number() OVER (PARTITION BY surface ORDER BY improvement DESC, player_id) AS INTEGER) AS rank,
       player_id, player_name, improvement FROM imp QUALIFY rank <= 5
"""

TOP_DECLINERS_SQL = f"""
WITH {_IMPROVEMENT_CTE}
SELECT surface, CAST(row_number() OVER (PARTITION BY surface ORDER BY improvement, player_id) AS INTEGER) AS rank,
       player_id, player_name, improvement FROM imp QUALIFY rank <= 5
"""

_PREFERENCE_CTE = f"""{_POSITIONED_CTE},
per AS (SELECT *, CASE WHEN position <= 50 THEN 'early' ELSE 'later' END AS period FROM active),
ages AS (SELECT player_id, period, avg(age) AS avg_age FROM per GROUP BY ALL),
sp AS ({_SPREAD_SQL.format(keys='player_id, period', rows='per', min_n=5, min_s=2)}),
pref AS (SELECT player_id, display_name AS player_name, period, avg_age, range AS spread, best_surface
         FROM sp JOIN ages USING (player_id, period) JOIN names USING (player_id)),
paired AS (SELECT player_id, any_value(player_name) AS player_name,
                  max(best_surface) FILTER (WHERE period = 'early') AS early_best,
                  max(best_surface) FILTER (WHERE period = 'later') AS later_best
           FROM pref GROUP BY player_id HAVING count(*) FILTER (WHERE period = 'early') > 0
                                           AND count(*) FILTER (WHERE period = 'later') > 0)"""

PREFERENCE_DEVELOPMENT_SQL = f"WITH {_PREFERENCE_CTE} SELECT * FROM pref"

SPREAD_BY_PERIOD_SQL = f"WITH {_PREFERENCE_CTE} SELECT period, avg(spread) AS avg_spread, count(*) AS n_players FROM pref GROUP BY period"

BEST_SURFACE_CHANGE_RATE_SQL = f"""
WITH {_PREFERENCE_CTE}
SELECT count(*) AS n_players, count(*) FILTER (WHERE early_best <> later_best) AS n_changed,
       100.0 * count(*) FILTER (WHERE early_best <> later_best) / nullif(count(*), 0) AS pct FROM paired
"""

CHANGED_SURFACE_EXAMPLES_SQL = f"""
WITH {_PREFERENCE_CTE}
SELECT CAST(row_number() OVER (ORDER BY player_name, player_id) AS INTEGER) AS rank, player_id, player_name,
       early_best, later_best FROM paired WHERE early_best <> later_best ORDER BY player_name, player_id LIMIT 10
"""
