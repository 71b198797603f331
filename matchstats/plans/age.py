"""Performance by age: brackets, whole years of age, cohorts, peaks and correlations.

Player rows without an age are dropped (the opponent's row stays). The
bracket analyses over main surfaces follow the age job; the ones over all
surfaces keep every surface value as delivered (Carpet, misspellings) and
drop only null surfaces, as the age study does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchstats import MAIN_SURFACES
from matchstats.functions.columns import (
    AGE_BRACKETS,
    AGE_COHORTS,
    age_bracket,
    age_cohort,
    bracket_order,
    match_date,
    ratio,
    round_half_even,
    season_from_prefix,
    whole_age,
)
from matchstats.operators.identity import earliest_name
from matchstats.operators.rates import win_rates, wide_surface_profile
from matchstats.operators.topk import top_k, top_k_per_group
from matchstats.plans.matches import LATEST_CTE, PLAYER_ROWS_CTE, aged_player_rows, distinct_matches, latest_matches
from matchstats.sources.storage import export_table, materialize, result_folder
from matchstats.sources.tables import read_match_results


def _bracket_grid(spark: SparkSession, surfaces=None) -> DataFrame:
    """The fixed age-bracket dimension (optionally times the main surfaces)."""
    items = [F.struct(F.lit(b).alias("age_bracket"), F.lit(i).alias("bracket_order")) for i, (b, _) in enumerate(AGE_BRACKETS, 1)]
    grid = spark.range(1).select(F.inline(F.array(*items)))
    if surfaces:
        grid = grid.withColumn("surface", F.explode(F.array(*[F.lit(s) for s in surfaces])))
    return grid


def with_bracket(rows: DataFrame) -> DataFrame:
    return rows.withColumn("age_bracket", age_bracket("age"))


def win_rate_by_age(deliveries: DataFrame) -> DataFrame:
    """Pooled win rate per age bracket and main surface, all 21 cells present."""
    rows = with_bracket(aged_player_rows(deliveries, main_only=True))
    rates = win_rates(rows, ["age_bracket", "surface"]).drop("win_rate")
    grid = _bracket_grid(deliveries.sparkSession, MAIN_SURFACES)
    return grid.join(rates, ["age_bracket", "surface"], "left").select(
        "age_bracket",
        F.col("bracket_order").cast("int"),
        "surface",
        F.coalesce("wins", F.lit(0)).cast("long").alias("wins"),
        F.coalesce("matches", F.lit(0)).cast("long").alias("matches"),
        ratio("wins", "matches").alias("win_rate"),
    )


def surface_rows(deliveries: DataFrame) -> DataFrame:
    """Aged player rows on any non-null surface value as delivered."""
    return aged_player_rows(deliveries).where(F.col("surface").isNotNull())


def age_surface_record(deliveries: DataFrame) -> DataFrame:
    """Matches, wins and rounded rate per (age bracket, surface) that occurs, all surfaces."""
    rates = win_rates(with_bracket(surface_rows(deliveries)), ["age_bracket", "surface"])
    return rates.select(
        "age_bracket",
        bracket_order("age_bracket").cast("int").alias("bracket_order"),
        "surface",
        "matches",
        "wins",
        round_half_even("win_rate", 3).alias("win_rate"),
    )


def specialization_by_age(deliveries: DataFrame) -> DataFrame:
    """Mean per-player deviation and spread of surface rates per age bracket (main surfaces)."""
    rows = with_bracket(aged_player_rows(deliveries, main_only=True))
    per_surface = win_rates(rows, ["player_id", "age_bracket", "surface"])
    per_player = per_surface.groupBy("player_id", "age_bracket").agg(
        F.stddev_samp("win_rate").alias("dev"), (F.max("win_rate") - F.min("win_rate")).alias("spread")
    )
    per_bracket = per_player.groupBy("age_bracket").agg(
        F.avg("dev").alias("avg_specialization"),
        F.avg("spread").alias("avg_spread"),
        F.countDistinct("player_id").alias("n_players"),
    )
    return (
        _bracket_grid(deliveries.sparkSession)
        .join(per_bracket, "age_bracket", "left")
        .select("age_bracket", F.col("bracket_order").cast("int"), "avg_specialization", "avg_spread", "n_players")
    )


def gated_specialization_by_age(deliveries: DataFrame, min_surface_matches: int = 10) -> DataFrame:
    """Specialisation per bracket over players with two surfaces of ``min_surface_matches`` there."""
    rates = win_rates(with_bracket(surface_rows(deliveries)), ["player_id", "age_bracket", "surface"])
    per_player = (
        rates.where(F.col("matches") >= min_surface_matches)
        .groupBy("player_id", "age_bracket")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.stddev_samp("win_rate").alias("dev"),
            (F.max("win_rate") - F.min("win_rate")).alias("range"),
        )
        .where(F.col("n") >= 2)
    )
    return per_player.groupBy("age_bracket").agg(
        F.avg("dev").alias("avg_specialization"), F.avg("range").alias("avg_range"), F.count(F.lit(1)).alias("n_players")
    ).select("age_bracket", bracket_order("age_bracket").cast("int").alias("bracket_order"), "avg_specialization", "avg_range", "n_players")


def win_rate_by_whole_age(deliveries: DataFrame) -> DataFrame:
    """Matches and unrounded win rate per (whole age, surface), all non-null surfaces."""
    rows = surface_rows(deliveries).withColumn("whole_age", whole_age("age"))
    return win_rates(rows, ["whole_age", "surface"]).select("whole_age", "surface", "matches", "wins", "win_rate")


def safe_corr(x: str, y: str):
    """Pearson correlation that is null, not an error, when either column is constant."""
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))


def age_outcome_correlation(deliveries: DataFrame) -> DataFrame:
    """Correlation of exact age with winning over individual player rows, per main surface."""
    rows = aged_player_rows(deliveries, main_only=True)
    return rows.groupBy("surface").agg(
        F.count(F.lit(1)).alias("n_rows"), safe_corr("age", "won").alias("r")
    )


def age_rate_correlation(whole: DataFrame, min_matches: int = 100, min_ages: int = 5) -> DataFrame:
    """Correlation of whole age with pooled win rate per main surface, over well-sampled ages."""
    kept = whole.where(F.col("surface").isin(*MAIN_SURFACES) & (F.col("matches") >= min_matches))
    return (
        kept.groupBy("surface")
        .agg(F.count(F.lit(1)).alias("n_ages"), safe_corr("whole_age", "win_rate").alias("r"))
        .where(F.col("n_ages") > min_ages)
    )


def age_bracket_change(record: DataFrame) -> DataFrame:
    """Rounded-rate change from 'Under 20' to '26-28' and from '26-28' to '35+', per main surface."""
    def rate_at(b):
        return F.max(F.when(F.col("age_bracket") == b, F.col("win_rate")))

    out = (
        record.where(F.col("surface").isin(*MAIN_SURFACES))
        .groupBy("surface")
        .agg(
            (rate_at("26-28") - rate_at("Under 20")).alias("early_change"),
            (rate_at("35+") - rate_at("26-28")).alias("late_change"),
        )
    )
    return out.where(F.col("early_change").isNotNull() | F.col("late_change").isNotNull())


def peak_age(deliveries: DataFrame, min_matches: int = 100) -> DataFrame:
    """Per main surface, the whole age with the best win rate among ages with ``min_matches``."""
    rows = aged_player_rows(deliveries, main_only=True).withColumn("whole_age", whole_age("age"))
    rates = win_rates(rows, ["surface", "whole_age"]).where(F.col("matches") >= min_matches)
    best = top_k_per_group(rates, ["surface"], [F.col("win_rate").desc(), F.col("whole_age")], 1)
    return best.select("surface", F.col("whole_age").alias("peak_age"), "win_rate", "matches")


def peak_age_bracket(record: DataFrame) -> DataFrame:
    """Per main surface, the bracket with the best rounded win rate, ties to the youngest."""
    main = record.where(F.col("surface").isin(*MAIN_SURFACES))
    best = top_k_per_group(main, ["surface"], [F.col("win_rate").desc(), F.col("bracket_order")], 1)
    return best.select("surface", "age_bracket", "win_rate")


def top_ages(whole: DataFrame, k: int = 5, min_matches: int = 500) -> DataFrame:
    """The ``k`` best whole ages per main surface among ages with ``min_matches``."""
    kept = whole.where(F.col("surface").isin(*MAIN_SURFACES) & (F.col("matches") >= min_matches))
    top = top_k_per_group(kept, ["surface"], [F.col("win_rate").desc(), F.col("whole_age")], k)
    return top.select("surface", "rank", "whole_age", "win_rate", "matches")


def cohort_surface_record(deliveries: DataFrame) -> DataFrame:
    """Matches, wins and rounded rate per (cohort, surface); every cohort for every surface present."""
    rows = surface_rows(deliveries).withColumn("cohort", age_cohort("age")).where(F.col("cohort").isNotNull())
    rates = win_rates(rows, ["cohort", "surface"])
    cohorts = F.array(*[F.lit(c) for c, _, _ in AGE_COHORTS])
    grid = rows.select("surface").distinct().withColumn("cohort", F.explode(cohorts))
    return grid.join(rates, ["cohort", "surface"], "left").select(
        "cohort",
        "surface",
        F.coalesce("matches", F.lit(0)).cast("long").alias("matches"),
        F.coalesce("wins", F.lit(0)).cast("long").alias("wins"),
        F.coalesce(round_half_even("win_rate", 3), F.lit(0.0)).alias("win_rate"),
    )


def cohort_relative_strength(record: DataFrame) -> DataFrame:
    """Each cohort's rounded rate on a surface minus its unweighted mean over surfaces."""
    return record.select(
        "cohort",
        "surface",
        "win_rate",
        (F.col("win_rate") - F.avg("win_rate").over(Window.partitionBy("cohort"))).alias("relative"),
    )


def exact_mean_rounded(c: str, places: int):
    """Mean rounded half to even, computed in decimal so a mean of exactly x.x5 is not
    pushed either way by binary floating-point error."""
    return F.bround(F.avg(F.col(c).cast("decimal(20,6)")), places).cast("double")


def participant_age_by_year(deliveries: DataFrame) -> DataFrame:
    """Player rows and mean age of both players per (season prefix, surface)."""
    rows = surface_rows(deliveries).withColumn("season", season_from_prefix("tourney_date"))
    return (
        rows.where(F.col("season").isNotNull())
        .groupBy("season", "surface")
        .agg(F.count(F.lit(1)).alias("player_rows"), exact_mean_rounded("age", 1).alias("avg_age"))
    )


def approx_players_by_season(deliveries: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct players (HyperLogLog++) and exact match count per (season, surface)."""
    m = distinct_matches(deliveries).withColumn("season", F.year(match_date("tourney_date")))
    m = m.where(F.col("season").isNotNull() & F.col("surface").isNotNull())
    ids = m.select("season", "surface", F.explode(F.array("winner_id", "loser_id")).alias("player_id"), F.lit(1).alias("_side"))
    return ids.groupBy("season", "surface").agg(
        F.approx_count_distinct("player_id", rsd).alias("n_players"), (F.count(F.lit(1)) / 2).cast("long").alias("n_matches")
    )


def zero_filled_spread(deliveries: DataFrame, min_matches: int = 50) -> DataFrame:
    """Best and worst main-surface rate per player, an unplayed surface counting as rate 0.

    Surfaces nobody in the input played are ignored. The name is the one on the
    player's earliest row by (date, match_id).
    """
    rows = aged_player_rows(deliveries, main_only=True).withColumn("date", match_date("tourney_date"))
    wide = wide_surface_profile(rows, ["player_id"]).where(F.col("total_matches") >= min_matches)
    present = rows.agg(*[F.bool_or(F.col("surface") == s).alias(f"has_{s}") for s in MAIN_SURFACES]).withColumn("_k", F.lit(0))
    wide = wide.withColumn("_k", F.lit(0)).join(F.broadcast(present), "_k")
    rate = {s: F.when(F.col(f"has_{s}"), F.col(f"win_rate_{s}")) for s in MAIN_SURFACES}
    best = F.greatest(*rate.values())
    worst = F.least(*rate.values())
    best_surface = None
    for s in MAIN_SURFACES:
        cond = rate[s] == F.col("best_wr")
        best_surface = F.when(cond, s) if best_surface is None else best_surface.when(cond, s)
    names = earliest_name(rows, "date")
    out = (
        wide.withColumn("best_wr", best)
        .withColumn("worst_wr", worst)
        .withColumn("best_surface", best_surface)
        .join(names, "player_id")
        .select(
            "player_id",
            "player_name",
            "best_surface",
            "best_wr",
            "worst_wr",
            (F.col("best_wr") - F.col("worst_wr")).alias("spread"),
            "total_matches",
        )
    )
    return out


def widest_spread(spread: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` widest zero-filled spreads, ties to lower player_id."""
    return top_k(spread, [F.col("spread").desc(), F.col("player_id")], k).select("rank", *spread.columns)


def narrowest_spread(spread: DataFrame, k: int = 10, min_best: float = 0.55) -> DataFrame:
    """The ``k`` narrowest zero-filled spreads among players whose best rate is >= ``min_best``."""
    strong = spread.where(F.col("best_wr") >= min_best)
    return top_k(strong, [F.col("spread").asc(), F.col("player_id")], k).select("rank", *spread.columns)


def age_performance_report(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, DataFrame]:
    """Run the whole age job and write its tables as CSV with headers."""
    deliveries = latest_matches(read_match_results(spark, data_dir))
    spread = materialize(zero_filled_spread(deliveries))
    tables = {
        "widest_spread": widest_spread(spread),
        "narrowest_spread": narrowest_spread(spread),
        "win_rate_by_age": win_rate_by_age(deliveries),
        "peak_age": peak_age(deliveries),
    }
    for name, df in tables.items():
        export_table(df, f"{out_dir}/{name}")
    return {"surface_spread": spread, **tables}


def run_win_rate_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return win_rate_by_age(read_match_results(spark, data_dir))


def run_age_surface_record(spark: SparkSession, data_dir: str) -> DataFrame:
    return age_surface_record(read_match_results(spark, data_dir))


def run_specialization_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return specialization_by_age(read_match_results(spark, data_dir))


def run_gated_specialization_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return gated_specialization_by_age(read_match_results(spark, data_dir))


def run_win_rate_by_whole_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return win_rate_by_whole_age(read_match_results(spark, data_dir))


def run_age_outcome_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return age_outcome_correlation(read_match_results(spark, data_dir))


def run_age_rate_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return age_rate_correlation(win_rate_by_whole_age(read_match_results(spark, data_dir)))


def run_age_bracket_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return age_bracket_change(age_surface_record(read_match_results(spark, data_dir)))


def run_peak_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return peak_age(read_match_results(spark, data_dir))


def run_peak_age_bracket(spark: SparkSession, data_dir: str) -> DataFrame:
    return peak_age_bracket(age_surface_record(read_match_results(spark, data_dir)))


def run_top_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_ages(win_rate_by_whole_age(read_match_results(spark, data_dir)))


def run_cohort_surface_record(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_surface_record(read_match_results(spark, data_dir))


def run_cohort_relative_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_relative_strength(cohort_surface_record(read_match_results(spark, data_dir)))


def run_participant_age_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return participant_age_by_year(read_match_results(spark, data_dir))


def run_approx_players_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_players_by_season(read_match_results(spark, data_dir))


def run_age_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return age_performance_report(spark, data_dir, result_folder(spark, "age-performance"))["surface_spread"]


def run_widest_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    return widest_spread(zero_filled_spread(latest_matches(read_match_results(spark, data_dir))))


def run_narrowest_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    return narrowest_spread(zero_filled_spread(latest_matches(read_match_results(spark, data_dir))))


# DuckDB statements of the same results, compared with the code in the tests. Whole ages truncate: DuckDB's integer cast rounds, so trunc() first.

_BRACKET_SQL = """CASE WHEN age < 20 THEN 'Under 20' WHEN age < 23 THEN '20-22' WHEN age < 26 THEN '23-25'
     WHEN age < 29 THEN '26-28' WHEN age < 32 THEN '29-31' WHEN age < 35 THEN '32-34' ELSE '35+' END"""

_ORDER_SQL = """CASE age_bracket WHEN 'Under 20' THEN 1 WHEN '20-22' THEN 2 WHEN '23-25' THEN 3 WHEN '26-28' THEN 4
     WHEN '29-31' THEN 5 WHEN '32-34' THEN 6 ELSE 7 END"""

_AGED_CTE = f"""{LATEST_CTE}, {PLAYER_ROWS_CTE},
aged AS (SELECT *, {_BRACKET_SQL} AS age_bracket, CAST(trunc(age) AS INTEGER) AS whole_age FROM pm WHERE age IS NOT NULL),
main_aged AS (SELECT * FROM aged WHERE surface IN ('Hard', 'Clay', 'Grass')),
surf_aged AS (SELECT * FROM aged WHERE surface IS NOT NULL),
brackets AS (SELECT * FROM (VALUES ('Under 20', 1), ('20-22', 2), ('23-25', 3), ('26-28', 4), ('29-31', 5),
                                   ('32-34', 6), ('35+', 7)) t(age_bracket, bracket_order))"""

WIN_RATE_BY_AGE_SQL = f"""
WITH {_AGED_CTE},
r AS (SELECT age_bracket, surface, sum(won) AS wins, count(*) AS matches FROM main_aged GROUP BY ALL),
grid AS (SELECT * FROM brackets, (VALUES ('Hard'), ('Clay'), ('Grass')) s(surface))
SELECT g.age_bracket, CAST(g.bracket_order AS INTEGER) AS bracket_order, g.surface,
       CAST(coalesce(r.wins, 0) AS BIGINT) AS wins, CAST(coalesce(r.matches, 0) AS BIGINT) AS matches,
       r.wins / r.matches AS win_rate
FROM grid g LEFT JOIN r USING (age_bracket, surface)
"""

AGE_SURFACE_RECORD_SQL = f"""
WITH {_AGED_CTE}
SELECT age_bracket, CAST({_ORDER_SQL} AS INTEGER) AS bracket_order, surface, count(*) AS matches,
       CAST(sum(won) AS BIGINT) AS wins, round_even(1000.0 * sum(won) / count(*), 0) / 1000 AS win_rate
FROM surf_aged GROUP BY ALL
"""

SPECIALIZATION_BY_AGE_SQL = f"""
WITH {_AGED_CTE},
ps AS (SELECT player_id, age_bracket, surface, sum(won) / count(*) AS rate FROM main_aged GROUP BY ALL),
pp AS (SELECT player_id, age_bracket, stddev_samp(rate) AS dev, max(rate) - min(rate) AS spread FROM ps GROUP BY ALL),
pb AS (SELECT age_bracket, avg(dev) AS avg_specialization, avg(spread) AS avg_spread,
              count(DISTINCT player_id) AS n_players FROM pp GROUP BY ALL)
SELECT b.age_bracket, CAST(b.bracket_order AS INTEGER) AS bracket_order, avg_specialization, avg_spread, n_players
FROM brackets b LEFT JOIN pb USING (age_bracket)
"""

GATED_SPECIALIZATION_BY_AGE_SQL = f"""
WITH {_AGED_CTE},
ps AS (SELECT player_id, age_bracket, surface, sum(won) / count(*) AS rate, count(*) AS n FROM surf_aged GROUP BY ALL),
pp AS (SELECT player_id, age_bracket, stddev_samp(rate) AS dev, max(rate) - min(rate) AS range
       FROM ps WHERE n >= 10 GROUP BY ALL HAVING count(*) >= 2)
SELECT age_bracket, CAST({_ORDER_SQL} AS INTEGER) AS bracket_order, avg(dev) AS avg_specialization,
       avg(range) AS avg_range, count(*) AS n_players FROM pp GROUP BY ALL
"""

_WHOLE_CTE = f"""{_AGED_CTE},
whole AS (SELECT whole_age, surface, count(*) AS matches, CAST(sum(won) AS BIGINT) AS wins,
                 sum(won) / count(*) AS win_rate FROM surf_aged GROUP BY ALL)"""

WIN_RATE_BY_WHOLE_AGE_SQL = f"WITH {_WHOLE_CTE} SELECT * FROM whole"

AGE_OUTCOME_CORRELATION_SQL = f"""
WITH {_AGED_CTE}
SELECT surface, count(*) AS n_rows,
       covar_pop(age, won) / nullif(stddev_pop(age) * stddev_pop(won), 0) AS r
FROM main_aged GROUP BY surface
"""

AGE_RATE_CORRELATION_SQL = f"""
WITH {_WHOLE_CTE}
SELECT surface, count(*) AS n_ages,
       covar_pop(whole_age, win_rate) / nullif(stddev_pop(whole_age) * stddev_pop(win_rate), 0) AS r
FROM whole WHERE surface IN ('Hard', 'Clay', 'Grass') AND matches >= 100 GROUP BY surface HAVING count(*) > 5
"""

_RECORD_CTE = f"""{_AGED_CTE},
record AS (SELECT age_bracket, {_ORDER_SQL} AS bracket_order, surface,
                  round_even(1000.0 * sum(won) / count(*), 0) / 1000 AS win_rate FROM surf_aged GROUP BY ALL)"""

AGE_BRACKET_CHANGE_SQL = f"""
WITH {_RECORD_CTE},
c AS (SELECT surface,
             max(win_rate) FILTER (WHERE age_bracket = '26-28') - max(win_rate) FILTER (WHERE age_bracket = 'Under 20') AS early_change,
             max(win_rate) FILTER (WHERE age_bracket = '35+') - max(win_rate) FILTER (WHERE age_bracket = '26-28') AS late_change
      FROM record WHERE surface IN ('Hard', 'Clay', 'Grass') GROUP BY surface)
SELECT * FROM c WHERE early_change IS NOT NULL OR late_change IS NOT NULL
"""

PEAK_AGE_SQL = f"""
WITH {_AGED_CTE},
r AS (SELECT surface, whole_age, count(*) AS matches, sum(won) / count(*) AS win_rate FROM main_aged GROUP BY ALL)
SELECT surface, whole_age AS peak_age, win_rate, matches FROM r WHERE matches >= 100
QUALIFY row_number() OVER (PARTITION BY surface ORDER BY win_rate DESC, whole_age) = 1
"""

PEAK_AGE_BRACKET_SQL = f"""
WITH {_RECORD_CTE}
SELECT surface, age_bracket, win_rate FROM record WHERE surface IN ('Hard', 'Clay', 'Grass')
QUALIFY row_number() OVER (PARTITION BY surface ORDER BY win_rate DESC, bracket_order) = 1
"""

TOP_AGES_SQL = f"""
WITH {_WHOLE_CTE}
SELECT surface, CAST(row_number() OVER (PARTITION BY surface ORDER BY win_rate DESC, whole_age) AS INTEGER) AS rank,
       whole_age, win_rate, matches
FROM whole WHERE surface IN ('Hard', 'Clay', 'Grass') AND matches >= 500
QUALIFY rank <= 5
"""

_COHORT_CTE = f"""{_AGED_CTE},
coh AS (SELECT *, CASE WHEN age > 0 AND age <= 22 THEN 'Young (Under 23)' WHEN age > 22 AND age <= 26 THEN 'Prime (23-26)'
                       WHEN age > 26 AND age <= 30 THEN 'Experienced (27-30)' WHEN age > 30 AND age <= 100 THEN 'Veteran (30+)'
                  END AS cohort FROM surf_aged),
kept AS (SELECT * FROM coh WHERE cohort IS NOT NULL),
grid AS (SELECT * FROM (SELECT DISTINCT surface FROM kept),
         (VALUES ('Young (Under 23)'), ('Prime (23-26)'), ('Experienced (27-30)'), ('Veteran (30+)')) c(cohort)),
r AS (SELECT cohort, surface, count(*) AS matches, sum(won) AS wins FROM kept GROUP BY ALL),
record AS (SELECT g.cohort, g.surface, CAST(coalesce(r.matches, 0) AS BIGINT) AS matches,
                  CAST(coalesce(r.wins, 0) AS BIGINT) AS wins,
                  coalesce(round_even(1000.0 * r.wins / r.matches, 0) / 1000, 0.0) AS win_rate
           FROM grid g LEFT JOIN r USING (cohort, surface))"""

COHORT_SURFACE_RECORD_SQL = f"WITH {_COHORT_CTE} SELECT * FROM record"

COHORT_RELATIVE_STRENGTH_SQL = f"""
WITH {_COHORT_CTE}
SELECT cohort, surface, win_rate, win_rate - avg(win_rate) OVER (PARTITION BY cohort) AS relative FROM record
"""

PARTICIPANT_AGE_BY_YEAR_SQL = f"""
WITH {_AGED_CTE},
g AS (SELECT TRY_CAST(substr(CAST(tourney_date AS VARCHAR), 1, 4) AS INTEGER) AS season, surface,
             count(*) AS c, sum(CAST(round(age * 10) AS BIGINT)) AS s
      FROM surf_aged WHERE tourney_date IS NOT NULL GROUP BY ALL)
SELECT season, surface, c AS player_rows,
       (s // c + CASE WHEN 2 * (s % c) > c OR (2 * (s % c) = c AND (s // c) % 2 = 1) THEN 1 ELSE 0 END) / 10.0 AS avg_age
FROM g
"""

AGE_PERFORMANCE_JOB_SQL = f"""
WITH {_AGED_CTE},
rows AS (SELECT *, try_strptime(CAST(tourney_date AS VARCHAR), '%Y%m%d')::DATE AS date FROM main_aged),
present AS (SELECT bool_or(surface = 'Hard') AS hH, bool_or(surface = 'Clay') AS hC, bool_or(surface = 'Grass') AS hG FROM rows),
wide AS (SELECT player_id, count(*) AS total_matches,
                CASE WHEN count(*) FILTER (WHERE surface = 'Hard') > 0 THEN sum(won) FILTER (WHERE surface = 'Hard') / count(*) FILTER (WHERE surface = 'Hard') ELSE 0.0 END AS rH,
                CASE WHEN count(*) FILTER (WHERE surface = 'Clay') > 0 THEN sum(won) FILTER (WHERE surface = 'Clay') / count(*) FILTER (WHERE surface = 'Clay') ELSE 0.0 END AS rC,
                CASE WHEN count(*) FILTER (WHERE surface = 'Grass') > 0 THEN sum(won) FILTER (WHERE surface = 'Grass') / count(*) FILTER (WHERE surface = 'Grass') ELSE 0.0 END AS rG
         FROM rows GROUP BY player_id HAVING count(*) >= 50),
masked AS (SELECT player_id, total_matches, CASE WHEN hH THEN rH END AS mH, CASE WHEN hC THEN rC END AS mC,
                  CASE WHEN hG THEN rG END AS mG FROM wide, present),
names AS (SELECT player_id, arg_min(player_name, (date IS NULL, date, match_id)) AS player_name FROM rows GROUP BY player_id),
s AS (SELECT *, greatest(mH, mC, mG) AS best_wr, least(mH, mC, mG) AS worst_wr FROM masked)
SELECT player_id, player_name,
       CASE WHEN mH = best_wr THEN 'Hard' WHEN mC = best_wr THEN 'Clay' WHEN mG = best_wr THEN 'Grass' END AS best_surface,
       best_wr, worst_wr, best_wr - worst_wr AS spread, total_matches
FROM s JOIN names USING (player_id)
"""

WIDEST_SPREAD_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY spread DESC, player_id) AS INTEGER) AS rank, *
FROM ({AGE_PERFORMANCE_JOB_SQL}) ORDER BY spread DESC, player_id LIMIT 10
"""

NARROWEST_SPREAD_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY spread, player_id) AS INTEGER) AS rank, *
FROM ({AGE_PERFORMANCE_JOB_SQL}) WHERE best_wr >= 0.55 ORDER BY spread, player_id LIMIT 10
"""
