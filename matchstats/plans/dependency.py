"""Surface dependency: how much a player's win rate depends on the court surface.

The Surface Dependency Index (SDI) of a player is the population standard
deviation of the win rates on the main surfaces the player has played often
enough. The profile keys players by (id, name as delivered), so spelling
variants of one player are separate rows, as in the delivered result files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchstats import MAIN_SURFACES
from matchstats.functions.columns import match_date, ratio, sdi_class
from matchstats.operators.binning import equal_width_histogram
from matchstats.operators.player_rows import player_match_rows
from matchstats.operators.quantiles import exact_median
from matchstats.operators.rates import wide_surface_profile
from matchstats.operators.topk import top_k
from matchstats.plans.matches import LATEST_CTE, distinct_matches, latest_matches
from matchstats.sources.storage import EXPORT_FORMAT, export_table, materialize, result_folder
from matchstats.sources.tables import read_match_results

PROFILE_COLUMNS = [
    "player_id",
    "player_name",
    "total_matches",
    "win_rate_Hard",
    "win_rate_Clay",
    "win_rate_Grass",
    "matches_Hard",
    "matches_Clay",
    "matches_Grass",
    "overall_win_rate",
    "SDI",
    "best_surface",
    "surface_advantage",
]


def main_player_rows(deliveries: DataFrame, with_season: bool = False) -> DataFrame:
    """Winner and loser rows of distinct main-surface matches, keyed by (id, name as delivered)."""
    m = distinct_matches(deliveries).where(F.col("surface").isin(*MAIN_SURFACES))
    carry = ["match_id", "surface"]
    if with_season:
        m = m.withColumn("season", F.year(match_date("tourney_date")))
        carry.append("season")
    return player_match_rows(m, carry=carry, sides=("player_id", "player_name"))


def wins_losses_by_player_surface(deliveries: DataFrame) -> DataFrame:
    """Wins, losses, matches and win rate per (player_id, player_name, main surface)."""
    rows = main_player_rows(deliveries)
    return (
        rows.groupBy("player_id", "player_name", "surface")
        .agg(F.sum("won").cast("long").alias("wins"), F.count_if(F.col("won") == 0).alias("losses"))
        .withColumn("matches", F.col("wins") + F.col("losses"))
        .withColumn("win_rate", ratio("wins", "matches"))
    )


def player_surface_wide(deliveries: DataFrame) -> DataFrame:
    """One zero-filled row per (player_id, player_name): matches and win rate per main surface."""
    wide = wide_surface_profile(main_player_rows(deliveries), ["player_id", "player_name"])
    return wide.select(
        "player_id",
        "player_name",
        *[f"matches_{s}" for s in MAIN_SURFACES],
        *[f"win_rate_{s}" for s in MAIN_SURFACES],
        "total_matches",
    )


def _qualifying_rates(min_surface_matches: int) -> Column:
    pairs = F.array(*[F.struct(F.col(f"matches_{s}").alias("n"), F.col(f"win_rate_{s}").alias("r")) for s in MAIN_SURFACES])
    return F.filter(pairs, lambda x: x["n"] >= min_surface_matches)


def _with_dependency(wide: DataFrame, min_surface_matches: int, sdi_col: str) -> DataFrame:
    """Population deviation and range of the rates with enough matches; fewer than two gives no row."""
    q = wide.withColumn("_q", _qualifying_rates(min_surface_matches)).withColumn("_nq", F.size("_q"))
    mean = F.aggregate("_q", F.lit(0.0), lambda acc, x: acc + x["r"]) / F.col("_nq")
    q = q.where(F.col("_nq") >= 2).withColumn("_mean", mean)
    var = F.aggregate("_q", F.lit(0.0), lambda acc, x: acc + (x["r"] - F.col("_mean")) * (x["r"] - F.col("_mean"))) / F.col("_nq")
    rates = F.transform("_q", lambda x: x["r"])
    return (
        q.withColumn(sdi_col, F.sqrt(var))
        .withColumn("surface_advantage", F.array_max(rates) - F.array_min(rates))
        .drop("_q", "_nq", "_mean")
    )


def best_surface_of(prefix: str = "win_rate_") -> Column:
    """Surface with the highest rate among the three columns; ties go to Hard, then Clay, then Grass."""
    h, c, g = (F.col(f"{prefix}{s}") for s in MAIN_SURFACES)
    return F.when((h >= c) & (h >= g), "Hard").when(c >= g, "Clay").otherwise("Grass")


def sdi_profile(deliveries: DataFrame, min_matches: int = 30, min_surface_matches: int = 5) -> DataFrame:
    """Per-player surface profile with SDI, best surface and surface advantage.

    Players need ``min_matches`` main-surface matches and at least two surfaces with
    ``min_surface_matches`` each. Unplayed surfaces have rate 0 for the best surface.
    """
    wide = wide_surface_profile(main_player_rows(deliveries), ["player_id", "player_name"])
    wide = wide.where(F.col("total_matches") >= min_matches)
    prof = _with_dependency(wide, min_surface_matches, "SDI")
    prof = prof.withColumn("overall_win_rate", ratio("total_wins", "total_matches")).withColumn(
        "best_surface", best_surface_of()
    )
    return prof.select(*PROFILE_COLUMNS)


def top_sdi_specialists(profile: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest SDI values, ties to lower player_id then name."""
    order = [F.col("SDI").desc(), F.col("player_id"), F.col("player_name")]
    return top_k(profile, order, k).select(
        "rank", "player_id", "player_name", "SDI", "overall_win_rate", "total_matches", "best_surface"
    )


def top_all_court(profile: DataFrame, k: int = 10, min_win_rate: float = 0.55) -> DataFrame:
    """The ``k`` lowest SDI values among players with overall win rate >= ``min_win_rate``."""
    order = [F.col("SDI").asc(), F.col("player_id"), F.col("player_name")]
    strong = profile.where(F.col("overall_win_rate") >= min_win_rate)
    return top_k(strong, order, k).select("rank", "player_id", "player_name", "SDI", "overall_win_rate", "total_matches")


def headline_specialists(profile: DataFrame, min_win_rate: float = 0.6) -> DataFrame:
    """The most surface-dependent player and the least dependent strong player."""
    cols = ["player_id", "player_name", "SDI", "overall_win_rate"]
    spec = top_k(profile, [F.col("SDI").desc(), F.col("player_id"), F.col("player_name")], 1)
    allc = top_k(
        profile.where(F.col("overall_win_rate") >= min_win_rate),
        [F.col("SDI").asc(), F.col("player_id"), F.col("player_name")],
        1,
    )
    return spec.select(F.lit("specialist").alias("kind"), *cols).unionByName(
        allc.select(F.lit("all_court").alias("kind"), *cols)
    )


def sdi_summary(profile: DataFrame) -> DataFrame:
    """Distinct names, mean, exact median and sample deviation of SDI."""
    stats = profile.agg(
        F.countDistinct("player_name").alias("n_players"),
        F.avg("SDI").alias("mean_sdi"),
        F.stddev_samp("SDI").alias("std_sdi"),
    )
    med = exact_median(profile, "SDI")
    return (
        stats.withColumn("_k", F.lit(0))
        .join(med.withColumn("_k", F.lit(0)), "_k", "left")
        .select("n_players", "mean_sdi", F.col("median").alias("median_sdi"), "std_sdi")
    )


def best_surface_shares(profile: DataFrame) -> DataFrame:
    """Players per best surface and their percentage of the profile."""
    counts = profile.groupBy("best_surface").agg(F.count(F.lit(1)).alias("n_players"))
    return counts.withColumn("pct", 100.0 * F.col("n_players") / F.sum("n_players").over(Window.partitionBy()))


def yearly_sdi(deliveries: DataFrame, min_matches: int = 15, min_surface_matches: int = 3) -> DataFrame:
    """SDI per (season, player) with season thresholds; rows without a valid date are left out."""
    rows = main_player_rows(deliveries, with_season=True).where(F.col("season").isNotNull())
    wide = wide_surface_profile(rows, ["season", "player_id", "player_name"])
    wide = wide.where(F.col("total_matches") >= min_matches)
    out = _with_dependency(wide, min_surface_matches, "sdi")
    return out.select(F.col("season").cast("int"), "player_id", "player_name", "total_matches", "sdi")


def sdi_yearly_summary(yearly: DataFrame, min_players: int = 10) -> DataFrame:
    """Median, mean, sample deviation and count of yearly SDI, for seasons with more than ``min_players`` rows."""
    stats = yearly.groupBy("season").agg(
        F.avg("sdi").alias("mean_sdi"), F.stddev_samp("sdi").alias("std_sdi"), F.count(F.lit(1)).alias("n_players")
    )
    stats = stats.where(F.col("n_players") > min_players)
    med = exact_median(yearly, "sdi", ["season"])
    return (
        stats.join(med, "season")
        .select(
            "season",
            F.col("median").alias("median_sdi"),
            "mean_sdi",
            "std_sdi",
            "n_players",
            (F.col("median") - F.col("std_sdi")).alias("band_low"),
            (F.col("median") + F.col("std_sdi")).alias("band_high"),
        )
    )


def sdi_trend_line(summary: DataFrame) -> DataFrame:
    """Least-squares line of median yearly SDI over seasons, with the fitted value per season."""
    fit = summary.agg(
        F.regr_slope("median_sdi", "season").alias("slope"),
        F.regr_intercept("median_sdi", "season").alias("intercept"),
        F.count(F.lit(1)).alias("_n"),
    ).select(
        F.lit(0).alias("_k"),
        F.when(F.col("_n") > 1, F.col("slope")).alias("slope"),
        F.when(F.col("_n") > 1, F.col("intercept")).alias("intercept"),
    )
    return (
        summary.select("season", "median_sdi", F.lit(0).alias("_k"))
        .join(F.broadcast(fit), "_k")
        .select(
            "season",
            "median_sdi",
            "slope",
            "intercept",
            (F.col("intercept") + F.col("slope") * F.col("season")).alias("fitted"),
        )
    )


def sdi_histogram(profile: DataFrame, bins: int = 25) -> DataFrame:
    """SDI counts in ``bins`` equal bins, with the mean and exact median on every row."""
    hist = equal_width_histogram(profile, "SDI", bins)
    mean = profile.agg(F.avg("SDI").alias("mean_sdi")).withColumn("_k", F.lit(0))
    med = exact_median(profile, "SDI").withColumn("_k", F.lit(0))
    center = mean.join(med, "_k").select("_k", "mean_sdi", F.col("median").alias("median_sdi"))
    return (
        hist.withColumn("_k", F.lit(0))
        .join(F.broadcast(center), "_k")
        .select("bin", "lower", "upper", "count", "mean_sdi", "median_sdi")
    )


def advantage_histogram(profile: DataFrame, bins: int = 15) -> DataFrame:
    """Surface advantage counts in ``bins`` equal bins per best surface."""
    return equal_width_histogram(profile, "surface_advantage", bins, ["best_surface"]).select(
        "best_surface", "bin", "lower", "upper", "count"
    )


def sdi_vs_performance(profile: DataFrame, elite_rate: float = 0.7) -> DataFrame:
    """SDI against overall win rate and volume, flagging rates strictly above ``elite_rate``."""
    return profile.select(
        "player_id",
        "player_name",
        "overall_win_rate",
        "SDI",
        "total_matches",
        (F.col("overall_win_rate") > elite_rate).alias("elite"),
    )


def sdi_classes(profile: DataFrame) -> DataFrame:
    """Players per SDI class; all three classes appear, empty ones with 0."""
    labelled = profile.select(sdi_class("SDI").alias("class"))
    names = ("all_court", "intermediate", "specialist")
    counts = labelled.agg(*[F.count_if(F.col("class") == c).alias(c) for c in names])
    return counts.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("class"), F.col(c).alias("n_players")) for c in names]))
    )


def approx_sdi_quantiles(profile: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Deciles of SDI from a mergeable sketch (rank error about 1/accuracy of n)."""
    ps = [round(0.1 * i, 1) for i in range(1, 10)]
    q = profile.agg(F.percentile_approx("SDI", F.array(*[F.lit(p) for p in ps]), accuracy).alias("q"))
    return q.where(F.col("q").isNotNull()).select(
        F.inline(F.arrays_zip(F.array(*[F.lit(p) for p in ps]).alias("p"), F.col("q").alias("sdi_q")))
    )


def export_player_profile(profile: DataFrame, path: str) -> None:
    """Write the profile as one CSV with a header, highest SDI first, replacing earlier output."""
    export_table(profile.select(*PROFILE_COLUMNS).orderBy(F.col("SDI").desc(), "player_id", "player_name"), path)


def read_player_profile(spark: SparkSession, path: str) -> DataFrame:
    """The rows of an exported profile, each value as it was written."""
    kinds = {"player_id": "long", "player_name": "string", "total_matches": "long", "best_surface": "string"}
    kinds |= {c: "long" for c in PROFILE_COLUMNS if c.startswith("matches_")}
    schema = ", ".join(f"{c} {kinds.get(c, 'double')}" for c in PROFILE_COLUMNS)
    return spark.read.schema(schema).options(**EXPORT_FORMAT).csv(path)


def surface_specialism_report(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, DataFrame]:
    """Run the whole job: export the profile and write leaderboards and the yearly trend."""
    deliveries = latest_matches(read_match_results(spark, data_dir))
    profile = materialize(sdi_profile(deliveries))
    export_player_profile(profile, f"{out_dir}/player_profile")
    tables = {
        "top_sdi_specialists": top_sdi_specialists(profile),
        "top_all_court": top_all_court(profile),
        "lowest_sdi": top_all_court(profile, min_win_rate=0.0),
        "sdi_yearly_summary": sdi_yearly_summary(materialize(yearly_sdi(deliveries))),
    }
    for name, df in tables.items():
        export_table(df, f"{out_dir}/{name}")
    return {"player_profile": profile, **tables}


def run_wins_losses_by_player_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    return wins_losses_by_player_surface(read_match_results(spark, data_dir))


def run_player_surface_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return player_surface_wide(read_match_results(spark, data_dir))


def run_surface_specialism_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return surface_specialism_report(spark, data_dir, result_folder(spark, "surface-specialism"))["player_profile"]


def run_sdi_profile_export(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Export the profile to ``path``, replacing an earlier export there, or to a new folder."""
    path = path or result_folder(spark, "player-profile")
    export_player_profile(sdi_profile(read_match_results(spark, data_dir)), path)
    return read_player_profile(spark, path)


def run_top_sdi_specialists(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_sdi_specialists(sdi_profile(read_match_results(spark, data_dir)))


def run_top_all_court(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_all_court(sdi_profile(read_match_results(spark, data_dir)))


def run_headline_specialists(spark: SparkSession, data_dir: str) -> DataFrame:
    return headline_specialists(sdi_profile(read_match_results(spark, data_dir)))


def run_sdi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sdi_summary(materialize(sdi_profile(read_match_results(spark, data_dir))))


def run_best_surface_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return best_surface_shares(sdi_profile(read_match_results(spark, data_dir)))


def run_yearly_sdi(spark: SparkSession, data_dir: str) -> DataFrame:
    return yearly_sdi(read_match_results(spark, data_dir))


def run_sdi_yearly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sdi_yearly_summary(materialize(yearly_sdi(read_match_results(spark, data_dir))))


def run_sdi_trend_line(spark: SparkSession, data_dir: str) -> DataFrame:
    return sdi_trend_line(sdi_yearly_summary(materialize(yearly_sdi(read_match_results(spark, data_dir)))))


def run_sdi_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return sdi_histogram(materialize(sdi_profile(read_match_results(spark, data_dir))))


def run_advantage_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return advantage_histogram(sdi_profile(read_match_results(spark, data_dir)))


def run_sdi_vs_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return sdi_vs_performance(sdi_profile(read_match_results(spark, data_dir)))


def run_sdi_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return sdi_classes(sdi_profile(read_match_results(spark, data_dir)))


def run_approx_sdi_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_sdi_quantiles(sdi_profile(read_match_results(spark, data_dir)))


# DuckDB statements of the deterministic results above, compared with the code in the tests.

_MAIN_ROWS_CTE = f"""{LATEST_CTE},
main AS (SELECT * FROM latest WHERE surface IN ('Hard', 'Clay', 'Grass')),
rows AS (
  SELECT match_id, surface, tourney_date, winner_id AS player_id, winner_name AS player_name, 1 AS won FROM main
  UNION ALL
  SELECT match_id, surface, tourney_date, loser_id, loser_name, 0 FROM main
)"""

WINS_LOSSES_BY_PLAYER_SURFACE_SQL = f"""
WITH {_MAIN_ROWS_CTE}
SELECT player_id, player_name, surface, CAST(sum(won) AS BIGINT) AS wins,
       CAST(count(*) - sum(won) AS BIGINT) AS losses, count(*) AS matches, sum(won) / count(*) AS win_rate
FROM rows GROUP BY ALL
"""


def _wide_sql(keys: str, rows: str = "rows") -> str:
    cols = []
    for s in MAIN_SURFACES:
        cols.append(f"count(*) FILTER (WHERE surface = '{s}') AS matches_{s}")
        cols.append(f"coalesce(sum(won) FILTER (WHERE surface = '{s}'), 0) AS wins_{s}")
    rates = ", ".join(
        f"CASE WHEN matches_{s} > 0 THEN wins_{s} / matches_{s} ELSE 0.0 END AS win_rate_{s}" for s in MAIN_SURFACES
    )
    return f"""SELECT *, {rates} FROM (
  SELECT {keys}, {', '.join(cols)}, count(*) AS total_matches, sum(won) AS total_wins FROM {rows} GROUP BY {keys}
)"""


def _dependency_sql(min_surface: int) -> str:
    nq = " + ".join(f"CAST(matches_{s} >= {min_surface} AS INTEGER)" for s in MAIN_SURFACES)
    total = " + ".join(f"(CASE WHEN matches_{s} >= {min_surface} THEN win_rate_{s} ELSE 0.0 END)" for s in MAIN_SURFACES)
    sq = " + ".join(
        f"(CASE WHEN matches_{s} >= {min_surface} THEN (win_rate_{s} - mean) * (win_rate_{s} - mean) ELSE 0.0 END)"
        for s in MAIN_SURFACES
    )
    mx = ", ".join(f"CASE WHEN matches_{s} >= {min_surface} THEN win_rate_{s} END" for s in MAIN_SURFACES)
    return f"""nq AS (SELECT *, {nq} AS nq FROM wide),
dep AS (SELECT *, sqrt(({sq}) / nq) AS sdi,
               greatest({mx}) - least({mx}) AS surface_advantage
        FROM (SELECT *, (0.0 + {total}) / nq AS mean FROM nq WHERE nq >= 2))"""


PLAYER_SURFACE_WIDE_SQL = f"""
WITH {_MAIN_ROWS_CTE}, wide AS ({_wide_sql('player_id, player_name')})
SELECT player_id, player_name, matches_Hard, matches_Clay, matches_Grass,
       win_rate_Hard, win_rate_Clay, win_rate_Grass, total_matches FROM wide
"""

_PROFILE_CTE = f"""{_MAIN_ROWS_CTE},
wide AS (SELECT * FROM ({_wide_sql('player_id, player_name')}) WHERE total_matches >= 30),
{_dependency_sql(5)},
profile AS (
  SELECT player_id, player_name, total_matches, win_rate_Hard, win_rate_Clay, win_rate_Grass,
         matches_Hard, matches_Clay, matches_Grass, total_wins / total_matches AS overall_win_rate,
         sdi AS SDI,
         CASE WHEN win_rate_Hard >= win_rate_Clay AND win_rate_Hard >= win_rate_Grass THEN 'Hard'
              WHEN win_rate_Clay >= win_rate_Grass THEN 'Clay' ELSE 'Grass' END AS best_surface,
         surface_advantage
  FROM dep
)"""

SURFACE_SPECIALISM_JOB_SQL = f"WITH {_PROFILE_CTE} SELECT * FROM profile"

TOP_SDI_SPECIALISTS_SQL = f"""
WITH {_PROFILE_CTE}
SELECT CAST(row_number() OVER (ORDER BY SDI DESC, player_id, player_name) AS INTEGER) AS rank,
       player_id, player_name, SDI, overall_win_rate, total_matches, best_surface
FROM profile ORDER BY SDI DESC, player_id, player_name LIMIT 10
"""

SDI_PROFILE_EXPORT_SQL = SURFACE_SPECIALISM_JOB_SQL

TOP_ALL_COURT_SQL = f"""
WITH {_PROFILE_CTE}
SELECT CAST(row_number() OVER (ORDER BY SDI, player_id, player_name) AS INTEGER) AS rank,
       player_id, player_name, SDI, overall_win_rate, total_matches
FROM profile WHERE overall_win_rate >= 0.55 ORDER BY SDI, player_id, player_name LIMIT 10
"""

HEADLINE_SPECIALISTS_SQL = f"""
WITH {_PROFILE_CTE}
SELECT * FROM (SELECT 'specialist' AS kind, player_id, player_name, SDI, overall_win_rate FROM profile
               ORDER BY SDI DESC, player_id, player_name LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'all_court', player_id, player_name, SDI, overall_win_rate FROM profile
               WHERE overall_win_rate >= 0.6 ORDER BY SDI, player_id, player_name LIMIT 1)
"""

SDI_SUMMARY_SQL = f"""
WITH {_PROFILE_CTE}
SELECT count(DISTINCT player_name) AS n_players, avg(SDI) AS mean_sdi, median(SDI) AS median_sdi,
       stddev_samp(SDI) AS std_sdi FROM profile
"""

BEST_SURFACE_SHARES_SQL = f"""
WITH {_PROFILE_CTE}
SELECT best_surface, count(*) AS n_players, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM profile GROUP BY best_surface
"""

_YEARLY_CTE = f"""{_MAIN_ROWS_CTE},
srows AS (SELECT *, CAST(year(try_strptime(CAST(tourney_date AS VARCHAR), '%Y%m%d')) AS INTEGER) AS season FROM rows),
wide AS (SELECT * FROM ({_wide_sql('season, player_id, player_name', "(SELECT * FROM srows WHERE season IS NOT NULL)")})
         WHERE total_matches >= 15),
{_dependency_sql(3)},
yearly AS (SELECT season, player_id, player_name, total_matches, sdi FROM dep),
summary AS (
  SELECT season, median(sdi) AS median_sdi, avg(sdi) AS mean_sdi, stddev_samp(sdi) AS std_sdi,
         count(*) AS n_players, median(sdi) - stddev_samp(sdi) AS band_low, median(sdi) + stddev_samp(sdi) AS band_high
  FROM yearly GROUP BY season HAVING count(*) > 10
)"""

YEARLY_SDI_SQL = f"WITH {_YEARLY_CTE} SELECT * FROM yearly"

SDI_YEARLY_SUMMARY_SQL = f"WITH {_YEARLY_CTE} SELECT * FROM summary"

SDI_TREND_LINE_SQL = f"""
WITH {_YEARLY_CTE},
fit AS (SELECT CASE WHEN count(*) > 1 THEN regr_slope(median_sdi, season) END AS slope,
               CASE WHEN count(*) > 1 THEN regr_intercept(median_sdi, season) END AS intercept FROM summary)
SELECT season, median_sdi, slope, intercept, intercept + slope * season AS fitted FROM summary, fit
"""


def _histogram_sql(value: str, bins: int, groups: str | None) -> str:
    g = f"{groups}, " if groups else ""
    on = " AND ".join(f"v.{c.strip()} = b.{c.strip()}" for c in groups.split(",")) if groups else "TRUE"
    return f"""
vals AS (SELECT {g}{value} AS x FROM profile WHERE {value} IS NOT NULL),
bounds AS (
  SELECT {g}CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
         CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
  FROM vals {'GROUP BY ' + groups if groups else ''}
),
bw AS (SELECT *, (hi - lo) / {bins} AS w FROM bounds),
guess AS (SELECT v.x, {', '.join('b.' + c.strip() for c in groups.split(',')) + ', ' if groups else ''}b.lo, b.w,
                 CAST(floor((v.x - b.lo) / b.w) AS INTEGER) + 1 AS g
          FROM vals v JOIN bw b ON {on}),
binned AS (SELECT *, least(greatest(CASE WHEN x < lo + (g - 1) * w THEN g - 1
                                         WHEN x >= lo + g * w THEN g + 1 ELSE g END, 1), {bins}) AS bin FROM guess),
counts AS (SELECT {g}bin, count(*) AS n FROM binned GROUP BY ALL),
grid AS (SELECT {g}lo, w, CAST(unnest(range(1, {bins + 1})) AS INTEGER) AS bin FROM bw),
hist AS (
  SELECT {', '.join('grid.' + c.strip() for c in groups.split(',')) + ', ' if groups else ''}grid.bin, grid.lo + (grid.bin - 1) * grid.w AS lower,
         grid.lo + grid.bin * grid.w AS upper, CAST(coalesce(counts.n, 0) AS BIGINT) AS count
  FROM grid LEFT JOIN counts ON grid.bin = counts.bin {''.join(f' AND grid.{c.strip()} = counts.{c.strip()}' for c in groups.split(',')) if groups else ''}
)"""


SDI_HISTOGRAM_SQL = f"""
WITH {_PROFILE_CTE}, {_histogram_sql('SDI', 25, None)}
SELECT bin, lower, upper, count, (SELECT avg(SDI) FROM profile) AS mean_sdi,
       (SELECT median(SDI) FROM profile) AS median_sdi FROM hist
"""

ADVANTAGE_HISTOGRAM_SQL = f"""
WITH {_PROFILE_CTE}, {_histogram_sql('surface_advantage', 15, 'best_surface')}
SELECT best_surface, bin, lower, upper, count FROM hist
"""

SDI_VS_PERFORMANCE_SQL = f"""
WITH {_PROFILE_CTE}
SELECT player_id, player_name, overall_win_rate, SDI, total_matches, overall_win_rate > 0.7 AS elite FROM profile
"""

SDI_CLASS_SQL = f"""
WITH {_PROFILE_CTE},
classes AS (SELECT * FROM (VALUES ('all_court'), ('intermediate'), ('specialist')) t(class)),
labelled AS (SELECT CASE WHEN SDI < 0.05 THEN 'all_court' WHEN SDI > 0.10 THEN 'specialist'
                         ELSE 'intermediate' END AS class FROM profile)
SELECT c.class, count(l.class) AS n_players FROM classes c LEFT JOIN labelled l ON c.class = l.class GROUP BY c.class
"""
