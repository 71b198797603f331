"""Pre-match history features and the model inputs of the upset predictor.

For every ranked match (main surface, valid date, both ranks known) each player
gets two history values computed from that player's earlier ranked matches in
(date, match_id) order:

* ``form``: win rate over the previous 10 matches on any main surface, null
  with fewer than 3 of them;
* ``surface_wr``: win rate over all earlier matches on the same surface, 0.5
  with fewer than 5 of them.

Both are windows along a player's career. They are cut into seasons, and each
season gets the sums and last results of those before it, so the most active
player's career is never sorted in one task.

The upset features are looked up per (player, date) like a daily table: the
plain lookup takes the values of the player's last match of that day (so other
results of that day leak into it), the ``before_date`` variant the values of
the first match of that day (only earlier days are used).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchstats import MAIN_SURFACES
from matchstats.functions.columns import match_date
from matchstats.plans.matches import LATEST_CTE, distinct_matches
from matchstats.sources.storage import materialize
from matchstats.sources.tables import read_match_results

FORM_WINDOW = 10
"""Previous matches that make up a player's form."""
FORM_MIN_MATCHES = 3
"""Fewer previous matches than this give no form."""
SURFACE_MIN_MATCHES = 5
"""Fewer earlier matches on a surface than this give the neutral rate."""
NEUTRAL_RATE = 0.5
"""Value used for a missing history value."""
TEST_FROM_YEAR = 2024
"""First season held out for testing; earlier seasons train."""

NUMERIC_FEATURES = (
    "fav_rank",
    "dog_rank",
    "rank_diff",
    "rank_ratio",
    "log_rank_ratio",
    "fav_surface_wr",
    "dog_surface_wr",
    "surface_wr_diff",
    "fav_form",
    "dog_form",
    "form_diff",
    "fav_is_top10",
    "fav_is_top20",
    "dog_is_top50",
)
"""Numeric upset features, in model-input order."""
CATEGORICAL_FEATURES = ("surface", "tourney_level")
"""Columns encoded as 0/1 indicators, in model-input order."""

SEASON = ["player_id", "year"]
"""Columns that tell a player's seasons apart."""
HISTORY_COLUMNS = ["match_id", "player_id", "date", "surface", "won", "form", "surface_wr"]
UPSET_COLUMNS = ["match_id", "date", "year", "surface", "round", "tourney_level", *NUMERIC_FEATURES, "upset"]


def ranked_player_rows(deliveries: DataFrame) -> DataFrame:
    """A winner row and a loser row for every ranked match, with match columns carried along."""
    m = (
        distinct_matches(deliveries)
        .where(F.col("surface").isin(*MAIN_SURFACES))
        .withColumn("date", match_date("tourney_date"))
        .where(F.col("date").isNotNull() & F.col("winner_rank").isNotNull() & F.col("loser_rank").isNotNull())
    )

    def side(prefix: str, other: str, won: int) -> Column:
        return F.struct(
            F.col(f"{prefix}_id").alias("player_id"),
            F.lit(won).alias("won"),
            F.col(f"{prefix}_rank").alias("rank"),
            F.col(f"{other}_rank").alias("opponent_rank"),
        )

    return m.select(
        "match_id",
        "date",
        F.year("date").alias("year"),
        "surface",
        "round",
        "tourney_level",
        F.inline(F.array(side("winner", "loser", 1), side("loser", "winner", 0))),
    )


def earlier_seasons(rows: DataFrame) -> DataFrame:
    """Per player and season what came before it: the last results, latest first, and (won, rows) by surface.

    Only a season's last results and its sums are kept, so no window holds more than a season's
    rows or a career's seasons.
    """
    latest = Window.partitionBy(*SEASON).orderBy(F.desc("date"), F.desc("match_id"))
    last = rows.select(*SEASON, "date", "match_id", "won", F.row_number().over(latest).alias("_back")).where(F.col("_back") <= FORM_WINDOW)
    last = last.groupBy(*SEASON).agg(F.array_sort(F.collect_list(F.struct("_back", "won"))).alias("_last"))
    before = Window.partitionBy("player_id").orderBy(F.desc("year")).rowsBetween(1, FORM_WINDOW)
    results = F.slice(F.flatten(F.collect_list(F.col("_last.won")).over(before)), 1, FORM_WINDOW)

    sums = rows.groupBy(*SEASON, "surface").agg(F.sum("won").alias("won"), F.count(F.lit(1)).alias("rows"))
    before = Window.partitionBy("player_id", "surface").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(*SEASON, "surface", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in ("won", "rows")])
    surfaces = sums.groupBy(*SEASON).agg(F.map_from_entries(F.collect_list(F.struct("surface", F.struct("won", "rows")))).alias("_surfaces"))
    return last.select(*SEASON, results.alias("_results")).join(surfaces, SEASON)


def with_history(rows: DataFrame, day: str | None = None) -> DataFrame:
    """Add ``form`` and ``surface_wr`` to player rows from each player's earlier rows.

    With ``day``, they are the values that a daily lookup holds: those of the player's "last" or
    "first" row of that date, by match_id, for ``surface_wr`` on the same surface.

    The rows are shuffled whole only once, by player and season: what earlier seasons add is
    joined to them there. They feed that join and its other side, so they are materialised first.
    A season's rows are sorted twice, once for each value; the second order also serves the join.
    """
    rows = materialize(rows)
    one = F.lit(1)
    counted = rows
    for name, keys, back in (("_recent", SEASON, -FORM_WINDOW), ("_same", [*SEASON, "surface"], Window.unboundedPreceding)):
        before = Window.partitionBy(*keys).orderBy("date", "match_id").rowsBetween(back, -1)
        sums = F.struct("match_id", F.count(one).over(before).alias("rows"), F.coalesce(F.sum("won").over(before), F.lit(0)).alias("won"))
        counted = counted.withColumn(name, sums)
        if day is not None:
            on_day = Window.partitionBy(*keys).orderBy("date").rangeBetween(Window.currentRow, Window.currentRow)
            counted = counted.withColumn(name, (F.max if day == "last" else F.min)(name).over(on_day))
    counted = counted.join(earlier_seasons(rows), SEASON).withColumn("_earlier", F.col("_surfaces")[F.col("surface")])
    more = F.slice("_results", F.lit(1), F.lit(FORM_WINDOW) - F.col("_recent.rows").cast("int"))
    n_form = F.col("_recent.rows") + F.size(more)
    n_surface = F.col("_same.rows") + F.col("_earlier.rows")
    form = (F.col("_recent.won") + F.aggregate(more, F.lit(0), lambda total, won: total + won)) / n_form
    rate = (F.col("_same.won") + F.col("_earlier.won")) / n_surface
    return counted.select(
        *rows.columns,
        F.when(n_form >= FORM_MIN_MATCHES, form).alias("form"),
        F.when(n_surface >= SURFACE_MIN_MATCHES, rate).otherwise(F.lit(NEUTRAL_RATE)).alias("surface_wr"),
    )


def player_history_features(deliveries: DataFrame) -> DataFrame:
    """One row per ranked match and player with pre-match ``form`` and ``surface_wr``."""
    return with_history(ranked_player_rows(deliveries)).select(*HISTORY_COLUMNS)


def daily_history_snapshot(deliveries: DataFrame) -> DataFrame:
    """One row per (player, date, surface) with the day's form and surface rate as looked up."""
    looked_up = with_history(ranked_player_rows(deliveries), day="last")
    snapshot = looked_up.groupBy(*SEASON, "date", "surface").agg(*[F.first(c).alias(c) for c in ("form", "surface_wr")])
    return snapshot.drop("year")


def _upset_rows(looked_up: DataFrame) -> DataFrame:
    """Fold the two looked-up player rows of each match into one favourite/underdog row."""

    def side(c: str, won: int) -> Column:
        return F.max(F.when(F.col("won") == won, F.col(c)))

    m = looked_up.groupBy("match_id", "date", "year", "surface", "round", "tourney_level").agg(
        side("rank", 1).alias("w_rank"),
        side("rank", 0).alias("l_rank"),
        side("form", 1).alias("w_form"),
        side("form", 0).alias("l_form"),
        side("surface_wr", 1).alias("w_swr"),
        side("surface_wr", 0).alias("l_swr"),
    )
    fav_won = F.col("w_rank") <= F.col("l_rank")

    def fav(w: str, l: str) -> Column:
        return F.when(fav_won, F.col(w)).otherwise(F.col(l))

    def dog(w: str, l: str) -> Column:
        return F.when(fav_won, F.col(l)).otherwise(F.col(w))

    neutral = F.lit(NEUTRAL_RATE)
    return with_comparisons(
        m.select(
            "match_id",
            "date",
            "year",
            "surface",
            "round",
            "tourney_level",
            fav("w_rank", "l_rank").cast("int").alias("fav_rank"),
            dog("w_rank", "l_rank").cast("int").alias("dog_rank"),
            F.coalesce(fav("w_swr", "l_swr"), neutral).alias("fav_surface_wr"),
            F.coalesce(dog("w_swr", "l_swr"), neutral).alias("dog_surface_wr"),
            F.coalesce(fav("w_form", "l_form"), neutral).alias("fav_form"),
            F.coalesce(dog("w_form", "l_form"), neutral).alias("dog_form"),
            F.when(fav_won, 0).otherwise(1).alias("upset"),
        )
    ).select(*UPSET_COLUMNS)


def with_comparisons(rows: DataFrame) -> DataFrame:
    """Add the features that compare the favourite's and the underdog's ranks and history."""
    rank_ratio = F.when(F.col("fav_rank") <= 0, F.lit(1.0)).otherwise(F.col("dog_rank") / F.col("fav_rank"))
    return (
        rows.withColumn("rank_diff", F.col("dog_rank") - F.col("fav_rank"))
        .withColumn("rank_ratio", rank_ratio)
        .withColumn("log_rank_ratio", F.log(F.col("rank_ratio")))
        .withColumn("surface_wr_diff", F.col("dog_surface_wr") - F.col("fav_surface_wr"))
        .withColumn("form_diff", F.col("dog_form") - F.col("fav_form"))
        .withColumn("fav_is_top10", (F.col("fav_rank") <= 10).cast("int"))
        .withColumn("fav_is_top20", (F.col("fav_rank") <= 20).cast("int"))
        .withColumn("dog_is_top50", (F.col("dog_rank") <= 50).cast("int"))
    )


def upset_features(deliveries: DataFrame, before_date: bool = False) -> DataFrame:
    """One favourite/underdog feature row per ranked match.

    With ``before_date`` the history comes from the player's first match of the
    day, so no result of the match date is used; otherwise from the last one.
    """
    return _upset_rows(with_history(ranked_player_rows(deliveries), day="first" if before_date else "last"))


def upset_base_rate(features: DataFrame) -> DataFrame:
    """Share of upsets overall and the sizes of the training and test seasons."""
    return features.agg(
        F.avg("upset").alias("upset_rate"),
        F.count_if(F.col("year") < TEST_FROM_YEAR).alias("n_train"),
        F.count_if(F.col("year") >= TEST_FROM_YEAR).alias("n_test"),
    )


def upset_rate_by_context(features: DataFrame) -> DataFrame:
    """Upset counts and rate per (split, surface, event level), with the mean rank gap.

    The base rate broken down by the two categorical model inputs: where the
    rate differs between contexts, their indicators carry signal for the model.
    """
    return (
        features.withColumn("split", split_column())
        .groupBy("split", "surface", "tourney_level")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.sum("upset").cast("long").alias("upsets"),
            F.avg("upset").alias("upset_rate"),
            F.avg("rank_diff").alias("mean_rank_diff"),
        )
    )


def upset_feature_drift(features: DataFrame) -> DataFrame:
    """Per season: its split, match count, upset rate and the mean of every numeric feature.

    Comparing the held-out seasons with the training seasons shows whether the
    model is tested on data that looks like what it learnt from.
    """
    means = [F.avg(c).alias(f"mean_{c}") for c in NUMERIC_FEATURES]
    per_season = features.groupBy("year").agg(
        F.count(F.lit(1)).alias("matches"), F.avg("upset").alias("upset_rate"), *means
    )
    return per_season.select(
        "year", split_column().alias("split"), "matches", "upset_rate", *[f"mean_{c}" for c in NUMERIC_FEATURES]
    )


@dataclass(frozen=True)
class EncodedFeatures:
    """Model inputs (``match_id``, ``date``, ``split``, ``features`` array, ``upset``).

    ``names`` has a row (``position``, ``feature``) for each place in the array.
    """

    frame: DataFrame
    names: DataFrame


def split_column(year: str = "year", test_from: int = TEST_FROM_YEAR) -> Column:
    """'train' for seasons before the test season, else 'test'."""
    return F.when(F.col(year) < test_from, F.lit("train")).otherwise(F.lit("test"))


def indicator_levels(train: DataFrame, columns=CATEGORICAL_FEATURES) -> DataFrame:
    """One row with an array ``<column>_levels`` each: the sorted non-null training values but the first."""
    return train.agg(
        *[F.filter(F.array_sort(F.collect_set(c)), lambda _, i: i > 0).alias(f"{c}_levels") for c in columns]
    )


def encode_features(features: DataFrame, test_from: int = TEST_FROM_YEAR) -> EncodedFeatures:
    """Numeric features plus 0/1 indicators fitted on the training seasons, as one array.

    The row of levels is attached to the matches, so a category may have any
    number of values and none of them is listed in the plan.
    """
    with_split = features.withColumn("split", split_column(test_from=test_from))
    levels = materialize(indicator_levels(with_split.where(F.col("split") == "train")))

    def indicators(c: str) -> Column:
        return F.transform(f"{c}_levels", lambda level: F.when(F.col(c) == level, 1.0).otherwise(0.0))

    def labels(c: str) -> Column:
        return F.transform(f"{c}_levels", lambda level: F.concat(F.lit(f"{c}_"), level))

    numeric = F.array(*[F.col(c).cast("double") for c in NUMERIC_FEATURES])
    values = F.concat(numeric, *map(indicators, CATEGORICAL_FEATURES))
    frame = with_split.crossJoin(F.broadcast(levels))
    frame = frame.select("match_id", "date", "split", values.alias("features"), "upset")
    names = F.concat(F.array(*map(F.lit, NUMERIC_FEATURES)), *map(labels, CATEGORICAL_FEATURES))
    return EncodedFeatures(frame, levels.select(F.posexplode(names).alias("position", "feature")))


def standardize(encoded: EncodedFeatures, column: str = "features", out: str = "scaled") -> DataFrame:
    """Scale each position by the training rows' mean and population deviation.

    The statistics are one row (two numbers per position), attached to the
    matches; positions with zero deviation are only centred.
    """
    frame = encoded.frame
    positions = frame.where(F.col("split") == "train").select(F.posexplode(column).alias("position", "x"))
    per_position = positions.groupBy("position").agg(F.avg("x").alias("mean"), F.stddev_pop("x").alias("sd"))
    stats = materialize(per_position.agg(F.array_sort(F.collect_list(F.struct("position", "mean", "sd"))).alias("_stats")))

    def scale(x: Column, i: Column) -> Column:
        own = F.get("_stats", i)
        centred = x - F.coalesce(own["mean"], F.lit(0.0))
        return F.when(own["sd"] > 0, centred / own["sd"]).otherwise(centred)

    return frame.crossJoin(F.broadcast(stats)).withColumn(out, F.transform(column, scale)).drop("_stats")


def run_player_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return player_history_features(read_match_results(spark, data_dir))


def run_daily_history_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_history_snapshot(read_match_results(spark, data_dir))


def run_upset_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return upset_features(read_match_results(spark, data_dir))


def run_upset_features_before_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return upset_features(read_match_results(spark, data_dir), before_date=True)


def run_upset_base_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return upset_base_rate(upset_features(read_match_results(spark, data_dir)))


def run_upset_rate_by_context(spark: SparkSession, data_dir: str) -> DataFrame:
    return upset_rate_by_context(upset_features(read_match_results(spark, data_dir)))


def run_upset_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return upset_feature_drift(upset_features(read_match_results(spark, data_dir)))


def run_encoded_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    encoded = encode_features(upset_features(read_match_results(spark, data_dir)))
    return encoded.frame.select("match_id", "split", "features", "upset")


def run_standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    scaled = standardize(encode_features(upset_features(read_match_results(spark, data_dir))))
    return scaled.select("match_id", "split", "scaled", "upset")


_RANKED_ROWS_CTE = f"""{LATEST_CTE},
ranked AS (
  SELECT *, try_strptime(CAST(tourney_date AS VARCHAR), '%Y%m%d')::DATE AS date
  FROM latest
  WHERE surface IN ('Hard', 'Clay', 'Grass') AND winner_rank IS NOT NULL AND loser_rank IS NOT NULL
    AND try_strptime(CAST(tourney_date AS VARCHAR), '%Y%m%d') IS NOT NULL
),
prow AS (
  SELECT match_id, date, surface, winner_id AS player_id, 1 AS won, winner_rank AS rank FROM ranked
  UNION ALL
  SELECT match_id, date, surface, loser_id, 0, loser_rank FROM ranked
),
hist AS (
  SELECT *,
    CASE WHEN count(*) OVER last10 >= {FORM_MIN_MATCHES} THEN avg(won) OVER last10 END AS form,
    CASE WHEN count(*) OVER earlier >= {SURFACE_MIN_MATCHES}
         THEN sum(won) OVER earlier / count(*) OVER earlier ELSE {NEUTRAL_RATE} END AS surface_wr
  FROM prow
  WINDOW last10 AS (PARTITION BY player_id ORDER BY date, match_id
                    ROWS BETWEEN {FORM_WINDOW} PRECEDING AND 1 PRECEDING),
         earlier AS (PARTITION BY player_id, surface ORDER BY date, match_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)"""

PLAYER_HISTORY_FEATURES_SQL = f"""
WITH {_RANKED_ROWS_CTE}
SELECT match_id, player_id, date, surface, CAST(won AS INTEGER) AS won, form, surface_wr FROM hist
"""

DAILY_HISTORY_SNAPSHOT_SQL = f"""
WITH {_RANKED_ROWS_CTE},
day_form AS (SELECT player_id, date, arg_max_null(form, match_id) AS form FROM hist GROUP BY ALL),
day_rate AS (SELECT player_id, date, surface, arg_max(surface_wr, match_id) AS surface_wr FROM hist GROUP BY ALL)
SELECT r.player_id, r.date, r.surface, f.form, r.surface_wr
FROM day_rate r JOIN day_form f USING (player_id, date)
"""


def _upset_features_sql(pick: str) -> str:
    return f"""
WITH {_RANKED_ROWS_CTE},
day_form AS (SELECT player_id, date, {pick}_null(form, match_id) AS form FROM hist GROUP BY ALL),
day_rate AS (SELECT player_id, date, surface, {pick}(surface_wr, match_id) AS surface_wr FROM hist GROUP BY ALL),
sides AS (
  SELECT m.match_id, m.date, CAST(year(m.date) AS INTEGER) AS year, m.surface, m.round, m.tourney_level,
         m.winner_rank <= m.loser_rank AS fav_won,
         CASE WHEN m.winner_rank <= m.loser_rank THEN m.winner_id ELSE m.loser_id END AS fav_id,
         CASE WHEN m.winner_rank <= m.loser_rank THEN m.loser_id ELSE m.winner_id END AS dog_id,
         CAST(least(m.winner_rank, m.loser_rank) AS INTEGER) AS fav_rank,
         CAST(CASE WHEN m.winner_rank <= m.loser_rank THEN m.loser_rank ELSE m.winner_rank END AS INTEGER) AS dog_rank
  FROM ranked m
),
feat AS (
  SELECT s.*,
    coalesce(fr.surface_wr, 0.5) AS fav_surface_wr, coalesce(dr.surface_wr, 0.5) AS dog_surface_wr,
    coalesce(ff.form, 0.5) AS fav_form, coalesce(df.form, 0.5) AS dog_form,
    CASE WHEN s.fav_rank <= 0 THEN 1.0 ELSE s.dog_rank / s.fav_rank END AS rank_ratio
  FROM sides s
  LEFT JOIN day_rate fr ON fr.player_id = s.fav_id AND fr.date = s.date AND fr.surface = s.surface
  LEFT JOIN day_rate dr ON dr.player_id = s.dog_id AND dr.date = s.date AND dr.surface = s.surface
  LEFT JOIN day_form ff ON ff.player_id = s.fav_id AND ff.date = s.date
  LEFT JOIN day_form df ON df.player_id = s.dog_id AND df.date = s.date
)
SELECT match_id, date, year, surface, round, tourney_level, fav_rank, dog_rank,
       dog_rank - fav_rank AS rank_diff, rank_ratio, ln(rank_ratio) AS log_rank_ratio,
       fav_surface_wr, dog_surface_wr, dog_surface_wr - fav_surface_wr AS surface_wr_diff,
       fav_form, dog_form, dog_form - fav_form AS form_diff,
       CAST(fav_rank <= 10 AS INTEGER) AS fav_is_top10, CAST(fav_rank <= 20 AS INTEGER) AS fav_is_top20,
       CAST(dog_rank <= 50 AS INTEGER) AS dog_is_top50,
       CASE WHEN fav_won THEN 0 ELSE 1 END AS upset
FROM feat
"""


UPSET_FEATURES_SQL = _upset_features_sql("arg_max")
UPSET_FEATURES_BEFORE_DATE_SQL = _upset_features_sql("arg_min")

UPSET_BASE_RATE_SQL = f"""
SELECT avg(upset) AS upset_rate,
       count(*) FILTER (WHERE year < {TEST_FROM_YEAR}) AS n_train,
       count(*) FILTER (WHERE year >= {TEST_FROM_YEAR}) AS n_test
FROM ({UPSET_FEATURES_SQL})
"""

UPSET_FEATURE_DRIFT_SQL = f"""
SELECT year, CASE WHEN year < {TEST_FROM_YEAR} THEN 'train' ELSE 'test' END AS split,
       count(*) AS matches, avg(upset) AS upset_rate,
       {", ".join(f"avg({c}) AS mean_{c}" for c in NUMERIC_FEATURES)}
FROM ({UPSET_FEATURES_SQL})
GROUP BY year
"""

UPSET_RATE_BY_CONTEXT_SQL = f"""
SELECT CASE WHEN year < {TEST_FROM_YEAR} THEN 'train' ELSE 'test' END AS split, surface, tourney_level,
       count(*) AS matches, CAST(sum(upset) AS BIGINT) AS upsets, avg(upset) AS upset_rate,
       avg(rank_diff) AS mean_rank_diff
FROM ({UPSET_FEATURES_SQL})
GROUP BY ALL
"""
