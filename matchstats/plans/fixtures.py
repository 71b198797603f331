"""Announced matches: who plays, and how likely an upset is.

Fixtures name their players as announced, without a key, and have no history of their own.
The players are found by name, country and birth year; their rank, form and surface record
are taken as they stood before the match date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchstats import MAIN_SURFACES
from matchstats.functions.columns import match_date
from matchstats.operators.near_names import near_names, plain_names
from matchstats.plans.features import (
    FORM_MIN_MATCHES,
    FORM_WINDOW,
    NEUTRAL_RATE,
    SURFACE_MIN_MATCHES,
    ranked_player_rows,
    upset_features,
    with_comparisons,
)
from matchstats.plans.matches import latest_matches
from matchstats.plans.models import LOGISTIC, fit, scaled_inputs, score
from matchstats.sources.storage import materialize
from matchstats.sources.tables import FIXTURES, MATCH_TIMES, PLAYER_BIOS, read_match_results, read_table

SIDE = ["fixture_id", "side"]
FORECAST_COLUMNS = [
    "fixture_id", "date", "surface", "fav_id", "dog_id", "fav_rank", "dog_rank",
    "fav_surface_wr", "dog_surface_wr", "fav_form", "dog_form", "upset_probability",
]


def known_names(bios: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Every name (player_id, name) of the players in ``bios``: their own and those printed in results, made plain."""
    own = bios.select("player_id", F.concat("name_first", F.lit(" "), "name_last").alias("name"))
    printed = deliveries.select(F.inline(F.array(*[F.struct(F.col(f"{s}_id").alias("player_id"), F.col(f"{s}_name").alias("name")) for s in ("winner", "loser")])))
    names = own.unionByName(printed.distinct().join(bios.select("player_id"), "player_id", "left_semi")).dropna().distinct()
    return names.select("player_id", plain_names("name").alias("name")).distinct()


def fixture_player_links(fixtures: DataFrame, bios: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Which player each printed name of a fixture means (status ``linked``), if one alone is nearest.

    Candidates have a name within two edits, the same country and the same birth year, where
    these are known. Several equally near players make a name ``ambiguous``, none ``unknown``.
    """

    def side(s: str) -> Column:
        fields = {"printed_name": "name", "ioc": "ioc", "born": "born"}
        return F.struct(F.lit(s).alias("side"), *[F.col(f"player_{s}_{c}").alias(name) for name, c in fields.items()])

    printed = fixtures.select("fixture_id", F.inline(F.array(side("a"), side("b"))))
    plain = printed.select("printed_name").dropna().distinct().withColumn("name", plain_names("printed_name"))
    printed = materialize(printed.join(plain, "printed_name", "left"))
    names = materialize(known_names(bios, deliveries))
    players = bios.select("player_id", F.col("ioc").alias("own_ioc"), F.year(match_date("dob")).alias("own_born"))
    near = near_names(printed, names).join(names.withColumnRenamed("name", "other"), "other")
    near = near.groupBy("name", "player_id").agg(F.min("edits").alias("edits")).join(players, "player_id")
    agrees = [F.coalesce(F.col(c) == F.col(f"own_{c}"), F.lit(True)) for c in ("ioc", "born")]
    found = printed.join(near, "name").where(agrees[0] & agrees[1]).groupBy(*SIDE, "edits")
    found = found.agg(F.count(F.lit(1)).alias("players"), F.min("player_id").alias("player_id")).groupBy(*SIDE)
    found = found.agg(F.min_by(F.struct("edits", "players", "player_id"), "edits").alias("best"))
    alone = F.col("best.players") == 1
    status = F.when(F.col("best").isNull(), "unknown").when(alone, "linked").otherwise("ambiguous")
    return printed.join(found, SIDE, "left").select(
        *SIDE, "printed_name", status.alias("status"), F.when(alone, F.col("best.player_id")).alias("player_id"), F.when(alone, F.col("best.edits")).alias("edits")
    )


def daily_standing(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per player and day of play: rank and last results after that day, and per surface the day's wins and matches.

    At most ``FORM_WINDOW`` rows of a player and day are kept in order, and a player has one row
    for each day, so no window holds more than a career's days.
    """
    latest = Window.partitionBy("player_id", "day").orderBy(F.desc("started_at"), F.desc("match_id"))
    last = rows.withColumn("_back", F.row_number().over(latest)).where(F.col("_back") <= FORM_WINDOW)
    days = last.groupBy("player_id", "day").agg(
        F.min_by("rank", "_back").alias("rank"), F.transform(F.array_sort(F.collect_list(F.struct("_back", "won"))), lambda x: x["won"]).alias("results")
    )
    recent = Window.partitionBy("player_id").orderBy(F.desc("day")).rowsBetween(0, FORM_WINDOW - 1)
    results = F.slice(F.flatten(F.collect_list("results").over(recent)), 1, FORM_WINDOW)
    surfaces = rows.groupBy("player_id", "surface", "day").agg(F.sum("won").alias("wins"), F.count(F.lit(1)).alias("matches"))
    return days.withColumn("results", results), surfaces


def standing_before(asked: DataFrame, rows: DataFrame) -> DataFrame:
    """Add ``rank``, ``form`` and ``surface_wr`` to each (player_id, surface, date), from matches started earlier.

    Players without an earlier match are left out; ``form`` and ``surface_wr`` are neutral where
    too few matches came before.
    """
    days, surfaces = daily_standing(rows)
    dates = asked.select("player_id", F.col("date").alias("day")).distinct()
    before = Window.partitionBy("player_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    timeline = days.select("player_id", "day", F.struct("rank", "results").alias("standing")).join(dates.withColumn("asked", F.lit(True)), ["player_id", "day"], "full")
    standing = timeline.withColumn("standing", F.last("standing", True).over(before)).where("asked AND standing IS NOT NULL")
    played = F.size("standing.results")
    form = F.when(played >= FORM_MIN_MATCHES, F.aggregate("standing.results", F.lit(0), lambda a, b: a + b) / played)
    standing = standing.select("player_id", F.col("day").alias("date"), "standing.rank", F.coalesce(form, F.lit(NEUTRAL_RATE)).alias("form"))
    keys = ["player_id", "surface", "day"]
    dates = asked.select("player_id", "surface", F.col("date").alias("day")).distinct()
    timeline = surfaces.join(dates.withColumn("asked", F.lit(True)), keys, "full")
    before = Window.partitionBy("player_id", "surface").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    rate = F.when(F.sum("matches").over(before) >= SURFACE_MIN_MATCHES, F.sum("wins").over(before) / F.sum("matches").over(before))
    rates = timeline.withColumn("surface_wr", F.coalesce(rate, F.lit(NEUTRAL_RATE))).where("asked")
    rates = rates.select("player_id", "surface", F.col("day").alias("date"), "surface_wr")
    return asked.join(standing, ["player_id", "date"]).join(rates, ["player_id", "surface", "date"])


def fixture_features(fixtures: DataFrame, links: DataFrame, deliveries: DataFrame, times: DataFrame) -> DataFrame:
    """The upset model's inputs for fixtures with a main surface, a real date and two known players with a history."""
    games = fixtures.where(F.col("surface").isin(*MAIN_SURFACES)).select("fixture_id", "surface", "tourney_level", match_date("match_date").alias("date"))
    sides = games.where("date IS NOT NULL").join(links.where("player_id IS NOT NULL").select(*SIDE, "player_id"), "fixture_id")
    sides = materialize(sides)
    rows = ranked_player_rows(deliveries).join(times.where("started_at IS NOT NULL"), "match_id")
    rows = materialize(rows.select("player_id", "match_id", "surface", "rank", "won", "started_at", F.col("started_at").cast("date").alias("day")))
    known = sides.join(standing_before(sides.select("player_id", "surface", "date").distinct(), rows), ["player_id", "surface", "date"])
    own = F.struct("rank", "side", "player_id", "surface_wr", "form")
    games = known.groupBy("fixture_id", "date", "surface", "tourney_level").agg(F.array_sort(F.collect_list(own)).alias("players"))
    games = games.where("size(players) = 2 AND players[0].player_id != players[1].player_id")
    values = [F.col("players")[i][c].alias(f"{name}_{out}") for i, name in enumerate(("fav", "dog"))
              for c, out in (("player_id", "id"), ("rank", "rank"), ("surface_wr", "surface_wr"), ("form", "form"))]
    return with_comparisons(games.select("fixture_id", "date", "surface", "tourney_level", *values))


def fixture_forecast(fixtures: DataFrame, deliveries: DataFrame, times: DataFrame, bios: DataFrame) -> DataFrame:
    """Upset probability of each announced match from the logistic model of the training seasons.

    The fixtures are encoded and scaled together with the known matches, as rows without a
    result. Where the training seasons hold only upsets or none, there is no model and the
    probability is null.
    """
    links = fixture_player_links(fixtures, bios, deliveries)
    deliveries = latest_matches(deliveries)
    asked = materialize(fixture_features(fixtures, links, deliveries, times))
    known = materialize(upset_features(deliveries))
    rows = known.unionByName(asked.select(F.col("fixture_id").alias("match_id"), *[c for c in asked.columns if c in known.columns]), allowMissingColumns=True)
    inputs = scaled_inputs(rows)
    if inputs.train.select("upset").distinct().count() < 2:
        return asked.withColumn("upset_probability", F.lit(None).cast("double")).select(*FORECAST_COLUMNS)
    scored = score(LOGISTIC, fit(LOGISTIC, inputs.train), inputs.test.where("upset IS NULL"))
    scored = scored.select(F.col("match_id").alias("fixture_id"), F.col("probability").alias("upset_probability"))
    return asked.join(scored, "fixture_id").select(*FORECAST_COLUMNS)


def run_fixture_player_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return fixture_player_links(*(read_table(spark, data_dir, name) for name in (FIXTURES, PLAYER_BIOS)), read_match_results(spark, data_dir))


def run_fixture_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    fixtures, times, bios = (read_table(spark, data_dir, name) for name in (FIXTURES, MATCH_TIMES, PLAYER_BIOS))
    return fixture_forecast(fixtures, read_match_results(spark, data_dir), times, bios)
