"""How winning changes as the same player ages.

Comparing age groups mixes two things: players change with age, and only strong players
have long careers. A least-squares fit with a level of its own for every player separates
them. The players' levels are never solved for: taking each player's means out leaves a
system of two unknowns, whose coefficients are sums over players.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchstats.functions.columns import ratio
from matchstats.plans.matches import aged_player_rows
from matchstats.sources.tables import read_match_results

CENTRE_AGE = 25
SINGULAR = 1e-10
"""Age and its square count as dependent if this share or less of their product remains as determinant."""


def _centred_products(n: Column, sums: dict[str, Column]) -> list[Column]:
    """Sums of products of (x, x²) with each other and with y, taken about the group's means."""
    pairs = {"xx": ("x", "x"), "xq": ("x", "q"), "qq": ("q", "q"), "xy": ("x", "y"), "qy": ("q", "y")}
    return [(sums[name] - sums[a] * sums[b] / n).alias(f"_{name}") for name, (a, b) in pairs.items()]


def _solve(prefix: str, linear: str, quadratic: str, peak: str) -> list[Column]:
    xx, xq, qq, xy, qy = (F.col(f"{prefix}_{name}") for name in ("xx", "xq", "qq", "xy", "qy"))
    determinant = xx * qq - xq * xq
    solvable = determinant > SINGULAR * xx * qq
    b = F.when(solvable, ratio(xy * qq - qy * xq, determinant))
    c = F.when(solvable, ratio(qy * xx - xy * xq, determinant))
    return [b.alias(linear), c.alias(quadratic), F.when(c < 0, CENTRE_AGE - ratio(b, 2 * c)).alias(peak)]


def age_effect_within_players(deliveries: DataFrame) -> DataFrame:
    """Per main surface the quadratic effect of age on winning, within players and over all rows together.

    Effects are null where more than one curve fits equally well, for example when no player
    was seen at three different ages.
    """
    rows = aged_player_rows(deliveries, main_only=True).where(~F.isnan("age") & (F.abs("age") != float("inf")))
    x, y = F.col("age") - CENTRE_AGE, F.col("won").cast("double")
    powers = {"x": x, "q": x * x, "y": y, "xx": x * x, "xq": x * x * x, "qq": x * x * x * x, "xy": x * y, "qy": x * x * y}
    players = rows.groupBy("surface", "player_id").agg(F.count(F.lit(1)).alias("n"), *[F.sum(v).alias(k) for k, v in powers.items()])
    own = {name: F.col(name) for name in powers}
    players = players.select("surface", "player_id", "n", *powers, *_centred_products(F.col("n"), own))
    n = F.sum("n")
    totals = players.groupBy("surface").agg(
        n.alias("n_rows"),
        F.count(F.lit(1)).alias("n_players"),
        *[F.sum(f"_{name}").alias(f"within_{name}") for name in ("xx", "xq", "qq", "xy", "qy")],
        *[c.alias(f"pooled_{name}") for name, c in zip(("xx", "xq", "qq", "xy", "qy"), _centred_products(n, {k: F.sum(k) for k in powers}))],
    )
    return totals.select(
        "surface", "n_rows", "n_players",
        *_solve("within", "linear", "quadratic", "peak_age"),
        *_solve("pooled", "pooled_linear", "pooled_quadratic", "pooled_peak_age"),
    )


def run_age_effect_within_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return age_effect_within_players(read_match_results(spark, data_dir))
