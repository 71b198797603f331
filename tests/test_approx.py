"""Sketch-based queries stay within their stated error; the exact median equals a brute-force one."""

import math
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchstats.functions.columns import match_date
from matchstats.operators.quantiles import exact_median
from matchstats.plans import age, dependency
from matchstats.plans.matches import distinct_matches
from matchstats.sources.tables import read_match_results


@pytest.mark.parametrize("folder", ["small_dir", "sf_dir", "odd_dir"])
def test_sdi_deciles_within_rank_error(spark, request, folder):
    profile = dependency.sdi_profile(read_match_results(spark, request.getfixturevalue(folder)))
    values = sorted(r[0] for r in profile.select("SDI").collect())
    got = dependency.approx_sdi_quantiles(profile).collect()
    n = len(values)
    if n == 0:
        assert got == []
        return
    assert [r.p for r in got] == pytest.approx([i / 10 for i in range(1, 10)])
    for r in got:
        target = math.ceil(Fraction(round(r.p * 10), 10) * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == r.sdi_q]
        assert ranks, r
        assert min(abs(k - target) for k in ranks) <= 0.01 * n, (r, target, ranks)


@pytest.mark.parametrize("folder", ["small_dir", "sf_dir", "odd_dir"])
def test_players_by_season_within_five_percent(spark, request, folder):
    deliveries = read_match_results(spark, request.getfixturevalue(folder))
    got = {(r.season, r.surface): (r.n_players, r.n_matches) for r in age.approx_players_by_season(deliveries).collect()}
    m = distinct_matches(deliveries).withColumn("season", F.year(match_date("tourney_date")))
    m = m.where(F.col("season").isNotNull() & F.col("surface").isNotNull())
    ids = m.select("season", "surface", "match_id", F.explode(F.array("winner_id", "loser_id")).alias("player_id"))
    exact = ids.groupBy("season", "surface").agg(
        F.countDistinct("player_id").alias("players"), F.countDistinct("match_id").alias("matches")
    )
    want = {(r.season, r.surface): (r.players, r.matches) for r in exact.collect()}
    assert got.keys() == want.keys()
    for key, (players, matches) in want.items():
        assert got[key][1] == matches, key
        assert abs(got[key][0] - players) <= 0.05 * players, (key, got[key][0], players)


@pytest.mark.parametrize("accuracy", [4, 100, 10000])
def test_exact_median_matches_numpy(spark, accuracy):
    rnd = random.Random(11)
    data = []
    # A busy group with many ties, groups of even and odd size, a one-value group and nulls.
    for g, n in (("busy", 2001), ("even", 10), ("odd", 7), ("one", 1)):
        for _ in range(n):
            data.append((g, float(rnd.randint(0, 40)) if g == "busy" else rnd.uniform(-5, 5)))
    data += [("odd", None), ("nulls_only", None)]
    df = spark.createDataFrame(data, "g string, x double")
    got = {r.g: r.median for r in exact_median(df, "x", ["g"], accuracy=accuracy).collect()}
    want = {}
    for g, x in data:
        if x is not None:
            want.setdefault(g, []).append(x)
    assert got.keys() == want.keys()
    for g, xs in want.items():
        assert got[g] == pytest.approx(float(np.median(xs)), abs=1e-12), g
    whole = exact_median(df, "x", accuracy=accuracy).first()["median"]
    assert whole == pytest.approx(float(np.median([x for _, x in data if x is not None])), abs=1e-12)
