"""The age effect against a direct solution with one column per player."""

import numpy as np
import pytest

from matchstats.plans.ageing import age_effect_within_players
from matchstats.plans.matches import player_match_records
from matchstats.sources.tables import read_match_results


def direct(rows):
    x, won = rows["age"].to_numpy() - 25, rows["won"].to_numpy()
    own = (rows["player_id"].to_numpy()[:, None] == rows["player_id"].unique()[None, :]).astype(float)
    curves = np.column_stack((x, x * x))
    return [np.linalg.lstsq(np.column_stack((curves, level)), won, rcond=None)[0][:2] for level in (own, np.ones((len(x), 1)))]


def test_matches_a_direct_solution(spark, small_dir):
    deliveries = read_match_results(spark, small_dir)
    rows = player_match_records(deliveries).where("age IS NOT NULL").toPandas()
    found = age_effect_within_players(deliveries).collect()
    assert {r.surface for r in found} == {"Hard", "Clay", "Grass"}
    for r in found:
        own = rows[rows["surface"] == r.surface]
        (b, c), (pooled_b, pooled_c) = direct(own)
        assert (r.n_rows, r.n_players) == (len(own), own["player_id"].nunique())
        assert (r.linear, r.quadratic, r.pooled_linear, r.pooled_quadratic) == pytest.approx((b, c, pooled_b, pooled_c), rel=1e-6)
        assert r.peak_age == (pytest.approx(25 - b / (2 * c), rel=1e-6) if c < 0 else None)


def test_no_curve_where_several_fit(spark, small_dir):
    some = read_match_results(spark, small_dir).where("surface = 'Hard' AND winner_age IS NOT NULL AND loser_age IS NOT NULL").limit(1)
    row = age_effect_within_players(some).first()
    assert row.n_rows == 2 and (row.linear, row.quadratic, row.peak_age, row.pooled_linear) == (None,) * 4
    assert age_effect_within_players(some.limit(0)).count() == 0
