"""Deduplicating once for a multi-result job gives the same results as deduplicating per result."""

import pytest

from matchstats.plans import age, careers, dependency, features
from matchstats.plans.matches import LATEST_MARK, distinct_matches, latest_matches
from matchstats.sources.tables import read_match_results

ANALYSES = {
    "sdi_profile": dependency.sdi_profile,
    "yearly_sdi": dependency.yearly_sdi,
    "win_rate_by_age": age.win_rate_by_age,
    "peak_age": age.peak_age,
    "zero_filled_spread": age.zero_filled_spread,
    "cohort_surface_record": age.cohort_surface_record,
    "participant_age_by_year": age.participant_age_by_year,
    "specialization_by_age": age.specialization_by_age,
    "career_half_improvement": careers.career_half_improvement,
    "preference_development": careers.preference_development,
    "gated_spread": careers.gated_spread,
    "grand_slam_record": careers.grand_slam_record,
    "player_trajectory": careers.player_trajectory,
    "player_display_name": careers.player_display_name,
    "upset_features": features.upset_features,
}


@pytest.fixture(scope="module")
def both(spark, odd_dir):
    deliveries = read_match_results(spark, odd_dir)
    return deliveries, latest_matches(deliveries)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_latest_rows_are_one_per_match_and_pass_through(both):
    deliveries, latest = both
    assert LATEST_MARK in latest.columns
    assert latest.count() == latest.select("match_id").distinct().count() == deliveries.select("match_id").distinct().count()
    passed = distinct_matches(latest)
    assert LATEST_MARK not in passed.columns
    assert "Exchange" not in passed._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(ANALYSES))
def test_same_results_from_latest_matches(both, name):
    deliveries, latest = both
    run = ANALYSES[name]
    assert _rows(run(latest)) == _rows(run(deliveries))


def test_job_writers_export_their_tables(spark, small_dir, scratch_dir):
    deliveries = read_match_results(spark, small_dir)
    tables = dependency.surface_specialism_report(spark, small_dir, f"{scratch_dir}/sdi")
    exported = spark.read.option("header", True).option("inferSchema", True).csv(f"{scratch_dir}/sdi/player_profile")
    assert exported.columns == dependency.PROFILE_COLUMNS
    assert exported.count() == dependency.sdi_profile(deliveries).count()
    top = spark.read.option("header", True).csv(f"{scratch_dir}/sdi/top_sdi_specialists")
    assert top.count() == tables["top_sdi_specialists"].count()
    age_tables = age.age_performance_report(spark, small_dir, f"{scratch_dir}/age")
    widest = spark.read.option("header", True).option("inferSchema", True).csv(f"{scratch_dir}/age/widest_spread")
    want = age.widest_spread(age.zero_filled_spread(deliveries))
    assert sorted(r["player_id"] for r in widest.collect()) == sorted(r["player_id"] for r in want.collect())
    assert set(age_tables) == {"surface_spread", "widest_spread", "narrowest_spread", "win_rate_by_age", "peak_age"}
