"""Study reports carry the same numbers as the standalone analyses."""

import pytest

from matchstats.plans import age, careers, reports
from matchstats.sources.tables import read_match_results


@pytest.fixture(scope="module")
def deliveries(spark, small_dir):
    return read_match_results(spark, small_dir)


def _section(report, name):
    return {(r["key"], r["metric"]): r["value"] for r in report.where(report.section == name).collect()}


def test_age_study_sections_match_queries(deliveries):
    report = reports.age_study(deliveries)
    sections = {r[0] for r in report.select("section").distinct().collect()}
    assert {"win_rate_by_age", "peak_age", "age_outcome_correlation", "player_trajectory"} <= sections
    got = _section(report, "peak_age")
    for r in age.peak_age(deliveries).collect():
        assert got[(f"surface={r['surface']}; peak_age={r['peak_age']}", "win_rate")] == pytest.approx(r["win_rate"])


def test_career_study_sections_match_queries(deliveries):
    report = reports.career_study(deliveries)
    got = _section(report, "best_surface_change_rate")
    want = careers.best_surface_change_rate(careers.preference_development(deliveries)).first()
    assert got[("", "n_players")] == want["n_players"]
    assert got[("", "n_changed")] == want["n_changed"]


def test_player_sections_cover_all_players_or_the_named_ones(deliveries):
    everyone = {r["player_id"]: r for r in careers.player_career_summary(deliveries).collect()}
    got = _section(reports.age_study(deliveries), "player_career_summary")
    assert len(got) == 5 * len(everyone)
    name = careers.most_active_players(deliveries, 1).first()["player_name"]
    named = _section(reports.age_study(deliveries, [name]), "player_career_summary")
    ids = {r["player_id"] for r in reports.drill_down_ids(deliveries, [name]).collect()}
    assert {k for k, _ in named} == {f"player_id={i}; player_name={everyone[i]['player_name']}" for i in ids}
    assert named.items() <= got.items()


def test_drill_down_by_name(deliveries):
    top = careers.most_active_players(deliveries, 1).first()
    ids = reports.drill_down_ids(deliveries, [top["player_name"]]).collect()
    assert top["player_id"] in {r["player_id"] for r in ids}
    assert reports.drill_down_ids(deliveries, ["No Such Player"]).count() == 0


def test_exported_profile_keeps_every_value(spark, scratch_dir):
    from matchstats.plans.dependency import PROFILE_COLUMNS, export_player_profile, read_player_profile

    # Made-up names with what delimited text can lose.
    names = [" Ann Lee ", 'Jo "Ace" Ray', "Díaz, Eva", "a\\b"]
    numbers = {c: (0.1 + 0.2 if c in ("SDI", "surface_advantage", "overall_win_rate") or c.startswith("win_rate") else 7) for c in PROFILE_COLUMNS}
    rows = [numbers | {"player_id": k, "player_name": name, "best_surface": "Clay", "SDI": k / 7} for k, name in enumerate(names)]
    profile = spark.createDataFrame([tuple(r[c] for c in PROFILE_COLUMNS) for r in rows], list(PROFILE_COLUMNS))
    export_player_profile(profile, f"{scratch_dir}/profile")
    found = read_player_profile(spark, f"{scratch_dir}/profile").collect()
    assert [tuple(r) for r in found] == [tuple(r[c] for c in PROFILE_COLUMNS) for r in reversed(rows)]
