"""Every list of a player's report equals the study result it stands for."""

import pytest

from matchstats.functions.columns import AGE_BRACKETS, last_name, name_heading, name_slug
from matchstats.plans import careers
from matchstats.plans.player_reports import player_report
from matchstats.sources.tables import read_match_results

BRACKETS = [label for label, _ in AGE_BRACKETS]
ORDERS = {
    "surface_record": lambda e: e.surface,
    "age_record": lambda e: (BRACKETS.index(e.age_bracket), e.surface),
    "specialization": lambda e: BRACKETS.index(e.age_bracket),
    "best_surfaces": lambda e: BRACKETS.index(e.age_bracket),
    "seasons": lambda e: (e.season, e.surface),
    "changes": lambda e: (e.surface, e.season),
    "wins_losses": lambda e: e.surface,
    "majors": lambda e: e.surface or "",
}


@pytest.fixture(scope="module")
def report(spark, odd_dir):
    return {r.player_id: r for r in player_report(read_match_results(spark, odd_dir)).collect()}


def test_lists_equal_their_results(spark, odd_dir, report):
    deliveries = read_match_results(spark, odd_dir)
    results = {
        "surface_record": careers.player_surface_record(deliveries),
        "age_record": careers.player_age_record(deliveries),
        "specialization": careers.player_specialization_trend(deliveries),
        "best_surfaces": careers.career_surface_shifts(deliveries),
        "seasons": careers.player_trajectory(deliveries),
        "changes": careers.year_over_year_change(careers.player_trajectory(deliveries)),
        "wins_losses": careers.wins_losses_by_surface(deliveries),
        "majors": careers.grand_slam_record(deliveries),
    }
    for name, result in results.items():
        want = {player: [] for player in report}
        for r in result.collect():
            if r.player_id in want:
                want[r.player_id].append(r)
        for player, entries in want.items():
            found = report[player][name]
            fields = found[0].__fields__ if found else []
            assert [tuple(e) for e in found] == [tuple(e[f] for f in fields) for e in sorted(entries, key=ORDERS[name])], (name, player)


def test_summary_columns(spark, odd_dir, report):
    for r in careers.player_career_summary(read_match_results(spark, odd_dir)).collect():
        assert all(report[r.player_id][c] == r[c] for c in r.__fields__)


def test_name_forms(spark):
    names = [("Ann  van Lee ", "Lee", "ann__van_lee_", "ANN  VAN LEE "), ("Élan", "Élan", "élan", "ÉLAN"), (" ", None, "_", " "), ("", None, "", ""), (None,) * 4]
    df = spark.createDataFrame([(n[0],) for n in names], "player_name string").select("player_name", last_name(), name_slug(), name_heading())
    assert [tuple(r) for r in df.collect()] == names
