"""Linking announced names and forecasting announced matches, against plain searches."""

from collections import defaultdict

import numpy as np
import pytest

from matchstats.operators.near_names import near_names, plain_name
from matchstats.plans.features import ranked_player_rows
from matchstats.plans.fixtures import fixture_features, fixture_forecast, fixture_player_links
from matchstats.sources.tables import read_table


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


@pytest.fixture(scope="module")
def tables(spark, odd_dir):
    return [read_table(spark, odd_dir, name) for name in ("fixtures", "player_bios", "match_results", "match_times")]


@pytest.fixture(scope="module")
def links(tables):
    return fixture_player_links(*tables[:3]).cache()


def test_near_names_match_a_plain_search(spark):
    rng = np.random.default_rng(3)
    words = ["", "a", "ab", *("".join(rng.choice(list("abc "), n)) for n in rng.integers(0, 9, 120))]
    left, right = (spark.createDataFrame([(w,) for w in half] + [(None,)], "name string") for half in (words[::2], words[1::2]))
    want = {(a, b, edits(a, b)) for a in words[::2] for b in words[1::2] if edits(a, b) <= 2}
    assert {tuple(r) for r in near_names(left, right).collect()} == want


def test_forms_of_names_are_not_broadcast(spark):
    names = spark.createDataFrame([("anna",), ("ana",)], "name string")
    pairs = near_names(names, names)
    assert pairs.count() == 4
    assert "BroadcastHashJoin" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_links_match_a_plain_search(tables, links):
    fixtures, bios, results = (t.toPandas() for t in (*tables[:2], tables[2].select("winner_id", "winner_name", "loser_id", "loser_name").distinct()))
    names, players = defaultdict(set), {}
    for p in bios.itertuples():
        players[p.player_id] = p.ioc, None if np.isnan(p.dob) else p.dob // 10_000
        if p.name_first and p.name_last:
            names[p.player_id].add(plain_name(f"{p.name_first} {p.name_last}"))
    for m in results.itertuples():
        names[m.winner_id].add(plain_name(m.winner_name))
        names[m.loser_id].add(plain_name(m.loser_name))
    found = {(r.fixture_id, r.side): (r.printed_name, r.status, r.player_id, r.edits) for r in links.collect()}
    assert len(found) == 2 * len(fixtures)
    nearest = {}
    for f in fixtures.head(150).to_dict("records"):
        for side in "ab":
            printed, ioc, born = (f[f"player_{side}_{c}"] for c in ("name", "ioc", "born"))
            best = defaultdict(set)
            if printed:
                plain = plain_name(printed)
                if plain not in nearest:
                    nearest[plain] = {p: min(edits(plain, n) for n in names[p]) for p in players if names[p]}
                for p, d in nearest[plain].items():
                    own_ioc, own_born = players[p]
                    if d <= 2 and (not ioc or not own_ioc or ioc == own_ioc) and (born != born or own_born is None or born == own_born):
                        best[d].add(p)
            least = min(best, default=None)
            status = "unknown" if not best else "linked" if len(best[least]) == 1 else "ambiguous"
            linked = (min(best[least]), least) if status == "linked" else (None, None)
            assert found[f["fixture_id"], side] == (printed, status, *linked)


def test_history_stands_as_before_the_match(tables, links):
    fixtures, _, deliveries, times = tables
    started = {r.match_id: r.started_at for r in times.collect() if r.started_at}
    careers = defaultdict(list)
    for r in ranked_player_rows(deliveries).collect():
        if r.match_id in started:
            careers[r.player_id].append((started[r.match_id], r.match_id, r.surface, r.rank, r.won))
    found = fixture_features(fixtures, links, deliveries, times).collect()
    assert len(found) > 50
    for r in found:
        for who in ("fav", "dog"):
            before = [m for m in sorted(careers[r[f"{who}_id"]]) if m[0].date() < r.date]
            recent, own = [m[4] for m in before[-10:]], [m[4] for m in before if m[2] == r.surface]
            assert r[f"{who}_rank"] == before[-1][3]
            assert r[f"{who}_form"] == pytest.approx(np.mean(recent) if len(recent) >= 3 else 0.5)
            assert r[f"{who}_surface_wr"] == pytest.approx(np.mean(own) if len(own) >= 5 else 0.5)
        assert r.fav_rank <= r.dog_rank


def test_forecast_covers_the_fixtures(tables, links):
    fixtures, bios, deliveries, times = tables
    forecast = fixture_forecast(fixtures, deliveries, times, bios).toPandas()
    assert set(forecast["fixture_id"]) == {r.fixture_id for r in fixture_features(fixtures, links, deliveries, times).collect()}
    assert forecast["upset_probability"].between(0, 1).all()
    assert np.corrcoef(forecast["upset_probability"], np.log(forecast["dog_rank"] / forecast["fav_rank"]))[0, 1] < -0.5
