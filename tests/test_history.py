"""Form and surface record along careers of several seasons."""

from datetime import date

from matchstats.plans.features import with_history


def test_history_goes_on_over_seasons(spark):
    results = [1, 0, 1, 0, 0, 1, 1, 0, 1, 1, 1, 1, 1]
    rows = [(k, 7, date(2019 + k // 3, 1 + k % 3, 1), 2019 + k // 3, "Clay" if k % 4 == 3 else "Hard", won) for k, won in enumerate(results)]
    rows = spark.createDataFrame(rows, "match_id long, player_id long, date date, year int, surface string, won int")
    for r in with_history(rows).collect():
        k = r.match_id
        form = results[max(0, k - 10) : k]
        same = [won for i, won in enumerate(results[:k]) if (i % 4 == 3) == (k % 4 == 3)]
        assert r.form == (sum(form) / len(form) if len(form) >= 3 else None)
        assert r.surface_wr == (sum(same) / len(same) if len(same) >= 5 else 0.5)
