"""Equal-width histograms: broadcast and shuffled bounds agree, and counts match brute force."""

import random

from matchstats.operators.binning import equal_width_histogram


def test_histogram_modes_agree_with_brute_force(spark):
    rnd = random.Random(5)
    # One big group, a group with a single distinct value, nulls that must be ignored.
    data = [("big", rnd.uniform(0, 1)) for _ in range(500)] + [("flat", 2.0)] * 4 + [("big", None)]
    df = spark.createDataFrame(data, "g string, x double")
    broadcast = sorted(tuple(r) for r in equal_width_histogram(df, "x", 7, ["g"]).collect())
    shuffled = sorted(tuple(r) for r in equal_width_histogram(df, "x", 7, ["g"], few_groups=False).collect())
    assert broadcast == shuffled
    for g in ("big", "flat"):
        xs = [x for k, x in data if k == g and x is not None]
        rows = [r for r in broadcast if r[0] == g]
        assert [r[1] for r in rows] == list(range(1, 8))
        assert sum(r[4] for r in rows) == len(xs)
        for _, b, lower, upper, count in rows:
            inside = [x for x in xs if lower <= x < upper or (b == 7 and x == upper)]
            assert count == len(inside), (g, b)
