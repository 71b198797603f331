"""Two-level chunk offsets equal sums over earlier chunks computed by brute force."""

import random

from matchstats.operators.chunks import earlier_totals


def _totals(spark):
    rnd = random.Random(3)
    data = []
    # A busy key with many chunks and sub-chunks, a key with one chunk, a key with one row.
    for key, chunks in (("busy", 30), ("one_chunk", 1), ("tiny", 1)):
        for c in range(chunks):
            for sub in range(1 if key == "tiny" else rnd.randint(1, 6)):
                data.append((key, c * 10, sub, rnd.randint(0, 9), rnd.randint(1, 5)))
    return data, spark.createDataFrame(data, "k string, day int, sub long, won long, rows long")


def _brute(data):
    out = {}
    for k, day, sub, _, _ in data:
        earlier = [r for r in data if r[0] == k and (r[1], r[2]) < (day, sub)]
        total = [r for r in data if r[0] == k]
        out[(k, day, sub)] = (
            sum(r[3] for r in earlier),
            sum(r[4] for r in earlier),
            sum(r[3] for r in total),
        )
    return out


def test_two_level_offsets_and_key_totals(spark):
    data, totals = _totals(spark)
    got = earlier_totals(totals, ["k"], "day", "sub", ["won", "rows"], key_totals=True).collect()
    want = _brute(data)
    assert len(got) == len(want)
    for r in got:
        assert (r["_before_won"], r["_before_rows"], r["_total_won"]) == want[(r["k"], r["day"], r["sub"])]


def test_one_level_offsets(spark):
    data, totals = _totals(spark)
    per_day = totals.where("sub = 0").drop("sub")
    got = earlier_totals(per_day, ["k"], "day", None, ["won"]).collect()
    day_rows = [r for r in data if r[2] == 0]
    for r in got:
        want = sum(x[3] for x in day_rows if x[0] == r["k"] and x[1] < r["day"])
        assert r["_before_won"] == want
    assert len(got) == len(day_rows)
