"""When a player's results on a surface changed most.

Careers need not turn at half-time. Every row of a player on a surface is tried as the start
of a later part; running totals along the career give both parts' wins and matches, so each
split's error is known from its own row and no career is held in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchstats import MAIN_SURFACES
from matchstats.operators.career import chunk_key
from matchstats.operators.chunks import ID_BLOCK
from matchstats.operators.sequence import running_totals
from matchstats.plans.careers import _POSITIONED_CTE, positioned_rows
from matchstats.sources.storage import materialize
from matchstats.sources.tables import read_match_results

MIN_CAREER_ROWS = 100
MIN_PART_ROWS = 5
SAME_ERROR = 1e-9
"""Splits whose errors differ by no more than this count as equally good; the earliest is taken."""


def career_change_points(deliveries: DataFrame, min_rows: int = MIN_CAREER_ROWS, min_part: int = MIN_PART_ROWS) -> DataFrame:
    """Per active player and main surface the split into two parts with the most even results inside each."""
    rows = positioned_rows(deliveries, min_rows).where(F.col("surface").isin(*MAIN_SURFACES))
    rows = materialize(rows.select("player_id", "surface", "match_id", chunk_key().alias("date_key"), "position", "won"))
    keys = ["player_id", "surface"]
    totals = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), F.sum("won").alias("wins"))
    splits = running_totals(rows, keys, "date_key", "match_id", ["won"], block=ID_BLOCK).join(totals, keys)
    splits = splits.select(
        *keys, "match_id", "position",
        F.col("prev_rows").alias("matches_before"), (F.col("rows") - F.col("prev_rows")).alias("matches_after"),
        F.col("prev_won").alias("_won_before"), (F.col("wins") - F.col("prev_won")).alias("_won_after"),
    ).where((F.col("matches_before") >= min_part) & (F.col("matches_after") >= min_part))
    rates = {f"win_rate_{part}": F.col(f"_won_{part}") / F.col(f"matches_{part}") for part in ("before", "after")}
    splits = splits.withColumns(rates)
    error = sum(F.col(f"_won_{part}") * (1 - F.col(f"win_rate_{part}")) for part in ("before", "after"))
    splits = materialize(splits.withColumn("_error", error))
    least = splits.groupBy(*keys).agg(F.min("_error").alias("_least"))
    near = splits.join(least, keys).where(F.col("_error") <= F.col("_least") + SAME_ERROR)
    columns = ["match_id", "matches_before", "matches_after", "win_rate_before", "win_rate_after"]
    found = near.groupBy(*keys).agg(F.min_by(F.struct(*columns), "position").alias("_split"))
    return found.select(*keys, "_split.*", (F.col("_split.win_rate_after") - F.col("_split.win_rate_before")).alias("change"))


def run_career_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return career_change_points(read_match_results(spark, data_dir))


CAREER_CHANGE_POINTS_SQL = f"""
WITH {_POSITIONED_CTE},
own AS (SELECT player_id, surface, match_id, won, position FROM active WHERE surface IN ('Hard', 'Clay', 'Grass')),
splits AS (SELECT a.player_id, a.surface, a.match_id, a.position, count(*) FILTER (WHERE b.position < a.position) AS n1,
                  count(*) FILTER (WHERE b.position >= a.position) AS n2, var_pop(b.won) FILTER (WHERE b.position < a.position) AS v1,
                  var_pop(b.won) FILTER (WHERE b.position >= a.position) AS v2, avg(b.won) FILTER (WHERE b.position < a.position) AS r1,
                  avg(b.won) FILTER (WHERE b.position >= a.position) AS r2
           FROM own a JOIN own b ON a.player_id = b.player_id AND a.surface = b.surface GROUP BY ALL),
valid AS (SELECT *, n1 * v1 + n2 * v2 AS error, min(n1 * v1 + n2 * v2) OVER (PARTITION BY player_id, surface) AS least
          FROM splits WHERE n1 >= 5 AND n2 >= 5)
SELECT player_id, surface, match_id, n1 AS matches_before, n2 AS matches_after, r1 AS win_rate_before, r2 AS win_rate_after, r2 - r1 AS change
FROM valid WHERE error <= least + 1e-9 QUALIFY row_number() OVER (PARTITION BY player_id, surface ORDER BY position) = 1
"""
