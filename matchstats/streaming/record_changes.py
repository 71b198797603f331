"""What each day's deliveries and official corrections changed in the players' surface records.

A match may be delivered again and corrected later, so a published total can move in either
direction. Each match is followed on its own: its events decide, day by day, who is
credited with a win and a loss on which surface. When new events of a match arrive, the
changes they cause are published, and changes that they make wrong are taken back. No other
match and no career is looked at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchstats.sources.storage import materialize
from matchstats.sources.tables import SEASON_FILE_SCHEMA
from matchstats.streaming.deliveries import run_available

CORRECTION_SCHEMA = (
    "correction_id BIGINT, match_id BIGINT, winner_id BIGINT, loser_id BIGINT, surface STRING, withdrawn BOOLEAN, corrected_at TIMESTAMP_NTZ"
)
CHANGE_KEYS = ["change_date", "player_id", "surface"]
CHANGES = ["wins_change", "losses_change"]
CHANGE_SCHEMA = "change_date DATE, player_id BIGINT, surface STRING, wins_change BIGINT, losses_change BIGINT"
EVENT_SCHEMA = (
    "match_id BIGINT, correction_id BIGINT, at TIMESTAMP_NTZ, winner_id BIGINT, loser_id BIGINT, surface STRING, withdrawn BOOLEAN"
)
RESULT = ("winner_id", "loser_id", "surface", "withdrawn")


def match_events(deliveries: DataFrame, corrections: DataFrame) -> DataFrame:
    """Deliveries and corrections of results as rows of one kind; a delivery has no correction_id."""
    delivered = deliveries.select(
        "match_id", F.lit(None).cast("long").alias("correction_id"), F.col("loaded_at").alias("at"), *RESULT[:3], F.lit(False).alias("withdrawn")
    )
    return delivered.unionByName(corrections.select("match_id", "correction_id", F.col("corrected_at").alias("at"), *RESULT))


def surface_record_changes(events: DataFrame) -> DataFrame:
    """Changes of wins and losses per (change_date, player_id, surface), computed from all events at once.

    At the end of a day the latest correction of a match counts, else its latest delivery; a
    withdrawn result and one without a surface count for nobody.
    """
    result, corrected = F.struct(*RESULT), F.col("correction_id").isNotNull()
    days = events.groupBy("match_id", F.col("at").cast("date").alias("change_date")).agg(
        F.max_by(F.when(~corrected, result), F.when(~corrected, F.col("at"))).alias("delivery"),
        F.max_by(F.when(corrected, result), F.when(corrected, F.struct("at", "correction_id"))).alias("correction"),
    )
    order = Window.partitionBy("match_id").orderBy("change_date")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    now = F.coalesce(F.last("correction", True).over(so_far), F.last("delivery", True).over(so_far))
    days = days.withColumn("now", now).withColumn("before", F.lag("now").over(order))

    def credit(state: str, player: str, sign: int) -> F.Column:
        wins = sign if player == "winner_id" else 0
        return F.struct(
            F.col(f"{state}.{player}").alias("player_id"), F.col(f"{state}.surface").alias("surface"),
            F.col(f"{state}.withdrawn").alias("withdrawn"), F.lit(wins).alias("wins"), F.lit(sign - wins).alias("losses"),
        )

    credits = [credit(state, player, sign) for state, sign in (("now", 1), ("before", -1)) for player in RESULT[:2]]
    rows = days.select("change_date", F.inline(F.array(*credits))).where("surface IS NOT NULL AND NOT withdrawn")
    changes = rows.groupBy(*CHANGE_KEYS).agg(F.sum("wins").alias("wins_change"), F.sum("losses").alias("losses_change"))
    return changes.where("wins_change != 0 OR losses_change != 0")


def publish_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Log the batch's events, and publish by how much they change what their matches contributed before.

    Both go to a folder of the batch, which a repeated batch overwrites, and only earlier
    batches are looked at, so a batch counts once however often it runs.
    """
    spark = batch.sparkSession
    log = f"{out_dir}/events"
    batch.write.mode("overwrite").parquet(f"{log}/batch={batch_id}")
    events = spark.read.schema(f"{EVENT_SCHEMA}, batch BIGINT").parquet(log).where(F.col("batch") <= batch_id)
    new = F.col("batch") == batch_id
    events = materialize(events.join(events.where(new).select("match_id").distinct(), "match_id", "left_semi"))
    taken_back = [(-F.col(c)).alias(c) for c in CHANGES]
    changes = surface_record_changes(events).unionByName(surface_record_changes(events.where(~new)).select(*CHANGE_KEYS, *taken_back))
    summed(changes).write.mode("overwrite").parquet(f"{out_dir}/published/batch={batch_id}")


def summed(changes: DataFrame) -> DataFrame:
    sums = changes.groupBy(*CHANGE_KEYS).agg(*[F.sum(c).alias(c) for c in CHANGES])
    return sums.where("wins_change != 0 OR losses_change != 0")


def stream_record_changes(spark: SparkSession, deliveries_dir: str, corrections_dir: str, out_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Follow both landing folders until all files there are read, and return the changes published so far.

    Published rows, the matches' events and the files read lie under ``out_dir``. A job that is
    stopped continues from there, without losing or repeating a change. A day's change of a
    record is the sum of its published rows, whatever the batches were.
    """

    def landed(schema, folder):
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)

    events = match_events(landed(SEASON_FILE_SCHEMA, deliveries_dir), landed(CORRECTION_SCHEMA, corrections_dir))
    run_available(events, lambda batch, batch_id: publish_batch(batch, batch_id, out_dir), f"{out_dir}/progress")
    return summed(spark.read.schema(CHANGE_SCHEMA).parquet(f"{out_dir}/published"))


SURFACE_RECORD_CHANGES_SQL = """
WITH days AS (SELECT DISTINCT match_id, CAST(loaded_at AS DATE) AS day FROM match_results
              UNION SELECT match_id, CAST(corrected_at AS DATE) FROM result_corrections),
delivered AS (SELECT d.match_id, d.day, arg_max({'w': winner_id, 'l': loser_id, 's': surface, 'gone': false}, loaded_at) AS r
              FROM days d JOIN match_results m ON m.match_id = d.match_id AND CAST(m.loaded_at AS DATE) <= d.day GROUP BY ALL),
corrected AS (SELECT d.match_id, d.day, arg_max({'w': winner_id, 'l': loser_id, 's': surface, 'gone': withdrawn}, (corrected_at, correction_id)) AS r
              FROM days d JOIN result_corrections c ON c.match_id = d.match_id AND CAST(c.corrected_at AS DATE) <= d.day GROUP BY ALL),
states AS (SELECT match_id, day, coalesce(c.r, e.r) AS now FROM days LEFT JOIN delivered e USING (match_id, day) LEFT JOIN corrected c USING (match_id, day)),
moves AS (SELECT day, now AS r, 1 AS n FROM states
          UNION ALL SELECT day, lag(now) OVER (PARTITION BY match_id ORDER BY day), -1 FROM states),
credits AS (SELECT day, r.w AS player_id, r.s AS surface, n AS wins, 0 AS losses FROM moves WHERE NOT r.gone
            UNION ALL SELECT day, r.l, r.s, 0, n FROM moves WHERE NOT r.gone)
SELECT day AS change_date, player_id, surface, CAST(sum(wins) AS BIGINT) AS wins_change, CAST(sum(losses) AS BIGINT) AS losses_change
FROM credits WHERE surface IS NOT NULL GROUP BY ALL HAVING sum(wins) <> 0 OR sum(losses) <> 0
"""
