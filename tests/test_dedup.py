"""Only matches that were delivered again are moved to find their latest delivery."""

from pyspark.sql import functions as F

from matchstats.operators.dedup import latest_deliveries


def test_rows_delivered_once_stay_in_place(spark):
    rows = spark.range(0, 400, 1, 4).select(
        F.when(F.col("id") % 100 == 7, 7).otherwise(F.col("id")).alias("match_id"), F.col("id").alias("loaded_at")
    )
    rows = rows.withColumn("home", F.floor(F.col("loaded_at") / 100))
    found = latest_deliveries(rows).withColumn("at", F.spark_partition_id()).collect()
    assert sorted(r.match_id for r in found) == [k for k in range(400) if k % 100 != 7 or k == 7]
    assert [r.loaded_at for r in found if r.match_id == 7] == [307]
    assert len({(r.at, r.home) for r in found if r.match_id != 7}) == len({r.at for r in found if r.match_id != 7}) == 4
