"""Published changes of surface records: at once, as a stream with a restart, and in SQL."""

from pyspark.sql import functions as F

from matchstats.plans.careers import wins_losses_by_surface
from matchstats.sources.tables import read_match_results, read_table
from matchstats.streaming.record_changes import (
    SURFACE_RECORD_CHANGES_SQL,
    match_events,
    stream_record_changes,
    surface_record_changes,
)
from tests.helpers import assert_matches_sql


def test_changes_at_once_match_sql(spark, odd_dir):
    events = match_events(read_match_results(spark, odd_dir), read_table(spark, odd_dir, "result_corrections"))
    assert_matches_sql(surface_record_changes(events), odd_dir, SURFACE_RECORD_CHANGES_SQL)


def test_without_corrections_changes_add_up_to_the_records(spark, small_dir):
    deliveries, corrections = read_match_results(spark, small_dir), read_table(spark, small_dir, "result_corrections")
    sums = surface_record_changes(match_events(deliveries, corrections.limit(0))).groupBy("player_id", "surface")
    found = sums.agg(F.sum("wins_change"), F.sum("losses_change")).collect()
    assert {tuple(r) for r in found} == {tuple(r) for r in wins_losses_by_surface(deliveries).collect()}


def test_stream_gives_the_same_in_any_order(spark, small_dir, scratch_dir):
    """Corrections run ahead of the deliveries in the first sitting, and each sitting has several batches."""
    corrections = read_table(spark, small_dir, "result_corrections")
    named = corrections.select("match_id").union(read_match_results(spark, small_dir).select("match_id").limit(300)).distinct()
    deliveries = read_match_results(spark, small_dir).join(named, "match_id", "left_semi")
    folders = f"{scratch_dir}/deliveries", f"{scratch_dir}/corrections"
    early = F.col("loaded_at") < "2022-06-01"
    deliveries.where(early).repartition(2).write.parquet(folders[0])
    corrections.repartition(3).write.parquet(folders[1])
    stream_record_changes(spark, *folders, f"{scratch_dir}/changes")
    deliveries.where(~early).repartition(2).write.mode("append").parquet(folders[0])
    found = stream_record_changes(spark, *folders, f"{scratch_dir}/changes")
    want = surface_record_changes(match_events(deliveries, corrections))
    columns = want.columns
    assert sorted(map(tuple, found.select(*columns).collect())) == sorted(map(tuple, want.collect()))
