"""Delivered-file reading, validation and the curated latest-row table."""

import os
import tempfile

import pytest
from matchstats.sources.season_files import first_available, ingest_season_files, read_season_files

# Made-up rows for the test: column layouts differ per file, one file lacks
# minutes and adds an unknown column, ranks are written as decimals.
SEASON_CSV = (
    "match_id,tourney_id,surface,tourney_date,winner_id,loser_id,winner_rank,loser_rank,minutes,loaded_at\n"
    "1,2023-0001,Hard,20230102,10,11,12,40,95,2023-01-03T10:00:00.000000\n"
    "2,2023-0001,Clay ,20230230,10,12,,7,,2023-01-03T10:00:00.000000\n"
)
AMENDED_CSV = (
    "loaded_at,loser_rank,winner_rank,loser_id,winner_id,tourney_date,surface,tourney_id,match_id,note\n"
    "2023-06-01T08:00:00.000000,3.0,12.0,13,11,20230109,grass,2023-0002,3,late\n"
)


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_read_aligns_columns_by_name(spark, scratch_dir):
    a = _write(scratch_dir, "season.csv", SEASON_CSV)
    b = _write(scratch_dir, "amended.csv", AMENDED_CSV)
    rows = {r["match_id"]: r for r in read_season_files(spark, [a, b]).collect()}
    assert set(rows) == {1, 2, 3}
    assert rows[1]["winner_rank"] == 12 and rows[1]["minutes"] == 95
    assert rows[2]["surface"] == "Clay " and rows[2]["winner_rank"] is None
    assert rows[3]["winner_rank"] == 12 and rows[3]["loser_rank"] == 3
    assert rows[3]["minutes"] is None and rows[3]["surface"] == "grass"
    assert rows[3]["tourney_name"] is None


def test_ingest_writes_by_season_and_parses_dates(spark, scratch_dir):
    a = _write(scratch_dir, "season.csv", SEASON_CSV)
    out = os.path.join(scratch_dir, "table")
    got = {r["match_id"]: r for r in ingest_season_files(spark, [a], out).collect()}
    assert got[1]["season"] == 2023 and str(got[1]["match_date"]) == "2023-01-02"
    assert got[2]["match_date"] is None and got[2]["season"] is None
    assert any(name.startswith("season=") for name in os.listdir(out))


def test_missing_and_empty_files(spark, scratch_dir):
    a = _write(scratch_dir, "season.csv", SEASON_CSV)
    empty = _write(scratch_dir, "empty.csv", "")
    missing = os.path.join(scratch_dir, "missing.csv")
    assert read_season_files(spark, [missing, empty, a]).count() == 2
    with pytest.raises(FileNotFoundError):
        read_season_files(spark, [])
    with pytest.raises(FileNotFoundError):
        read_season_files(spark, [missing, empty])


def test_first_available_falls_back(spark, scratch_dir):
    a = _write(scratch_dir, "season.csv", SEASON_CSV)
    combined = os.path.join(scratch_dir, "combined.csv")
    assert first_available(spark, [[combined], [a]]) == [a]
    with pytest.raises(FileNotFoundError):
        first_available(spark, [[combined]])
