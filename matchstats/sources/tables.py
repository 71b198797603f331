"""Locations and schemas of the match tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MATCH_RESULTS = "match_results"
PLAYER_BIOS = "player_bios"
TOURNAMENTS = "tournaments"
DATA_FOLDER_FILES = "data_folder_files"
MATCH_TIMES = "match_times"
FIXTURES = "fixtures"
RESULT_CORRECTIONS = "result_corrections"

# Declared schema of a delivered season result file, in the order the match table keeps.
SEASON_FILE_DDL = (
    "match_id BIGINT, tourney_id STRING, tourney_name STRING, surface STRING, draw_size INT, "
    "tourney_level STRING, tourney_date INT, match_num INT, "
    "winner_id BIGINT, winner_seed INT, winner_entry STRING, winner_name STRING, winner_hand STRING, "
    "winner_ht INT, winner_ioc STRING, winner_age DOUBLE, "
    "loser_id BIGINT, loser_seed INT, loser_entry STRING, loser_name STRING, loser_hand STRING, "
    "loser_ht INT, loser_ioc STRING, loser_age DOUBLE, "
    "score STRING, best_of INT, round STRING, minutes INT, "
    "w_ace INT, w_df INT, w_svpt INT, w_1stIn INT, w_1stWon INT, w_2ndWon INT, w_SvGms INT, w_bpSaved INT, w_bpFaced INT, "
    "l_ace INT, l_df INT, l_svpt INT, l_1stIn INT, l_1stWon INT, l_2ndWon INT, l_SvGms INT, l_bpSaved INT, l_bpFaced INT, "
    "winner_rank INT, winner_rank_points INT, loser_rank INT, loser_rank_points INT, "
    "source_file STRING, loaded_at TIMESTAMP_NTZ"
)
_TYPES = {
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "DOUBLE": T.DoubleType(),
    "STRING": T.StringType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(),
}
SEASON_FILE_SCHEMA = T.StructType(
    [T.StructField(name, _TYPES[kind]) for name, kind in (f.split() for f in SEASON_FILE_DDL.split(", "))]
)


def table_path(data_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a named Parquet table from a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_match_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """All delivered match result rows, copies and re-sends included."""
    return read_table(spark, data_dir, MATCH_RESULTS)
