"""Reading delivered season result files (CSV with a header) into the typed match table.

Delivered files do not all share one layout: columns may come in another order,
a column may be missing, unknown columns may be added, and whole-number values
may be written as decimals (``12.0``). Columns are therefore matched by the
names in each file's header: files are grouped by header, each group is read
with that header as an all-string schema, and every declared column is cast to
its type (missing ones become null, unknown ones are dropped). The groups are
then unioned, so the files are still read by one distributed scan per layout.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchstats.functions.columns import match_date
from matchstats.sources.tables import SEASON_FILE_SCHEMA


def file_header(spark: SparkSession, path: str) -> tuple[str, ...]:
    """Column names in the header of a delivered file (only its first line is read).

    Empty for a path that does not exist or holds no header.
    """
    try:
        return tuple(spark.read.option("header", True).option("inferSchema", False).csv(path).columns)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return ()
        raise


def first_available(spark: SparkSession, candidates: Sequence[Sequence[str]]) -> list[str]:
    """The usable paths of the first candidate group that has any.

    Candidates are tried in order, e.g. a combined file, then a sample, then the
    season files; missing and empty paths are skipped. Raises
    ``FileNotFoundError`` when no group has a usable path.
    """
    for group in candidates:
        usable = [p for p in group if file_header(spark, p)]
        if usable:
            return usable
    raise FileNotFoundError("none of the candidate result files exists")


def _typed(c: str, kind: T.DataType) -> Column:
    raw = F.col(f"`{c}`")
    if isinstance(kind, (T.IntegerType, T.LongType)):
        return raw.try_cast("decimal(38,6)").cast(kind).alias(c)
    if isinstance(kind, T.StringType):
        return raw.alias(c)
    return raw.try_cast(kind).alias(c)


def read_season_files(spark: SparkSession, paths: Sequence[str], schema: T.StructType = SEASON_FILE_SCHEMA) -> DataFrame:
    """All rows of the delivered files, typed and in the declared column order.

    Missing and empty files are skipped and duplicate rows are kept. Raises
    ``FileNotFoundError`` when no usable file remains.
    """
    by_header: dict[tuple[str, ...], list[str]] = {}
    for p in paths:
        header = file_header(spark, p)
        if header:
            by_header.setdefault(header, []).append(p)
    if not by_header:
        raise FileNotFoundError("no delivered result file to read")
    parts = []
    for header, group in by_header.items():
        as_text = T.StructType([T.StructField(c, T.StringType()) for c in header])
        raw = (
            spark.read.option("header", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .schema(as_text)
            .csv(group)
        )
        present = set(header)
        parts.append(
            raw.select(
                *[
                    _typed(f.name, f.dataType) if f.name in present else F.lit(None).cast(f.dataType).alias(f.name)
                    for f in schema.fields
                ]
            )
        )
    return reduce(lambda a, b: a.unionByName(b), parts)


def with_match_date(rows: DataFrame) -> DataFrame:
    """Add ``match_date`` (null unless a real yyyyMMdd day) and its year as ``season``."""
    return rows.withColumn("match_date", match_date("tourney_date")).withColumn("season", F.year("match_date"))


def ingest_season_files(spark: SparkSession, paths: Sequence[str], out_dir: str) -> DataFrame:
    """Read delivered files, add the parsed date, write one table partitioned by season, read it back.

    Rows are sorted by season inside each task before writing, so each task
    keeps one open file at a time without moving a whole season to one task.
    """
    typed = with_match_date(read_season_files(spark, paths))
    typed.sortWithinPartitions("season").write.mode("overwrite").partitionBy("season").parquet(out_dir)
    back = spark.read.parquet(out_dir)
    return back.select(*[f.name for f in SEASON_FILE_SCHEMA.fields], "match_date", F.col("season").cast("int"))
