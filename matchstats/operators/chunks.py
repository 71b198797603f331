"""Order-preserving chunks of a sequence and the totals of everything before each chunk.

Sequences such as a player's career are ordered by (date, id). Sorting a whole
sequence in one window would put every row of a very busy key in one task, so
the sequence is cut into chunks (a date) and sub-chunks (a fixed-width range of
ids inside the date); each row is then placed by the totals of the chunks
before it. Those totals are exclusive prefix sums computed in two levels, so no
window holds more than the sub-chunks of one date or the dates of one key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ID_BLOCK = 4096
"""Width of the id ranges that split one (key, date) chunk."""


def id_block(c: str, block: int = ID_BLOCK) -> Column:
    """Order-preserving block of a numeric id: ids ``k * block`` up to ``(k + 1) * block - 1`` share ``k``."""
    return F.floor(F.col(c) / F.lit(block))


def earlier_totals(
    totals: DataFrame,
    keys: Sequence[str],
    chunk: str,
    sub: str | None,
    columns: Sequence[str],
    key_totals: bool = False,
) -> DataFrame:
    """For each (keys, chunk, sub) row of ``totals``: ``_before_<c>``, the sum of ``c`` over earlier rows.

    Earlier means a smaller ``chunk``, or the same chunk and a smaller ``sub``,
    within the same ``keys``. With ``key_totals`` also ``_total_<c>``, the sum
    over all rows of the keys. ``sub`` may be None when chunks are not split.
    """
    keys = list(keys)
    columns = list(columns)
    earlier = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    if sub is None:
        per_chunk = totals.select(*keys, chunk, *[F.col(c).alias(f"_chunk_{c}") for c in columns])
    else:
        per_chunk = totals.groupBy(*keys, chunk).agg(*[F.sum(c).alias(f"_chunk_{c}") for c in columns])
    chunk_before = per_chunk.select(
        *keys,
        chunk,
        *[F.coalesce(F.sum(f"_chunk_{c}").over(earlier), F.lit(0)).alias(f"_prior_{c}") for c in columns],
        *[F.sum(f"_chunk_{c}").over(Window.partitionBy(*keys)).alias(f"_total_{c}") for c in columns if key_totals],
    )
    if sub is None:
        out = chunk_before
        for c in columns:
            out = out.withColumnRenamed(f"_prior_{c}", f"_before_{c}")
        return out
    in_chunk = Window.partitionBy(*keys, chunk).orderBy(sub).rowsBetween(Window.unboundedPreceding, -1)
    within = totals.select(
        *keys, chunk, sub, *[F.coalesce(F.sum(c).over(in_chunk), F.lit(0)).alias(f"_within_{c}") for c in columns]
    )
    out = within.join(chunk_before, [*keys, chunk])
    for c in columns:
        out = out.withColumn(f"_before_{c}", F.col(f"_prior_{c}") + F.col(f"_within_{c}"))
    return out.drop(*[f"_prior_{c}" for c in columns], *[f"_within_{c}" for c in columns])
