"""Telling rows with one of many ids apart from the others without shuffling them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words of 64 bits in the bit filter that ``split_by_ids`` broadcasts: at most this many small rows.
FILTER_WORDS = 1 << 18


def split_by_ids(rows: DataFrame, ids: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """Part the rows into those whose ``column`` may be among ``ids`` and those where it is not.

    A bit filter of fixed size over the ids is broadcast, so no row is shuffled. The first part
    holds all rows with one of the ids and a few others: join it with the ids to be exact. With
    very many ids the filter fills up, and the first part grows towards all rows.
    """
    slot = F.pmod(F.xxhash64(column), F.lit(64 * FILTER_WORDS))
    word, bit = F.floor(slot / 64).alias("_word"), F.pmod(slot, F.lit(64)).cast("int")
    bits = ids.select(word, F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("_bit"))
    bits = bits.groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    marked = rows.withColumn("_word", word).join(F.broadcast(bits), "_word", "left")
    among = F.coalesce(F.getbit("_bits", bit) == 1, F.lit(False))
    return marked.where(among).select(*rows.columns), marked.where(~among).select(*rows.columns)
