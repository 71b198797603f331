"""Mixing the sources of a corpus to target shares.

The words of each source are laid end to end and cut into blocks of a fixed length. Every
output shard draws how many blocks it takes from each source, all blocks drawn from a source
are numbered through, and a pseudorandom permutation of the source's block numbers says
which block each of them is. A source that is wanted more than once is passed through in a
new order each time, so that no block comes again before all others have come.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchstats.llm.positions import number_rows
from matchstats.llm.shared import Workspace

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 512
#: Blocks that each shard draws.
SHARD_BLOCKS = 1024
#: Weights of the sources in order of their names, repeating.
WEIGHTS = (1, 2, 3)
#: A source gives at most so many times its own size.
MOST_REPEATS = 3
#: Shards draw from at most so many sources at once; more are drawn from in groups, then within each group.
FAN_OUT = 1024
SEED = 11


def permute(index: np.ndarray, n: int, key: tuple[int, ...], inverse: bool = False) -> np.ndarray:
    """A pseudorandom permutation of 0 to n - 1: a Feistel network, repeated for values that leave the range."""
    half = max(1, (int(n - 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    keys = np.random.default_rng([SEED, *key]).integers(0, 1 << 63, 4, dtype=np.uint64)

    def scramble(x, k):
        x = (x + k) * np.uint64(0x9E3779B97F4A7C15)
        return (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(32) & mask

    def shuffle(x):
        left, right = x >> np.uint64(half), x & mask
        for k in keys[::-1] if inverse else keys:
            left, right = (right ^ scramble(left, k), left) if inverse else (right, left ^ scramble(right, k))
        return left << np.uint64(half) | right

    out = shuffle(np.asarray(index, np.uint64))
    while (outside := out >= n).any():
        out[outside] = shuffle(out[outside])
    return out.astype(np.int64)


def with_targets(work: Workspace, sized: DataFrame) -> DataFrame:
    """Per source its number in order, its size and its target in words.

    The sources share the size of the whole corpus by weight. A source whose share is more
    than it may give gets just that, and the others share what is left.
    """
    sources = sized.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    sources = number_rows(work, "sources", sources, ["source_key"]).withColumnRenamed("position", "source_no")
    weight = F.get(F.array(*map(F.lit, WEIGHTS)), (F.col("source_no") % len(WEIGHTS)).cast("int"))
    sources = sources.withColumns({"_weight": weight, "_most": MOST_REPEATS * F.col("source_size")})
    share, full = 0.0, -1
    while True:
        at_most = F.col("_most") <= share * F.col("_weight")
        total, given, weights, now_full = sources.agg(
            F.sum("source_size"), F.sum(F.when(at_most, F.col("_most"))), F.sum(F.when(~at_most, F.col("_weight"))), F.count_if(at_most)
        ).first()
        if now_full == full or not weights:
            break
        share, full = (total - (given or 0)) / weights, now_full
    target = F.least(share * F.col("_weight"), F.col("_most").cast("double"))
    return work.save(sources.select("source_key", "source_no", "source_size", target.alias("target")), "targets")


def last_pass(source_no: int, source_size: int, target: int, block_words: int) -> tuple[int, int]:
    """How many blocks the unfinished last pass takes, and how many words of the last one.

    All blocks are equally long but the one at the source's end, so its place in the
    permuted order settles where the wanted number of words is reached.
    """
    blocks = -(-source_size // block_words)
    short = source_size - (blocks - 1) * block_words
    passes, rest = divmod(target, source_size)
    if rest == 0:
        return 0, 0
    end = int(permute(np.array([blocks - 1]), blocks, (source_no, passes), inverse=True)[0])
    if rest <= end * block_words:
        return -(-rest // block_words), (rest - 1) % block_words + 1
    rest -= end * block_words
    if rest <= short:
        return end + 1, rest
    rest -= short
    return end + 1 + -(-rest // block_words), (rest - 1) % block_words + 1


def draw_counts(work: Workspace, wanted: DataFrame, shards: int, shard_blocks: int) -> DataFrame:
    """Multinomial draws: how many blocks (shard, source_no, n) each shard takes from each source.

    ``wanted`` holds the number of slots of each source, to which the chances are proportional.
    """
    levels, nodes = [], wanted.select(F.col("source_no").alias("child"), F.col("slots").alias("chance"))
    while not levels or not levels[-1].where("node > 0").isEmpty():
        groups = nodes.groupBy(F.floor(F.col("child") / FAN_OUT).alias("node"))
        groups = groups.agg(F.array_sort(F.collect_list(F.struct("child", "chance"))).alias("children"), F.sum("chance").alias("chance"))
        levels.append(work.save(groups, f"chances-{len(levels)}"))
        nodes = levels[-1].select(F.col("node").alias("child"), "chance")

    def draw(batches):
        for batch in batches:
            for row in batch.itertuples():
                chances = np.array([child["chance"] for child in row.children], float)
                counts = np.random.default_rng([SEED, row.level, row.shard, row.node]).multinomial(row.n, chances / chances.sum())
                met = np.flatnonzero(counts)
                yield pd.DataFrame({"shard": row.shard, "node": [row.children[k]["child"] for k in met], "n": counts[met]})

    drawn = wanted.sparkSession.range(shards).select(F.col("id").alias("shard"), F.lit(0).cast("long").alias("node"), F.lit(shard_blocks).alias("n"))
    for level in range(len(levels) - 1, -1, -1):
        chances = levels[level].drop("chance").withColumn("level", F.lit(level))
        chances = F.broadcast(chances) if level == len(levels) - 1 else chances
        drawn = drawn.join(chances, "node").mapInPandas(draw, "shard long, node long, n long")
    return drawn.withColumnRenamed("node", "source_no")


def fill_slots(work: Workspace, targets: DataFrame, block_words: int, shard_blocks: int) -> DataFrame:
    """The blocks of every shard: (shard, slot, source_no, block, taken), ``taken`` words from the block's start.

    A source's slots are numbered over all shards. The draws of the shards add up to about
    what each source should give; slots beyond that are left out, and missing ones are dealt
    to the shards in turn.
    """

    def count(batches):
        for batch in batches:
            blocks = -(-batch["source_size"] // block_words)
            ends = [last_pass(*row, block_words) for row in batch[["source_no", "source_size", "words"]].itertuples(index=False)]
            slots = blocks * (batch["words"] // batch["source_size"]) + [n for n, _ in ends]
            yield batch.assign(blocks=blocks, slots=slots, last_taken=[taken for _, taken in ends])

    given = targets.select("source_no", "source_size", F.round("target").cast("long").alias("words")).where("words > 0")
    given = work.save(given.mapInPandas(count, "source_no long, source_size long, words long, blocks long, slots long, last_taken long"), "slots-by-source")
    slots = given.agg(F.sum("slots")).first()[0] or 0
    shards = -(-slots // shard_blocks)
    drawn = work.save(draw_counts(work, given, shards, shard_blocks), "draws")
    runs = number_rows(work, "numbered-draws", drawn, ["shard"], group="source_no", size="n").select("source_no", "shard", "before", "n")
    totals = drawn.groupBy("source_no").agg(F.sum("n").alias("before"))
    missing = given.join(totals, "source_no", "left").fillna(0, ["before"]).where("before < slots")
    runs = runs.unionByName(missing.select("source_no", F.lit(-1).cast("long").alias("shard"), "before", (F.col("slots") - F.col("before")).alias("n")))

    def place(batches):
        for batch in batches:
            for row in batch.itertuples():
                number = np.arange(row.before, min(row.before + row.n, row.slots))
                passes, place = np.divmod(number, row.blocks)
                block = np.zeros(len(number), np.int64)
                for k in np.unique(passes):
                    block[passes == k] = permute(place[passes == k], row.blocks, (row.source_no, int(k)))
                taken = np.minimum(block_words, row.source_size - block * block_words)
                if row.last_taken:
                    taken[number == row.slots - 1] = row.last_taken
                shard = row.shard if row.shard >= 0 else number % shards
                yield pd.DataFrame({"shard": shard, "source_no": row.source_no, "number": number, "block": block, "taken": taken})

    return runs.join(given, "source_no").mapInPandas(place, "shard long, source_no long, number long, block long, taken long")


def source_key(source: str = "source") -> Column:
    """A key that is never null and sorts like the source's name, with null last."""
    return F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("~"))


class Mix:
    """The mixture of ``docs``: ``targets`` by source, ``documents`` in place, and ``parts``, what stands where.

    Each row of ``parts`` says that ``words`` words of a document, from number ``first`` on,
    stand in a block (shard, source_no, number). Documents of a source lie in order of their
    ids; repeated rows count each by itself. Null, empty and blank texts have no words and
    null sources are a source of their own.
    """

    def __init__(self, docs: DataFrame, block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS):
        work = Workspace(docs.sparkSession)
        size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
        sized = work.save(docs.select(source_key().alias("source_key"), "doc_id", size.alias("size")), "sizes")
        self.targets = with_targets(work, sized)
        placed = number_rows(work, "placed", sized, ["doc_id", "size"], group="source_key", size="size")
        self.documents = placed.join(self.targets, "source_key")
        blocks = F.sequence(F.floor(F.col("before") / block_words), F.floor((F.col("before") + F.col("size") - 1) / block_words))
        pieces = self.documents.where("size > 0").select("source_no", "position", "doc_id", "before", "size", F.explode(blocks).alias("block"))
        start = F.col("block") * block_words
        first = F.greatest(F.col("before"), start)
        end = F.least(F.col("before") + F.col("size"), start + F.col("taken"))
        slots = work.save(fill_slots(work, self.targets, block_words, shard_blocks), "slots")
        self.parts = pieces.join(slots, ["source_no", "block"]).where(end > first).select(
            "shard", "source_no", "number", "position", "doc_id", (first - F.col("before")).alias("first"), (end - first).alias("words")
        )

    def taken(self) -> DataFrame:
        """Per document its size, its source's size and target, and the words that the mixture takes from it."""
        sums = self.parts.groupBy("source_no", "position").agg(F.sum("words").alias("taken"))
        found = self.documents.join(sums, ["source_no", "position"], "left")
        return found.select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))

    def texts(self, docs: DataFrame) -> DataFrame:
        """The text of every block (shard, source_no, number, text), words joined by one space; ids have to be unique."""
        words = F.slice(F.regexp_extract_all("text", F.lit(f"({WORD})")), F.col("first").cast("int") + 1, F.col("words").cast("int"))
        parts = self.parts.join(docs.select("doc_id", "text"), "doc_id")
        parts = parts.select("shard", "source_no", "number", F.struct("position", F.array_join(words, " ").alias("text")).alias("part"))
        joined = F.array_join(F.transform(F.array_sort(F.collect_list("part")), lambda part: part["text"]), " ")
        return parts.groupBy("shard", "source_no", "number").agg(joined.alias("text"))


def run_mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mixture takes from each document of a folder."""
    return Mix(spark.read.parquet(f"{data_dir}/documents.parquet")).taken()
