"""Drawing the documents of a corpus that are most like a target text collection.

Documents and target are described by how often hashed runs of words occur in them. Each
hash bucket has a gain, the logarithm of its share in the target over its share in the
corpus; the sum of a document's gains is its weight. Random noise of the right shape is
added, so that taking the highest scores draws documents in proportion to their weights
without replacement.
"""

from __future__ import annotations

from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchstats.llm.positions import number_rows
from matchstats.llm.shared import Workspace
from matchstats.llm.words import byte_class

BUCKETS = 10_000
#: Features are runs of one to so many words.
LONGEST_RUN = 3
#: Documents with fewer words are scored but not drawn.
MIN_WORDS = 20
PERCENT = 5
SEED = 42
#: The quantile sketch is off by at most one part in so many of the rows.
SKETCH = 10_000
#: Buckets are counted once so many features have gathered.
COUNTED_AT_ONCE = 1 << 20

#: Bytes of words as they are, A-Z in lower case, all other bytes as spaces.
_WORD_BYTES = bytes(
    (b + 32 if 65 <= b <= 90 else b) if kept or 65 <= b <= 90 else 32
    for b, kept in enumerate(byte_class([(0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F)]))
)


def feature_buckets(text: str | None) -> tuple[int, np.ndarray]:
    """The number of words and the bucket of every run of words, repeats included.

    The checksum of a longer run continues that of the run one word shorter.
    """
    words = (text or "").encode().translate(_WORD_BYTES).split()
    following = [b" " + word for word in words]
    runs = list(map(crc32, words))
    found = runs.copy()
    for length in range(1, LONGEST_RUN):
        runs = list(map(crc32, following[length:], runs))
        found += runs
    return len(words), np.array(found, np.int64) % BUCKETS


def count_features(texts: DataFrame) -> DataFrame:
    """How often each bucket (bucket, n) occurs in all texts; each task sends one row for each bucket it met."""

    def count(batches):
        totals, waiting, size = np.zeros(BUCKETS, np.int64), [], 0
        for batch in batches:
            for text in batch.column(0):
                waiting.append(feature_buckets(text.as_py())[1])
                size += len(waiting[-1])
                if size >= COUNTED_AT_ONCE:
                    totals += np.bincount(np.concatenate(waiting), minlength=BUCKETS)
                    waiting, size = [], 0
        if waiting:
            totals += np.bincount(np.concatenate(waiting), minlength=BUCKETS)
        met = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(totals[met])], names=["bucket", "n"])

    return texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(corpus: DataFrame, target: DataFrame) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target to that in the corpus."""
    counts = np.zeros((2, BUCKETS))
    for row, counted in zip(counts, (corpus, target)):
        found = counted.toPandas()
        row[found["bucket"]] = found["n"]
    (s, t), (all_s, all_t) = counts, counts.sum(axis=1)
    ratios = (t + 1) * (all_s + BUCKETS) / ((s + 1) * (all_t + BUCKETS))
    return np.array([floor(1000 * log(ratio)) for ratio in ratios], np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """Per document its number of words and features and the sum of its features' gains."""

    def weigh(batches):
        for batch in batches:
            found = [feature_buckets(text.as_py()) for text in batch.column("text")]
            sums = [[n for n, _ in found], [len(runs) for _, runs in found], [int(gains[runs].sum()) for _, runs in found]]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in sums)], names=["doc_id", "n_words", "n_features", "weight"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(weigh, f"doc_id {kind}, n_words long, n_features long, weight long")


def with_noise(weighed: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``score``: the weight plus thousandths of Gumbel noise that depends on the seed and the id alone."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(name.cast("binary"), 256), 1, 8), 16, 10).cast("long")
    return weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0))))


def find_cutoff(work: Workspace, scored: DataFrame, wanted: int, sketch: int = SKETCH) -> tuple[int, object]:
    """The score and id of the last of the ``wanted`` best rows, by score and then by the smaller id.

    A quantile sketch gives two scores that should enclose the cutoff. Exact counts of the
    rows above and between them show whether they do; if not, the bracket is widened, in the
    end to all rows. Only the rows inside are sorted.
    """
    total, margin = scored.count(), 2 / sketch
    while True:
        share = 1 - wanted / total
        ends = F.percentile_approx("score", [max(0.0, share - margin), min(1.0, share + margin)], sketch)
        low, high = scored.select(ends).first()[0]
        within = F.col("score").between(low, high)
        above, inside = scored.select(F.count_if(F.col("score") > high), F.count_if(within)).first()
        if above < wanted <= above + inside:
            break
        margin *= 8
    ranked = number_rows(work, f"bracket-{margin}", scored.where(within).select("score", "doc_id"), [F.desc("score"), "doc_id"])
    return tuple(ranked.where(F.col("position") == wanted - above - 1).select("score", "doc_id").first())


def rank_drawn(work: Workspace, scored: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS) -> DataFrame:
    """Add ``rank``, 1 for the highest score, to the best ``percent`` of the rows with enough words; null for others.

    Of rows with equal scores the smaller id comes first, null before all; of rows that also
    share their id, any may come first.
    """
    enough = scored.where(F.col("n_words") >= min_words)
    wanted = enough.count() * percent // 100
    unranked = F.lit(None).cast("long").alias("rank")
    if wanted == 0:
        return scored.select("*", unranked)
    score, doc_id = find_cutoff(work, enough, wanted)
    own = F.col("doc_id")
    first = own.isNull() if doc_id is None else own.isNull() | (own <= doc_id)
    best = (F.col("n_words") >= min_words) & ((F.col("score") > score) | ((F.col("score") == score) & first))
    ranked = number_rows(work, "drawn", scored.where(best), [F.desc("score"), "doc_id"])
    rank = F.when(F.col("position") < wanted, F.col("position") + 1)
    return ranked.select(*scored.columns, rank.alias("rank")).unionByName(scored.where(~best).select("*", unranked))


def score_documents(work: Workspace, docs: DataFrame, target: DataFrame) -> DataFrame:
    """Every document's words, features, weight and score, for the likeness of its ``text`` to the texts of ``target``.

    Null and empty texts have no features and weight 0. Repeated rows are scored each by itself.
    """
    corpus, wanted = (work.save(count_features(texts), name) for texts, name in ((docs, "corpus-features"), (target, "target-features")))
    return work.save(with_noise(weigh_documents(docs, bucket_gains(corpus, wanted))), "scores")


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS) -> DataFrame:
    """The drawn documents with all their columns; ids have to be unique."""
    work = Workspace(docs.sparkSession)
    drawn = rank_drawn(work, score_documents(work, docs, target), percent, min_words).where("rank IS NOT NULL")
    return docs.join(drawn.select("doc_id"), "doc_id", "left_semi")


def run_rank_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores and ranks of all documents, with the benchmark's texts as the target."""
    docs, target = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    work = Workspace(spark)
    return rank_drawn(work, score_documents(work, docs, target)).select("doc_id", "n_features", "weight", "score", "rank")
