"""Language identification by rank-order n-gram profiles.

Each language is known by its most frequent character n-grams in order of frequency.
A text's own most frequent n-grams are compared with every profile: the more places an
n-gram is away from its place in the profile, the larger the distance.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchstats.llm.token_counts import GROUP_CHARS, groups_by_size

#: Length of a profile, and the number of a text's n-grams compared with it.
PROFILE = 300
UNKNOWN = "und"
#: Documents are dealt into this many folds by a checksum of their id; fold 0 is held out from learning.
FOLDS = 5

NO_LETTERS = regex.compile(r"[^\p{L}]+")
SPACE = 32


def fold(doc_id: str = "doc_id") -> F.Column:
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS


def ngrams(text: str) -> np.ndarray:
    """The n-grams of one to three letters, word ends included, as packed code points."""
    letters = np.frombuffer(f" {NO_LETTERS.sub(' ', text.lower()).strip()} ".encode("utf-32-le"), np.uint32).astype(np.int64)
    two = (letters[:-1] << 21) | letters[1:]
    three = ((two[:-1] << 21) | letters[2:])[letters[1:-1] != SPACE]
    return np.concatenate((letters[letters != SPACE], two, three))


def by_frequency(grams: np.ndarray, limit: int) -> np.ndarray:
    """The most frequent n-grams; equal counts in order of the n-gram."""
    distinct, counts = np.unique(grams, return_counts=True)
    return distinct[np.argsort(-counts, kind="stable")[:limit]]


def learn_profiles(texts: DataFrame, profile: int = PROFILE) -> pd.DataFrame:
    """The ``profile`` most frequent n-grams (lang, gram, place) of each language.

    ``texts`` has ``text`` and ``lang``; rows with a null in either are left out. Counts
    cover all rows. The result has ``profile`` rows for each language at most.
    """

    def count(batches):
        for batch in batches:
            parts = (batch.slice(start, 1_000).to_pandas() for start in range(0, batch.num_rows, 1_000))
            for lang, own in (group for rows in parts for group in rows.groupby("lang")):
                for group in groups_by_size(own["text"].tolist(), GROUP_CHARS):
                    grams, counts = np.unique(ngrams(" ".join(group)), return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(counts)], names=["lang", "gram", "n"]
                    )

    counted = texts.select("text", "lang").dropna().mapInArrow(count, "lang string, gram long, n long")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    totals = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    return totals.withColumn("place", place).where(F.col("place") <= profile).select("lang", "gram", "place").toPandas()


class Profiles:
    def __init__(self, rows: pd.DataFrame, profile: int):
        self.profile = profile
        self.langs = sorted(rows["lang"].unique())
        self.grams = np.unique(rows["gram"].to_numpy(np.int64))
        self.places = np.full((len(self.langs), len(self.grams) + 1), 2 * profile)
        lang_at = np.searchsorted(self.langs, rows["lang"]) if self.langs else []
        self.places[lang_at, np.searchsorted(self.grams, rows["gram"])] = rows["place"] - 1

    def identify(self, text: str | None) -> tuple[str, float]:
        """The nearest language and the closeness to it, from 0 (nothing shared) to 1 (same order)."""
        if not self.langs or not text or not NO_LETTERS.sub("", text):
            return UNKNOWN, 0.0
        own = by_frequency(ngrams(text), self.profile)
        at = np.searchsorted(self.grams, own)
        known = np.append(self.grams, -1)
        places = self.places[:, np.where(known[at] == own, at, len(self.grams))]
        away = np.minimum(np.abs(places - np.arange(len(own))), self.profile).sum(axis=1)
        nearest = int(np.argmin(away))
        return self.langs[nearest], 1.0 - float(away[nearest]) / (len(own) * self.profile)


def identify_languages(docs: DataFrame, profiles: pd.DataFrame, profile: int = PROFILE) -> DataFrame:
    """Add ``lang_pred`` and ``score`` from the column ``text`` alone.

    Null texts and texts without a letter are ``und`` with score 0, and so is every text
    where no profile was learned. Languages equally near are taken in order of their names.
    Other columns stay; earlier columns with these two names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(Profiles(profiles, profile))
    schema = docs.selectExpr("*", "'' AS lang_pred", "0D AS score").schema

    def identify(batches):
        for batch in batches:
            found = [shared.value.identify(text.as_py()) for text in batch.column("text")]
            added = [pa.array([lang for lang, _ in found], pa.string()), pa.array([score for _, score in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=schema.names)

    return docs.mapInArrow(identify, schema)


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents whose language can be told, with profiles learned from their own labels.

    Where the labels give no profile, all documents with a letter stay.
    """
    profiles = learn_profiles(docs.where(fold() != 0))
    if profiles.empty:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(docs, profiles)
    return found.where(F.col("lang_pred") != UNKNOWN).select(*docs.columns)


def run_identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of all documents, learned without the held-out fold."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    profiles = learn_profiles(docs.where(fold() != 0))
    found = identify_languages(docs.select("doc_id", (fold() == 0).alias("held_out"), "text"), profiles)
    return found.select("doc_id", "held_out", "lang_pred", "score")
