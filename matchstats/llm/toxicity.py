"""Toxic spans and document scores from a linear-chain conditional random field.

Labels exist for whole documents only. Words, and beginnings of words, that occur almost only in
toxic documents give each token its evidence, and the tokens with strong evidence in toxic
documents are the labelled tokens that the field is trained on. It then tags the tokens of every
sentence; its marginals give the toxic spans and the score of a document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchstats.llm.decontaminate import IN_WORD
from matchstats.llm.languages import fold
from matchstats.llm.shared import Workspace
from matchstats.llm.words import hash_words, join_hashes, text_slices
from matchstats.operators.id_filter import split_by_ids

#: Beginnings of words, in bytes, that count besides whole words.
STEMS = (6, 5, 4)
#: A word or stem is evidence if so many toxic documents have it, however many others there are.
LEAST_DOCUMENTS = 3
#: So many words and stems are kept at most, those of most toxic documents.
MOST_WORDS = 100_000
#: Share of toxic ones among the documents with a word, per level of evidence.
LEVELS = np.array([0.5, 0.7, 0.8, 0.9, 0.95])
LABELLED_LEVEL = 4
#: The field is trained on at most so many documents.
TRAINED_DOCUMENTS = 2_000
SENTENCE_END = np.isin(np.arange(256), list(b".!?\n"))


def word_features(data: np.ndarray, offsets: np.ndarray):
    """Each word's hash and stem hashes (0 where a word has no such stem), places and sentence number."""
    hashes, starts, ends, first = hash_words(data, offsets, IN_WORD)
    columns = [hashes]
    for width in STEMS:
        long = ends - starts > width
        at = starts[long, None] + np.arange(width)
        letters = data[at].astype(np.uint64)
        letters += np.where((letters >= 65) & (letters <= 90), 32, 0).astype(np.uint64)
        stem = np.zeros(len(hashes), np.uint64)
        packed = (letters << (np.uint64(8) * np.arange(width, dtype=np.uint64))).sum(1, dtype=np.uint64)
        stem[long] = join_hashes(packed ^ np.uint64(width << 56), 1)
        columns.append(stem)
    ended = np.concatenate(([0], np.cumsum(SENTENCE_END[data])))
    sentence = ended[starts] + np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    return np.stack(columns), starts, ends, first, sentence


def count_words(labelled: DataFrame) -> DataFrame:
    """In how many toxic and other documents each word and stem occurs; the null word counts the documents."""

    def count(batches):
        for batch in batches:
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False) == 1
            seen: list[list[np.ndarray]] = [[], []]
            for start, data, offsets in text_slices(batch.column("text")):
                features, _, _, first, _ = word_features(data, offsets)
                for k, (a, b) in enumerate(zip(first[:-1], first[1:])):
                    seen[int(toxic[start + k])].append(np.unique(features[:, a:b]))
            for kind, own in enumerate(seen):
                if own:
                    words, n = np.unique(np.concatenate(own), return_counts=True)
                    words, n = [*words[words != 0].view(np.int64).tolist(), None], [*n[words != 0].tolist(), len(own)]
                    columns = [pa.array(words, pa.int64()), pa.array(n, pa.int64()), pa.array([kind] * len(n), pa.int32())]
                    yield pa.RecordBatch.from_arrays(columns, names=["word", "n", "toxic"])

    counted = labelled.select("text", "toxic").mapInArrow(count, "word long, n long, toxic int")
    return counted.groupBy("word").agg(F.sum(F.col("n") * F.col("toxic")).alias("toxic"), F.sum(F.col("n") * (1 - F.col("toxic"))).alias("other"))


def potentials(levels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Scores (sentence, token, state) from a token's level of evidence and those of its neighbours."""
    around = np.pad(levels, ((0, 0), (1, 1)))
    return weights[0][levels] + weights[1][around[:, :-2]] + weights[2][around[:, 2:]]


def marginals(levels: np.ndarray, lengths: np.ndarray, weights: np.ndarray, moves: np.ndarray):
    """Forward-backward over padded sentences: P(state) of each token and P(state, next state) summed per sentence."""
    inside = np.arange(levels.shape[1]) < lengths[:, None]
    local = np.where(inside[:, :, None], np.exp(potentials(levels, weights)), 1.0)
    step = np.exp(moves)
    forward, backward = np.empty_like(local), np.ones_like(local)
    forward[:, 0] = local[:, 0] / local[:, 0].sum(1, keepdims=True)
    for t in range(1, levels.shape[1]):
        moved = np.where(inside[:, t, None], forward[:, t - 1] @ step * local[:, t], forward[:, t - 1])
        forward[:, t] = moved / moved.sum(1, keepdims=True)
    for t in range(levels.shape[1] - 1, 0, -1):
        moved = np.where(inside[:, t, None], (local[:, t] * backward[:, t]) @ step.T, backward[:, t])
        backward[:, t - 1] = moved / moved.sum(1, keepdims=True)
    state = forward * backward
    state /= state.sum(2, keepdims=True)
    both = forward[:, :-1, :, None] * step * (local * backward)[:, 1:, None, :]
    both /= both.sum((2, 3), keepdims=True)
    return state * inside[:, :, None], (both * inside[:, 1:, None, None]).sum((0, 1))


def train_field(levels: np.ndarray, labels: np.ndarray, lengths: np.ndarray, rounds: int = 100, rate: float = 0.5):
    """Weights by gradient ascent on the likelihood of the labels, with a small quadratic penalty."""
    n_levels = len(LEVELS) + 1
    weights, moves = np.zeros((3, n_levels, 2)), np.zeros((2, 2))
    inside = np.arange(levels.shape[1]) < lengths[:, None]
    truth = np.stack((~labels & inside, labels & inside), 2).astype(float)
    around = np.pad(levels, ((0, 0), (1, 1)))
    places = (levels, around[:, :-2], around[:, 2:])
    followed = np.einsum("sti,stj->ij", truth[:, :-1], truth[:, 1:])
    tokens = max(1, inside.sum())
    for _ in range(rounds):
        state, both = marginals(levels, lengths, weights, moves)
        for k, level in enumerate(places):
            for state_number in (0, 1):
                missing = np.bincount(level.ravel(), (truth - state)[:, :, state_number].ravel(), n_levels)
                share = np.bincount(level.ravel(), inside.ravel(), n_levels)
                weights[k, :, state_number] += rate * (missing / np.maximum(share, tokens / 1000) - 1e-3 * weights[k, :, state_number])
        moves += rate * ((followed - both) / tokens - 1e-3 * moves)
    return weights, moves


class Evidence:
    """The level of evidence of words: that of the word itself if known, else of its longest known stem."""

    def __init__(self, words: np.ndarray, values: np.ndarray):
        order = np.argsort(words)
        self.words = np.append(words[order], np.uint64(0))
        self.levels = np.append(np.searchsorted(LEVELS, values[order], side="right"), 0)

    def of(self, features: np.ndarray) -> np.ndarray:
        level = np.zeros(features.shape[1], np.int64)
        for hashes in features[::-1]:
            at = np.searchsorted(self.words[:-1], hashes)
            level = np.where(self.words[at] == hashes, np.maximum(level, self.levels[at]), level)
        return level


def sentences_with_evidence(levels: np.ndarray, sentence: np.ndarray, cells: int = 1 << 18):
    """Padded groups (word numbers, lengths) of the sentences that hold any evidence, of similar length."""
    starts = np.flatnonzero(np.diff(sentence, prepend=-1))
    lengths = np.diff(np.append(starts, len(sentence)))
    wanted = np.flatnonzero(np.maximum.reduceat(levels, starts) > 0) if len(starts) else starts
    wanted = wanted[np.argsort(lengths[wanted], kind="stable")]
    while len(wanted):
        n = max(1, int((lengths[wanted] * np.arange(1, len(wanted) + 1) <= cells).sum()))
        own, wanted = wanted[:n], wanted[n:]
        inside = np.minimum(np.arange(lengths[own].max()), lengths[own, None] - 1)
        yield starts[own, None] + inside, lengths[own]


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> tuple[Evidence, np.ndarray, np.ndarray] | None:
    """Evidence and field from the texts of the labelled documents; None where no document is toxic."""
    work = Workspace(docs.sparkSession)
    labels = labels.select("doc_id", F.col("toxic").cast("int")).where("toxic IN (0, 1)")
    near, _ = split_by_ids(docs.select("doc_id", "text").where("text IS NOT NULL"), labels, "doc_id")
    labelled = work.save(near.join(labels, "doc_id"), "labelled")
    counts = work.save(count_words(labelled).where(F.col("word").isNull() | (F.col("toxic") >= LEAST_DOCUMENTS)), "counts")
    totals = counts.where("word IS NULL").first()
    if not totals or not totals["toxic"]:
        return None
    share = F.col("toxic") / (F.col("toxic") + F.col("other") + 1)
    known = counts.where("word IS NOT NULL").select("word", "toxic", share.alias("share"))
    known = known.where(F.col("share") >= float(LEVELS[0])).orderBy(F.desc("toxic"), "word").limit(MOST_WORDS).toArrow()
    evidence = Evidence(known["word"].to_numpy().view(np.uint64), known["share"].to_numpy())

    sample = labelled.orderBy(F.desc("toxic"), F.xxhash64("doc_id")).limit(TRAINED_DOCUMENTS // 2)
    sample = sample.union(labelled.where("toxic = 0").orderBy(F.xxhash64("doc_id")).limit(TRAINED_DOCUMENTS // 2)).toArrow()
    toxic, levels, marked, lengths = sample["toxic"].to_numpy() == 1, [], [], []
    for start, data, offsets in text_slices(sample["text"].combine_chunks()):
        features, _, _, first, sentence = word_features(data, offsets)
        level = evidence.of(features)
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(first)) + start
        for places, length in sentences_with_evidence(level, sentence):
            width = 40  # enough context for one field; longer sentences are trained on in part
            places = places[:, :width]
            levels += list(np.pad(level[places], ((0, 0), (0, width - places.shape[1]))))
            marked += list(np.pad((level[places] >= LABELLED_LEVEL) & toxic[text[places]], ((0, 0), (0, width - places.shape[1]))))
            lengths += np.minimum(length, width).tolist()
    if not levels:
        return None
    return evidence, *train_field(np.array(levels), np.array(marked), np.array(lengths))


def score_toxicity(docs: DataFrame, model: tuple[Evidence, np.ndarray, np.ndarray] | None) -> DataFrame:
    """Per document its ``score``, from 0 to 1, and the ``spans`` (start, end in UTF-8 bytes) of toxic words.

    The score is the largest marginal of a token. Texts without any evidence, empty and null ones
    too, score 0. Neighbouring toxic words make one span. Other columns stay; earlier columns with
    these two names are replaced.
    """
    docs = docs.drop("score", "spans")
    schema = docs.selectExpr("*", "0D AS score", "array(named_struct('start', 0L, 'end', 0L)) AS spans").schema
    text_at, shared = docs.columns.index("text"), docs.sparkSession.sparkContext.broadcast(model)
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def score(batches):
        for batch in batches:
            scores, spans = np.zeros(batch.num_rows), [[] for _ in range(batch.num_rows)]
            for start, data, offsets in text_slices(batch.column(text_at)) if shared.value else ():
                evidence, weights, moves = shared.value
                features, starts, ends, first, sentence = word_features(data, offsets)
                level = evidence.of(features)
                toxic = np.zeros(len(level))
                for places, lengths in sentences_with_evidence(level, sentence):
                    inside = np.arange(places.shape[1]) < lengths[:, None]
                    state, _ = marginals(np.where(inside, level[places], 0), lengths, weights, moves)
                    toxic[places[inside]] = state[:, :, 1][inside]
                text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
                np.maximum.at(scores, text + start, toxic)
                last = -2
                for k in np.flatnonzero(toxic >= 0.5):
                    own = spans[start + text[k]]
                    if k == last + 1 and own:
                        own[-1]["end"] = int(ends[k] - offsets[text[k]])
                    else:
                        own.append({"start": int(starts[k] - offsets[text[k]]), "end": int(ends[k] - offsets[text[k]])})
                    last = k
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores), pa.array(spans, span)], names=schema.names)

    return docs.mapInArrow(score, schema)


def run_score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents, learned without the labels of the held-out fold."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = learn_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet").where(fold() != 0))
    scored = score_toxicity(docs.select("doc_id", (fold() == 0).alias("held_out"), "text"), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")
