"""Importance resampling against plain counting. All texts are made up for the tests."""

import re
from collections import Counter
from hashlib import sha256
from math import floor, log
from zlib import crc32

import pytest

from matchstats.llm.shared import Workspace
from matchstats.llm.target_sampling import find_cutoff, rank_drawn, resample, score_documents

DOCS = "doc_id long, text string, score string, rank string, n_words string"


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[k : k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1)]
    return len(words), [crc32(run.encode()) % 10_000 for run in runs]


def plain_ranks(docs, target, percent, min_words):
    own = {doc_id: features(text) for doc_id, text in docs}
    s, t = (Counter(b for _, found in group for b in found) for group in (own.values(), map(features, target)))
    all_s, all_t = s.total(), t.total()
    rows = {}
    for doc_id, (n_words, found) in own.items():
        weight = sum(floor(1000 * log((t[b] + 1) * (all_s + 10_000) / ((s[b] + 1) * (all_t + 10_000)))) for b in found)
        h = int(sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        rows[doc_id] = n_words, len(found), weight, weight + floor(-1000 * log(-log((h + 0.5) / 2**32)))
    order = sorted((d for d in rows if rows[d][0] >= min_words), key=lambda d: (-rows[d][3], d))
    ranks = {d: k + 1 for k, d in enumerate(order[: len(order) * percent // 100])}
    return {d: (*row, ranks.get(d)) for d, row in rows.items()}


@pytest.fixture(scope="module")
def texts():
    odd = [None, "", " .,; ", "ÄÖ ß A_B c-D 日本 x\x7fy 12", "same words " * 3_000, "x" * 30_000]
    return list(enumerate(odd + [f"Word{k % 7} goes, {'far' if k % 3 else 'home'} on day {k}! " * (1 + k % 5) for k in range(300)]))


@pytest.mark.parametrize("percent, min_words", [(5, 20), (50, 1), (100, 0)])
def test_ranks_match_plain_counting(spark, texts, percent, min_words):
    target = ["word3 goes home on day 3", None, "day 12"]
    docs = spark.createDataFrame([(d, t, "mine", "mine", "mine") for d, t in texts], DOCS)
    work = Workspace(spark)
    scored = score_documents(work, docs, spark.createDataFrame([(t,) for t in target], "text string"))
    found = {r.doc_id: tuple(r)[1:] for r in rank_drawn(work, scored, percent, min_words).collect()}
    assert found == plain_ranks(texts, target, percent, min_words)


@pytest.mark.parametrize("wanted", [1, 40, 101, 1999, 2000])
def test_a_coarse_sketch_still_finds_the_cutoff(spark, wanted):
    rows = [(k, k % 97 if k % 2 else 50) for k in range(2000)]
    scored = spark.createDataFrame(rows, "doc_id long, score long")
    best = sorted(rows, key=lambda r: (-r[1], r[0]))[wanted - 1]
    assert find_cutoff(Workspace(spark), scored, wanted, sketch=20) == best[::-1]


def test_drawn_documents_keep_their_columns_and_empty_tables_give_none(spark, texts):
    docs = spark.createDataFrame([(d, t, "mine", "mine", "mine") for d, t in texts], DOCS)
    drawn = resample(docs, docs.limit(0), percent=10).collect()
    assert len(drawn) == sum(features(t)[0] >= 20 for _, t in texts) * 10 // 100
    assert {(r.text, r.score) for r in drawn} <= {(t, "mine") for _, t in texts}
    assert resample(docs.limit(0), docs).count() == 0


def test_repeated_rows_and_null_ids_are_ranked_once_each(spark):
    docs = spark.createDataFrame([(None, "a b c")] * 3 + [(5, "a b c")] * 8, "doc_id long, text string")
    work = Workspace(spark)
    ranks = [r["rank"] for r in rank_drawn(work, score_documents(work, docs, docs), 50, 1).collect()]
    assert sorted(r for r in ranks if r) == [1, 2, 3, 4, 5] and len(ranks) == 11
