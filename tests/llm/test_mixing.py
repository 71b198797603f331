"""Mixing sources against plain counting. All texts are made up for the tests."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from matchstats.llm import mixing
from matchstats.llm.mixing import Mix, permute

DOCS = "doc_id long, source string, text string, size string, target string"


def plain_targets(sizes):
    """Share the whole size by weight again and again until no source is above three times its own."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: k % 3 + 1 for k, s in enumerate(order)}
    targets, left, free = {}, sum(sizes.values()), set(order)
    while free:
        share = left / sum(weight[s] for s in free)
        full = {s for s in free if 3 * sizes[s] < share * weight[s]}
        if not full:
            return targets | {s: share * weight[s] for s in free}
        targets |= {s: 3 * sizes[s] for s in full}
        left -= sum(3 * sizes[s] for s in full)
        free -= full
    return targets


def made_up_docs(rng, sizes):
    rows = []
    for source, lengths in sizes.items():
        for n in lengths:
            rows.append((len(rows), source, " \t".join(f"{source}-{len(rows)}-{k}" for k in range(n)), "mine", "mine"))
    return [rows[k] for k in rng.permutation(len(rows))]


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    sizes = {"big": [*rng.integers(0, 400, 150), 9_000], "a": [3, 1], "ä": [700], None: rng.integers(0, 60, 90), "": [0, 0], "c": rng.integers(1, 40, 70)}
    return made_up_docs(rng, sizes)


@pytest.mark.parametrize("n", [1, 2, 3, 17, 1000, 4097])
def test_permutation_hits_every_number_once_and_turns_back(n):
    order = permute(np.arange(n), n, (3, 1))
    assert sorted(order) == list(range(n))
    assert (permute(order, n, (3, 1), inverse=True) == np.arange(n)).all()


@pytest.mark.parametrize("block_words, shard_blocks", [(512, 1024), (50, 16), (1, 300)])
def test_every_source_gives_its_target(spark, rows, block_words, shard_blocks):
    docs = spark.createDataFrame(rows, DOCS)
    found = {r.doc_id: r for r in Mix(docs, block_words, shard_blocks).taken().collect()}
    sizes, taken = Counter(), Counter()
    for doc_id, source, text, *_ in rows:
        assert found[doc_id].size == len(re.findall(r"[^\x20\x09-\x0D]+", text))
        assert 0 <= found[doc_id].taken <= 3 * found[doc_id].size
        sizes[source] += found[doc_id].size
        taken[source] += found[doc_id].taken
    targets = plain_targets(sizes)
    for doc_id, source, *_ in rows:
        assert found[doc_id].source_size == sizes[source]
        assert found[doc_id].target == pytest.approx(targets[source])
    assert all(abs(taken[s] - targets[s]) <= 0.5 + 1e-6 for s in targets)


def test_blocks_hold_the_words_and_reruns_agree(spark, rows, monkeypatch):
    docs = spark.createDataFrame(rows, DOCS)
    monkeypatch.setattr(mixing, "FAN_OUT", 2)
    mix = Mix(docs, 50, 16)
    blocks = mix.texts(docs).collect()
    used, shards = Counter(word for b in blocks for word in b.text.split()), defaultdict(set)
    for b in blocks:
        shards[b.shard].add(b.source_no)
        assert len(b.text.split()) <= 50
    taken = {r.doc_id: r.taken for r in mix.taken().collect()}
    per_doc = Counter()
    for word, n in used.items():
        per_doc[int(word.rsplit("-", 2)[1])] += n
    assert {d: n for d, n in taken.items() if n} == dict(per_doc)
    assert max(used.values()) <= 3 and min(map(len, shards.values())) >= 2
    assert sorted(blocks) == sorted(Mix(docs.repartition(5), 50, 16).texts(docs).collect())


def test_empty_tables_nulls_and_repeated_rows(spark):
    assert Mix(spark.createDataFrame([], DOCS)).taken().count() == 0
    docs = spark.createDataFrame([(1, None, None, "", ""), (None, "s", "a b", "", ""), (None, "s", "a b", "", ""), (1, None, " ", "", "")], DOCS)
    found = sorted((r.doc_id or 0, r.size, r.source_size, r.target, r.taken) for r in Mix(docs).taken().collect())
    assert found == [(0, 2, 4, 4.0, 2), (0, 2, 4, 4.0, 2), (1, 0, 0, 0.0, 0), (1, 0, 0, 0.0, 0)]
