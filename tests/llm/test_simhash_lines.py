"""Dropping repeated lines by their SimHash blocks."""

import numpy as np
from pyspark.sql import functions as F

from matchstats.llm.shared import Workspace
from matchstats.llm.simhash_lines import drop_lines_by_simhash, hash_lines, pairs_across, shared_blocks


def lines_left(spark, lines):
    """The numbers of the lines that stay, each line being a document of its own."""
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    return {r.doc_id for r in drop_lines_by_simhash(docs).where("n_dropped = 0").collect()}


def word_edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_at_least_nine_tenths_of_the_linked_lines_are_found(spark):
    rng = np.random.default_rng(8)
    words = []
    for _ in range(200):
        n = int(rng.choice([5, 9, 12, 17, 20, 30, 60]))
        words.append([f"word{i}" for i in rng.zipf(1.3, n) % 50_000])
        edited = list(words[-1])
        share = rng.uniform(0.01, 0.2)
        for place in sorted(rng.choice(n, max(1, int(n * share)), replace=False), reverse=True):
            edited[place : place + 1] = [f"new{rng.integers(1e9)}"] if rng.integers(4) else []
        words.append(edited)
    group = list(range(len(words)))
    for b in range(len(words)):
        for a in range(b):
            most = max(len(words[a]), len(words[b])) // 5
            if abs(len(words[a]) - len(words[b])) <= most and word_edits(words[a], words[b]) <= most:
                group = [group[a] if g == group[b] else g for g in group]
    dropped = {k for k in range(len(words)) if group.index(group[k]) != k}
    found = set(range(len(words))) - lines_left(spark, [" ".join(line) for line in words])
    assert found <= dropped and len(found) >= 0.9 * len(dropped) > 150


def test_lines_of_few_words_or_without_spaces(spark):
    lines = ["Subscribe to our newsletter", "今天的天气非常好我们一起去公园散步吧", "ภาษาไทยไม่มีช่องว่างระหว่างคำ", "ha ha ha ha ha ha ha ha ha ha"]
    near = ["今天的天气非常好我们一起去公园跑步吧", "ha ha ha ha ha ha ha ha ha ho", "Subscribe to our magazine"]
    assert lines_left(spark, lines + lines + near) == {0, 1, 2, 3, 10}


def test_texts_and_repeated_rows(spark):
    repeated = "the quick brown animal jumps over seventeen sleeping friends"
    unique = "another sentence without anything shared whatsoever"
    rows = [(1, repeated, 0), (2, f"{repeated.upper()}!\n{unique}", 0), (2, f"{repeated.upper()}!\n{unique}", 0), (3, None, 0), (4, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_dropped int")
    found = [tuple(r) for r in drop_lines_by_simhash(docs).orderBy("doc_id").collect()]
    assert found == [(1, repeated, 0), (2, unique, 1), (2, unique, 1), (3, None, 0), (4, "", 0)]


def test_odd_and_empty_tables(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    found = drop_lines_by_simhash(docs)
    assert found.count() == docs.count() and found.columns == [*docs.columns, "n_dropped"]
    assert drop_lines_by_simhash(docs.where("false")).count() == 0


def test_lines_with_a_few_frequent_words_in_common_are_not_paired(spark):
    """Made-up lines of which any two share four words, neighbours by their hashes, and no others."""
    frequent = [r.word for r in spark.range(5000).selectExpr("concat('common', id) AS word").orderBy(F.xxhash64("word")).limit(4).collect()]
    lines = [" ".join(frequent + [f"word{line}x{k}" for k in range(6)]) for line in range(300)]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    work = Workspace(spark)
    hashed = work.save(hash_lines(docs, 5, 0.2, 10), "lines")
    shared = shared_blocks(hashed, work)
    joined = spark.createDataFrame([], "node long, component_id long")
    assert shared.where("lines > 2").count() > 0
    assert pairs_across(shared, joined, work, 0.2).count() == 0
