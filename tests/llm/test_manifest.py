"""The hash tree against one built plainly in memory. All documents are made up for the tests."""

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchstats.llm.manifest import addresses, build_manifest, check_documents, n_nodes
from matchstats.llm.shared import Workspace

DOCS = "doc_id long, source string, lang string, n_chars long, text string, leaf string, tree string"


def plain_hash(parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """The root over a list of leaves, and each leaf's siblings as (before, after) by level."""
    paths, at, row = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(row) > 1:
        for k, place in enumerate(at):
            start = place - place % 3
            paths[k].append((row[start:place], row[place + 1 : start + 3]))
        at = [place // 3 for place in at]
        row = [plain_hash(row[k : k + 3]) for k in range(0, len(row), 3)]
    return row[0], paths


def plain_leaf(doc, text):
    values = [doc[0], doc[1], doc[2], doc[3], text]
    return plain_hash("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)


def plain_check(docs):
    sources = sorted({d[1] for d in docs}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in sources:
        own = sorted((d for d in docs if d[1] == source), key=lambda d: (d[0] is not None, d[0] or 0, plain_leaf(d, d[4])))
        trees[source] = own, *plain_tree([plain_leaf(d, d[4]) for d in own])
    root, tops = plain_tree([trees[s][1] for s in sources])
    rows = []
    for source, top in zip(sources, tops):
        own, subroot, paths = trees[source]
        for doc, path in zip(own, paths):
            received = (doc[4] or "").replace("\n", "") if doc[4] is not None and (doc[0] or 1) % 2 == 0 else doc[4]
            node = plain_leaf(doc, received)
            for before, after in path + top:
                node = plain_hash([*before, node, *after])
            proof = plain_hash(h for before, after in path + top for h in before + after)
            rows.append((doc[0], plain_leaf(doc, doc[4]), subroot, root, proof, node, node == root))
    return rows


def found_rows(spark, docs, height=6):
    received = F.when(F.coalesce("doc_id", F.lit(1)) % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))
    rows = spark.createDataFrame([(*d, "mine", "mine") for d in docs], DOCS)
    return [tuple(r) for r in check_documents(build_manifest(Workspace(spark), rows, received, height)).collect()]


@pytest.mark.parametrize("levels", [1, 2, 3, 4, 7])
def test_layout_gives_each_node_a_place_of_its_own(levels):
    places = np.concatenate([addresses(levels, depth, np.arange(3**depth)) for depth in range(levels)])
    assert sorted(places) == list(range(n_nodes(levels)))


@pytest.mark.parametrize("height", [1, 2, 6])
def test_proofs_match_a_plain_tree(spark, height):
    docs = [(k, "big", "en", k, f"line {k}\nend") for k in range(100, 1, -1)]
    docs += [(1000 + k, f"s{k}", None, None, "x" * k) for k in range(11)]
    docs += [(None, None, "de", 3, "ä\n€"), (None, None, None, None, None), (7, None, "", 0, ""), (7, None, "", 0, ""), (8, "", "", 0, "\n")]
    assert sorted(found_rows(spark, docs, height), key=str) == sorted(plain_check(docs), key=str)


def test_one_document_and_none(spark):
    assert found_rows(spark, [(2, "a", "en", 1, "x\ny")]) == plain_check([(2, "a", "en", 1, "x\ny")])
    assert found_rows(spark, []) == []
