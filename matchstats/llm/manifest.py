"""A hash tree over the documents of a corpus, which proves that any one of them is unchanged.

The documents of a source, in order of their ids, are the leaves of a tree in which every
three neighbours share a parent; the roots of the sources, in order, are the leaves of one
more tree. Trees are stored in blocks of ``BLOCK_HEIGHT`` levels. Inside a block the nodes
lie in a van Emde Boas layout: the upper half of the levels comes first, then each subtree
below it, both laid out in the same way, so that the nodes on a path lie close together
whatever the size of a cache line or page is. The roots of the blocks are the leaves of the
next tier of blocks, until one block is left.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchstats.llm.positions import number_rows
from matchstats.llm.shared import Workspace

#: Neighbours that share a parent.
BRANCHES = 3
#: Levels between a block's root and its leaves: a block has at most 3 ** 6 = 729 leaves.
BLOCK_HEIGHT = 6
#: The columns of a document that its leaf covers.
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

BLOCK_SCHEMA = "tree string, block long, width int, nodes binary, root string"
PATH_SCHEMA = "tree string, block long, before array<string>, after array<string>"
PROOF_SCHEMA = "doc_id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def digest(parts: Column) -> Column:
    return F.sha2(parts.cast("binary"), 256)


def leaf_digest(**changed: Column) -> Column:
    """The digest of a document: each column's length and value, or ``-`` for a null; ``changed`` replaces columns."""
    values = [changed.get(c, F.col(c)).cast("string") for c in LEAF_COLUMNS]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]))


def n_nodes(levels: int) -> int:
    return (BRANCHES**levels - 1) // (BRANCHES - 1)


def addresses(levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Where the nodes number ``index`` of a depth lie in the layout of a tree with so many levels."""
    if levels == 1:
        return np.zeros_like(index)
    upper = levels // 2
    if depth < upper:
        return addresses(upper, depth, index)
    subtree, inside = np.divmod(index, BRANCHES ** (depth - upper))
    return n_nodes(upper) + subtree * n_nodes(levels - upper) + addresses(levels - upper, depth - upper, inside)


def height_of(block: int, width: int, full: int) -> int:
    """Levels above a block's leaves: ``full``, but for a block that is alone in its tier and ends at the tree's root."""
    if block > 0:
        return full
    height = 0
    while BRANCHES**height < width:
        height += 1
    return height


def fill_block(leaves: list[bytes], height: int) -> np.ndarray:
    """All nodes of a block as hexadecimal digests in their layout; places without a node stay empty."""
    nodes = np.zeros(n_nodes(height + 1), "S64")
    row = leaves
    for depth in range(height, -1, -1):
        nodes[addresses(height + 1, depth, np.arange(len(row)))] = row
        row = [sha256(b"".join(row[k : k + BRANCHES])).hexdigest().encode() for k in range(0, len(row), BRANCHES)]
    return nodes


def siblings(nodes: np.ndarray, height: int, width: int) -> Iterator[tuple[list[str], list[str]]]:
    """For each leaf of a block, level by level, the joined digests before and after the path within its run."""
    levels = []
    for depth in range(height, 0, -1):
        row = nodes[addresses(height + 1, depth, np.arange(width))].astype(str).tolist()
        levels.append(row)
        width = -(-width // BRANCHES)
    for leaf in range(len(levels[0]) if levels else width):
        before, after = [], []
        for row in levels:
            start = leaf - leaf % BRANCHES
            before.append("".join(row[start:leaf]))
            after.append("".join(row[leaf + 1 : start + BRANCHES]))
            leaf //= BRANCHES
        yield before, after


def fold(node: str, before: list[str], after: list[str]) -> str:
    """The root that a node leads to with the given siblings."""
    for left, right in zip(before, after):
        node = sha256(f"{left}{node}{right}".encode()).hexdigest()
    return node


def build_tiers(work: Workspace, name: str, nodes: DataFrame, full: int) -> list[DataFrame]:
    """The blocks of each tier over ``nodes`` (tree, position, digest); the last tier has one block for each tree."""

    def build(key, rows):
        tree, block = key
        leaves = [leaf.encode() for leaf in rows.sort_values("position")["digest"]]
        filled = fill_block(leaves, height_of(block, len(leaves), full))
        return pd.DataFrame({"tree": [tree], "block": [block], "width": [len(leaves)], "nodes": [filled.tobytes()], "root": [filled[0].decode()]})

    tiers = []
    while True:
        blocks = nodes.withColumn("block", F.floor(F.col("position") / BRANCHES**full)).groupBy("tree", "block")
        tiers.append(work.save(blocks.applyInPandas(build, BLOCK_SCHEMA), f"{name}-{len(tiers)}"))
        if tiers[-1].where("block > 0").isEmpty():
            return tiers
        nodes = tiers[-1].select("tree", F.col("block").alias("position"), F.col("root").alias("digest"))


def descend(tiers: list[DataFrame], paths: DataFrame, full: int) -> DataFrame:
    """Extend the paths of each tree's root down to the leaves of ``tiers``, whose positions become ``block``."""

    def extend(batches):
        for batch in batches:
            for row in batch.itertuples():
                nodes = np.frombuffer(row.nodes, "S64")
                found = list(siblings(nodes, height_of(row.block, row.width, full), row.width))
                yield pd.DataFrame({
                    "tree": row.tree,
                    "block": np.arange(len(found)) + row.block * BRANCHES**full,
                    "before": [[*before, *row.before] for before, _ in found],
                    "after": [[*after, *row.after] for _, after in found],
                })

    for tier in reversed(tiers):
        paths = tier.join(paths, ["tree", "block"]).mapInPandas(extend, PATH_SCHEMA)
    return paths


@dataclass(frozen=True)
class Manifest:
    """The documents' leaves, the blocks of the sources' trees tier by tier, their roots in order, and the blocks over these."""

    leaves: DataFrame
    sources: list[DataFrame]
    subroots: DataFrame
    top: list[DataFrame]
    block_height: int


def build_manifest(work: Workspace, docs: DataFrame, received: Column | None = None, block_height: int = BLOCK_HEIGHT) -> Manifest:
    """Hash all documents and save the trees over them.

    ``received`` may give the text as it came back from elsewhere; its leaf is kept beside the
    original's, so that one pass over the texts serves both. Documents with equal ids are
    ordered by their leaves, null ids come first, and documents without a source form a tree
    of their own before the others. Other columns are left out. Without documents there are no trees.
    """
    hashed = docs.select(
        F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("tree"),
        "doc_id",
        leaf_digest().alias("leaf"),
        leaf_digest(text=F.col("text") if received is None else received).alias("received"),
    )
    leaves = number_rows(work, "sorted-leaves", work.save(hashed, "leaves"), ["doc_id", "leaf"], group="tree")
    sources = build_tiers(work, "sources", leaves.select("tree", "position", F.col("leaf").alias("digest")), block_height)
    subroots = number_rows(work, "sorted-roots", sources[-1].select("tree", F.col("root").alias("subroot")), ["tree"])
    top = build_tiers(work, "top", subroots.select(F.lit("").alias("tree"), "position", F.col("subroot").alias("digest")), block_height)
    return Manifest(leaves, sources, subroots, top, block_height)


def check_documents(manifest: Manifest) -> DataFrame:
    """Fold every received leaf with the stored siblings and compare the result with the root.

    ``proof_sha256`` is the digest of all siblings on the document's way to the root.
    """
    full = manifest.block_height
    end = F.array().cast("array<string>")
    whole = manifest.top[-1].select("tree", "block", end.alias("before"), end.alias("after"))
    subroots = manifest.subroots.withColumnRenamed("position", "block")
    paths = subroots.join(descend(manifest.top, whole, full).drop("tree"), "block").withColumn("block", F.lit(0).cast("long"))
    paths = descend(manifest.sources[1:], paths.drop("subroot"), full)
    blocks = manifest.sources[0].drop("root").join(paths, ["tree", "block"]).join(subroots.drop("block"), "tree")
    blocks = blocks.crossJoin(F.broadcast(manifest.top[-1].select("root")))

    def check(leaves, block):
        own = next(block.itertuples())
        nodes = np.frombuffer(own.nodes, "S64")
        leaves = leaves.sort_values("position")
        proofs, folded = [], []
        for leaf, (before, after) in zip(leaves["received"], siblings(nodes, height_of(own.block, own.width, full), own.width)):
            before, after = [*before, *own.before], [*after, *own.after]
            proofs.append(sha256("".join(a + b for a, b in zip(before, after)).encode()).hexdigest())
            folded.append(fold(leaf, before, after))
        found = leaves[["doc_id", "leaf"]].assign(subroot=own.subroot, root=own.root, proof_sha256=proofs, folded_root=folded)
        return found.assign(verified=found["folded_root"] == own.root)

    ids = manifest.leaves.schema["doc_id"].dataType
    leaves = manifest.leaves.withColumns({"block": F.floor(F.col("position") / BRANCHES**full), "doc_id": F.col("doc_id").cast("string")})
    checked = leaves.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInPandas(check, PROOF_SCHEMA)
    return checked.withColumn("doc_id", F.col("doc_id").cast(ids))
