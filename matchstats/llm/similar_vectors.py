"""Near-duplicate embeddings by an inverted multi-index.

Vectors are cut in halves, each with a codebook of its own; a pair of codewords is a cell of
the index. A vector visits the cells nearest to it, best first, as many as are needed to find
its neighbours, and every vector in them is compared with it exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchstats.llm.components import connected_components
from matchstats.llm.shared import Workspace

LEAST_COSINE = 0.9
#: Share of neighbours at just the least cosine whose cell must be among those visited.
TARGET_RECALL = 0.99
#: At most so many vectors are used to fit the codebooks; all vectors are indexed.
FITTED_VECTORS = 20_000
#: Vectors per cell that the size of the codebooks aims at.
CELL_VECTORS = 500
#: A task compares at most about this many visitors with this many vectors of a cell.
BLOCK_VECTORS = 1_000


def unit_vectors(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors are usable, and these in unit length. Null, zero and other-sized ones are not usable."""
    right_size = np.asarray(pc.fill_null(pc.equal(pc.list_value_length(column), size), False))
    values = column.filter(pa.array(right_size)).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    vectors = values.reshape(-1, size) if size else np.zeros((0, 0))
    lengths = np.linalg.norm(vectors, axis=1)
    good = np.isfinite(lengths) & (lengths > 0)
    usable = right_size.copy()
    usable[right_size] = good
    return usable, vectors[good] / lengths[good, None]


def distances(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (vectors**2).sum(1)[:, None] - 2 * vectors @ centres.T + (centres**2).sum(1)


def fit_centres(vectors: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Codewords by k-means; a codeword that loses all its vectors stays where it is."""
    centres = vectors[np.random.default_rng(0).choice(len(vectors), k, replace=False)]
    for _ in range(rounds):
        nearest = distances(vectors, centres).argmin(1)
        counts = np.bincount(nearest, minlength=k)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


@dataclass
class MultiIndex:
    centres: tuple[np.ndarray, np.ndarray]
    visits: int

    def _halves(self, vectors: np.ndarray) -> list[np.ndarray]:
        cut = vectors.shape[1] // 2
        return [distances(half, own) for half, own in zip((vectors[:, :cut], vectors[:, cut:]), self.centres)]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        left, right = self._halves(vectors)
        return left.argmin(1) * len(self.centres[1]) + right.argmin(1)

    def nearest_cells(self, vectors: np.ndarray) -> np.ndarray:
        """The ``visits`` nearest cells. The n nearest cells only combine the n nearest codewords of each half."""
        left, right = self._halves(vectors)
        n = min(self.visits, left.shape[1])
        best = [np.argsort(half, axis=1, kind="stable")[:, :n] for half in (left, right)]
        sums = np.take_along_axis(left, best[0], 1)[:, :, None] + np.take_along_axis(right, best[1], 1)[:, None, :]
        order = np.argsort(sums.reshape(len(vectors), -1), axis=1, kind="stable")[:, : self.visits]
        rows = np.arange(len(vectors))[:, None]
        return best[0][rows, order // n] * len(self.centres[1]) + best[1][rows, order % n]


def fit_index(vectors: np.ndarray, n_all: int, least_cosine: float, target_recall: float) -> MultiIndex:
    """Codebooks for ``n_all`` vectors, and how many cells to visit.

    For some vectors, a neighbour at just the least cosine is made up in a random direction; the
    place of its cell in the order of visits tells how far one has to go.
    """
    k = int(np.clip(np.sqrt(n_all / CELL_VECTORS), 1, len(vectors)))
    cut = vectors.shape[1] // 2
    index = MultiIndex((fit_centres(vectors[:, :cut], k), fit_centres(vectors[:, cut:], k)), 1)
    some = vectors[:1_000]
    aside = np.random.default_rng(1).normal(size=some.shape)
    aside -= (aside * some).sum(1)[:, None] * some
    aside /= np.maximum(np.linalg.norm(aside, axis=1), 1e-12)[:, None]
    cells = index.cells(least_cosine * some + np.sqrt(1 - least_cosine**2) * aside)
    left, right = index._halves(some)
    place = [int(((x[:, None] + y) < x[cell // k] + y[cell % k]).sum()) for x, y, cell in zip(left, right, cells)]
    index.visits = int(np.quantile(place, target_recall, method="higher")) + 1
    return index


def compare_blocks(ids: np.ndarray, vectors: np.ndarray, visitor: np.ndarray, visits: np.ndarray, cells: np.ndarray, least: float):
    """Links between visitors and members of one cell: (id, links to count, an id it is connected to).

    A link is counted for the visitor, and for the member too if the member does not visit the
    visitor's cell itself. One linked id per row is enough to keep the same components.
    """
    q, m = np.flatnonzero(visitor), np.flatnonzero(~visitor)
    linked = (vectors[q] @ vectors[m].T >= least) & (ids[q][:, None] != ids[m])
    q, m, linked = q[linked.any(1)], m[linked.any(0)], linked[linked.any(1)][:, linked.any(0)]
    if not len(q):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    back = np.array([np.isin(cells[q], visits[i]) for i in m]).T
    of_q, of_m = ids[q], ids[m]
    while True:
        low_q = np.minimum(of_q, np.where(linked, of_m, np.iinfo(np.int64).max).min(1))
        low_m = np.minimum(of_m, np.where(linked, low_q[:, None], np.iinfo(np.int64).max).min(0))
        if (low_q == of_q).all() and (low_m == of_m).all():
            break
        of_q, of_m = low_q, low_m
    counts = np.concatenate((linked.sum(1), (linked & ~back).sum(0)))
    return np.concatenate((ids[q], ids[m])), counts, np.concatenate((of_q, of_m))


def link_similar_vectors(vectors: DataFrame, least_cosine: float = LEAST_COSINE, target_recall: float = TARGET_RECALL) -> DataFrame:
    """Per vector (vec_id, n_links, component_id, kept) its links and its group.

    ``vectors`` has a whole number ``vec_id`` and an array ``embedding``. Two vectors are linked if
    their cosine is at least ``least_cosine``; no other pair is. component_id is the smallest
    vec_id reachable over links, and that vector is the one kept. Vectors that are null, zero, or
    hold null or non-finite numbers are linked with nothing, and so are those whose length is not
    the most common one. A vector that repeats under another id is linked with its copy.
    """
    spark, work = vectors.sparkSession, Workspace(vectors.sparkSession)
    vectors = vectors.select(F.col("vec_id").cast("long"), "embedding")
    ids = vectors.select("vec_id")
    sizes = vectors.where("size(embedding) > 1").groupBy(F.size("embedding").alias("size")).count()
    common = sizes.orderBy(F.desc("count"), "size").first()
    size, n_all = (common["size"], common["count"]) if common else (0, 0)
    sample = vectors.where(F.size("embedding") == size).orderBy(F.xxhash64("vec_id"), "vec_id").limit(FITTED_VECTORS)
    _, fitted = unit_vectors(sample.toArrow()["embedding"].combine_chunks(), size)
    if not len(fitted):
        return ids.selectExpr("vec_id", "0L AS n_links", "vec_id AS component_id", "true AS kept")
    shared = spark.sparkContext.broadcast(fit_index(fitted, n_all, least_cosine, target_recall))

    def place(batches):
        index = shared.value
        for batch in batches:
            usable, units = unit_vectors(batch.column(1), size)
            visits = [index.nearest_cells(units[k : k + 256]) for k in range(0, len(units), 256)]
            columns = [batch.column(0).filter(pa.array(usable)), pa.array(list(units), pa.list_(pa.float64()))]
            columns += [pa.array(index.cells(units), pa.int64()), pa.array([v for group in visits for v in group], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "unit", "cell", "visits"])

    placed = work.save(vectors.mapInArrow(place, "vec_id long, unit array<double>, cell long, visits array<long>"), "placed")
    # One row per cell: into how many blocks its members and its visitors are dealt.
    blocks = lambda cell, name: placed.select(cell.alias("at")).groupBy("at").agg(
        F.ceil(F.count("*") / BLOCK_VECTORS).alias(name)
    )
    cells = work.save(blocks(F.col("cell"), "member_blocks").join(blocks(F.explode("visits"), "visitor_blocks"), "at"), "cells")
    spread = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    own = lambda count: F.pmod(F.xxhash64("vec_id"), F.col(count))
    members = placed.withColumn("at", F.col("cell")).join(cells, "at")
    members = members.select("*", F.lit(False).alias("visitor"), own("member_blocks").alias("m"), spread("visitor_blocks").alias("v"))
    visitors = placed.withColumn("at", F.explode("visits")).join(cells, "at")
    visitors = visitors.select("*", F.lit(True).alias("visitor"), spread("member_blocks").alias("m"), own("visitor_blocks").alias("v"))

    def compare(table: pa.Table) -> pa.Table:
        matrix = lambda name: table[name].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
        found = compare_blocks(
            table["vec_id"].to_numpy(), matrix("unit"), table["visitor"].to_numpy(), matrix("visits"), table["cell"].to_numpy(), least_cosine
        )
        return pa.table(dict(zip(("vec_id", "n", "low"), found)))

    dealt = members.unionByName(visitors).select("at", "m", "v", "vec_id", "unit", "cell", "visits", "visitor")
    found = work.save(dealt.groupBy("at", "m", "v").applyInArrow(compare, "vec_id long, n long, low long"), "found")
    counts = found.groupBy("vec_id").agg(F.sum("n").alias("n_links"))
    components = connected_components(found.select("vec_id", "low"), work, "components").withColumnRenamed("node", "vec_id")
    result = ids.join(counts, "vec_id", "left").join(components, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
    return result.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def run_link_similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return link_similar_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
