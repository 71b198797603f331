"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchstats.llm.shared import Workspace


def _stars(links: DataFrame, large: bool) -> DataFrame:
    """One step of the star algorithm on links (u, v) with u > v.

    The large step links each node's larger neighbours to its smallest neighbour,
    the small step does so with its smaller neighbours. Neither loses a connection.
    """
    around = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v"))) if large else links
    lowest = around.groupBy("u").agg(F.min("v").alias("low")).withColumn("low", F.least("u", "low"))
    moved = around.join(lowest, "u").where(F.col("v") > (F.col("u") if large else F.col("low")))
    moved = moved.select(F.col("v").alias("u"), F.col("low").alias("v"))
    return (moved if large else moved.union(lowest.select("u", F.col("low").alias("v")))).where("u > v").distinct()


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.xxhash64("v", "u"))).first())


def connected_components(links: DataFrame, work: Workspace, name: str) -> DataFrame:
    """Rows (node, component_id) for each node with a link to another one.

    ``links`` has two columns of node ids; component_id is the smallest id of the
    component. Links are rewired in alternating large and small star steps until each
    node hangs on its smallest one. Each step only aggregates and joins on a node, so
    no component is ever gathered in one place.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct()
    links = work.save(links, f"{name}-0")
    seen, step = _fingerprint(links), 0
    while seen[0]:
        step += 1
        links = work.save(_stars(_stars(links, large=True), large=False), f"{name}-{step}")
        now = _fingerprint(links)
        work.drop(f"{name}-{step - 1}")
        if now == seen:
            break
        seen = now
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component_id")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component_id")).union(roots)
