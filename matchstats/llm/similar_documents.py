"""Similarity join of documents on the Jaccard similarity of their word shingles.

A document's shingles are ordered rarest first. Two documents can only be similar if they
share a shingle in their short prefixes of that order, so documents are joined on prefix
shingles. Length, position and suffix filters drop most of these candidates, and each pair
that is left is verified once on the whole texts.

Groups of near copies would still make a pair of any two members. So the documents that share
a shingle are first compared with one of them only, the most ordinary one. After that, only
pairs that are not yet connected are looked for. Documents compared with the same one are
joined on new prefixes for that, in which the shingles that this one lacks come first: within
a group of near copies, these are the rare ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchstats.llm.components import connected_components
from matchstats.llm.shared import Workspace
from matchstats.llm.words import byte_class, hash_words, join_hashes, text_slices
from matchstats.operators.id_filter import split_by_ids

IN_WORD = byte_class([(0x20, 0x20), (0x09, 0x0D)])
#: Shingles are counted as frequent if they make up one in this many or more; at most so many are broadcast.
FREQUENT = 1 << 19
#: The suffix filter compares how many shingles two documents have in each of these hash ranges.
RANGES = 64
#: Of long documents, pairs that pass are compared over so many ranges before their texts are fetched.
FINER_RANGES = 512


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each text as sorted hashes.

    A text of fewer than ``size`` words is one shingle; one without words has none.
    """
    for _, data, offsets in text_slices(texts):
        words, _, _, first = hash_words(data, offsets, IN_WORD)
        joined = join_hashes(words, size)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= size:
                own = np.sort(joined[a : b - size + 1])
                yield own[np.concatenate(([True], own[1:] != own[:-1]))]
            else:
                yield join_hashes(words[a:b], b - a)[: b > a]


def frequent_shingles(docs: DataFrame, size: int, work: Workspace, limit: int = FREQUENT) -> pa.Table:
    """Shingles that make up at least 1/``limit`` of all, with their counts; so there are ``limit`` at most.

    Shingles are counted over all documents, in runs of 4 x ``limit``. A shingle with that
    share has it in some run too, so only those with 4 occurrences in a run leave the task.
    The number of all shingles is counted as the null shingle.
    """

    def count(batches):
        def counted():
            hashes = np.concatenate(held)
            held.clear()
            hashes.sort()
            at = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1])))
            n = np.diff(at, append=len(hashes))
            often = n >= max(2, total // limit)
            shingles = pa.array([*hashes[at[often]].view(np.int64).tolist(), None], pa.int64())
            return pa.RecordBatch.from_arrays([shingles, pa.array(np.append(n[often], total))], names=["shingle", "n"])

        held, total = [], 0
        for batch in batches:
            for own in shingle_sets(batch.column(0), size):
                held.append(own)
                total += len(own)
                if total >= 4 * limit:
                    yield counted()
                    total = 0
        if total:
            yield counted()

    counts = docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    counts = work.save(counts, "counts")
    total = counts.where("shingle IS NULL").first()
    least = max(2, total["n"] // limit) if total else 2
    found = counts.where(F.col("shingle").isNotNull() & (F.col("n") >= least)).toArrow()
    work.drop("counts")
    return found


def _prefix_length(n: int, percent: int) -> int:
    """How many shingles of a set a similar one can't all lack."""
    return n - -(-percent * n // 100) + 1


def describe_sets(docs: DataFrame, frequent: pa.Table, size: int, percent: int) -> DataFrame:
    """Per document its set's size, fingerprint and prefix, and what the filters need.

    ``prefix`` holds the rarest shingles, as many as a similar set can't all lack; ``common`` is
    the share of frequent shingles in thousandths; ``ranges`` counts shingles by hash range.
    """
    hashes, counts = frequent["shingle"].to_numpy().view(np.uint64), frequent["n"].to_numpy()
    order = np.argsort(hashes)
    shared = docs.sparkSession.sparkContext.broadcast((np.append(hashes[order], np.uint64(0)), np.append(counts[order], 0)))

    def describe(batches):
        known, counts = shared.value
        for batch in batches:
            rows = []
            for own in shingle_sets(batch.column(1), size):
                n = len(own)
                at = np.searchsorted(known[:-1], own)
                count = np.where(known[at] == own, counts[at], 0)
                prefix = own[np.argsort(count, kind="stable")[: _prefix_length(n, percent)]].view(np.int64) if n else own[:0].view(np.int64)
                digest = hashlib.blake2b(own.tobytes(), digest_size=16).digest() if n else None
                ranges = np.bincount((own >> np.uint64(58)).astype(np.int64), minlength=RANGES)
                rows.append((n, digest, prefix, int(np.count_nonzero(count)) * 1000 // max(n, 1), ranges))
            columns = list(zip(*rows)) or [[]] * 5
            types = [pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.int32(), pa.list_(pa.int32())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, columns, types)],
                names=["doc_id", "n_shingles", "digest", "prefix", "common", "ranges"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        describe, f"doc_id {kind}, n_shingles long, digest binary, prefix array<long>, common int, ranges array<int>"
    )


def _may_link(n: str, place: str, other_n: str, other_place: str, percent: int) -> F.Column:
    """Length and position filter for two sets whose first common shingle stands at these places."""
    n, place, other_n, other_place = map(F.col, (n, place, other_n, other_place))
    return (100 * F.least(n, other_n) >= percent * F.greatest(n, other_n)) & (
        (100 + percent) * F.least(n - place, other_n - other_place) >= percent * (n + other_n)
    )


def _needed(docs: DataFrame, pairs: DataFrame, work: Workspace, name: str) -> DataFrame:
    """The documents of saved pairs (a, b), and a few others."""
    needed = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    return split_by_ids(docs, work.save(needed, f"{name}-ids"), "doc_id")[0]


def _with_texts(pairs: DataFrame, docs: DataFrame, work: Workspace, name: str) -> DataFrame:
    """Add the texts of both documents to pairs (a, b)."""
    pairs = work.save(pairs, f"{name}-pairs")
    texts = work.save(_needed(docs, pairs, work, name), f"{name}-texts")
    for side in "ab":
        pairs = pairs.join(texts.withColumnsRenamed({"doc_id": side, "text": f"text_{side}"}), side)
    return pairs.select("a", "b", "text_a", "text_b")


def _compare_with_first(pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """For pairs with texts whether they are linked, and b's prefix with the shingles that a lacks first."""

    def compare(batches):
        for batch in batches:
            linked, sizes, prefixes = [], [], []
            for x, y in zip(*(shingle_sets(batch.column(f"text_{side}"), size) for side in "ab")):
                known = np.isin(y, x, assume_unique=True)
                common, n = int(known.sum()), len(y)
                linked.append(100 * common >= percent * (len(x) + n - common))
                sizes.append(n)
                prefixes.append(y[np.argsort(known, kind="stable")[: _prefix_length(n, percent)]].view(np.int64))
            added = [pa.array(linked, pa.bool_()), pa.array(sizes, pa.int64()), pa.array(prefixes, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(
                [*batch.select(["a", "b"]).columns, *added], names=["a", "b", "linked", "n", "prefix"]
            )

    kind = pairs.schema["a"].dataType.simpleString()
    return pairs.mapInArrow(compare, f"a {kind}, b {kind}, linked boolean, n long, prefix array<long>")


def _count_ranges(docs: DataFrame, size: int, ranges: int) -> DataFrame:
    """Per document how many of its shingles lie in each of so many (a power of two) hash ranges."""
    shift = np.uint64(65 - ranges.bit_length())

    def count(batches):
        for batch in batches:
            counts = [np.bincount((own >> shift).astype(np.int64), minlength=ranges) for own in shingle_sets(batch.column(1), size)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.list_(pa.int32()))], names=["doc_id", "ranges"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, ranges array<int>")


def _suffix_filter(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Drop pairs whose shingles differ too much in number, summed over the hash ranges."""
    ranges = sets.select("doc_id", "ranges")
    for side in "ab":
        pairs = pairs.join(ranges.withColumnsRenamed({"doc_id": side, "ranges": f"ranges_{side}"}), side)
    count = lambda values: F.aggregate(values, F.lit(0), lambda total, x: total + x)
    both = count(F.col("ranges_a")) + count(F.col("ranges_b"))
    apart = count(F.zip_with("ranges_a", "ranges_b", lambda x, y: F.abs(x - y)))
    return pairs.where((100 + percent) * (both - apart).cast("long") >= 2 * percent * both).select("a", "b")


def _pairs_across(placed: DataFrame, keys: list[str], percent: int, wanted: F.Column) -> DataFrame:
    """Pairs (a, b) of documents with equal ``keys`` that may link and lie in different components.

    ``home`` is the component that most documents with the same keys belong to. One document
    of each pair lies outside it, so pairs inside it are never looked at.
    """
    outside = placed.where("component_id != home")
    members = placed.join(outside.select(keys).distinct(), keys, "left_semi")
    others = outside.select(*keys, *(F.col(c).alias(f"other_{c}") for c in ("doc_id", "n", "place", "component_id", "near")))
    once = (F.col("component_id") == F.col("home")) | (F.col("doc_id") < F.col("other_doc_id"))
    apart = F.col("component_id") != F.col("other_component_id")
    found = members.join(others, keys).where(apart & once & wanted & _may_link("n", "place", "other_n", "other_place", percent))
    return found.select(F.least("doc_id", "other_doc_id").alias("a"), F.greatest("doc_id", "other_doc_id").alias("b")).distinct()


def link_similar_documents(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Per document (doc_id, n_shingles, component_id) the group of similar documents it belongs to.

    Two documents are linked if ``100 * |common shingles| >= percent * |all shingles of both|``.
    component_id is the smallest doc_id that can be reached over links, the document's own
    included. Words are split at ASCII white space, with A-Z in lower case. A text of fewer than
    ``shingle_words`` words is one shingle. Null, empty and blank texts have no shingles and are
    linked with nothing. Equal sets are one node from the start. Rows that repeat stay, and other columns are not looked at.
    """
    work = Workspace(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    sets = work.save(describe_sets(docs, frequent_shingles(docs, shingle_words, work), shingle_words, percent), "sets")
    distinct = sets.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    distinct = work.save(distinct, "distinct")

    prefixes = sets.join(distinct.select("doc_id"), "doc_id", "left_semi").selectExpr(
        "doc_id", "n_shingles AS n", "common", "posexplode(prefix) AS (place, shingle)"
    )
    first = prefixes.groupBy("shingle").agg(
        F.count("*").alias("docs"), F.min(F.struct((-F.col("common")).alias("rank"), "doc_id", "n", "place")).alias("first")
    )
    first = work.save(first.where("docs > 1").select("shingle", "first"), "shared-shingles")
    shared = prefixes.drop("common").join(first, "shingle")
    shared = work.save(shared, "shared")
    work.drop("shared-shingles")

    shared = shared.where(F.col("doc_id") != F.col("first.doc_id")).select(
        "shingle", "doc_id", "n", "place", F.col("first.doc_id").alias("a"),
        _may_link("n", "place", "first.n", "first.place", percent).alias("near"),
    )
    pairs = shared.where("near").select("a", F.col("doc_id").alias("b")).distinct()
    compared = _compare_with_first(_with_texts(pairs, docs, work, "first"), shingle_words, percent)
    compared = work.save(compared, "compared")
    work.drop("first-pairs", "first-ids", "first-texts")
    joined = work.save(connected_components(compared.where("linked").select("a", "b"), work, "joined"), "joined")

    def placed(rows: DataFrame, name: str) -> DataFrame:
        for node, component in (("doc_id", "component_id"), ("a", "home")):
            rows = rows.join(joined.withColumnsRenamed({"node": node, "component_id": component}), node, "left")
            rows = rows.withColumn(component, F.coalesce(component, node))
        return work.save(rows, name)

    again = compared.selectExpr("a", "b AS doc_id", "n", "true AS near", "posexplode(prefix) AS (place, shingle)")
    rest = _pairs_across(placed(again, "placed-again"), ["a", "shingle"], percent, F.lit(True)).union(
        _pairs_across(placed(shared, "placed"), ["shingle"], percent, ~(F.col("near") & F.col("other_near")))
    )
    rest = work.save(rest.distinct(), "rest")
    work.drop("compared", "shared", "placed", "placed-again")
    rest = work.save(_suffix_filter(rest, sets, percent), "rest-near")
    ranges = work.save(_count_ranges(_needed(docs, rest, work, "near"), shingle_words, FINER_RANGES), "near-ranges")
    rest = _suffix_filter(rest, ranges, percent)
    more = _compare_with_first(_with_texts(rest, docs, work, "rest"), shingle_words, percent).where("linked").select("a", "b")
    components = connected_components(more.union(joined.where("node != component_id")), work, "components")
    work.drop("rest", "rest-near", "near-ids", "near-ranges", "rest-pairs", "rest-ids", "rest-texts")
    components = components.withColumnRenamed("node", "doc_id")

    groups = distinct.join(components, "doc_id", "left")
    groups = work.save(groups.select("digest", F.coalesce("component_id", "doc_id").alias("component_id")), "groups")
    found = sets.select("doc_id", "n_shingles", "digest").join(groups, "digest", "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without those similar to one with a smaller id, directly or over others."""
    groups = link_similar_documents(docs, shingle_words, percent)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def run_link_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return link_similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), shingle_words=3, percent=90)
