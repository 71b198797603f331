"""Removing lines that occur again, exactly or nearly, anywhere in a corpus.

Lines are normalised, and those with a high edit similarity, counted in words, are linked. Of each
connected group of lines one occurrence stays. All of it runs as DataFrame operations.

Candidates are lines that agree in a block of their SimHash. A SimHash over all words would change in
nearly every block when a fifth of a line is edited. So each block is the SimHash of only four words:
the distinct words are put in a circle by their hashes, and a block takes the four that follow its own
point of the circle. An edit then changes the blocks near that word and leaves the others whole. Lines
with one changed word in five to nine share a block nearly always, longer ones with a fifth of their
words changed in most cases. Every candidate pair is verified by its edits, so nothing else is linked.

Lines that share no more than a few frequent words may agree in a block as well. So each line has
up to 256 marks, one for each group of words that occurs in it. An edit takes away one mark at most and adds one at
most; pairs that differ in more marks than edits are allowed can't link, and are dropped while blocks are joined.

Lines with a common block are first compared with one of them only. After that, only pairs that are
not yet connected are looked for. ``similar_lines`` finds every link, at several times the cost.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchstats.llm.components import connected_components
from matchstats.llm.shared import Workspace
from matchstats.llm.similar_lines import LEAST_LETTERS, LEAST_WORDS, MOST_EDITS, UNSPACED, edits, keep_first_lines, may_link
from matchstats.operators.id_filter import split_by_ids

#: Blocks of a line's SimHash; more of them find more of the lines with many edits, and cost more.
BLOCKS = 10
#: All letters of ``UNSPACED`` lie here, and common punctuation doesn't; looking for them is cheaper than replacing.
FROM_THAI_ON = r"[\x{0E00}-\x{1FFF}\x{2E80}-\x{10FFFF}]"


def words_of(line: Column) -> Column:
    """Runs of letters, their marks and digits in lower case."""
    spaced = F.when(line.rlike(FROM_THAI_ON), F.regexp_replace(line, UNSPACED, " $1 ")).otherwise(line)
    return F.array_remove(F.split(F.lower(spaced), r"[^\p{L}\p{M}\p{N}]+"), "")


def simhash_blocks(lines: DataFrame, blocks: int) -> DataFrame:
    """Replace ``circle``, the words' hashes in order, by ``blocks``: bits that at least three of a block's four words have in their hashes.

    Lines of few distinct words start a block at each of them; with up to four, each word is a block too.
    """
    points = [F.lit(number * (2**64 // blocks) - 2**63) for number in range(blocks)]
    lines = lines.withColumn("marked", F.sort_array(F.concat("circle", F.array(*points))))
    after = F.array(*((F.array_position("marked", point) - 1 - number).cast("int") for number, point in enumerate(points)))
    each = F.array(*map(F.lit, range(blocks)))
    lines = lines.withColumn("starts", F.when(F.size("circle") <= blocks, each).otherwise(after)).drop("marked")

    def block(start: Column) -> Column:
        a, b, c, d = (F.get("circle", (start + k) % F.size("circle")) for k in range(4))
        return (a.bitwiseAND(b).bitwiseAND(c.bitwiseOR(d))).bitwiseOR(c.bitwiseAND(d).bitwiseAND(a.bitwiseOR(b)))

    found = F.transform("starts", block)
    found = F.when(F.size("circle") <= 4, F.concat(found, "circle")).otherwise(found)
    return lines.withColumn("blocks", F.array_distinct(found)).drop("circle", "starts")


def word_marks(hashes: Column) -> Column:
    """256 bits in four numbers, set by the words' hashes; words alike for ``word_symbols`` set the same one."""

    def number(place: int) -> Column:
        own = F.filter(hashes, lambda h: h.bitwiseAND(192) == 64 * place)
        bit = lambda h: F.call_function("shiftleft", F.lit(1).cast("long"), h.bitwiseAND(63).cast("int"))
        return F.aggregate(own, F.lit(0).cast("long"), lambda marks, h: marks.bitwiseOR(bit(h)))

    return F.array(*map(number, range(4)))


def may_be_near(side: str, other: str, most_edits: float) -> Column:
    """Whether two lines, given by columns with these prefixes, differ in no more words and marks than edits are allowed."""

    def lacking(a: str, b: str) -> Column:
        """How many marks of one line the other lacks."""
        own, others = F.col(f"{a}marks"), F.col(f"{b}marks")
        return reduce(add, (F.bit_count(own[k].bitwiseAND(F.bitwise_not(others[k]))) for k in range(4)))

    most = edits(F.greatest(f"{side}n_words", f"{other}n_words"), most_edits)
    return may_link(f"{side}n_words", f"{other}n_words", most_edits) & (F.greatest(lacking(side, other), lacking(other, side)) <= most)


def hash_lines(docs: DataFrame, least_words: int, most_edits: float, blocks: int) -> DataFrame:
    """All lines as (doc_id, row, line, node, n_words, marks, blocks); ``node`` is null for lines that always stay.

    ``row`` tells documents with the same id and different texts apart. ``blocks`` is null where no
    edit is allowed.

    ``node`` is a 64-bit hash of the normalised line, so two of n different lines share one
    with a probability of about n^2 / 2^65.
    """
    lines = docs.select("doc_id", F.xxhash64("text").alias("row"), F.posexplode(F.split("text", "\n")).alias("line", "text"))
    lines = lines.select("doc_id", "row", "line", words_of(F.col("text")).alias("words"))
    n_words, n_letters = F.size("words"), F.length(F.array_join("words", ""))
    kept = (n_letters > 0) & ((n_words >= least_words) | (n_letters >= LEAST_LETTERS))
    lines = lines.select(
        "doc_id", "row", "line", n_words.alias("n_words"), F.when(kept, F.xxhash64("words")).alias("node"),
        F.sort_array(F.array_distinct(F.transform("words", lambda word: F.xxhash64(word)))).alias("circle"),
    )
    lines = simhash_blocks(lines.withColumn("marks", word_marks(F.col("circle"))), blocks)
    return lines.withColumn("blocks", F.when(F.col("node").isNotNull() & (edits(F.col("n_words"), most_edits) > 0), F.col("blocks")))


def shared_blocks(distinct: DataFrame, work: Workspace) -> DataFrame:
    """Rows (block, lines, node, n_words, marks, first, first_n_words, first_marks) for blocks that several lines have.

    ``first`` is one of these lines. Most blocks belong to one line only, so what else is known of
    the lines is added after these are gone.
    """
    keyed = distinct.select("node", F.explode("blocks").alias("block"))
    first = keyed.groupBy("block").agg(F.count("*").alias("lines"), F.min("node").alias("first")).where("lines > 1")
    shared = work.save(keyed.join(first, "block"), "shared-blocks")
    known = distinct.select("node", "n_words", "marks")
    shared = shared.join(known, "node").join(known.select(*(F.col(c).alias(f"first_{c}") for c in known.columns)), F.col("first") == F.col("first_node"))
    shared = work.save(shared.drop("first_node"), "shared")
    work.drop("shared-blocks")
    return shared


def pairs_across(shared: DataFrame, joined: DataFrame, work: Workspace, most_edits: float) -> DataFrame:
    """Pairs (a, b) of lines with a common block that are not connected yet.

    ``home`` is the component of the line that all lines with the block were compared with. One line
    of each pair lies outside it, so pairs inside it are never looked at. Blocks of two lines are done.
    """
    shared = shared.where("lines > 2").select("block", "node", "n_words", "marks", "first")
    for node, component in (("node", "component_id"), ("first", "home")):
        shared = shared.join(joined.withColumnsRenamed({"node": node, "component_id": component}), node, "left")
        shared = shared.withColumn(component, F.coalesce(component, node))
    placed = work.save(shared.select("block", "node", "n_words", "marks", "component_id", "home"), "placed")
    others = placed.where("component_id != home").select(
        "block", *(F.col(c).alias(f"other_{c}") for c in ("node", "n_words", "marks", "component_id"))
    )
    once = (F.col("component_id") == F.col("home")) | (F.col("node") < F.col("other_node"))
    unseen = (F.col("component_id") != F.col("other_component_id")) & (F.col("node") != F.col("home"))
    pairs = placed.join(others, "block").where(unseen & once & may_be_near("", "other_", most_edits))
    return pairs.select(F.least("node", "other_node").alias("a"), F.greatest("node", "other_node").alias("b")).distinct()


def word_symbols(words: Column) -> Column:
    """A text with one character for each word, one of 4096 by the word's hash."""
    digits = F.transform(words, lambda word: F.concat(F.lit("4"), F.substring(F.hex(F.xxhash64(word)), -3, 3)))
    return F.decode(F.unhex(F.array_join(digits, "")), "UTF-16BE")


def verified_pairs(pairs: DataFrame, distinct: DataFrame, docs: DataFrame, work: Workspace, name: str, most_edits: float) -> DataFrame:
    """The pairs of which the longer line's words, times ``most_edits``, are enough edits to get the other."""
    pairs = work.save(pairs, f"{name}-pairs")
    nodes = work.save(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), f"{name}-nodes")
    firsts = work.save(distinct.join(nodes, "node").select("node", "first.*"), f"{name}-firsts")
    docs, _ = split_by_ids(docs, firsts, "doc_id")
    lines = docs.select("doc_id", F.xxhash64("text").alias("row"), F.posexplode(F.split("text", "\n")).alias("line", "text"))
    texts = lines.join(firsts, ["doc_id", "row", "line"]).dropDuplicates(["node"])
    texts = work.save(texts.select("node", word_symbols(words_of(F.col("text"))).alias("words")), f"{name}-texts")
    for side in "ab":
        pairs = pairs.join(texts.withColumnsRenamed({"node": side, "words": f"words_{side}"}), side)
    most = edits(F.greatest(F.length("words_a"), F.length("words_b")), most_edits)
    return pairs.where(F.call_function("levenshtein", "words_a", "words_b", most) >= 0).select("a", "b")


def drop_lines_by_simhash(docs: DataFrame, least_words: int = LEAST_WORDS, most_edits: float = MOST_EDITS, blocks: int = BLOCKS) -> DataFrame:
    """The documents with ``text`` rid of repeated lines, and ``n_dropped``, the number of lines dropped.

    Of each group of linked lines, the occurrence with the smallest (doc_id, line number) stays.
    Rows that agree in doc_id and text are one document: all of them lose the same lines.
    Lines of fewer than ``least_words`` words and fewer than ten letters stay, blank ones too. Null and empty texts come back
    as they are. A text may lose all its lines and is then empty. ``n_chars``, if there, is the new
    length. Other columns stay; an earlier ``n_dropped`` is replaced.
    """
    work = Workspace(docs.sparkSession)
    texts = docs.select("doc_id", "text")
    lines = work.save(hash_lines(texts, least_words, most_edits, blocks), "hashed")
    distinct = lines.where("node IS NOT NULL").groupBy("node").agg(
        F.min(F.struct("doc_id", "line", "row")).alias("first"), F.count("*").alias("n"),
        *(F.first(c).alias(c) for c in ("n_words", "marks", "blocks")),
    )
    distinct = work.save(distinct, "distinct")
    lines = work.save(lines.select("doc_id", "row", "line", "node"), "lines")
    work.drop("hashed")
    shared = shared_blocks(distinct, work)
    pairs = shared.where((F.col("node") != F.col("first")) & may_be_near("", "first_", most_edits))
    pairs = pairs.select(F.col("first").alias("a"), F.col("node").alias("b")).distinct()
    linked = verified_pairs(pairs, distinct, texts, work, "first", most_edits)
    joined = work.save(connected_components(linked, work, "joined"), "joined")
    work.drop("first-pairs", "first-nodes", "first-firsts", "first-texts")
    rest = pairs_across(shared, joined, work, most_edits)
    more = verified_pairs(rest, distinct, texts, work, "rest", most_edits)
    links = more.union(joined.where("node != component_id").select("node", "component_id"))
    groups = work.save(connected_components(links, work, "groups"), "groups")
    work.drop("shared", "placed", "joined", "rest-pairs", "rest-nodes", "rest-firsts", "rest-texts")
    return keep_first_lines(docs, lines, distinct, groups, work)


def run_drop_lines_by_simhash(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_lines_by_simhash(spark.read.parquet(f"{data_dir}/documents.parquet"))
