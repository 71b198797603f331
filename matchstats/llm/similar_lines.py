"""Removing lines that occur again, exactly or nearly, anywhere in a corpus.

Lines are normalised, and those with a high edit similarity, counted in words, are linked. Of each
connected group of lines one occurrence stays. All of it runs as DataFrame operations.

A line's distinct words are ordered rarest first. Of two linked lines, each lacks at most as many of
the other's words as edits are allowed, so their first common word stands among that many words and
one more in both. Lines are joined on these words, and no linked pair is missed. Lines with a word in
common are first compared with one of them only, the most ordinary one. After that, only pairs that are
not yet connected are looked for; where many lines share a word, they must share a second one as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchstats.llm.components import connected_components
from matchstats.llm.shared import Workspace
from matchstats.operators.id_filter import split_by_ids

#: Lines of fewer words stay wherever they are, unless they have so many letters and digits.
LEAST_WORDS, LEAST_LETTERS = 5, 10
#: Edits (words put in, left out or replaced) per word of the longer line that linked lines may be apart.
MOST_EDITS = 0.2

#: Words are counted in so many slots, over one in so many documents: the order of words needs no exact counts.
SLOTS, COUNTED = 1 << 16, 8
#: Where more lines share a word, they are joined on two words.
MANY_LINES = 400
#: Letters of scripts that put no spaces between words; each counts as a word.
UNSPACED = r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])"


def normalised(line: Column) -> Column:
    """Letters, their marks and digits in lower case, with one space for anything between words."""
    return F.trim(F.lower(F.regexp_replace(F.regexp_replace(line, UNSPACED, " $1 "), r"[^\p{L}\p{M}\p{N}]+", " ")))


def edits(n_words: Column, most_edits: float) -> Column:
    return F.floor(n_words * most_edits).cast("int")


def word_levels(docs: DataFrame) -> bytearray:
    """For each slot of word hashes how often its words occur, as a power of two."""
    some = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(COUNTED)) == 0)
    words = some.select(F.explode(F.split(normalised(F.col("text")), " ")).alias("word"))
    counts = words.groupBy(F.xxhash64("word").bitwiseAND(SLOTS - 1).alias("slot")).count()
    levels = bytearray(SLOTS)
    for slot, n in counts.collect():
        levels[slot] = min(31, n.bit_length())
    return levels


def rarest_words(text: Column, n_words: Column, levels: bytearray, most_edits: float) -> Column:
    """The first distinct words as numbers of 32 bits, level first: twice as many as a join needs, and two more."""
    known = F.lit(levels)

    def number(h: Column) -> Column:
        level = F.ascii(F.substring(known, h.bitwiseAND(SLOTS - 1).cast("int") + 1, 1).cast("string"))
        return (F.shiftleft(level, 26) + F.shiftrightunsigned(h, 38).cast("int")).cast("int")

    numbers = F.transform(F.transform(F.split(text, " "), lambda word: F.xxhash64(word)), number)
    return F.slice(F.sort_array(F.array_distinct(numbers)), 1, 2 * edits(n_words, most_edits) + 4)


def hash_lines(docs: DataFrame, levels: bytearray, least_words: int, most_edits: float) -> DataFrame:
    """All lines as (doc_id, row, line, node, n_words, words); ``node`` is null for lines that always stay.

    ``row`` tells documents with the same id and different texts apart.

    ``node`` is a 64-bit hash of the normalised line, so two of n different lines share one
    with a probability of about n^2 / 2^65.
    """
    lines = docs.select("doc_id", F.xxhash64("text").alias("row"), F.posexplode(F.split("text", "\n")).alias("line", "text"))
    lines = lines.select("doc_id", "row", "line", normalised(F.col("text")).alias("text"))
    n_letters = F.length(F.replace("text", F.lit(" "))).alias("n_letters")
    lines = lines.select("*", n_letters, (F.length("text") - n_letters + 1).alias("n_words"))
    kept = (F.col("n_letters") > 0) & ((F.col("n_words") >= least_words) | (F.col("n_letters") >= LEAST_LETTERS))
    words = rarest_words(F.col("text"), F.col("n_words"), levels, most_edits)
    return lines.select(
        "doc_id", "row", "line", F.when(kept, F.xxhash64("text")).alias("node"), "n_words", F.when(kept, words).alias("words")
    )


def may_link(n: str, other_n: str, most_edits: float) -> Column:
    return F.abs(F.col(n) - F.col(other_n)) <= edits(F.greatest(n, other_n), most_edits)


def shared_words(distinct: DataFrame, work: Workspace, most_edits: float) -> DataFrame:
    """Rows (word, node, n_words, lines, first, first_n) for words that several lines have among their rarest.

    ``first`` is the line whose rarest words are the most frequent ones: among edited copies, the original.
    """
    own = F.slice("words", 1, edits(F.col("n_words"), most_edits) + 1)
    rank = -F.element_at(own, -1)
    keyed = distinct.select("node", "n_words", rank.alias("rank"), F.explode(own).alias("word"))
    first = keyed.groupBy("word").agg(F.count("*").alias("lines"), F.min(F.struct("rank", "node", "n_words")).alias("first"))
    first = first.where("lines > 1").select("word", "lines", F.col("first.node").alias("first"), F.col("first.n_words").alias("first_n"))
    return work.save(keyed.drop("rank").join(first, "word"), "shared")


def pairs_across(shared: DataFrame, distinct: DataFrame, joined: DataFrame, work: Workspace, most_edits: float) -> DataFrame:
    """Pairs (a, b) of lines with a common word that are not connected yet.

    ``home`` is the component of the line that all lines with the word were compared with. One line
    of each pair lies outside it, so pairs inside it are never looked at. Words of two lines are done.
    """
    shared = shared.where("lines > 2").select("word", "node", "n_words", "first")
    for node, component in (("node", "component_id"), ("first", "home")):
        shared = shared.join(joined.withColumnsRenamed({"node": node, "component_id": component}), node, "left")
        shared = shared.withColumn(component, F.coalesce(component, node))
    placed = work.save(shared.select("word", "node", "n_words", "component_id", "home"), "placed")
    open_words = placed.groupBy("word").agg(F.count("*").alias("lines"), F.count_if(F.col("component_id") != F.col("home")).alias("outside"))
    placed = placed.join(open_words.where("outside > 0").select("word", "lines"), "word")

    # Two lines with two common words have the first two among these; with one only, both lines are all but repetitions of it.
    most = edits(F.col("n_words"), most_edits)
    after = F.filter(F.slice("words", 1, most + 2), lambda word: word > F.col("word"))
    after = F.when(F.size("words") <= most + 1, F.concat(after, F.array(F.lit(-1)))).otherwise(after)
    many = placed.where(F.col("lines") > MANY_LINES).join(distinct.select("node", "words"), "node")
    many = many.withColumn("second", F.explode(after)).drop("words")
    placed = placed.where(F.col("lines") <= MANY_LINES).withColumn("second", F.lit(-2)).unionByName(many)
    placed = work.save(placed.drop("lines"), "placed-again")
    work.drop("shared", "placed")

    others = placed.where("component_id != home").select(
        "word", "second", *(F.col(c).alias(f"other_{c}") for c in ("node", "n_words", "component_id"))
    )
    once = (F.col("component_id") == F.col("home")) | (F.col("node") < F.col("other_node"))
    apart = F.col("component_id") != F.col("other_component_id")
    pairs = placed.join(others, ["word", "second"]).where(apart & once & may_link("n_words", "other_n_words", most_edits))
    return pairs.select(F.least("node", "other_node").alias("a"), F.greatest("node", "other_node").alias("b")).distinct()


def without_unlike(pairs: DataFrame, distinct: DataFrame, most_edits: float) -> DataFrame:
    """Drop pairs of which one line lacks more of the other's rarest words than edits are allowed."""
    for side in "ab":
        own = distinct.select(F.col("node").alias(side), F.col("n_words").alias(f"n_{side}"), F.col("words").alias(f"words_{side}"))
        pairs = pairs.join(own, side)

    def last(side: str) -> Column:
        """Up to this number all words of the line are known."""
        cut = F.size(f"words_{side}") == 2 * edits(F.col(f"n_{side}"), most_edits) + 4
        return F.when(cut, F.element_at(f"words_{side}", -1)).otherwise(F.lit(2**31 - 1))

    pairs = pairs.withColumn("last", F.least(last("a"), last("b")))
    for side, other in ("ab", "ba"):
        known = F.filter(f"words_{side}", lambda word: word <= F.col("last"))
        pairs = pairs.where(F.size(F.array_except(known, f"words_{other}")) <= edits(F.col(f"n_{side}"), most_edits))
    return pairs.select("a", "b")


def word_symbols(text: Column) -> Column:
    """A text with one character for each word, one of 4096 by the word's hash."""
    digits = F.transform(F.split(text, " "), lambda word: F.concat(F.lit("4"), F.substring(F.hex(F.xxhash64(word)), -3, 3)))
    return F.decode(F.unhex(F.array_join(digits, "")), "UTF-16BE")


def verified_pairs(pairs: DataFrame, distinct: DataFrame, docs: DataFrame, work: Workspace, name: str, most_edits: float) -> DataFrame:
    """The pairs of which the longer line's words, times ``most_edits``, are enough edits to get the other."""
    pairs = work.save(without_unlike(pairs, distinct, most_edits), f"{name}-pairs")
    nodes = work.save(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), f"{name}-nodes")
    docs, _ = split_by_ids(docs, distinct.join(nodes, "node").select("first.doc_id"), "doc_id")
    lines = docs.select(F.explode(F.split("text", "\n")).alias("text")).select(normalised(F.col("text")).alias("text"))
    texts, _ = split_by_ids(lines.select(F.xxhash64("text").alias("node"), "text"), nodes, "node")
    texts = texts.groupBy("node").agg(F.min("text").alias("text")).join(nodes, "node")
    texts = work.save(texts.select("node", word_symbols(F.col("text")).alias("words")), f"{name}-texts")
    for side in "ab":
        pairs = pairs.join(texts.withColumnsRenamed({"node": side, "words": f"words_{side}"}), side)
    most = edits(F.greatest(F.length("words_a"), F.length("words_b")), most_edits)
    return pairs.where(F.call_function("levenshtein", "words_a", "words_b", most) >= 0).select("a", "b")


def keep_first_lines(docs: DataFrame, lines: DataFrame, distinct: DataFrame, groups: DataFrame, work: Workspace) -> DataFrame:
    """The documents without all but the first line of each group of linked ``distinct`` lines."""
    grouped = distinct.join(groups, "node")
    stays = grouped.groupBy("component_id").agg(F.min("first").alias("stays"))
    grouped = grouped.join(stays, "component_id").select("node", "stays")
    alone = distinct.where("n > 1").join(groups, "node", "left_anti").select("node", F.col("first").alias("stays"))
    stays = work.save(grouped.union(alone), "stays")

    marked = lines.select("doc_id", "row", "line", "node").join(stays, "node", "left").select(
        "doc_id", "row", "line", F.coalesce(F.struct("doc_id", "line", "row") != F.col("stays"), F.lit(False)).alias("drop")
    )
    marked = marked.groupBy("doc_id", F.col("row").alias("_row")).agg(F.array_sort(F.collect_set(F.struct("line", "drop"))).alias("_lines"))
    marked = marked.withColumn("_dropped", F.size(F.filter("_lines", lambda x: x["drop"])).cast("long"))
    marked = work.save(marked.where("_dropped > 0"), "marked")
    left = F.filter(F.arrays_zip(F.split("text", "\n").alias("text"), F.col("_lines").alias("mark")), lambda x: ~x["mark"]["drop"])
    text = F.when(F.col("_dropped") > 0, F.array_join(F.transform(left, lambda x: x["text"]), "\n")).otherwise(F.col("text"))
    changed, same = split_by_ids(docs.drop("n_dropped"), marked, "doc_id")
    changed = changed.withColumn("_row", F.xxhash64("text")).join(marked, ["doc_id", "_row"], "left").withColumn("text", text)
    found = changed.drop("_lines", "_row").unionByName(same.withColumn("_dropped", F.lit(0).cast("long")))
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    kept = [column for column in docs.columns if column != "n_dropped"]
    return found.select(*kept, F.coalesce("_dropped", F.lit(0)).alias("n_dropped"))


def drop_repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS, most_edits: float = MOST_EDITS) -> DataFrame:
    """The documents with ``text`` rid of repeated lines, and ``n_dropped``, the number of lines dropped.

    Of each group of linked lines, the occurrence with the smallest (doc_id, line number) stays.
    Rows that agree in doc_id and text are one document: all of them lose the same lines.
    Lines of fewer than ``least_words`` words and fewer than ten letters stay, blank ones too. Null and empty texts come back
    as they are. A text may lose all its lines and is then empty. ``n_chars``, if there, is the new
    length. Other columns stay; an earlier ``n_dropped`` is replaced.
    """
    work = Workspace(docs.sparkSession)
    texts = docs.select("doc_id", "text")
    lines = work.save(hash_lines(texts, word_levels(texts), least_words, most_edits), "lines")
    distinct = lines.where("node IS NOT NULL").groupBy("node").agg(
        F.min(F.struct("doc_id", "line", "row")).alias("first"), F.count("*").alias("n"),
        F.min("n_words").alias("n_words"), F.min("words").alias("words"),
    )
    distinct = work.save(distinct, "distinct")
    shared = shared_words(distinct, work, most_edits)
    pairs = shared.where((F.col("node") != F.col("first")) & may_link("n_words", "first_n", most_edits))
    pairs = pairs.select(F.least("node", "first").alias("a"), F.greatest("node", "first").alias("b")).distinct()
    linked = verified_pairs(pairs, distinct, texts, work, "first", most_edits)
    joined = work.save(connected_components(linked, work, "joined"), "joined")
    rest = pairs_across(shared, distinct, joined, work, most_edits)
    more = verified_pairs(rest, distinct, texts, work, "rest", most_edits)
    work.drop("placed-again")
    links = more.union(joined.where("node != component_id").select("node", "component_id"))
    groups = connected_components(links, work, "groups")
    groups = work.save(groups, "groups")
    return keep_first_lines(docs, lines, distinct, groups, work)


def run_drop_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_repeated_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
