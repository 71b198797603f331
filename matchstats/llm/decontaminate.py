"""Benchmark decontamination: find benchmark passages inside training documents.

Benchmark texts are cut into windows of ten consecutive words. A hash set of the
windows is broadcast, every window of every document is looked up in it, and each
hit is confirmed by comparing the words themselves. Words are runs of ASCII letters,
digits and non-ASCII characters, with A-Z in lower case.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchstats.llm.words import byte_class, hash_words, join_hashes, text_slices

WINDOW = 10
#: Benchmark text that one broadcast may hold. A larger benchmark is scanned for in several passes.
BROADCAST_BYTES = 64 << 20

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
IN_WORD = byte_class([(0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)])
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


class Windows:
    """The windows of some benchmark items, by length, as sorted hashes and as exact text."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.items: dict[str, set[str]] = defaultdict(set)
        for item_id, text in items:
            words = WORD.findall(text.translate(LOWER))
            width = min(window, len(words))
            for k in range(len(words) - width + 1 if words else 0):
                self.items[" ".join(words[k : k + width])].add(item_id)
        by_width = defaultdict(list)
        for text in self.items:
            by_width[text.count(" ") + 1].append(text)
        self.hashes = {}
        for width, texts in by_width.items():
            _, data, offsets = next(_one_slice(pa.array(texts)))
            hashes, _, _, _ = hash_words(data, offsets, IN_WORD)
            self.hashes[width] = np.unique(join_hashes(hashes, width)[::width])

    def scan(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, np.ndarray, set[str]]]:
        """For each text its number of words, which of them lie in a window, and the items found."""
        hashes, starts, ends, first_word = hash_words(data, offsets, IN_WORD)
        hit = np.zeros(len(hashes), dtype=bool)
        found: dict[int, set[str]] = defaultdict(set)
        text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(first_word))
        for width, known in self.hashes.items():
            joined = join_hashes(hashes, width)
            at = np.minimum(np.searchsorted(known, joined), len(known) - 1)
            for k in np.flatnonzero(known[at] == joined):
                if text_of[k] != text_of[k + width - 1]:
                    continue
                words = [bytes(data[starts[i] : ends[i]]).decode("utf-8").translate(LOWER) for i in range(k, k + width)]
                items = self.items.get(" ".join(words))
                if items:
                    hit[k : k + width] = True
                    found[int(text_of[k])] |= items
        for n in range(len(offsets) - 1):
            yield hit[first_word[n] : first_word[n + 1]], found.get(n, set())


def _one_slice(texts: pa.Array):
    whole = texts.cast(pa.large_string())
    _, offsets, data = whole.buffers()
    yield 0, np.frombuffer(data, np.uint8), np.frombuffer(offsets, np.int64)[: len(whole) + 1]


def _item_blocks(benchmark: DataFrame, limit: int) -> Iterator[list[tuple[str, str]]]:
    """The benchmark in blocks of at most ``limit`` characters (or one longer item)."""
    block, size = [], 0
    items = benchmark.where(F.col("text").isNotNull()).select(F.col("item_id").cast("string"), "text")
    for item_id, text in items.toLocalIterator():
        if block and size + len(text) > limit:
            yield block
            block, size = [], 0
        block.append((str(item_id), text))
        size += len(text)
    yield block


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_words`` and ``found_items`` to each document.

    ``hit_words`` has one bit for each word of the text, set where the word lies in a
    benchmark window, and ``n_hit`` counts them. ``found_items`` lists the ids (as strings,
    in order) of the items with a window in the text. An item of fewer than ``window``
    words is one window of its own length; an item without words is never found. Null and
    empty texts have no words and no hits. Other columns of ``docs`` stay as they are;
    columns that already bear one of these names are replaced.
    """
    docs = docs.drop("n_words", "n_hit", "hit_words", "found_items")
    text_at, width = docs.columns.index("text"), len(docs.columns)
    marked = docs.selectExpr(
        "*", "0L AS n_words", "0L AS n_hit", "cast(null AS binary) AS hit_words", "cast(null AS array<string>) AS found_items"
    )
    schema = marked.schema
    for block in _item_blocks(benchmark, broadcast_bytes):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def scan(batches, shared=shared):
            windows = Windows(shared.value, window)
            for batch in batches:
                hits, items = [], []
                for _, data, offsets in text_slices(batch.column(text_at)):
                    for hit, found in windows.scan(data, offsets):
                        hits.append(hit)
                        items.append(found)
                earlier = zip(batch.column(width + 2).to_pylist(), batch.column(width + 3).to_pylist())
                for k, (bits, found) in enumerate(earlier):
                    if bits:
                        hits[k] = hits[k] | np.unpackbits(np.frombuffer(bits, np.uint8), count=len(hits[k])).astype(bool)
                    items[k] = sorted(items[k].union(found or ()))
                yield pa.RecordBatch.from_arrays(
                    [
                        *batch.columns[:width],
                        pa.array([len(hit) for hit in hits], pa.int64()),
                        pa.array([int(hit.sum()) for hit in hits], pa.int64()),
                        pa.array([np.packbits(hit).tobytes() for hit in hits], pa.binary()),
                        pa.array(items, pa.list_(pa.string())),
                    ],
                    names=batch.schema.names,
                )

        marked = marked.mapInArrow(scan, schema)
    return marked


def contamination_report(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: words, words inside benchmark windows, items found and their digest.

    ``items_sha256`` is the SHA-256 of the found item ids, sorted as strings and joined by commas.
    """
    found = find_benchmark_passages(docs.select("doc_id", "text"), benchmark, window)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("found_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found_items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that hold no benchmark window, with the columns they came with.

    Items of fewer than ``window`` words are left out here: phrases that short also
    occur in texts that never saw the benchmark.
    """
    words = F.regexp_count(F.translate("text", ascii_uppercase, ascii_lowercase), F.lit(WORD.pattern))
    found = find_benchmark_passages(docs, benchmark.where(words >= window), window)
    return found.where("n_hit = 0").select(*docs.columns)


def run_contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return contamination_report(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
