"""Counting the tokens of texts under a byte-level BPE vocabulary.

Texts are cut into pre-tokens, the distinct ones are merged together as ragged numpy
arrays, and the symbols that remain are counted.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from matchstats.llm.merges import PairTable, WordStore, merge_words

VOCABULARY = "byte_bpe_50k.json"
#: A document with more tokens than this is over the limit.
TOKEN_LIMIT = 1024
#: Texts are encoded in groups of about this many characters.
GROUP_CHARS = 1 << 18

#: How byte-level vocabularies split a text before merging.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> list[str]:
    """The character that stands for each byte: itself where printable, else one from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class ByteVocabulary:
    """The parts of a byte-level BPE vocabulary file that counting needs."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model, splitter = content["model"], content["pre_tokenizer"]
        if model["type"] != "BPE" or splitter["type"] != "ByteLevel" or splitter["add_prefix_space"] or content["normalizer"]:
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        ids = model["vocab"]
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        self.byte_ids = np.array([ids[c] for c in byte_letters()], np.int32)
        columns = [[ids[a] for a, _ in pairs], [ids[b] for _, b in pairs], [ids[a + b] for a, b in pairs], range(len(pairs))]
        self.table = PairTable(*(np.array(x, np.int64) for x in columns))
        self.whole = [token["content"] for token in content["added_tokens"]]

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        raw = [word.encode("utf-8") for word in words]
        data = np.frombuffer(b"".join(raw), np.uint8)
        return merge_words(self.byte_ids[data], np.array([len(x) for x in raw]), self.table)


def groups_by_size(texts: list[str | None], limit: int):
    """Cut a list of texts into runs of about ``limit`` characters; null counts as empty."""
    group, size = [], 0
    for text in texts:
        group.append(text or "")
        size += len(group[-1])
        if size >= limit:
            yield group
            group, size = [], 0
    if group:
        yield group


class TokenCounter:
    def __init__(self, vocabulary: ByteVocabulary):
        self.store = WordStore(vocabulary.encode)
        self.split = regex.compile(PRE_TOKEN).findall
        self.whole = re.compile("|".join(map(re.escape, sorted(vocabulary.whole, key=len, reverse=True))) or r"(?!)")

    def count(self, texts: list[str]) -> np.ndarray:
        words, ends, extra = [], [], []
        for text in texts:
            parts = self.whole.split(text)
            for part in parts:
                words += self.split(part)
            ends.append(len(words))
            extra.append(len(parts) - 1)
        numbers = self.store.numbers(words)
        sums = np.concatenate(([0], np.cumsum(self.store.lengths[numbers])))
        return np.diff(sums[ends], prepend=0) + extra


def count_tokens(docs: DataFrame, vocabulary_path: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Per document its UTF-8 length, its number of tokens, and whether that is over ``limit``.

    No begin, end or padding tokens are added, and nothing is cut off. A special token's
    string inside a text counts as that one token. Null and empty texts have no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ByteVocabulary(vocabulary_path))

    def count(batches):
        counter = TokenCounter(shared.value)
        for batch in batches:
            groups = groups_by_size(batch.column("text").to_pylist(), GROUP_CHARS)
            tokens = np.concatenate([np.zeros(0, np.int64), *map(counter.count, groups)])
            yield pa.RecordBatch.from_arrays(
                [*batch.select(["doc_id", "n_bytes"]).columns, pa.array(tokens), pa.array(tokens > limit)],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    sized = docs.selectExpr("doc_id", "text", "cast(coalesce(octet_length(text), 0) AS long) AS n_bytes")
    return sized.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def run_count_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), os.path.join(folder, VOCABULARY))
