"""Encoding texts into SentencePiece ids and decoding them again.

The merges of all distinct words of a group of texts run together, in rounds over flat
numpy arrays. The pieces and their scores come from a SentencePiece BPE model file; its
whole configuration (a space before the text, byte fallback) is followed.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchstats.llm.merges import PairTable, WordStore, merge_words
from matchstats.llm.token_counts import GROUP_CHARS, groups_by_size

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
#: Characters that are no piece of their own are symbols from here on, by code point.
CHARACTERS = 1 << 21


class PieceModel:
    """Merge table, byte pieces and spellings of a SentencePiece BPE model."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = range(model.get_piece_size())
        if model.normalize(" a　 ") != f"{SPACE}{SPACE}a　{SPACE}" or any(map(model.is_unused, size)) or not model.is_byte(3):
            raise ValueError(f"{path}: only models without normalisation and with byte fallback are known here")
        pieces = {model.id_to_piece(i): i for i in size if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
            raise ValueError(f"{path}: a piece reaches over the start of a word")
        symbol = lambda part: pieces.get(part, CHARACTERS + ord(part) if len(part) == 1 else None)
        splits = [(symbol(piece[:k]), symbol(piece[k:]), i) for piece, i in pieces.items() for k in range(1, len(piece))]
        left, right, merged = np.array([x for x in splits if None not in x], np.int64).T
        scores = np.array([-model.get_score(i) for i in size])
        self.table = PairTable(left, right, merged, np.unique(scores, return_inverse=True)[1][merged])
        self.characters = {piece: i for piece, i in pieces.items() if len(piece) == 1}
        self.byte_ids = np.zeros(256, np.int32)
        self.spelling = [piece.replace(SPACE, " ").encode() for piece in map(model.id_to_piece, size)]
        for i in filter(model.is_byte, size):
            byte = int(model.id_to_piece(i)[3:5], 16)
            self.byte_ids[byte], self.spelling[i] = i, bytes([byte])
        for i in size:
            if model.is_control(i):
                self.spelling[i] = b""
            elif model.is_unknown(i):
                self.spelling[i] = " ⁇ ".encode()
        # Long runs of spaces merge from the left into the longest such piece, so they can be cut there.
        longest = max(len(piece) for piece in pieces if not piece.strip(SPACE))
        even = model.encode(" " * (5 * longest - 1)) == [pieces[SPACE * longest]] * 5
        cut = f"{SPACE}{{{longest}}}(?={SPACE}{SPACE})|" if even else ""
        self.word = f"{cut}{SPACE}*[^{SPACE}]+|{SPACE}+"

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of each word, flat, and their number per word."""
        points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        distinct, at = np.unique(points, return_inverse=True)
        known = np.array([self.characters.get(chr(p), CHARACTERS + int(p)) for p in distinct], np.int64)
        symbols, lengths = merge_words(known[at], np.array([len(w) for w in words]), self.table)
        other = np.flatnonzero(symbols >= CHARACTERS)
        if not len(other):
            return symbols, lengths
        spelt = [np.frombuffer(chr(s - CHARACTERS).encode(), np.uint8) for s in symbols[other].tolist()]
        width = np.ones(len(symbols), np.int64)
        width[other] = [len(x) for x in spelt]
        word = np.repeat(np.repeat(np.arange(len(words)), lengths), width)
        out = np.repeat(symbols, width)
        out[out >= CHARACTERS] = self.byte_ids[np.concatenate(spelt)]
        return out, np.bincount(word, minlength=len(words))

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(map(self.spelling.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


class PieceEncoder:
    def __init__(self, model: PieceModel):
        self.store, self.split = WordStore(model.encode), re.compile(model.word).findall

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, flat, and their number per text."""
        words, ends = [], []
        for text in texts:
            if text:
                words += self.split(SPACE + text.replace(" ", SPACE))
            ends.append(len(words))
        numbers = self.store.numbers(words)
        sums = np.concatenate(([0], np.cumsum(self.store.lengths[numbers])))
        return self.store.spell(numbers), np.diff(sums[ends], prepend=0)


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``ids``, the SentencePiece ids of the whole text; null and empty texts get none.

    No begin or end ids are added. Other columns stay; an earlier column ``ids`` is replaced.
    """
    docs = docs.drop("ids")
    shared = docs.sparkSession.sparkContext.broadcast(PieceModel(model_path))
    schema = docs.selectExpr("*", "cast(null AS array<int>) AS ids").schema

    def encode(batches):
        encoder = PieceEncoder(shared.value)
        for batch in batches:
            start = 0
            for group in groups_by_size(batch.column("text").to_pylist(), GROUP_CHARS):
                ids, lengths = encoder.encode(group)
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), pa.array(ids, pa.int32()))
                own = batch.slice(start, len(group))
                yield pa.RecordBatch.from_arrays([*own.columns, lists], names=[*batch.schema.names, "ids"])
                start += len(group)

    return docs.mapInArrow(encode, schema)


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Replace or add ``text``, decoded from the column ``ids``; null ids give an empty text."""
    encoded = encoded.withColumn("text", F.lit(None).cast("string"))
    at, ids_at = encoded.columns.index("text"), encoded.columns.index("ids")
    shared = encoded.sparkSession.sparkContext.broadcast(PieceModel(model_path))

    def decode(batches):
        model = shared.value
        for batch in batches:
            lists = batch.column(ids_at)
            texts = [model.decode(ids.values.to_numpy(zero_copy_only=False)) if ids.is_valid else "" for ids in lists]
            columns = [*batch.columns]
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return encoded.mapInArrow(decode, encoded.schema)


def coding_digests(docs: DataFrame, model_path: str) -> DataFrame:
    """Per document the number of ids, and SHA-256 digests of the ids and of the text decoded from them."""
    encoded = encode_pieces(docs.select("doc_id", "text"), model_path)
    hashed = encoded.select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
    )
    decoded = decode_pieces(hashed, model_path)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def run_coding_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return coding_digests(spark.read.parquet(f"{data_dir}/documents.parquet"), os.path.join(folder, MODEL))
