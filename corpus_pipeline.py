"""Preparing a document corpus for training, in five stages.

Each stage takes (spark, docs, data_dir) and returns the documents that it keeps; ``run``
writes each result to the shared folder and reads it back for the next stage. The last
stage returns token ids instead of texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchstats.llm.decontaminate import drop_contaminated
from matchstats.llm.languages import keep_identified
from matchstats.llm.piece_coding import MODEL, encode_pieces
from matchstats.llm.shared import Workspace
from matchstats.llm.simhash_lines import drop_lines_by_simhash
from matchstats.llm.similar_documents import keep_one_of_each_group


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents whose language can't be told: those without a letter."""
    return keep_identified(docs)


def drop_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one occurrence of each line; documents that lose all their lines go."""
    found = drop_lines_by_simhash(docs)
    return found.where((F.col("n_dropped") == 0) | (F.trim("text") != "")).select(*docs.columns)


def drop_similar_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return keep_one_of_each_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token ids in place of their texts."""
    encoded = encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
    return encoded.drop("text").withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("language identification", identify_language),
    ("line deduplication", drop_lines),
    ("document deduplication", drop_similar_documents),
    ("benchmark decontamination", drop_benchmark_passages),
    ("token encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, applied to the documents of a folder."""
    work = Workspace(spark)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = work.save(stage(spark, docs, data_dir), f"stage-{number}")
    return docs
