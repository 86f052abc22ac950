"""Cleaning a document table for training, stage by stage.

    python corpus_pipeline.py DATA_DIR

Toxic documents go; lines repeated on many sites stay once; one document of
each near-duplicate group stays; benchmark passages are cut out; the rest is
encoded as tokens.  Each stage is stored before the next one reads it, so a
stopped run loses one stage at most and no stage computes an earlier one again.

DATA_DIR holds the tables documents, labels and benchmark.  Every stage but
the last returns the columns of documents; the last adds token_ids.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagscope.llm import byte_bpe, decontamination, line_dedup, simhash_dedup, toxicity
from lagscope.llm.common import fresh_name, read_table, stored


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents scored below the toxicity threshold."""
    model = toxicity.fit_toxicity(docs, toxicity.training_labels(spark, data_dir))
    return toxicity.drop_toxic(docs, model)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines from other sites; those with nothing left go."""
    removed = fresh_name(docs, "removed_lines")
    shorter = line_dedup.remove_widespread_lines(docs, removed=removed)
    emptied = (F.col(removed) > 0) & ~F.col("text").rlike(r"\S")
    return shorter.where(~emptied).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return simhash_dedup.keep_one_per_group(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    return decontamination.remove_passages(docs, read_table(spark, data_dir, "benchmark"))


def with_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their token ids, and the text decoded from them."""
    tokens = byte_bpe.encoded(docs, byte_bpe.load_vocabulary(spark))
    return tokens.withColumn("text", F.col("decoded").cast("string")).drop("decoded")


STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_repeated_lines),
    ("near_dedup", without_near_duplicates),
    ("decontamination", without_benchmark),
    ("byte_bpe", with_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of `data_dir` after all stages."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline-{name}")
    return docs


if __name__ == "__main__":
    session = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    print(f"{run(session, sys.argv[1]).count()} documents")
