"""Prepares ``documents`` for language-model training, stage by stage.

Every stage works on all rows that the one before kept.  Its result is written
as Parquet to the cluster's shared folder and read again, so a lost executor
never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdbook.llm import bpe, classifier, decontamination, exact_dedup, simhash
from herdbook.session import new_run_id, work_dir
from herdbook.sources.parquet import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    return classifier.drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group with equal texts."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group linked by SimHash fingerprints: that
    with the smallest id."""
    return simhash.drop_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a test item."""
    return decontamination.drop_leaking(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the documents left, and the digest of each text decoded from them."""
    tokens = bpe.encode_texts(docs, bpe.vocabulary_path())
    return tokens.withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``: ``doc_id``, ``ids``, ``decoded_sha256`` and
    ``n_tokens`` of every document kept."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{work_dir(spark)}/corpus-{new_run_id()}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
