"""From raw documents to a training mixture, in stages that each write their result.

``run(spark, data_dir)`` reads ``documents`` (and ``benchmark``) under the folder, removes documents of poor
quality, near-duplicates, documents that hold benchmark items and documents with secrets, and mixes the sources
of what is left to their target weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eodlake.llm import decontamination, mixing, quality, secret_scan, simhash
from eodlake.session import discarding_intermediates, run_dir


def clean(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove failed lines, and documents that fail as a whole."""
    return quality.keep_clean(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that hold a benchmark item."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def drop_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that hold a secret."""
    return secret_scan.keep_without_secrets(docs, run_dir(spark, "secret-ledger"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin documents until the sources have their target weights."""
    return mixing.mix_sources(docs)


STAGES = [
    ("quality rules", clean),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", drop_secrets),
    ("source mixing", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training mixture of the documents under ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = run_dir(spark, f"corpus-{name.replace(' ', '-')}")
        with discarding_intermediates():
            stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
