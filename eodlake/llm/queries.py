"""Runnable jobs over a folder of tables: each reads its whole table and returns one digest row per input row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eodlake.llm import (
    captures,
    decontamination,
    hard_negatives,
    language_model,
    languages,
    mixing,
    personal_data,
    quality,
    secret_scan,
    simhash,
    substrings,
    whitening,
)
from eodlake.session import run_dir


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _fold(folds: int) -> Column:
    """The fold of a document by its id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the line-first cleaner for every document."""
    return quality.judge_documents(_documents(spark, data_dir)).drop("clean_text")


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of personal data in every document."""
    return personal_data.scan_personal_data(_documents(spark, data_dir), redacted=False)


def mix_to_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mixture takes from every document."""
    plan = mixing.mixture_plan(_documents(spark, data_dir))
    return plan.withColumn("taken", F.col("size") * F.col("copies"))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, scanned once per distinct content."""
    scanned = secret_scan.scan_versions(_documents(spark, data_dir), run_dir(spark, "secret-ledger"))
    base = [r.kind for r in secret_scan.RULES[:3]]
    certain = F.filter("found", lambda s: s["kind"].isin(base))
    return scanned.select(
        "doc_id",
        *[secret_scan.count_kind(F.col("found"), k).alias(f"n_{k}") for k in base],
        F.sha2(secret_scan.join_spans(certain), 256).alias("base_sha256"),
        secret_scan.join_spans(F.col("found")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    groups = simhash.near_duplicates(_documents(spark, data_dir))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and where it stands."""
    return decontamination.benchmark_matches(
        _documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet")
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to WARC archives, then looked up in their index and read back."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    folder = run_dir(spark, "web-captures")
    captures.write_captures(pages, folder)
    return captures.read_captures(pages, folder, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def remove_recurring_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document lie in passages that recur, and the digest of the rest."""
    found = substrings.remove_recurring(_documents(spark, data_dir), texts=False)
    return found.select("doc_id", "n_words", "n_removed", "kept_sha256")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = _documents(spark, data_dir).withColumn("held_out", _fold(3) == 1)
    return languages.identify_languages(docs, docs.where("not held_out"), carry=("doc_id", "held_out"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a language model learned from four fifths of them."""
    docs = _documents(spark, data_dir).withColumn("held_out", _fold(5) == 1)
    return language_model.score_documents(docs, docs.where("not held_out"), carry=("doc_id", "held_out"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding along its leading whitened components, one row for each."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    model = whitening.fit_whitening(rows)
    shares = F.array(*[F.lit(float(v / model.trace)) for v in model.variances]) if model else F.array().cast("array<double>")
    return whitening.whiten(rows, model=model).select(
        "vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")
    ).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n if model else 0).cast("long").alias("n"),
        F.col("deviation").cast("long").alias("deviation"),
        "whitened",
        F.get(shares, F.col("at")).alias("explained"),
        F.lit(model.identity_error if model else 0.0).alias("identity_error"),
    )


def hard_negatives_of_hundredths(embeddings: DataFrame) -> DataFrame:
    """Hard negatives of every hundredth embedding, for each of its nearest positives."""
    return hard_negatives.mine_hard_negatives(embeddings, F.coalesce(F.col("vec_id") % 100 == 0, F.lit(False)))
