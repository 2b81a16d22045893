"""Secret scanning over every version of a file, with a ledger of contents already scanned.

A version's content is addressed by its SHA-256. The ledger holds one row per content and set of rule
versions applied to it, so a later run scans only contents it has not seen, or seen content with
rules that are new or changed. Hits count only if the rule version that made them is still in use.
Findings are kept per content and joined back to every version.

Only column functions are used. The position of a match follows from the lengths of the pieces
between matches; those lengths, not texts, are summed by a window per content and rule.
Null and empty texts have no findings, repeated rows get equal results, and an empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eodlake.functions.joins import broadcast_if_bounded
from eodlake.llm.rows import pack, unpack
from eodlake.session import materialize

# Contents with findings, 64 characters each, that are sent to every task at most; beyond it the join shuffles.
FINDINGS_MAX = 500_000


class Rule(NamedTuple):
    """A pattern; a match counts if the given group has at least ``least`` characters."""

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 0
    # A cheaper pattern that every match contains, tried first.
    hint: str | None = None

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


_NAMES = "password|passwd|secret|token|api_?key"
RULES = (
    Rule(
        "assign",
        1,
        rf"""((?i:{_NAMES}))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
        rf"""(?i:{_NAMES})["']?\x20*[:=]""",
    ),
    Rule("access", 1, r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", 1, r"[0-9a-f]{16,}"),
    Rule("private_key", 1, r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", 1, r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("web_token", 1, r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
)
LEDGER_SCHEMA = (
    "content string, rules array<string>, "
    "hits array<struct<kind: string, steps: array<struct<gap: int, size: int, counts: boolean>>>>"
)


def content_key(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _steps(text: Column, rule: Rule) -> Column:
    """For each match, in order: characters since the last match, its length, and whether it counts."""
    pattern = F.lit(rule.pattern)
    gaps = F.split(text, rule.pattern, -1)
    whole = F.regexp_extract_all(text, pattern, F.lit(0))
    judged = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else whole
    return F.zip_with(
        F.slice(gaps, 1, F.size(whole)),
        F.arrays_zip(whole.alias("whole"), judged.alias("judged")),
        lambda gap, hit: F.struct(
            F.char_length(gap).alias("gap"),
            F.char_length(hit["whole"]).alias("size"),
            (F.char_length(hit["judged"]) >= rule.least).alias("counts"),
        ),
    )


def _read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger so far; empty before the first run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def scan_new_contents(versions: DataFrame, ledger_path: str, text: str = "text", rules: Sequence[Rule] = RULES) -> None:
    """Scan what the ledger lacks and append it."""
    spark = versions.sparkSession
    seen = _read_ledger(spark, ledger_path).groupBy("content").agg(F.flatten(F.collect_set("rules")).alias("seen"))
    contents = (
        versions.select(F.coalesce(F.col(text), F.lit("")).alias("body"))
        .groupBy(F.sha2("body", 256).alias("content"))
        .agg(F.first("body").alias("body"))
    )
    wanted = F.array(*[F.lit(r.key) for r in rules])
    todo = contents.join(seen, "content", "left").withColumn(
        "rules", F.array_except(wanted, F.coalesce("seen", F.array().cast("array<string>")))
    )
    hits = [
        F.when(
            F.array_contains("rules", r.key) & F.col("body").rlike(r.hint or r.pattern),
            F.struct(F.lit(r.kind).alias("kind"), _steps(F.col("body"), r).alias("steps")),
        )
        for r in rules
    ]
    todo.where(F.size("rules") > 0).select(
        "content", "rules", F.filter(F.array(*hits), lambda hit: hit.isNotNull()).alias("hits")
    ).write.mode("append").parquet(ledger_path)


def findings(spark: SparkSession, ledger_path: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """(content, found) with found the sorted (start, order, kind, end) of every content that has any."""
    hit = _read_ledger(spark, ledger_path).where(F.size("hits") > 0).select("content", "rules", F.explode("hits").alias("hit"))
    # A ledger row names the rule versions its hits come from; those of revised and withdrawn rules are left out.
    current = F.create_map(*[F.lit(x) for r in rules for x in (r.kind, r.key)])
    step = hit.where(F.array_contains("rules", current[F.col("hit.kind")])).select("content", "hit.kind", F.posexplode("hit.steps").alias("at", "step")).select(
        "content", "kind", "at", "step.*"
    )
    so_far = Window.partitionBy("content", "kind").orderBy("at")
    end = F.sum(F.col("gap") + F.col("size")).over(so_far.rowsBetween(Window.unboundedPreceding, 0))
    order = F.array_position(F.array(*[F.lit(r.kind) for r in rules]), F.col("kind")).cast("int")
    placed = step.withColumn("end", end).where("counts")
    return placed.groupBy("content").agg(
        F.array_sort(
            F.collect_list(F.struct((F.col("end") - F.col("size")).alias("start"), order.alias("order"), "kind", "end"))
        ).alias("found")
    )


def join_spans(found: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(found: Column, kind: str) -> Column:
    """How many of the spans are of one kind."""
    return F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long")


def scan_versions(
    versions: DataFrame, ledger_path: str, text: str = "text", carry: Sequence[str] = ("doc_id",), rules: Sequence[Rule] = RULES
) -> DataFrame:
    """The carried columns of every version with the secrets found in its content (an empty list if none)."""
    scan_new_contents(versions, ledger_path, text, rules)
    # Written first, so that the join reads plain rows and can split a content with very many versions.
    found = materialize(findings(versions.sparkSession, ledger_path, rules), "findings").withColumnRenamed("content", "_content")
    keyed = versions.select(*carry, content_key(F.col(text)).alias("_key"))
    nothing = F.array().cast("array<struct<start: bigint, order: int, kind: string, end: bigint>>")
    return keyed.join(found, F.col("_key") == F.col("_content"), "left").select(
        *carry, F.coalesce("found", nothing).alias("found")
    )


def keep_without_secrets(docs: DataFrame, ledger_path: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The documents in whose text no rule finds a secret."""
    scan_new_contents(docs, ledger_path, rules=rules)
    found = findings(docs.sparkSession, ledger_path, rules).select(F.col("content").alias("_content"))
    keyed = docs.select(pack(docs), content_key(F.col("text")).alias("_key"))
    kept = keyed.join(broadcast_if_bounded(found, FINDINGS_MAX), F.col("_key") == F.col("_content"), "left_anti")
    return kept.select(*unpack(docs))
