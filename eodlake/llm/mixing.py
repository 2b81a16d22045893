"""Mixing document sources to target shares by repeating or thinning whole documents.

Sources are ordered by name (null last) and get weights in turn. A source's target is its share of
all words by weight, but at most MAX_REPEATS times what it holds; what a full source cannot take is
shared among the others by weight again. A document is then taken floor(rate) times, plus once more
with a probability equal to the fraction; the draws come from hashes, so reruns agree.

Only one row per source is ever aggregated, with partial sums before the shuffle, so a source that
holds a third of all documents costs no more than the others. Null and empty texts have size 0 and
take nothing; repeated rows count as documents of their own; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eodlake.functions.joins import broadcast_if_bounded
from eodlake.llm.rows import pack, unpack
from eodlake.operators.ranking import rank_within
from eodlake.session import materialize

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
SEED = 20240607
# Sources shipped to every task at most; beyond it the join shuffles by source.
SOURCES_MAX = 100_000

_WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def draw(*key: Column) -> Column:
    """A number in [0, 1) that depends only on the key."""
    return F.shiftrightunsigned(F.xxhash64(*key, F.lit(SEED)), 11) / F.lit(float(1 << 53))


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(source, source_size, target) for a table of (source, size)."""
    held = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.col("_rank") - 1) % len(weights) + 1)
    ranked = materialize(
        rank_within(held, [], [F.col("source").asc_nulls_last()], "_rank").select("source", "source_size", turn.alias("_weight")),
        "mixture-sources",
    )
    most = F.col("source_size") * float(max_repeats)
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    unit = 0.0
    while True:
        # Words per unit of weight once the full sources stand at their limit; it only ever rises.
        full = most <= unit * F.col("_weight")
        spent, weight = ranked.agg(
            F.coalesce(F.sum(F.when(full, most)), F.lit(0.0)), F.coalesce(F.sum(F.when(~full, F.col("_weight"))), F.lit(0))
        ).first()
        raised = (total - spent) / weight if weight else unit
        if raised <= unit:
            break
        unit = raised
    return ranked.select("source", "source_size", F.least(most, unit * F.col("_weight")).alias("target"))


def mixture_plan(docs: DataFrame, text: str = "text", carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The carried columns with size, source_size, target and the copies of each document to take.

    The draws of one source are spread evenly over its documents in order of size: document n takes its
    extra copy if n times the fraction, shifted by a hash of the source, passes a whole number. Each
    document still has its probability, but a source's words stay near the target when it is small.
    """
    sized = docs.select(
        *[F.col(c).alias(f"_carry_{i}") for i, c in enumerate(carry)],
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("_source"),
        word_count(F.col(text)).alias("size"),
        draw(F.col("doc_id"), F.col(text)).alias("_draw"),
    )
    placed = materialize(rank_within(sized, ["_source"], [F.col("size").desc(), F.col("_draw").asc()], "_place"), "mixture-sizes")
    targets = source_targets(placed.select(F.expr("nullif(_source, '')").alias("source"), "size"))
    targets = targets.withColumn("source", F.coalesce("source", F.lit("")))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    whole, shift = F.floor(rate), draw(F.col("_source"))
    passed = F.floor(F.col("_place") * (rate - whole) + shift) - F.floor((F.col("_place") - 1) * (rate - whole) + shift)
    return placed.join(broadcast_if_bounded(targets, SOURCES_MAX), F.col("_source") == F.col("source")).select(
        *[F.col(f"_carry_{i}").alias(c) for i, c in enumerate(carry)],
        "size",
        "source_size",
        "target",
        (whole + passed).cast("long").alias("copies"),
    )


def mix_sources(docs: DataFrame) -> DataFrame:
    """The mixed corpus: every document as often as the mixture takes it, with its copy number.

    Repeated rows (same id and text) share what the mixture takes of them as evenly as it goes. A column of ``docs``
    named ``copy`` is replaced.
    """
    key = [F.coalesce(F.concat(F.lit("="), F.col("doc_id").cast("string")), F.lit("")).alias("_id"), F.xxhash64("text").alias("_key")]
    named = docs.select("doc_id", "text", "source", *key)
    plan = materialize(
        mixture_plan(named, carry=("_id", "_key"))
        .groupBy("_id", "_key")
        .agg(F.sum("copies").alias("_taken"), F.count(F.lit(1)).alias("_rows"))
        .where("_taken > 0"),
        "mixture-copies",
    )
    whole = docs.select(pack(docs), *key)
    repeated = plan.where("_rows > 1")
    found = whole.join(plan.where("_rows = 1").select("_id", "_key", F.col("_taken").alias("_copies")), ["_id", "_key"])
    if not repeated.isEmpty():
        place = F.row_number().over(Window.partitionBy("_id", "_key").orderBy(F.xxhash64("_row")))
        share = F.floor(F.col("_taken") / F.col("_rows")) + (place <= F.col("_taken") % F.col("_rows")).cast("long")
        found = found.unionByName(whole.join(repeated, ["_id", "_key"]).select(*found.columns[:-1], share.alias("_copies")).where("_copies > 0"))
    others = [c for c, name in zip(unpack(docs), docs.columns) if name != "copy"]
    return found.select(*others, F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))).alias("copy"))
