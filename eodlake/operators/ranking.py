"""Ranking rows within groups (usually a trade date) under a total order.

A window ``row_number()`` partitioned by the group puts every row of a group into one task, and a
ranking over a whole table without groups puts every row into one task. ``rank_within`` instead
sorts by (group, order) with range partitioning, so a large group is split over many tasks, numbers
the rows inside each task, and adds the number of rows of the same group held by earlier tasks:

1. range-partition and sort; tag each row with its task and its position in the task;
2. count rows per (task, group) - a table of at most tasks + groups rows;
3. running sum of those counts over earlier tasks of the group gives each task's offset;
4. rank = offset + position within the task's run of the group + 1.

The tagged rows are written to the shared work folder before they are counted and joined, so the
positions cannot change if a task is recomputed after an executor is lost.

``rank_tickers_within`` is for groups that hold each ticker once at most, such as a date or a screen. They fit into one
task, so a window numbers them after a single shuffle and nothing is written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eodlake.functions.joins import broadcast_if_bounded
from eodlake.session import materialize

# Bound on the (task, group) offset table shipped to every task.
OFFSETS_MAX = 2_000_000


def rank_within(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Attach ``name`` = 1-based position of each row within its group under ``order``.

    ``order`` must end with a unique tie-breaker (the ticker) so that positions are reproducible.
    """
    keys = [F.col(c).asc() for c in group_cols] + list(order)
    staged = materialize(df, "rank-input")
    ordered = staged.repartitionByRange(*keys).sortWithinPartitions(*keys)
    tagged = materialize(
        ordered.withColumns({"_task": F.spark_partition_id(), "_pos": F.monotonically_increasing_id()}), "rank-order"
    )
    runs = tagged.groupBy("_task", *group_cols).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_pos").alias("_first")
    )
    earlier = Window.partitionBy(*group_cols) if group_cols else Window.partitionBy(F.lit(0))
    earlier = earlier.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = runs.select(
        "_task", *group_cols, "_first", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before")
    )
    joined = tagged.join(broadcast_if_bounded(offsets, OFFSETS_MAX), ["_task", *group_cols])
    position = (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("int")
    return joined.select(*df.columns, position.alias(name))


def rank_tickers_within(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], name: str = "rank") -> DataFrame:
    """``rank_within`` for groups no larger than the number of tickers."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order)))


def top_k_within(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered 1..k in ``name``.

    A ``row_number() <= k`` filter is planned as a window group limit, which keeps only the first
    k rows of every group inside each map task before the shuffle, so no task receives more than k
    rows per group from each upstream task whatever the group's size.
    """
    spec = Window.partitionBy(*group_cols).orderBy(*order) if group_cols else Window.orderBy(*order)
    return df.withColumn(name, F.row_number().over(spec)).where(F.col(name) <= k)
