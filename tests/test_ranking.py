import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from eodlake.operators.ranking import rank_tickers_within, rank_within, top_k_within


def frame(spark):
    rng = random.Random(7)
    rows = []
    # One hot group holding most rows, several small ones, ties and nulls in the order column.
    for g, n in [("hot", 3000), ("a", 5), ("b", 1), ("c", 40)]:
        for i in range(n):
            v = None if rng.random() < 0.1 else rng.choice([1.0, 2.0, rng.random()])
            rows.append((g, f"T{i:05d}", v))
    return spark.createDataFrame(rows, "grp string, ticker string, v double").repartition(6)


def test_rank_matches_window_row_number(spark):
    df = frame(spark)
    order = [F.col("v").desc_nulls_last(), F.col("ticker").asc()]
    got = rank_within(df, ["grp"], order)
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("grp").orderBy(*order)))
    assert got.columns == want.columns
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_rank_without_groups_is_a_global_position(spark):
    df = frame(spark)
    order = [F.col("v").asc_nulls_first(), F.col("grp").asc(), F.col("ticker").asc()]
    ranks = sorted(r["rank"] for r in rank_within(df, [], order).collect())
    assert ranks == list(range(1, df.count() + 1))


def test_top_k_per_group(spark):
    df = frame(spark)
    top = top_k_within(df, ["grp"], [F.col("v").desc_nulls_last(), F.col("ticker").asc()], 3).collect()
    sizes = {}
    for r in top:
        sizes[r["grp"]] = sizes.get(r["grp"], 0) + 1
    assert sizes == {"hot": 3, "a": 3, "b": 1, "c": 3}


def test_tickers_are_ranked_in_one_shuffle(spark):
    df = frame(spark)
    order = [F.col("v").desc_nulls_last(), F.col("ticker").asc()]
    ranked = rank_tickers_within(df, ["grp"], order)
    assert ranked._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(") == 1
    spread = rank_within(df, ["grp"], order)
    assert ranked.exceptAll(spread).count() == 0 and spread.exceptAll(ranked).count() == 0
