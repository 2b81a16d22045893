"""eodlake: end-of-day equity market analytics on Spark.

Folds landed daily bar deliveries into a raw price table, cleans it behind data-quality checks,
computes per-ticker indicators and answers market-breadth, mover and screening queries, all as
DataFrame operations that scale out by ticker and by date.
"""
