"""Physical-plan properties the jobs rely on to scale."""

import os

import pytest

from eodlake.plans import jobs


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.001")


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plan_windows_are_partitioned_by_ticker_and_stay_in_the_jvm(spark, sf):
    plan = plan_of(jobs.daily_features(spark, sf))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    # A window's partition spec follows its function list; an empty one would be "], [], [".
    assert windows and all("], [ticker#" in line and "], [], [" not in line for line in windows)
    assert "SortMergeJoin" not in plan and "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_top_movers_limit_each_date_before_the_shuffle(spark, sf):
    plan = plan_of(jobs.top_gainers(spark, sf))
    limits = [i for i, line in enumerate(plan.splitlines()) if "WindowGroupLimit" in line]
    assert len(limits) == 2
    lines = plan.splitlines()
    assert any("Exchange" in line for line in lines[limits[0]:limits[1] + 1])


def test_feed_scan_reads_only_the_columns_a_job_needs(spark, sf):
    plan = plan_of(jobs.market_breadth(spark, sf))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "bar_feed" in line]
    assert scans
    for line in scans:
        assert "open#" not in line and "source#" not in line
