"""The staging layer: raw bars fit for indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eodlake.operators.feed import staging_eligible
from eodlake.schema import BENCHMARK_TICKER, RAW_COLUMNS


def clean_bars(raw: DataFrame, benchmark: str = BENCHMARK_TICKER) -> DataFrame:
    """Raw bars with a close and traded volume; the benchmark is kept whatever its volume.

    A stock with null or zero volume (a suspended day) is dropped, so indicators span the gap.
    Prices are used as delivered: no split or dividend adjustment, no validity filter.
    """
    return raw.where(staging_eligible(raw, benchmark)).select(RAW_COLUMNS)


# Reference SQL (DuckDB) of the staging layer, on top of the fold.
CLEAN_BARS_CTE = """
clean AS (
    SELECT * FROM raw
    WHERE close IS NOT NULL AND (volume > 0 OR ticker = 'MKT COMPOSITE')
)"""
