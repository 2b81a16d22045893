"""Reference SQL of the price jobs, composed from the operators' SQL fragments.

Each statement runs in DuckDB over the landed tables registered as views under their own names
and states what the matching job returns; tests compare the jobs with them.
"""

from __future__ import annotations

from eodlake.operators.clean import CLEAN_BARS_CTE
from eodlake.operators.features import BENCHMARK_GAPS_SELECT
from eodlake.operators.feed import FOLDED_RAW_CTE
from eodlake.operators.indicators import (
    ATR_SELECT,
    DAILY_RETURNS_CTE,
    INDICATOR_FRAMES_CTE,
    MOVING_AVERAGES_SELECT,
    RSI_SELECT,
    VOLUME_RATIO_SELECT,
)
from eodlake.operators.market import (
    BREADTH_LONG_SELECT,
    LATEST_TRADE_DATE_SELECT,
    LIST_TICKERS_SELECT,
    MARKET_BREADTH_SELECT,
    MARKET_PULSE_SELECT,
    RETURN_DIRECTION_SELECT,
    RETURN_HEATMAP_SELECT,
    RETURNS_SNAPSHOT_SELECT,
    TOP_GAINERS_SELECT,
    TOP_LOSERS_SELECT,
    TRADING_DATES_SELECT,
)
from eodlake.operators.quality import INVALID_OHLCV_SELECT


def _over(ctes: list[str], select: str) -> str:
    return "WITH " + ",".join(ctes) + "\n" + select


_CLEAN = [FOLDED_RAW_CTE, CLEAN_BARS_CTE]
_RETURNS = [*_CLEAN, DAILY_RETURNS_CTE]

CLEAN_BARS_SQL = _over(_CLEAN, "SELECT * FROM clean")
CHECK_OHLCV_SQL = _over(_CLEAN, INVALID_OHLCV_SELECT)
BENCHMARK_GAPS_SQL = _over(_CLEAN, BENCHMARK_GAPS_SELECT)
DAILY_RETURNS_SQL = _over(_RETURNS, "SELECT * FROM returns")
LATEST_TRADE_DATE_SQL = _over(_RETURNS, LATEST_TRADE_DATE_SELECT)
TRADING_DATES_SQL = _over(_RETURNS, TRADING_DATES_SELECT)
LIST_TICKERS_SQL = _over(_RETURNS, LIST_TICKERS_SELECT)
MARKET_BREADTH_SQL = _over(_RETURNS, MARKET_BREADTH_SELECT)
TOP_GAINERS_SQL = _over(_RETURNS, TOP_GAINERS_SELECT)
TOP_LOSERS_SQL = _over(_RETURNS, TOP_LOSERS_SELECT)
RETURN_HEATMAP_SQL = _over(_RETURNS, RETURN_HEATMAP_SELECT)
RETURN_DIRECTION_SQL = _over(_RETURNS, RETURN_DIRECTION_SELECT)

_FRAMES = [*_CLEAN, INDICATOR_FRAMES_CTE]

MARKET_PULSE_SQL = _over(_RETURNS, MARKET_PULSE_SELECT)
BREADTH_LONG_SQL = _over(_RETURNS, BREADTH_LONG_SELECT)
MOVING_AVERAGES_SQL = _over(_FRAMES, MOVING_AVERAGES_SELECT)
VOLUME_RATIO_SQL = _over(_FRAMES, VOLUME_RATIO_SELECT)
ATR_14D_SQL = _over(_FRAMES, ATR_SELECT)
RSI_14D_SQL = _over(_RETURNS, RSI_SELECT)
RETURNS_SNAPSHOT_SQL = _over(_RETURNS, RETURNS_SNAPSHOT_SELECT)
