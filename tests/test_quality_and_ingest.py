import datetime as dt
from decimal import Decimal

from eodlake.operators import ingest as ig
from eodlake.operators import quality as qa
from eodlake.schema import INSTRUMENT_SCHEMA, RESPONSE_SCHEMA, UNIVERSE_SHEET_SCHEMA
from tests.helpers import raw_frame

D = "2024-05-02"

# Invented dirty bars on one date, checked without cleaning; INDEX is the benchmark.
DIRTY = [
    ("DUP", D, 10, 11, 9, 10, 5),
    ("DUP", D, 10, 11, 9, "10.5", 6),
    ("ZERO", D, 0, 11, 9, 10, 5),
    ("FLIP", D, 10, 9, 11, 10, 5),
    ("NEGV", D, 10, 11, 9, 10, -1),
    ("NOOPEN", D, "", 11, 9, 10, 5),
    ("OUTSIDE", D, 10, 11, 9, 50, 5),
    ("INDEX", D, 0, 9, 11, 10, 0),
]


def test_checks_fire_on_dirty_rows(spark):
    df = raw_frame(spark, DIRTY)
    assert [(r["ticker"], r["row_count"]) for r in qa.duplicate_keys(df).collect()] == [("DUP", 2)]
    assert sorted(r["ticker"] for r in qa.invalid_ohlcv(df, "INDEX").collect()) == ["FLIP", "NEGV", "ZERO"]
    nulls = {r["column_name"]: r["violations"] for r in qa.null_counts(df, "t", ["ticker", "open", "high"]).collect()}
    assert nulls == {"ticker": 0, "open": 1, "high": 0}


def test_gate_counts_27_checks(spark):
    from eodlake.operators import features as ft

    clean = raw_frame(spark, [r for r in DIRTY if r[0] != "DUP"])
    gate = {r["check_name"]: r for r in qa.quality_gate(ft.layer_tables(clean, "INDEX"), "INDEX").collect()}
    assert len(gate) == 27
    assert gate["invalid_ohlcv_values"]["violations"] == 3
    assert gate["not_null_clean_bars_open"]["violations"] == 1 and not gate["not_null_clean_bars_open"]["passed"]
    assert gate["no_duplicate_ticker_trade_date"]["passed"]


def test_counts_taken_while_writing_equal_those_of_the_written_tables(spark, scratch):
    from eodlake.operators import features as ft

    dirty = raw_frame(spark, DIRTY)
    for number, clean in enumerate((dirty, dirty.limit(0))):
        layers = ft.layer_tables(clean, "INDEX")
        counts = {name: qa.write_counting(table, name, f"{scratch}/{number}/{name}", "INDEX") for name, table in layers.items()}
        written = {name: spark.read.parquet(f"{scratch}/{number}/{name}") for name in layers}
        assert sorted(qa.gate_from_counts(clean, counts).collect()) == sorted(qa.quality_gate(written, "INDEX").collect())
        assert {name: found["rows"] for name, found in counts.items()} == {name: table.count() for name, table in written.items()}


def ingest_inputs(spark):
    # Invented universe rows: padded, unknown and empty symbols.
    sheet = spark.createDataFrame(
        [(1, " AAA\t", "A Co", "EQ"), (2, "BBB", "B Co", "EQ"), (3, "CCC", "C Co", "EQ"), (4, None, "", "EQ")],
        UNIVERSE_SHEET_SCHEMA,
    )
    instruments = spark.createDataFrame(
        [(11, "MAIN:AAA", "MAIN", "AAA", "A Co", 1), (12, "MAIN:BBB", "MAIN", "BBB", "B Co", 1),
         (13, "ALT:CCC", "ALT", "CCC", "C Co", 1), (4242, "INDICES:INDEX", "INDICES", "INDEX", "Index", 1)],
        INSTRUMENT_SCHEMA,
    )
    day = dt.date.fromisoformat(D)
    at = dt.datetime(2024, 5, 2, 16, 0)

    def candle(c, v):
        return (at, 10.0, 11.0, 9.0, c, v)

    responses = spark.createDataFrame(
        [
            (1, 11, day, at, "ok", [candle(10.5, 100), candle(99.0, 5)]),
            (2, 12, day, at, "ok", []),
            (3, 4242, day, at, "ok", [candle(500.25, 0)]),
            (4, 11, day, at - dt.timedelta(hours=1), "error", None),
        ],
        RESPONSE_SCHEMA,
    )
    return sheet, instruments, responses


def test_universe_resolution_and_extraction(spark):
    sheet, instruments, responses = ingest_inputs(spark)
    assert sorted(r["symbol"] for r in ig.load_universe(sheet).collect()) == ["AAA", "BBB", "CCC"]
    resolved = sorted(tuple(r) for r in ig.resolve_instruments(ig.universe_symbols(sheet), instruments).collect())
    assert resolved == [("AAA", 11), ("BBB", 12)]
    bars = ig.extract_bars(responses, instruments).collect()
    assert len(bars) == 1 and bars[0]["close"] == Decimal("10.5000") and bars[0]["ticker"] == "AAA"
    bench = ig.extract_benchmark(responses, 4242, "INDEX").collect()
    assert len(bench) == 1 and bench[0]["close"] == Decimal("500.2500") and bench[0]["volume"] == 0
    report = ig.ingest_report(sheet, instruments, responses, 4242).collect()[0]
    assert (report["requested"], report["fetched"], report["failed"], report["benchmark_fetched"]) == (3, 1, 2, True)
    missing = {r["symbol"]: r["reason"] for r in ig.missing_symbols(sheet, instruments, responses, 4242).collect()}
    assert missing == {"BBB": "no_data", "CCC": "unknown_instrument"}


def test_day_with_a_faulty_bar_is_rejected_whole(spark):
    sheet, instruments, responses = ingest_inputs(spark)
    day = dt.date.fromisoformat(D)
    at = dt.datetime(2024, 5, 2, 17, 0)
    nan_close = spark.createDataFrame([(9, 11, day, at, "ok", [(at, 1.0, 1.0, 1.0, float("nan"), 1)])], RESPONSE_SCHEMA)
    bars = ig.ingest_day(sheet, instruments, responses.unionByName(nan_close), D, 4242, "INDEX")
    assert bars.count() == 0
    assert ig.ingest_day(sheet, instruments, responses, D, 4242, "INDEX").count() == 2
