"""Readers for the landed tables, always with an explicit schema.

A landed table is a Parquet dataset (a file or a folder of files) named after the table inside a
data folder. Reading with a fixed schema keeps a malformed or drifting file from silently changing
column types downstream, and lets Spark skip schema inference on large landings.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from eodlake.schema import (
    FEED_SCHEMA,
    INSTRUMENT_SCHEMA,
    RESPONSE_SCHEMA,
    SAVED_SCREEN_SCHEMA,
    UNIVERSE_SHEET_SCHEMA,
)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def stream_path(data_dir: str, name: str) -> str:
    """A pattern for table ``name`` that a file stream reads whole, be it one file or a folder of files.

    A stream cannot start from the plain path of a single file.
    """
    return table_path(data_dir, name)[:-1] + "[t]"


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_bar_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered daily bar, as landed."""
    return read_table(spark, table_path(data_dir, "bar_feed"), FEED_SCHEMA)


def read_candle_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed vendor responses for daily candles."""
    return read_table(spark, table_path(data_dir, "candle_responses"), RESPONSE_SCHEMA)


def read_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tradable instrument list."""
    return read_table(spark, table_path(data_dir, "instruments"), INSTRUMENT_SCHEMA)


def read_universe_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The symbol sheet of the ingest universe."""
    return read_table(spark, table_path(data_dir, "universe_sheet"), UNIVERSE_SHEET_SCHEMA)


def read_saved_screens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screener settings saved by users."""
    return read_table(spark, table_path(data_dir, "saved_screens"), SAVED_SCREEN_SCHEMA)
