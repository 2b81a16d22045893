"""CSV download of a screen result."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, StringType, StructField, StructType

from eodlake.files import locate, remove_own_folder
from eodlake.schema import FEATURE_COLUMNS

TWO_PLACES = DecimalType(18, 2)
EXPORT_SCHEMA = StructType(
    [StructField("ticker", StringType()), StructField("trade_date", DateType())]
    + [StructField(c, TWO_PLACES) for c in FEATURE_COLUMNS[2:]]
)


# Tickers keep white space at their edges, and quotes are doubled, as spreadsheets expect.
EXACT_TEXT = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}


def export_screen_csv(spark: SparkSession, screened: DataFrame, as_of: dt.date, out_dir: str) -> str:
    """Write ``screened`` (a ranked screen) as ``<out_dir>/screener_<as_of>.csv``.

    Rows go in rank order under the fifteen feature column names, every number rounded half to
    even to 2 places after filtering and sorting; header, no index column. A CSV download is a
    single file, so the (one date, filtered) result is written by one task; an empty screen writes
    the header only. Returns the file path.
    """
    rounded = screened.repartition(1).sortWithinPartitions("rank").select(
        "ticker", "trade_date", *[F.bround(F.col(c), 2).cast(TWO_PLACES).alias(c) for c in FEATURE_COLUMNS[2:]]
    )
    tmp = f"{out_dir}/_screener_{uuid.uuid4().hex[:12]}"
    rounded.write.options(header=True, **EXACT_TEXT).csv(tmp)
    fs, folder = locate(spark, tmp)
    part = [s.getPath() for s in fs.listStatus(folder) if s.getPath().getName().startswith("part-")]
    final = f"{out_dir}/screener_{as_of.isoformat()}.csv"
    _, final_path = locate(spark, final)
    fs.delete(final_path, False)
    if part:
        fs.rename(part[0], final_path)
    else:
        out = fs.create(final_path)
        out.write(bytearray((",".join(FEATURE_COLUMNS) + "\n").encode()))
        out.close()
    remove_own_folder(spark, tmp)
    return final


def read_screen_csv(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(EXPORT_SCHEMA).options(header=True, **EXACT_TEXT).csv(path)
