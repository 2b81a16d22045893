"""Keep the raw table and the feature table current from the bar feed read as a stream.

The landing folder is a file stream source; each micro-batch (any number of whole landing batches)
is conformed and folded exactly like the batch fold - faulty landing batches are quarantined whole -
then upserted into the raw table. The keys of the batch drive a restatement of the feature table: only the affected tickers are recomputed, plus the relative-strength columns of
all tickers on dates where the benchmark's 20-bar return moved.

State lives in the raw and feature tables, not in streaming state or time windows, so there is no
watermark and a correction of any age is applied. Progress is checkpointed; a micro-batch that is
replayed after a failure first finishes any write that was cut short, then merges rows already stored, brings the features up to date if the failure came
between the two, and writes its quarantine over the same folder, so replays and restarts cannot double count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from eodlake.operators import feed as fd
from eodlake.plans.refresh import bring_up_to_date
from eodlake.sources.feature_store import read_features
from eodlake.schema import BENCHMARK_TICKER, FEED_SCHEMA, PRICE_KEY
from eodlake.session import discarding_intermediates
from eodlake.sources.raw_store import RawTable


@discarding_intermediates()
def apply_feed_batch(
    spark: SparkSession, batch: DataFrame, target: str, benchmark: str = BENCHMARK_TICKER, batch_number: int = 0
) -> None:
    """Fold one micro-batch of deliveries into ``<target>/raw/prices`` and restate the features.

    The features are restated from the keys of the batch, not from what the merge changed: after a stop
    between the two writes the replay finds raw up to date but the features not.
    """
    rejected, quarantine = fd.rejected_rows(batch), f"{target}/quarantine/batch={batch_number}"
    rejected.write.mode("overwrite").parquet(quarantine)
    raw = RawTable(spark, f"{target}/raw/prices")
    # The merge folds the deliveries itself, and repeated keys restate nothing twice.
    deliveries = fd.raw_deliveries(batch, faulty=spark.read.schema(rejected.schema).parquet(quarantine))
    if deliveries.isEmpty():
        return
    raw.merge(deliveries)
    bring_up_to_date(spark, raw.read(), target, deliveries.select(*PRICE_KEY), benchmark)


def start_feed_refresh(
    spark: SparkSession,
    landing_dir: str,
    target: str,
    checkpoint: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    benchmark: str = BENCHMARK_TICKER,
) -> StreamingQuery:
    """Start the refresh stream over the Parquet files landing in ``landing_dir``.

    With ``available_now`` the query processes everything landed so far and stops; otherwise it
    keeps polling for new files.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (
        reader.parquet(landing_dir)
        .writeStream.foreachBatch(lambda df, number: apply_feed_batch(spark, df, target, benchmark, number))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def refresh_until_caught_up(
    spark: SparkSession,
    landing_dir: str,
    target: str,
    checkpoint: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    benchmark: str = BENCHMARK_TICKER,
) -> DataFrame:
    """Run the refresh stream over everything landed so far, then return the feature table."""
    query = start_feed_refresh(
        spark, landing_dir, target, checkpoint, file_glob, max_files_per_trigger, True, benchmark
    )
    query.awaitTermination()
    return read_features(spark, f"{target}/features")
