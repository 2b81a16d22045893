"""Session helpers: a configured SparkSession and the shared work folder for written tables."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

from eodlake.files import remove_own_folder

_CHECKPOINT_KEY = "spark.checkpoint.dir"
# Folders to delete once the work that reads them is stored; None where their owner keeps them.
_passing: ContextVar[list[tuple[SparkSession, str]] | None] = ContextVar("passing", default=None)


def build_session(master: str | None = None, app_name: str = "eodlake", shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution on, UTC timestamps and the web UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session without one gets a fresh
    folder of its own, which is then registered as its checkpoint folder; a cluster session
    without the setting is an error, because a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get(_CHECKPOINT_KEY, None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {_CHECKPOINT_KEY} to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="eodlake-")
    sc.setCheckpointDir(local)
    return local


def run_dir(spark: SparkSession, label: str) -> str:
    """A folder under the work folder that no other run uses."""
    return os.path.join(work_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")


@contextmanager
def discarding_intermediates() -> Iterator[None]:
    """Delete on leaving whatever ``materialize`` wrote inside.

    For work that ends with its result stored, such as an upsert or a micro-batch; also a decorator.
    """
    written: list[tuple[SparkSession, str]] = []
    outer = _passing.set(written)
    try:
        yield
    finally:
        _passing.reset(outer)
        for spark, path in written:
            remove_own_folder(spark, path)


def materialize(df, label: str = "materialized"):
    """Write ``df`` as Parquet under the shared work folder and return a DataFrame reading it.

    Used where several outputs or checks read one expensive intermediate, so it is computed once,
    and to cut long lineages: recovery after a lost executor reads the saved copy instead of
    recomputing from the landed tables.
    """
    path = run_dir(df.sparkSession, label)
    if (written := _passing.get()) is not None:
        written.append((df.sparkSession, path))
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)
