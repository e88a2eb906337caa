"""Spark session setup and helpers for the shared working directory."""

from __future__ import annotations

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Static settings that Spark reads only at startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # The weekly plan alone generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every expression takes longer than building the plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults applied only when the deployment has not set a value.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above this many groups a task falls back from hash to sort-based aggregation; the default is 128.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
}


def build_session(
    app_name: str = "nearstock",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured in ``spark.checkpoint.dir``.

    If no checkpoint directory is set, local mode falls back to a temporary directory. On a cluster
    this raises an error instead, because local disk does not survive the loss of a node.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="nearstock-"))
    return sc.getCheckpointDir()


def new_work_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/nearstock/{prefix}-{uuid.uuid4().hex}"


def checkpoint_dataframe(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory, so its rows and partitions survive executor loss."""
    spark = frame.sparkSession
    shared_dir = get_shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir)
    return frame.checkpoint()


def written(frame: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``frame`` as Parquet in the shared directory and read it back.

    Prefer this to :func:`checkpoint_dataframe` for large results that are only partially read later.
    """
    path = new_work_path(frame.sparkSession, prefix)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` within a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def run_in_parallel(
    spark: SparkSession, func: Callable, items: Iterable, max_workers: int
) -> list:
    """Apply ``func`` to the items concurrently, for steps that would each underutilize the cluster.

    The threads inherit the caller's job group, so cancelling it also cancels their jobs.
    """
    if max_workers <= 1:
        return [func(item) for item in items]
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]


def register_pickle_by_value() -> None:
    """Pickle this package's task functions by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
