"""Helpers for writing intermediate tables to shared storage and running jobs concurrently."""

import uuid
import warnings
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import lit

from alphaloom.sources.folders import Folder
from alphaloom.sources.replacing import replace_table, require_replaceable

_CONCURRENT_JOBS = 8

_scoped_temp_folders: ContextVar[list[Folder]] = ContextVar("made_in_scope")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new path that every executor can reach: under `spark.checkpoint.dir`, or the warehouse."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or _warehouse_dir(spark)
    )
    return f"{root.rstrip('/')}/alphaloom/{label}-{uuid.uuid4().hex}"


def _warehouse_dir(spark: SparkSession) -> str:
    path = spark.conf.get("spark.sql.warehouse.dir")
    if path.startswith("file:") and not spark.sparkContext.master.startswith("local"):
        warnings.warn(
            f"executors may not share {path}; set spark.checkpoint.dir", stacklevel=2
        )
    return path


def temporary_path(spark: SparkSession, label: str) -> str:
    """Return a `scratch_path` that the enclosing `temporary_tables` scope, if any, will delete."""
    folder = Folder(spark, scratch_path(spark, label))
    _scoped_temp_folders.get([]).append(folder)
    return folder.path


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to shared storage and read it back, so that the result survives executor loss."""
    path = temporary_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def compact(df: DataFrame) -> DataFrame:
    """Rebalance the small output of a large stage to avoid writing one small file per task."""
    return df.hint("rebalance")


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Delete the tables written by `materialize` when the block or decorated function exits.

    Use only when all results have been saved elsewhere by then.
    """
    temp_folders = []
    token = _scoped_temp_folders.set(temp_folders)
    try:
        yield
    finally:
        _scoped_temp_folders.reset(token)
        for folder in temp_folders:
            folder.file_system.delete(folder.hadoop_path, True)


def save(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet and read it back. Only output of a previous `save` is overwritten."""
    folder = Folder(df.sparkSession, path)
    require_replaceable(folder)
    replace_table(df, folder)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def save_with_metrics(
    df: DataFrame, path: str, metrics: list[Column]
) -> tuple[DataFrame, DataFrame]:
    """Save `df` and return it along with one row of `metrics` observed during the write.

    The metrics therefore describe exactly the rows written and need no second scan.
    """
    observation = Observation()
    saved_df = save(df.observe(observation, *metrics), path)
    empty_metrics = saved_df.limit(0).agg(*metrics)
    # When Spark optimizes away an empty plan, it drops the observation too.
    if not observation._jo.getRow().size():
        return saved_df, empty_metrics
    observed = observation.get
    values = (
        lit(observed[f.name]).cast(f.dataType).alias(f.name)
        for f in empty_metrics.schema
    )
    return saved_df, empty_metrics.select(*values)


def save_all(tables: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Save independent tables concurrently, each to `<folder>/<name>`."""
    spark = next(iter(tables.values())).sparkSession
    saved_dfs = run_concurrently(
        spark, lambda name: save(tables[name], f"{folder}/{name}"), tables
    )
    return dict(zip(tables, saved_dfs))


def run_concurrently(spark: SparkSession, job: Callable, items: Iterable) -> list:
    """Run one Spark job per item concurrently, so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
        return [future.result() for future in futures]
