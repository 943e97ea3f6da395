"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache, partial
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from slopeledger.sources.files import get_fs_and_path

Result = TypeVar("Result")

_temporary_paths: ContextVar[list[str]] = ContextVar("temporary_paths")
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a temporary directory that is deleted when Python exits."""
    return tempfile.TemporaryDirectory(
        prefix="slopeledger-", ignore_cleanup_errors=True
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session can do without it."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.startswith("local"):
        return _get_local_temp_dir().name
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def run_concurrently(
    spark: SparkSession, **actions: Callable[[], Result]
) -> dict[str, Result]:
    """Run independent Spark actions concurrently to improve cluster utilization."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action)
            )
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, computing it once and truncating its lineage.

    Unlike a checkpoint, Parquet supports column pruning and has size statistics, which Spark uses
    to choose broadcast joins. The result is read in ``spark``, which defaults to the session of
    ``rows``. The files are deleted when the application exits.
    """
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark, "step")
    rows.write.parquet(path)
    if (temp_paths := _temporary_paths.get(None)) is not None:
        temp_paths.append(path)
    else:
        fs, hadoop_path = get_fs_and_path(spark, path)
        fs.deleteOnExit(hadoop_path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def release(rows: DataFrame) -> None:
    """Delete the files of a ``materialize`` result that is no longer needed. No-op otherwise."""
    if (path := _materialized_paths.pop(rows, None)) is not None:
        fs, hadoop_path = get_fs_and_path(rows.sparkSession, path)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def replace_materialized(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Materialize a loop's next state, then release the previous state it was computed from."""
    materialized_df = materialize(new_df)
    release(old_df)
    return materialized_df


def materialize_all(**tables: DataFrame) -> dict[str, DataFrame]:
    """Materialize several DataFrames concurrently."""
    spark = next(iter(tables.values())).sparkSession
    actions = {name: partial(materialize, df) for name, df in tables.items()}
    return run_concurrently(spark, **actions)


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the tables that ``materialize`` wrote inside the block.

    This keeps a long-running loop from filling the checkpoint directory. DataFrames that depend on
    those tables must not be used afterwards.
    """
    paths: list[str] = []
    token = _temporary_paths.set(paths)
    try:
        yield
    finally:
        _temporary_paths.reset(token)
        for path in paths:
            fs, hadoop_path = get_fs_and_path(spark, path)
            fs.delete(hadoop_path, True)
