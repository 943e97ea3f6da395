"""Run Python functions over Arrow batches, bounding memory by byte size as well as row count."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")

_ROW_BATCH_SIZE = 256
_OUTPUT_BATCH_BYTES = 2 << 20


def batch_by_weight(
    items: Iterable[Item], weight_fn: Callable[[Item], int], limit: int
) -> Iterator[list[Item]]:
    """Yield batches of consecutive items, flushing as soon as the total weight reaches ``limit``."""
    batch, total_weight = [], 0
    for item in items:
        batch.append(item)
        total_weight += weight_fn(item)
        if total_weight >= limit:
            yield batch
            batch, total_weight = [], 0
    if batch:
        yield batch


def row_bytes(row: tuple) -> int:
    """Estimate a row's size in memory, assuming it is dominated by binary values."""
    size = 100
    for value in row:
        if isinstance(value, bytes):
            size += len(value)
        elif isinstance(value, tuple):
            size += row_bytes(value)
    return size


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start.nonzero()[0]


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[find_run_starts(sorted_values)]


def iter_tuples(batch: pa.RecordBatch | pa.Table) -> Iterator[tuple]:
    """Yield the rows of a batch as tuples, converting one small slice at a time."""
    for start in range(0, batch.num_rows, _ROW_BATCH_SIZE):
        yield from zip(
            *(
                column.to_pylist()
                for column in batch.slice(start, _ROW_BATCH_SIZE).columns
            )
        )


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batches(
    rows: Iterable[Sequence], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in batch_by_weight(rows, row_bytes, _OUTPUT_BATCH_BYTES):
        columns = [
            pa.array(values, field.type) for values, field in zip(zip(*batch), schema)
        ]
        yield pa.record_batch(columns, schema=schema)
    # Workers are reused, and Arrow would retain its peak memory while the next task allocates in NumPy.
    pa.default_memory_pool().release_unused()


def map_partitions(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Stream each partition through ``func``, which consumes and yields rows as tuples."""
    add_package_to_worker_path(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_record_batches(
            func(row for batch in batches for row in iter_tuples(batch)), output_schema
        )

    return df.mapInArrow(process_batches, schema)


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package's location to the workers' ``PYTHONPATH`` when running in local mode."""
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        root = str(Path(__file__).resolve().parents[2])
        paths = sc.environment.get("PYTHONPATH", root).split(os.pathsep)
        sc.environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys([*paths, root]))
