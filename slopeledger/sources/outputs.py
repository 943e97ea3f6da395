"""Versioned output directories that publish multiple tables atomically and never overwrite data.

Each run or micro-batch writes its tables to its own subdirectory, then publishes that version by
creating an empty marker file::

    output/v000001-5f2c9a1e/payments.parquet
    output/v000001-5f2c9a1e/quarantine.parquet
    output/_published/v000001-5f2c9a1e

Readers only see versions that have a marker, so a failed run does not affect them. Each output
directory belongs to a single job, which must not run concurrently with itself.

Append-only tables can be compacted as they grow: every fourth version then also holds the rows of
the last four, every sixteenth those of the last sixteen, and so on. After a million versions, a
reader opens at most thirty directories and each row has been copied at most nine times.
"""

import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from slopeledger.sources import files
from slopeledger.sources.scratch import run_concurrently, new_scratch_path

_MERGE_FACTOR = 4


class Version:
    """One version of the output tables, with the same layout as a source directory."""

    def __init__(self, spark: SparkSession, output_dir: str, name: str):
        self.spark = spark
        self.path = f"{output_dir}/{name}"
        self.number = int(name[1:].partition("-")[0])

    def table_path(self, table: str) -> str:
        return f"{self.path}/{table}.parquet"

    @property
    def span(self) -> int:
        """The number of versions, ending with this one, that its compacted tables cover."""
        span = 1
        while self.number % (span * _MERGE_FACTOR) == 0:
            span *= _MERGE_FACTOR
        return span

    def tables(self) -> list[str]:
        names = files.list_names(self.spark, self.path)
        return [
            name.removesuffix(".parquet") for name in names if name.endswith(".parquet")
        ]

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.table_path(table))

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Write one table and return a DataFrame that reads it back."""
        df.write.parquet(self.table_path(table))
        return self.spark.read.schema(df.schema).parquet(self.table_path(table))

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write tables as concurrent Spark jobs and return DataFrames that read them back."""
        writes = {table: partial(self.write, table, df) for table, df in tables.items()}
        return run_concurrently(self.spark, **writes)


class OutputFolder:
    """The published versions of a job's output. ``path`` defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike | None = None):
        self.spark = spark
        self.path = (
            new_scratch_path(spark, "output") if path is None else os.fspath(path)
        )
        self._versions: list[Version] = []

    def versions(self) -> list[Version]:
        """Return the published versions, oldest first."""
        marker_dir = f"{self.path}/_published"
        if not self._versions:
            published = (
                Version(self.spark, self.path, n)
                for n in files.list_names(self.spark, marker_dir)
            )
            self._versions = sorted(published, key=lambda version: version.number)
            return list(self._versions)
        versions = list(self._versions)
        while names := files.list_names_with_prefix(
            self.spark, marker_dir, f"v{versions[-1].number + 1:06d}-"
        ):
            versions.append(Version(self.spark, self.path, names[0]))
        self._versions = versions
        return list(versions)

    def latest(self) -> Version:
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"nothing has been published in {self.path}")
        return versions[-1]

    def last_number(self) -> int:
        """Return the latest version number, or 0 if nothing has been published."""
        return max((version.number for version in self.versions()), default=0)

    @contextmanager
    def new_version(self) -> Iterator[Version]:
        """Open a version for writing, and publish it if the block exits without an error."""
        name = f"v{self.last_number() + 1:06d}-{uuid.uuid4().hex[:8]}"
        yield Version(self.spark, self.path, name)
        files.create_marker(self.spark, f"{self.path}/_published/{name}")

    def current(self, table: str, initial: DataFrame) -> DataFrame:
        """Return the latest snapshot of a table, or ``initial`` if there is none."""
        paths = (version.table_path(table) for version in reversed(self.versions()))
        path = next((path for path in paths if files.exists(self.spark, path)), None)
        return (
            initial
            if path is None
            else self.spark.read.schema(initial.schema).parquet(path)
        )

    def accumulated(self, table: str, initial: DataFrame) -> DataFrame:
        """Union ``initial`` with the rows appended by all versions, read with its schema."""
        paths = list(self._parts(table))
        if not paths:
            return initial
        return initial.unionByName(
            self.spark.read.schema(initial.schema).parquet(*paths)
        )

    def merge(
        self, version: Version, table: str, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Write a compacted copy of an append-only table to the open ``version``, if one is due.

        ``transform`` may sort the rows or drop superseded ones.
        """
        if version.span > 1:
            paths = [
                version.table_path(table),
                *self._parts(table, version.number - version.span),
            ]
            version.write(f"merged/{table}", transform(self.spark.read.parquet(*paths)))

    def _parts(self, table: str, after_version: int = 0) -> Iterator[str]:
        """Yield the fewest paths that cover all rows appended after ``after_version``."""
        versions = {version.number: version for version in self.versions()}
        number = max(versions, default=0)
        while number > after_version and (version := versions.get(number)):
            compacted_path = version.table_path(f"merged/{table}")
            if version.span > 1 and files.exists(self.spark, compacted_path):
                yield compacted_path
                number -= version.span
                continue
            if files.exists(self.spark, version.table_path(table)):
                yield version.table_path(table)
            number -= 1


def publishing(
    spark: SparkSession, output_dir: str | None
) -> AbstractContextManager[Version]:
    """Return a context manager that opens and publishes the next version of ``output_dir``."""
    return OutputFolder(spark, output_dir).new_version()
