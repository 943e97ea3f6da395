"""Lazy access to a job's input tables."""

import os
from collections.abc import Callable, Iterator, Mapping
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from slopeledger.schema import TABLES
from slopeledger.sources import files

Source = str | os.PathLike | Mapping[str, DataFrame]


class Database(Mapping[str, DataFrame]):
    """An immutable mapping of table name to DataFrame that loads each table lazily."""

    def __init__(self, loaders: Mapping[str, Callable[[], DataFrame]]):
        self._openers = dict(loaders)

    @classmethod
    def of(cls, **tables: DataFrame) -> "Database":
        return cls({}).with_tables(**tables)

    def with_tables(self, **tables: DataFrame) -> "Database":
        """Return a copy with the given tables added or replaced."""
        return self.with_deferred(
            **{name: partial(tables.get, name) for name in tables}
        )

    def with_deferred(self, **loaders: Callable[[], DataFrame]) -> "Database":
        """Like ``with_tables``, but build each table on first access and memoize it."""
        return Database(
            self._openers | {name: cache(loader) for name, loader in loaders.items()}
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            raise KeyError(f"the source has no table {name!r}; it has {sorted(self)}")
        return self._openers[name]()

    def __contains__(self, name: object) -> bool:
        return name in self._openers

    def __iter__(self) -> Iterator[str]:
        return iter(self._openers)

    def __len__(self) -> int:
        return len(self._openers)


def open_database(spark: SparkSession, source: Source) -> Database:
    """Open a directory of ``<table>.parquet`` files or directories with their declared schemas.

    A mapping of table name to DataFrame is used as is, so jobs can also run on catalog tables or
    on the results of other jobs.
    """
    if isinstance(source, Database):
        return source
    if isinstance(source, Mapping):
        return Database.of(**source)

    source_dir = os.fspath(source)
    entries = files.list_names(spark, source_dir)
    table_names = [name for name in TABLES if f"{name}.parquet" in entries]
    if not table_names:
        raise FileNotFoundError(f"no rental tables in {source_dir}")

    @cache
    def read_table(name: str) -> DataFrame:
        return spark.read.schema(TABLES[name].schema).parquet(
            f"{source_dir}/{name}.parquet"
        )

    return Database({name: partial(read_table, name) for name in table_names})


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    row_type = f"struct<{schema}>" if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(lit(None).cast(row_type).alias("row"))
        .select("row.*")
        .limit(0)
    )
