"""Shared helpers for corpus operators: input preparation, text expressions and hot key detection."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    length,
    lit,
    lower,
    make_valid_utf8,
    max_by,
    octet_length,
    sha2,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from slopeledger.session import preferring
from slopeledger.sources.scratch import materialize, release

WHITESPACE = " \t\n\v\f\r"

_STEP_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep Arrow batches small: each is copied several times off-heap on its way to Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def text_or_empty() -> Column:
    """Return the ``text`` column as a string, with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def documents(rows: DataFrame) -> DataFrame:
    """Drop null ids and deduplicate by ``doc_id``, keeping the full row with the greatest text.

    Ids are checked for duplicates first, so texts are shuffled only if an id is actually repeated.
    """
    valid_rows = rows.filter(col("doc_id").isNotNull())
    max_rows_per_id = (
        valid_rows.groupBy("doc_id").count().agg(F.max("count")).first()[0]
    )
    if max_rows_per_id in (None, 1):
        return valid_rows
    max_text_row = max_by(struct("*"), text_or_empty())
    return valid_rows.groupBy("doc_id").agg(max_text_row.alias("row")).select("row.*")


def texts(rows: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a non-null ``text`` from the deduplicated ``documents``."""
    return (
        documents(rows)
        .select(col("doc_id").cast("long"), text_or_empty())
        .toDF("doc_id", "text")
    )


def select_text_bytes(rows: DataFrame) -> DataFrame:
    """Like ``texts``, with the text as UTF-8 bytes. Malformed bytes become U+FFFD."""
    return texts(rows).withColumn("text", make_valid_utf8("text").cast("binary"))


def exclude_documents(rows: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join the deduplicated ``documents`` with ``excluded`` on id, preserving all columns."""
    return documents(rows).join(
        settle(excluded.select("doc_id")), "doc_id", "left_anti"
    )


def settle(rows: DataFrame, *superseded: DataFrame) -> DataFrame:
    """Materialise rows to shared storage, freeing their shuffle files and ``superseded`` tables."""
    with preferring(rows.sparkSession, _STEP_SPARK_CONF):
        materialized = materialize(rows)
    for table in superseded:
        release(table)
    return materialized


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def is_hot_key(rows: DataFrame, key: Column) -> Column:
    """Return a predicate matching keys that would skew a shuffle, with possible false positives.

    Takes one pass and no shuffle. The frequent-items sketch holds at most 10,000 entries.
    """
    support = max(1e-4, 0.25 / get_shuffle_partitions(rows))
    key_hash = xxhash64(key)
    return key_hash.isin(
        rows.select(key_hash.alias("key")).freqItems(["key"], support).first()[0]
    )


def ascii_lower(text: Column) -> Column:
    """Lower-case ASCII letters only."""
    # On pure ASCII text, lower gives the same result as translate and is many times faster.
    return when(octet_length(text) == length(text), lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def short_digest(value: Column) -> Column:
    """Return the first 16 bytes of the value's SHA-256 digest."""
    return unhex(substring(sha2(value, 256), 1, 32))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in the body uses it."""
    return transform(array(value), lambda bound: body(bound))[0]
