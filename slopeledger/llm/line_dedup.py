"""Deduplicate lines across documents to remove boilerplate such as menus, footers and licences.

Only line hashes are sorted. The result is a small bitmap per document, which can be stored and
applied the next time the text is read. No Python code runs on the executors.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    first,
    flatten,
    length,
    lit,
    posexplode_outer,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from slopeledger.llm import corpus


def build_keep_bitmaps(documents: DataFrame, min_length: int = 10) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_dropped`` and the ``keep`` bitmap for each document.

    Lines are compared after trimming whitespace and lower-casing ASCII letters. A line of at least
    ``min_length`` code points is kept only in the smallest ``doc_id`` that contains it, where every
    occurrence is kept. ``keep`` is run-length encoded: it lists the zero-based ``start`` and the
    ``length`` of each run of kept lines.

    A null or empty text counts as one empty line. Null and duplicate ids, extra columns and empty
    tables are handled as described in ``slopeledger.llm``.
    """
    lines = corpus.settle(_hash_lines(corpus.texts(documents), min_length))
    duplicate_lines = _find_duplicate_lines(
        lines.filter(col("hash").isNotNull()).drop("n_lines")
    )
    line_counts = lines.filter(col("position") == 0).select("doc_id", "n_lines")
    per_document = (
        duplicate_lines.unionByName(line_counts, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            F.max("n_lines").alias("n_lines"), collect_list("position").alias("dropped")
        )
    )
    return per_document.select(
        "doc_id",
        col("n_lines").cast("long").alias("n_lines"),
        size("dropped").cast("long").alias("n_dropped"),
        _kept_line_runs(sort_array("dropped"), col("n_lines")).alias("keep"),
    )


def apply_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return the rows of ``bitmaps`` with each document's ``text`` rebuilt from its kept lines."""

    def concat_kept_lines(lines: Column) -> Column:
        runs = transform(
            "keep", lambda run: F.slice(lines, run["start"] + 1, run["length"])
        )
        return array_join(flatten(runs), "\n")

    deduped_text = when(
        col("n_dropped") > 0, corpus.let(split("text", "\n"), concat_kept_lines)
    )
    joined = bitmaps.join(corpus.texts(documents), "doc_id")
    return joined.withColumn("text", deduped_text.otherwise(col("text")))


def _hash_lines(texts: DataFrame, min_length: int) -> DataFrame:
    """Hash lines of at least ``min_length``. Always emit the first line, to carry ``n_lines``."""
    lines = texts.select("doc_id", split("text", "\n").alias("lines"))
    lines = lines.withColumn("n_lines", size("lines")).select(
        "doc_id", "n_lines", posexplode_outer("lines").alias("position", "line")
    )
    trimmed = btrim(col("line"), lit(corpus.WHITESPACE))
    is_long_enough = length(trimmed) >= min_length
    return lines.filter(is_long_enough | (col("position") == 0)).select(
        when(is_long_enough, corpus.short_digest(corpus.ascii_lower(trimmed))).alias(
            "hash"
        ),
        "doc_id",
        "position",
        "n_lines",
    )


def _find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Return the ``doc_id`` and ``position`` of lines whose hash occurs in an earlier document.

    Rows are range-partitioned by hash and sorted by document and position, so the first row of a
    hash identifies its ``owner``. To avoid skew, hot hashes are also partitioned by document and
    their owners are broadcast. There are at most 10,000 hot hashes, which bounds the broadcast.
    """
    hot_lines = lines.filter(corpus.is_hot_key(lines, col("hash")))
    hot_owners = hot_lines.groupBy("hash").agg(F.min("doc_id").alias("owner"))
    partitioned = (
        lines.join(broadcast(hot_owners), "hash", "left")
        .withColumn("part", when(col("owner").isNotNull(), col("doc_id")))
        .repartitionByRange("hash", "part")
        .sortWithinPartitions("hash", "part", "doc_id", "position")
    )
    running_window = (
        Window.partitionBy("hash", "part")
        .orderBy("doc_id", "position")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_owner = partitioned.withColumn(
        "owner", coalesce("owner", first("doc_id").over(running_window))
    )
    return with_owner.filter(col("doc_id") != col("owner")).select("doc_id", "position")


def _kept_line_runs(dropped_positions: Column, n_lines: Column) -> Column:
    runs = zip_with(
        concat(array(lit(-1)), dropped_positions),
        concat(dropped_positions, array(n_lines)),
        lambda low, high: struct(
            (low + 1).alias("start"), (high - low - 1).alias("length")
        ),
    )
    return F.filter(runs, lambda run: run["length"] > 0)
