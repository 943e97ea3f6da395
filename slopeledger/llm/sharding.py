"""Partition a corpus into shards of nearly equal byte size using histogram sort.

Documents are ordered by a 64-bit hash key that randomises the corpus and keeps identical texts
adjacent. Exact histograms, computed from the keys and sizes alone, iteratively refine the
splitters. The full documents are then shuffled only once, directly to their target partition.
"""

import math
from bisect import bisect_right
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    get,
    lit,
    octet_length,
    row_number,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    split,
    struct,
    when,
    xxhash64,
)

from slopeledger.llm import corpus

_HISTOGRAM_BITS = 8
_MIN_KEY = -(1 << 63)
_ADDED_COLUMNS = ("size", "shard", "slot")


class Boundary(NamedTuple):
    """A sort key with the exact cumulative byte and row counts of all smaller keys."""

    key: int
    bytes_below: int
    rows_below: int


def assign_shards(
    documents: DataFrame, shards: int, tolerance: float = 0.001, row_overhead: int = 8
) -> DataFrame:
    """Add each document's ``size``, zero-based ``shard`` and consecutive ``slot`` in that shard.

    ``size`` is the text's UTF-8 byte length plus ``row_overhead``. Each shard boundary is within
    ``tolerance`` times the shard size of its target offset, or else at the nearest edge of the
    document spanning that offset. Identical texts share a shard unless they must be split to meet
    the tolerance. Shards can be empty if documents are few or very long.

    A null text counts as zero bytes. Other columns are preserved, but existing columns with the
    three new names are overwritten. See ``slopeledger.llm`` for the handling of null and duplicate
    ids and empty tables. The result does not depend on the order or partitioning of the input.
    """
    if shards < 1 or row_overhead < 1 or not 0 <= tolerance < 0.5:
        raise ValueError(
            "shards and row_overhead must be positive, and tolerance from 0 to 0.5"
        )
    docs_df = corpus.documents(documents).drop(*_ADDED_COLUMNS)
    text = corpus.text_or_empty()
    sort_key = shiftleft(xxhash64(text), 32) + shiftrightunsigned(
        xxhash64("doc_id"), 32
    )
    keyed_df = docs_df.select(
        struct("*").alias("row"),
        sort_key.alias("key"),
        (octet_length(text).cast("long") + row_overhead).alias("size"),
    )

    # A shard may be far too large for one task, so it is sorted across several partitions.
    parts_per_shard = math.ceil(corpus.get_shuffle_partitions(docs_df) / shards)
    splitters = find_splitters(
        corpus.settle(keyed_df.drop("row")), shards, parts_per_shard, tolerance
    )
    slot_offsets = [
        splitter.rows_below - splitters[part - part % parts_per_shard].rows_below
        for part, splitter in enumerate(splitters)
    ]
    row_index = (
        row_number().over(Window.partitionBy("part").orderBy("key", "row.doc_id")) - 1
    )
    assigned_df = keyed_df.withColumn(
        "part",
        _binary_search_floor([splitter.key for splitter in splitters], col("key")),
    )
    return assigned_df.repartitionById(len(splitters), "part").select(
        "row.*",
        "size",
        (col("part") / parts_per_shard).cast("int").alias("shard"),
        (_long_array_literal(slot_offsets)[col("part")] + row_index).alias("slot"),
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the result of ``assign_shards`` to a new folder as Parquet, partitioned by shard."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def find_splitters(
    sizes_df: DataFrame, shards: int, parts_per_shard: int, tolerance: float
) -> list[Boundary]:
    """Return the lower boundary of every shard's partitions, given each row's ``key`` and ``size``.

    Each pass splits every bucket with an unresolved splitter into 256, so there are at most eight
    passes, each collecting at most 256 rows per splitter. Trailing empty partitions are omitted.
    """
    shift = 64 - _HISTOGRAM_BITS
    buckets = _compute_key_histogram(sizes_df, shift, None)
    total_bytes = buckets[-1][1].bytes_below if buckets else 0
    num_parts = shards * parts_per_shard
    splitters = {0: Boundary(_MIN_KEY, 0, 0)}
    while buckets:
        bucket_offsets = [low.bytes_below for low, _ in buckets]
        to_refine = {}
        for part in set(range(num_parts)) - set(splitters):
            target = total_bytes * part // num_parts
            low, high = buckets[bisect_right(bucket_offsets, target) - 1]
            nearest = min(
                low, high, key=lambda boundary: abs(boundary.bytes_below - target)
            )
            max_error = (
                total_bytes / num_parts / 4
                if part % parts_per_shard
                else tolerance * total_bytes / shards
            )
            indivisible = shift == 0 or high.rows_below - low.rows_below == 1
            if indivisible or abs(nearest.bytes_below - target) <= max_error:
                splitters[part] = nearest
            else:
                to_refine[low.key >> shift] = low
        shift -= _HISTOGRAM_BITS
        buckets = (
            _compute_key_histogram(sizes_df, shift, to_refine) if to_refine else []
        )

    def clamp_to_shard(part: int) -> Boundary:
        first_part = part - part % parts_per_shard
        start = max(splitters[part], splitters[first_part])
        return min(start, splitters.get(first_part + parts_per_shard, start))

    starts = sorted(map(clamp_to_shard, splitters))
    return [start for start in starts if start.bytes_below < total_bytes] or [
        splitters[0]
    ]


def _compute_key_histogram(
    sizes_df: DataFrame, shift: int, parents: dict[int, Boundary] | None
) -> list[tuple[Boundary, Boundary]]:
    """Return the bounds of each non-empty bucket of ``2 ** shift`` keys, within ``parents`` if set."""
    if parents is not None:
        sizes_df = sizes_df.filter(
            shiftright("key", shift + _HISTOGRAM_BITS).isin(list(parents))
        )
    histogram_df = sizes_df.groupBy(shiftright("key", shift)).agg(
        F.sum("size"), count("*")
    )
    running_totals = dict(parents or {0: Boundary(_MIN_KEY, 0, 0)})
    buckets = []
    for prefix, num_bytes, num_rows in sorted(histogram_df.collect()):
        parent = prefix >> _HISTOGRAM_BITS if parents else 0
        low = running_totals[parent]._replace(key=prefix << shift)
        high = Boundary(
            (prefix + 1) << shift,
            low.bytes_below + num_bytes,
            low.rows_below + num_rows,
        )
        running_totals[parent] = high
        buckets.append((low, high))
    return buckets


def _long_array_literal(values: list[int]) -> Column:
    """Build an array literal that is passed to the JVM in one call, regardless of its length."""
    return split(lit(",".join(map(str, values))), ",").cast("array<long>")


def _binary_search_floor(sorted_values: list[int], key: Column) -> Column:
    """Return the index of the last value that is at most ``key``, using binary search."""
    values = _long_array_literal(sorted_values)
    steps = lit([1 << bit for bit in reversed(range(len(sorted_values).bit_length()))])
    return aggregate(
        steps,
        lit(0),
        lambda index, step: when(
            get(values, index + step) <= key, index + step
        ).otherwise(index),
    )
