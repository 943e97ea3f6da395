"""Compute document frequencies of hashed keys and join them back to the documents.

A corpus has hundreds of keys per document and most occur only once, so keys are not shuffled as
individual rows. Documents are hash-partitioned into blocks. Each block pre-aggregates its keys and
sends one packed message per bucket. Each bucket sums the counts and replies only for keys shared
by multiple documents. Even a hot key present in every document costs just one entry per block.

Two keys collide if they fall in the same bucket and have the same low 32 bits, which affects about
one key in 4,000 at a million keys per bucket. Collisions can only overestimate a count, and do so
equally for all documents containing the key.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, pmod, shiftrightunsigned, xxhash64

from slopeledger.llm import corpus, tasks

_KEYS_PER_BLOCK = 1 << 20
_KEYS_PER_MESSAGE = 16
_MIN_TASK_BYTES = 1 << 20
_PACKED_COLUMNS = ("keys", "holders", "marks")
_MESSAGE_SCHEMA = "block int, bucket int, keys binary, holders binary, marks binary"
_MAX_DOC_FREQUENCY = np.iinfo(np.uint32).max
_BATCH_BYTES = 1 << 16


class SharedKeyCounts:
    """Lookup table for the keys in one block that occur in multiple documents."""

    def __init__(self, messages: pa.Table, buckets: int):
        messages = messages.sort_by("bucket")
        bucket_ids, keys, doc_freqs, marks = _unpack_messages(messages, "bucket")
        self._buckets = buckets
        # Append a sentinel entry that supplies the defaults for keys not in the table.
        self._keys = np.append(bucket_ids.astype(np.uint64) << 32 | keys, ~np.uint64(0))
        self._holders = np.append(doc_freqs, np.uint32(1))
        self._marks = np.append(marks, np.uint32(0))

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's document frequency and the minimum mark (row hash) of its documents."""
        bucketed_keys = _to_bucketed_keys(keys, self._buckets)
        indices = self._keys.searchsorted(bucketed_keys)
        indices[self._keys[indices] != bucketed_keys] = -1
        return self._holders[indices], self._marks[indices]


def compute_block_count(num_keys: float) -> int:
    """Return the number of blocks, and of buckets, for a corpus with ``num_keys`` keys.

    Blocks hold a million keys until that would leave too few keys per message. Beyond that, block
    size grows with the square root of the corpus size, reaching about 100 MB of words at 100 TB.
    """
    return math.ceil(
        min(num_keys / _KEYS_PER_BLOCK, math.sqrt(num_keys / _KEYS_PER_MESSAGE))
    )


def iter_small_batches(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Yield batches large enough to benefit from vectorization but small enough for CPU cache."""
    return tasks.batch_by_weight(rows, tasks.row_bytes, _BATCH_BYTES)


def map_with_key_counts(
    df: DataFrame,
    extract_keys: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]],
    bytes_per_key: float,
    process_block: Callable[[SharedKeyCounts, Iterator[tuple]], Iterable[Sequence]],
    schema: str,
    marked: bool = False,
) -> DataFrame:
    """Count keys across all rows, then apply ``process_block`` to each block's counts and rows.

    ``df`` must have a binary ``text`` column, and its other columns must uniquely identify a row.
    ``extract_keys`` takes a batch of texts and returns uniformly distributed 64-bit hashes, about
    one per ``bytes_per_key`` bytes, along with the index of the text each came from. A key repeated
    within a text may be counted once per occurrence if another text also contains it.

    If ``marked`` is true, each row gets a mark: a pseudorandom 32-bit row hash used to identify a
    representative document for each key.
    """
    spark = df.sparkSession
    tasks.add_package_to_worker_path(spark)
    total_bytes = df.agg(F.sum(length("text") + 50)).first()[0] or 0
    max_tasks = max(
        total_bytes // _MIN_TASK_BYTES, spark.sparkContext.defaultParallelism
    )
    num_partitions = min(max_tasks, corpus.get_shuffle_partitions(df))
    num_blocks = num_partitions * math.ceil(
        compute_block_count(total_bytes / bytes_per_key + 1) / num_partitions
    )

    def repartition_and_group(input_df: DataFrame, id_col: str) -> GroupedData:
        """Partition by id rather than by hash to spread blocks or buckets evenly across tasks."""
        return input_df.repartitionById(num_partitions, id_col).groupBy(id_col)

    row_hash = xxhash64(*(column for column in df.columns if column != "text"))
    mark = shiftrightunsigned(row_hash, 32) if marked else lit(0)
    blocks_df = df.withColumns(
        {"block": pmod(row_hash, lit(num_blocks)).cast("int"), "mark": mark}
    )
    columns, message_schema, result_schema = df.columns, *map(
        tasks.arrow_schema, (_MESSAGE_SCHEMA, schema)
    )

    def count_block_keys(block: pa.Table) -> pa.Table:
        keys, row_indices, row_offset = [], [], 0
        for batch in iter_small_batches(tasks.iter_tuples(block.select(["text"]))):
            hashes, batch_indices = extract_keys([text for (text,) in batch])
            keys.append(_to_bucketed_keys(hashes, num_blocks))
            row_indices.append(batch_indices.astype(np.uint32) + row_offset)
            row_offset += len(batch)
        order = np.argsort(keys := np.concatenate(keys))
        starts, row_indices = (
            tasks.find_run_starts(keys := keys[order]),
            np.concatenate(row_indices)[order],
        )
        is_single_doc = np.minimum.reduceat(row_indices, starts) == np.maximum.reduceat(
            row_indices, starts
        )
        doc_freqs = np.where(is_single_doc, 1, np.diff(starts, append=len(keys)))
        marks = np.minimum.reduceat(
            block["mark"].to_numpy().astype(np.uint32)[row_indices], starts
        )
        keys, block_id = keys[starts], block["block"][0].as_py()
        messages = (
            (block_id, *message)
            for message in _pack_messages(keys >> 32, keys, doc_freqs, marks)
        )
        return _to_arrow_table(messages, message_schema)

    def merge_bucket_counts(partial_counts: pa.Table) -> pa.Table:
        block_ids, keys, doc_freqs, marks = _unpack_messages(partial_counts, "block")
        order = np.argsort(keys)
        starts = tasks.find_run_starts(keys[order])
        run_lengths = np.diff(starts, append=len(keys))
        totals = np.minimum(
            np.add.reduceat(doc_freqs[order], starts), _MAX_DOC_FREQUENCY
        )
        doc_freqs[order] = np.repeat(totals, run_lengths)
        marks[order] = np.repeat(np.minimum.reduceat(marks[order], starts), run_lengths)
        is_shared = doc_freqs > 1
        bucket_id = partial_counts["bucket"][0].as_py()
        packed = _pack_messages(
            block_ids[is_shared],
            keys[is_shared],
            doc_freqs[is_shared],
            marks[is_shared],
        )
        return _to_arrow_table(
            ((block_id, bucket_id, *values) for block_id, *values in packed),
            message_schema,
        )

    def apply_to_block(block: pa.Table, shared_counts: pa.Table) -> pa.Table:
        return _to_arrow_table(
            process_block(
                SharedKeyCounts(shared_counts, num_blocks),
                tasks.iter_tuples(block.select(columns)),
            ),
            result_schema,
        )

    partial_counts_df = repartition_and_group(blocks_df, "block").applyInArrow(
        count_block_keys, _MESSAGE_SCHEMA
    )
    shared_counts_df = repartition_and_group(partial_counts_df, "bucket").applyInArrow(
        merge_bucket_counts, _MESSAGE_SCHEMA
    )
    cogrouped = repartition_and_group(blocks_df, "block").cogroup(
        repartition_and_group(shared_counts_df, "block")
    )
    return corpus.settle(cogrouped.applyInArrow(apply_to_block, schema))


def _to_bucketed_keys(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Replace the high 32 bits of each key with its bucket id, keeping the low 32 bits."""
    return (keys >> 32) * np.uint64(buckets) & 0xFFFFFFFF00000000 | keys & 0xFFFFFFFF


def _pack_messages(
    destination_ids: np.ndarray, *columns: np.ndarray
) -> Iterator[tuple]:
    """Yield one message per run of equal destination ids: the id, then each column as uint32s."""
    starts = tasks.find_run_starts(destination_ids).tolist()
    columns = [column.astype("<u4") for column in columns]
    for start, end in zip(starts, [*starts[1:], len(destination_ids)]):
        yield int(destination_ids[start]), *(
            column[start:end].tobytes() for column in columns
        )


def _unpack_messages(messages: pa.Table, source_col: str) -> list[np.ndarray]:
    """Unpack messages into parallel arrays of source ids, keys, document frequencies and marks."""
    packed = [messages[column].to_pylist() for column in _PACKED_COLUMNS]
    source_ids = np.repeat(
        messages[source_col].to_numpy(), [len(keys) // 4 for keys in packed[0]]
    )
    return [
        source_ids,
        *(np.frombuffer(bytearray().join(values), "<u4") for values in packed),
    ]


def _to_arrow_table(rows: Iterable[Sequence], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_batches(tasks.to_record_batches(rows, schema), schema)
