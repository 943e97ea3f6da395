"""Byte-exact substring deduplication: remove passages that also occur in an earlier document.

A suffix array of the whole corpus would not fit on one machine, so the corpus is first partitioned
into small groups of passages such that identical windows always fall in the same group:

1. Each window's *anchor* is its minimizer, the n-gram with the smallest hash. Anchors are counted
   across the corpus. A window whose anchor occurs in no other text cannot be a duplicate.
2. The remaining windows are grouped by their anchor's *representative*, one of the texts containing
   it. Adjacent windows usually share a representative, so they are shuffled as whole passages.
3. A hot anchor, one that occurs in very many texts, would skew its group. Each block therefore
   first resolves the duplicates among its own texts. The remaining windows are recounted by
   full-window hash, which filters out the differing context around a frequent passage. Those still
   frequent are split wherever their count changes, so that every text containing them emits the
   same pieces, which are deduplicated map-side before the shuffle.

Hashes are used only to select and partition candidates. Window equality and first occurrence are
determined by suffix arrays over the distinct passages of complete groups.
"""

from collections.abc import Iterator
from itertools import chain, groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    inline,
    isnull,
    lit,
    sequence,
    sort_array,
    struct,
    substring,
    when,
)

from slopeledger.llm import census, corpus, tasks
from slopeledger.llm.suffix_array import (
    find_min_window_owners,
    hash_ngrams,
    find_minimizers,
)
from slopeledger.operators.grouping import skew_join

# A null text marks a passage that is already known to be a duplicate.
_PASSAGE_SCHEMA = (
    "doc_id long, start long, end long, text binary, group long, crowded boolean"
)
_SUFFIX_ARRAY_BYTES = 1 << 17
_LOCAL_SUFFIX_ARRAY_BYTES = 1 << 20


class _Passage(NamedTuple):
    doc_id: int
    start: int
    end: int
    text: bytes | None
    group: int
    crowded: bool


def find_duplicate_spans(
    documents: DataFrame,
    length: int = 50,
    anchor: int | None = None,
    crowd: int = 256,
    stretch: int = 1 << 13,
) -> DataFrame:
    """Return the ``doc_id`` and duplicate byte ``spans`` of documents that repeat earlier ones.

    Spans have a zero-based ``start`` and an ``end``, are sorted, and may overlap. They cover every
    window of ``length`` bytes that also occurs in a document with a smaller id. Duplicates within
    a single document are ignored.

    The other parameters affect only performance. ``anchor`` is the minimizer length in bytes, about
    half a window by default; longer anchors match by chance less often but produce more keys to
    count. ``crowd`` is the hot-key threshold: the windows of an anchor found in more texts than
    this are recounted. ``stretch`` is the number of windows per chunk of text.
    """
    anchor = max(1, length // 2 - 1) if anchor is None else anchor
    if min(anchor, crowd, stretch) < 1 or anchor > length:
        raise ValueError("all sizes must be positive, and anchor at most length")
    chunks_df = (
        corpus.select_text_bytes(documents)
        .withColumn("last", F.length("text").cast("long") - length)
        .filter(col("last") >= 0)
        .withColumn("start", explode(sequence(lit(0), "last", lit(stretch))))
        .withColumn("text", substring("text", col("start") + 1, stretch + length - 1))
    )
    by_anchor_df = _find_candidate_passages(chunks_df, length, anchor, crowd)
    by_window_df = _find_candidate_passages(
        by_anchor_df.filter("crowded"), length, length, crowd
    )
    passages_df = by_anchor_df.filter("NOT crowded").unionByName(by_window_df)

    resolved_df = passages_df.filter(isnull("text")).select("doc_id", "start", "end")
    duplicates_df = resolved_df.union(
        _find_duplicates_in_groups(passages_df.dropna(subset="text"), length)
    )
    spans = sort_array(collect_list(struct("start", "end")))
    return corpus.settle(
        duplicates_df.groupBy("doc_id").agg(spans.alias("spans")),
        by_anchor_df,
        by_window_df,
    )


def remove_duplicate_spans(
    documents: DataFrame, length: int = 50, **tuning_options: int
) -> DataFrame:
    """Remove the spans found by ``find_duplicate_spans`` from each document.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (the number of removed ranges after
    merging) and the remaining bytes, ``kept``, which can contain partial UTF-8 characters.
    Duplicates are detected on the original input, so removing one never hides or creates another.
    Nothing is removed from null, empty or short texts. See ``slopeledger.llm`` for the handling of
    null and duplicate ids, other columns and empty tables.
    """
    spans_df = find_duplicate_spans(documents, length, **tuning_options)
    return tasks.map_partitions(
        corpus.select_text_bytes(documents).join(spans_df, "doc_id", "left"),
        _remove_spans,
        "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary",
    )


def deduplicate_substrings(documents: DataFrame, length: int = 50) -> DataFrame:
    """Remove the same bytes as ``remove_duplicate_spans``, preserving all document columns.

    Partial UTF-8 characters are dropped, as are documents whose entire text is removed. An
    ``n_chars`` column is updated if present. Documents without duplicate spans are unchanged.
    """
    affected_df = corpus.select_text_bytes(documents).join(
        find_duplicate_spans(documents, length), "doc_id"
    )

    def clean_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, *_, remaining in _remove_spans(rows):
            yield doc_id, remaining.decode(errors="ignore").encode()

    updates_df = corpus.settle(
        tasks.map_partitions(affected_df, clean_partition, "doc_id long, kept string")
    )
    docs_df = corpus.documents(documents).select("doc_id", struct("*").alias("row"))
    updated_row = col("row").withField("text", col("kept"))
    if "n_chars" in documents.columns:
        n_chars = F.length("kept").try_cast(documents.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", n_chars)
    joined_df = docs_df.join(updates_df, "doc_id", "left").filter(
        ~col("kept").eqNullSafe("")
    )
    row = when(col("kept").isNull(), col("row")).otherwise(updated_row)
    return joined_df.select(row.alias("row")).select("row.*")


def _find_candidate_passages(
    texts_df: DataFrame, length: int, anchor: int, crowd: int
) -> DataFrame:
    """Return the maximal runs of windows that have shared anchors and belong to the same group."""

    def emit_candidates(
        key_counts: census.SharedKeyCounts, rows: Iterator[tuple]
    ) -> Iterator[_Passage]:
        hot_passages = []
        for batch in census.iter_small_batches(rows):
            keys, text_indices, lows, highs = _compute_anchors(
                [text for *_, text in batch], length, anchor
            )
            text_counts, group_ids = key_counts.look_up(keys)
            is_shared, is_hot = text_counts > 1, text_counts > crowd
            if anchor == length:
                group_ids = (text_counts * is_hot).astype(np.int64) << 32 | group_ids
                is_hot[:] = False
            change_points = [
                tasks.find_run_starts(values)
                for values in (text_indices, is_shared, is_hot, group_ids)
            ]
            run_starts = tasks.distinct(np.concatenate(change_points))
            run_ends = np.append(run_starts[1:], len(keys)) - 1
            run_starts, run_ends = (
                run_starts[is_shared[run_starts]],
                run_ends[is_shared[run_starts]],
            )
            runs = (
                text_indices[run_starts],
                lows[run_starts],
                highs[run_ends],
                group_ids[run_starts],
                is_hot[run_starts],
            )
            for text_index, low, high, group, hot in zip(
                *(column.tolist() for column in runs)
            ):
                doc_id, start, text = batch[text_index]
                passage = _Passage(
                    doc_id, start + low, start + high, text[low:high], group, hot
                )
                if hot:
                    hot_passages.append(passage)
                else:
                    yield passage
        yield from _resolve_local_duplicates(hot_passages, length)

    return census.map_with_key_counts(
        texts_df.select("doc_id", "start", "text"),
        lambda batch: _compute_anchors(batch, length, anchor)[:2],
        (length - anchor + 2) / 2,
        emit_candidates,
        _PASSAGE_SCHEMA,
        marked=True,
    )


def _compute_anchors(
    texts: list[bytes], length: int, anchor: int
) -> tuple[np.ndarray, ...]:
    """Return the key, text index and byte range of each run of windows sharing an anchor."""
    hashes = hash_ngrams(b"".join(texts), anchor)
    minimizers = find_minimizers(hashes, length - anchor + 1)
    text_offsets = np.cumsum([0, *map(len, texts)])
    window_limits = text_offsets[1:] - length + 1
    # Also split runs where windows start or stop spanning two texts.
    boundaries = tasks.distinct(
        np.concatenate(
            [tasks.find_run_starts(minimizers), text_offsets[:-1], window_limits]
        )
    )
    text_indices = text_offsets.searchsorted(boundaries[:-1], "right") - 1
    valid_runs = np.flatnonzero(boundaries[:-1] < window_limits[text_indices])
    keys = hashes[minimizers[boundaries[valid_runs]]]
    text_indices = text_indices[valid_runs]
    lows = boundaries[valid_runs] - text_offsets[text_indices]
    highs = boundaries[valid_runs + 1] - text_offsets[text_indices] + length - 1
    # A minimizer's upper 32 bits are biased towards zero, so mix the lower 32 bits into them.
    return keys ^ keys << 32, text_indices, lows, highs


def _resolve_local_duplicates(
    passages: list[_Passage], length: int
) -> Iterator[_Passage]:
    """Split passages into duplicates of an earlier document in the batch and unresolved ranges."""
    passages.sort(key=lambda passage: passage.group)
    for batch in tasks.batch_by_weight(
        passages, tasks.row_bytes, _LOCAL_SUFFIX_ARRAY_BYTES
    ):
        owners = find_min_window_owners(
            [passage.text for passage in batch],
            [passage.doc_id for passage in batch],
            length,
        )
        for (doc_id, start, _, text, group, _), window_owners in zip(batch, owners):
            for low, high, owner in _iter_owner_ranges(window_owners, length):
                unresolved_text = text[low:high] if owner == doc_id else None
                yield _Passage(
                    doc_id,
                    start + low,
                    start + high,
                    unresolved_text,
                    group,
                    owner == doc_id,
                )


def _find_duplicates_in_groups(passages_df: DataFrame, length: int) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``end`` of spans found in an earlier document of the group."""

    def find_duplicate_runs(rows: Iterator[tuple]) -> Iterator[tuple]:
        groups = (list(members) for _, members in groupby(rows, lambda row: row[0]))
        for batch in tasks.batch_by_weight(
            groups, lambda rows: tasks.row_bytes(tuple(rows)), _SUFFIX_ARRAY_BYTES
        ):
            group_ids, digests, texts, min_doc_ids, max_doc_ids = zip(
                *chain.from_iterable(batch)
            )
            owners = find_min_window_owners(texts, min_doc_ids, length)
            for group, digest, max_doc_id, window_owners in zip(
                group_ids, digests, max_doc_ids, owners
            ):
                if runs := [
                    run
                    for run in _iter_owner_ranges(window_owners, length)
                    if run[2] < max_doc_id
                ]:
                    yield group, digest, runs

    passages_df = passages_df.withColumn("digest", corpus.short_digest(col("text")))
    distinct_df = passages_df.groupBy("group", "digest", "text").agg(
        F.min("doc_id"), F.max("doc_id")
    )
    runs_df = tasks.map_partitions(
        distinct_df.repartition("group").sortWithinPartitions("group"),
        find_duplicate_runs,
        "group long, digest binary, runs array<struct<low: int, high: int, owner: long>>",
    )
    occurrences_df = passages_df.select("doc_id", "start", "group", "digest")
    matches_df = skew_join(occurrences_df, runs_df, ["group", "digest"]).select(
        "doc_id", "start", inline("runs")
    )
    duplicates_df = matches_df.filter(col("owner") < col("doc_id"))
    return duplicates_df.selectExpr(
        "doc_id", "start + low AS start", "start + high AS end"
    )


def _iter_owner_ranges(
    owners: np.ndarray, length: int
) -> Iterator[tuple[int, int, int]]:
    """Iterate over the byte range and owner of each run of windows with the same owner."""
    lows = tasks.find_run_starts(owners).tolist()
    highs = (next_start + length - 1 for next_start in [*lows[1:], len(owners)])
    return zip(lows, highs, owners[lows].tolist())


def _remove_spans(rows: Iterator[tuple]) -> Iterator[tuple]:
    for doc_id, text, spans in rows:
        segments, cursor = [], 0
        for span in spans or ():
            if span["start"] > cursor or not segments:
                segments.append(text[cursor : span["start"]])
            cursor = max(cursor, span["end"])
        remaining = b"".join([*segments, text[cursor:]])
        yield doc_id, len(text), len(text) - len(remaining), len(segments), remaining
