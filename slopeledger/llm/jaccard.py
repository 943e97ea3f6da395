"""Exact similarity self-join of documents on the Jaccard similarity of their word shingles.

The join uses a token-group matrix (Li, Yu and Koudas, 2021), where a token is a hashed shingle:

1. Count document frequencies over the corpus. A token unique to one document cannot contribute to
   an overlap, so keep only shared tokens, and only for documents with enough of them to link.
2. Collapse documents with the same size and shared tokens, such as duplicates or instances of one
   template, into one set, since they overlap all others equally. Batch similar sets into groups of
   bounded size and store each group with the union of its tokens (its column of the matrix).
3. Query each group's members against the groups that share a rare token with it. A query's overlap
   with a union is an upper bound on its overlap with any member, so exact overlaps are computed
   only for queries whose bound reaches the threshold.
4. For each pair of groups, emit a link count and a representative per document. Linked pairs are
   never materialised.

A very large family of near duplicates spans many groups, which would all be compared pairwise. To
avoid this, members guaranteed to link with one another (see ``cliques``) get their own groups,
which are compared only with groups outside the clique.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    floor,
    isnull,
    pmod,
    size,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from slopeledger.llm import census, cliques, corpus, tasks
from slopeledger.operators.graph import connected_components
from slopeledger.operators.grouping import skew_join, union_all

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTES_PER_WORD = 6
_TOKENS_PER_MEMBER = 512
_COLUMN_BATCH_SIZE = 8192

_PROFILE_SCHEMA = (
    "doc_id long, size long, digest binary, copies_link boolean, "
    "signature long, n_rare int, tokens binary"
)
_GROUP_SCHEMA = (
    "clique long, group struct<ids: array<long>, sizes: array<long>, copies: array<long>, "
    "tokens: binary, holders: binary>, rare array<long>"
)


def hash_shingles(text: bytes, n: int) -> np.ndarray:
    """Return the distinct 64-bit hashes of the ``n``-word shingles; a shorter text is one shingle."""
    words = text.lower().split()
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    n_shingles = max(len(words) - n + 1, 1)
    shingles = word_hashes[:n_shingles]
    for offset in range(1, min(n, len(words))):
        shingles = (shingles ^ shingles >> 29) * _HASH_MULTIPLIER + word_hashes[
            offset : offset + n_shingles
        ]
    return tasks.distinct(shingles)


def find_near_duplicates(
    documents: DataFrame, n: int = 5, threshold: float = 0.75, group_size: int = 512
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    Each document is represented by its set of ``n``-word shingles, with ASCII letters lower-cased;
    a shorter text is one shingle. Two documents are linked if their Jaccard similarity is at least
    ``threshold``. ``n_links`` is the number of directly linked documents, and ``component_id`` is
    the smallest id in the connected component. ``group_size`` affects performance only.

    Null, empty and blank texts have no shingles and no links. Null and duplicate ids, extra
    columns and empty tables are handled as described in ``slopeledger.llm``.
    """
    if n < 1 or group_size < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "n and group_size must be positive, and threshold above 0 and at most 1"
        )
    min_jaccard = Fraction(threshold).limit_denominator(10**6)
    profiles = census.map_with_key_counts(
        corpus.select_text_bytes(documents),
        partial(_shingle_texts, n=n),
        _BYTES_PER_WORD,
        lambda key_counts, rows: (
            _build_profile(key_counts, *row, n, min_jaccard) for row in rows
        ),
        _PROFILE_SCHEMA,
    )
    candidates = profiles.filter(col("digest").isNotNull())
    sets = candidates.groupBy("digest").agg(
        F.min("doc_id").alias("node"),
        count("*").alias("copies"),
        *(
            first(name).alias(name)
            for name in candidates.drop("doc_id", "digest").columns
        ),
    )
    sets = corpus.settle(sets)
    clique_members = cliques.find_cliques(sets, min_jaccard, group_size)
    groups = _group_sets(
        sets.join(clique_members.drop("links"), "node", "left"), group_size
    )
    matches = _verify_candidate_pairs(groups, min_jaccard).unionByName(
        clique_members.withColumnRenamed("clique", "root")
    )
    matches = corpus.settle(matches, groups, clique_members)

    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    intra_set_links = when(col("copies_link"), col("copies") - 1).otherwise(0)
    set_results = (
        sets.join(link_counts, "node", "left")
        .join(_resolve_component_ids(matches), "node", "left")
        .select(
            "digest",
            coalesce("smallest", "node").alias("component_id"),
            (zeroifnull("links") + intra_set_links).alias("n_links"),
        )
    )
    candidate_results = skew_join(
        candidates.select("doc_id", "size", "digest"), set_results, "digest"
    )
    singletons = profiles.filter(col("digest").isNull()).select("doc_id", "size")
    component_id = when(col("n_links") > 0, col("component_id")).otherwise(
        col("doc_id")
    )
    result = union_all([singletons, candidate_results]).select(
        "doc_id",
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        zeroifnull("n_links").alias("n_links"),
    )
    return corpus.settle(result, profiles, sets, matches)


def drop_near_duplicates(
    documents: DataFrame, n: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep the smallest id in each ``find_near_duplicates`` component, preserving all columns."""
    components = find_near_duplicates(documents, n, threshold)
    return corpus.exclude_documents(
        documents, components.filter(col("component_id") != col("doc_id"))
    )


def _shingle_texts(texts: list[bytes], n: int) -> tuple[np.ndarray, np.ndarray]:
    sets = [hash_shingles(text, n) for text in texts]
    return np.concatenate(sets), np.repeat(np.arange(len(sets)), list(map(len, sets)))


def _build_profile(
    key_counts: census.SharedKeyCounts,
    doc_id: int,
    text: bytes,
    n: int,
    min_jaccard: Fraction,
) -> tuple:
    """Return a document's size and, if it can link, its shared tokens ordered rarest first.

    Two linked sets must share a token among their first ``n_rare`` (prefix filtering). The
    signature is a min-hash of the more frequent half of the tokens, which small edits rarely
    change. Documents with the same digest overlap in exactly their shared tokens, and
    ``copies_link`` indicates whether that overlap meets the threshold.
    """
    tokens = hash_shingles(text, n)
    doc_freqs, _ = key_counts.look_up(tokens)
    is_shared = doc_freqs > 1
    n_rare = np.count_nonzero(is_shared) - math.ceil(min_jaccard * len(tokens)) + 1
    if n_rare < 1 or not len(tokens):
        return doc_id, len(tokens), None, None, None, None, None
    sorted_tokens = tokens[is_shared][
        np.argsort(doc_freqs[is_shared], kind="stable")
    ].view(np.int64)
    signature = int(sorted_tokens[len(sorted_tokens) // 2 :].min())
    digest = xxh3_128_digest(np.append(sorted_tokens, len(tokens)))
    copies_link = _meets_threshold(
        len(sorted_tokens), len(tokens), len(tokens), min_jaccard
    )
    return (
        doc_id,
        len(tokens),
        digest,
        copies_link,
        signature,
        n_rare,
        sorted_tokens.tobytes(),
    )


def _meets_threshold(
    overlap: ArrayLike, size_a: ArrayLike, size_b: ArrayLike, min_jaccard: Fraction
) -> ArrayLike:
    """Check whether two sets with the given sizes and overlap meet the Jaccard threshold."""
    return (
        overlap * min_jaccard.denominator
        >= (size_a + size_b - overlap) * min_jaccard.numerator
    )


def _group_sets(sets: DataFrame, group_size: int) -> DataFrame:
    """Batch the sets of each signature into groups, weighting large sets as several members.

    A signature that overflows one group is first salted to spread it across tasks. The members of
    a ``clique`` are treated as one signature and never share a group with other sets.
    """
    sets = sets.withColumn("signature", coalesce("clique", "signature"))
    sets = sets.withColumn("places", 1 + floor(col("size") / _TOKENS_PER_MEMBER))
    part_counts = sets.groupBy("signature").agg(
        ceil(F.sum("places") / group_size).alias("parts")
    )
    sets_with_parts = skew_join(
        sets, corpus.settle(part_counts.filter("parts > 1")), "signature", "left"
    )
    partition_cols = ("clique", "signature", "part")
    sorted_sets = (
        sets_with_parts.withColumn("part", pmod(xxhash64("node"), "parts"))
        .select(*partition_cols, "places", "node", "size", "copies", "n_rare", "tokens")
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, "node")
    )

    def build_groups(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (clique, *_), part_rows in groupby(rows, lambda row: row[:3]):
            for members in tasks.batch_by_weight(
                part_rows, lambda row: row[3], group_size
            ):
                yield clique, *_serialize_group(members)

    return corpus.settle(tasks.map_partitions(sorted_sets, build_groups, _GROUP_SCHEMA))


def _serialize_group(members: list[tuple]) -> tuple:
    """Serialise a group with its token union, a membership bitmap per token and its rare tokens."""
    *_, ids, sizes, copies, n_rare, packed_tokens = zip(*members)
    sets = [np.frombuffer(tokens, np.int64) for tokens in packed_tokens]
    union = tasks.distinct(np.concatenate(sets))
    membership = np.zeros((len(union), (len(sets) + 7) // 8), np.uint8)
    for member_idx, tokens in enumerate(sets):
        membership[union.searchsorted(tokens), member_idx // 8] |= (
            0x80 >> member_idx % 8
        )
    rare_tokens = tasks.distinct(
        np.concatenate(
            [tokens[:prefix_len] for tokens, prefix_len in zip(sets, n_rare)]
        )
    )
    return (ids, sizes, copies, union.tobytes(), membership.tobytes()), rare_tokens


def _find_candidate_pairs(groups: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Find group pairs that share a rare token, pass the size filter and are not in one clique."""
    postings = groups.select(
        "id",
        "clique",
        array_min("group.sizes").alias("smallest"),
        array_max("group.sizes").alias("largest"),
        "rare",
    ).withColumn("rare", explode("rare"))

    def is_large_enough(side: str, other_side: str) -> Column:
        min_size = col(f"{other_side}.smallest")
        max_size = col(f"{side}.largest")
        return max_size * min_jaccard.denominator >= min_size * min_jaccard.numerator

    # Every group probes the groups with no clique; clique groups also probe cliques with higher ids.
    # The target clique is part of the join key, so pairs within a clique are never generated.
    token_cliques = (
        postings.select("rare", "clique").toDF("rare", "wanted").dropna().distinct()
    )
    probes = union_all(
        [postings, postings.join(token_cliques, "rare").filter("clique < wanted")]
    )
    is_canonical_order = col("a.clique").isNotNull() | (col("a.id") < col("b.id"))
    return (
        probes.alias("a")
        .join(postings.alias("b"), expr("a.rare = b.rare AND a.wanted <=> b.clique"))
        .filter(
            is_canonical_order & is_large_enough("a", "b") & is_large_enough("b", "a")
        )
        .select(col("a.id").alias("query_id"), col("b.id").alias("target_id"))
        .distinct()
    )


def _verify_candidate_pairs(groups: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Compare group pairs and return each linked set's ``node``, ``links`` and ``root`` per pair."""
    groups = groups.withColumn("id", col("group.ids")[0])
    candidate_pairs = _find_candidate_pairs(groups, min_jaccard)
    for side in ("query", "target"):
        group_lookup = groups.select("id", "group").toDF(f"{side}_id", side)
        candidate_pairs = skew_join(candidate_pairs, group_lookup, f"{side}_id")
    non_clique_groups = groups.filter(isnull("clique") & (size("group.ids") > 1))
    self_pairs = non_clique_groups.select("group", "group").toDF("query", "target")

    def verify_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for query, target in rows:
            yield from _find_links(_Group.load(query), _Group.load(target), min_jaccard)

    pairs = candidate_pairs.select("query", "target").unionByName(self_pairs)
    return tasks.map_partitions(
        pairs, verify_partition, "node long, links long, root long"
    )


class _Group(NamedTuple):
    ids: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    union: np.ndarray
    holders: np.ndarray

    @classmethod
    def load(cls, record: dict) -> "_Group":
        union = np.frombuffer(record["tokens"], np.int64)
        membership = np.frombuffer(record["holders"], np.uint8).reshape(len(union), -1)
        return cls(
            *(np.array(record[name]) for name in ("ids", "sizes", "copies")),
            union,
            membership,
        )

    def incidence(self, token_indices: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the token-by-member incidence matrix for these ``union`` indices, in row batches."""
        for start in range(0, len(token_indices), _COLUMN_BATCH_SIZE):
            packed = self.holders[token_indices[start : start + _COLUMN_BATCH_SIZE]]
            yield np.unpackbits(packed, axis=1, count=len(self.ids)).astype(np.float32)


def _find_links(
    queries: _Group, targets: _Group, min_jaccard: Fraction
) -> Iterator[tuple]:
    _, query_indices, target_indices = np.intersect1d(
        queries.union, targets.union, True, return_indices=True
    )
    max_overlap = sum(
        batch.sum(axis=0).astype(np.int64) for batch in queries.incidence(query_indices)
    )
    is_candidate = _meets_threshold(
        max_overlap,
        queries.sizes,
        np.maximum(max_overlap, targets.sizes.min()),
        min_jaccard,
    )
    if not is_candidate.any():
        return

    batches = zip(queries.incidence(query_indices), targets.incidence(target_indices))
    overlap = sum(
        (left[:, is_candidate].T @ right).astype(np.int64) for left, right in batches
    )
    query_ids = queries.ids[is_candidate]
    adjacency = _meets_threshold(
        overlap, queries.sizes[is_candidate, None], targets.sizes, min_jaccard
    )
    query_roots, target_roots = _min_reachable_ids(adjacency, query_ids, targets.ids)
    adjacency &= query_ids[:, None] != targets.ids
    sides = [(query_ids, adjacency @ targets.copies, query_roots)]
    if queries.ids[0] != targets.ids[0]:
        sides.append(
            (targets.ids, queries.copies[is_candidate] @ adjacency, target_roots)
        )
    for nodes, links, roots in sides:
        yield from zip(
            *(column[links > 0].tolist() for column in (nodes, links, roots))
        )


def _min_reachable_ids(
    adjacency: np.ndarray, row_ids: np.ndarray, col_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the smallest id reachable from each row and column, using label propagation."""
    while True:
        col_ids = np.minimum(
            col_ids, np.where(adjacency, row_ids[:, None], col_ids).min(axis=0)
        )
        new_row_ids = np.minimum(
            row_ids, np.where(adjacency, col_ids, row_ids[:, None]).min(axis=1)
        )
        if np.array_equal(new_row_ids, row_ids):
            return row_ids, col_ids
        row_ids = new_row_ids


def _resolve_component_ids(matches: DataFrame) -> DataFrame:
    components = connected_components(
        matches.select("node", "root").toDF("a", "b").distinct()
    )
    min_nodes = components.groupBy("component").agg(F.min("node").alias("smallest"))
    return skew_join(components, min_nodes, "component").select("node", "smallest")
