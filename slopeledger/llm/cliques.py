"""Find cliques of near duplicates without pairwise comparisons.

A large family of sets has a *core*: the ``c`` tokens present in most of its members. If two sets
lack ``m1`` and ``m2`` core tokens and have ``e1`` and ``e2`` extra tokens, their intersection is at
least ``c - m1 - m2`` and their union at most ``c + e1 + e2``. At a Jaccard threshold ``t``, all
sets with ``2 (m + t e) <= (1 - t) c`` are therefore pairwise linked and form a *clique*.

The bound holds for any core. A poor core shrinks the clique but never produces a false positive.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, max_by, pmod, struct, xxhash64

from slopeledger.llm import corpus, tasks
from slopeledger.operators.grouping import skew_join

# Approximate number of members sampled to compute a family's core, regardless of family size.
_CORE_SAMPLE_SIZE = 32


def find_cliques(sets: DataFrame, least: Fraction, family_size: int) -> DataFrame:
    """Return each clique member's ``node``, ``clique`` and ``links`` to other members' copies.

    ``sets`` has the columns ``node``, ``copies`` (a count), ``size``, ``tokens`` (the shared tokens
    as packed 64-bit integers) and ``signature`` (one of those tokens). ``least`` is the Jaccard
    threshold. More than ``family_size`` sets with the same signature form a family. A set belongs
    to at most one clique, whose id is its smallest node.
    """

    def filter_near_core(rows: Iterator[tuple]) -> Iterator[tuple]:
        for family, node, copies, size, *packed in rows:
            tokens, core = map(_unpack_tokens, packed)
            common_tokens = np.intersect1d(tokens, core, assume_unique=True)
            if is_near_core(size, len(common_tokens), len(core), least):
                yield family, node, copies

    signature_counts = sets.groupBy("signature").agg(count("*").alias("members"))
    families = corpus.settle(signature_counts.filter(col("members") > family_size))
    if families.isEmpty():
        return (
            sets.limit(0)
            .select("node", "node", "copies")
            .toDF("node", "clique", "links")
        )

    cores = corpus.settle(_compute_cores(sets, families), families)
    # If an edit removes a set's signature token, another core token becomes its signature. So test
    # each set against the largest family whose core contains its signature, even if not its own.
    largest_family = max_by("family", struct("members", "family")).alias("family")
    family_lookup = (
        cores.withColumn("signature", explode("listed"))
        .groupBy("signature")
        .agg(largest_family)
    )
    family_lookup = corpus.settle(family_lookup)
    candidates = (
        skew_join(
            skew_join(sets, family_lookup, "signature"), cores.drop("listed"), "family"
        )
        .filter(col("size") * least.denominator >= col("core_size") * least.numerator)
        .select("family", "node", "copies", "size", "tokens", "core")
    )
    members = tasks.map_partitions(
        candidates, filter_near_core, "family long, node long, copies long"
    )
    members = corpus.settle(members, cores, family_lookup)

    totals = members.groupBy("family").agg(
        F.min("node").alias("clique"), F.sum("copies").alias("all")
    )
    links = (col("all") - col("copies")).alias("links")
    return corpus.settle(
        skew_join(members, totals, "family").select("node", "clique", links), members
    )


def is_near_core(size: int, overlap: int, core_size: int, least: Fraction) -> bool:
    """Check the clique bound for a set of ``size`` tokens, ``overlap`` of which are in the core."""
    return (
        2 * (core_size - overlap + least * (size - overlap)) <= (1 - least) * core_size
    )


def _compute_cores(sets: DataFrame, families: DataFrame) -> DataFrame:
    """Return each ``family`` with its ``members`` count and its ``core``, packed and ``listed``."""

    def select_majority_tokens(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (family, member_count), family_rows in groupby(rows, lambda row: row[:2]):
            token_sets = [_unpack_tokens(tokens) for *_, tokens in family_rows]
            tokens, counts = np.unique(np.concatenate(token_sets), return_counts=True)
            core = tokens[2 * counts > len(token_sets)]
            yield family, member_count, len(core), core.tobytes(), core

    sampled = (
        skew_join(sets, families, "signature")
        .filter(pmod(xxhash64("node"), "members") < _CORE_SAMPLE_SIZE)
        .select("signature", "members", "tokens")
        .repartition("signature")
        .sortWithinPartitions("signature")
    )
    schema = (
        "family long, members long, core_size long, core binary, listed array<long>"
    )
    return tasks.map_partitions(sampled, select_majority_tokens, schema)


def _unpack_tokens(tokens: bytes) -> np.ndarray:
    return np.frombuffer(tokens, np.int64)
