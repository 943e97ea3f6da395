"""Bin-pack tokenised documents into fixed-length sequences, splitting only oversized documents.

Pieces are hash-partitioned into pools of a few thousand, which are packed independently to minimise
the number of sequences. Each pool runs an island-model evolutionary search with one Spark group per
island, and each island's best packing migrates to the next island after every epoch. The search
uses only lengths; tokens are shuffled once, in ``assemble_sequences``.
"""

import math
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    bool_or,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    inline,
    lit,
    min_by,
    pmod,
    shiftleft,
    sort_array,
    xxhash64,
)

from slopeledger.llm import bpe, chunks, corpus
from slopeledger.llm.bin_evolution import Island
from slopeledger.llm.tasks import (
    arrow_schema,
    add_package_to_worker_path,
    map_partitions,
)

_PIECE_KEY = ["doc_id", "piece"]
_INDIVIDUAL_SCHEMA = (
    "pool long, island int, rank int, n_bins int, optimal boolean, "
    "lengths array<int>, packing array<int>"
)


@dataclass(frozen=True)
class SearchConfig:
    """Evolutionary search settings. A pool stops early once its packing is provably optimal."""

    pool_size: int = 8192
    islands: int = 3
    population: int = 6
    epochs: int = 3
    children: int = 40  # per island and epoch
    seed: int = 0


def split_into_pieces(
    documents: DataFrame, tokenizer: str | Path, capacity: int, end_id: int = 0
) -> DataFrame:
    """Tokenise each document, append ``end_id`` and split into pieces of up to ``capacity`` tokens.

    Each row has ``doc_id``, ``piece`` (zero-based), ``start`` (token offset), ``length`` and
    ``ids``. A null or empty text yields one piece containing only ``end_id``. Null and duplicate
    ids, extra columns and empty tables are handled as described in ``slopeledger.llm``.
    """
    definition = bpe.read_tokenizer_definition(tokenizer)

    def tokenize_and_split(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_ids, texts in chunks.iter_text_batches(rows):
            for doc_id, token_ids in zip(
                doc_ids, bpe.codec_for(definition).encode(texts)
            ):
                token_ids += struct.pack("<I", end_id)
                for piece_idx, start in enumerate(
                    range(0, len(token_ids) // 4, capacity)
                ):
                    piece_bytes = token_ids[4 * start : 4 * (start + capacity)]
                    yield doc_id, piece_idx, start, len(piece_bytes) // 4, piece_bytes

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_partitions(
        corpus.select_text_bytes(documents), tokenize_and_split, schema
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and a contiguous ``offset``, preserving other columns.

    Pieces are keyed by ``doc_id`` and ``piece``, as returned by ``split_into_pieces``. Raises
    ``ValueError`` if a ``length`` is null or outside 1 to ``capacity``. Sequence ids are not
    consecutive. The result is never worse than best-fit decreasing within each pool, and does not
    depend on the order or partitioning of the input.
    """
    add_package_to_worker_path(pieces.sparkSession)
    pieces = corpus.settle(pieces.drop("sequence_id", "offset"))
    has_valid_length = col("length").between(1, capacity)
    n_pieces, n_valid = pieces.agg(count("*"), count_if(has_valid_length)).first()
    if n_valid < n_pieces:
        raise ValueError(f"every piece must have 1 to {capacity} tokens")

    pool_id = pmod(
        xxhash64(*_PIECE_KEY), lit(math.ceil(n_pieces / config.pool_size) or 1)
    )
    item = F.struct(*_PIECE_KEY, col("length").cast("int").alias("length"))
    items = sort_array(collect_list(item))
    pools = pieces.groupBy(pool_id.alias("pool")).agg(items.alias("items"))
    packed = pools.join(_find_best_packings(pools, capacity, config), "pool")
    assignments = packed.select("pool", inline(arrays_zip("items", "packing"))).select(
        "items.*", (shiftleft("pool", 32) + col("packing")).alias("sequence_id")
    )
    end_offset = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy(*_PIECE_KEY)
    )
    layout = assignments.select(
        *_PIECE_KEY, "sequence_id", (end_offset - col("length")).alias("offset")
    )
    return pieces.join(layout, _PIECE_KEY)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id`` and list the pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        aggregate(
            sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


def _find_best_packings(
    pools: DataFrame, capacity: int, config: SearchConfig
) -> DataFrame:
    """Return the best ``packing`` found for each ``pool`` across all of its islands."""
    individuals = pools.select(
        "pool",
        explode(lit(list(range(config.islands)))).alias("island"),
        lit(0).alias("rank"),
        col("items.length").alias("lengths"),
    )
    for epoch in range(config.epochs):
        population = _migrate(individuals, config) if epoch else individuals
        evolve = _make_epoch_fn(epoch, capacity, config)
        evolved = population.groupBy("pool", "island").applyInArrow(
            evolve, _INDIVIDUAL_SCHEMA
        )
        individuals = corpus.settle(evolved, individuals)
        pool_status = individuals.groupBy("pool").agg(
            bool_or("optimal").alias("solved")
        )
        if pool_status.filter(~col("solved")).isEmpty():
            break
    best_per_island = individuals.filter(col("rank") == 0)
    return best_per_island.groupBy("pool").agg(
        min_by("packing", F.struct("n_bins", "island")).alias("packing")
    )


def _migrate(individuals: DataFrame, config: SearchConfig) -> DataFrame:
    """Copy each island's best packing to the next island in the ring topology."""
    migrants = individuals.filter(col("rank") == 0).withColumns(
        {"island": (col("island") + 1) % config.islands, "rank": lit(-1)}
    )
    return individuals.unionByName(migrants)


def _make_epoch_fn(epoch: int, capacity: int, config: SearchConfig):
    """Build a function that evolves one island for an epoch, seeded for deterministic retries."""
    schema = arrow_schema(_INDIVIDUAL_SCHEMA)

    def evolve(individuals: pa.Table) -> pa.Table:
        individuals = individuals.sort_by("rank")
        pool_id = individuals["pool"][0].as_py()
        island_id = individuals["island"][0].as_py()
        lengths = individuals["lengths"][0].values.to_numpy()
        rng = np.random.default_rng([config.seed, pool_id, island_id, epoch])
        island = Island(lengths, capacity, rng)
        if epoch:
            population = [
                packing.values.to_numpy() for packing in individuals["packing"]
            ]
        else:
            population = island.founders(config.population)
        survivors = island.evolve(population, config.population, config.children)
        rows = [
            (
                pool_id,
                island_id,
                rank,
                packing.max() + 1,
                island.is_optimal(packing),
                lengths,
                packing,
            )
            for rank, packing in enumerate(survivors)
        ]
        return pa.table(list(zip(*rows)), schema=schema)

    return evolve
