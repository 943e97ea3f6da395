"""Count the tokens in each document, encoding only texts that are not already cached.

The cache is keyed by content digest and tokenizer digest, so duplicates, renumbered documents and
later versions of a corpus all hit the cache, while a changed tokenizer always misses.
"""

import hashlib
import re
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from importlib.metadata import version
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, length, lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from slopeledger.llm import chunks, corpus
from slopeledger.llm.tasks import map_partitions
from slopeledger.operators.grouping import skew_join
from slopeledger.sources.outputs import OutputFolder

TokenCounter = Callable[[Sequence[bytes]], list[int]]

_LIBRARY_BY_SUFFIX = {".json": "tokenizers", ".model": "sentencepiece"}
# Matches an interior space not preceded by a space or SentencePiece's whitespace marker (U+2581).
_SPACE_AFTER_WORD = re.compile(rb" (?<=[^ ] )(?<!\xe2\x96\x81 )(?=.)", re.DOTALL)
# Text that is changed by every built-in normaliser except the identity normaliser.
_PROBE_TEXT = " A  \u00a0\u200bﬁ\tÉe\u0301 "
_CHUNK_BATCH_SIZE = 20_000


def count_tokens(
    documents: DataFrame, tokenizer_path: str | Path, cache_dir: str | None = None
) -> DataFrame:
    """Return each document's ``doc_id``, UTF-8 ``n_bytes`` and ``n_tokens``, adding no special tokens.

    ``tokenizer_path`` is a Hugging Face tokenizers ``.json`` file or a SentencePiece ``.model``
    file. New counts are committed to ``cache_dir`` atomically, as a single version. Without
    ``cache_dir``, the cache starts empty and is used for this call only.

    Content is normalised only in ways that cannot change a count: null becomes the empty string,
    which has no tokens, and malformed bytes become U+FFFD. See ``slopeledger.llm`` for the handling
    of null and duplicate ids, other columns and empty tables.
    """
    path = Path(tokenizer_path)
    if path.suffix not in _LIBRARY_BY_SUFFIX:
        raise ValueError(f"{path} is neither a .json nor a .model file")
    library = _LIBRARY_BY_SUFFIX[path.suffix]
    model = path.read_bytes()
    tokenizer_digest = hashlib.sha256(
        f"{library} {version(library)} ".encode() + model
    ).hexdigest()

    texts_df = corpus.select_text_bytes(documents).withColumn(
        "digest", corpus.short_digest(col("text"))
    )
    doc_digests_df = corpus.settle(
        texts_df.select(
            "doc_id", length("text").cast("long").alias("n_bytes"), "digest"
        )
    )
    cache = OutputFolder(documents.sparkSession, cache_dir)
    empty_counts_df = doc_digests_df.limit(0).select(
        "digest",
        lit(0).cast("long").alias("n_tokens"),
        lit(tokenizer_digest).alias("tokenizer"),
    )

    def read_cached_counts() -> DataFrame:
        return cache.accumulated("counts", empty_counts_df).filter(
            col("tokenizer") == tokenizer_digest
        )

    def count_partition_tokens(rows: Iterator[tuple]) -> Iterator[tuple]:
        for digests, texts in chunks.iter_text_batches(rows):
            yield from zip(digests, counter_for(library, model)(texts))

    cache_misses_df = corpus.settle(
        doc_digests_df.select("digest")
        .distinct()
        .join(read_cached_counts(), "digest", "left_anti")
    )
    if not cache_misses_df.isEmpty():
        # Spark pushes the join below the aggregation if the cache misses are few enough to broadcast.
        distinct_df = texts_df.groupBy("digest").agg(first("text").alias("text"))
        uncached_df = distinct_df.join(cache_misses_df, "digest", "left_semi")
        new_counts_df = map_partitions(
            uncached_df, count_partition_tokens, "digest binary, n_tokens long"
        )
        with cache.new_version() as cache_version:
            cache_version.write(
                "counts", new_counts_df.withColumn("tokenizer", lit(tokenizer_digest))
            )

    # Deduplicate by digest, since concurrent runs may have appended counts for the same text.
    counts_df = (
        read_cached_counts().groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))
    )
    return skew_join(doc_digests_df, counts_df, "digest").select(
        "doc_id", "n_bytes", "n_tokens"
    )


@lru_cache(maxsize=1)
def counter_for(library: str, model: bytes) -> TokenCounter:
    """Return a function that counts the tokens in UTF-8 texts, cached across a worker's tasks."""
    if library == "sentencepiece":
        return _make_sentencepiece_counter(SentencePieceProcessor(model_proto=model))
    tokenizer = Tokenizer.from_buffer(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [
        len(tokenizer.encode(text.decode(), add_special_tokens=False)) for text in texts
    ]


def _make_sentencepiece_counter(processor: SentencePieceProcessor) -> TokenCounter:
    """Build a token counter that counts word by word when possible, which is several times faster.

    This requires a model whose tokens never span words and whose normaliser only prepends a space.
    That dummy prefix replaces the space removed when the text is split into chunks.
    """
    pieces = processor.id_to_piece(list(range(len(processor))))
    spans_words = any("▁" in piece.lstrip("▁") for piece in pieces)
    if spans_words or processor.normalize(_PROBE_TEXT) != f" {_PROBE_TEXT}".replace(
        " ", "▁"
    ):
        return lambda texts: [len(processor.encode(text.decode())) for text in texts]

    def count_chunk_tokens(distinct_chunks: pa.StringArray) -> pa.Array:
        counts = []
        for start in range(0, len(distinct_chunks), _CHUNK_BATCH_SIZE):
            batch = (
                distinct_chunks[start : start + _CHUNK_BATCH_SIZE]
                .to_numpy(False)
                .tolist()
            )
            counts += map(len, processor.encode(batch, num_threads=1))
        return pa.array(counts, pa.int32())

    def count_text_tokens(texts: Sequence[bytes]) -> list[int]:
        delimited_texts = (
            _SPACE_AFTER_WORD.sub(chunks.CHUNK_DELIMITER, text) for text in texts
        )
        counts = chunks.map_chunks(delimited_texts, count_chunk_tokens)
        # Even an empty text has one chunk, so reduceat never sees an empty range.
        return np.add.reduceat(
            counts.values.to_numpy(), counts.offsets.to_numpy()[:-1]
        ).tolist()

    return count_text_tokens
