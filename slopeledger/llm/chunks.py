"""Helpers for batch tokenisation over distinct chunks (spans of text that no token can cross)."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc

from slopeledger.llm.tasks import batch_by_weight, row_bytes

# Marks the end of a chunk. This byte never occurs in valid UTF-8.
CHUNK_DELIMITER = b"\xff"

_BATCH_BYTES = 12 << 20


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def iter_text_batches(rows: Iterator[tuple]) -> Iterator[tuple[tuple, tuple]]:
    """Group ``(key, text)`` rows into ``(keys, texts)`` batches of about ``_BATCH_BYTES`` each."""
    return (
        tuple(zip(*batch)) for batch in batch_by_weight(rows, row_bytes, _BATCH_BYTES)
    )


def map_chunks(
    delimited_texts: Iterator[bytes], map_fn: Callable[[pa.StringArray], pa.Array]
) -> pa.ListArray:
    """Return the mapped chunks of each text. ``map_fn`` receives each distinct chunk only once."""
    chunks = pc.split_pattern(pa.array(delimited_texts, pa.binary()), CHUNK_DELIMITER)
    offsets = chunks.offsets
    encoded = chunks.values.dictionary_encode()
    del chunks
    pa.default_memory_pool().release_unused()
    values = map_fn(encoded.dictionary.cast(pa.string()))
    return pa.ListArray.from_arrays(offsets, values.take(encoded.indices))
