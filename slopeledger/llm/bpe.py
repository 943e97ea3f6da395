"""Encode documents and decode token ids with a byte-level BPE tokenizer file.

Token ids are stored as one binary value per row of little-endian uint32s, the format that training
jobs read. Two variants of the ``tokenizers`` JSON format are supported. In one, each word includes
its leading space. In the other, text is lowercased, whitespace is dropped and the last symbol of
each word has an end-of-word suffix.
"""

import json
import re
import string
import struct
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from slopeledger.llm import chunks, corpus
from slopeledger.llm.bpe_trie import TrieEncoder
from slopeledger.llm.tasks import map_partitions

# Tokenizer files map these bytes to themselves, and the rest to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODE_POINT_TO_BYTE = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 0x100)
)
_END_OF_WORD_CHARS = {chr(byte): chr(byte + 256) for byte in range(256)}

# Fast path for the most common chunk: Latin letters, then punctuation other than an apostrophe.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = '!"#$%&()*+,./:;?-'
_SIMPLE_WORD_PATTERN = f"^ ?[{_LETTERS}]+[{_PUNCTUATION}]*$"
# Matches a space followed by a character that is guaranteed not to be whitespace.
_SPACE_BEFORE_WORD = rb" (?=[!-~\xc3-\xe0\xe4-\xf4])"
_WHITESPACE_TO_DELIMITER = bytes.maketrans(
    corpus.WHITESPACE.encode(), chunks.CHUNK_DELIMITER * len(corpus.WHITESPACE)
)
_PROBE_TEXT = " It's  2024,\n\n \tÉté e\u0301tait… Don't\u00a0STOP!? 漢字 (x_1)  "


class BpeCodec:
    """Encodes and decodes batches of UTF-8 texts, matching the ``tokenizers`` library's output."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        model = config["model"]
        if model["type"] != "BPE":
            raise ValueError("not a BPE tokenizer")
        self._suffix = model.get("end_of_word_suffix")
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        special_pattern = (
            "|".join(map(re.escape, sorted(self._special, key=len, reverse=True)))
            or "(?!)"
        )
        self._around_special = re.compile(f"({special_pattern})")
        self._chunk_start = re.compile(
            _SPACE_BEFORE_WORD + f"(?!{special_pattern})".encode()
        )
        self._plain_is_safe = all(
            token.strip(f" {_LETTERS}{_PUNCTUATION}") for token in self._special
        )

        vocabulary = {
            self._symbols(text): token_id for text, token_id in model["vocab"].items()
        }
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._trie = TrieEncoder(
            vocabulary, [tuple(map(self._symbols, pair)) for pair in merges]
        )
        # Delegate only normalization and pre-tokenization to the library.
        splitter_config = config | {
            "added_tokens": [],
            "model": model | {"vocab": {}, "merges": []},
        }
        self._splitter = Tokenizer.from_str(json.dumps(splitter_config))

        end_of_word_table = {
            ord(marked): f"{char} " for char, marked in _END_OF_WORD_CHARS.items()
        }
        id_to_bytes = {
            token_id: text.translate(end_of_word_table).encode("latin-1")
            for text, token_id in vocabulary.items()
        }
        id_to_bytes |= {
            token_id: text.encode() for text, token_id in self._special.items()
        }
        self._spellings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)]
        )

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        if self._suffix:
            delimited = (text.translate(_WHITESPACE_TO_DELIMITER) for text in texts)
        else:
            delimited = (
                self._chunk_start.sub(chunks.CHUNK_DELIMITER + b" ", text)
                for text in texts
            )
        return pc.binary_join(
            chunks.map_chunks(delimited, self._encode_chunks), b""
        ).to_pylist()

    def decode(self, ids: bytes) -> bytes:
        """Decode token ids to UTF-8 text.

        Unknown ids are skipped, end-of-word suffixes become spaces, and invalid UTF-8 is replaced
        with U+FFFD.
        """
        clipped_ids = np.minimum(
            np.frombuffer(ids, "<u4", len(ids) // 4), len(self._spellings) - 1
        )
        token_bytes = self._spellings.take(clipped_ids)
        data = token_bytes.buffers()[2][: token_bytes.total_values_length].to_pybytes()
        return data.decode(errors="replace").encode()

    def _encode_chunks(self, distinct_chunks: pa.StringArray) -> pa.Array:
        """Encode chunks, using a vectorized split for simple ones and a per-chunk fallback."""
        is_simple = (
            pc.match_substring_regex(distinct_chunks, _SIMPLE_WORD_PATTERN).to_numpy(
                False
            )
            & self._plain_is_safe
        )
        simple_chunks = distinct_chunks.filter(is_simple)
        letters, punctuation = pc.ascii_rtrim(
            simple_chunks, _PUNCTUATION
        ), pc.utf8_ltrim(simple_chunks, f" {_LETTERS}")
        if self._suffix:
            letters = pc.utf8_lower(letters)
        fallback_words = map(
            self._words, distinct_chunks.filter(~is_simple).to_pylist()
        )
        fallback_words = pa.array(fallback_words, pa.list_(pa.binary()))

        words = [
            part.cast(pa.binary())
            for part in (letters, punctuation, fallback_words.values)
        ]
        ids = self._encode_words(pa.concat_arrays(words))
        num_simple = len(simple_chunks)
        encoded_chunks = [
            pc.binary_join_element_wise(
                ids[:num_simple], ids[num_simple : 2 * num_simple], b""
            ),
            pc.binary_join(
                pa.ListArray.from_arrays(fallback_words.offsets, ids[2 * num_simple :]),
                b"",
            ),
        ]
        indices = (
            np.where(
                is_simple, np.cumsum(is_simple), num_simple + np.cumsum(~is_simple)
            )
            - 1
        )
        return pa.concat_arrays(encoded_chunks).take(indices)

    def _encode_words(self, words: pa.BinaryArray) -> pa.Array:
        dict_encoded = words.dictionary_encode()
        order = pc.sort_indices(dict_encoded.dictionary)
        sorted_words = dict_encoded.dictionary.take(order).to_numpy(False).tolist()
        first_special = bisect_left(sorted_words, chunks.CHUNK_DELIMITER)
        regular_words = (
            word.decode("latin-1") for word in sorted_words[:first_special]
        )
        encodings = [
            *self._trie.encode(
                map(_mark_end_of_word, regular_words) if self._suffix else regular_words
            ),
            *(
                word.removeprefix(chunks.CHUNK_DELIMITER)
                for word in sorted_words[first_special:]
            ),
        ]
        return pa.array(encodings, pa.binary()).take(
            np.argsort(order)[dict_encoded.indices]
        )

    def _words(self, chunk: str) -> list[bytes]:
        """Pre-tokenize a chunk. A special token becomes its id prefixed with a reserved byte."""
        words = []
        for part in self._around_special.split(chunk):
            if part in self._special:
                words.append(
                    chunks.CHUNK_DELIMITER + struct.pack("<I", self._special[part])
                )
                continue
            if self._splitter.normalizer is not None:
                part = self._splitter.normalizer.normalize_str(part)
            pre_tokens = self._splitter.pre_tokenizer.pre_tokenize_str(part)
            words += [
                word.translate(_CODE_POINT_TO_BYTE).encode("latin-1")
                for word, _ in pre_tokens
            ]
        return words

    def _symbols(self, token: str) -> str:
        symbols = token.translate(_CODE_POINT_TO_BYTE)
        if self._suffix and symbols.endswith(self._suffix):
            return _mark_end_of_word(symbols.removesuffix(self._suffix))
        return symbols


def _mark_end_of_word(word: str) -> str:
    return word and word[:-1] + _END_OF_WORD_CHARS[word[-1]]


@lru_cache(maxsize=1)
def codec_for(definition: str) -> BpeCodec:
    """Return the codec for a tokenizer definition, cached across tasks on a worker."""
    return BpeCodec(definition)


def read_tokenizer_definition(tokenizer_path: str | Path) -> str:
    """Read a tokenizer file for shipping to executors, rejecting unsupported variants."""
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    reference = Tokenizer.from_str(definition)
    reference.no_truncation()
    reference.no_padding()
    added_tokens = [
        token.content for token in reference.get_added_tokens_decoder().values()
    ]
    probe = _PROBE_TEXT.join(["Start", *added_tokens, "End"])
    (ids,) = codec_for(definition).encode([probe.encode()])
    if (
        np.frombuffer(ids, "<u4").tolist()
        != reference.encode(probe, add_special_tokens=False).ids
    ):
        raise ValueError(
            f"{tokenizer_path} splits or normalises text in a way that is not supported"
        )
    return definition


def encode(
    docs: DataFrame, tokenizer_path: str | Path, round_trip: bool = False
) -> DataFrame:
    """Tokenize documents into ``doc_id``, ``n_tokens`` and ``ids``.

    With ``round_trip``, the result also has a ``decoded`` column. Special token strings in the text
    are encoded as those tokens, but none are added. Null and empty texts have no tokens. See
    ``slopeledger.llm`` for the handling of null and duplicate ids, extra columns and empty input.
    """
    definition = read_tokenizer_definition(tokenizer_path)

    def encode_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        codec = codec_for(definition)
        for doc_ids, texts in chunks.iter_text_batches(rows):
            for doc_id, ids in zip(doc_ids, codec.encode(texts)):
                yield doc_id, len(ids) // 4, ids, (
                    codec.decode(ids) if round_trip else None
                )

    schema = "doc_id long, n_tokens long, ids binary, decoded string"
    encoded_df = map_partitions(
        corpus.select_text_bytes(docs), encode_partition, schema
    )
    return encoded_df if round_trip else encoded_df.drop("decoded")


def decode(
    encoded_df: DataFrame, tokenizer_path: str | Path, key_col: str = "doc_id"
) -> DataFrame:
    """Decode ``ids`` to ``text``, keeping the integer ``key_col``. Null ids yield empty text."""
    definition = read_tokenizer_definition(tokenizer_path)

    def decode_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        codec = codec_for(definition)
        return ((key, codec.decode(ids or b"")) for key, ids in rows)

    ids_df = encoded_df.select(col(key_col).cast("long"), "ids")
    return map_partitions(ids_df, decode_partition, "key long, text string").toDF(
        key_col, "text"
    )
