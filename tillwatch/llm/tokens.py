"""Encode full texts as token ids using a `tokenizers` vocabulary file."""

from __future__ import annotations

import functools
import itertools
import os
import string
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame

from tillwatch.llm.cluster import apply_chunked_udf, iter_chunks
from tillwatch.llm.columns import sanitized_text
from tillwatch.llm.words import (
    WordCache,
    pack_binary_array,
    get_bytes_and_offsets,
    offsets,
)

_ENCODE_BATCH_SIZE = 128 * 1024

# UTF-8 leading bytes that never start a whitespace character.
_IS_VISIBLE = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_GAPS, _MARKS = b" \n", b".,;:!?"


@dataclass(frozen=True)
class Tokenizer:
    """Encodes each text without adding special tokens, then appends `end_id`.

    `path` must be readable on every executor. A null text is treated as empty and yields only `end_id`.
    """

    path: str
    end_id: int

    def with_token_counts(self, docs: DataFrame) -> DataFrame:
        """Add an `n_tokens` column, replacing any existing column with that name."""
        token_counts = apply_chunked_udf(
            docs.sparkSession,
            lambda texts: pa.array(self.encode(texts)[1]),
            "long",
            sanitized_text(),
        )
        return docs.withColumn("n_tokens", token_counts)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        token_ids, token_counts = _load_encoder(self.path)(texts)
        return (
            np.insert(token_ids, np.cumsum(token_counts), self.end_id),
            token_counts.astype(np.int64) + 1,
        )


@functools.cache
def _load_encoder(path: str) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Load the encoder once per Python worker.

    Tokenizer parallelism is disabled by default because Spark allocates one core per worker.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode = functools.partial(_encode_texts, tokenizer)
    if _supports_per_word_encoding(tokenizer):
        return functools.partial(_encode_with_word_cache, WordCache(encode))
    return lambda texts: _flatten_with_lengths(encode(texts))


def _supports_per_word_encoding(tokenizer: tokenizers.Tokenizer) -> bool:
    """Check whether text split at `_safe_split_mask` can be encoded piecewise, as with byte-level BPE."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and not any(
            set(token.content.encode()) & set(_GAPS + _MARKS) for token in added_tokens
        )
    )


def _encode_with_word_cache(
    cache: WordCache, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize each distinct word once, producing the same ids as encoding the full texts."""
    text_bytes, text_offsets = get_bytes_and_offsets(texts)
    is_split = _safe_split_mask(text_bytes)
    is_split[text_offsets] = True
    split_offsets = np.flatnonzero(is_split)
    words = pack_binary_array(text_bytes, np.diff(split_offsets)).dictionary_encode()
    token_ids, token_counts = _flatten_with_lengths(
        cache(words.dictionary).take(words.indices)
    )
    return token_ids, np.diff(
        offsets(token_counts)[np.searchsorted(split_offsets, text_offsets)]
    )


def _safe_split_mask(text_bytes: np.ndarray) -> np.ndarray:
    """Return a mask of byte boundaries that no token spans and where both sides tokenize independently.

    It is safe to split before a space or newline that directly precedes a visible character, after
    such a newline, and between a letter and a punctuation mark.
    """
    is_split = np.zeros(len(text_bytes) + 1, bool)
    whitespace_indices = np.flatnonzero(
        np.logical_or.reduce([text_bytes[:-1] == byte for byte in _GAPS])
    )
    whitespace_indices = whitespace_indices[
        _IS_VISIBLE[text_bytes[whitespace_indices + 1]]
    ]
    is_split[whitespace_indices] = is_split[
        whitespace_indices[text_bytes[whitespace_indices] != ord(" ")] + 1
    ] = True
    before_punctuation = np.flatnonzero(
        np.logical_or.reduce([text_bytes[1:] == byte for byte in _MARKS])
    )
    is_split[before_punctuation[_IS_LETTER[text_bytes[before_punctuation]]] + 1] = True
    return is_split


def _encode_texts(tokenizer: tokenizers.Tokenizer, texts: pa.Array) -> pa.Array:
    batches = (
        chunk.to_numpy(zero_copy_only=False).tolist()
        for chunk in iter_chunks(texts, _ENCODE_BATCH_SIZE)
    )
    encoded_batches = (
        tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        for batch in batches
    )
    return pa.array(
        [encoding.ids for encoding in itertools.chain.from_iterable(encoded_batches)],
        pa.list_(pa.uint32()),
    )


def _flatten_with_lengths(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return lists.flatten().to_numpy(), pc.list_value_length(lists).to_numpy()
