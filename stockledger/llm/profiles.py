"""Hashed byte n-gram frequency features, computed over the full text and shared by the text classifiers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from stockledger.llm.buffers import (
    ASCII_LOWER,
    CHUNK_BYTES,
    IS_WORD_BYTE,
    matrix_to_list_array,
    text_bytes,
    make_text_udf,
)

_MAX_NGRAM_BYTES = 4
_SPACE = ord(" ")
_NORMALIZATION_TABLE = np.where(IS_WORD_BYTE, ASCII_LOWER, _SPACE).astype(np.uint8)


def compute_ngram_profiles(texts: pa.Array, bits: int) -> np.ndarray:
    """Return a unit vector of size ``2 ** bits`` per text: square roots of hashed 1- to 4-byte n-gram frequencies."""
    data, offsets = text_bytes(texts)
    # Pad each text with spaces so that no n-gram extends into the next text.
    padded = np.insert(
        _NORMALIZATION_TABLE[data], np.repeat(offsets, _MAX_NGRAM_BYTES - 1), _SPACE
    )
    ngrams = np.ndarray(len(padded) - _MAX_NGRAM_BYTES + 1, "<u4", padded, strides=(1,))
    row_offsets = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << bits,
        np.diff(offsets) + _MAX_NGRAM_BYTES - 1,
    )
    counts = np.zeros(len(texts) << bits, np.float32)
    for start in range(0, len(ngrams), CHUNK_BYTES):
        chunk = ngrams[start : start + CHUNK_BYTES].copy()
        chunk_row_offsets = row_offsets[start : start + CHUNK_BYTES]
        for length in range(1, _MAX_NGRAM_BYTES + 1):
            buckets = (chunk & np.uint32(256**length - 1)) * np.uint32(
                0x9E3779B1
            ) >> np.uint32(32 - bits)
            counts += np.bincount(chunk_row_offsets + buckets, minlength=len(counts))
    counts = counts.reshape(len(texts), -1)
    return np.sqrt(counts / counts.sum(axis=1, keepdims=True))


def ngram_profile(text: Column | str, bits: int) -> Column:
    """Return the ``compute_ngram_profiles`` feature vector for a text column."""
    return make_text_udf(
        lambda texts: matrix_to_list_array(compute_ngram_profiles(texts, bits)),
        "array<float>",
    )(text)
