"""NumPy and Arrow helpers for vectorized processing of text bytes in size-bounded chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from stockledger.llm.columns import WHITESPACE

CHUNK_BYTES = 1 << 19
# Count each row as at least this many bytes, so the chunk size limit also caps the row count.
_MIN_ROW_BYTES = 1 << 11

IS_WORD_BYTE = np.array([chr(byte) not in WHITESPACE for byte in range(256)])
ASCII_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert ``n`` run lengths to ``n + 1`` cumulative offsets starting at 0."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most ``limit``. An oversized element gets its own slice."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def text_slices(
    texts: pa.Array, limit: int = CHUNK_BYTES, row_bytes: int = _MIN_ROW_BYTES
) -> Iterator[slice]:
    """Yield row slices of about ``limit`` bytes each, without splitting any text."""
    return slice_by_weight(
        np.maximum(pc.binary_length(texts).fill_null(0).to_numpy(), row_bytes), limit
    )


def text_chunks(
    batches: Iterable[pa.RecordBatch],
    limit: int = CHUNK_BYTES,
    row_bytes: int = _MIN_ROW_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks with about ``limit`` bytes in the ``text`` column."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], limit, row_bytes):
            yield batch[row_slice]


def make_text_udf(
    kernel: Callable[..., pa.Array], return_type: str, row_bytes: int = _MIN_ROW_BYTES
) -> Callable[..., Column]:
    """Build an Arrow UDF that applies ``kernel`` to its input columns in chunks sized by the first (text) column."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        slices = text_slices(columns[0], row_bytes=row_bytes)
        return pa.concat_arrays(
            [kernel(*(column[row_slice] for column in columns)) for row_slice in slices]
        )

    # Mark the UDF nondeterministic so the optimizer does not copy it into filters and evaluate it twice.
    return F.arrow_udf(apply_in_chunks, return_type).asNondeterministic()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    _, offsets, data = (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .take(np.arange(len(texts)))
        .buffers()
    )
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow large binary array from a data buffer and byte offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def as_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    chunks = lists.chunks if isinstance(lists, pa.ChunkedArray) else [lists]
    return np.concatenate([chunk.flatten() for chunk in chunks]).reshape(len(lists), -1)


def find_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find runs of true values in ``mask`` within each text. Return their starts, ends and per-text run offsets."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[:-1] & mask[1:]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask > continues_run[:-1])
    return (
        starts,
        np.flatnonzero(mask > continues_run[1:]) + 1,
        np.searchsorted(starts, offsets),
    )
