"""Fill-in-the-middle (FIM) transformation (Bavarian et al., 2022) and its inverse, using in-place buffer rotation.

Each text is split at two points, and a sentinel is inserted before each of the three segments. A single rotation moves
the suffix ahead of the middle, or ahead of both other segments, and the inverse rotation moves it back. Rotation is
implemented as three reversals to avoid a second copy of the text.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.llm.buffers import as_matrix, text_bytes, make_text_udf
from stockledger.llm.columns import hashed_draws, null_to_empty
from stockledger.llm.rows import with_struct_fields

PLAIN, PSM, SPM = "plain", "psm", "spm"

_SWAPPED_AT_ONCE = 1 << 16
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_RESULT_FIELDS = {
    "n_units": "long",
    "form": "string",
    "prefix_chars": "long",
    "middle_chars": "long",
    "output": "string",
}


@dataclass(frozen=True)
class Sentinels:
    """Tokens that mark the start of each segment. They must not overlap, or a split could accidentally form one."""

    prefix: str = "<P>"
    middle: str = "<M>"
    suffix: str = "<S>"

    def __post_init__(self) -> None:
        tokens = astuple(self)
        tails = [token[start:] for token in tokens for start in range(1, len(token))]
        is_nested = any(inner in outer for inner, outer in permutations(tokens, 2))
        if is_nested or any(
            token.startswith(tail) for token, tail in product(tokens, tails)
        ):
            raise ValueError(f"the sentinels {tokens} can overlap")

    def encoded(self) -> list[bytes]:
        """Return the prefix, middle and suffix sentinels as UTF-8 bytes."""
        return [token.encode() for token in (self.prefix, self.middle, self.suffix)]


def _reverse(buffer: bytearray, start: int, stop: int) -> None:
    while size := min((stop - start) // 2, _SWAPPED_AT_ONCE):
        front = slice(start, start + size)
        back = slice(stop - size, stop)
        buffer[front], buffer[back] = buffer[back][::-1], buffer[front][::-1]
        start, stop = start + size, stop - size


def rotate(buffer: bytearray, start: int, split: int) -> None:
    """Swap ``buffer[start:split]`` and ``buffer[split:]`` in place."""
    _reverse(buffer, start, split)
    _reverse(buffer, split, len(buffer))
    _reverse(buffer, start, len(buffer))


def _reorder_segments(
    buffer: bytearray, prefix_end: int, middle_end: int, form: str, tokens: list[bytes]
) -> None:
    prefix, middle, suffix = tokens
    for pos, token in ((middle_end, suffix), (prefix_end, middle), (0, prefix)):
        buffer[pos:pos] = token
    rotate(
        buffer,
        len(prefix) + prefix_end if form == PSM else 0,
        len(prefix) + len(middle) + middle_end,
    )


def _restore_segments(
    buffer: bytearray, form: str | None, tokens: list[bytes]
) -> bytearray | None:
    if form == PLAIN:
        return buffer
    prefix_pos, middle_pos, suffix_pos = map(buffer.find, tokens)
    in_order = {
        PSM: 0 == prefix_pos < suffix_pos < middle_pos,
        SPM: 0 == suffix_pos < prefix_pos < middle_pos,
    }
    if not in_order.get(form) or any(buffer.count(token) != 1 for token in tokens):
        return None
    rotate(buffer, suffix_pos, middle_pos if form == PSM else prefix_pos)
    for pos, token in sorted(
        ((buffer.find(token), token) for token in tokens), reverse=True
    ):
        del buffer[pos : pos + len(token)]
    return buffer


def _find_split_points(
    data: np.ndarray, offsets: np.ndarray, draws: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's unit count and the two sorted split points chosen by ``draws``, in bytes and code points."""
    is_letter = _IS_LETTER[data]
    is_continuation = data & 0xC0 == 0x80
    is_unit_start = np.append(~is_continuation, True)
    is_unit_start[1:-1] &= ~(is_letter[1:] & is_letter[:-1])
    is_unit_start[offsets] = True
    boundaries = np.flatnonzero(is_unit_start)
    continuations = np.flatnonzero(is_continuation)
    unit_offsets = np.searchsorted(boundaries, offsets)
    starts = offsets[:-1, None]
    n_units = np.diff(unit_offsets)
    splits = boundaries[
        unit_offsets[:-1, None] + np.sort(draws % (n_units[:, None] + 1), axis=1)
    ]
    n_continuations = np.searchsorted(continuations, splits) - np.searchsorted(
        continuations, starts
    )
    return n_units, splits - starts, splits - starts - n_continuations


def _to_string_array(buffers: list[bytearray | None]) -> pa.Array:
    return pa.array(buffers, pa.binary()).view(pa.string())


def transform(
    docs: DataFrame,
    seed: int = 1,
    percent: int = 90,
    spm_percent: int = 20,
    sentinels: Sentinels = Sentinels(),
) -> DataFrame:
    """Apply the FIM transformation to each row's full ``text`` and add the result as ``output``, without a shuffle.

    ``n_units`` counts a text's units, each a run of ASCII letters or a single other character. The text is split at
    two unit boundaries, and ``prefix_chars`` and ``middle_chars`` give the segment lengths in code points. ``percent``
    of the texts are transformed. Of those, ``spm_percent`` have the ``form`` ``spm`` (suffix, prefix, middle) and the
    rest ``psm``. All other texts are ``plain``: unchanged, with null segment lengths. Texts that are empty or contain
    a sentinel are always ``plain``, and null text is treated as empty.

    Random draws depend only on the seed and ``doc_id``, so duplicate rows get the same output and rows with a null ID
    share their draws. Equal split points produce an empty middle. The five result columns overwrite existing columns
    with the same names, and empty input produces no rows.
    """
    if not (0 <= percent <= 100 and 0 <= spm_percent <= 100):
        raise ValueError("percent and spm_percent must be from 0 to 100")
    tokens = sentinels.encoded()

    def transform_batch(texts: pa.Array, draws: pa.Array) -> pa.StructArray:
        (data, offsets), draws = text_bytes(texts), as_matrix(draws)
        n_units, byte_splits, char_splits = _find_split_points(
            data, offsets, draws[:, :2]
        )
        buffers = [
            bytearray(data[start:stop]) for start, stop in zip(offsets, offsets[1:])
        ]
        is_plain = (draws[:, 2] % 100 >= percent) | [
            not buffer or any(map(buffer.count, tokens)) for buffer in buffers
        ]
        forms = np.where(
            is_plain, PLAIN, np.where(draws[:, 3] % 100 < spm_percent, SPM, PSM)
        )
        for row in np.flatnonzero(~is_plain):
            _reorder_segments(
                buffers[row], *byte_splits[row].tolist(), forms[row], tokens
            )
        lengths = [
            pa.array(length, mask=is_plain)
            for length in np.diff(char_splits, prepend=0).T
        ]
        return pa.StructArray.from_arrays(
            [n_units, forms, *lengths, _to_string_array(buffers)], list(_RESULT_FIELDS)
        )

    fim_udf = make_text_udf(
        transform_batch, ", ".join(map(" ".join, _RESULT_FIELDS.items()))
    )
    return with_struct_fields(
        docs,
        fim_udf(null_to_empty("text"), F.array(*hashed_draws(seed, "doc_id", 4))),
        list(_RESULT_FIELDS),
    )


def restore(df: DataFrame, sentinels: Sentinels = Sentinels()) -> DataFrame:
    """Reconstruct the exact original text from ``output`` and ``form`` and add it as ``restored``.

    The result is null if either input is null, or if a FIM output does not contain each sentinel exactly once in the
    order its form requires. Rows of any length are processed independently, without a shuffle. An existing
    ``restored`` column is overwritten.
    """
    tokens = sentinels.encoded()

    def restore_batch(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        pairs = zip(outputs.cast(pa.large_binary()).to_pylist(), forms.to_pylist())
        return _to_string_array(
            [
                (
                    None
                    if text is None
                    else _restore_segments(bytearray(text), form, tokens)
                )
                for text, form in pairs
            ]
        )

    return df.withColumn(
        "restored", make_text_udf(restore_batch, "string")("output", "form")
    )
