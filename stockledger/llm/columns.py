"""Column expressions shared by the text operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = " \t\n\v\f\r"
WORD = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(text, F.lit(""))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row instead of once per element inside a lambda."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z and leave all other characters unchanged."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null text produces an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD), 0)


def text_hash(text: Column | str = "text") -> Column:
    """Hash the text to distinguish rows with the same ID but different content."""
    return F.xxhash64(null_to_empty(text))


def in_fold(id_col: str, n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the ID string modulo ``n_folds`` equals ``fold``. Null IDs match no fold."""
    return (F.crc32(F.col(id_col).cast("string")) % n_folds).eqNullSafe(fold)


def uniform(*cols: Column | str) -> Column:
    """Hash the columns to a deterministic uniform value in [0, 1), so task retries produce the same result."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / float(1 << 53)


def hashed_draws(seed: int, id_col: str, count: int) -> list[Column]:
    """Derive up to eight pseudorandom 32-bit values from the SHA-256 of ``SEED:ID``, reproducible across engines."""
    digest = F.sha2(
        F.concat(F.lit(f"{seed}:"), null_to_empty(F.col(id_col).cast("string"))), 256
    )
    return [
        F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")
        for i in range(count)
    ]
