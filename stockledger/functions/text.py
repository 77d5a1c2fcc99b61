"""CSV field parsing and type inference."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_INSIDE_QUOTES = r'(?:[^"]++|"")*+'

# Captures the field after a comma: the contents of a properly quoted field, or else everything up to the next comma.
_FIELD = rf',(?:"(?={_INSIDE_QUOTES}"(?:,|\z)))?((?<="){_INSIDE_QUOTES}|[^,]*+)'

_INTEGER = r"[+-]?[0-9]++"
_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_BOOLEAN = r"(?i:true|false)"
_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP = rf"{_DATE} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}"

# Candidate types for schema inference, in order of precedence. Sets of types are stored as bitmasks.
RAW_TYPES = ["bigint", "double", "boolean", "timestamp", "date", "string"]
ALL_TYPES = (1 << len(RAW_TYPES)) - 1

# Patterns for unquoted fields that are guaranteed valid. Timestamps are omitted because their date may not exist.
_FAST_PATH_PATTERNS = {
    "bigint": r"-?[0-9]{1,18}+",
    "double": _DECIMAL,
    "boolean": _BOOLEAN,
    "date": r"[12][0-9]{3}-(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])",
    "string": r'[^,"]++',
}


def quoted(name: str) -> str:
    """Quote a name as a Spark SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def _matches(value: Column, pattern: str) -> Column:
    return value.rlike(rf"^{pattern}\z")


def _count_occurrences(text: Column, character: str) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(character)))


def has_unbalanced_quotes(line: Column) -> Column:
    """Return whether a line has an odd number of double quotes, meaning it starts or ends a multi-line record."""
    return line.contains('"') & (_count_occurrences(line, '"') % 2 == 1)


def _extract_quoted_fields(record: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD))


def split_csv_fields(record: Column) -> Column:
    """Split a record into fields and strip enclosing quotes. Use ``unescape_field`` to restore embedded quotes.

    ``from_csv`` is not used because it hides the field count and drops some characters.
    """
    return F.when(record.contains('"'), _extract_quoted_fields(record)).otherwise(
        F.split(record, ",")
    )


def field_count(record: Column) -> Column:
    """Return the number of fields in a record."""
    return F.when(
        record.contains('"'), F.size(_extract_quoted_fields(record))
    ).otherwise(_count_occurrences(record, ",") + 1)


def unescape_field(field: Column) -> Column:
    """Unescape doubled quotes in a field returned by ``split_csv_fields``."""
    return F.replace(field, F.lit('""'), F.lit('"'))


def _type_bitmask(*type_names: str) -> int:
    return sum(1 << RAW_TYPES.index(name) for name in (*type_names, "string"))


def compatible_types(value: Column, with_dates: bool = False) -> Column:
    """Return the bitmask of ``RAW_TYPES`` a trimmed value parses as. Dates are strings unless ``with_dates`` is set."""
    return (
        F.when(
            _matches(value, _INTEGER) & value.try_cast("bigint").isNotNull(),
            _type_bitmask("bigint", "double"),
        )
        .when(_matches(value, _DECIMAL), _type_bitmask("double"))
        .when(_matches(value, _BOOLEAN), _type_bitmask("boolean"))
        .when(
            _matches(value, _TIMESTAMP) & value.try_cast("timestamp_ntz").isNotNull(),
            _type_bitmask("timestamp"),
        )
        .when(F.lit(with_dates) & read_date(value).isNotNull(), _type_bitmask("date"))
        .otherwise(_type_bitmask())
    )


def first_fitting_type(bits: int) -> str:
    """Return the first type in a bitmask. ``ALL_TYPES`` occurs only for columns with no values and maps to string."""
    return (
        "string"
        if bits == ALL_TYPES
        else next(name for index, name in enumerate(RAW_TYPES) if bits >> index & 1)
    )


def matches_types_fast(record: Column, type_masks: Sequence[int]) -> Column:
    """Return whether a single regex match confirms that each field is empty or fits its column's type bitmask."""
    patterns = (
        (
            ""
            if bits == ALL_TYPES
            else _FAST_PATH_PATTERNS.get(first_fitting_type(bits), "")
        )
        for bits in type_masks
    )
    return _matches(record, ",".join(f"(?:{pattern})?" for pattern in patterns))


def read_integer(value: Column) -> Column:
    """Parse a signed 64-bit integer, allowing the ``.0`` suffix that spreadsheets add; null if invalid."""
    return F.when(
        _matches(value, rf"{_INTEGER}(?:\.0)?"),
        F.substring_index(value, ".", 1).try_cast("bigint"),
    )


def read_date(value: Column) -> Column:
    """Parse a yyyy-MM-dd date; null if invalid."""
    return F.when(_matches(value, f"(?!0000){_DATE}"), value.try_cast("date"))
