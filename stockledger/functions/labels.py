"""Standard SKU codes and site labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label prefix for each site type.
SITE_PREFIXES = {"warehouse": "CD ", "store": "Loja "}


def _trimmed(text: Column | str) -> Column:
    return F.nullif(F.trim(text), F.lit(""))


def sku_code(
    category: Column | str, name: Column | str, sku_id: Column | str
) -> Column:
    """Build a SKU code such as ``GAR-Spade-0007``; null if the category or name is blank."""
    first_word = F.substring_index(_trimmed(name), " ", 1)
    return F.concat(
        F.upper(F.substring(_trimmed(category), 1, 3)),
        F.lit("-"),
        F.upper(F.substring(first_word, 1, 1)),
        F.lower(F.substr(first_word, F.lit(2))),
        F.format_string("-%04d", sku_id),
    )


def site_label(site_type: str, name: Column | str) -> Column:
    """Build the display label for a ``warehouse`` or ``store``; null if the name is blank."""
    return F.concat(F.lit(SITE_PREFIXES[site_type]), _trimmed(name))
