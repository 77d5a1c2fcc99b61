"""Lookup joins against the master tables.

Master tables grow with the business, so no broadcast hints are used. Spark broadcasts a table while it is under
the session's auto-broadcast threshold; above that it uses a shuffle join, and adaptive query execution handles skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.frames import join_aggregate

# Planning uses the default lead time when a supplier's is missing or outside 1..MAX_PLANNING_LEAD_DAYS.
DEFAULT_LEAD_DAYS = 7
MAX_PLANNING_LEAD_DAYS = 365


class UnlistedIdError(LookupError):
    """Raised in strict mode when a row references an id that is missing from its master table."""


def find_unknown_ids(df: DataFrame, master: DataFrame, id_column: str) -> DataFrame:
    """Return each id that is null or missing from the master table, with its row count as ``n_rows``."""
    id_counts = df.groupBy(id_column).agg(F.count("*").alias("n_rows"))
    return id_counts.join(master.select(id_column), id_column, "left_anti")


def require_known_ids(df: DataFrame, master: DataFrame, id_column: str) -> None:
    """Raise ``UnlistedIdError``, with a few examples, if any id is null or missing from the master table."""
    examples = [
        row[id_column] for row in find_unknown_ids(df, master, id_column).take(5)
    ]
    if examples:
        raise UnlistedIdError(f"unlisted {id_column}, for example {examples}")


def join_lookup(
    df: DataFrame, master: DataFrame, id_column: str, strict: bool = False
) -> DataFrame:
    """Left join the master table on ``id_column``. Unknown ids get nulls, or raise an error in strict mode."""
    if strict:
        require_known_ids(df, master, id_column)
    return df.join(master, id_column, "left")


def flag_known_ids(
    df: DataFrame,
    master: DataFrame,
    id_column: str,
    flag: str,
    deduplicate: bool = False,
) -> DataFrame:
    """Flag rows whose id exists in the master table. Set ``deduplicate`` if the master ids may not be unique."""
    ids = master.select(id_column, F.lit(True).alias(flag))
    flagged = (
        join_aggregate(df, ids.distinct(), id_column, "left")
        if deduplicate
        else join_lookup(df, ids, id_column)
    )
    return flagged.withColumn(flag, F.col(flag).isNotNull())


def attach_product(df: DataFrame, products: DataFrame, *columns: str) -> DataFrame:
    """Add the given product columns, joining on ``sku_id``."""
    return join_lookup(df, products.select("sku_id", *columns), "sku_id")


def attach_curve(df: DataFrame, products: DataFrame, strict: bool = False) -> DataFrame:
    """Add the SKU's stored ABC class as ``curve``."""
    return join_lookup(
        df,
        products.select("sku_id", F.col("abc_curve").alias("curve")),
        "sku_id",
        strict,
    )


def attach_supplier(
    products: DataFrame, suppliers: DataFrame, strict: bool = False
) -> DataFrame:
    """Add the declared reliability and lead time of each row's supplier."""
    supplier_columns = ["reliability_score", "promised_lead_time_days"]
    joined = join_lookup(
        products,
        suppliers.select("supplier_id", *supplier_columns),
        "supplier_id",
        strict,
    )
    return joined.select(*products.columns, *supplier_columns)


def attach_lead_days(
    df: DataFrame, products: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Add ``lead_days``, the SKU's lead time for purchase planning."""
    sku_terms = attach_supplier(products.select("sku_id", "supplier_id"), suppliers)
    promised = F.col("promised_lead_time_days")
    lead_days = F.when(promised.between(1, MAX_PLANNING_LEAD_DAYS), promised).otherwise(
        DEFAULT_LEAD_DAYS
    )
    return attach_product(df, sku_terms, "promised_lead_time_days").select(
        *df.columns, lead_days.alias("lead_days")
    )
