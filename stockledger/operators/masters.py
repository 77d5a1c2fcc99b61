"""Labels for the master tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockledger.frames import union_by_name
from stockledger.functions.labels import site_label, sku_code


def _select_labels(df: DataFrame, kind: str, label: Column) -> DataFrame:
    return df.select(
        F.lit(kind).alias("kind"),
        F.col(f"{kind}_id").alias("entity_id"),
        label.alias("label"),
    )


def entity_labels(
    products: DataFrame, warehouses: DataFrame, stores: DataFrame
) -> DataFrame:
    """Return the standard code of every SKU and the display label of every warehouse and store."""
    return union_by_name(
        [
            _select_labels(products, "sku", sku_code("category", "sku_name", "sku_id")),
            _select_labels(
                warehouses, "warehouse", site_label("warehouse", "warehouse_name")
            ),
            _select_labels(stores, "store", site_label("store", "store_name")),
        ]
    )
