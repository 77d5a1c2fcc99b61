"""Sorted event exports for consumers to replay sequentially."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockledger.frames import union_by_name
from stockledger.operators.numbering import sort_events
from stockledger.sources.parquet import Tables, write_tables

# The (date, id) sort columns of each exported table.
SORT_KEYS = {
    "sales_orders": ("order_date", "order_id"),
    "purchase_orders": ("received_date", "po_id"),
}


def with_file_order(df: DataFrame) -> DataFrame:
    """Add a 1-based ``row_no`` to a DataFrame read from Parquet, numbering rows across files in file name order."""
    with_metadata = df.select("*", "_metadata.file_path", "_metadata.row_index")
    folder_window = Window.partitionBy(
        F.regexp_replace("file_path", "[^/]*$", "")
    ).orderBy("file_path")
    offsets = with_metadata.groupBy("file_path").count()
    offsets = offsets.select(
        "file_path",
        (F.sum("count").over(folder_window) - F.col("count")).alias("rows_before"),
    )
    row_no = F.col("rows_before") + F.col("row_index") + 1
    return with_metadata.join(offsets, "file_path").select(
        *df.columns, row_no.alias("row_no")
    )


def export_sorted_events(tables: Tables, folder: str) -> DataFrame:
    """Write deduplicated, sorted sales and purchase orders, and return each record's row number in the output."""
    sorted_tables = {
        name: sort_events(tables[name].distinct(), *keys)
        for name, keys in SORT_KEYS.items()
    }
    exported = write_tables(sorted_tables, folder)
    return union_by_name(
        with_file_order(exported[name]).select(
            F.lit(name).alias("table_name"),
            F.col(id_column).alias("record_id"),
            F.col(date_column).alias("event_date"),
            "row_no",
        )
        for name, (date_column, id_column) in SORT_KEYS.items()
    )
