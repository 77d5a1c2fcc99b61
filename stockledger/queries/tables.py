"""Table-level queries for validation, labelling, ID assignment, export and publishing.

Catalog tables are stored under ``out_dir`` if given, otherwise in the Spark warehouse directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger import frames
from stockledger.operators import masters, numbering, profiles
from stockledger.period import DEFAULT_PERIOD, Period
from stockledger.plans import (
    event_export,
    export,
    input_check,
    layers,
    rebuild,
    scorecard,
)
from stockledger.queries._inputs import output_folder, read
from stockledger.sources import csv
from stockledger.sources.catalog import Schema
from stockledger.sources.parquet import Tables


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each input table, to reconcile an extract with its source."""
    return frames.row_counts(
        dict(zip(export.INPUT_TABLES, read(spark, data_dir, *export.INPUT_TABLES)))
    )


def validate_inputs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Count and write input rows that are duplicates or have orphaned foreign keys or invalid quantities or dates."""
    return input_check.validate_inputs(
        Tables(spark, data_dir), output_folder(spark, out_dir), strict
    )


def audit_input_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each declared input column, report the files missing it and the number of explicitly stored nulls."""
    return input_check.audit_files(Tables(spark, data_dir), export.INPUT_TABLES)


def entity_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display codes and labels for products, warehouses and stores."""
    return masters.entity_labels(
        *read(spark, data_dir, "products", "warehouses", "stores")
    )


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign new gapless sequential IDs to sales and purchase orders, ordered by SKU and date."""
    tables = Tables(spark, data_dir)
    return frames.union_by_name(
        numbering.renumber(tables[name], id_column).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, id_column in (
            ("sales_orders", "order_id"),
            ("purchase_orders", "po_id"),
        )
    )


def sort_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct sales orders sorted in allocation order."""
    return numbering.sort_events(
        Tables(spark, data_dir)["sales_orders"].distinct(), "order_date", "order_id"
    )


def sorted_event_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export sales and purchase orders in stock movement order, for replay by downstream consumers."""
    return event_export.export_sorted_events(
        Tables(spark, data_dir), output_folder(spark, out_dir)
    )


def write_csv_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the input tables unchanged as CSV, and count the rows as they are written."""
    tables = dict(zip(export.INPUT_TABLES, read(spark, data_dir, *export.INPUT_TABLES)))
    return csv.write_csv_tables(spark, tables, output_folder(spark, out_dir))


def csv_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the products to CSV and read them back. Values are preserved, except that empty strings become null."""
    products = Tables(spark, data_dir)["products"]
    path = csv.csv_path(output_folder(spark, out_dir), "products")
    csv.write_csv(products, path)
    return csv.read_csv(spark, path, products.schema)


def derive_and_export_tables(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    out_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Derive orders, snapshots, counts and shipments, export all ten tables as CSV, and return file metrics."""
    return export.export_tables(
        Tables(spark, data_dir), period, output_folder(spark, out_dir), strict
    )


def rebuild_and_load(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    out_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Export the ten tables and load them into the raw schema, resuming any interrupted run."""
    output_path = output_folder(spark, out_dir)
    return rebuild.rebuild_and_load(
        Tables(spark, data_dir),
        period,
        output_path,
        Schema(spark, folder=out_dir),
        strict,
    )


def publish_layers(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish the raw, staging, intermediate and mart layers, and return the monthly stock roll-forward."""
    return layers.publish_layers(Tables(spark, data_dir), period, out_dir)


def stage_raw_tables(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    out_dir: str | None = None,
) -> DataFrame:
    """Rebuild the ten raw tables, publish a typed staging view of each, and return control totals per column."""
    rebuild_and_load(spark, data_dir, period, out_dir)
    return frames.union_by_name(
        profiles.control_totals(*view)
        for view in scorecard.stage_raw_tables(spark, out_dir).items()
    )


def rebuild_and_publish(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    out_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Rebuild, load and stage the ten tables, and publish each warehouse's monthly stock and service scorecard."""
    rebuild_and_load(spark, data_dir, period, out_dir, strict)
    scorecard.stage_raw_tables(spark, out_dir)
    return scorecard.publish_scorecard(spark, period, out_dir)


def refresh_tables(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    out_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Ingest an extract, rebuild only the raw tables whose inputs changed, and return the status of all ten."""
    refreshes = rebuild.Refreshes(
        spark, output_folder(spark, out_dir), Schema(spark, folder=out_dir)
    )
    return refreshes.history(
        since=refreshes.take_in(Tables(spark, data_dir), period, strict)
    )


def refresh_and_publish(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    out_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Ingest an extract and recompute the warehouse scorecard only if an upstream table has changed."""
    refresh_tables(spark, data_dir, period, out_dir, strict)
    return scorecard.refresh_scorecard(spark, period, out_dir)
