"""Catalog layers built on the raw tables: staging views, intermediate views and mart tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stockledger.operators.stock import monthly_roll_forward
from stockledger.period import Period
from stockledger.plans.models import INTERMEDIATE, MARTS, STAGING, Model, publish
from stockledger.schemas import COLUMNS, LEDGER_TABLES
from stockledger.session import run_concurrently
from stockledger.sources.catalog import Schema
from stockledger.sources.parquet import Tables

ACTIVE_POSITIONS_VIEW = """
SELECT DISTINCT sku_id, warehouse_id FROM staging.input_purchase_orders
UNION
SELECT DISTINCT sku_id, warehouse_id FROM staging.input_sales_orders
"""

STOCK_MOVEMENTS_VIEW = """
SELECT sku_id, warehouse_id, DATE '{start}' AS day,
       greatest(opening_qty, 0) AS opening_qty, 0 AS received_qty, 0 AS requested_qty
FROM staging.input_opening_stock
UNION ALL
SELECT sku_id, warehouse_id, received_date, 0, received_qty, 0
FROM staging.input_purchase_orders
WHERE received_date BETWEEN DATE '{start}' AND DATE '{end}' AND received_qty > 0
UNION ALL
SELECT sku_id, warehouse_id, order_date, 0, 0, requested_qty
FROM staging.input_sales_orders
WHERE order_date BETWEEN DATE '{start}' AND DATE '{end}' AND requested_qty > 0
"""


def stock_models(period: Period) -> list[Model]:
    """Define the models: staging deduplicates, intermediate lists positions and movements, and the mart aggregates."""
    mart_inputs = ["intermediate.active_positions", "intermediate.stock_movements"]

    def build_roll_forward(spark: SparkSession) -> DataFrame:
        return monthly_roll_forward(*map(spark.table, mart_inputs), period)

    return [
        *(
            Model(
                STAGING,
                f"input_{name}",
                f"SELECT DISTINCT {', '.join(COLUMNS[name])} FROM raw.input_{name}",
            )
            for name in LEDGER_TABLES
        ),
        Model(INTERMEDIATE, "active_positions", ACTIVE_POSITIONS_VIEW),
        Model(
            INTERMEDIATE,
            "stock_movements",
            STOCK_MOVEMENTS_VIEW.format(start=period.start, end=period.end),
        ),
        Model(MARTS, "stock_roll_forward", build_roll_forward, reads=mart_inputs),
    ]


def publish_layers(
    tables: Tables, period: Period, folder: str | None = None
) -> DataFrame:
    """Write the ledger inputs as raw tables, publish the ``stock_models``, and return the mart from the catalog.

    The inputs are named ``input_NAME`` to avoid colliding with tables that the loaders overwrite in the same catalog.
    """
    spark = tables.spark
    inputs = zip(LEDGER_TABLES, tables.read(*LEDGER_TABLES))
    raw_schema = Schema(spark, folder=folder)
    run_concurrently(
        spark,
        [partial(raw_schema.replace_table, df, f"input_{name}") for name, df in inputs],
    )
    publish(spark, stock_models(period), folder)
    return spark.table("marts.stock_roll_forward")
