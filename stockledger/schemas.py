"""Schema definitions, validation and type casting for the input and exported tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

# Stock is tracked per position, which is a (SKU, warehouse) pair.
POSITION_KEYS = ["sku_id", "warehouse_id"]

_PURCHASE_ORDER_COLUMNS = {
    "po_id": "bigint",
    "supplier_id": "bigint",
    "sku_id": "bigint",
    "warehouse_id": "bigint",
    "order_date": "date",
    "promised_date": "date",
    "received_date": "date",
    "ordered_qty": "bigint",
    "received_qty": "bigint",
}

COLUMNS: dict[str, dict[str, str]] = {
    "suppliers": {
        "supplier_id": "bigint",
        "supplier_name": "string",
        "region": "string",
        "reliability_score": "double",
        "promised_lead_time_days": "bigint",
    },
    "products": {
        "sku_id": "bigint",
        "sku_name": "string",
        "category": "string",
        "supplier_id": "bigint",
        "unit_cost": "double",
        "weight_kg": "double",
        "abc_curve": "string",
    },
    "warehouses": {
        "warehouse_id": "bigint",
        "warehouse_name": "string",
        "region": "string",
        "capacity_units": "bigint",
    },
    "stores": {
        "store_id": "bigint",
        "store_name": "string",
        "region": "string",
        "warehouse_id": "bigint",
    },
    "carriers": {
        "carrier_id": "bigint",
        "carrier_name": "string",
        "on_time_reliability": "double",
    },
    "opening_stock": {
        "sku_id": "bigint",
        "warehouse_id": "bigint",
        "opening_qty": "bigint",
    },
    "purchase_orders": _PURCHASE_ORDER_COLUMNS,
    "sales_orders": {
        "order_id": "bigint",
        "sku_id": "bigint",
        "store_id": "bigint",
        "warehouse_id": "bigint",
        "order_date": "date",
        "requested_qty": "bigint",
        "promised_delivery_date": "date",
        "recorded_at": "timestamp_ntz",
    },
    "count_observations": {
        "sku_id": "bigint",
        "warehouse_id": "bigint",
        "count_date": "date",
        "counted_qty": "bigint",
        "recorded_at": "timestamp_ntz",
    },
    "delivery_events": {
        "event_id": "bigint",
        "order_id": "bigint",
        "carrier_id": "bigint",
        "ship_date": "date",
        "actual_delivery_date": "date",
        "distance_km": "double",
        "recorded_at": "timestamp_ntz",
    },
    "po_changes": {
        "change_id": "bigint",
        "change_type": "string",
        "changed_at": "timestamp_ntz",
        **_PURCHASE_ORDER_COLUMNS,
    },
    "landing_lines": {
        "line_id": "bigint",
        "file_path": "string",
        "line_no": "bigint",
        "raw_line": "string",
    },
    "store_lanes": {
        "store_id": "bigint",
        "warehouse_id": "bigint",
        "distance_km": "double",
    },
    "supplier_costs": {
        "supplier_id": "bigint",
        "order_cost": "double",
        "line_cost": "double",
        "holding_rate": "double",
    },
}

MASTER_TABLES = ["suppliers", "products", "warehouses", "stores", "carriers"]
LEDGER_TABLES = ["opening_stock", "purchase_orders", "sales_orders"]

# Schemas of the ten tables that a rebuild exports and loads. Here, sales_orders holds the resolved orders.
EXPORTED_COLUMNS: dict[str, dict[str, str]] = {
    **{name: COLUMNS[name] for name in MASTER_TABLES},
    "purchase_orders": _PURCHASE_ORDER_COLUMNS,
    "sales_orders": {
        "order_id": "bigint",
        "sku_id": "bigint",
        "store_id": "bigint",
        "warehouse_id": "bigint",
        "order_date": "date",
        "requested_qty": "bigint",
        "fulfilled_qty": "bigint",
        "promised_delivery_date": "date",
        "actual_delivery_date": "date",
    },
    "inventory_snapshots": {
        "snapshot_date": "date",
        "sku_id": "bigint",
        "warehouse_id": "bigint",
        "theoretical_stock": "bigint",
        "safety_stock": "bigint",
        "reorder_point": "bigint",
        "in_transit_qty": "bigint",
        "avg_daily_demand": "double",
        "curve": "string",
        "physical_stock": "bigint",
        "is_counted": "boolean",
    },
    "physical_counts": {
        "count_id": "bigint",
        "count_date": "date",
        "sku_id": "bigint",
        "warehouse_id": "bigint",
        "counted_qty": "bigint",
        "theoretical_qty_at_count": "bigint",
        "count_type": "string",
    },
    "shipments": {
        "shipment_id": "bigint",
        "order_id": "bigint",
        "carrier_id": "bigint",
        "warehouse_id": "bigint",
        "store_id": "bigint",
        "ship_date": "date",
        "promised_delivery_date": "date",
        "actual_delivery_date": "date",
        "distance_km": "double",
    },
}

# SQL that parses a string as each declared type, or yields null if invalid. A plain cast would truncate 98.7 to 98.
_CAST_TEMPLATES = {
    "bigint": (
        "coalesce(try_cast({text} AS bigint), CASE WHEN try_cast({text} AS decimal(38, 19)) % 1 = 0 "
        "THEN try_cast(try_cast({text} AS decimal(38, 19)) AS bigint) END)"
    ),
    "date": "CASE WHEN length(trim({text})) = 10 THEN try_cast({text} AS date) END",
    **{
        name: f"try_cast({{text}} AS {name})"
        for name in ("double", "boolean", "timestamp_ntz", "string")
    },
}


class SchemaError(ValueError):
    """Raised when a table or file does not match its declared schema."""


def ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def check_schema(df: DataFrame, table_name: str, file_path: str) -> None:
    """Raise ``SchemaError`` if a declared column is missing or has the wrong type. Extra columns are allowed."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{name} should be {data_type} but is {actual_types.get(name, 'missing')}"
        for name, data_type in COLUMNS[table_name].items()
        if actual_types.get(name) != data_type
    ]
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)} in {file_path}")


def build_conform_exprs(
    df: DataFrame, table_name: str, columns: Mapping[str, str] | None = None
) -> list[str]:
    """Build the SQL for ``conform_to_schema``. It stays valid in a view whose table is reloaded with other types."""
    columns, actual_types = columns or (COLUMNS | EXPORTED_COLUMNS)[table_name], dict(
        df.dtypes
    )
    if missing := [name for name in columns if name not in actual_types]:
        raise SchemaError(
            "; ".join(f"{table_name}.{name} is missing" for name in missing)
        )

    def build_cast_expr(name: str, data_type: str) -> str:
        string_expr = f"CAST({name} AS string)"
        error_expr = f"raise_error(concat('{table_name}.{name} should be {data_type} but holds ', {string_expr}))"
        same_type_branch = (
            f"WHEN typeof({name}) = '{data_type}' THEN CAST({name} AS {data_type})"
        )
        parse_branch = f"WHEN {string_expr} <> '' THEN coalesce({_CAST_TEMPLATES[data_type].format(text=string_expr)}, {error_expr})"
        return f"CASE {same_type_branch if actual_types[name] == data_type != 'string' else ''} {parse_branch} END AS {name}"

    return [build_cast_expr(*column) for column in columns.items()]


def conform_to_schema(
    df: DataFrame, table_name: str, columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Select and cast a raw table's declared columns, in order. ``columns`` defaults to the export schema, if any.

    Date strings become dates, 98.0 becomes the integer 98, and empty strings become null. A missing column raises
    ``SchemaError``. An invalid value, such as 98.7, fails the job that reads it with an error naming the column.
    """
    return df.selectExpr(*build_conform_exprs(df, table_name, columns))
