"""Parse and validate landing files against their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.frames import create_small_table, union_by_name
from stockledger.functions.text import split_csv_fields, read_date, read_integer
from stockledger.schemas import COLUMNS, POSITION_KEYS, SchemaError
from stockledger.sources.landing import RECORD_SCHEMA, read_landing
from stockledger.sources.parquet import write_tables
from stockledger.sources.scratch import materialize

FILE_COLUMNS = {
    name: data_type
    for name, data_type in COLUMNS["sales_orders"].items()
    if name != "recorded_at"
}

_PARSERS = {"bigint": read_integer, "date": read_date}


@dataclass(frozen=True)
class FileLayout:
    """A landing table's typed ``columns``, trailing ``ignored`` columns and record validation rules."""

    name: str
    columns: Mapping[str, str]
    required: Sequence[str]
    positive: Sequence[str] = ()
    ignored: Sequence[str] = ()

    @property
    def header(self) -> list[str]:
        """The header row that each file must have."""
        return [*self.columns, *self.ignored]


SALES_ORDER_FILES = FileLayout(
    "sales_orders",
    FILE_COLUMNS,
    ["order_id", *POSITION_KEYS, "order_date", "requested_qty"],
    positive=["requested_qty"],
)


def conform_records(records: DataFrame, layout: FileLayout) -> DataFrame:
    """Parse ``raw_text`` into typed columns and set ``reject_reason`` to the first failed check, or null if valid."""
    fields = F.col("fields")
    field_count_matches = F.size(fields) == len(layout.header)
    raw_values = {
        name: F.when(
            field_count_matches, F.nullif(F.trim(F.get(fields, index)), F.lit(""))
        )
        for index, name in enumerate(layout.columns)
    }
    parsed = {
        name: _PARSERS[data_type](F.col(name))
        for name, data_type in layout.columns.items()
    }
    reject_reason = (
        F.when(~field_count_matches, "field_count")
        .when(
            reduce(
                or_,
                (
                    F.col(name).isNotNull() & value.isNull()
                    for name, value in parsed.items()
                ),
            ),
            "bad_value",
        )
        .when(
            reduce(or_, (F.col(name).isNull() for name in layout.required)),
            "missing_value",
        )
        .when(
            reduce(or_, (parsed[name] <= 0 for name in layout.positive), F.lit(False)),
            "bad_quantity",
        )
    )
    return (
        records.withColumn("fields", split_csv_fields(F.col("raw_text")))
        .withColumns(raw_values)
        .withColumns({**parsed, "reject_reason": reject_reason})
        .drop("fields")
    )


def read_conformed(
    spark: SparkSession, landing_dir: str, *layouts: FileLayout
) -> list[DataFrame]:
    """Apply ``conform_records`` to each layout's files, if any. Raises ``SchemaError`` on a header mismatch."""
    landing_tables = {
        table.name: table
        for table in read_landing(
            spark, landing_dir, only=[layout.name for layout in layouts]
        )
    }
    conformed = []
    for layout in layouts:
        table = landing_tables.get(layout.name)
        if table and table.header != layout.header:
            raise SchemaError(
                f"the files of {layout.name} have header {table.header} instead of {layout.header}"
            )
        conformed.append(
            conform_records(
                (
                    table.records
                    if table
                    else create_small_table(spark, [], RECORD_SCHEMA)
                ),
                layout,
            )
        )
    return conformed


def conform_order_files(
    spark: SparkSession, landing_dir: str, folder: str
) -> DataFrame:
    """Write valid sales orders to ``accepted_orders`` and invalid ones, with their raw text, to ``quarantined_orders``.

    Returns the union of both. Raises ``SchemaError`` if a file's header does not match the declared one.
    """
    conformed = materialize(*read_conformed(spark, landing_dir, SALES_ORDER_FILES))
    is_valid = F.col("reject_reason").isNull()
    lineage_columns = ["source", "byte_offset", "raw_text"]
    outputs = {
        "accepted_orders": conformed.filter(is_valid).drop(
            *lineage_columns, "reject_reason"
        ),
        "quarantined_orders": conformed.filter(~is_valid),
    }
    return union_by_name(write_tables(outputs, folder).values()).drop(*lineage_columns)
