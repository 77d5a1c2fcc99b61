"""Read and write Parquet tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import lru_cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stockledger.schemas import COLUMNS, ddl
from stockledger.session import apply_plan_settings, run_concurrently
from stockledger.sources.files import literal_pattern, mark_complete, stamp, version
from stockledger.sources.footers import check_file_schemas


def read_table(spark: SparkSession, schema: StructType | str, *paths: str) -> DataFrame:
    """Read Parquet with an explicit schema to avoid a schema inference job."""
    return spark.read.schema(schema).parquet(*map(literal_pattern, paths))


@lru_cache(maxsize=1024)
def _check_schema_cached(
    spark: SparkSession, path: str, name: str, files_version: str
) -> None:
    """Validate a table's schema. Reading footers runs Spark jobs, so a success is cached until the files change."""
    check_file_schemas(spark, path, name)


class Tables:
    """Reader for the input tables in a folder. ``tables[NAME]`` reads the file or folder ``NAME.parquet``.

    Reading a table raises ``SchemaError`` if a declared column is missing or has the wrong type in any of its files.
    The constructor also applies the plan settings, to cover sessions created outside the library.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        apply_plan_settings(spark)
        self.spark = spark
        self.folder = folder
        self._checked: set[tuple] = set()

    def path(self, name: str) -> str:
        """Return the table's storage path."""
        return f"{self.folder}/{name}.parquet"

    def as_stored(self, name: str) -> DataFrame:
        """Read any table in the folder, inferring the schema from its files."""
        return self.spark.read.parquet(literal_pattern(self.path(name)))

    def __getitem__(self, name: str) -> DataFrame:
        path = self.path(name)
        if (cache_key := (name, stamp(self.spark, path))) not in self._checked:
            _check_schema_cached(self.spark, path, name, version(self.spark, path))
            self._checked.add(cache_key)
        return read_table(self.spark, ddl(COLUMNS[name]), path)

    def read(self, *names: str) -> list[DataFrame]:
        """Read multiple tables by name."""
        return [self[name] for name in names]


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame that reads the written files."""
    if partition_by:
        rows = rows.hint("rebalance", *partition_by)
    rows.write.parquet(path, mode="overwrite", partitionBy=list(partition_by))
    mark_complete(rows.sparkSession, path)
    return read_table(rows.sparkSession, rows.schema, path)


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write the tables concurrently, each to ``folder/NAME``, and return DataFrames that read the written files."""
    spark = next(iter(tables.values())).sparkSession
    write_actions = [
        partial(write_table, df, f"{folder}/{name}") for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, write_actions)))
