"""Helpers that read inputs and resolve output paths for the named queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockledger.operators.ledger import Ledger
from stockledger.period import Period
from stockledger.sources.parquet import Tables
from stockledger.sources.scratch import make_scratch_folder


def read(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named input tables."""
    return Tables(spark, data_dir).read(*names)


def read_ledger(spark: SparkSession, data_dir: str, period: Period) -> Ledger:
    """Build the stock ledger for ``period`` from the input tables."""
    return Ledger.of(Tables(spark, data_dir), period)


def output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if provided, otherwise a new scratch folder."""
    return out_dir or make_scratch_folder(spark)
