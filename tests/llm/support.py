"""Helpers for building small test corpora, and pure-Python reference implementations of the text rules."""

import re
import string
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from stockledger.frames import create_small_table

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text):
    return text.translate(_LOWER)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents(spark, rows, extra_schema=""):
    """Create a multi-partition DataFrame with ``doc_id``, ``text`` and any columns in ``extra_schema``."""
    return create_small_table(
        spark, rows, f"doc_id long, text string{extra_schema and ', ' + extra_schema}"
    ).repartition(3)


def read_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def copy_with_changed_fold(
    data_dir, output_dir, target_table, n_folds, fold, update_fn
):
    """Copy the documents and labels tables, applying ``update_fn`` to the rows in one fold of ``target_table``."""
    for table_name in ("documents", "labels"):
        rows = read_rows(data_dir, table_name)
        if table_name == target_table:
            rows = [
                (
                    row | update_fn(row)
                    if zlib.crc32(b"%d" % row["doc_id"]) % n_folds == fold
                    else row
                )
                for row in rows
            ]
        pq.write_table(pa.Table.from_pylist(rows), output_dir / f"{table_name}.parquet")
    return str(output_dir)


def run_sql(data_dir, statement):
    with duckdb.connect() as connection:
        for table_name in ("documents", "embeddings", "benchmark"):
            connection.sql(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{data_dir}/{table_name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def has_python_operator(df):
    return bool(re.search("Python|Pandas|InArrow", get_executed_plan(df)))
