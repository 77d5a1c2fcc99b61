"""Tests for loading landing CSV files into the catalog and a database, using Python's CSV reader as a reference."""

import csv
import io
from collections import defaultdict
from datetime import date, datetime

import pytest
from stockledger.plans.order_files import FILE_COLUMNS, conform_order_files
from stockledger.schemas import COLUMNS, SchemaError, conform_to_schema
from tests.support import collect_sorted_rows, run_sql, settings, table

HEADER = "id,Note.Text,score,ok,seen,blank"

# Synthetic test records, deliberately malformed.
DIRTY_FILES = {
    "notes.csv/a 1+%.csv": f'{HEADER}\n1," a,""b""\n\nc\\",1,true,2027-01-02 03:04:05,\n\n2,NA,2,,,""\n',
    "notes.csv/b.csv": f'{HEADER}\r\n 3 ,"x\r\ny",2.5,FALSE,,\r\n4,too few\r\n \r\n5,,,,,,\r\n',
    "notes.csv/c.csv": f"{HEADER}\n",
    "words.csv": 'word\nword\nWord \n\n""\n2027-01-02',
    "readme.txt": "not a table",
}


def write_landing_files(base_dir, contents):
    for name, content in contents.items():
        (base_dir / "landing" / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / "landing" / name).write_bytes(content.encode())
    return str(base_dir / "landing")


def infer_column_type(fields):
    """Return a column's inferred type and its parsed non-empty values."""
    parsers = {
        "bigint": int,
        "double": float,
        "boolean": lambda field: ["false", "true"].index(field.lower()),
    }
    values = [field for field in fields if field]
    for data_type, parse in parsers.items() if values else []:
        try:
            return data_type, [parse(value.strip(" ")) for value in values]
        except ValueError:
            continue
    return "string", values


@pytest.fixture(scope="module")
def archive(sample_dir):
    """Map each table in the sample landing data to its file count, rejected record count and values by column."""
    headers = defaultdict(list)
    records = defaultdict(list)
    for line in run_sql(
        sample_dir, "SELECT * FROM landing_lines WHERE raw_line <> ''"
    ).to_pylist():
        [fields] = csv.reader(io.StringIO(line["raw_line"]))
        (headers if line["line_no"] == 1 else records)[
            line["file_path"].partition(".csv/")[0]
        ].append(fields)
    tables = {}
    for name, [header, *other_headers] in sorted(headers.items()):
        accepted = [fields for fields in records[name] if len(fields) == len(header)]
        tables[name] = (
            1 + len(other_headers),
            len(records[name]) - len(accepted),
            dict(zip(header, zip(*accepted))),
        )
    return tables


@pytest.fixture(params=["128m", "23"])
def split_size(request, spark):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": request.param}):
        yield


def test_conform_to_schema_selects_and_casts_declared_columns(spark):
    raw_df = spark.sql(
        """SELECT '2026-01-02 03:00:00' AS recorded_at, 98.0D AS counted_qty, '2026-01-02' AS count_date,
                  'ignored' AS remark, 2 AS warehouse_id, 1 AS sku_id"""
    )
    conformed_df = conform_to_schema(raw_df, "count_observations")
    assert conformed_df.dtypes == list(COLUMNS["count_observations"].items())
    assert collect_sorted_rows(conformed_df) == [
        (1, 2, date(2026, 1, 2), 98, datetime(2026, 1, 2, 3))
    ]


@pytest.mark.parametrize(
    "value, data_type",
    [
        ("98.7D", "bigint"),
        ("'12 un'", "bigint"),
        ("1E19", "bigint"),
        ("'2027-02-30'", "date"),
        ("2027", "date"),
    ],
)
def test_conform_to_schema_rejects_invalid_or_lossy_casts(spark, value, data_type):
    with pytest.raises(Exception, match=f"notes.held should be {data_type} but holds"):
        conform_to_schema(
            spark.sql(f"SELECT {value} AS held"), "notes", {"held": data_type}
        ).collect()


def test_conform_to_schema_preserves_large_integers_and_requires_all_columns(spark):
    raw_df = spark.sql("SELECT 1.2E10 AS rounded, '9223372036854775807' AS largest")
    assert collect_sorted_rows(
        conform_to_schema(raw_df, "notes", dict.fromkeys(raw_df.columns, "bigint"))
    ) == [(12 * 10**9, 2**63 - 1)]
    with pytest.raises(SchemaError, match="shipments.ship_date is missing"):
        conform_to_schema(raw_df, "shipments")


@pytest.mark.parametrize(
    "contents",
    [
        {"sales_orders.csv": "order_id,sku_id\n1,2\n"},
        {
            "sales_orders.csv/a.csv": ",".join(FILE_COLUMNS),
            "sales_orders.csv/b.csv": ",".join(reversed(FILE_COLUMNS)),
        },
    ],
)
def test_rejects_order_file_with_unexpected_header(spark, tmp_path, contents):
    with pytest.raises(SchemaError, match="header"):
        conform_order_files(
            spark, write_landing_files(tmp_path, contents), str(tmp_path)
        )


def test_order_records_are_cast_or_quarantined_with_first_reject_reason(
    spark, tmp_path
):
    order_date = date(2027, 1, 9)
    # Synthetic test records, deliberately malformed.
    cases = {
        '"1", 7 ,,+2,2027-01-09,98.0,': (1, 7, None, 2, order_date, 98, None, None),
        "2,7,3,2,2027-01-09": (None,) * 7 + ("field_count",),
        "3,,3,2,2027-02-30,12 un,09/01/2027": (
            3,
            None,
            3,
            2,
            None,
            None,
            None,
            "bad_value",
        ),
        "4,7,NA,2,2027-01-09,-1,2027-1-9": (
            4,
            7,
            None,
            2,
            order_date,
            -1,
            None,
            "bad_value",
        ),
        "9223372036854775808,7,3.5,2,2027-01-09,5.00,": (
            None,
            7,
            None,
            2,
            order_date,
            None,
            None,
            "bad_value",
        ),
        "6,7,3,  ,2027-01-09,0,": (6, 7, 3, None, order_date, 0, None, "missing_value"),
        "7,7,3,2,2027-01-09,0,2027-01-09": (
            7,
            7,
            3,
            2,
            order_date,
            0,
            order_date,
            "bad_quantity",
        ),
    }
    landing_dir = write_landing_files(
        tmp_path,
        {
            "sales_orders.csv/day 1.csv": "\n".join(
                [",".join(FILE_COLUMNS), *cases, "", *cases]
            )
        },
    )
    result = collect_sorted_rows(conform_order_files(spark, landing_dir, str(tmp_path)))
    assert len(result) == 2 * len(cases)
    assert set(result) == {
        ("sales_orders.csv/day 1.csv", *row) for row in cases.values()
    }
    quarantined = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "quarantined_orders")),
        "raw_text",
        "reject_reason",
    )
    assert dict(quarantined) == {
        text: row[-1] for text, row in cases.items() if row[-1]
    }
    assert spark.read.parquet(str(tmp_path / "accepted_orders")).count() == 2
