"""Tests for posting landing records to the inventory books, using hand-written data."""

import pytest

from stockledger import DEFAULT_PERIOD
from stockledger.plans.order_files import SALES_ORDER_FILES
from stockledger.plans.posting import COUNT_SHEETS, PURCHASE_ORDER_FILES, InventoryBooks
from stockledger.schemas import SchemaError
from stockledger.sources import files
from stockledger.sources.parquet import Tables
from tests.support import day, make_timestamp, stop, write_inputs
from tests.test_loading import write_landing_files

INITIAL_TABLES = {
    "products": [{"sku_id": 1, "abc_curve": "A"}],
    "opening_stock": [(1, 1, 100), (2, 1, 40)],
    "sales_orders": [
        (1, 1, 1, 1, day(300), 60, None, make_timestamp(300)),
        (2, 1, 1, 1, day(367), 30, None, make_timestamp(367)),
    ],
    "purchase_orders": [
        (1, 1, 1, 1, day(360), None, day(369), 25, 20),
        (2, 1, 1, 1, day(200), None, None, 7, None),
    ],
    "count_observations": [(1, 1, day(366), None, make_timestamp(366))],
}

# Synthetic data that deliberately includes malformed and duplicate records.
RECORDS = {
    ("sales_orders", "b"): ["3,1,1,1,2027-01-03,999,", "4,2,1,1,2027-01-02,15.0,"],
    ("sales_orders", "a"): [
        "2,1,1,1,2027-01-01,5,",
        "3,1,1,1,2027-01-03,0,",
        "3,1,1,1,2027-01-03,90,",
    ]
    + ["3,1,1,1,2027-01-03,1,", "5,1,1,1,2026-12-31,9,"],
    ("purchase_orders", "a"): [
        "3,,2,1,2027-01-02,,2027-01-04,8,6",
        "4,,2,1,2027-01-02,,2026-12-30,8,6",
        "5,,2",
    ],
    ("count_sheets", "a"): [
        "1,1,2027-01-01,39,true,",
        '1,1,2027-01-02,9,maybe,"torn,\nbox"',
        ",1,2027-01-02,9,,",
    ],
}


def write_landing_records(landing_dir, records):
    headers = {
        layout.name: layout.header
        for layout in (SALES_ORDER_FILES, PURCHASE_ORDER_FILES, COUNT_SHEETS)
    }
    contents = {
        f"{name}.csv/{file_stem}.csv": "\n".join([",".join(headers[name]), *lines])
        for (name, file_stem), lines in records.items()
    }
    return write_landing_files(landing_dir, contents | {"products.csv": "sku_id\n7"})


def test_header_mismatch_fails_posting_before_any_write(spark, tmp_path):
    books = InventoryBooks(
        Tables(spark, write_inputs(tmp_path / "in")),
        DEFAULT_PERIOD,
        str(tmp_path / "books"),
    )
    write_landing_records(tmp_path, RECORDS)
    with pytest.raises(SchemaError, match="count_sheets"):
        books.post(
            write_landing_files(
                tmp_path,
                {
                    "count_sheets.csv/a.csv": "sku_id,warehouse_id,count_date,counted_qty"
                },
            )
        )
    assert all(
        posted_table.next_batch_no() == 0 for posted_table in books.posted.values()
    )
