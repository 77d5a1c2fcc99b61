"""Per-file schema validation: every file of an input table must have the declared columns."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stockledger.queries import tables
from stockledger.schemas import COLUMNS, SchemaError
from stockledger.sources.footers import find_missing_columns
from stockledger.sources.parquet import Tables
from stockledger.streaming.arrivals import read_arrivals
from stockledger.streaming.deliveries import DeliveryStatus
from tests.support import (
    arrow_table,
    day,
    jobs_started,
    make_timestamp,
    collect_sorted_rows,
    count_scanned_rows,
    write_inputs,
)

EVENTS = arrow_table(
    "delivery_events",
    [(i, i, 1, day(2), None, 20.0, make_timestamp(3)) for i in range(500)],
)


def write_event_files(folder, *parts):
    """Write the input tables, with one delivery_events file per part, and return the folder path."""
    write_inputs(folder, without=["delivery_events"])
    (folder / "delivery_events.parquet").mkdir(exist_ok=True)
    for i, part in enumerate(parts):
        pq.write_table(part, folder / "delivery_events.parquet" / f"part-{i}.parquet")
    return str(folder)


@pytest.mark.parametrize(
    "column", ["carrier_id", "actual_delivery_date", "distance_km", "recorded_at"]
)
@pytest.mark.parametrize("n_rows", [500, 0])
def test_schema_error_names_file_with_missing_column(spark, tmp_path, column, n_rows):
    data_dir = write_event_files(
        tmp_path, EVENTS, EVENTS[:0], EVENTS[:n_rows].drop(column), EVENTS
    )
    error_pattern = rf"^delivery_events: {column} should be \w+ but is missing in \S+part-2.parquet$"
    with pytest.raises(SchemaError, match=error_pattern):
        Tables(spark, data_dir)["delivery_events"]


def test_schema_error_names_file_with_type_mismatch(spark, tmp_path):
    mistyped_events = EVENTS.drop("carrier_id").append_column(
        "carrier_id", EVENTS["distance_km"]
    )
    with pytest.raises(
        SchemaError,
        match=r"carrier_id should be bigint but is double in \S+part-1.parquet",
    ):
        Tables(spark, write_event_files(tmp_path, EVENTS, mistyped_events))[
            "delivery_events"
        ]


def cast_column(table, column, data_type):
    return table.drop(column).append_column(
        column, table[column].cast(data_type, safe=False)
    )


@pytest.mark.parametrize(
    "column, stored_as, called",
    [
        ("recorded_at", pa.timestamp("us", "UTC"), "timestamp"),
        ("recorded_at", pa.date32(), "date"),
        ("recorded_at", pa.int64(), "bigint"),
        ("carrier_id", pa.int32(), "int"),
    ],
)
def test_reports_type_mismatch_that_scan_would_coerce_or_ignore(
    spark, tmp_path, column, stored_as, called
):
    data_dir = write_event_files(
        tmp_path / "with space",
        *[EVENTS] * 4,
        cast_column(EVENTS, column, stored_as),
        EVENTS,
    )
    with pytest.raises(
        SchemaError,
        match=rf"{column} should be \w+ but is {called} in .+part-4.parquet$",
    ):
        Tables(spark, data_dir)["delivery_events"]


def test_undeclared_column_type_may_differ_between_files(spark, tmp_path):
    extended_events = EVENTS.append_column("extra", EVENTS["event_id"])
    data_dir = write_event_files(
        tmp_path, extended_events, cast_column(extended_events, "extra", pa.string())
    )
    assert Tables(spark, data_dir)["delivery_events"].count() == 1000


def test_schema_is_revalidated_only_after_file_is_rewritten(spark, tmp_path):
    inputs = Tables(
        spark,
        write_event_files(
            tmp_path, EVENTS, EVENTS.append_column("extra", EVENTS["event_id"])
        ),
    )
    assert inputs["delivery_events"].count() == 1000
    with jobs_started(spark) as job_ids:
        inputs.read("delivery_events")
    assert not job_ids
    with pytest.raises(SchemaError, match="part-1.parquet"):
        Tables(
            spark, write_event_files(tmp_path, EVENTS, EVENTS.drop("ship_date"))
        ).read("delivery_events")


def test_reads_only_footers_of_valid_files(spark, tmp_path):
    path = f"{write_event_files(tmp_path, *[EVENTS] * 20, EVENTS[:7].drop('ship_date'))}/delivery_events.parquet"
    missing_df = find_missing_columns(spark, path, COLUMNS["delivery_events"])
    assert count_scanned_rows(missing_df) <= 2 * 7 and collect_sorted_rows(
        missing_df, "column_name", "n_rows"
    ) == [("ship_date", 7)]


def test_stored_sentinel_value_is_not_reported_as_missing_column(spark, tmp_path):
    pq.write_table(
        pa.table({"id": [-9223372036854775783], "name": ["\U0010ffff"]}),
        tmp_path / "whole.parquet",
    )
    pq.write_table(
        pa.table({"id": [-9223372036854775783, 1]}), tmp_path / "nameless.parquet"
    )
    [(file, *details)] = collect_sorted_rows(
        find_missing_columns(spark, str(tmp_path), {"id": "bigint", "name": "string"})
    )
    assert file.endswith("nameless.parquet") and details == ["name", 2]


def test_audit_distinguishes_stored_nulls_from_missing_columns(spark, tmp_path):
    data_dir = write_event_files(
        tmp_path,
        EVENTS,
        *[EVENTS[:30].drop(["actual_delivery_date", "carrier_id"])] * 2,
    )
    audit_df = tables.audit_input_files(spark, data_dir).filter(
        "n_stored_nulls + n_rows_lacking > 0"
    )
    assert [(*row[1:-1], row[-1][-14:]) for row in collect_sorted_rows(audit_df)] == [
        ("actual_delivery_date", 560, 500, 60, 2, "part-1.parquet"),
        ("carrier_id", 560, 0, 60, 2, "part-1.parquet"),
    ]


def test_stream_fails_on_new_file_with_missing_column(spark, tmp_path):
    source_dir = f"{write_event_files(tmp_path / 'in', EVENTS)}/delivery_events.parquet"
    job = DeliveryStatus(spark, str(tmp_path / "job"))
    stream_df = read_arrivals(spark, source_dir, "delivery_events")
    assert job.run(stream_df).count() == 500
    pq.write_table(
        arrow_table("delivery_events", [(900, 900)]).drop("ship_date"),
        f"{source_dir}/late.parquet",
    )
    with pytest.raises(
        Exception, match=r"delivery_events: ship_date is missing in \S+late.parquet"
    ):
        job.run(stream_df)
    assert job.read().count() == 500
