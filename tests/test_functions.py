"""Edge-case tests for column functions and Period."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from stockledger.functions import dates, freight, labels, numbers, text
from stockledger.period import Period


def evaluate(spark, *columns):
    return list(spark.range(1).select(*columns).first())


def test_reversed_period_is_rejected():
    with pytest.raises(ValueError, match="reversed"):
        Period(date(2026, 2, 1), date(2026, 1, 31))


def test_period_splits_at_month_boundaries():
    months = Period(date(2027, 12, 20), date(2028, 3, 1)).months()
    assert [(month.start.day, month.n_days) for month in months] == [
        (20, 12),
        (1, 31),
        (1, 29),
        (1, 1),
    ]


@pytest.mark.parametrize(
    ("category", "name", "sku_id", "code"),
    [
        ("Eletrônicos", "cabo", 12345, "ELE-Cabo-12345"),
        (" ótica", " LUPA-Forte azul", 7, "ÓTI-Lupa-forte-0007"),
        ("📦ßx", "élan\tVITAL", 0, "📦SSX-Élan\tvital-0000"),
        ("  ", "cabo", 1, None),
        ("Casa", None, 1, None),
    ],
)
def test_sku_codes(spark, category, name, sku_id, code):
    assert evaluate(
        spark,
        labels.sku_code(F.lit(category), F.lit(name).cast("string"), F.lit(sku_id)),
    ) == [code]


def test_delays_scale_with_distance_and_are_truncated(spark):
    cases = [(1, 100.0), (5, 100.0), (5, 799.0), (5, None)]
    assert evaluate(
        spark, *(freight.scaled_delay(days, F.lit(km)) for days, km in cases)
    ) == [0, 2, 9, None]


def test_costs_round_half_up_to_cents_before_multiplication(spark):
    costs_df = spark.range(1).select(
        F.explode(F.lit([1.005, 2.674, None])).alias("unit_cost")
    )
    values = costs_df.select(numbers.value_at_cost(F.lit(100))).collect()
    assert [str(row[0]) for row in values] == ["101.00", "267.00", "0.00"]


def test_promise_date_is_null_for_out_of_range_lead_time(spark):
    promise_dates = (
        dates.promise_date(F.lit(date(2026, 1, 30)), F.lit(lead_days))
        for lead_days in (0, 3, -1, 3651)
    )
    assert evaluate(spark, *promise_dates) == [
        date(2026, 1, 30),
        date(2026, 2, 2),
        None,
        None,
    ]


@pytest.mark.parametrize(
    ("data_type", "values"),
    [
        (
            "bigint",
            ["1", "+7", "-0", "007", "9223372036854775807", "-9223372036854775808"],
        ),
        ("double", ["98.0", "5e-02", ".5", "5.", "1E+3", "9223372036854775808"]),
        ("boolean", ["true", "FALSE", "True"]),
        ("timestamp", ["2027-01-02 03:04:05"]),
        (
            "string",
            [
                "NA",
                "",
                "2027-01-02",
                "2027-02-30 00:00:00",
                "NaN",
                "Infinity",
                "1d",
                "0x1",
                "1\n",
                "yes",
                "١",
            ],
        ),
    ],
)
def test_infers_first_compatible_type(spark, data_type, values):
    type_masks = evaluate(
        spark, *(text.compatible_types(F.lit(value)) for value in values)
    )
    assert [text.first_fitting_type(mask) for mask in type_masks] == [data_type] * len(
        values
    )


def test_date_inference_accepts_only_valid_dates(spark):
    values = [
        "2027-01-02",
        "2028-02-29",
        "2027-02-29",
        "0000-01-01",
        "2027-1-2",
        "2027",
    ]
    type_masks = evaluate(
        spark,
        *(text.compatible_types(F.lit(value), with_dates=True) for value in values)
    )
    assert list(map(text.first_fitting_type, type_masks)) == [
        "date",
        "date",
        "string",
        "string",
        "string",
        "bigint",
    ]
