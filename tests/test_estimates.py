"""Sketches and samples match the exact results within their error bounds."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockledger import DEFAULT_PERIOD
from stockledger.operators.sampling import count_audit_sample
from stockledger.operators.sketches import heavy_positions
from stockledger.queries import counts, demand, shipping
from stockledger.sources.parquet import Tables
from tests.support import run_sql_definition, collect_sorted_rows, run_sql


@pytest.fixture(params=["large_sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def quarter(day):
    return f"{day.year}-Q{(day.month + 2) // 3}"


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    order_dates = {
        row["order_id"]: row["order_date"]
        for row in run_sql_definition(data_dir, "clip_to_period")
    }
    values_by_group = defaultdict(list)
    for report in run_sql_definition(data_dir, "latest_reports"):
        order_date = order_dates.get(report["order_id"])
        delivery_date = report["actual_delivery_date"]
        if order_date and report["carrier_id"] is not None:
            measures = {
                "cycle_days": delivery_date and (delivery_date - order_date).days,
                "distance_km": report["distance_km"],
            }
            for name, value in measures.items():
                if value is not None and value >= 0:
                    values_by_group[
                        report["carrier_id"], name, f"{order_date:%Y-%m}"
                    ].append(value)
                    values_by_group[report["carrier_id"], name, "2026"].append(value)
    estimates = collect_sorted_rows(shipping.approx_delivery_quantiles(spark, data_dir))
    assert [row[:3] for row in estimates] == sorted(values_by_group)
    for *group, n_values, p50, p90, p99 in estimates:
        exact_values = np.array(values_by_group[tuple(group)])
        assert n_values == len(exact_values)
        for quantile, estimate in ((0.5, p50), (0.9, p90), (0.99, p99)):
            assert estimate in exact_values
            assert (
                np.mean(exact_values < estimate) - 0.005
                <= quantile
                <= np.mean(exact_values <= estimate) + 0.005
            )


def test_store_reach_is_within_five_percent(spark, data_dir):
    stores = defaultdict(set)
    for item in run_sql_definition(data_dir, "basket_items"):
        for period in (
            f"{item['order_date']:%Y-%m}",
            quarter(item["order_date"]),
            "2026",
        ):
            stores[item["sku_id"], period].add(item["store_id"])
    estimates = collect_sorted_rows(demand.approx_store_reach(spark, data_dir))
    assert [row[:2] for row in estimates] == sorted(stores)
    for sku_id, period, estimate in estimates:
        assert abs(estimate - len(stores[sku_id, period])) <= max(
            2, 0.05 * len(stores[sku_id, period])
        )


def assert_heavy_positions(estimates, exact_counts):
    totals = Counter()
    for _, warehouse_id, n_rows in exact_counts:
        totals[warehouse_id] += n_rows
    reported = {
        (sku_id, warehouse_id): metrics for sku_id, warehouse_id, *metrics in estimates
    }
    for sku_id, warehouse_id, n_rows in exact_counts:
        total = totals[warehouse_id]
        if (sku_id, warehouse_id) in reported:
            assert n_rows >= 0.005 * total
            assert reported[sku_id, warehouse_id] == [
                total,
                pytest.approx(n_rows, abs=0.005 * total),
            ]
        else:
            assert n_rows < 0.01 * total


def test_finds_heavy_hitters(spark, data_dir):
    exact_counts = run_sql(
        data_dir, "SELECT sku_id, warehouse_id, count(*) FROM sales_orders GROUP BY ALL"
    ).to_pydict()
    assert_heavy_positions(
        collect_sorted_rows(demand.approx_heavy_positions(spark, data_dir)),
        list(zip(*exact_counts.values())),
    )


def test_finds_heavy_hitters_with_more_skus_than_counters(spark):
    bucket = F.col("id") % 1000
    sku_id = (
        F.when(bucket < 10, -1)
        .when(bucket < 14, -2)
        .when(F.col("id") > 395_000, -3)
        .otherwise(F.col("id"))
    )
    df = spark.range(400_000, numPartitions=7).select(
        sku_id.alias("sku_id"), F.lit(1).alias("warehouse_id")
    )
    assert_heavy_positions(
        collect_sorted_rows(heavy_positions(df)),
        df.groupBy(*df.columns).count().collect(),
    )


def test_audit_sample_has_expected_size_and_distribution(spark, data_dir):
    abc_classes = {
        row["sku_id"]: row["abc_curve"]
        for row in run_sql_definition(data_dir, "count_type")
        if row["count_type"]
    }
    strata = defaultdict(set)
    samples = defaultdict(list)
    for row in run_sql_definition(data_dir, "usable_counts"):
        strata[row["warehouse_id"], abc_classes.get(row["sku_id"], "other")].add(
            tuple(row.values())
        )
    for row in collect_sorted_rows(counts.count_audit_sample(spark, data_dir)):
        samples[row[1], row[4]].append(row)
    assert samples.keys() == strata.keys()
    for stratum, population in strata.items():
        n = math.ceil(len(population) / 50)
        assert (
            len({row[:4] for row in samples[stratum]} & population)
            == len(samples[stratum])
            == n
        )
        assert {row[5:] for row in samples[stratum]} == {
            (len(population), len(population) / n)
        }
        sample_counts = Counter(quarter(row[2]) for row in samples[stratum])
        for period, size in Counter(quarter(row[2]) for row in population).items():
            assert abs(
                sample_counts[period] / n - size / len(population)
            ) <= 2.5 / math.sqrt(n)


def test_audit_sample_depends_on_seed_but_not_row_order(spark, sample_dir):
    tables = Tables(spark, sample_dir)
    observations_df = tables["count_observations"]
    baseline, shuffled, reseeded = (
        collect_sorted_rows(
            count_audit_sample(df, tables["products"], DEFAULT_PERIOD, seed=seed)
        )
        for df, seed in (
            (observations_df, 42),
            (observations_df.repartition(5), 42),
            (observations_df, 43),
        )
    )
    assert baseline == shuffled != reseeded
