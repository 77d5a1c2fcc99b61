"""Compare the distributed operators with sequential reference implementations."""

import random
from collections import Counter
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stockledger.frames import create_small_table
from stockledger.operators import running
from stockledger.operators.components import component_roots
from stockledger.operators.numbering import assign_ids, number_by_key, number_events
from stockledger.operators.queues import match_queues
from stockledger.operators.running import (
    accumulate,
    balance_before,
    id_block,
    latest_before,
    total_before,
)
from tests.support import few_examples, collect_sorted_rows

movements = st.dictionaries(
    st.integers(-40, 40) | st.integers(-(2**63), 2**63 - 1),
    st.tuples(st.sampled_from([1, 1, 1, 2, 3]), st.integers(1, 4), st.integers(-9, 9)),
    min_size=30,
)


@few_examples
@given(movements)
def test_segmented_accumulation_matches_single_pass(
    spark, short_segments, movements_by_id
):
    rows = sorted(
        (key, day, change < 0, row_id, change)
        for row_id, (key, day, change) in movements_by_id.items()
    )
    expected = []
    for _, group in groupby(rows, key=lambda row: row[0]):
        total, balance, last_addition = 0, 0, None
        for _, day, _, row_id, change in group:
            expected.append((row_id, total, balance, last_addition))
            total = total + change
            balance = max(0, balance + change)
            last_addition = day if change > 0 else last_addition
    result_df = accumulate(
        create_small_table(
            spark, rows, "key int, day int, is_issue boolean, id bigint, change bigint"
        ),
        ["key"],
        order=["day", "is_issue", "id"],
        cuts=[F.col("day"), F.struct("is_issue", id_block("id"))],
        total=total_before(F.col("change")),
        balance=balance_before(F.col("change")),
        last_addition=latest_before(F.when(F.col("change") > 0, F.col("day"))),
    )
    assert collect_sorted_rows(
        result_df, "id", "total", "balance", "last_addition"
    ) == sorted(expected)


def test_finds_all_skewed_groups_beyond_max_listed_groups(
    spark, short_segments, monkeypatch
):
    monkeypatch.setattr(running, "MAX_LISTED_GROUPS", 2)
    df = spark.range(34).select((F.col("id") % 7).alias("key"))
    assert collect_sorted_rows(running.find_skewed_groups(df, ["key"])) == [
        (key,) for key in range(6)
    ]


@few_examples
@given(st.lists(st.integers(1, 6), min_size=8), st.lists(st.integers(1, 12)))
def test_match_queues_pairs_units_in_fifo_order(spark, short_segments, demand, supply):
    def make_queue(quantities):
        rows = [(1, sum(quantities[:i]), qty, i) for i, qty in enumerate(quantities)]
        return create_small_table(
            spark, rows, "key int, ahead bigint, qty bigint, place int"
        )

    def expand_units(quantities):
        return [i for i, qty in enumerate(quantities) for _ in range(qty)]

    expected = sorted(
        (*pair, n)
        for pair, n in Counter(zip(expand_units(demand), expand_units(supply))).items()
    )
    matched_df = match_queues(make_queue(demand), make_queue(supply), ["key"])
    assert (
        collect_sorted_rows(matched_df, "taker.place", "giver.place", "matched_qty")
        == expected
    )


@pytest.mark.parametrize("n_rows", [0, 1, 600_000])
def test_ids_have_no_gaps_across_partitions(spark, n_rows):
    df = spark.range(n_rows).select(
        "id", F.lit(1).alias("hot_key"), F.xxhash64("id").alias("payload")
    )
    numbered_df = assign_ids(df, ["hot_key", F.desc("id")], "place")
    assert numbered_df.filter(F.col("place") == n_rows - F.col("id")).count() == n_rows


@few_examples
@given(movements)
def test_number_events_follows_sort_order_and_materializes_only_histogram(
    spark, short_segments, movements_by_id
):
    rows = sorted(
        (key, day, row_id) for row_id, (key, day, _) in movements_by_id.items()
    )
    events_df = create_small_table(
        spark, rows[::-1], "key int, day int, id bigint"
    ).withColumn("payload", F.hex("id"))
    numbered_df = number_events(
        events_df, ["key", "day"], [F.col("key"), F.col("day")], "id", "place"
    )
    assert collect_sorted_rows(numbered_df.drop("payload")) == [
        (row_num, *row) for row_num, row in enumerate(rows, 1)
    ]
    assert spark.read.parquet(*numbered_df.inputFiles()).columns == [
        "key",
        "day",
        "_block",
        "_size",
    ]


def test_number_by_key_raises_for_row_missing_from_histogram(spark):
    df = spark.range(6).withColumn("key", F.col("id") % 2)
    with pytest.raises(Exception, match='no place was set aside for {"key":1}'):
        number_by_key(
            df, ["key"], ["id"], [], "place", census=df.filter("id < 5")
        ).collect()
    assert number_by_key(df.limit(0), ["key"], ["id"], [], "place").isEmpty()


def test_connected_components_of_long_chains_stars_and_cycles(spark):
    nodes = random.Random(3).sample(range(-500, 500), 400)
    chain = nodes[:300]
    star = nodes[300:380]
    cycle = nodes[380:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    expected = sorted(
        (node, min(group))
        for group in (chain, star, cycle)
        for node in group
        if node != min(group)
    )
    assert (
        collect_sorted_rows(
            component_roots(
                create_small_table(spark, edges * 2, "a bigint, b bigint"), "a", "b"
            )
        )
        == expected
    )
