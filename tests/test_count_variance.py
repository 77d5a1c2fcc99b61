"""Stock counts are aggregated by position before the join to products."""

from stockledger import DEFAULT_PERIOD
from stockledger.operators import counts
from stockledger.operators.ledger import Ledger
from tests.support import day, collect_sorted_rows, table


def test_aggregates_by_position_before_product_join(spark, monkeypatch):
    def attach_spy(df, products_df):
        join_row_counts.append(df.count())
        return original_attach(df, products_df)

    join_row_counts = []
    original_attach = counts.attach_count_type
    monkeypatch.setattr(counts, "attach_count_type", attach_spy)
    counted = {(1, 1): [100, 97, 101], (1, 2): [100, 100, 90], (2, 1): [100, 105]}
    opening_df = table(
        spark, "opening_stock", [(*position, 101) for position in counted]
    )
    sales_df = table(
        spark,
        "sales_orders",
        [
            (10 * sku + warehouse, sku, 1, warehouse, day(1), 1)
            for sku, warehouse in counted
        ],
    )
    ledger = Ledger(
        opening_df, table(spark, "purchase_orders", []), sales_df, DEFAULT_PERIOD
    )
    products_df = table(spark, "products", [dict(sku_id=1, abc_curve="A")])
    observations = [
        (*position, day(day_num), qty)
        for position in counted
        for day_num, qty in enumerate(counted[position], 1)
    ]

    variances_df = counts.count_variance(
        ledger, products_df, table(spark, "count_observations", observations)
    )
    assert collect_sorted_rows(variances_df) == [
        (None, 2, 1, 5, 5, -5 / 200),
        ("daily", 6, 3, -12, 14, 12 / 600),
    ]
    assert join_row_counts == [len(counted)]
