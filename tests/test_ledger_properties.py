"""Property-based tests for ledger invariants."""

from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from stockledger import Period
from stockledger.operators.allocation import allocate_orders, fair_share_allocation
from stockledger.operators.ledger import Ledger
from stockledger.operators.stock import daily_stock
from tests.support import day, few_examples, collect_sorted_rows, table

N_DAYS = 6

skus = st.integers(1, 3)
quantities = st.integers(1, 30) | st.sampled_from([None, 0, -2, 10**12])
events = st.lists(
    st.tuples(skus, st.integers(0, N_DAYS + 1), quantities), min_size=10, max_size=40
)


@few_examples
@given(st.dictionaries(skus, quantities), events, events)
def test_units_are_conserved_daily_under_both_allocation_policies(
    spark, opening_stock, purchases, sales
):
    purchase_rows = [
        (po_id, 1, sku, 1, day(0), None, day(day_num), qty, qty)
        for po_id, (sku, day_num, qty) in enumerate(purchases)
    ]
    sales_rows = [
        (order_id, sku, 1, 1, day(day_num), qty)
        for order_id, (sku, day_num, qty) in enumerate(sales)
    ]
    ledger = Ledger(
        table(
            spark,
            "opening_stock",
            [(sku, 1, qty) for sku, qty in opening_stock.items()],
        ),
        table(spark, "purchase_orders", purchase_rows + purchase_rows[::-2]),
        table(spark, "sales_orders", sales_rows[::-1] + sales_rows[::3]),
        Period(day(1), day(N_DAYS)),
    )
    received = Counter()
    issued = Counter()
    fair_share_issued = Counter()
    for sku, day_num, qty in purchases:
        received[sku, day(day_num)] += max(qty or 0, 0)
    for totals, policy in (
        (issued, allocate_orders),
        (fair_share_issued, fair_share_allocation),
    ):
        for order in policy(ledger).collect():
            assert 0 <= order.fulfilled_qty <= order.requested_qty
            totals[order.sku_id, order.order_date] += order.fulfilled_qty
    assert issued == fair_share_issued

    expected_stock = {
        sku: max(opening_stock.get(sku) or 0, 0) for sku, _, _ in purchases + sales
    }
    snapshots = collect_sorted_rows(
        daily_stock(ledger), "sku_id", "snapshot_date", "theoretical_stock"
    )
    assert len(snapshots) == len(expected_stock) * N_DAYS
    for sku, day_num, closing_stock in snapshots:
        expected_stock[sku] += received[sku, day_num] - issued[sku, day_num]
        assert closing_stock == expected_stock[sku] >= 0
