"""A purchase plan has far more order lines than positions, so the lines must not be broadcast."""

from stockledger.queries import planning
from tests.support import day, settings, write_inputs


def find_broadcasts(plan):
    broadcasts = [plan.toString()] if plan.nodeName() == "BroadcastExchange" else []
    children = plan.children()
    return broadcasts + [
        subplan
        for i in range(children.size())
        for subplan in find_broadcasts(children.apply(i))
    ]


def test_broadcasts_weekly_fill_levels_but_not_order_lines(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        suppliers=[(1, "", "", 0.9, 5)],
        products=[(1, "", "", 1, 100.0)],
        warehouses=[(1, "", "", 10_000)],
        sales_orders=[(1, 1, 1, 1, day(360), 910)],
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        broadcasts = find_broadcasts(
            planning.next_quarter_purchases(spark, data_dir)
            ._jdf.queryExecution()
            .executedPlan()
        )
    assert not any("order_no" in subplan for subplan in broadcasts)
    assert any("fill_pct" in subplan for subplan in broadcasts)
