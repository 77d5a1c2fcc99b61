"""Tests for the joint replenishment plan against a daily simulation and fixed-cycle baselines."""

from collections import defaultdict

import numpy as np
import pytest

from stockledger.queries import planning
from tests.support import day, collect_sorted_rows, run_sql, write_inputs

SUPPLIER_TERMS_SQL = """
SELECT sku_id, supplier_id, if(promised_lead_time_days BETWEEN 1 AND 365, promised_lead_time_days, 7) AS lead,
       greatest(order_cost, 0) AS per_order, greatest(line_cost, 0) AS per_line,
       greatest(unit_cost, 0) * greatest(holding_rate, 0) / 365 AS per_unit_day
FROM products LEFT JOIN suppliers USING (supplier_id) LEFT JOIN supplier_costs USING (supplier_id)
WHERE supplier_id IS NOT NULL
"""

STOCK_MOVEMENTS_SQL = """
SELECT sku_id, warehouse_id, 0, greatest(opening_qty, 0) FROM opening_stock
UNION ALL
SELECT sku_id, warehouse_id, dayofyear(received_date) - 1, received_qty FROM (SELECT DISTINCT * FROM purchase_orders)
WHERE year(order_date) < 2026 AND year(received_date) = 2026 AND received_qty > 0
UNION ALL
SELECT sku_id, warehouse_id, dayofyear(order_date) - 1, -requested_qty FROM (SELECT DISTINCT * FROM sales_orders)
WHERE year(order_date) = 2026 AND requested_qty > 0
"""


class PlanSimulator:
    """Compute daily net requirements per position, free capacity per warehouse and the cost of an arrival schedule."""

    def __init__(self, data_dir):
        self.terms = {
            row["sku_id"]: row
            for row in run_sql(data_dir, SUPPLIER_TERMS_SQL).to_pylist()
        }
        movements = defaultdict(lambda: np.zeros(365, int))
        warehouse_stock = defaultdict(lambda: np.zeros(365))
        self.needs = {}
        for sku, warehouse, day_index, units in zip(
            *(column.to_pylist() for column in run_sql(data_dir, STOCK_MOVEMENTS_SQL))
        ):
            movements[sku, warehouse][day_index] += units
        for (sku, warehouse), changes in movements.items():
            stock, unmet_demand = 0, np.zeros(365, int)
            for day_index, change in enumerate(changes):
                stock, unmet_demand[day_index] = max(0, stock + change), max(
                    0, -stock - change
                )
                warehouse_stock[warehouse][day_index] += stock
            if sku in self.terms:
                self.needs[sku, warehouse] = unmet_demand * (
                    np.arange(365) >= self.terms[sku]["lead"]
                )
        capacity_rows = run_sql(
            data_dir, "FROM warehouses WHERE capacity_units IS NOT NULL"
        ).to_pylist()
        self.room = {
            row["warehouse_id"]: row["capacity_units"]
            - warehouse_stock[row["warehouse_id"]]
            for row in capacity_rows
        }

    def in_cycles(self, supplier_id, cycle_days):
        arrivals = {}
        for position, requirements in self.needs.items():
            if (terms := self.terms[position[0]])["supplier_id"] == supplier_id:
                days = np.flatnonzero(requirements)
                arrivals[position] = np.bincount(
                    days - (days - terms["lead"]) % cycle_days, requirements[days], 365
                )
        return arrivals

    def cost(self, arrivals):
        order_costs, total = {}, 0
        for position, units in arrivals.items():
            terms, cycle_stock = self.terms[position[0]], np.cumsum(
                units - self.needs[position]
            )
            assert cycle_stock.min() == cycle_stock[-1] == 0
            order_costs |= {
                (terms["supplier_id"], day_index): terms["per_order"]
                for day_index in np.flatnonzero(units)
            }
            total += (
                terms["per_line"] * np.count_nonzero(units)
                + terms["per_unit_day"] * cycle_stock.sum()
            )
        return total + sum(order_costs.values())

    def fits(self, arrivals):
        cycle_stock = defaultdict(int)
        for position, units in arrivals.items():
            cycle_stock[position[1]] += np.cumsum(
                units - self.needs[position], dtype=float
            )
        return all(
            np.all(cycle_stock[warehouse] <= np.maximum(free_capacity, 0))
            for warehouse, free_capacity in self.room.items()
        )


@pytest.mark.parametrize("source", ["sample_dir", "awkward_dir"])
def test_plan_meets_requirements_within_capacity_and_costs_no_more_than_fixed_cycles(
    spark, request, source
):
    data_dir = request.getfixturevalue(source)
    simulator = PlanSimulator(data_dir)
    planned_arrivals = {position: np.zeros(365, int) for position in simulator.needs}
    for line in planning.joint_replenishment_plan(spark, data_dir).collect():
        terms = simulator.terms[line.sku_id]
        assert (line.supplier_id, (line.arrival_date - line.order_date).days) == (
            terms["supplier_id"],
            terms["lead"],
        )
        assert line.order_qty > 0 and line.order_date >= day(1)
        planned_arrivals[line.sku_id, line.warehouse_id][
            (line.arrival_date - day(1)).days
        ] = line.order_qty
    assert simulator.fits(planned_arrivals)

    plan_cost = simulator.cost(planned_arrivals)
    best_by_supplier = {}
    for cycle_days in range(1, 61):
        for supplier_id in {terms["supplier_id"] for terms in simulator.terms.values()}:
            arrivals = simulator.in_cycles(supplier_id, cycle_days)
            best_by_supplier[supplier_id] = min(
                best_by_supplier.get(supplier_id, (np.inf,)),
                (round(simulator.cost(arrivals), 6), cycle_days, arrivals),
            )
        if simulator.fits(
            {
                position: units
                for *_, arrivals in best_by_supplier.values()
                for position, units in arrivals.items()
            }
        ):
            assert (
                plan_cost
                <= sum(baseline[0] for baseline in best_by_supplier.values()) + 0.01
            )


def test_capacity_limit_shortens_cycle_only_for_affected_supplier(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        suppliers=[(supplier_id, "", "", 0.9, 5) for supplier_id in (1, 2)],
        supplier_costs=[(supplier_id, 500.0, 0.0, 0.0) for supplier_id in (1, 2)],
        products=[(i, "", "", i, 100.0) for i in (1, 2)],
        warehouses=[(1, "", "", 25), (2, "", "", None)],
        opening_stock=[(9, 1, 25)],
        sales_orders=[
            (100 * sku + day_num, sku, 1, sku, day(day_num), 10)
            for sku in (1, 2)
            for day_num in range(3, 9)
        ],
    )
    assert collect_sorted_rows(
        planning.joint_replenishment_plan(spark, data_dir),
        "sku_id",
        "order_date",
        "order_qty",
    ) == [
        *[(1, day(1), 10), (1, day(2), 10), (1, day(3), 10)],
        (2, day(1), 30),
    ]
