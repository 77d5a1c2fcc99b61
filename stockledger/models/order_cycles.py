"""Find the cheapest joint replenishment plan for a period's actual demand, with shared order dates per supplier.

The ledger is replayed without the period's own purchases, and the resulting lost sales are the requirements. Each
supplier has a fixed order cycle, and each order covers exactly one cycle's requirements. Longer cycles need fewer
orders and lines, but stock arrives early, adding holding cost and using capacity. Candidate plans with different cycle
limits and capacity penalties are checked against each warehouse's daily capacity; the cheapest feasible one is chosen.
"""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockledger.frames import join_aggregate, union_by_name
from stockledger.functions.numbers import non_negative, null_to_zero
from stockledger.operators.ledger import Ledger
from stockledger.operators.lookups import attach_lead_days, attach_product, join_lookup
from stockledger.operators.running import preceding_frame, cumulative_frame
from stockledger.operators.series import position_day_window, daily_spine
from stockledger.operators.stock import movement_totals, with_stock
from stockledger.period import Period
from stockledger.schemas import POSITION_KEYS
from stockledger.session import shuffle_partitions
from stockledger.sources.scratch import materialize

_log = logging.getLogger(__name__)

MAX_CYCLE_DAYS = 60

# Candidate penalties per unit-day in a warehouse of known capacity, from negligible to prohibitive.
_CAPACITY_PENALTIES = [2.0**power for power in range(-8, 12)] + [1e12]


def _compute_requirements(
    daily_stock: DataFrame, products: DataFrame, suppliers: DataFrame, period: Period
) -> DataFrame:
    """Return lost sales that a purchase could have prevented, with ``due``: the latest order day, zero-based."""
    lost_sales = daily_stock.filter(F.col("lost_qty") > 0).select(
        *POSITION_KEYS, "day", "lost_qty", "days_since_loss"
    )
    enriched = attach_product(
        attach_lead_days(lost_sales, products, suppliers),
        products,
        "supplier_id",
        "unit_cost",
    )
    requirements = enriched.withColumn(
        "due", F.datediff("day", F.lit(period.start)) - F.col("lead_days").cast("int")
    )
    return requirements.filter(F.col("supplier_id").isNotNull() & (F.col("due") >= 0))


def _days_early() -> Column:
    return F.col("due") % F.col("cycle")


def _cycle_costs(
    requirements: DataFrame,
    supplier_costs: DataFrame,
    capacities: DataFrame,
    max_cycle: int,
) -> DataFrame:
    """Compute ``cost`` and ``room`` (unit-days of limited capacity used by early stock) per supplier and ``cycle``."""

    def group_by_cycle(df: DataFrame):
        cycles = df.withColumn(
            "cycle", F.explode(F.sequence(F.lit(1), F.lit(max_cycle)))
        )
        return cycles.groupBy("supplier_id", "cycle")

    def count_cycles(gap_days_col: str) -> Column:
        """Return an aggregate that counts non-empty cycles by counting only the first row in each."""
        return F.count_if(~(F.col(gap_days_col) <= _days_early()).eqNullSafe(True))

    gap_days = F.col("due") - F.lag("due").over(
        Window.partitionBy("supplier_id").orderBy("due")
    )
    due_days = (
        requirements.select("supplier_id", "due")
        .distinct()
        .withColumn("days_since_due", gap_days)
    )
    early_unit_days = F.col("lost_qty").cast("double") * _days_early()
    line_totals = group_by_cycle(
        join_lookup(requirements, capacities, "warehouse_id")
    ).agg(
        count_cycles("days_since_loss").alias("n_lines"),
        F.sum(early_unit_days * non_negative("unit_cost") / 365).alias("value_held"),
        null_to_zero(
            F.sum(F.when(F.col("capacity_units").isNotNull(), early_unit_days))
        ).alias("room"),
    )
    totals = line_totals.join(
        group_by_cycle(due_days).agg(count_cycles("days_since_due").alias("n_orders")),
        ["supplier_id", "cycle"],
    )
    rate_cols = {
        "n_orders": "order_cost",
        "n_lines": "line_cost",
        "value_held": "holding_rate",
    }
    cost = sum(
        F.col(amount_col) * non_negative(rate_col)
        for amount_col, rate_col in rate_cols.items()
    )
    return join_lookup(totals, supplier_costs, "supplier_id").withColumn(
        "cost", F.round(cost, 6)
    )


def _build_candidate_plans(cycle_costs: DataFrame, max_cycle: int) -> DataFrame:
    """Build each supplier's ``choices``: the best cycle and its cost per cycle limit, then per capacity penalty."""

    def select_cheapest(cycles: Column, penalty: Column | int = 0) -> Column:
        def apply_penalty(candidate: Column) -> Column:
            penalized_cost = candidate["cost"] + penalty * candidate["room"]
            return F.struct(
                penalized_cost.alias("price"),
                candidate["cycle"].alias("cycle"),
                candidate["cost"].alias("cost"),
            )

        return F.array_min(F.transform(cycles, apply_penalty))

    cycles = F.sort_array(F.collect_list(F.struct("cycle", "cost", "room"))).alias(
        "cycles"
    )
    best_by_limit = F.transform(
        F.sequence(F.lit(1), F.lit(max_cycle)),
        lambda limit: select_cheapest(F.slice("cycles", 1, limit)),
    )
    best_by_penalty = F.transform(
        F.lit(_CAPACITY_PENALTIES),
        lambda penalty: select_cheapest(F.col("cycles"), penalty),
    )
    by_supplier = cycle_costs.groupBy("supplier_id").agg(cycles)
    return by_supplier.select(
        "supplier_id", F.concat(best_by_limit, best_by_penalty).alias("choices")
    )


def _daily_free_capacity(
    daily_stock: DataFrame, capacities: DataFrame, period: Period
) -> DataFrame:
    """Return free capacity (``room``) net of replayed stock, per ``day`` and warehouse of known capacity."""
    net_change = F.sum(
        F.col("opening_qty") + F.col("received_qty") - F.col("fulfilled_qty")
    ).alias("change")
    stock_changes = daily_stock.groupBy("warehouse_id", "day").agg(net_change)
    on_hand = F.sum("change").over(
        cumulative_frame(Window.partitionBy("warehouse_id").orderBy("day"))
    )
    spine = daily_spine(capacities, period, "date").withColumnRenamed("date", "day")
    free_capacity = non_negative(F.col("capacity_units") - null_to_zero(on_hand)).alias(
        "room"
    )
    return spine.join(stock_changes, ["warehouse_id", "day"], "left").select(
        "warehouse_id", "day", free_capacity
    )


def _find_capacity_violations(
    requirements: DataFrame, plans: DataFrame, free_capacity: DataFrame, n_plans: int
) -> DataFrame:
    """Return a row for each ``plan``, warehouse and day where early stock exceeds free capacity."""
    totals = requirements.groupBy("supplier_id", "warehouse_id", "day", "due").agg(
        F.sum("lost_qty").alias("units")
    )
    inflow = F.struct(F.date_sub("day", _days_early()).alias("day"), F.col("units"))
    outflow = F.struct("day", (-F.col("units")).alias("units"))
    stock_changes = (
        join_aggregate(totals, plans, "supplier_id")
        .repartition(
            shuffle_partitions(requirements.sparkSession),
            "warehouse_id",
            "day",
            F.pmod("supplier_id", F.lit(16)),
        )
        .select(
            "warehouse_id",
            "day",
            "due",
            "units",
            F.posexplode("choices.cycle").alias("plan", "cycle"),
        )
        .select("plan", "warehouse_id", F.inline(F.array(inflow, outflow)))
    )
    capacity_by_plan = free_capacity.withColumn(
        "plan", F.explode(F.sequence(F.lit(0), F.lit(n_plans - 1)))
    )
    daily_groups = union_by_name([stock_changes, capacity_by_plan]).groupBy(
        "plan", "warehouse_id", "day"
    )
    early_stock = F.sum("units").over(
        cumulative_frame(Window.partitionBy("plan", "warehouse_id").orderBy("day"))
    )
    occupancy = daily_groups.agg(
        F.sum("units").alias("units"), F.max("room").alias("room")
    ).withColumn("early", early_stock)
    return occupancy.filter(F.col("early") > F.col("room"))


def joint_replenishment_plan(
    ledger: Ledger,
    products: DataFrame,
    suppliers: DataFrame,
    supplier_costs: DataFrame,
    warehouses: DataFrame,
    max_cycle_days: int = MAX_CYCLE_DAYS,
) -> DataFrame:
    """Return one order line per position and order date, covering all requirements on time with no surplus.

    Requirements are lost sales of SKUs with a supplier that an order placed within the period could have prevented.
    Null or negative costs are treated as 0, and unknown warehouse capacity as unlimited. Ordering daily produces no
    early stock, so a feasible plan always exists.
    """
    period = ledger.period
    purchases = ledger.purchase_orders
    replay_ledger = replace(
        ledger, purchase_orders=purchases.filter(F.col("order_date") < period.start)
    )
    last_loss_day = F.max(F.when(F.col("lost_qty") > 0, F.col("day"))).over(
        preceding_frame(position_day_window())
    )
    daily_stock = with_stock(movement_totals(replay_ledger))
    daily_stock = materialize(
        daily_stock.withColumn("days_since_loss", F.datediff("day", last_loss_day))
    )
    requirements = materialize(
        _compute_requirements(daily_stock, products, suppliers, period)
    )
    capacities = warehouses.select("warehouse_id", "capacity_units").dropna()
    plans = materialize(
        _build_candidate_plans(
            _cycle_costs(requirements, supplier_costs, capacities, max_cycle_days),
            max_cycle_days,
        )
    )
    violations = _find_capacity_violations(
        requirements,
        plans,
        _daily_free_capacity(daily_stock, capacities, period),
        max_cycle_days + len(_CAPACITY_PENALTIES),
    )
    costs_by_plan = plans.select(
        F.posexplode("choices.cost").alias("plan", "cost")
    ).groupBy("plan")
    feasible_plans = costs_by_plan.agg(F.round(F.sum("cost"), 2).alias("cost")).join(
        violations, "plan", "left_anti"
    )
    best_plan, cost = feasible_plans.orderBy("cost", "plan").first() or (0, 0.0)
    _log.info("the cheapest plan that fits costs %s", cost)
    arrival_date = F.date_sub("day", _days_early())
    return (
        requirements.join(
            plans.select(
                "supplier_id", F.col("choices.cycle")[best_plan].alias("cycle")
            ),
            "supplier_id",
        )
        .withColumns(
            {
                "order_date": F.date_sub(arrival_date, F.col("lead_days").cast("int")),
                "arrival_date": arrival_date,
            }
        )
        .groupBy("supplier_id", *POSITION_KEYS, "order_date", "arrival_date")
        .agg(F.sum("lost_qty").alias("order_qty"))
    )
