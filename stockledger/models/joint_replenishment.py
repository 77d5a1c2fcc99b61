"""Purchase planning that consolidates each supplier's SKUs onto shared order dates, subject to warehouse capacity.

Each supplier gets a base cycle that balances ordering and holding costs. Its positions are ordered at power-of-two
multiples of that cycle, so slow movers share order dates with fast movers. Each delivery replenishes its position
to an order-up-to level of one cycle's demand plus safety stock. Capacity is enforced in two ways: cycles are
shortened where the full levels could never fit, and levels are scaled down in weeks when existing stock uses the space.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockledger.frames import broadcast_if_small, join_aggregate
from stockledger.functions.numbers import (
    non_negative,
    clamp,
    null_to_zero,
    truncating_divide,
)
from stockledger.operators.ledger import Ledger
from stockledger.operators.lookups import attach_lead_days, attach_product, join_lookup
from stockledger.operators.policy import SAFETY_STOCK_DAYS
from stockledger.operators.series import closing_value, position_window
from stockledger.operators.transit import stock_and_transit_days
from stockledger.schemas import POSITION_KEYS
from stockledger.session import shuffle_partitions
from stockledger.sources.scratch import materialize, materialize_with_count

# Order-up-to levels are scaled to one of these percentages.
_FILL_PCT_CANDIDATES = range(100, 0, -5)


@dataclass(frozen=True)
class PlanSettings:
    """Planning horizons and fallback values for missing costs, in the currency of ``unit_cost``."""

    order_cost: float = 200.0
    line_cost: float = 10.0
    yearly_holding_rate: float = 0.25
    default_unit_cost: float = 100.0
    safety_days: int = SAFETY_STOCK_DAYS
    history_days: int = 91
    horizon_days: int = 91


def _closing_positions(ledger: Ledger, settings: PlanSettings) -> DataFrame:
    """Return each position's recent daily demand ``rate`` and ``start_qty`` (closing stock plus units in transit)."""
    lookback = ledger.period.last(settings.history_days)
    recent_qty = F.sum(
        F.when(lookback.contains("day"), F.col("requested_qty")).otherwise(0)
    )
    return (
        stock_and_transit_days(ledger)
        .groupBy(*POSITION_KEYS)
        .agg(
            (recent_qty / lookback.n_days).alias("rate"),
            (
                closing_value("theoretical_stock") + closing_value("in_transit_qty")
            ).alias("start_qty"),
        )
    )


def _usable_capacities(warehouses: DataFrame, idle_positions: DataFrame) -> DataFrame:
    """Return each warehouse's capacity net of idle stock, which has no demand and keeps occupying space."""
    idle_stock = idle_positions.groupBy("warehouse_id").agg(
        F.sum("start_qty").alias("idle_qty")
    )
    usable_capacity = F.col("capacity_units") - null_to_zero("idle_qty")
    return warehouses.join(idle_stock, "warehouse_id", "left").select(
        "warehouse_id", usable_capacity.alias("capacity_units")
    )


def _with_planning_inputs(
    positions: DataFrame,
    products: DataFrame,
    suppliers: DataFrame,
    supplier_costs: DataFrame,
    settings: PlanSettings,
) -> DataFrame:
    """Add each position's supplier, costs, lead time and ``holding`` (the daily cost of holding one day's demand)."""

    def cost_or_default(cost_col: str, is_valid: Column, default: float) -> Column:
        return F.when(is_valid, F.col(cost_col)).otherwise(default)

    unit_cost = cost_or_default(
        "unit_cost", F.col("unit_cost") > 0, settings.default_unit_cost
    )
    holding_rate = cost_or_default(
        "holding_rate", F.col("holding_rate") > 0, settings.yearly_holding_rate
    )
    enriched = attach_product(
        attach_lead_days(positions, products, suppliers),
        products,
        "supplier_id",
        "unit_cost",
    )
    return join_lookup(enriched, supplier_costs, "supplier_id").withColumns(
        {
            # Wrap supplier_id in a struct to get a null-safe join key.
            "source": F.struct("supplier_id"),
            "order_cost": cost_or_default(
                "order_cost", F.col("order_cost") >= 0, settings.order_cost
            ),
            "line_cost": cost_or_default(
                "line_cost", F.col("line_cost") >= 0, settings.line_cost
            ),
            "holding": F.col("rate") * unit_cost * holding_rate / 365,
        }
    )


def _with_cycles(
    planning_inputs: DataFrame, capacities: DataFrame, settings: PlanSettings
) -> DataFrame:
    """Add ``cycle_days``, a power-of-two multiple of the supplier's base cycle, and the order-up-to ``full_level``."""
    holding_cost = F.col("holding")
    multiple = F.col("multiple")
    base_days = F.col("base_days")

    def with_base_cycle(df: DataFrame) -> DataFrame:
        fixed_cost = F.max("order_cost") + F.sum(F.col("line_cost") / multiple)
        optimal_days = F.round(
            clamp(
                F.sqrt(2 * fixed_cost / F.sum(holding_cost * multiple)),
                1,
                settings.horizon_days,
            ),
            3,
        )
        return join_aggregate(
            df, df.groupBy("source").agg(optimal_days.alias("base_days")), "source"
        )

    def order_up_to_level(cycle_days: Column) -> Column:
        return F.ceil(F.col("rate") * (cycle_days + settings.safety_days))

    standalone_cycle = F.least(
        F.sqrt(2 * F.col("line_cost") / holding_cost), F.lit(settings.horizon_days)
    )
    common_cycles = with_base_cycle(planning_inputs.withColumn("multiple", F.lit(1)))
    cycle_multiples = common_cycles.withColumn(
        "multiple", 2 ** non_negative(F.round(F.log2(standalone_cycle / base_days)))
    )
    economic_cycles = materialize(with_base_cycle(cycle_multiples.drop("base_days")))
    peaks = economic_cycles.groupBy("warehouse_id").agg(
        F.sum(order_up_to_level(multiple * base_days)).alias("peak")
    )
    warehouse_scales = peaks.join(capacities, "warehouse_id", "left").select(
        "warehouse_id",
        F.least(F.col("capacity_units") / F.col("peak"), F.lit(1)).alias("fit"),
    )
    supplier_scales = (
        economic_cycles.join(warehouse_scales, "warehouse_id")
        .groupBy("source")
        .agg(F.min("fit").alias("fit"))
    )
    cycle_days = (
        multiple * F.greatest(F.round(base_days * F.col("fit")), F.lit(1))
    ).cast("bigint")
    cycles_with_scale = join_aggregate(economic_cycles, supplier_scales, "source")
    return cycles_with_scale.withColumns(
        {"cycle_days": cycle_days, "full_level": order_up_to_level(cycle_days)}
    )


def _cumulative_demand_before(day_offset: Column) -> Column:
    return F.floor(F.col("rate") * day_offset)


def _stock_after_replenishment(day_offset: Column, fill_pct: Column | int) -> Column:
    target_level = truncating_divide(F.col("full_level") * fill_pct, 100)
    return F.greatest(
        target_level, F.col("start_qty") - _cumulative_demand_before(day_offset)
    )


def _max_weekly_fill_pct(
    cycles: DataFrame, capacities: DataFrame, settings: PlanSettings
) -> DataFrame:
    """Return the largest ``fill_pct`` per warehouse and ``week`` that fits even if all positions peak at once."""
    last_arrival = (
        settings.horizon_days - 1 + (cycles.agg(F.max("lead_days")).first()[0] or 0)
    )
    position_weeks = cycles.withColumn(
        "week", F.explode(F.sequence(F.lit(0), F.lit(last_arrival // 7)))
    )
    peaks = position_weeks.groupBy("warehouse_id", "week").agg(
        *(
            F.sum(_stock_after_replenishment(7 * F.col("week"), pct)).alias(
                f"peak_{pct}"
            )
            for pct in _FILL_PCT_CANDIDATES
        )
    )
    capacity = F.col("capacity_units")
    feasible_pcts = (
        F.when(capacity.isNull() | (F.col(f"peak_{pct}") <= capacity), pct)
        for pct in _FILL_PCT_CANDIDATES
    )
    return peaks.join(capacities, "warehouse_id", "left").select(
        "warehouse_id", "week", F.coalesce(*feasible_pcts, F.lit(0)).alias("fill_pct")
    )


def next_quarter_purchases(
    ledger: Ledger,
    products: DataFrame,
    suppliers: DataFrame,
    supplier_costs: DataFrame,
    warehouses: DataFrame,
    settings: PlanSettings = PlanSettings(),
) -> DataFrame:
    """Return the order lines to place in the horizon after the period, with projected stock after each delivery.

    Every position with recent demand is planned, even if its orders arrive after the horizon.
    Demand is assumed to continue at its recent rate, and units in transit count as on hand. Under these assumptions
    no delivery exceeds warehouse capacity. Lines for SKUs without a known supplier have a null ``supplier_id``.
    """
    positions = materialize(_closing_positions(ledger, settings))
    capacities = _usable_capacities(warehouses, positions.filter(F.col("rate") == 0))
    planning_inputs = _with_planning_inputs(
        positions.filter(F.col("rate") > 0),
        products,
        suppliers,
        supplier_costs,
        settings,
    )
    cycles = materialize(_with_cycles(planning_inputs, capacities, settings))
    # Spark's size estimate ignores the rows added by exploding positions into order lines. Repartition before the
    # explode, and materialize and count the fill percentages so the order lines aren't chosen as the broadcast side.
    cycles = cycles.repartition(shuffle_partitions(cycles.sparkSession), *POSITION_KEYS)
    fill_pcts = broadcast_if_small(
        *materialize_with_count(_max_weekly_fill_pct(cycles, capacities, settings))
    )
    arrival_offset = F.col("arrival_no")
    arrival_window = position_window().orderBy("arrival_no")
    previous_stock = F.coalesce(F.lag("stock_after").over(arrival_window), "start_qty")
    interval_demand = _cumulative_demand_before(
        arrival_offset
    ) - _cumulative_demand_before(F.lag(arrival_offset, 1, 0).over(arrival_window))

    def offset_to_date(day_offset: Column) -> Column:
        return F.date_add(F.lit(ledger.period.end), day_offset.cast("int") + 1)

    return (
        cycles.withColumn(
            "order_no",
            F.explode(
                F.sequence(F.lit(0), F.lit(settings.horizon_days - 1), "cycle_days")
            ),
        )
        .withColumn("arrival_no", F.col("order_no") + F.col("lead_days"))
        .withColumn("week", truncating_divide(arrival_offset, 7))
        .hint("merge")
        .join(fill_pcts, ["warehouse_id", "week"])
        .withColumn(
            "stock_after", _stock_after_replenishment(arrival_offset, F.col("fill_pct"))
        )
        .withColumn(
            "order_qty",
            F.col("stock_after") - non_negative(previous_stock - interval_demand),
        )
        .filter(F.col("order_qty") > 0)
        .select(
            "supplier_id",
            offset_to_date(F.col("order_no")).alias("order_date"),
            offset_to_date(arrival_offset).alias("arrival_date"),
            *POSITION_KEYS,
            "order_qty",
            "cycle_days",
            "stock_after",
        )
    )
