"""Estimate carrier transit times, controlling for the effects of the stores they serve.

Transit days are modelled as a carrier effect plus a store effect, with a ridge penalty on the store effects. Given the
carrier effects, each store effect has a closed form; substituting it leaves one linear equation per carrier:

    n_deliveries[c] * effect[c] - sum over stores of n[c, s] * (n[., s] . effect) / store_weight[s] = target[c]
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.frames import join_aggregate
from stockledger.operators.deliveries import transit_days
from stockledger.operators.orders import join_latest_reports
from stockledger.sources.scratch import materialize, materialize_with_metrics

STORE_PENALTY = 10

_RELATIVE_RESIDUAL = 1e-11
# Conjugate gradient residuals are not monotonic, but this many iterations without a new minimum indicate a stall.
_PATIENCE = 25


def _with_matvec_product(lanes: DataFrame, state: DataFrame) -> DataFrame:
    """Add ``image``, the product of the system matrix and the ``direction`` vector, to the solver state."""
    store_shift = F.sum(F.col("n") * F.col("direction") / F.col("store_weight")).alias(
        "shift"
    )
    store_shifts = lanes.join(state, "carrier_id").groupBy("store_id").agg(store_shift)
    carrier_corrections = (
        lanes.join(store_shifts, "store_id")
        .groupBy("carrier_id")
        .agg(F.sum(F.col("n") * F.col("shift")).alias("pull"))
    )
    matvec = F.col("n_deliveries") * F.col("direction") - F.col("pull")
    return (
        state.join(carrier_corrections, "carrier_id")
        .withColumn("image", matvec)
        .drop("pull")
    )


def _solve_conjugate_gradient(lanes: DataFrame, equations: DataFrame) -> DataFrame:
    """Solve for the carrier effects by conjugate gradient, preconditioned by the delivery counts.

    Vectors are stored as columns. Each iteration materializes the state once and collects its inner products in the
    same write. The next squared residual norm is predicted from these and then recomputed by the next write, so that
    rounding errors do not accumulate (Chen and Carson, 2020).
    """
    n_deliveries, residual, direction, matvec = map(
        F.col, ("n_deliveries", "residual", "direction", "image")
    )
    metric_exprs = {
        "size": F.coalesce(F.sum(residual * residual / n_deliveries), F.lit(0.0)),
        "curvature": F.sum(direction * matvec),
        "overlap": F.sum(residual * matvec / n_deliveries),
        "image_size": F.sum(matvec * matvec / n_deliveries),
    }
    initial_columns = {
        "effect": F.lit(0.0),
        "residual": F.col("target"),
        "direction": F.col("target") / n_deliveries,
    }
    state, metrics = materialize_with_metrics(
        _with_matvec_product(lanes, equations.withColumns(initial_columns)),
        **metric_exprs,
    )
    squared_norms = [metrics["size"]]
    while not squared_norms[-1] <= squared_norms[0] * _RELATIVE_RESIDUAL**2:
        if len(squared_norms) > _PATIENCE and not min(squared_norms[-_PATIENCE:]) < min(
            squared_norms[:-_PATIENCE]
        ):
            raise ArithmeticError(
                f"the carrier effects have stopped converging after {len(squared_norms)} steps"
            )
        step = squared_norms[-1] / metrics["curvature"]
        predicted_squared_norm = max(
            squared_norms[-1]
            - 2 * step * metrics["overlap"]
            + step**2 * metrics["image_size"],
            0.0,
        )
        state = state.withColumns(
            {
                "effect": F.col("effect") + step * direction,
                "residual": residual - step * matvec,
            }
        )
        state = state.withColumn(
            "direction",
            residual / n_deliveries
            + predicted_squared_norm / squared_norms[-1] * direction,
        )
        state, metrics = materialize_with_metrics(
            _with_matvec_product(lanes, state), **metric_exprs
        )
        squared_norms.append(metrics["size"])
    return state


def carrier_adjusted_transit(
    sales_orders: DataFrame,
    delivery_events: DataFrame,
    store_penalty: float = STORE_PENALTY,
) -> DataFrame:
    """Return each observed carrier's unadjusted mean transit time and its estimated time to an average store."""
    orders = sales_orders.select("order_id", "store_id").dropna()
    lane_totals = materialize(
        join_latest_reports(
            orders, delivery_events, "carrier_id", "ship_date", "actual_delivery_date"
        )
        .filter(F.col("carrier_id").isNotNull() & transit_days().isNotNull())
        .groupBy("carrier_id", "store_id")
        .agg(F.count("*").alias("n"), F.sum(transit_days()).alias("days"))
    )
    store_totals = lane_totals.groupBy("store_id").agg(
        (F.sum("n") + float(store_penalty)).alias("store_weight"),
        F.sum("days").alias("store_days"),
    )
    lanes = materialize(join_aggregate(lane_totals, store_totals, "store_id"))
    equations = materialize(
        lanes.groupBy("carrier_id").agg(
            F.sum("n").alias("n_deliveries"),
            (F.sum("days") / F.sum("n")).alias("mean_transit_days"),
            F.sum(
                F.col("days")
                - F.col("n") * (F.col("store_days") / F.col("store_weight"))
            ).alias("target"),
        )
    )
    return _solve_conjugate_gradient(lanes, equations).select(
        "carrier_id",
        "n_deliveries",
        "mean_transit_days",
        F.col("effect").alias("adjusted_transit_days"),
    )
