"""Predict the probability that a position stocks out next week, using data available on the preceding Sunday.

A logistic regression compares on-hand stock, with and without incoming purchase orders, against the mean and
variability of weekly demand.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockledger.functions.dates import week_start
from stockledger.functions.numbers import clamp, null_to_zero
from stockledger.models.linear import LinearModel
from stockledger.models.quality import classifier_quality
from stockledger.operators.ledger import Ledger, placed_orders
from stockledger.operators.running import preceding_frame
from stockledger.operators.series import (
    closing_value,
    deal_positions,
    total_to_date,
    position_window,
)
from stockledger.operators.stock import stock_days
from stockledger.schemas import POSITION_KEYS
from stockledger.sources.parquet import write_table
from stockledger.sources.scratch import materialize

# Expected weekly orders are a weighted average of the recent mean and the full-history mean.
_RECENT_WEEKS = 6
_RECENT_WEIGHT = 0.7

# Fraction of overdue units expected to arrive in the coming week.
_OVERDUE_WEIGHT = 0.25


def _purchase_due_events(ledger: Ledger) -> DataFrame:
    """Build point-in-time purchase order events, dated on Mondays.

    ``due_qty`` counts an open order in its promised week, prorated by the days left from the promised date.
    ``overdue_change`` adds the quantity on the next Monday and subtracts it on the first Monday after receipt.
    """
    period = ledger.period
    quantity = F.col("ordered_qty")
    known_from = F.next_day("order_date", "Mon")
    closed_from = F.next_day("received_date", "Mon")
    due_week = week_start("promised_date")
    overdue_from = F.greatest(known_from, F.date_add(due_week, 7))

    def is_open(monday: Column) -> Column:
        return (known_from <= monday) & (closed_from.isNull() | (closed_from > monday))

    def make_event(
        day: Column, due: Column | int = 0, overdue: Column | int = 0
    ) -> Column:
        return F.struct(
            day.alias("day"),
            F.lit(due).alias("due_qty"),
            F.lit(overdue).alias("overdue_change"),
        )

    events = F.array(
        make_event(
            F.when(is_open(due_week), due_week),
            due=F.floor(quantity * (7 - F.weekday("promised_date")) / 7),
        ),
        make_event(F.when(is_open(overdue_from), overdue_from), overdue=quantity),
        make_event(F.when(is_open(overdue_from), closed_from), overdue=-quantity),
    )
    return (
        placed_orders(ledger.purchase_orders, "promised_date")
        .filter(F.col("promised_date").isNotNull())
        .select(*POSITION_KEYS, F.inline(events))
        .filter(F.col("day") <= period.end)
        .withColumn("day", F.greatest("day", F.lit(period.start)))
    )


def _build_position_weeks(ledger: Ledger) -> DataFrame:
    """Return one row per active position and calendar week that overlaps the period."""
    period = ledger.period
    mondays = [
        day
        for day in (period.start + timedelta(offset) for offset in range(period.n_days))
        if day.weekday() == 0
    ]
    # Repartition first: there are few positions, but each explodes into one row per week.
    positions = deal_positions(ledger.mentions().distinct())
    week_spine = positions.withColumn(
        "day", F.explode(F.lit(mondays).cast("array<date>"))
    )
    return (
        stock_days(ledger, week_spine, _purchase_due_events(ledger))
        .withColumn("overdue_qty", total_to_date("overdue_change"))
        .groupBy(*POSITION_KEYS, week_start("day").alias("week_start"))
        .agg(
            closing_value("theoretical_stock").alias("closing_qty"),
            closing_value("overdue_qty").alias("overdue_qty"),
            *(
                null_to_zero(F.sum(name)).alias(name)
                for name in ("n_orders", "requested_qty", "lost_qty", "due_qty")
            ),
        )
    )


def _history() -> dict[str, Column]:
    """Return lagged and rolling statistics over each position's preceding weeks."""
    week_window = position_window().orderBy("week_start")
    history_window = preceding_frame(week_window)
    recent_window = week_window.rowsBetween(-_RECENT_WEEKS, -1)
    had_stockout = (F.col("lost_qty") > 0).cast("int")
    return {
        "stock": F.lag("closing_qty").over(week_window),
        "usual_orders": F.avg("n_orders").over(history_window),
        "recent_orders": F.avg("n_orders").over(recent_window),
        "order_size": (F.sum("requested_qty").over(history_window) + 1)
        / (F.sum("n_orders").over(history_window) + 0.1),
        "was_short": F.lag(had_stockout).over(week_window),
        "short_share": F.avg(had_stockout).over(history_window),
    }


def _features() -> dict[str, Column]:
    """Return the feature expressions. Smoothing constants keep them finite for positions with no sales yet."""
    stock = F.col("stock")
    order_size = F.col("order_size")
    recent_orders = F.col("recent_orders")
    supply = stock + F.col("due_qty") + _OVERDUE_WEIGHT * F.col("overdue_qty")
    expected_orders = (
        _RECENT_WEIGHT * recent_orders
        + (1 - _RECENT_WEIGHT) * F.col("usual_orders")
        + 0.02
    )

    def compute_margin(units: Column) -> Column:
        return clamp(
            (units / order_size - expected_orders) / F.sqrt(expected_orders + 0.5),
            -3,
            4,
        )

    return {
        "stock_margin": compute_margin(stock),
        "supply_margin": compute_margin(supply),
        "due_margin": compute_margin(stock + F.col("due_qty")),
        "log_stock_in_orders": F.log1p(stock / order_size),
        "log_orders": F.log(expected_orders),
        "log_recent_orders": F.log(recent_orders + 0.05),
        "is_empty": (stock == 0).cast("int"),
        "lost_last_week": F.col("was_short"),
        "stockout_share": F.col("short_share"),
    }


def stockout_examples(ledger: Ledger) -> DataFrame:
    """Build features and the ``had_stockout`` label per active position and full week with at least a day of history.

    ``first_week`` is the week of the position's first order.
    """
    period = ledger.period
    first_week = F.min(F.when(F.col("n_orders") > 0, F.col("week_start"))).over(
        position_window()
    )
    return (
        _build_position_weeks(ledger)
        .withColumns(_history())
        .withColumns(
            {
                **_features(),
                "had_stockout": F.col("lost_qty") > 0,
                "first_week": first_week,
            }
        )
        .filter(
            (F.col("week_start") > period.start)
            & (F.date_add("week_start", 6) <= period.end)
        )
        .select(
            *POSITION_KEYS, "week_start", "first_week", "had_stockout", *_features()
        )
    )


def fit(examples: DataFrame, folder: str) -> None:
    """Train the model on the examples and save it to ``folder``."""
    labelled = examples.withColumns(
        {"label": F.col("had_stockout").cast("double"), "weight": F.lit(1.0)}
    )
    LinearModel.fit(labelled, list(_features()), "binomial").save(
        examples.sparkSession, folder
    )


def score(examples: DataFrame, folder: str) -> DataFrame:
    """Predict each example's ``stockout_probability`` with the saved model."""
    probability = LinearModel.load(examples.sparkSession, folder).predict()
    return examples.select(
        *POSITION_KEYS,
        "week_start",
        "had_stockout",
        probability.alias("stockout_probability"),
    )


def stockout_risk_model(ledger: Ledger, cutoff: date, folder: str) -> DataFrame:
    """Train on weeks starting before the cutoff, score the rest, and write ``model``, ``scores`` and ``quality``."""
    examples = materialize(stockout_examples(ledger))
    # Exclude positions with no orders before the cutoff from training: including them would leak future information.
    fit(
        examples.filter(
            (F.col("week_start") < cutoff) & (F.col("first_week") < cutoff)
        ),
        f"{folder}/model",
    )
    scores = write_table(
        score(examples.filter(F.col("week_start") >= cutoff), f"{folder}/model"),
        f"{folder}/scores",
    )
    write_table(
        classifier_quality(scores, "had_stockout", "stockout_probability"),
        f"{folder}/quality",
    )
    return scores
