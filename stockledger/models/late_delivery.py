"""Predict the probability of a late delivery from features known at dispatch.

A logistic regression combines carrier and warehouse late rates with route distance and promised delivery days.
A carrier's declared reliability is used as a prior, which dominates when it has little history.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockledger.functions.numbers import clamp, null_to_zero
from stockledger.models.linear import LinearModel, log_odds
from stockledger.models.quality import classifier_quality
from stockledger.operators.deliveries import delay_days
from stockledger.operators.orders import join_latest_reports
from stockledger.sources.parquet import read_table, write_table, write_tables
from stockledger.sources.scratch import materialize

# The prior late rate when no reliability is declared, and the weight of the prior, measured in deliveries.
_DEFAULT_LATE_RATE = 0.2
_PRIOR_DELIVERIES = 20

_FEATURES = [
    "carrier_odds",
    "warehouse_odds",
    "hundred_km",
    "distance_unknown",
    "days_allowed",
    "promised_too_early",
]


def delivery_examples(sales_orders: DataFrame, delivery_events: DataFrame) -> DataFrame:
    """Return dispatch features and ``is_late`` (null until delivered) for each reported order with a promised date."""
    orders = sales_orders.select(
        "order_id", "warehouse_id", "order_date", "promised_delivery_date"
    ).dropna()
    distance = F.when(F.col("distance_km") > 0, F.col("distance_km"))
    return join_latest_reports(
        orders, delivery_events, "carrier_id", "distance_km", "actual_delivery_date"
    ).select(
        "order_id",
        "order_date",
        "carrier_id",
        "warehouse_id",
        F.round(clamp(distance / 100, 0, 30), 1).alias("route"),
        clamp(F.datediff("promised_delivery_date", "order_date"), -1, 14).alias(
            "allowed"
        ),
        (delay_days() > 0).alias("is_late"),
    )


def _smoothed_late_log_odds(prior_rate: Column) -> Column:
    n_late = null_to_zero("n_late") + _PRIOR_DELIVERIES * prior_rate
    return log_odds(n_late / (null_to_zero("weight") + _PRIOR_DELIVERIES))


def _with_features(df: DataFrame, folder: str) -> DataFrame:
    features = {
        "hundred_km": null_to_zero("route"),
        "distance_unknown": F.col("route").isNull().cast("int"),
        "days_allowed": F.col("allowed"),
        "promised_too_early": (F.col("allowed") < 0).cast("int"),
    }
    for entity in ("carrier", "warehouse"):
        odds_lookup = read_table(
            df.sparkSession,
            f"{entity}_id bigint, {entity}_odds double",
            f"{folder}/{entity}s",
        )
        df = df.join(odds_lookup, f"{entity}_id", "left")
        features[f"{entity}_odds"] = F.coalesce(
            f"{entity}_odds", log_odds(F.lit(_DEFAULT_LATE_RATE))
        )
    return df.withColumns(features)


def fit(examples: DataFrame, carriers: DataFrame, folder: str) -> None:
    """Fit the model on labelled examples and save it. Examples with identical features become one weighted row."""
    grouped_examples = materialize(
        examples.filter(F.col("is_late").isNotNull())
        .groupBy("carrier_id", "warehouse_id", "route", "allowed")
        .agg(F.count("*").alias("weight"), F.count_if("is_late").alias("n_late"))
    )

    def count_by(key: str) -> DataFrame:
        return grouped_examples.groupBy(key).agg(
            F.sum("weight").alias("weight"), F.sum("n_late").alias("n_late")
        )

    default_rate = F.lit(_DEFAULT_LATE_RATE)
    carrier_odds = _smoothed_late_log_odds(
        F.coalesce(1 - F.col("on_time_reliability"), default_rate)
    ).alias("carrier_odds")
    odds_tables = {
        "carriers": count_by("carrier_id")
        .join(carriers, "carrier_id", "full")
        .select("carrier_id", carrier_odds),
        "warehouses": count_by("warehouse_id").select(
            "warehouse_id",
            _smoothed_late_log_odds(default_rate).alias("warehouse_odds"),
        ),
    }
    write_tables(odds_tables, folder)
    train_df = _with_features(grouped_examples, folder).withColumn(
        "label", F.col("n_late") / F.col("weight")
    )
    LinearModel.fit(train_df, _FEATURES, "binomial").save(examples.sparkSession, folder)


def score(examples: DataFrame, folder: str) -> DataFrame:
    """Predict ``late_probability`` for each example using the saved model."""
    probability = LinearModel.load(examples.sparkSession, folder).predict()
    return _with_features(examples, folder).select(
        "order_id", "is_late", probability.alias("late_probability")
    )


def late_delivery_model(
    sales_orders: DataFrame,
    delivery_events: DataFrame,
    carriers: DataFrame,
    cutoff: date,
    folder: str,
) -> DataFrame:
    """Train on orders before the cutoff and score the rest; write ``model``, ``scores`` and ``quality``."""
    examples = materialize(delivery_examples(sales_orders, delivery_events))
    fit(examples.filter(F.col("order_date") < cutoff), carriers, f"{folder}/model")
    scores = write_table(
        score(examples.filter(F.col("order_date") >= cutoff), f"{folder}/model"),
        f"{folder}/scores",
    )
    write_table(
        classifier_quality(scores, "is_late", "late_probability"), f"{folder}/quality"
    )
    return scores
