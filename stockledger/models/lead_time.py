"""Predict the actual lead time of purchase orders.

The model predicts the delay relative to the promised lead time. A regression on declared reliability provides a
prior for each supplier, and the supplier's own history gains weight as receipts accumulate.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.functions.dates import days_between
from stockledger.functions.numbers import non_negative, clamp, null_to_zero
from stockledger.models.linear import LinearModel
from stockledger.models.quality import prediction_errors
from stockledger.operators.lookups import join_lookup
from stockledger.sources.parquet import read_table, write_table

# The weight of the prior, measured in receipts, and the cap on a single receipt's delay in either direction.
_PRIOR_RECEIPTS = 20
_MAX_SLIP_DAYS = 60

_SUPPLIER_HISTORY_SCHEMA = "supplier_id bigint, weight bigint, slip_days bigint"


def purchase_examples(purchase_orders: DataFrame) -> DataFrame:
    """Return promised and actual lead time (null if unknown or negative) per distinct order with a promised date."""
    actual_days = days_between("order_date", "received_date")
    return (
        purchase_orders.filter(F.col("promised_date").isNotNull())
        .select(
            "po_id",
            "supplier_id",
            "order_date",
            "received_date",
            days_between("order_date", "promised_date").alias("promised_lead_days"),
            F.when(actual_days >= 0, actual_days).alias("actual_lead_days"),
        )
        .distinct()
    )


def _with_features(df: DataFrame, suppliers: DataFrame) -> DataFrame:
    reliability = clamp(F.col("reliability_score"), 0, 1)
    return join_lookup(
        df, suppliers.select("supplier_id", "reliability_score"), "supplier_id"
    ).withColumns(
        {
            "unreliability": null_to_zero(1 - reliability),
            "undeclared": reliability.isNull().cast("int"),
        }
    )


def fit(examples: DataFrame, suppliers: DataFrame, folder: str) -> None:
    """Fit the model on examples with a known actual lead time and save it."""
    delay = clamp(
        F.col("actual_lead_days") - F.col("promised_lead_days"),
        -_MAX_SLIP_DAYS,
        _MAX_SLIP_DAYS,
    )
    supplier_history = (
        examples.filter(F.col("actual_lead_days").isNotNull())
        .groupBy("supplier_id")
        .agg(F.count("*").alias("weight"), F.sum(delay).alias("slip_days"))
    )
    features_df = _with_features(
        write_table(supplier_history, f"{folder}/suppliers"), suppliers
    )
    train_df = features_df.withColumn("label", F.col("slip_days") / F.col("weight"))
    LinearModel.fit(train_df, ["unreliability", "undeclared"], "gaussian").save(
        examples.sparkSession, folder
    )


def score(examples: DataFrame, suppliers: DataFrame, folder: str) -> DataFrame:
    """Compute ``predicted_lead_days`` for each example using the saved model."""
    spark = examples.sparkSession
    supplier_history = read_table(
        spark, _SUPPLIER_HISTORY_SCHEMA, f"{folder}/suppliers"
    )
    prior_delay = LinearModel.load(spark, folder).predict()
    delay = (null_to_zero("slip_days") + _PRIOR_RECEIPTS * prior_delay) / (
        null_to_zero("weight") + _PRIOR_RECEIPTS
    )
    predicted_days = non_negative(F.col("promised_lead_days") + delay)
    return _with_features(
        join_lookup(examples, supplier_history, "supplier_id"), suppliers
    ).select(
        "po_id",
        "promised_lead_days",
        "actual_lead_days",
        predicted_days.alias("predicted_lead_days"),
    )


def lead_time_model(
    purchase_orders: DataFrame, suppliers: DataFrame, cutoff: date, folder: str
) -> DataFrame:
    """Train on receipts before the cutoff, score orders placed since, and write ``model``, ``scores``, ``quality``."""
    examples = purchase_examples(purchase_orders)
    fit(examples.filter(F.col("received_date") < cutoff), suppliers, f"{folder}/model")
    holdout_df = examples.filter(F.col("order_date") >= cutoff)
    scores = write_table(
        score(holdout_df, suppliers, f"{folder}/model"), f"{folder}/scores"
    )
    errors = prediction_errors(
        scores, "actual_lead_days", ["predicted_lead_days", "promised_lead_days"]
    )
    write_table(errors, f"{folder}/quality")
    return scores
