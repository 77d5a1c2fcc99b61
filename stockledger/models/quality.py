"""Evaluation metrics for predictions on held-out data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Probabilities are binned to bound the number of rows ranked. Those in the same bin count as tied.
_SCORE_BINS = 10_000


def classifier_quality(
    scores: DataFrame, label_col: str, probability_col: str
) -> DataFrame:
    """Compute ROC AUC, mean predicted probability and actual positive rate over labelled rows."""
    bins = (
        scores.filter(F.col(label_col).isNotNull())
        .groupBy(F.floor(F.col(probability_col) * _SCORE_BINS).alias("bin"))
        .agg(
            F.count_if(label_col).alias("n_true"),
            F.count_if(~F.col(label_col)).alias("n_false"),
            F.sum(probability_col).alias("expected"),
        )
    )
    negatives_below = (
        F.sum("n_false").over(Window.orderBy("bin")) - F.col("n_false") / 2
    )
    n_true = F.sum("n_true")
    n_false = F.sum("n_false")
    return bins.withColumn("outranked", negatives_below).agg(
        F.coalesce(n_true + n_false, F.lit(0)).alias("n_rows"),
        F.try_divide(
            F.sum(F.col("n_true") * F.col("outranked")), n_true.cast("double") * n_false
        ).alias("roc_auc"),
        (F.sum("expected") / (n_true + n_false)).alias("mean_probability"),
        (n_true / (n_true + n_false)).alias("actual_share"),
    )


def prediction_errors(
    scores: DataFrame, actual_col: str, prediction_cols: list[str]
) -> DataFrame:
    """Compute total absolute error and RMSE for each prediction column, over rows with a non-null actual value."""
    error = F.col("predicted") - F.col(actual_col)
    return (
        scores.filter(F.col(actual_col).isNotNull())
        .unpivot(actual_col, prediction_cols, "prediction", "predicted")
        .groupBy("prediction")
        .agg(
            F.count("*").alias("n_rows"),
            F.sum(F.abs(error)).alias("total_abs_error"),
            F.sqrt(F.avg(error * error)).alias("rms_error"),
        )
    )
