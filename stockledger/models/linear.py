"""Linear and logistic models: fitted by MLlib, saved as JSON, and scored as a plain column expression."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.functions.numbers import clamp
from stockledger.sources import files

# Keeps coefficients finite when features are collinear or separate the labels perfectly.
_RIDGE_PENALTY = 1e-5

# Partial sums are merged in nondeterministic order, which changes the last digits. Rounding makes fits reproducible.
_ROUNDING_DIGITS = 6


@dataclass(frozen=True)
class LinearModel:
    """A model with an intercept and one coefficient per feature column. ``family`` is ``gaussian`` or ``binomial``."""

    family: str
    intercept: float
    coefficients: dict[str, float]

    @classmethod
    def fit(cls, examples: DataFrame, features: list[str], family: str) -> LinearModel:
        """Fit a model to rows with ``label`` and ``weight`` columns. Constant features are dropped."""
        examples = examples.select("label", "weight", *features).persist()
        try:
            n_examples, *varying_flags = examples.agg(
                F.count("*"), *(F.min(name) < F.max(name) for name in features)
            ).first()
            if n_examples == 0:
                return cls(family, 0.0, {})
            selected_features = [
                name for name, is_varying in zip(features, varying_flags) if is_varying
            ]
            assembler = VectorAssembler(
                inputCols=["_constant", *selected_features], outputCol="features"
            )
            estimator = GeneralizedLinearRegression(
                family=family,
                weightCol="weight",
                regParam=_RIDGE_PENALTY,
                fitIntercept=False,
            )
            model = estimator.fit(
                assembler.transform(examples.withColumn("_constant", F.lit(1.0)))
            )
        finally:
            examples.unpersist()
        intercept, *coefficients = (
            round(float(value), _ROUNDING_DIGITS) for value in model.coefficients
        )
        return cls(family, intercept, dict(zip(selected_features, coefficients)))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LinearModel:
        """Load the model saved in ``folder``."""
        text = files.read_text(spark, f"{folder}/coefficients.json")
        if text is None:
            raise FileNotFoundError(f"no model is saved in {folder}")
        return cls(**json.loads(text))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model as JSON in ``folder``."""
        files.write_text(
            spark, f"{folder}/coefficients.json", json.dumps(asdict(self), indent=2)
        )

    def predict(self) -> Column:
        """Return an expression over the feature columns for the predicted value, or probability if binomial."""
        score = sum(
            (F.col(name) * coef for name, coef in self.coefficients.items()),
            F.lit(self.intercept),
        )
        return 1 / (1 + F.exp(-score)) if self.family == "binomial" else score


def log_odds(probability: Column) -> Column:
    """Return the log-odds of a probability, clamping the input to keep the result finite."""
    clamped = clamp(probability, 0.001, 0.999)
    return F.log(clamped / (1 - clamped))
