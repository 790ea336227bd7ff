"""Linear models fitted with Spark ML, persisted as JSON coefficients and evaluated as column expressions."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from meterflow.sources.outputs import OutputStore

# Partial sums are merged in nondeterministic order, so digits beyond this precision vary between runs.
_SIGNIFICANT_DIGITS = 7


@dataclass(frozen=True)
class LinearModel:
    """Linear model coefficients. ``is_fallback`` marks a fixed formula used when training data is insufficient."""

    intercept: float
    weights: dict[str, float]
    is_fallback: bool = False

    @classmethod
    def fit(
        cls,
        estimator: Estimator,
        training_data: DataFrame,
        features: Sequence[str],
        label: Column,
    ) -> "LinearModel":
        """Fit a linear or logistic regression to ``training_data``, which should be checkpointed."""
        assembled = VectorAssembler(
            inputCols=list(features), outputCol="features"
        ).transform(training_data)
        model = estimator.fit(
            assembled.select("features", label.cast("double").alias("label"))
        )
        weights = {
            name: round(float(weight), _SIGNIFICANT_DIGITS)
            for name, weight in zip(features, model.coefficients)
        }
        return cls(round(model.intercept, _SIGNIFICANT_DIGITS), weights)

    def predict(self) -> Column:
        """Return the intercept plus the weighted sum of the feature columns."""
        return sum(
            (col(name) * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )

    def save(self, outputs: OutputStore, name: str) -> None:
        outputs.write_json(name, asdict(self))

    @classmethod
    def load(cls, outputs: OutputStore, name: str) -> "LinearModel":
        return cls(**outputs.require_json(name))
