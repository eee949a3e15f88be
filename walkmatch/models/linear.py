"""Logistic regression over named columns, fitted with Spark ML and scored as a SQL expression."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walkmatch.functions.similarity import double_sql
from walkmatch.runtime import files
from walkmatch.runtime.scratch import store


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model with one weight per feature column and an intercept."""

    weights: dict[str, float]
    intercept: float

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        features: Sequence[str],
        penalty: float,
        fallback: "LogisticModel",
    ) -> "LogisticModel":
        """Fit the boolean ``label`` column on finite ``features`` with an L2 ``penalty``.

        Returns ``fallback`` if either class is missing from the examples.
        """
        features_sql = f"array({', '.join(f'CAST({name} AS DOUBLE)' for name in features)}) AS features"
        assembled = examples.selectExpr("CAST(label AS DOUBLE) AS label", features_sql)
        weighted_examples = assembled.groupBy("label", "features").count()
        training = store(weighted_examples, mixed="max(label) > min(label)")
        if not training.metrics["mixed"]:
            return fallback
        estimator = LogisticRegression(
            regParam=penalty, weightCol="count", maxIter=50, tol=1e-4
        )
        fitted = estimator.fit(
            training.frame.withColumn("features", array_to_vector("features"))
        )
        training.release()
        return cls(
            dict(zip(features, map(float, fitted.coefficients))), fitted.intercept
        )

    def probability(self) -> Column:
        """Return the positive-class probability, rounded to six decimals.

        Further digits would only reflect the order in which the cluster summed the gradients.
        """
        terms = [
            f"{double_sql(w)} * CAST({name} AS DOUBLE)"
            for name, w in self.weights.items()
        ]
        log_odds = " + ".join([double_sql(self.intercept), *terms])
        return F.expr(f"rint(1e6D / (1D + exp(-({log_odds})))) / 1e6D")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a single JSON file."""
        files.write_text(spark, path, json.dumps(asdict(self), indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LogisticModel":
        """Load a model written by :meth:`save`."""
        return cls(**json.loads(files.read_text(spark, path)))
