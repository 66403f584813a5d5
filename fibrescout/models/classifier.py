"""Logistic regression over low-cardinality features, with model persistence."""

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fibrescout import storage

log = logging.getLogger(__name__)


def feature_vector(features: Sequence[str]) -> Column:
    """Assemble the named columns into a feature vector."""
    return array_to_vector(F.array(*(F.col(name).cast("double") for name in features)))


@dataclass(frozen=True)
class Classifier:
    """A fitted classifier. ``model`` is None if the training data had fewer than two ``classes``."""

    features: Sequence[str]
    classes: Sequence[str | int]
    model: LogisticRegressionModel | None

    @classmethod
    def fit(cls, examples: DataFrame, features: Sequence[str]) -> Self:
        """Fit on all examples, with ``label`` as the target.

        Examples are deduplicated and weighted by count. This gives the same model, while each optimizer
        iteration scans only the few distinct feature combinations instead of the full table.
        """
        counts = (
            examples.groupBy(*features, "label")
            .count()
            .sortWithinPartitions(*features, "label")
        )
        counts = storage.materialize(counts, "training")
        classes = sorted(counts.agg(F.collect_set("label")).first()[0])
        if len(classes) < 2:
            return cls(features, classes, None)
        class_index = F.array_position(F.lit(classes), F.col("label")) - 1
        train_df = counts.withColumns(
            {"features": feature_vector(features), "label": class_index}
        )
        return cls(
            features,
            classes,
            LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-4).fit(
                train_df
            ),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the most probable class as ``predicted``, or null if no class was seen in training."""
        if not self.model:
            return df.withColumn("predicted", F.lit(next(iter(self.classes), None)))
        predicted = F.lit(list(self.classes))[F.col("prediction").cast("int")]
        return self._transform(df).select(*df.columns, predicted.alias("predicted"))

    def score(self, df: DataFrame, outcome: str | int) -> DataFrame:
        """Add the predicted probability of ``outcome`` as ``score``."""
        if not self.model:
            return df.withColumn("score", F.lit(float(outcome in self.classes)))
        probability = vector_to_array("probability")[self.classes.index(outcome)]
        return self._transform(df).select(*df.columns, probability.alias("score"))

    def save(
        self, spark: SparkSession, folder: str, metrics: Mapping[str, float | None]
    ) -> None:
        """Save the model to a new folder with its metadata and metrics in ``report.json``, and log the metrics."""
        if self.model:
            self.model.save(f"{folder}/model")
        report = {
            "features": list(self.features),
            "classes": list(self.classes),
            **metrics,
        }
        storage.write_text(spark, f"{folder}/report.json", json.dumps(report))
        log.info("Saved the model to %s with %s", folder, metrics)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a previously saved classifier."""
        report = json.loads(storage.read_text(spark, f"{folder}/report.json"))
        model = (
            LogisticRegressionModel.load(f"{folder}/model")
            if len(report["classes"]) > 1
            else None
        )
        return cls(report["features"], report["classes"], model)

    def _transform(self, df: DataFrame) -> DataFrame:
        return self.model.transform(
            df.withColumn("features", feature_vector(self.features))
        )


def area_under_roc(scored: DataFrame) -> float | None:
    """Return the ROC AUC of ``score`` against the binary ``label``, or None unless both classes are present."""
    counts = storage.materialize(scored.groupBy("score", "label").count(), "scores")
    if counts.select("label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(
        rawPredictionCol="score", weightCol="count", numBins=0
    ).evaluate(counts)
