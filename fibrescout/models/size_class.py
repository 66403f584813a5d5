"""Impute company size classes from product holdings, so that unclassified customers can still be prospected."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fibrescout.models.classifier import Classifier
from fibrescout.plans.companies import get_max_holdings, get_target_companies
from fibrescout.storage import materialize
from fibrescout.vocabulary import PRODUCT_COLUMNS, SIZE_CLASSES

# A company is held out for testing if its tax id, excluding the check digit, ends in one of these digits.
_TEST_DIGITS = ("0", "5")


def impute_size_classes(
    segments: DataFrame, holdings: DataFrame, model_folder: str
) -> DataFrame:
    """Fit and save a size classifier, and return each customer's known ``label``, ``split`` and ``predicted`` class."""
    labels = get_target_companies(segments, SIZE_CLASSES).withColumnRenamed(
        "segmento", "label"
    )
    split = (
        F.when(F.isnull("label"), "unlabelled")
        .when(F.substring("rut", 9, 1).isin(*_TEST_DIGITS), "test")
        .otherwise("train")
    )
    log_counts = {product: F.log1p(product) for product in PRODUCT_COLUMNS}
    companies = get_max_holdings(holdings).join(labels, "rut", "left")
    companies = materialize(
        companies.withColumns({"split": split, **log_counts}), "examples"
    )

    classifier = Classifier.fit(companies.filter("split = 'train'"), list(log_counts))
    predictions = classifier.predict(companies).select(
        "rut", "label", "split", F.col("predicted").cast("string")
    )
    (accuracy,) = (
        predictions.filter("split = 'test'")
        .selectExpr("avg(int(predicted = label))")
        .first()
    )
    classifier.save(holdings.sparkSession, model_folder, {"test_accuracy": accuracy})
    return predictions
