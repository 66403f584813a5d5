"""Named model queries over a folder of source tables. Models are saved to a new work folder by default."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fibrescout.models.buying_profiles import cluster_holdings
from fibrescout.models.next_load import churn_examples, uptake_examples
from fibrescout.models.size_class import impute_size_classes
from fibrescout.sources.definitions import (
    HOLDINGS,
    INVENTORY,
    PROJECTS,
    REGISTRY,
    RIVALS,
    SEGMENTS,
    SUBSCRIPTIONS,
)
from fibrescout.sources.tables import open_sources
from fibrescout.storage import new_work_path
from fibrescout.vocabulary import REPORT_DATE


def segment_imputation(
    spark: SparkSession,
    data_dir: str,
    process_date: date = REPORT_DATE,
    model_folder: str | None = None,
) -> DataFrame:
    """Predict each customer's size class from its product holdings."""
    segments, holdings = open_sources(spark, data_dir).current(
        process_date, SEGMENTS, HOLDINGS
    )
    return impute_size_classes(
        segments, holdings, model_folder or new_work_path(spark, "size-class-model")
    )


def site_uptake_score(
    spark: SparkSession, data_dir: str, model_folder: str | None = None
) -> DataFrame:
    """Return the uptake probability and actual outcome for each site vacant in the previous snapshot."""
    tables = open_sources(spark, data_dir).tables(INVENTORY, REGISTRY, RIVALS, PROJECTS)
    return uptake_examples(*tables.values()).backtest(
        model_folder or new_work_path(spark, "uptake-model")
    )


def site_uptake_forecast(
    spark: SparkSession, data_dir: str, stored_model: str | None = None
) -> DataFrame:
    """Predict the probability that each currently vacant site is occupied by the next snapshot."""
    tables = open_sources(spark, data_dir).tables(INVENTORY, REGISTRY, RIVALS, PROJECTS)
    return uptake_examples(*tables.values()).forecast(stored_model)


def line_churn_score(
    spark: SparkSession, data_dir: str, model_folder: str | None = None
) -> DataFrame:
    """Return the churn probability and actual outcome for each line active in the previous load."""
    tables = open_sources(spark, data_dir).tables(INVENTORY, SUBSCRIPTIONS, RIVALS)
    return churn_examples(*tables.values()).backtest(
        model_folder or new_work_path(spark, "churn-model")
    )


def line_churn_forecast(
    spark: SparkSession, data_dir: str, stored_model: str | None = None
) -> DataFrame:
    """Predict the probability that each currently active line churns by the next monthly load."""
    tables = open_sources(spark, data_dir).tables(INVENTORY, SUBSCRIPTIONS, RIVALS)
    return churn_examples(*tables.values()).forecast(stored_model)


def holdings_clusters(
    spark: SparkSession,
    data_dir: str,
    process_date: date = REPORT_DATE,
    model_folder: str | None = None,
) -> DataFrame:
    """Cluster customers into five buying profiles, with each customer's distance to its centroid."""
    holdings = open_sources(spark, data_dir).current_rows(HOLDINGS, process_date)
    return cluster_holdings(
        holdings, model_folder or new_work_path(spark, "buying-profiles")
    )
