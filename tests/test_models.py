"""Tests for held-out model performance, data leakage and behaviour on small training sets."""

import json
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from fibrescout.models import buying_profiles
from fibrescout.models.buying_profiles import cluster_holdings
from fibrescout.models.classifier import Classifier
from fibrescout.models.next_load import churn_examples, uptake_examples
from fibrescout.models.queries import (
    holdings_clusters,
    line_churn_forecast,
    line_churn_score,
    segment_imputation,
    site_uptake_forecast,
    site_uptake_score,
)
from fibrescout.models.size_class import impute_size_classes
from fibrescout.plans.companies import get_max_holdings
from fibrescout.sources.definitions import (
    HOLDINGS,
    INVENTORY,
    PROJECTS,
    REGISTRY,
    RIVALS,
    SEGMENTS,
    SUBSCRIPTIONS,
)
from fibrescout.sources.tables import TableSources
from fibrescout.sql_definitions import get_query_sql
from fibrescout.vocabulary import REPORT_DATE
from tests.messy_tables import generate_messy_tables
from tests.support import (
    assert_matches_sql,
    collect_multiset,
    data_dir,
    create_source_df,
    write_tables,
)


def read_report(model_dir) -> dict:
    return json.loads((model_dir / "report.json").read_text())


@pytest.mark.parametrize(
    ("query", "least_area"), [(site_uptake_score, 0.65), (line_churn_score, 0.65)]
)
def test_scores_meet_minimum_roc_auc(spark, tmp_path, query, least_area):
    scored_pdf = query(spark, data_dir("sf0.1"), str(tmp_path)).toPandas()
    positives = (scored_pdf.label == 1).sum()
    negatives = (scored_pdf.label == 0).sum()
    auc = (
        scored_pdf.score.rank()[scored_pdf.label == 1].mean() - (positives + 1) / 2
    ) / negatives
    assert scored_pdf.score.between(0, 1).all()
    assert auc >= least_area
    assert read_report(tmp_path)["area_under_roc"] == pytest.approx(auc)


def corrupt_loads_after(df, cutoff: date):
    """Set every column except ``load_date`` to null in rows loaded after ``cutoff``."""
    within_cutoff = F.col("load_date") <= cutoff
    return df.withColumns(
        {
            name: F.when(within_cutoff, df[name])
            for name in df.columns
            if name != "load_date"
        }
    )


def test_uptake_labels_match_sql_and_scores_ignore_future_loads(
    spark, messy_dir, tmp_path
):
    scored_df = site_uptake_score(spark, messy_dir)
    assert_matches_sql(
        scored_df.drop("score"), get_query_sql("site_uptake_labels"), messy_dir
    )

    tables = TableSources(spark, messy_dir)
    cutoff = date(2024, 6, 10)
    inventory_df, competitors_df = (
        corrupt_loads_after(tables.table(source), cutoff)
        for source in (INVENTORY, RIVALS)
    )
    rescored_df = uptake_examples(
        inventory_df, tables.table(REGISTRY), competitors_df, tables.table(PROJECTS)
    ).backtest(str(tmp_path))
    assert collect_multiset(rescored_df.drop("label")) == collect_multiset(
        scored_df.drop("label")
    )
    assert read_report(tmp_path)["area_under_roc"] is None


def test_churn_labels_match_sql_and_scores_ignore_future_loads(
    spark, messy_dir, tmp_path
):
    scored_df = line_churn_score(spark, messy_dir)
    assert_matches_sql(
        scored_df.drop("score"), get_query_sql("line_churn_labels"), messy_dir
    )

    tables = (
        TableSources(spark, messy_dir).tables(INVENTORY, SUBSCRIPTIONS, RIVALS).values()
    )
    rescored_df = churn_examples(
        *(corrupt_loads_after(df, date(2024, 5, 31)) for df in tables)
    ).backtest(str(tmp_path))
    assert collect_multiset(rescored_df.drop("label")) == collect_multiset(
        scored_df.drop("label")
    )


@pytest.mark.parametrize(
    ("backtest", "forecast", "cutoff", "from_stored_model"),
    [
        (site_uptake_score, site_uptake_forecast, date(2024, 6, 10), True),
        (line_churn_score, line_churn_forecast, date(2024, 5, 31), False),
    ],
)
def test_forecast_as_of_previous_load_matches_backtest(
    spark, messy_dir, tmp_path, backtest, forecast, cutoff, from_stored_model
):
    tables_at_cutoff = {
        source: [row for row in rows if row.get("load_date", cutoff) <= cutoff]
        for source, rows in generate_messy_tables(seed=1).items()
    }
    model_dir = f"{tmp_path}/model"
    expected_df = backtest(spark, messy_dir, model_dir).drop("label")
    forecast_df = forecast(
        spark,
        write_tables(tmp_path, tables_at_cutoff),
        model_dir if from_stored_model else None,
    )
    assert collect_multiset(forecast_df) == collect_multiset(expected_df)


def test_size_classifier_beats_majority_class_baseline_on_test_split(spark, tmp_path):
    predictions_df = segment_imputation(
        spark, data_dir("sf0.1"), model_folder=str(tmp_path)
    )
    test_rows = predictions_df.where("split = 'test'").collect()
    accuracy = np.mean([row.predicted == row.label for row in test_rows])
    assert (
        accuracy
        >= max(Counter(row.label for row in test_rows).values()) / len(test_rows) + 0.12
    )
    assert read_report(tmp_path)["test_accuracy"] == pytest.approx(accuracy)


def test_size_classifier_is_fitted_on_training_split_only(spark, tmp_path):
    holdings_df = create_source_df(
        spark,
        HOLDINGS,
        "rut_cliente pq_voz",
        ("11", 1),
        ("21", 90),
        ("51", 90),
        ("31", 1),
        (None, 1),
    )
    labels = [
        ("0000000011", "MICRO"),
        ("0000000021", "GRANDE"),
        ("0000000051", "MEDIANA"),
        ("0000000031", "Micro"),
    ]
    segments_df = create_source_df(spark, SEGMENTS, "rut10 segmento_propuesto", *labels)
    assert set(
        collect_multiset(impute_size_classes(segments_df, holdings_df, str(tmp_path)))
    ) == {
        ("0000000011", "MICRO", "train", "MICRO"),
        ("0000000021", "GRANDE", "train", "GRANDE"),
        ("0000000051", "MEDIANA", "test", "GRANDE"),
        ("0000000031", None, "unlabelled", "MICRO"),
    }


@pytest.mark.parametrize(
    "label", ["int(id > 5)", "1"], ids=["two classes", "one class"]
)
def test_classifier_scores_are_unchanged_after_save_and_load(spark, tmp_path, label):
    train_df = spark.range(10).selectExpr("id", f"{label} AS label")
    fitted_model = Classifier.fit(train_df, ["id"])
    fitted_model.save(spark, str(tmp_path), {})
    loaded_model = Classifier.load(spark, str(tmp_path))
    assert collect_multiset(loaded_model.score(train_df, 1)) == collect_multiset(
        fitted_model.score(train_df, 1)
    )
    assert loaded_model.predict(train_df).where("predicted = label").count() == 10


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_buying_profiles_have_low_within_cluster_variance(spark, tmp_path, scale):
    model_dir = f"{tmp_path}/profiles"
    clustered_pdf = (
        holdings_clusters(spark, data_dir(scale), model_folder=model_dir)
        .orderBy("rut")
        .toPandas()
    )
    holdings_df = TableSources(spark, data_dir(scale)).current_rows(
        HOLDINGS, REPORT_DATE
    )
    points = np.log1p(
        get_max_holdings(holdings_df)
        .orderBy("rut")
        .drop("rut")
        .toPandas()
        .to_numpy(float)
    )
    centroids = np.array(
        [
            points[clustered_pdf.cluster_id == cluster].mean(axis=0)
            for cluster in range(5)
        ]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)

    assert clustered_pdf.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(points)), clustered_pdf.cluster_id]
    )
    assert (distances.argmin(axis=1) == clustered_pdf.cluster_id).mean() >= 0.99
    assert (clustered_pdf.distance**2).sum() <= 0.46 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    profiles_pdf = spark.read.parquet(model_dir).orderBy("cluster_id").toPandas()
    assert profiles_pdf.filter(like="mean_").to_numpy() == pytest.approx(centroids)
    assert list(profiles_pdf.companies) == list(np.bincount(clustered_pdf.cluster_id))


def test_each_distinct_point_gets_own_cluster_when_fewer_points_than_clusters(
    spark, tmp_path
):
    holdings_df = create_source_df(
        spark,
        HOLDINGS,
        "rut_cliente pq_tv",
        ("1", None),
        ("2", -1),
        ("3", 4),
        ("3", 4),
        ("03", 2),
    )
    rows = (
        cluster_holdings(holdings_df, f"{tmp_path}/profiles").orderBy("rut").collect()
    )
    assert [row.distance for row in rows] == [0, 0, 0]
    assert [row.cluster_id for row in rows] in ([0, 0, 1], [1, 1, 0])


def test_empty_clusters_are_reseeded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        buying_profiles, "_assign", lambda df, *_: df.withColumn("cluster_id", F.lit(0))
    )
    holdings_df = create_source_df(
        spark,
        HOLDINGS,
        "rut_cliente pq_tv",
        ("1", 1),
        ("2", 1),
        ("3", 2),
        ("4", 50),
        ("5", 9000),
    )
    rows = (
        cluster_holdings(holdings_df, f"{tmp_path}/profiles", clusters=3)
        .orderBy("rut")
        .collect()
    )
    assert [row.cluster_id for row in rows] == [0, 0, 0, 2, 1]
