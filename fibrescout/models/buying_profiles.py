"""Cluster customers by product holdings with k-means."""

from collections.abc import Mapping, Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fibrescout import storage
from fibrescout.models.classifier import feature_vector
from fibrescout.plans.companies import get_max_holdings
from fibrescout.session import run_concurrently
from fibrescout.vocabulary import PRODUCT_COLUMNS

_FEATURE_COLUMNS = list(PRODUCT_COLUMNS)


def cluster_holdings(
    holdings: DataFrame,
    profile_folder: str,
    clusters: int = 5,
    seeds: Sequence[int] = (1, 2, 3),
) -> DataFrame:
    """Return each customer's ``cluster_id`` and ``distance`` to that cluster's centroid.

    The features are ln(1 + count) for each product. The centroid and size of each cluster are written
    to ``profile_folder``, which must not already exist.
    """
    log_counts = {product: F.log1p(product) for product in _FEATURE_COLUMNS}
    companies = storage.materialize(
        get_max_holdings(holdings).withColumns(log_counts), "points"
    )
    assigned = _assign(companies, clusters, seeds)
    while True:
        # Safe to collect: one row per cluster.
        profiles = _summarize_clusters(assigned).toArrow()
        by_cluster = {
            profile["cluster_id"]: profile for profile in profiles.to_pylist()
        }
        assigned = assigned.withColumn("distance", _distance_to_centroid(by_cluster))
        empty_clusters = set(range(clusters)) - by_cluster.keys()
        splittable_clusters = [
            cluster_id for cluster_id, profile in by_cluster.items() if profile["mixed"]
        ]
        if not empty_clusters or not splittable_clusters:
            break
        assigned = _split_off_outlier(
            assigned, splittable_clusters, min(empty_clusters)
        )
    holdings.sparkSession.createDataFrame(profiles).drop("mixed").write.parquet(
        profile_folder
    )
    return assigned.select("rut", "cluster_id", "distance")


def _assign(companies: DataFrame, clusters: int, seeds: Sequence[int]) -> DataFrame:
    """Assign clusters using the lowest-cost model across seeds. Points are deduplicated and weighted by count."""
    points = storage.materialize(
        companies.groupBy(*_FEATURE_COLUMNS)
        .count()
        .sortWithinPartitions(*_FEATURE_COLUMNS),
        "points",
    )
    if points.count() <= clusters:
        # Too few distinct points for k-means; splitting off outliers later gives each its own cluster.
        return companies.withColumn("cluster_id", F.lit(0))
    train_df = points.select(
        feature_vector(_FEATURE_COLUMNS).alias("features"), "count"
    )

    def fit(seed: int) -> KMeansModel:
        # One initialization step per cluster finds enough centroids even when a few outliers dominate the distances.
        kmeans = KMeans(
            k=clusters,
            seed=seed,
            initSteps=clusters,
            maxIter=100,
            tol=1e-3,
            weightCol="count",
        )
        return kmeans.setPredictionCol("cluster_id").fit(train_df)

    best = min(
        run_concurrently(companies.sparkSession, fit, seeds),
        key=lambda model: model.summary.trainingCost,
    )
    return best.transform(
        companies.withColumn("features", feature_vector(_FEATURE_COLUMNS))
    ).drop("features")


def _summarize_clusters(assigned: DataFrame) -> DataFrame:
    """Return each cluster's size and centroid, with ``mixed`` set if it has more than one distinct point."""
    return assigned.groupBy("cluster_id").agg(
        F.count("*").alias("companies"),
        *(F.avg(feature).alias(f"mean_{feature}") for feature in _FEATURE_COLUMNS),
        F.expr(
            " OR ".join(
                f"min({feature}) < max({feature})" for feature in _FEATURE_COLUMNS
            )
        ).alias("mixed"),
    )


def _distance_to_centroid(profiles: Mapping[int, Mapping]) -> Column:
    distance = F.lit(None).cast("double")
    for cluster_id, profile in profiles.items():
        squared_distance = sum(
            (F.col(feature) - profile[f"mean_{feature}"]) ** 2
            for feature in _FEATURE_COLUMNS
        )
        distance = F.when(
            F.col("cluster_id") == cluster_id, F.sqrt(squared_distance)
        ).otherwise(distance)
    return distance


def _split_off_outlier(
    assigned: DataFrame, splittable_clusters: Sequence[int], cluster_id: int
) -> DataFrame:
    """Fill a cluster left empty by k-means with the point in ``splittable_clusters`` farthest from its centroid."""
    candidates = assigned.filter(F.col("cluster_id").isin(*splittable_clusters))
    outlier = (
        candidates.orderBy(F.desc("distance"), *_FEATURE_COLUMNS)
        .select(*_FEATURE_COLUMNS)
        .first()
    )
    is_outlier = F.array(*_FEATURE_COLUMNS) == F.lit(list(outlier))
    return assigned.withColumn(
        "cluster_id", F.when(is_outlier, cluster_id).otherwise(F.col("cluster_id"))
    )
