"""Cluster devices by reporting behaviour to separate high-volume, intermittent, faulty and late devices."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    log,
    stddev_pop,
    struct,
)

from gaugeworks.functions.text import trimmed
from gaugeworks.functions.times import arrival_lag_days
from gaugeworks.storage.scratch import materialize

FEATURES = ("log_readings", "active_days", "null_share", "late_share")


def build_reporting_features(readings: DataFrame) -> DataFrame:
    """Compute the four reporting features for each trimmed device id."""
    return readings.groupBy(trimmed("device_id").alias("device_id")).agg(
        log(count("*")).alias("log_readings"),
        count_distinct("logical_date").alias("active_days"),
        (count_if(isnull("metric_value")) / count("*")).alias("null_share"),
        (count_if(arrival_lag_days() > 0) / count("*")).alias("late_share"),
    )


def _standardise_features(device_features: DataFrame) -> Column:
    """Return a vector of the features scaled to zero mean and unit variance. Constant features become 0."""
    stats = device_features.agg(
        *(
            struct(avg(name), stddev_pop(name), F.min(name) < F.max(name))
            for name in FEATURES
        )
    )
    scaled = [
        (col(name) - mean) / stddev if has_variance else lit(0.0)
        for name, (mean, stddev, has_variance) in zip(
            FEATURES, stats.first(), strict=True
        )
    ]
    return array_to_vector(array(*scaled))


def cluster_devices(
    readings: DataFrame, clusters: int = 4, starts: int = 8
) -> DataFrame:
    """Run k-means and return each device's features and `cluster_id`.

    A few extreme outliers can trap k-means in a poor local optimum, so the best of `starts` runs is kept.
    """
    device_features = materialize(build_reporting_features(readings))
    if device_features.isEmpty():
        return device_features.withColumn("cluster_id", lit(None).cast("int"))
    train_df = device_features.withColumn(
        "features", _standardise_features(device_features)
    )

    @inheritable_thread_target(readings.sparkSession)
    def fit(seed: int) -> KMeansModel:
        # The block solver fails on fewer distinct points than clusters. Each initialisation step finds another centre.
        kmeans = KMeans(
            k=clusters, seed=seed, solver="row", initSteps=clusters - 1, tol=0.01
        )
        return kmeans.setPredictionCol("cluster_id").fit(train_df)

    with ThreadPoolExecutor(starts) as pool:
        best_model = min(
            pool.map(fit, range(starts)), key=lambda model: model.summary.trainingCost
        )
    return best_model.transform(train_df).drop("features")
