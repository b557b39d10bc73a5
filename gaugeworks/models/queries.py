"""Predefined queries that run the models on a dataset folder."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import mode

from gaugeworks.dataset import Dataset
from gaugeworks.models import anomalies, clusters, device_types, durations, forecast
from gaugeworks.operators.frames import get_latest_date
from gaugeworks.storage.scratch import materialize

logger = logging.getLogger(__name__)


def device_type_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the type of every reporting device and log the accuracy on held-out devices."""
    dataset = Dataset(spark, folder)
    predictions = materialize(
        device_types.predict_types(dataset.bronze, dataset.master)
    )
    logger.info(
        "accuracy on held-out devices: %s", device_types.held_out_accuracy(predictions)
    )
    return predictions


def device_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group devices into four clusters by reporting behaviour."""
    return clusters.cluster_devices(Dataset(spark, folder).silver)


def next_day_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each sensor's mean on the latest date from earlier dates."""
    readings = Dataset(spark, folder).silver
    return forecast.forecast_day(readings, get_latest_date(readings))


def task_duration_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict task durations from row counts for the last week of the run log."""
    return durations.backtest(Dataset(spark, folder).run_log)


def device_day_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score and rank every device day by how anomalous its metrics are for its device type."""
    dataset = Dataset(spark, folder)
    return anomalies.score_device_days(dataset.silver, dataset.master)


def machine_day_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score and rank daily anomalies for large machines, which report many metrics and their own device type."""
    readings = Dataset(spark, folder).table("machine_readings")
    machine_types = readings.groupBy("device_id").agg(
        mode("device_type", deterministic=True).alias("device_type")
    )
    return anomalies.score_device_days(readings.drop("device_type"), machine_types)
