"""Predefined queries that apply one warehouse transformation to a dataset folder, each with its SQL equivalent."""

from pyspark.sql import DataFrame, SparkSession

from gaugeworks import sql
from gaugeworks.dataset import Dataset
from gaugeworks.operators import devices, quality
from gaugeworks.operators.merge import keep_last
from gaugeworks.operators.metrics import daily_metrics
from gaugeworks.schema import READING_COLUMNS, READING_KEY


def flag_null_critical(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each bronze row has a blank key field."""
    return quality.flag_blanks(Dataset(spark, folder).bronze).select(
        "row_id", "logical_date", "is_blank"
    )


FLAG_NULL_CRITICAL_SQL = (
    f"SELECT row_id, logical_date, {sql.BLANK_KEY} AS is_blank FROM bronze_readings"
)


def dq_null_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each daily batch's blank key ratio is within the threshold for loading to silver."""
    return quality.evaluate_gate_by_date(Dataset(spark, folder).bronze)


DQ_NULL_GATE_SQL = f"""
    SELECT logical_date, count(*) AS total_rows, count(*) FILTER ({sql.BLANK_KEY}) AS blank_rows,
           blank_rows / total_rows AS blank_ratio, 20 * blank_rows <= total_rows AS passed
    FROM bronze_readings GROUP BY logical_date"""


def semi_known_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Return bronze rows whose trimmed device ID exists in the device master."""
    dataset = Dataset(spark, folder)
    return devices.filter_known_devices(
        dataset.bronze.select("row_id", *READING_COLUMNS), dataset.master
    )


SEMI_KNOWN_DEVICES_SQL = (
    f"SELECT row_id, {sql.READING} FROM bronze_readings WHERE NOT {sql.orphan()}"
)


def anti_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Return bronze rows whose trimmed device ID is missing from the device master."""
    dataset = Dataset(spark, folder)
    return devices.filter_unknown_devices(
        dataset.bronze.select("row_id", *READING_COLUMNS), dataset.master
    )


ANTI_ORPHANS_SQL = (
    f"SELECT row_id, {sql.READING} FROM bronze_readings WHERE {sql.orphan()}"
)


def project_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Project valid bronze rows, including duplicates, to the silver columns."""
    dataset = Dataset(spark, folder)
    return quality.valid_rows(dataset.bronze, dataset.master).select(
        *READING_COLUMNS, "batch_id"
    )


PROJECT_SILVER_SQL = f"SELECT {sql.READING}, batch_id FROM {sql.valid()}"


def dedup_last_wins(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest bronze row for each non-blank reading key, even if its value is null."""
    non_blank_df = quality.drop_blank_rows(Dataset(spark, folder).bronze)
    return keep_last(non_blank_df.select(*READING_COLUMNS, "row_id"), READING_KEY)


DEDUP_LAST_WINS_SQL = f"""
    SELECT {sql.READING}, row_id FROM {sql.latest_per_key("bronze_readings", sql.KEY)} WHERE NOT {sql.BLANK_KEY}"""


def normalize_master(spark: SparkSession, folder: str) -> DataFrame:
    """Return export rows that have a device ID, cast to the device master's column types."""
    return devices.get_listed_devices(Dataset(spark, folder).exports)


NORMALIZE_MASTER_SQL = f"FROM {sql.NORMALIZED_EXPORTS}"


def enrich_with_master(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich silver readings with the device's current type and location for drill-down analysis."""
    dataset = Dataset(spark, folder)
    return devices.with_device_attributes(
        dataset.silver.select(*READING_COLUMNS), dataset.master
    )


ENRICH_WITH_MASTER_SQL = f"""
    SELECT {sql.KEY}, metric_value, r.logical_date, device_type, location
    FROM silver_readings r LEFT JOIN device_master USING (device_id)"""


def gold_daily_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily statistics over all silver readings without writing them."""
    dataset = Dataset(spark, folder)
    return daily_metrics(dataset.silver, dataset.master)


GOLD_DAILY_METRICS_SQL = sql.daily_metrics()
