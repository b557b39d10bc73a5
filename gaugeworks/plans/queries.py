"""Predefined runs of the warehouse jobs on a dataset folder, each paired with equivalent SQL.

Each run writes to its own sandbox warehouse in scratch space and returns the resulting data.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gaugeworks import sql
from gaugeworks.dataset import Dataset
from gaugeworks.functions.times import utc_now
from gaugeworks.operators.frames import get_distinct_dates
from gaugeworks.operators.metrics import daily_metrics
from gaugeworks.operators.quality import valid_rows
from gaugeworks.plans import repairs
from gaugeworks.plans.gold import publish_to_database
from gaugeworks.plans.pipeline import Pipeline
from gaugeworks.plans.withdrawal import roll_back_date
from gaugeworks.schema import (
    DAILY_METRIC_COLUMNS,
    DEVICE_COLUMNS,
    READING_COLUMNS,
    READING_KEY,
)
from gaugeworks.sources.devices import DataFrameDeviceSource
from gaugeworks.storage.warehouse import Warehouse


def create_layers(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Create the warehouse, seed it from the dataset, rerun the setup, and return each table's row count."""
    dataset = Dataset(spark, dataset_dir)
    warehouse = (
        Warehouse.sandbox(spark)
        .create()
        .adopt(dataset.bronze, dataset.silver, dataset.master, dataset.run_log)
    )
    return warehouse.create().row_counts()


CREATE_LAYERS_SQL = """
    SELECT 'bronze' AS layer, 'device_telemetry' AS table_name, count(*) AS row_count FROM bronze_readings
    UNION ALL SELECT 'bronze', 'master_devices', 0
    UNION ALL SELECT 'silver', 'device_telemetry', count(*) FROM silver_readings
    UNION ALL SELECT 'silver', 'master_devices', count(*) FROM device_master
    UNION ALL SELECT 'gold', 'daily_device_metrics', 0
    UNION ALL SELECT 'observability', 'run_log', count(*) FROM run_log"""


def rebuild_from_bronze(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Rebuild silver and gold from bronze as if the dates were loaded sequentially, and return gold."""
    dataset = Dataset(spark, dataset_dir)
    warehouse = Warehouse.sandbox(spark).adopt(master=dataset.master)
    Pipeline(warehouse).rebuild(dataset.bronze)
    return warehouse.gold.read().select(*DAILY_METRIC_COLUMNS)


REBUILD_FROM_BRONZE_SQL = sql.daily_metrics(sql.deduplicate_per_date(sql.valid()))


def master_upsert(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Upsert all exports into the device master and return the updated table."""
    dataset = Dataset(spark, dataset_dir)
    warehouse = Warehouse.sandbox(spark).adopt(master=dataset.master)
    Pipeline(warehouse).load_master(
        DataFrameDeviceSource(dataset.exports), get_distinct_dates(dataset.exports)[-1:]
    )
    return warehouse.master.read().select(*DEVICE_COLUMNS, "logical_date")


MASTER_UPSERT_SQL = sql.upsert(
    "device_master",
    sql.NORMALIZED_EXPORTS,
    "device_id",
    "device_id, device_type, location, owner_id, active, logical_date",
)


def dq_split(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Split the bronze rows into the valid and quarantine tables, and return the verdicts from both."""
    dataset = Dataset(spark, dataset_dir)
    warehouse = Warehouse.sandbox(spark).adopt(master=dataset.master)
    repairs.split_valid_and_quarantine(Pipeline(warehouse), dataset.bronze)
    combined_df = (
        warehouse.table(repairs.VALID_READINGS)
        .read()
        .unionByName(warehouse.table(repairs.QUARANTINE).read())
    )
    return combined_df.select("row_id", "logical_date", "device_id", "verdict")


DQ_SPLIT_SQL = (
    f"SELECT row_id, logical_date, device_id, verdict FROM {sql.with_verdict()}"
)


def silver_upsert(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Validate the bronze dates, upsert their readings into the existing silver table, and return it."""
    dataset = Dataset(spark, dataset_dir)
    warehouse = Warehouse.sandbox(spark).adopt(
        silver=dataset.silver, master=dataset.master
    )
    Pipeline(warehouse).load_silver(dataset.bronze)
    return warehouse.silver.read().select(*READING_COLUMNS, "batch_id")


SILVER_UPSERT_SQL = sql.upsert(
    "silver_readings", sql.valid(), sql.KEY, f"{sql.READING}, batch_id"
)


def promote_filtered(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Upsert bronze readings with positive values into the existing silver table, and return it."""
    dataset = Dataset(spark, dataset_dir)
    warehouse = Warehouse.sandbox(spark).adopt(silver=dataset.silver)
    repairs.promote_positive_readings(warehouse, dataset.bronze, utc_now())
    return warehouse.silver.read().select(*READING_COLUMNS)


PROMOTE_FILTERED_SQL = f"""
    WITH taken AS (
        SELECT {sql.KEY}, last(metric_value ORDER BY logical_date, row_id) AS new_value, min(logical_date) AS first_date
        FROM bronze_readings
        WHERE metric_value > 0 AND device_id IS NOT NULL AND event_timestamp IS NOT NULL AND metric_name IS NOT NULL
        GROUP BY ALL)
    SELECT {sql.KEY}, coalesce(new_value, metric_value) AS metric_value,
           coalesce(logical_date, first_date) AS logical_date
    FROM silver_readings FULL JOIN taken USING ({sql.KEY})"""


def orphan_recovery(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Recover readings that were rejected only because their device was not yet in the device master."""
    dataset = Dataset(spark, dataset_dir)
    warehouse = Warehouse.sandbox(spark)
    recovered_df = repairs.recover_orphans(
        warehouse, dataset.bronze, dataset.master, dataset.exports, utc_now()
    )
    listed_on_df = recovered_df.select(*READING_KEY, "listed_on")
    return (
        warehouse.silver.read()
        .join(listed_on_df, list(READING_KEY))
        .select(*READING_COLUMNS, "listed_on")
    )


ORPHAN_RECOVERY_SQL = f"""
    WITH orphans AS (FROM {sql.with_verdict()} WHERE verdict = 'orphan'),
    listed AS (SELECT device_id AS listed_id, min(logical_date) AS listed_on FROM device_snapshots GROUP BY ALL)
    SELECT {sql.READING}, listed_on
    FROM {sql.latest_per_key("orphans", sql.KEY)} JOIN listed ON listed_id = {sql.TRIMMED_ID}"""


def withdraw_delivery(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Load all bronze dates into the existing silver table, roll back the median date, and return the changes."""
    dataset = Dataset(spark, dataset_dir)
    pipeline = Pipeline(
        Warehouse.sandbox(spark).adopt(dataset.bronze, dataset.silver, dataset.master)
    )
    pipeline.refresh_gold(get_distinct_dates(dataset.silver))
    pipeline.rebuild()
    dates = get_distinct_dates(valid_rows(dataset.bronze, dataset.master)) or [
        date(1970, 1, 1)
    ]
    return roll_back_date(
        pipeline, dates[(len(dates) - 1) // 2], adopted=dataset.silver
    )


WITHDRAW_DELIVERY_SQL = f"""
    WITH valid AS {sql.valid()},
    middle AS (SELECT quantile_disc(DISTINCT logical_date, 0.5) AS day FROM valid),
    earlier AS (FROM valid WHERE logical_date < (FROM middle)),
    remaining AS ({sql.upsert("silver_readings", "earlier", sql.KEY, sql.READING)})
    SELECT {sql.KEY}, if(remaining.logical_date IS NULL, 'removed', 'restored') AS action,
           newest.metric_value AS withdrawn_value, remaining.metric_value, remaining.logical_date
    FROM {sql.latest_per_key("valid", sql.KEY)} newest LEFT JOIN remaining USING ({sql.KEY})
    WHERE newest.logical_date = (FROM middle)"""


def gold_refresh(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Refresh gold for every silver date, refresh the latest date again, and return gold."""
    dataset = Dataset(spark, dataset_dir)
    pipeline = Pipeline(
        Warehouse.sandbox(spark).adopt(silver=dataset.silver, master=dataset.master)
    )
    dates = get_distinct_dates(dataset.silver)
    pipeline.refresh_gold(dates)
    pipeline.refresh_gold(dates[-1:])
    return pipeline.warehouse.gold.read().select(*DAILY_METRIC_COLUMNS)


GOLD_REFRESH_SQL = sql.daily_metrics()


def partition_row_count(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Refresh gold for every silver date and return the gold row count logged for each."""
    dataset = Dataset(spark, dataset_dir)
    warehouse = Warehouse.sandbox(spark).adopt(master=dataset.master)
    Pipeline(warehouse).refresh_gold(get_distinct_dates(dataset.silver), dataset.silver)
    return warehouse.run_log.read().selectExpr(
        "logical_date AS report_date", "rows_processed AS row_count"
    )


PARTITION_ROW_COUNT_SQL = f"SELECT report_date, count(*) AS row_count FROM ({sql.daily_metrics()}) GROUP BY ALL"


PUBLISH_GOLD_TO_DATABASE_SQL = sql.daily_metrics()
