"""Predefined device queries over a dataset folder, each with its SQL equivalent."""

from pyspark.sql import DataFrame, SparkSession

from gaugeworks import sql
from gaugeworks.dataset import Dataset
from gaugeworks.fleet import history

_REPORTING_DEVICES_SQL = f"""(
    SELECT {sql.TRIMMED_ID} AS device_id, count(*) AS row_count,
           min(logical_date) AS first_date, max(logical_date) AS last_date
    FROM bronze_readings WHERE NOT {sql.blank("device_id")} GROUP BY 1)"""

_DAILY_STATES_SQL = sql.latest_per_key(
    sql.NORMALIZED_EXPORTS, "device_id, logical_date"
)


ORPHAN_DEVICES_SQL = f"""
    SELECT *, (
        SELECT min(m.device_id) FROM device_master m
        WHERE {sql.plain("m.device_id")} = {sql.plain("s.device_id")}) AS likely_id
    FROM {_REPORTING_DEVICES_SQL} s WHERE {sql.orphan()}"""


FLEET_STATUS_SQL = f"""
    SELECT device_id,
           CASE WHEN m.device_id IS NULL THEN 'unlisted'
                WHEN s.device_id IS NULL THEN 'never_reported'
                WHEN last_date < (SELECT max(logical_date) - 3 FROM bronze_readings) THEN 'silent'
                WHEN NOT active THEN 'inactive_reporting'
                ELSE 'reporting' END AS status,
           location, coalesce(row_count, 0) AS row_count, last_date
    FROM device_master m FULL JOIN {_REPORTING_DEVICES_SQL} s USING (device_id)"""


CLOCK_OFFSETS_SQL = f"""
    SELECT {sql.TRIMMED_ID} AS device_id, if(days > 0, 'ahead', 'behind') AS direction, count(*) AS row_count,
           min(days) AS min_offset_days, max(days) AS max_offset_days,
           min(logical_date) AS first_date, max(logical_date) AS last_date
    FROM (SELECT *, (event_timestamp::DATE - logical_date)::INTEGER AS days FROM bronze_readings)
    WHERE NOT {sql.blank("device_id")} AND days NOT BETWEEN -90 AND 0
    GROUP BY 1, 2"""


PAYLOAD_HEALTH_SQL = f"""
    WITH reports AS (
        SELECT {sql.TRIMMED_ID} AS device_id, logical_date, row_id, try_cast(raw_payload AS JSON) AS payload,
               CASE WHEN json_type(payload, '$.battery') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                    THEN (payload ->> '$.battery')::DOUBLE END AS battery,
               CASE WHEN json_type(payload, '$.radio.rssi') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                    THEN (payload ->> '$.radio.rssi')::DOUBLE END AS rssi,
               CASE WHEN json_type(payload, '$.fw') = 'VARCHAR' THEN payload ->> '$.fw' END AS fw
        FROM bronze_readings WHERE raw_payload IS NOT NULL AND NOT {sql.blank("device_id")})
    SELECT device_id, logical_date, count(*) AS payload_rows, min(battery) AS min_battery, avg(rssi) AS avg_rssi,
           last(fw ORDER BY row_id) FILTER (fw IS NOT NULL) AS firmware
    FROM reports GROUP BY ALL"""


def master_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each device's attribute history, reconstructed from the exports."""
    return history.attribute_history(Dataset(spark, folder).exports)


MASTER_CHANGE_HISTORY_SQL = f"""
    WITH changes AS (
        SELECT *, [device_type, location, owner_id, active::VARCHAR] AS state FROM {_DAILY_STATES_SQL}
        QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY device_id ORDER BY logical_date))
    SELECT device_id, logical_date AS valid_from,
           lead(logical_date) OVER (PARTITION BY device_id ORDER BY logical_date) AS valid_to,
           device_type, location, owner_id, active
    FROM changes"""


def master_snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Diff each export against the previous one, including removed devices."""
    return history.export_changes(Dataset(spark, folder).exports)


MASTER_SNAPSHOT_DIFF_SQL = f"""
    WITH steps AS (
        SELECT logical_date AS day, lag(logical_date) OVER (ORDER BY logical_date) AS day_before
        FROM (SELECT DISTINCT logical_date FROM device_snapshots) QUALIFY day_before IS NOT NULL),
    earlier AS (FROM {_DAILY_STATES_SQL} JOIN steps ON logical_date = day_before),
    later AS (FROM {_DAILY_STATES_SQL} JOIN steps ON logical_date = day)
    SELECT day AS logical_date, device_id,
           CASE WHEN a.row_id IS NULL THEN 'added' WHEN b.row_id IS NULL THEN 'removed'
                ELSE 'changed' END AS change_type,
           CASE WHEN change_type = 'changed' THEN concat_ws(',',
               CASE WHEN a.device_type IS DISTINCT FROM b.device_type THEN 'device_type' END,
               CASE WHEN a.location IS DISTINCT FROM b.location THEN 'location' END,
               CASE WHEN a.owner_id IS DISTINCT FROM b.owner_id THEN 'owner_id' END,
               CASE WHEN a.active <> b.active THEN 'active' END) END AS changed_columns
    FROM earlier a FULL JOIN later b USING (day, device_id)
    WHERE changed_columns IS DISTINCT FROM ''"""


def gold_as_of_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily metrics computed with the device master as of each date."""
    dataset = Dataset(spark, folder)
    return history.daily_metrics_as_of(dataset.bronze, dataset.master, dataset.exports)


GOLD_AS_OF_ATTRIBUTES_SQL = f"""
    WITH states AS (
        SELECT device_id, device_type, location, logical_date, row_id FROM {sql.NORMALIZED_EXPORTS}
        UNION ALL SELECT device_id, device_type, location, DATE '-infinity', 0 FROM device_master),
    known AS (
        FROM states JOIN (SELECT DISTINCT logical_date AS day FROM bronze_readings) ON logical_date <= day),
    masters AS {sql.latest_per_key("known", "device_id, day")},
    admitted AS (
        FROM {sql.with_verdict()} b WHERE verdict IN ('valid', 'orphan') AND (
            NOT EXISTS (FROM masters WHERE day = b.logical_date)
            OR EXISTS (FROM masters m WHERE day = b.logical_date AND m.device_id = {sql.trim("b.device_id")})))
    SELECT w.device_id, metric_name, w.logical_date AS report_date, {sql.STATS}, count(*) AS reading_count,
           device_type, location
    FROM {sql.deduplicate_per_date("admitted")} w LEFT JOIN masters m ON m.device_id = w.device_id AND day = w.logical_date
    GROUP BY ALL"""
