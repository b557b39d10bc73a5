"""Constants shared by all jobs: keys, column lists, step names and statuses."""

VALUE_TYPE = "decimal(28,10)"

# A reading is a single measurement, identified by device, event timestamp and metric.
READING_KEY = ("device_id", "event_timestamp", "metric_name")
READING_COLUMNS = (*READING_KEY, "metric_value", "logical_date")

# A series, or sensor, consists of all readings for one device and metric.
SERIES_KEY = ("device_id", "metric_name")

DEVICE_ATTRIBUTES = ("device_type", "location", "owner_id", "active")
DEVICE_COLUMNS = ("device_id", *DEVICE_ATTRIBUTES)

DAILY_METRIC_COLUMNS = (
    *SERIES_KEY,
    "report_date",
    "avg_value",
    "max_value",
    "min_value",
    "reading_count",
    "device_type",
    "location",
)

# Standard source columns of a telemetry file, and lineage columns added to each record at ingestion.
DELIVERED_COLUMNS = (*READING_KEY, "metric_value", "raw_payload")
LINEAGE_COLUMNS = ("source_file", "ingested_at", "logical_date", "batch_id")

# Step names of a daily load, as recorded in the run log.
EXTRACT = "extract_s3"
LOAD_MASTER = "load_master_data"
LOAD_BRONZE = "load_bronze"
VALIDATE = "validate_dq"
LOAD_SILVER = "load_silver"
REFRESH_GOLD = "refresh_gold"
STEPS = (EXTRACT, LOAD_MASTER, LOAD_BRONZE, VALIDATE, LOAD_SILVER, REFRESH_GOLD)

SUCCESS = "SUCCESS"
FAILED = "FAILED"
