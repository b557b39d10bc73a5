"""Built-in queries over a dataset's archived landing folder, each with its reference SQL."""

from pyspark.sql import DataFrame, SparkSession

from gaugeworks import sql
from gaugeworks.dataset import Dataset
from gaugeworks.schema import DELIVERED_COLUMNS
from gaugeworks.sources.archive import list_archived_files, parse_archived_records
from gaugeworks.sources.conform import (
    PARSERS,
    find_malformed_fields,
    parse_typed_columns,
)
from gaugeworks.sources.inventory import find_dates_without_input


def missing_dates(spark: SparkSession, dataset_path: str) -> DataFrame:
    """Return the dates between the first and last delivery that have no usable input file."""
    return find_dates_without_input(
        list_archived_files(Dataset(spark, dataset_path).landing_lines)
    )


MISSING_DATES_SQL = f"""
    WITH inputs AS {sql.input_lines()},
    calendar AS (
        SELECT unnest(generate_series(min(logical_date), max(logical_date), INTERVAL 1 DAY))::DATE AS logical_date
        FROM inputs)
    SELECT logical_date, count(DISTINCT object_key) AS other_files
    FROM calendar ANTI JOIN inputs USING (logical_date) LEFT JOIN {sql.dated_lines()} USING (logical_date)
    GROUP BY logical_date"""


def malformed_values(spark: SparkSession, dataset_path: str) -> DataFrame:
    """Return every malformed field that would fail its date's load, so it can be corrected upstream."""
    return find_malformed_fields(
        parse_archived_records(Dataset(spark, dataset_path).landing_lines, PARSERS)
    )


MALFORMED_VALUES_SQL = f"""
    WITH records AS {sql.records()}
    SELECT object_key, line_no, 'event_timestamp' AS column_name, logical_date, time_text AS raw_text
    FROM records WHERE bad_time
    UNION ALL SELECT object_key, line_no, 'metric_value', logical_date, value_text FROM records WHERE bad_value"""


def cast_to_schema(spark: SparkSession, dataset_path: str) -> DataFrame:
    """Preview a load by casting every record to the bronze schema. Malformed fields become null."""
    records_df = parse_archived_records(
        Dataset(spark, dataset_path).landing_lines, DELIVERED_COLUMNS
    )
    return parse_typed_columns(records_df.select("object_key", "line_no", "text.*"))


CAST_TO_SCHEMA_SQL = f"""
    SELECT object_key, line_no, {sql.KEY}, metric_value, {sql.field("'raw_payload'")} AS raw_payload
    FROM {sql.records()}"""
