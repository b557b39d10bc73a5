"""Inspect a landing folder archived as a table of `object_key`, `line_no` and `line_text`."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gaugeworks.sources.csv_records import map_fields_by_header, split_fields
from gaugeworks.sources.inventory import DEFAULT_PREFIX, is_input_file, with_folder_date
from gaugeworks.storage.scratch import materialize


def list_archived_files(lines: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Return the object key and logical date of every file in a date folder."""
    return with_folder_date(lines.select("object_key").distinct(), prefix)


def parse_archived_records(
    lines: DataFrame, column_names: Iterable[str], prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Parse the archived input files into records, with `column_names` as fields of the `text` struct."""
    header_lines = with_folder_date(
        lines.filter((col("line_no") == 1) & is_input_file()), prefix
    )
    header = split_fields(col("line_text")).alias("header")
    # Materialize the headers so Spark knows they are small enough to broadcast and avoids shuffling the lines.
    headers = materialize(header_lines.select("object_key", "logical_date", header))
    records = lines.filter(
        (col("line_no") > 1) & (col("line_text") != "")
    ).withColumnRenamed("line_text", "line")
    parsed_records = map_fields_by_header(
        records, headers, ["object_key"], column_names
    )
    return parsed_records.select("object_key", "logical_date", "line_no", "text")
