"""Identify the input files for each date and detect dates with no input.

These rules operate on object keys (paths relative to the landing folder's root), so they apply to
both a live folder listing and an archive.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    regexp_extract,
    sequence,
    some,
    when,
)

from gaugeworks.functions.times import validate_date_range

DEFAULT_PREFIX = "telemetry"


def with_folder_date(files: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Filter to keys under `<prefix>/<valid date>/`, and add that date as `logical_date`."""
    folder_date = regexp_extract(
        "object_key", rf"\A\Q{prefix}\E/(?!0000)(\d{{4}}-\d\d-\d\d)/", 1
    )
    return files.withColumn("logical_date", folder_date.try_cast("date")).filter(
        col("logical_date").isNotNull()
    )


def is_input_file() -> Column:
    """Check whether the object key ends in lowercase `.csv`, which excludes `.csv.tmp` uploads from loads."""
    return col("object_key").endswith(".csv")


def manifest(files: DataFrame) -> DataFrame:
    """Filter `files` to input files, and add the input file count for each logical date."""
    input_files = files.filter(is_input_file())
    file_counts = input_files.groupBy("logical_date").agg(
        count("*").alias("files_in_date")
    )
    return input_files.join(broadcast(file_counts), "logical_date").select(
        *files.columns, "files_in_date"
    )


def find_dates_without_input(
    files: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return the dates from `start` to `end` with no input file, and the count of other files in their folders.

    Other files usually indicate a misnamed upload. The range defaults to the first and last dates with input.
    """
    if start and end:
        validate_date_range(start, end)
    folder_stats = files.groupBy("logical_date").agg(
        some(is_input_file()).alias("has_input"),
        count_if(~is_input_file()).alias("other_files"),
    )
    input_date = when(col("has_input"), col("logical_date"))
    first_date = coalesce(lit(start), F.min(input_date))
    last_date = coalesce(lit(end), F.max(input_date))
    date_spine = folder_stats.agg(
        when(first_date <= last_date, sequence(first_date, last_date)).alias("dates")
    )
    return (
        date_spine.select(explode("dates").alias("logical_date"))
        .join(folder_stats, "logical_date", "left")
        .filter(~col("has_input").eqNullSafe(True))
        .select("logical_date", "other_files")
        .fillna(0)
    )
