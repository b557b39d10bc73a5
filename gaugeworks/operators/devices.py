"""Normalization of device exports and lookups against the device master."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence

from gaugeworks.functions.parsing import parse_flag
from gaugeworks.functions.text import empty_as_null, trimmed
from gaugeworks.operators.merge import keep_last
from gaugeworks.schema import DEVICE_COLUMNS

# Salt buckets per device in streaming joins, to mitigate skew when the master is too large to broadcast.
STREAM_SALT_BUCKETS = 16


def cast_export_columns(exports: DataFrame) -> DataFrame:
    """Convert empty strings to null and `active` to a boolean, without dropping any rows.

    If the export has no `active` column, all devices are treated as active.
    """
    active = (
        parse_flag(col("active").cast("string"))
        if "active" in exports.columns
        else lit(True)
    )
    string_cols = {
        name: empty_as_null(name) for name in DEVICE_COLUMNS if name != "active"
    }
    return exports.withColumns({**string_cols, "active": active})


def get_listed_devices(exports: DataFrame) -> DataFrame:
    """Return normalized export rows that have a device ID, including their `logical_date` and `row_id`."""
    return (
        cast_export_columns(exports)
        .filter(col("device_id").isNotNull())
        .select(*DEVICE_COLUMNS, "logical_date", "row_id")
    )


def get_daily_states(exports: DataFrame) -> DataFrame:
    """Deduplicate exports by device and logical date, keeping the last row."""
    return keep_last(get_listed_devices(exports), ["device_id", "logical_date"]).drop(
        "row_id"
    )


def get_latest_states(exports: DataFrame) -> DataFrame:
    """Return the latest record for each device across all exports."""
    return keep_last(get_listed_devices(exports), ["device_id"])


def join_devices(df: DataFrame, devices: DataFrame, device_id: Column) -> DataFrame:
    """Left join `devices`, which must have one row per `device_id`.

    The master grows with the fleet, so there is no broadcast hint. Spark broadcasts it automatically
    below the size threshold; above it, adaptive query execution (AQE) splits skewed partitions.
    Stateful streaming queries run without AQE, so streaming joins are salted instead.
    """
    devices = devices.withColumnRenamed("device_id", "_listed_id")
    join_condition = device_id == col("_listed_id")
    if df.isStreaming:
        devices = devices.withColumn(
            "_salt", explode(sequence(lit(0), lit(STREAM_SALT_BUCKETS - 1)))
        )
        salt_cols = [
            name for name in ("row_id", "event_timestamp") if name in df.columns
        ]
        join_condition &= pmod(F.hash(*salt_cols), STREAM_SALT_BUCKETS) == col("_salt")
    return df.join(devices, join_condition, "left").drop("_listed_id", "_salt")


def with_device_attributes(
    df: DataFrame,
    master: DataFrame,
    attributes: Sequence[str] = ("device_type", "location"),
) -> DataFrame:
    """Add current device attributes by exact match on `device_id`. Unmatched rows get nulls."""
    return join_devices(df, master.select("device_id", *attributes), col("device_id"))


def flag_orphans(df: DataFrame, master: DataFrame) -> DataFrame:
    """Add `is_orphan`, true when the trimmed device ID matches no device in the master, active or inactive.

    An empty master is treated as not yet loaded, so no rows are flagged.
    """
    if master.isEmpty():
        return df.withColumn("is_orphan", lit(False))
    known_ids = master.select("device_id", lit(True).alias("_known"))
    return (
        join_devices(df, known_ids, trimmed("device_id"))
        .withColumn("is_orphan", col("_known").isNull())
        .drop("_known")
    )


def filter_known_devices(df: DataFrame, master: DataFrame) -> DataFrame:
    return flag_orphans(df, master).filter(~col("is_orphan")).drop("is_orphan")


def filter_unknown_devices(df: DataFrame, master: DataFrame) -> DataFrame:
    return flag_orphans(df, master).filter("is_orphan").drop("is_orphan")
