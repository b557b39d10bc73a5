"""Device history reconstructed from export snapshots, since the device master is overwritten in place.

Exports are first deduplicated by device and date, so the number of exports bounds every window partition.
"""

from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    lag,
    lead,
    lit,
    struct,
    when,
)

from gaugeworks.functions.text import trimmed
from gaugeworks.operators.devices import get_daily_states, join_devices
from gaugeworks.operators.frames import (
    get_distinct_dates,
    create_local_dataframe,
    filter_by_dates,
)
from gaugeworks.operators.metrics import compute_daily_stats
from gaugeworks.operators.quality import (
    DEFAULT_QUALITY_GATE,
    Gate,
    admitted_rows,
    deduplicate_per_date,
)
from gaugeworks.schema import DAILY_METRIC_COLUMNS, DEVICE_ATTRIBUTES, DEVICE_COLUMNS


def _build_validity_intervals(states: DataFrame) -> DataFrame:
    """Collapse each device's consecutive identical states into [`valid_from`, `valid_to`) intervals."""
    device_window = Window.partitionBy("device_id").orderBy("logical_date")
    state = struct(*DEVICE_ATTRIBUTES)
    changes = states.withColumn(
        "changed", ~state.eqNullSafe(lag(state).over(device_window))
    ).filter("changed")
    return changes.select(
        "device_id",
        col("logical_date").alias("valid_from"),
        lead("logical_date").over(device_window).alias("valid_to"),
        *DEVICE_ATTRIBUTES,
    )


def attribute_history(exports: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of device attributes. Absence from an export does not close a version."""
    return _build_validity_intervals(get_daily_states(exports))


def export_changes(exports: DataFrame) -> DataFrame:
    """Return the devices added, removed or changed in each export relative to the previous export."""
    dates = get_distinct_dates(exports)
    states = get_daily_states(exports).select(
        "logical_date", "device_id", struct(*DEVICE_ATTRIBUTES).alias("after")
    )
    date_pairs = create_local_dataframe(
        exports.sparkSession, list(pairwise(dates)), "logical_date date, next_date date"
    )
    previous_states = states.join(broadcast(date_pairs), "logical_date").select(
        col("next_date").alias("logical_date"),
        "device_id",
        col("after").alias("before"),
    )
    before, after = col("before"), col("after")
    change_type = (
        when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    changed_columns = concat_ws(
        ",",
        *(
            when(~before[name].eqNullSafe(after[name]), name)
            for name in DEVICE_ATTRIBUTES
        ),
    )
    return (
        filter_by_dates(states, dates[1:])
        .join(previous_states, ["logical_date", "device_id"], "full")
        .filter(~before.eqNullSafe(after))
        .select(
            "logical_date",
            "device_id",
            change_type.alias("change_type"),
            when(change_type == "changed", changed_columns).alias("changed_columns"),
        )
    )


def daily_metrics_as_of(
    raw: DataFrame,
    master: DataFrame,
    exports: DataFrame,
    gate: Gate = DEFAULT_QUALITY_GATE,
) -> DataFrame:
    """Compute daily metrics using the device master as of each date, as on-time runs would have published them.

    `master` is the device master before any of `exports` is applied. Whether a device was registered depends
    only on its id and the date, so the check runs after aggregation, on one row per series and day.
    """
    initial_states = master.select(
        *DEVICE_COLUMNS, lit("0001-01-01").cast("date").alias("logical_date")
    )
    states = initial_states.unionByName(get_daily_states(exports))
    registration_dates = states.groupBy("device_id").agg(
        F.min("logical_date").alias("listed_on")
    )
    report_date = col("report_date")
    master_was_empty = coalesce(
        report_date < states.agg(F.min("logical_date")).scalar(), lit(True)
    )
    daily_stats = compute_daily_stats(deduplicate_per_date(admitted_rows(raw, gate)))
    registered_stats = join_devices(
        daily_stats, registration_dates, trimmed("device_id")
    ).filter((col("listed_on") <= report_date) | master_was_empty)
    versions = _build_validity_intervals(states).withColumnRenamed(
        "device_id", "listed_id"
    )
    is_effective = (col("valid_from") <= report_date) & (
        col("valid_to").isNull() | (report_date < col("valid_to"))
    )
    same_device = col("device_id") == col("listed_id")
    return registered_stats.join(versions, same_device & is_effective, "left").select(
        *DAILY_METRIC_COLUMNS
    )
