"""Reconcile row counts across layers and trace rejected, duplicate and superseded rows."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    lag,
    lit,
    max_by,
    min_by,
    size,
    struct,
    when,
)

from gaugeworks.functions.stats import mean, sum_if
from gaugeworks.operators.devices import flag_orphans
from gaugeworks.operators.frames import get_distinct_dates, filter_by_dates, union_all
from gaugeworks.operators.merge import DELIVERY_ORDER
from gaugeworks.operators.metrics import group_by_series_and_day
from gaugeworks.operators.quality import (
    DEFAULT_QUALITY_GATE,
    Gate,
    deduplicate_per_date,
    flag_blanks,
    filter_valid_rows,
    valid_rows,
    drop_blank_rows,
)
from gaugeworks.schema import READING_COLUMNS, READING_KEY
from gaugeworks.storage.scratch import materialize


def get_readings_for_date(raw: DataFrame, logical_date: date | None) -> DataFrame:
    return raw.filter(col("logical_date") == lit(logical_date)).select(*READING_COLUMNS)


def count_by_date(raw: DataFrame) -> DataFrame:
    return (
        raw.groupBy("logical_date")
        .agg(count("*").alias("row_count"))
        .orderBy(desc("logical_date"))
    )


def count_by_layer(layers: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        df.agg(lit(name).alias("layer"), count("*").alias("row_count"))
        for name, df in layers.items()
    )


def reconcile(
    raw: DataFrame, master: DataFrame, gate: Gate = DEFAULT_QUALITY_GATE
) -> DataFrame:
    """Reconcile bronze to silver by counting each date's raw rows in six exhaustive, disjoint categories.

    A row is held because its date failed the quality gate, blank, an orphan, superseded by a duplicate on
    the same date, superseded on a later date, or kept.
    """
    row_count = col("count")
    is_blank = col("is_blank")
    passed = col("passed")
    # Rejection counts don't need the reading key, so pre-aggregate by device before joining to the master.
    device_counts_df = (
        flag_blanks(raw, gate).groupBy("logical_date", "device_id", "is_blank").count()
    )
    gate_results_df = materialize(
        flag_orphans(device_counts_df, master)
        .groupBy("logical_date")
        .agg(
            F.sum(row_count).alias("bronze_rows"),
            sum_if(is_blank, row_count).alias("blank_rows"),
            sum_if(~is_blank & col("is_orphan"), row_count).alias("orphan_rows"),
        )
        .withColumn("passed", gate.passes(col("blank_rows"), col("bronze_rows")))
    )
    # Sets hold at most one entry per date, so partial aggregation collapses hot keys before the only shuffle by key.
    dedup_counts_df = (
        filter_valid_rows(
            filter_by_dates(raw, get_distinct_dates(gate_results_df.filter(passed))),
            master,
            gate,
        )
        .groupBy(*READING_KEY)
        .agg(collect_set("logical_date").alias("dates"))
        .select(
            explode("dates").alias("logical_date"),
            array_max("dates").alias("last_date"),
        )
        .groupBy("logical_date")
        .agg(
            count("*").alias("readings"),
            count_if(expr("logical_date = last_date")).alias("kept_rows"),
        )
    )
    category_exprs = {
        "blank_rows": "blank_rows",
        "orphan_rows": "orphan_rows",
        "repeat_rows": "bronze_rows - blank_rows - orphan_rows - readings",
        "moved_rows": "readings - kept_rows",
        "kept_rows": "kept_rows",
    }
    totals_df = gate_results_df.join(dedup_counts_df, "logical_date", "left").fillna(0)
    return totals_df.select(
        "logical_date",
        "bronze_rows",
        when(passed, 0).otherwise(col("bronze_rows")).alias("held_rows"),
        *(
            when(passed, expr(count_expr)).otherwise(0).alias(name)
            for name, count_expr in category_exprs.items()
        ),
    )


def conflicting_duplicates(raw: DataFrame) -> DataFrame:
    """Find duplicate readings with conflicting values and report the latest. Null counts as a distinct value."""
    delivery_order = struct(*DELIVERY_ORDER)
    value = col("metric_value")
    non_blank_df = drop_blank_rows(raw)
    # Conflicts are rare, so find their keys with a cheap aggregation and run the expensive one only on those.
    has_conflict = (F.min(value) < F.max(value)) | count(value).between(
        1, count("*") - 1
    )
    conflict_keys_df = materialize(
        non_blank_df.groupBy(*READING_KEY)
        .agg(has_conflict.alias("differs"))
        .filter("differs")
    )
    return (
        non_blank_df.join(conflict_keys_df, list(READING_KEY), "left_semi")
        .groupBy(*READING_KEY)
        .agg(
            count("*").alias("deliveries"),
            (count_distinct(value) + F.max(value.isNull().cast("int"))).alias(
                "distinct_values"
            ),
            size(collect_set("logical_date")).cast("bigint").alias("date_count"),
            min_by(value, delivery_order).alias("first_value"),
            max_by(value, delivery_order).alias("winning_value"),
            max_by("row_id", delivery_order).alias("winning_row_id"),
        )
    )


def build_change_feed(
    raw: DataFrame,
    silver: DataFrame,
    master: DataFrame,
    gate: Gate = DEFAULT_QUALITY_GATE,
) -> DataFrame:
    """Classify each reading as an insert, correction or unchanged resend when dates are upserted in order."""
    existing_df = silver.select(*READING_COLUMNS, lit(False).alias("delivered"))
    incoming_df = deduplicate_per_date(valid_rows(raw, master, gate)).withColumn(
        "delivered", lit(True)
    )
    history_window = Window.partitionBy(*READING_KEY).orderBy(
        "delivered", "logical_date"
    )
    change_type = (
        when(col("old_date").isNull(), "insert")
        .when(col("old_value").eqNullSafe(col("new_value")), "resend")
        .otherwise("correction")
    )
    return (
        existing_df.unionByName(incoming_df)
        .withColumnRenamed("metric_value", "new_value")
        .withColumns(
            {
                "old_value": lag("new_value").over(history_window),
                "old_date": lag("logical_date").over(history_window),
            }
        )
        .filter("delivered")
        .select(
            *READING_KEY,
            "logical_date",
            change_type.alias("change_type"),
            "old_value",
            "new_value",
            "old_date",
        )
    )


def stale_daily_metrics(
    raw: DataFrame, master: DataFrame, gate: Gate = DEFAULT_QUALITY_GATE
) -> DataFrame:
    """Find published daily metrics that are stale because a later date superseded some of their readings."""
    latest_date = F.max("logical_date").over(Window.partitionBy(*READING_KEY))
    published_df = deduplicate_per_date(valid_rows(raw, master, gate)).withColumn(
        "current", col("logical_date") == latest_date
    )
    return (
        group_by_series_and_day(published_df)
        .agg(
            count("*").alias("published_count"),
            count_if("current").alias("current_count"),
            mean("metric_value").alias("published_avg"),
            mean(when(col("current"), col("metric_value"))).alias("current_avg"),
        )
        .filter(col("current_count") < col("published_count"))
    )
