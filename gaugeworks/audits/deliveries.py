"""Audit source deliveries for file quality, volume, timeliness and unit consistency."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    inline,
    least,
    lit,
    map_from_entries,
    min_by,
    row_number,
    sequence,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from gaugeworks.functions.stats import mean, sum_if
from gaugeworks.functions.text import ascii_lower, is_blank, trimmed
from gaugeworks.functions.times import arrival_lag_days
from gaugeworks.operators.devices import flag_orphans, with_device_attributes
from gaugeworks.operators.quality import (
    DEFAULT_QUALITY_GATE,
    Gate,
    evaluate_gate_by_date,
    drop_blank_rows,
)
from gaugeworks.operators.tasks import MAX_TASK_ROWS
from gaugeworks.schema import READING_KEY, SERIES_KEY
from gaugeworks.storage.scratch import materialize

SOURCE_FILE = ("logical_date", "source_file")

# Oversampling factor: the expected number of candidate rows per file, as a multiple of the sample size.
SHORTLIST_FACTOR = 8


def threshold_sweep(
    raw: DataFrame, percents: Sequence[int] = (0, 1, 2, 3, 5, 10, 20)
) -> DataFrame:
    """Count the dates and non-blank rows that would pass or fail each quality gate threshold, in a single scan."""
    non_blank_rows = col("total_rows") - col("blank_rows")

    def summarize_threshold(percent: int):
        passes = col("blank_rows") * 100 <= col("total_rows") * percent
        return struct(
            lit(percent).alias("threshold_percent"),
            count_if(passes).alias("passed_dates"),
            count_if(~passes).alias("failed_dates"),
            sum_if(passes, non_blank_rows).alias("admitted_rows"),
            sum_if(~passes, non_blank_rows).alias("withheld_rows"),
        )

    return (
        evaluate_gate_by_date(raw)
        .agg(array(*map(summarize_threshold, percents)).alias("outcomes"))
        .select(inline("outcomes"))
    )


def compute_file_totals(raw: DataFrame) -> DataFrame:
    """Compute each file's row count and value sum for reconciliation against the sender's control totals."""
    return raw.groupBy(*SOURCE_FILE).agg(
        count("*").alias("row_count"), F.sum("metric_value").alias("value_sum")
    )


def file_quality(raw: DataFrame, master: DataFrame) -> DataFrame:
    """Count the rows with each data quality issue per source file. A row may have several issues."""
    row_count = col("copies")
    is_blank_id = is_blank("device_id")
    reading_counts_df = (
        flag_orphans(raw, master)
        .groupBy(*SOURCE_FILE, *READING_KEY, "is_orphan")
        .agg(count("*").alias("copies"), count("metric_value").alias("values"))
    )
    return reading_counts_df.groupBy(*SOURCE_FILE).agg(
        F.sum(row_count).alias("total_rows"),
        sum_if(is_blank_id, row_count).alias("blank_ids"),
        sum_if(col("event_timestamp").isNull(), row_count).alias("null_times"),
        sum_if(is_blank("metric_name"), row_count).alias("blank_metrics"),
        F.sum(row_count - col("values")).alias("null_values"),
        sum_if(col("is_orphan") & ~is_blank_id, row_count).alias("orphan_rows"),
        sum_if(~DEFAULT_QUALITY_GATE.is_blank(reading_counts_df), row_count - 1).alias(
            "repeat_rows"
        ),
    )


def lateness(raw: DataFrame) -> DataFrame:
    """Bucket each logical date's rows by arrival lag, the number of days from event to delivery."""
    lag = arrival_lag_days()
    lag_class = (
        when(lag.isNull(), "unknown")
        .when(lag < 0, "future")
        .when(lag == 0, "same_day")
        .when(lag == 1, "next_day")
        .when(lag <= 7, "within_week")
        .otherwise("older")
    )
    share = col("row_count") / F.sum("row_count").over(
        Window.partitionBy("logical_date")
    )
    return (
        raw.groupBy("logical_date", lag_class.alias("lag_class"))
        .agg(
            count("*").alias("row_count"),
            F.min(lag).alias("min_lag"),
            F.max(lag).alias("max_lag"),
        )
        .select(
            "logical_date",
            "lag_class",
            "row_count",
            share.alias("share"),
            "min_lag",
            "max_lag",
        )
    )


def volume_anomalies(
    raw: DataFrame, master: DataFrame, tolerance: float = 0.5
) -> DataFrame:
    """Find dates where a site's row count is outside a relative `tolerance` of its prior seven-day median.

    Dates with no data from a site count as 0, because the quality gate cannot detect missing deliveries.
    """
    min_date, max_date = raw.agg(F.min("logical_date"), F.max("logical_date")).first()
    date_spine = sequence(lit(min_date).cast("date"), lit(max_date).cast("date"))
    device_counts_df = raw.groupBy(
        trimmed("device_id").alias("device_id"), "logical_date"
    ).count()
    # Fill missing dates without a join by using one map per site, with at most one entry per date.
    daily_counts_df = (
        with_device_attributes(device_counts_df, master, ["location"])
        .filter(col("location").isNotNull())
        .groupBy("location", "logical_date")
        .agg(F.sum("count").alias("row_count"))
        .groupBy("location")
        .agg(
            map_from_entries(collect_list(struct("logical_date", "row_count"))).alias(
                "counts"
            )
        )
        .withColumn("logical_date", explode(date_spine))
        .withColumn(
            "row_count", coalesce(try_element_at("counts", "logical_date"), lit(0))
        )
    )
    trailing_window = (
        Window.partitionBy("location").orderBy("logical_date").rowsBetween(-7, -1)
    )
    row_count = col("row_count")
    median_count = col("usual_count")
    return (
        daily_counts_df.withColumn(
            "week", collect_list(row_count).over(trailing_window)
        )
        .filter(F.size("week") == 7)
        .withColumn("usual_count", get(sort_array("week"), 3))
        .filter(
            (median_count > 0)
            & (F.abs(row_count - median_count) > tolerance * median_count)
        )
        .select("location", "logical_date", row_count, median_count)
        .withColumn(
            "direction", when(row_count < median_count, "low").otherwise("high")
        )
    )


def find_unit_conflicts(raw: DataFrame) -> DataFrame:
    """Return one row per unit for each series with multiple units, which gold would average together."""
    group_columns = (*SERIES_KEY, "unit")
    trimmed_df = drop_blank_rows(raw, Gate(critical_columns=group_columns)).withColumns(
        {name: trimmed(name) for name in group_columns}
    )
    unit_stats_df = materialize(
        trimmed_df.groupBy(*group_columns).agg(
            count("*").alias("row_count"),
            F.min("logical_date").alias("first_date"),
            F.max("logical_date").alias("last_date"),
            mean("metric_value").alias("avg_value"),
        )
    )
    return unit_stats_df.join(
        unit_stats_df.groupBy(*SERIES_KEY).count().filter(col("count") > 1),
        list(SERIES_KEY),
        "left_semi",
    )


def misspelled_metrics(raw: DataFrame) -> DataFrame:
    """Find metric names that differ from their most frequent variant only in ASCII case or padding.

    Gold groups by exact name, so each variant ends up as a separate series.
    """
    variants_df = materialize(
        raw.filter(~is_blank("metric_name"))
        .groupBy("metric_name")
        .agg(
            count("*").alias("row_count"),
            count_distinct("source_file").alias("file_count"),
            F.max("logical_date").alias("last_date"),
        )
        .withColumn("plain", ascii_lower(trimmed("metric_name")))
    )
    most_frequent_name = min_by("metric_name", struct(-col("row_count"), "metric_name"))
    return (
        variants_df.join(
            variants_df.groupBy("plain").agg(most_frequent_name.alias("usual_name")),
            "plain",
        )
        .filter(col("metric_name") != col("usual_name"))
        .select("metric_name", "usual_name", "row_count", "file_count", "last_date")
    )


def sample_per_file(raw: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Return a uniform sample of each file's rows, deterministic for a given input and seed.

    Selects the rows with the smallest `row_id` hashes. Only candidate rows, whose hash is below a cutoff
    based on the file's row count, are shuffled and sorted. The cutoff is raised if any file has too few
    candidates, so the result always matches that of a full sort.
    """
    file_counts_df = materialize(
        raw.groupBy(*SOURCE_FILE).agg(count("*").alias("file_rows"))
    )
    readings_df = raw.join(file_counts_df, list(SOURCE_FILE)).select(
        "row_id", *SOURCE_FILE, *READING_KEY, "metric_value", "file_rows"
    )
    row_hash = xxhash64(lit(seed), "row_id")
    expected_rank = (row_hash / 2.0**64 + 0.5) * col("file_rows")
    sample_rank = row_number().over(
        Window.partitionBy(*SOURCE_FILE).orderBy(row_hash, "row_id")
    )

    def count_sample_rows(counts_df: DataFrame, count_column: str) -> int:
        return counts_df.agg(F.sum(least(count_column, lit(size)))).first()[0] or 0

    target_count = count_sample_rows(file_counts_df, "file_rows")
    rank_cutoff = size
    while True:
        rank_cutoff *= SHORTLIST_FACTOR
        candidates_df = materialize(readings_df.filter(expected_rank <= rank_cutoff))
        has_enough_rows = (
            count_sample_rows(candidates_df.groupBy(*SOURCE_FILE).count(), "count")
            >= target_count
        )
        if (
            has_enough_rows
            or file_counts_df.filter(col("file_rows") > rank_cutoff).isEmpty()
        ):
            break
    # Repartition evenly; each task then keeps only the top `size` rows per file before the shuffle by file.
    parallelism = raw.sparkSession.sparkContext.defaultParallelism
    repartitioned_df = candidates_df.repartition(
        max(candidates_df.count() // MAX_TASK_ROWS + 1, parallelism), "row_id"
    )
    return (
        repartitioned_df.withColumn("draw", sample_rank)
        .filter(col("draw") <= size)
        .drop("draw")
    )
