"""Predict a device's type from its readings.

Each device has a set of categorical features (the `trait` column): which metrics it reports, their approximate
values, and their reporting frequency. Naive Bayes learns how common each feature is in each type. The model is
a table of counts, so subtracting a labelled device's own counts gives a leave-one-out prediction for it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    asinh,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    datediff,
    explode_outer,
    floor,
    isnotnull,
    lit,
    log,
    log1p,
    log2,
    map_from_entries,
    max_by,
    shiftright,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from gaugeworks.functions.text import ascii_lower, is_blank, trimmed
from gaugeworks.operators.devices import join_devices
from gaugeworks.storage.scratch import materialize

# Values are binned on a signed logarithmic scale, and each bin is also merged with 1 and 7 neighbours.
BINS_PER_LOG_UNIT = 8
BIN_MERGES = (0, 1, 3)

# Additive smoothing: the pseudocount for a feature never observed in a device type.
SMOOTHING = 0.1


def build_device_features(raw: DataFrame) -> DataFrame:
    """Return one row per trimmed device id and feature. Each metric uses its most frequent bin to ignore spikes."""
    metric = coalesce(ascii_lower(trimmed("metric_name")), lit("")).alias("metric")
    sensor_stats = (
        raw.filter(~is_blank("device_id"))
        .groupBy(
            trimmed("device_id").alias("device_id"),
            metric,
            floor(asinh(col("metric_value").cast("double")) * BINS_PER_LOG_UNIT).alias(
                "bin"
            ),
        )
        .agg(
            count("*").alias("rows"),
            F.min("logical_date").alias("first"),
            F.max("logical_date").alias("last"),
        )
        .groupBy("device_id", "metric")
        .agg(
            max_by("bin", struct(isnotnull("bin"), "rows", "bin")).alias("level"),
            floor(
                log2(F.sum("rows") / (datediff(F.max("last"), F.min("first")) + 1))
            ).alias("pace"),
        )
    )
    feature_values = [
        lit(0),
        col("pace"),
        *(shiftright("level", bits) for bits in BIN_MERGES),
    ]
    feature_hashes = array(
        *(
            xxhash64("metric", lit(index), value)
            for index, value in enumerate(feature_values)
        )
    )
    return sensor_stats.select(
        "device_id",
        explode_outer(when(col("metric") != "", feature_hashes)).alias("trait"),
    )


def predict_types(raw: DataFrame, master: DataFrame) -> DataFrame:
    """Return each reporting device with its `listed_type`, if the master has one, and its `predicted_type`."""
    labels = master.select("device_id", col("device_type").alias("listed_type"))
    device_features = materialize(
        join_devices(build_device_features(raw), labels, col("device_id"))
    )
    train_df = device_features.filter(col("listed_type").isNotNull()).withColumnRenamed(
        "listed_type", "label"
    )
    feature_counts = materialize(
        train_df.groupBy("trait", "label").agg(count("*").alias("devices"))
    )
    class_counts = train_df.groupBy("label").agg(
        count_distinct("device_id").alias("devices"), count("trait").alias("traits")
    )

    def own_label_indicator(label: Column) -> Column:
        return label.eqNullSafe(col("listed_type")).cast("int")

    # Sum as decimals so that scores, and therefore ties, are independent of the partitioning.
    weight = log1p(
        (col("devices") - own_label_indicator(col("label"))) / SMOOTHING
    ).cast("decimal(18,9)")
    evidence = (
        device_features.join(feature_counts, "trait")
        .groupBy("device_id", "label")
        .agg(F.sum(weight).cast("double").alias("weight"))
        .groupBy("device_id")
        .agg(
            map_from_entries(collect_list(struct("label", "weight"))).alias("evidence")
        )
    )

    def score_candidate(candidate: Column) -> Column:
        label = candidate["label"]
        num_features = col("trait_count")
        log_prior = log(candidate["devices"] - own_label_indicator(label))
        log_normaliser = log(
            candidate["traits"]
            - own_label_indicator(label) * num_features
            + SMOOTHING * (col("vocabulary") + 1)
        )
        score = (
            log_prior
            + coalesce(try_element_at("evidence", label), lit(0.0))
            - num_features * log_normaliser
        )
        return when(
            score.isNotNull(), struct(score.alias("score"), label.alias("label"))
        )

    return (
        device_features.groupBy("device_id", "listed_type")
        .agg(count("trait").alias("trait_count"))
        .join(evidence, "device_id", "left")
        .withColumn(
            "candidates",
            class_counts.agg(collect_list(struct(*class_counts.columns))).scalar(),
        )
        .withColumn("vocabulary", device_features.agg(count_distinct("trait")).scalar())
        .withColumn(
            "predicted_type",
            array_max(transform("candidates", score_candidate))["label"],
        )
        .select("device_id", "listed_type", "predicted_type")
    )


def held_out_accuracy(predictions: DataFrame) -> float | None:
    """Return the fraction of labelled devices classified correctly, or None if no device is labelled."""
    labelled = predictions.filter(col("listed_type").isNotNull())
    return labelled.agg(
        avg(col("predicted_type").eqNullSafe(col("listed_type")).cast("int"))
    ).first()[0]
