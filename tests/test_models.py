import math
import random
import statistics

import numpy as np
import pytest
from pyspark.sql.functions import expr

from gaugeworks import sql
from gaugeworks.dataset import Dataset
from gaugeworks.models import (
    anomalies,
    clusters,
    device_types,
    durations,
    forecast,
    queries,
)
from gaugeworks.operators.frames import get_latest_date
from tests.builders import day, reading, table
from tests.compare import assert_rows, collect_rows, sql_rows

# Maps each query to its model output columns and the reference SQL for the remaining columns.
GIVEN = {
    queries.device_type_prediction: (
        ["predicted_type"],
        f"""SELECT DISTINCT id, device_type FROM (SELECT {sql.TRIMMED_ID} AS id FROM bronze_readings)
            LEFT JOIN device_master ON device_id = id WHERE id <> ''""",
    ),
    queries.device_clusters: (
        ["cluster_id"],
        f"""SELECT {sql.TRIMMED_ID}, ln(count(*)), count(DISTINCT logical_date), avg((metric_value IS NULL)::INT),
                   avg((logical_date > event_timestamp::DATE)::INT) FROM silver_readings GROUP BY 1""",
    ),
    queries.next_day_forecast: (
        ["predicted_avg"],
        f"""SELECT device_id, metric_name, newest,
                   arg_max(avg_value, report_date) FILTER (report_date < newest) AS latest,
                   max(avg_value) FILTER (report_date = newest)
            FROM (SELECT *, max(report_date) OVER () AS newest FROM ({sql.daily_metrics()}))
            WHERE avg_value IS NOT NULL GROUP BY ALL HAVING latest IS NOT NULL""",
    ),
    queries.task_duration_model: (
        ["predicted_seconds"],
        """SELECT run_id, task_id, rows_processed, duration_seconds,
                  avg(duration_seconds) FILTER (NOT held_out) OVER (PARTITION BY task_id) AS baseline
           FROM (SELECT *, logical_date > max(logical_date) OVER () - 7 AS held_out FROM run_log)
           WHERE status = 'SUCCESS' AND duration_seconds + rows_processed IS NOT NULL
           QUALIFY held_out AND baseline IS NOT NULL""",
    ),
    queries.device_day_anomaly_scores: (
        ["leading_metric", "anomaly_score", "anomaly_rank"],
        f"""SELECT device_id, report_date, device_type, count(*) FROM ({sql.daily_metrics()})
            WHERE avg_value IS NOT NULL GROUP BY ALL""",
    ),
}


@pytest.mark.parametrize("dataset", ["odd", "empty"])
@pytest.mark.parametrize("query", GIVEN, ids=lambda query: query.__name__)
def test_models_return_expected_rows_with_valid_predictions(
    spark, request, query, dataset
):
    data_dir = request.getfixturevalue(dataset)
    prediction_columns, reference_sql = GIVEN[query]
    result_df = query(spark, data_dir)
    assert_rows(result_df.drop(*prediction_columns), sql_rows(reference_sql, data_dir))
    predictions = [
        value
        for row in collect_rows(result_df.select(*prediction_columns))
        for value in row
    ]
    assert all(isinstance(value, str) or math.isfinite(value) for value in predictions)


def test_held_out_device_type_predictions_are_accurate_and_deterministic(
    spark, medium_data
):
    dataset = Dataset(spark, medium_data)
    predictions_df = device_types.predict_types(dataset.bronze, dataset.master)
    assert device_types.held_out_accuracy(predictions_df) >= 0.9
    assert_rows(
        device_types.predict_types(dataset.bronze.repartition(5), dataset.master),
        collect_rows(predictions_df),
    )


def test_device_type_prediction_has_no_label_leakage(spark):
    devices = {
        "p1": ("probe", "temp"),
        "p2": ("probe", "temp"),
        "loner": ("gauge", "level"),
    }
    bronze_df = table(
        spark,
        "bronze_readings",
        [reading(device, metric=metric) for device, (_, metric) in devices.items()],
    )
    master_rows = [
        {"device_id": device, "device_type": device_type}
        for device, (device_type, _) in devices.items()
    ]
    predictions_df = device_types.predict_types(
        bronze_df, table(spark, "device_master", master_rows)
    )
    assert_rows(
        predictions_df,
        [
            (device, device_type, "probe")
            for device, (device_type, _) in devices.items()
        ],
    )


def scatter(points, labels):
    return sum(
        ((points[labels == label] - points[labels == label].mean(0)) ** 2).sum()
        for label in set(labels)
    )


def min_inertia(points, n_init=500):
    rng = np.random.default_rng(0)
    best_inertia = math.inf
    for _ in range(n_init):
        centroids = rng.choice(points, 4, replace=False)
        for _ in range(15):
            labels = ((points[:, None] - centroids) ** 2).sum(2).argmin(1)
            centroids = np.array(
                [points[labels == label].mean(0) for label in set(labels)]
            )
        best_inertia = min(best_inertia, scatter(points, labels))
    return best_inertia


def test_cluster_inertia_is_close_to_reference_kmeans(spark, medium_data):
    rows = np.array(
        [row[1:] for row in collect_rows(queries.device_clusters(spark, medium_data))]
    )
    points = (rows[:, :4] - rows[:, :4].mean(0)) / rows[:, :4].std(0)
    labels = rows[:, 4]
    assert set(labels) == {0, 1, 2, 3}
    assert scatter(points, labels) <= 1.1 * min_inertia(points)


def test_devices_with_identical_features_share_a_cluster(spark):
    readings_df = table(
        spark,
        "silver_readings",
        [reading("A"), reading("B"), reading("C"), reading("C", at=1)],
    )
    cluster_ids = dict(
        collect_rows(
            clusters.cluster_devices(readings_df, starts=2).select(
                "device_id", "cluster_id"
            )
        )
    )
    assert cluster_ids["A"] == cluster_ids["B"] != cluster_ids["C"]


def test_forecast_outperforms_naive_baseline(spark, medium_data):
    result_df = queries.next_day_forecast(spark, medium_data)
    rows = collect_rows(
        result_df.select("last_avg", "predicted_avg", "actual_avg").dropna()
    )
    baseline_error, model_error = (
        statistics.median(abs(row[index] - row[2]) for row in rows) for index in (0, 1)
    )
    assert model_error <= 0.98 * baseline_error


def test_forecast_has_no_target_leakage(spark, small_data):
    readings_df = Dataset(spark, small_data).silver
    latest_date = get_latest_date(readings_df)
    perturbed_df = readings_df.withColumn(
        "metric_value", expr(f"if(logical_date = '{latest_date}', 1000, metric_value)")
    )
    expected_df, actual_df = (
        forecast.forecast_day(df, latest_date).drop("actual_avg")
        for df in (readings_df, perturbed_df)
    )
    assert sorted(collect_rows(expected_df)) == sorted(collect_rows(actual_df))


def test_duration_model_outperforms_mean_baseline(spark, medium_data):
    result_df = queries.task_duration_model(spark, medium_data)
    mae_exprs = (
        expr(f"avg(abs(duration_seconds - {prefix}_seconds))")
        for prefix in ("predicted", "baseline")
    )
    model_mae, baseline_mae = result_df.agg(*mae_exprs).first()
    assert model_mae <= 0.5 * baseline_mae


def test_duration_fit_is_robust_to_outliers(spark):
    timings = [
        *((row_count, 10 + 2 * row_count) for row_count in range(100, 1100, 50)),
        (550, 9000),
    ]
    log_rows = [
        {"task_id": "load", "rows_processed": row_count, "duration_seconds": seconds}
        for row_count, seconds in timings
    ]
    model_df = durations.fit(table(spark, "run_log", log_rows))
    assert_rows(model_df.select("fixed_seconds", "seconds_per_row"), [(10.0, 2.0)])


def test_diverging_metrics_rank_above_larger_correlated_deviation(spark):
    rng, rows = random.Random(3), []
    injected_deviations = {("d0", 5): (1.5, -1.5), ("d1", 5): (2.5, 2.5)}
    for device_no in range(20):
        for day_no in range(1, 21):
            load = rng.gauss(0, 1)
            deviations = injected_deviations.get(
                (f"d{device_no}", day_no), (load, load + rng.gauss(0, 0.2))
            )
            for metric, deviation in list(
                zip(("amps", "press"), deviations, strict=True)
            )[: 1 if device_no == 19 else 2]:
                rows.append(
                    reading(
                        f"d{device_no}",
                        day_no * 1440,
                        round(50 + device_no + deviation, 3),
                        metric,
                        day_no,
                    )
                )
    master_df = table(
        spark,
        "device_master",
        [
            {"device_id": f"d{device_no}", "device_type": "pump"}
            for device_no in range(20)
        ],
    )
    scored_rows = anomalies.score_device_days(
        table(spark, "silver_readings", rows), master_df
    ).collect()
    top_anomaly = min(scored_rows, key=lambda row: row.anomaly_rank)
    assert (top_anomaly.device_id, top_anomaly.report_date) == ("d0", day(5))
    for row in scored_rows:
        assert row.anomaly_rank == 1 + sum(
            other.anomaly_score > row.anomaly_score for other in scored_rows
        )
    assert sum(row.anomaly_score > 3 for row in scored_rows) <= 4


@pytest.mark.parametrize(("metrics", "parting"), [(8, 0), (8, 6), (12, 10)])
def test_anomaly_ranks_first_regardless_of_metric_count_and_names(
    spark, metrics, parting
):
    rng, rows = random.Random(5), []
    for device_no in range(20):
        for day_no in range(1, 21):
            load = rng.gauss(0, 1)
            deviations = [load + rng.gauss(0, 0.2) for _ in range(metrics)]
            if (device_no, day_no) == (7, 9):
                deviations[parting : parting + 2] = load + 1.5, load - 1.5
            for metric_no, deviation in enumerate(deviations):
                rows.append(
                    reading(
                        f"d{device_no}",
                        day_no * 1440,
                        round(50 + deviation, 3),
                        f"m{metric_no:02}",
                        day_no,
                    )
                )
    scored_df = anomalies.score_device_days(
        table(spark, "silver_readings", rows), table(spark, "device_master", [])
    )
    assert_rows(
        scored_df.filter("anomaly_rank = 1").select("device_id", "report_date"),
        [("d7", day(9))],
    )


def test_machine_days_labeled_faulty_score_higher_than_healthy(spark, medium_data):
    inspections_df = (
        Dataset(spark, medium_data)
        .table("device_inspections")
        .withColumnRenamed("logical_date", "report_date")
    )
    labeled_rows = (
        queries.machine_day_anomaly_scores(spark, medium_data)
        .join(inspections_df, ["device_id", "report_date"])
        .collect()
    )
    faulty_scores, healthy_scores = (
        np.array([row.anomaly_score for row in labeled_rows if row.faulty is label])
        for label in (True, False)
    )
    assert (faulty_scores[:, None] > healthy_scores).mean() > 0.8


def test_forecast_lookback_is_configurable(spark):
    values = [10 + day_no % 3 for day_no in range(20)] + [50, 51, 53, 52]
    readings_df = table(
        spark,
        "silver_readings",
        [
            reading(at=day_no, value=value, on=day_no)
            for day_no, value in enumerate(values)
        ],
    )
    short_window_pred, long_window_pred = (
        forecast.forecast_day(readings_df, day(30), days).first().predicted_avg
        for days in (4, 24)
    )
    assert short_window_pred != long_window_pred and all(
        50 <= pred <= 54 for pred in (short_window_pred, long_window_pred)
    )
