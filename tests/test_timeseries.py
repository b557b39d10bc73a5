import math
from collections import defaultdict
from fractions import Fraction

import pytest

from gaugeworks.dataset import Dataset
from gaugeworks.timeseries import baselines, faults, grids, queries
from tests.builders import minute, reading, table
from tests.compare import assert_rows, collect_rows


def reference_sigma_clip(readings_df):
    """Yield the expected sigma-clipped baseline per device and metric, using exact rational arithmetic."""
    series = defaultdict(list)
    for device_id, metric, value in collect_rows(
        readings_df.select("device_id", "metric_name", "metric_value").dropna()
    ):
        series[device_id, metric].append(Fraction(value))
    for key, values in series.items():
        inliers, iterations = values, 0
        while True:
            mean = sum(inliers) / len(inliers)
            variance = sum((value - mean) ** 2 for value in inliers) / max(
                len(inliers) - 1, 1
            )
            next_inliers = [
                value for value in inliers if (value - mean) ** 2 <= 9 * variance
            ]
            if len(next_inliers) == len(inliers):
                break
            inliers, iterations = next_inliers, iterations + 1
        stddev = math.sqrt(variance) if len(inliers) > 1 else None
        yield (
            *key,
            float(mean),
            stddev,
            len(inliers),
            len(values) - len(inliers),
            iterations,
        )


@pytest.mark.parametrize("dataset", ["small_data", "odd", "empty"])
def test_baselines_match_exact_arithmetic(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    assert_rows(
        queries.clipped_baselines(spark, data_dir),
        reference_sigma_clip(Dataset(spark, data_dir).silver),
    )


@pytest.mark.parametrize(
    "max_rows", [0, 20, 1000], ids=["all hot", "mixed", "none hot"]
)
def test_baselines_handle_numerical_edge_cases(spark, max_rows):
    series = {
        "single": [7, None],
        "constant after a spike": [0.1] * 30 + [65535],
        "exactly on the limit": [0.3] * 17 + [0.2, 0.4],
        "several passes": [1, 2] * 10 + [10**power for power in range(2, 6)],
        "huge level": [
            f"900000000000000000.000000000{digit}" for digit in [1, 2] * 10 + [9]
        ],
    }
    rows = [
        reading(name, offset, value)
        for name, values in series.items()
        for offset, value in enumerate(values)
    ]
    readings_df = table(spark, "silver_readings", rows)
    baselines_df = baselines.clipped(readings_df, max_group_rows=max_rows)
    assert_rows(baselines_df, reference_sigma_clip(readings_df))
    assert (
        baselines_df.filter("device_id = 'constant after a spike'").first().spread == 0
    )


def test_hourly_values_forward_fill_under_six_hours_and_never_backward_fill(spark):
    rows = [
        reading(at=0, value=1),
        reading(at=61, value=None),
        reading(at=601, value=2),
        reading(at=720, value=3),
    ]
    hourly_df = grids.hourly_values(table(spark, "silver_readings", rows)).select(
        "hour_at", "metric_value"
    )
    expected_by_hour = {
        **dict.fromkeys(range(6), 1),
        11: 2,
        **dict.fromkeys(range(12, 18), 3),
    }
    assert_rows(
        hourly_df,
        [(minute(60 * hour), value) for hour, value in expected_by_hour.items()],
    )


def test_site_outage_requires_all_devices_to_stop_reporting(spark):
    offline_hours_by_device = {
        "A": range(10, 20),
        "B": range(14, 24),
        "C": range(5, 40),
    }
    rows = [reading("A", at=10**7)]
    for device_id, offline_hours in offline_hours_by_device.items():
        rows += [
            reading(device_id, 60 * hour, on=1 + hour // 24)
            for hour in range(48)
            if hour not in offline_hours
        ]
    master_df = table(
        spark,
        "device_master",
        [
            {"device_id": device_id, "location": "North"}
            for device_id in offline_hours_by_device
        ],
    )
    outages_df = faults.silent_sites(table(spark, "silver_readings", rows), master_df)
    assert_rows(
        outages_df.select("silent_from", "silent_until", "silent_hours"),
        [(minute(14 * 60), minute(20 * 60), 6)],
    )


def get_site_outages(spark, rows):
    master_rows = [
        {"device_id": device_id, "location": "South" if device_id == "S" else "North"}
        for device_id in "ABCS"
    ]
    outages_df = faults.silent_sites(
        table(spark, "silver_readings", rows),
        table(spark, "device_master", master_rows),
    )
    return outages_df.select("location", "silent_from", "silent_hours", "ongoing")


def test_ongoing_outage_is_reported_and_padded_ids_cause_no_false_outage(spark):
    rows = [reading(device_id, 60 * hour) for device_id in "ABC" for hour in range(24)]
    rows += [
        reading("S" if hour < 9 else " S", 60 * hour, on=1 + hour // 24)
        for hour in range(96)
    ]
    assert_rows(get_site_outages(spark, rows), [("North", minute(24 * 60), 72, True)])


def test_outage_is_detected_in_late_data_but_not_from_isolated_late_reading(spark):
    rows = [
        reading(device_id, 60 * hour, on=3)
        for device_id in "ABC"
        for hour in range(72)
        if not 10 <= hour < 16
    ]
    assert_rows(
        get_site_outages(spark, [*rows, reading(at=-9999, on=3)]),
        [("North", minute(600), 6, False)],
    )
