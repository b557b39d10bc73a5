from pyspark.sql.functions import expr, lit

from gaugeworks.timeseries.faults import stuck_runs
from tests.builders import minute
from tests.compare import assert_rows
from tests.scaling.volume import TASK_ROWS_UPPER_BOUND, largest_task, raw_rows


def test_stuck_runs_task_count_scales_with_series_count(spark):
    readings_df = raw_rows(spark, 6000, device="id div 6").withColumns(
        {
            "event_timestamp": expr(
                "timestampadd(MINUTE, row_id % 6, event_timestamp)"
            ),
            "metric_value": lit(1),
        }
    )
    runs_df = stuck_runs(readings_df)
    assert_rows(
        runs_df, [(str(i), "temp", minute(0), minute(5), 1, 6) for i in range(1000)]
    )
    assert 6 * largest_task(runs_df) <= TASK_ROWS_UPPER_BOUND
