import pytest

from gaugeworks.operators.tasks import bounded_tasks
from tests.scaling.volume import TASK_ROWS


def test_session_config_is_restored_after_failure(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(OSError), bounded_tasks(spark, 100 * TASK_ROWS):
        assert spark.conf.getAll != original_conf
        raise OSError("disk full")
    assert spark.conf.getAll == original_conf


def test_config_is_unchanged_by_small_input_or_smaller_nested_context(spark):
    original_conf = spark.conf.getAll
    with bounded_tasks(spark, TASK_ROWS):
        assert spark.conf.getAll == original_conf
    with bounded_tasks(spark, 100 * TASK_ROWS):
        outer_conf = spark.conf.getAll
        with bounded_tasks(spark, 10 * TASK_ROWS):
            assert spark.conf.getAll == outer_conf
