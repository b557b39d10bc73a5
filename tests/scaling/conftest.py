import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from gaugeworks.operators import tasks
from gaugeworks.storage import layout, table
from gaugeworks.storage.layout import by_task
from gaugeworks.storage.scratch import materialize
from tests.compare import get_physical_plan
from tests.scaling.volume import TASK_ROWS, Stored, largest_task


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    """Lower the per-task row limit so that a few thousand rows need more tasks than there are cores."""
    monkeypatch.setattr(tasks, "MAX_TASK_ROWS", TASK_ROWS)


@pytest.fixture
def stored_by(monkeypatch):
    """Record the physical plan and largest partition size of each DataFrame that a module materializes."""

    def spy_on(module):
        materializations = []

        def materialize_spy(df, folder=None):
            materializations.append(Stored(get_physical_plan(df), largest_task(df)))
            return materialize(df, folder)

        monkeypatch.setattr(module, "materialize", materialize_spy)
        return materializations

    return spy_on


@pytest.fixture
def largest_feeder(monkeypatch):
    """Write each row's pre-shuffle partition ID to `batch_id`; return a function giving the max rows per map task."""

    def by_task_spy(df, *args):
        return by_task(
            df.withColumn("batch_id", spark_partition_id().cast("string")), *args
        )

    for module in (layout, table):
        monkeypatch.setattr(module, "by_task", by_task_spy)
    return lambda df: df.groupBy("batch_id").count().agg(F.max("count")).first()[0]
