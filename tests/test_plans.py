"""Physical plan checks for queries whose cost scales with the number of readings."""

import re

from gaugeworks.audits.queries import layer_reconciliation
from tests.compare import get_physical_plan


def test_reconciliation_shuffles_reading_keys_once_after_partial_aggregation(
    spark, small_data
):
    plan = get_physical_plan(layer_reconciliation(spark, small_data))
    assert len(re.findall(r"hashpartitioning\([^)]*event_timestamp", plan)) == 1
    assert "partial_collect_set" in plan and "Window" not in plan
