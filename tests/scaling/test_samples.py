import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, lit, row_number, xxhash64

from gaugeworks.audits import deliveries
from gaugeworks.storage.scratch import materialize
from tests.compare import assert_rows, collect_rows
from tests.scaling.volume import raw_rows


@pytest.fixture
def shortlists(monkeypatch):
    """Record the number of candidate rows in each sampling attempt."""
    candidate_counts = []

    def materialize_spy(df):
        if "row_id" in df.columns:
            candidate_counts.append(df.count())
        return materialize(df)

    monkeypatch.setattr(deliveries, "materialize", materialize_spy)
    return candidate_counts


def assert_sample_matches_full_sort(raw_df, sample_size):
    window = Window.partitionBy(*deliveries.SOURCE_FILE).orderBy(
        xxhash64(lit(0), "row_id")
    )
    expected_df = raw_df.withColumn("draw", row_number().over(window)).filter(
        col("draw") <= sample_size
    )
    assert_rows(
        deliveries.sample_per_file(raw_df, sample_size).select("row_id"),
        collect_rows(expected_df.select("row_id")),
    )


def test_sampling_large_file_sorts_only_candidate_rows(spark, shortlists):
    assert_sample_matches_full_sort(raw_rows(spark, 50_000, on="if(id < 5, 1, 2)"), 20)
    assert len(shortlists) == 1 and shortlists[0] < 250


def test_sampling_retries_when_file_has_too_few_candidates(
    spark, shortlists, monkeypatch
):
    monkeypatch.setattr(deliveries, "SHORTLIST_FACTOR", 2)
    assert_sample_matches_full_sort(raw_rows(spark, 5000, on="id % 50"), 1)
    assert len(shortlists) > 1
