import random
from bisect import bisect_left

import pytest
from pyspark.sql.functions import col

from gaugeworks.llm.batches import slice_by_size
from gaugeworks.llm.components import connected_components
from gaugeworks.llm.relations import (
    count_below,
    skew_aware_join,
    deduplicate_by_id,
    store,
    with_offsets,
)
from gaugeworks.operators.frames import create_local_dataframe
from tests.compare import assert_rows
from tests.llm.corpus import make_documents_df


def test_deduplicate_by_id_keeps_one_row_per_id(spark):
    docs_df = make_documents_df(
        spark,
        [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (3, "c"), (None, "d")],
    )
    assert deduplicate_by_id(docs_df).columns == docs_df.columns
    assert_rows(
        deduplicate_by_id(docs_df).select("doc_id", "text"),
        [(1, "b"), (2, None), (3, "c")],
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_aware_join_matches_standard_join(spark, join_route, how):
    skewed_df = create_local_dataframe(
        spark, [(key,) for key in [0] * 9 + [7] * 5 + [1, 2, 8, None]], "key long"
    )
    lookup_df = spark.range(5).select(
        col("id").alias("key"), (col("id") * 2).alias("twice")
    )
    assert_rows(
        skew_aware_join(skewed_df, store(lookup_df), "key", how),
        skewed_df.join(lookup_df, "key", how).collect(),
    )


@pytest.mark.parametrize("bounds", [[], [3], [1, 1, 4, 6], [0, 2, 3, 3, 3, 5, 7]])
def test_count_below_matches_bisect_left(spark, bounds):
    result_df = spark.range(9).select("id", count_below(bounds, col("id")))
    assert_rows(result_df, [(value, bisect_left(bounds, value)) for value in range(9)])


def test_offsets_are_exclusive_prefix_sums_per_group(spark):
    df = spark.range(200).selectExpr(
        "id AS doc_id", "id % 2 AS side", "id % 7 + 1 AS size"
    )
    running_totals = {0: 0, 1: 0}
    for row in (
        with_offsets(df, "side", col("size"), "offset").orderBy("offset").collect()
    ):
        assert row.offset == running_totals[row.side]
        running_totals[row.side] += row.size


def test_slice_by_size_covers_each_item_exactly_once():
    assert list(slice_by_size([4, 4, 4, 30, 0, 1], 10)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
    ]
    assert not list(slice_by_size([], 10))


def test_connected_components_of_chain_and_star_with_large_hub_id(spark):
    chain = random.Random(1).sample(range(-10, 20), 30)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((999, leaf) for leaf in range(100, 120)),
        (50, 50),
        (None, 3),
    ]
    expected = [(node, -10) for node in range(-9, 20)] + [
        (node, 100) for node in (*range(101, 120), 999)
    ]
    assert_rows(
        connected_components(
            create_local_dataframe(spark, edges * 2, "a long, b long")
        ).rows,
        expected,
    )
