import hashlib
import random

import duckdb
import pytest

from gaugeworks.llm import exact_dedup, queries
from tests.compare import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_documents_df


def brute_force_exact_dedup(texts, normalize=bytes, select_id=min):
    contents = [normalize((text or "").encode()) for text in texts]
    for doc_id, content in enumerate(contents):
        matching_ids = [
            other_id
            for other_id, candidate in enumerate(contents)
            if candidate == content
        ]
        yield doc_id, select_id(matching_ids), len(matching_ids), doc_id == select_id(
            matching_ids
        ), hashlib.sha256(content).hexdigest()


def test_merge_runs_keeps_smallest_id_of_verified_duplicates():
    runs = [
        [(1, 3, b"x", 9, 1), (2, 3, b"z", 4, 1)],
        [(1, 3, b"x", 5, 2), (1, 3, b"y", 1, 1)],
        [],
    ]
    assert list(exact_dedup.merge_runs(runs)) == [
        (1, 3, b"x", 5, 3),
        (1, 3, b"y", 1, 1),
        (2, 3, b"z", 4, 1),
    ]


@pytest.mark.parametrize("fan_in", [2, 3, 16])
def test_deduplicates_skewed_texts_across_many_merge_nodes(
    spark, monkeypatch, join_route, fan_in
):
    monkeypatch.setattr(exact_dedup, "NODE_ENTRIES", 10)
    rng = random.Random(1)
    texts = ["hot" if i % 3 == 0 else str(rng.randrange(150)) for i in range(300)]
    assert_rows(
        exact_dedup.find_exact_duplicates(documents(spark, texts), fan_in=fan_in),
        brute_force_exact_dedup(texts),
    )


def test_hash_collisions_are_not_treated_as_duplicates(spark):
    texts = ["ab", "ba", "ab", "abc"]
    assert_rows(
        exact_dedup.find_exact_duplicates(documents(spark, texts), digest=len),
        brute_force_exact_dedup(texts),
    )


def test_handles_edge_cases_with_ignore_case_and_keep_largest(spark):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "É", "é"]
    result_df = exact_dedup.find_exact_duplicates(
        documents(spark, texts), ignore_case=True, keep_largest=True
    )
    assert_rows(result_df, brute_force_exact_dedup(texts, bytes.lower, max))


def test_drop_exact_duplicates_preserves_schema_and_keeps_one_row_per_group(spark):
    docs_df = make_documents_df(
        spark,
        [
            (-(2**63), "a"),
            (1, "a"),
            (2, "b"),
            (2, "b"),
            (None, "c"),
            (3, None),
            (4, ""),
        ],
    )
    deduplicated_df = exact_dedup.drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows(
        deduplicated_df.select("doc_id", "text"), [(-(2**63), "a"), (2, "b"), (3, None)]
    )


def test_handles_empty_input(spark):
    assert exact_dedup.drop_exact_duplicates(documents(spark, [])).isEmpty()


def test_matches_reference_sql_on_sample_data(spark, medium_data):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{medium_data}/documents.parquet'"
        )
        expected = connection.sql(queries.EXACT_DUPLICATE_GROUPS_SQL).fetchall()
    assert_rows(queries.exact_duplicate_groups(spark, medium_data), expected)
