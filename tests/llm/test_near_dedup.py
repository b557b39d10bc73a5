import random
from itertools import combinations

import numpy as np
import pytest

from gaugeworks.llm import near_dedup, own_shingles, queries, superminhash
from gaugeworks.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_random_words,
    make_documents_df,
)


def brute_force_near_dedup(rows, threshold_percent):
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        } - {()}
    component_ids = {doc_id: doc_id for doc_id in shingles}
    for left_id, right_id in combinations(shingles, 2):
        overlap = len(shingles[left_id] & shingles[right_id])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingles[left_id]) + len(shingles[right_id]) - overlap
        ):
            min_root, max_root = sorted(
                (component_ids[left_id], component_ids[right_id])
            )
            component_ids = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in component_ids.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in component_ids.items()
    ]


def edited(rng, words, num_edits):
    words = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{rng.random()}"
    return words


def ranks_without_early_stopping(elements, signature_size):
    signature = [2**64 - 1] * signature_size
    for element in elements.tolist():
        permutation = list(range(signature_size))
        for level in range(signature_size):
            random_bits = int(
                superminhash._splitmix64(
                    np.array(
                        [(element + level * superminhash._GOLDEN_GAMMA) % 2**64],
                        np.uint64,
                    )
                )[0]
            )
            swap_index = level + (
                (random_bits & 0xFFFFFF) * (signature_size - level) >> 24
            )
            permutation[level], permutation[swap_index] = (
                permutation[swap_index],
                permutation[level],
            )
            signature[permutation[level]] = min(
                signature[permutation[level]], level << 48 | random_bits >> 16
            )
    return signature


def test_early_stopping_does_not_change_signatures():
    sets = [
        np.random.default_rng(size).integers(0, 2**64, size, np.uint64)
        for size in (40, 0, 1, 2, 7, 300)
    ]
    assert superminhash.compute_signatures(sets, 24).tolist() == [
        ranks_without_early_stopping(elements, 24) for elements in sets
    ]


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = np.random.default_rng(1).integers(0, 2**64, (1500, 40), np.uint64)
    estimates = (
        superminhash.compute_signatures(unions[:, :30], 128)
        == superminhash.compute_signatures(unions[:, 10:], 128)
    ).mean(1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.65 * 0.5 * 0.5 / 128


def test_clusters_and_chains_across_many_blocks_match_brute_force(
    spark, monkeypatch, join_route
):
    monkeypatch.setattr(near_dedup, "BLOCK_WEIGHT", 12_000)
    rng = random.Random(3)
    dense_base, sparse_base, chain_words = (
        generate_random_words(rng, 200) for _ in range(3)
    )
    texts = [
        edited(rng, dense_base, rng.choice([1, 1, 1, 3, 4])) for _ in range(60)
    ] + [dense_base] * 10
    texts += [edited(rng, sparse_base, 2) for _ in range(50)]
    texts += [chain_words := edited(rng, chain_words, 2) for _ in range(12)]
    texts = [" ".join(words) for words in rng.sample(texts, len(texts))]
    expected = brute_force_near_dedup(enumerate(texts), 85)
    assert 5 < sum(is_canonical for *_, is_canonical in expected) < 60
    assert_rows(
        find_near_duplicates(documents(spark, texts), SimilarityConfig(0.85)), expected
    )


def test_candidates_sharing_only_boilerplate_are_pruned_before_all_pairs_comparison(
    spark, monkeypatch
):
    monkeypatch.setattr(near_dedup, "BLOCK_WEIGHT", 12_000)
    monkeypatch.setattr(own_shingles, "_AT_ONCE", 5_000)
    original_verify = near_dedup._verified
    candidate_counts = []

    def verify_spy(candidates_df, similarity):
        candidate_counts.append(candidates_df.select("doc_id").distinct().count())
        return original_verify(candidates_df, similarity)

    monkeypatch.setattr(near_dedup, "_verified", verify_spy)
    boilerplate = generate_random_words(random.Random(1), 100)
    texts = [
        " ".join([*boilerplate, *(f"own{doc_id}x{i}" for i in range(20))])
        for doc_id in range(300)
    ]
    texts += [text + " more" for text in texts[:5]]
    assert_rows(
        find_near_duplicates(documents(spark, texts), SimilarityConfig(0.85)),
        brute_force_near_dedup(enumerate(texts), 85),
    )
    assert candidate_counts[0] > 290 and 0 < candidate_counts[1] <= 10


def test_handles_edge_case_texts_and_pairs_at_similarity_threshold(spark):
    def make_text(prefix, num_shingles):
        return " ".join(f"{prefix}{i}" for i in range(num_shingles + 4))

    texts = [
        make_text("x", 100),
        make_text("x", 85),
        make_text("y", 100),
        make_text("y", 84),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    texts += [EDGE_CASE_TEXTS[-1] + " more", "a b", "b a", "A\tb"]
    result_df = find_near_duplicates(documents(spark, texts), SimilarityConfig(0.85))
    assert_rows(result_df, brute_force_near_dedup(enumerate(texts), 85))
    assert [
        collect_by_doc_id(result_df, "component_id")[doc_id] for doc_id in (1, 3)
    ] == [0, 3]


def test_drop_near_duplicates_preserves_schema_and_keeps_one_row_per_group(spark):
    docs_df = make_documents_df(
        spark,
        [(5, "a b"), (-1, "A b"), (2, "c"), (2, "c"), (None, "d"), (3, None), (4, "")],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows(deduplicated_df.select("doc_id"), [(-1,), (2,), (3,), (4,)])


def test_handles_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_matches_brute_force_on_sample_data(spark, medium_data):
    rows = queries.read_table(spark, medium_data).select("doc_id", "text").collect()
    assert_rows(
        queries.near_duplicate_groups(spark, medium_data),
        brute_force_near_dedup(rows, 85),
    )
