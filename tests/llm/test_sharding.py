import random
import zlib
from collections import Counter, defaultdict

from gaugeworks.llm import queries
from gaugeworks.llm.sharding import assign_shards, shard_by_text
from gaugeworks.operators.frames import create_local_dataframe
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    make_documents_df,
)


def assert_shards_balanced(rows, num_shards, tolerance=0.02):
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in rows:
        shard_sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    mean_size = shard_sizes.total() / num_shards
    assert set(shard_sizes) <= set(range(num_shards))
    assert all(
        abs(shard_sizes[shard] - mean_size)
        <= tolerance * mean_size + max(row.size for row in rows)
        for shard in range(num_shards)
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_label_propagation_reduces_edge_cut_on_community_graph(spark):
    rng = random.Random(1)
    nodes_df = create_local_dataframe(
        spark,
        [(doc_id, rng.randint(5, 15)) for doc_id in range(600)],
        "doc_id long, size long",
    )
    edges = [
        (doc_id, doc_id // 6 * 6 + rng.randrange(6))
        for doc_id in range(600)
        for _ in range(2)
    ]
    edges_df = create_local_dataframe(
        spark, [*edges, (1, None), (1, 10**6)], "doc_id long, other_id long"
    )
    cut_sizes = []
    for rounds in (0, 4):
        rows = assign_shards(nodes_df, edges_df, 4, slack=0.2, rounds=rounds).collect()
        assert_shards_balanced(rows, 4, 0.2)
        shard_by_doc = {row.doc_id: row.shard for row in rows}
        assert len(shard_by_doc) == len(rows) == 600
        cut_sizes.append(
            sum(shard_by_doc[src] != shard_by_doc[dst] for src, dst in edges)
        )
    assert cut_sizes[1] < 0.4 * cut_sizes[0]


def test_splits_skewed_group_to_keep_shards_balanced(spark, join_route):
    texts = ["hot text" if i % 3 == 0 else f"text {i}" for i in range(900)]
    assert_shards_balanced(shard_by_text(documents(spark, texts), 8).collect(), 8)


def test_handles_edge_case_rows(spark):
    sharded_df = shard_by_text(
        make_documents_df(
            spark, [*enumerate(EDGE_CASE_TEXTS), (3, "Word"), (None, "no id")]
        ),
        40,
    )
    assert_shards_balanced(sharded_df.collect(), 40)
    contents = enumerate((text or "").encode() for text in EDGE_CASE_TEXTS)
    expected = [(doc_id, len(data) + 16, zlib.crc32(data)) for doc_id, data in contents]
    assert_rows(sharded_df.select("doc_id", "size", "text_crc32"), expected)


def test_handles_empty_input(spark):
    assert shard_by_text(documents(spark, []), 3).isEmpty()


def test_colocates_identical_texts_in_sample_data(spark, medium_data):
    rows = queries.balanced_shards(spark, medium_data).collect()
    assert_shards_balanced(rows, queries.NUM_SHARDS)
    texts = collect_by_doc_id(queries.read_table(spark, medium_data), "text")
    text_to_shards = defaultdict(set)
    for row in rows:
        text_to_shards[texts[row.doc_id]].add(row.shard)
    assert len(text_to_shards) < len(rows) == len(texts)
    assert all(len(shards) == 1 for shards in text_to_shards.values())
