import random
from collections import defaultdict

import pytest
from pyspark.errors import SparkRuntimeException

from gaugeworks.llm import bpe
from gaugeworks.llm.packing import (
    SequenceSizes,
    assemble_sequences,
    pack_best_fit,
    build_sequences,
    pack,
    pack_documents,
)
from gaugeworks.llm.tokenizer import load_tokenizer
from gaugeworks.operators.frames import create_local_dataframe
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    make_documents_df,
)

LENGTHS_SCHEMA = "doc_id long, n_tokens long"


def test_best_fit_selects_tightest_bin_across_all_capacities():
    sizes = SequenceSizes((10, 20), overhead=0, attention_parity=100)
    assert pack_best_fit([15, 7, 3], sizes) == [
        (0, 0, 20, 15),
        (1, 0, 10, 10),
        (1, 7, 10, 10),
    ]


def test_best_fit_opens_lowest_cost_capacity_and_shrinks_bins_to_fit():
    high_overhead_sizes = SequenceSizes((12, 20), overhead=1000)
    assert pack_best_fit([9, 9], high_overhead_sizes) == [
        (0, 0, 20, 18),
        (0, 9, 20, 18),
    ]
    assert pack_best_fit([11, 11], high_overhead_sizes) == [
        (0, 0, 12, 11),
        (1, 0, 12, 11),
    ]


def test_packs_every_token_once_with_little_padding(spark):
    rng = random.Random(1)
    lengths = [
        (doc_id, 700 if doc_id % 3 == 0 else int(rng.lognormvariate(6, 1.3)) + 1)
        for doc_id in range(3000)
    ]
    lengths_df = create_local_dataframe(spark, lengths, LENGTHS_SCHEMA)
    packed_chunks = pack(lengths_df, pool_pieces=1000).collect()
    tokens_by_doc = defaultdict(int)
    tokens_by_sequence = defaultdict(int)
    for chunk in sorted(packed_chunks, key=lambda chunk: chunk.token_start):
        assert (
            chunk.token_start == tokens_by_doc[chunk.doc_id]
            and chunk.token_start % 8192 == 0
        )
        tokens_by_doc[chunk.doc_id] += chunk.n_tokens
    for chunk in sorted(packed_chunks, key=lambda chunk: chunk.position):
        assert chunk.position == tokens_by_sequence[chunk.sequence_id]
        tokens_by_sequence[chunk.sequence_id] += chunk.n_tokens
    assert tokens_by_doc == dict(lengths)
    for chunk in packed_chunks:
        assert chunk.filled == tokens_by_sequence[chunk.sequence_id]
        assert chunk.capacity == min(
            size for size in SequenceSizes().capacities if size >= chunk.filled
        )
    assert sum(tokens_by_sequence.values()) > 0.99 * sum(
        {chunk.sequence_id: chunk.capacity for chunk in packed_chunks}.values()
    )
    assert_rows(pack(lengths_df.repartition(7), pool_pieces=1000), packed_chunks)


def test_handles_missing_lengths_and_duplicate_ids(spark):
    lengths_df = create_local_dataframe(
        spark, [(1, None), (2, 0), (3, 5), (3, 6), (None, 4)], LENGTHS_SCHEMA
    )
    assert_rows(
        pack(lengths_df),
        [(1, 0, 0, *[None] * 4), (2, 0, 0, *[None] * 4), (3, 0, 6, 0, 0, 512, 6)],
    )
    assert pack(lengths_df.limit(0)).isEmpty()


def test_edge_case_documents_round_trip_through_packed_sequences(spark):
    docs_df = documents(spark, EDGE_CASE_TEXTS)
    tokenizer = load_tokenizer()
    eos_token_id = tokenizer.special["<|endoftext|>"]
    encoded_df = bpe.encode(docs_df, tokenizer)
    packed_df = pack_documents(docs_df, tokenizer)
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, encoded_df, eos_token_id).collect()
    }
    restored_ids = defaultdict(list)
    for chunk in packed_df.orderBy("token_start").collect():
        sequence = sequences[chunk.sequence_id]
        assert (
            len(sequence.ids) == chunk.capacity and chunk.position in sequence.positions
        )
        restored_ids[chunk.doc_id] += sequence.ids[
            chunk.position : chunk.position + chunk.n_tokens
        ]
    assert restored_ids == {
        doc_id: [*ids, eos_token_id]
        for doc_id, ids in collect_by_doc_id(encoded_df, "ids").items()
    }


def test_duplicate_encodings_do_not_exceed_sequence_capacity(spark):
    packed_df = pack(
        create_local_dataframe(spark, [(1, 3), (2, 1)], LENGTHS_SCHEMA),
        SequenceSizes((5,)),
    )
    rows = [(1, [7, 8]), (1, [7, 8]), (2, None)]
    schema = "doc_id long, ids array<int>"
    assert assemble_sequences(
        packed_df, create_local_dataframe(spark, rows, schema), 0
    ).collect() == [(0, [7, 8, 0, 0, 0], [0, 3], 4)]
    with pytest.raises(SparkRuntimeException, match="not those that were packed"):
        assemble_sequences(
            packed_df, create_local_dataframe(spark, [*rows, (1, [9, 9])], schema), 0
        ).collect()


def test_build_sequences_deduplicates_by_doc_id(spark):
    docs_df = make_documents_df(
        spark, [(1, "a b c"), (1, "z"), (1, "z"), (None, "y"), (2, None)]
    )
    tokenizer = load_tokenizer()
    (token_id,) = tokenizer.encode(["z"])[0].as_py()
    assert build_sequences(docs_df, tokenizer, -1, SequenceSizes((4,))).collect() == [
        (0, [token_id, -1, -1, -1], [0, 2], 3)
    ]
