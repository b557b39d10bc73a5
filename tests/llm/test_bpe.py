import hashlib
import os
import sys
import unicodedata
from itertools import product

import numpy as np
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugeworks.llm import bpe, queries
from gaugeworks.llm.bpe_automaton import NONE, START, compile_merges
from gaugeworks.llm.tokenizer import WORD_BPE_FILE, load_tokenizer
from gaugeworks.operators.frames import create_local_dataframe
from tests.compare import assert_rows, get_physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_documents_df

BYTE_BPE = "byte_bpe_50k.json"
EDGE_CASE_INPUTS = [
    "a<|endoftext|>b <|startoftext|><|ENDOFTEXT|>",
    "it's WE'LL ''s 12.5%",
    "!" * 999,
    "ab" * 500,
    "  x  \n\n y ",
]


def load_reference_tokenizer(name):
    return tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], name)
    )


@st.composite
def merge_lists(draw):
    """Generate BPE merge rules over the base symbols 0 and 1, each producing a new token."""
    num_merges = draw(st.integers(0, 9))
    return [
        (draw(st.integers(0, new_id - 1)), draw(st.integers(0, new_id - 1)), new_id)
        for new_id in range(2, 2 + num_merges)
    ]


def apply_merges_sequentially(symbols, merges):
    for left, right, merged in merges:
        output = []
        for token in symbols:
            output[-1:] = (
                [merged]
                if output[-1:] == [left] and token == right
                else [*output[-1:], token]
            )
        symbols = output
    return symbols


@settings(max_examples=300, deadline=None)
@given(merge_lists(), st.lists(st.integers(0, 1), max_size=25))
def test_automaton_paths_match_sequential_merges(merges, word):
    automaton = compile_merges([0, 1], merges, 2 + len(merges))
    expected = apply_merges_sequentially(word, merges)
    actual = automaton.paths(np.array(word * 2, int), np.arange(3) * len(word))
    assert actual == (expected * 2, [0, len(expected), 2 * len(expected)])


@settings(max_examples=40, deadline=None)
@given(merge_lists())
def test_automaton_accepts_exactly_the_canonical_encodings(merges):
    automaton = compile_merges([0, 1], merges, 2 + len(merges))
    token_symbols = [[0], [1]]
    for left, right, _ in merges:
        token_symbols.append(token_symbols[left] + token_symbols[right])
    for tokens in product(range(len(token_symbols)), repeat=3):
        state = START
        for token in tokens:
            state = (
                automaton.step(state, token)
                if state != NONE and automaton.length[token]
                else NONE
            )
        word = [symbol for token in tokens for symbol in token_symbols[token]]
        assert (state != NONE) == (
            apply_merges_sequentially(word, merges) == list(tokens)
        )


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError, match="later merge"):
        compile_merges([0, 1], [(3, 0, 2), (0, 1, 3)], 4)


@pytest.mark.parametrize("name", [WORD_BPE_FILE, BYTE_BPE])
def test_encoding_matches_reference_for_all_assigned_code_points(name):
    assigned_chars = [
        c
        for c in map(chr, range(sys.maxunicode))
        if unicodedata.category(c) not in ("Cn", "Cs", "Co")
    ]
    texts = [
        " ".join(f"A{c}." for c in assigned_chars[start : start + 50])
        for start in range(0, len(assigned_chars), 50)
    ]
    expected = load_reference_tokenizer(name).encode_batch(
        texts, add_special_tokens=False
    )
    for text, ids, encoding in zip(
        texts, load_tokenizer(name).encode(texts).to_pylist(), expected, strict=True
    ):
        assert ids == encoding.ids, ascii(text)


@pytest.mark.parametrize("name", [WORD_BPE_FILE, BYTE_BPE])
def test_encode_and_decode_match_reference_on_edge_cases(spark, name):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *EDGE_CASE_INPUTS]),
        (3, "Word"),
        (None, "no id"),
    ]
    docs_df = make_documents_df(spark, rows)
    tokenizer = load_tokenizer(name)
    reference = load_reference_tokenizer(name)
    expected = [
        (doc_id, reference.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    encoded_df = bpe.encode(docs_df, tokenizer)
    assert_rows(encoded_df, expected)
    assert_rows(
        bpe.decode(encoded_df, tokenizer),
        [(doc_id, reference.decode(ids, False)) for doc_id, ids in expected],
    )
    assert_rows(
        bpe.count_tokens(docs_df, tokenizer),
        [(doc_id, len(ids)) for doc_id, ids in expected],
    )


def test_byte_level_round_trip_is_lossless(spark):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_INPUTS]
    result_df = bpe.round_trip(documents(spark, texts), load_tokenizer(BYTE_BPE))
    assert_rows(
        result_df.drop("ids"),
        [(doc_id, text or "") for doc_id, text in enumerate(texts)],
    )
    assert "Exchange" not in get_physical_plan(result_df)


def test_decode_skips_null_and_unknown_token_ids(spark):
    encoded_df = create_local_dataframe(
        spark, [(1, None), (2, [None, 64, -1, 10**6])], "doc_id long, ids array<int>"
    )
    assert_rows(bpe.decode(encoded_df, load_tokenizer(BYTE_BPE)), [(1, ""), (2, "a")])


def test_handles_empty_input(spark):
    assert bpe.round_trip(documents(spark, []), load_tokenizer()).isEmpty()


def test_token_digests_match_reference_on_sample_data(spark, small_data):
    reference = load_reference_tokenizer(WORD_BPE_FILE)
    expected = []
    for doc_id, text in (
        queries.read_table(spark, small_data).select("doc_id", "text").collect()
    ):
        ids = reference.encode(text, add_special_tokens=False).ids
        digests = (
            hashlib.sha256(s.encode()).hexdigest()
            for s in (" ".join(map(str, ids)), reference.decode(ids, False))
        )
        expected.append((doc_id, len(ids), *digests))
    assert_rows(queries.token_digests(spark, small_data), expected)
