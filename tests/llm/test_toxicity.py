"""Tests for toxicity scoring and training. The insults and their misspellings are synthetic."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from gaugeworks.llm import queries
from gaugeworks.llm.lexicon import LexiconAutomaton, max_edit_distance
from gaugeworks.llm.toxic_terms import Lexicon
from gaugeworks.llm.toxicity import ToxicityModel, drop_toxic, score_toxicity
from gaugeworks.llm.toxicity_training import fit_toxicity
from gaugeworks.operators.frames import create_local_dataframe
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_words,
    make_documents_df,
)

MODEL = ToxicityModel(
    Lexicon(frozenset({"nitwit", "dunderhead", "dolt"}), harmless=frozenset({"bolt"}))
)
LABELS_SCHEMA = "doc_id long, toxic int"


def distance(source, target):
    row = list(range(len(target) + 1))
    for source_char in source:
        prev_row, row = row, [row[0] + 1]
        for i, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[i + 1] + 1,
                    prev_row[i] + (source_char != target_char),
                )
            )
    return row[-1]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.text("ab", min_size=1, max_size=11), max_size=8),
    st.lists(st.text("abc", max_size=12), max_size=9),
)
def test_automaton_finds_nearest_term_by_edit_distance(terms, words):
    automaton = LexiconAutomaton(terms)
    for word in [*words, *(term[1:] + "c" for term in terms)]:
        candidates = [
            (edits, term)
            for term in terms
            if (edits := distance(word, term)) <= max_edit_distance(term)
        ]
        assert automaton.nearest(word) == (
            min(candidates)[::-1] if candidates else None
        )


@pytest.mark.parametrize(
    ("text", "toxic"),
    [
        ("What a NITWIT!", True),
        ("You n1twit.", True),
        ("Such a dunderhed, such a n*twit.", True),
        ("I said you are a dolt.", True),
        ('The witness said "you nitwit" and left.', False),
        ("The word dunderhead is old.", False),
        ("> what a dolt\nPlease stay polite.", False),
        ("You need a bolt and another bolt.", False),
    ],
)
def test_flags_abuse_including_misspellings_but_not_quotations(text, toxic):
    assert (MODEL.judge(text)[0] >= 0.5) == toxic


def test_handles_edge_case_rows(spark):
    clean_rows = list(enumerate(EDGE_CASE_TEXTS))
    toxic_rows = [(20, "dolt"), (20, "dolt"), (None, EDGE_CASE_TEXTS[-1] + " you dolt")]
    docs_df = make_documents_df(spark, clean_rows + toxic_rows)
    predictions_df = score_toxicity(docs_df, MODEL).selectExpr(
        "doc_id", "score >= 0.5", "score BETWEEN 0 AND 1"
    )
    assert_rows(
        predictions_df,
        [
            (doc_id, (doc_id, text) in toxic_rows, True)
            for doc_id, text in clean_rows + toxic_rows
        ],
    )
    assert drop_toxic(docs_df, MODEL).dtypes == docs_df.dtypes
    assert_rows(drop_toxic(docs_df, MODEL).select("doc_id", "text"), clean_rows)


def test_near_duplicate_toxic_texts_do_not_add_benign_words_to_lexicon(spark):
    rng = random.Random(1)
    texts = [
        " ".join(generate_random_words(rng, 40) + ["dunderhead"] * (doc_id < 20))
        for doc_id in range(200)
    ]
    duplicated_text = " ".join(
        ["innocent", "dunderhead", *generate_random_words(rng, 200)]
    )
    texts += [f"{duplicated_text} {i}" for i in range(30)] + EDGE_CASE_TEXTS
    labels = [
        (doc_id, int("dunderhead" in (text or ""))) for doc_id, text in enumerate(texts)
    ]
    labels += [(0, 0), (50, None), (None, 1), (10**6, 1)]
    model = fit_toxicity(
        documents(spark, texts), create_local_dataframe(spark, labels, LABELS_SCHEMA)
    )
    assert model.lexicon.terms == {"dunderhead"}
    assert model.judge("innocent")[0] < 0.5 < model.judge("you dunderheads")[0]


def test_fit_without_labels_uses_only_seed_terms(spark):
    model = fit_toxicity(
        documents(spark, []),
        create_local_dataframe(spark, [], LABELS_SCHEMA),
        seed_terms=["Dolt"],
    )
    assert model == ToxicityModel(Lexicon(frozenset({"dolt"})))
    assert score_toxicity(documents(spark, []), model).isEmpty()


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, medium_data, tmp_path
):
    labels_df = queries.read_table(spark, medium_data, "labels")
    flipped_label = when(queries.is_held_out(), 1 - col("toxic")).otherwise(
        col("toxic")
    )
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    queries.read_table(spark, medium_data).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    scores_df = queries.toxicity_scores(spark, medium_data)
    assert_rows(queries.toxicity_scores(spark, str(tmp_path)), scores_df.collect())
    predictions_and_labels = (
        scores_df.filter("held_out")
        .join(labels_df, "doc_id")
        .select("predicted", "toxic")
        .collect()
    )
    assert sum(
        prediction == label for prediction, label in predictions_and_labels
    ) >= 0.95 * len(predictions_and_labels)
    assert (
        predictions_and_labels.count((1, 1))
        >= 0.8 * sum(label for _, label in predictions_and_labels)
        > 0
    )
