import random
import re
from itertools import pairwise

import pytest

from gaugeworks.llm import queries
from gaugeworks.llm.license_templates import TEMPLATES, Template
from gaugeworks.llm.licenses import TemplateCatalogue, find_notices, scan_licenses
from tests.compare import assert_rows, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_random_words,
    uses_python_udf,
    make_documents_df,
)

LICENSE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


def split(text):
    return re.findall(
        "[0-9a-z\x80-\U0010ffff]+", (text or "").encode().lower().decode()
    )


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_candidate_filters_have_no_false_negatives(spark, percent):
    rng = random.Random(percent)
    vocabulary = [f"w{i}" for i in range(6)]
    weights = range(6, 0, -1)
    templates = [
        Template(f"t{size}", " ".join(rng.choices(vocabulary, weights, k=size)))
        for size in (2, 3, 5, 8, 10)
    ]
    texts = [
        " ".join(rng.choices(vocabulary, weights, k=length)) for length in range(80)
    ]
    catalogue = TemplateCatalogue(templates, percent / 100)
    expected = []
    for doc_id, words in enumerate(map(split, texts)):
        for start in range(0, max(len(words) - catalogue.stride, 1), catalogue.stride):
            window = words[start : start + 2 * catalogue.stride + 1]
            for template_id, (label, text) in enumerate(templates):
                template_bigrams = set(pairwise(split(text)))
                if 100 * (
                    overlap := len(template_bigrams.intersection(pairwise(window)))
                ) >= percent * len(template_bigrams):
                    expected.append(
                        (
                            doc_id,
                            start,
                            start + len(window),
                            template_id,
                            label,
                            overlap / len(template_bigrams),
                        )
                    )
    assert len(expected) > 50
    assert_rows(find_notices(documents(spark, texts), catalogue), expected)


def test_detects_notices_regardless_of_position_and_line_wrapping(spark):
    rng = random.Random(1)
    texts = [
        " ".join(
            [
                *generate_random_words(rng, rng.randrange(300)),
                text.upper().replace(" ", "\n * "),
                "end",
            ]
        )
        for _, text in TEMPLATES
    ]
    reworded_notice = (
        TEMPLATES[1].text.replace("person", "party").replace("hereby ", "")
    )
    unrelated_text = "The license of the pilot was under study in the public library, with all files in general use."
    labels = collect_by_doc_id(
        scan_licenses(documents(spark, [*texts, reworded_notice, unrelated_text])),
        "notice_labels",
    )
    assert all(label in labels[doc_id] for doc_id, (label, _) in enumerate(TEMPLATES))
    assert (labels[len(texts)], labels[len(texts) + 1]) == (["mit"], [])


def test_unrelated_words_near_notice_do_not_add_labels(spark):
    texts = [
        "Tee mit Milch. Licensed under the Apache License, Version 2.0.",
        "Licensed under CC BY-NC 4.0. nd sa",
    ]
    assert collect_by_doc_id(
        scan_licenses(documents(spark, texts)), "notice_labels"
    ) == {0: ["apache"], 1: ["cc-by-nc"]}


def test_handles_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, "All rights reserved"), (20, "All rights reserved")] * 2,
    ]
    result_df = scan_licenses(make_documents_df(spark, rows))
    expected = [
        (doc_id, len(split(text)), float("rights" in split(text)))
        for doc_id, text in rows
    ]
    assert_rows(result_df.select("doc_id", "n_words", "score"), expected)
    assert not uses_python_udf(get_physical_plan(result_df))
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_mentions_require_consecutive_whole_words(spark):
    (row,) = scan_licenses(
        documents(
            spark, ["MIT-License, admit license; mit licensé; Apache_license mit"]
        )
    ).collect()
    assert row.mentions == [(0, "mit"), (6, "apache")]


def test_mentions_match_brute_force_on_sample_data(spark, medium_data):
    expected = []
    for doc_id, text in collect_by_doc_id(
        queries.read_table(spark, medium_data), "text"
    ).items():
        words = split(text)
        ngrams = (
            (start, " ".join(words[start : start + size]))
            for size in (2, 3)
            for start in range(len(words))
        )
        mentions = {
            start: LICENSE_PHRASES[ngram]
            for start, ngram in ngrams
            if ngram in LICENSE_PHRASES
        }
        position_bounds = min(mentions, default=None), max(mentions, default=None)
        expected.append(
            (
                doc_id,
                len(words),
                len(mentions),
                *position_bounds,
                ",".join(sorted(set(mentions.values()))),
            )
        )
    labels_df = queries.license_labels(spark, medium_data)
    assert_rows(labels_df.drop("labels", "score"), expected)
    assert not labels_df.filter("labels LIKE '%cc-by-nc%' AND n_base = 0").isEmpty()
