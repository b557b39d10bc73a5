"""Tests for the corpus pipeline. The injected insults and email addresses are synthetic."""

import random

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from gaugeworks.llm.queries import read_table
from gaugeworks.operators.frames import create_local_dataframe
from gaugeworks.storage.scratch import materialize
from tests.llm.corpus import collect_by_doc_id, generate_random_words, make_documents_df


@pytest.fixture
def write_folder(spark, tmp_path):
    def write_tables(rows, labels):
        docs_df = make_documents_df(spark, rows).withColumn(
            "n_chars", length("text").cast("long")
        )
        docs_df.write.parquet(str(tmp_path / "documents.parquet"))
        create_local_dataframe(spark, labels, "doc_id long, toxic int").write.parquet(
            str(tmp_path / "labels.parquet")
        )
        return str(tmp_path)

    return write_tables


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, write_folder):
    rng = random.Random(1)
    texts = [
        " ".join(generate_random_words(rng, 120) + ["dunderhead"] * (doc_id < 15))
        for doc_id in range(100)
    ]
    texts += [
        texts[20].replace("ba", "BA"),
        texts[21] + " end",
        "mail jo [at] example [dot] org",
        None,
        "",
    ]
    rows = [*enumerate(texts), (30, texts[30]), (None, "no id")]
    data_dir = write_folder(rows, [(doc_id, int(doc_id < 15)) for doc_id in range(100)])
    docs_df = read_table(spark, data_dir)
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == read_table(spark, data_dir).dtypes
        ids_by_stage[name] = set(collect_by_doc_id(docs_df, "text"))
    assert ids_by_stage["toxicity"] == {None, *range(15, 105)}
    assert ids_by_stage["toxicity"] - ids_by_stage["exact_dedup"] == {None, 100, 104}
    assert ids_by_stage["exact_dedup"] - ids_by_stage["near_dedup"] == {101}
    assert collect_by_doc_id(docs_df, "text") == {
        doc_id: texts[doc_id] for doc_id in ids_by_stage["near_dedup"]
    } | {102: "mail [EMAIL]"}
    assert collect_by_doc_id(docs_df, "n_chars")[102] == len("mail [EMAIL]")
    result_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    assert sorted(row.doc_id for row in result_df.collect()) == sorted(
        ids_by_stage["pii"]
    )


def test_handles_empty_input(spark, write_folder):
    assert corpus_pipeline.run(spark, write_folder([], [])).isEmpty()
