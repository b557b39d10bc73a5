"""Tests for chat formatting and loss masking. All conversations are synthetic."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql.functions import lit

from gaugeworks.llm import chat, queries
from gaugeworks.operators.frames import create_local_dataframe
from tests.compare import assert_rows, get_physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, uses_python_udf


def turns(spark, rows):
    df = create_local_dataframe(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    return df.withColumns(
        dict.fromkeys(["body", "number", "ends", "transcript"], lit("extra"))
    )


def expected_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, messages in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(messages))
        assistant_text = "".join(
            text for *_, role, text in sorted(messages) if role == "assistant"
        )
        transcript_digest, assistant_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        )
        yield conv_id, len(messages), transcript_digest, len(
            assistant_text
        ), assistant_digest


def test_each_reply_becomes_an_example_with_loss_on_that_reply_only(spark):
    messages = [
        ("user", "Hi"),
        ("assistant", "Yes 😀?"),
        ("user", "Go"),
        ("assistant", "</turn>"),
        ("user", "Bye"),
    ]
    turns_df = turns(
        spark, [(1, i, *message) for i, message in reversed(list(enumerate(messages)))]
    )
    first, second = chat.expand_replies(turns_df).orderBy("n_turns").collect()
    assert (
        first.text
        == "<role>user</role>\n<turn>Hi</turn>\n<role>assistant</role>\n<turn>Yes 😀?</turn>\n"
    )
    assert second.text.startswith(first.text) and "Bye" not in second.text
    loss_spans = [
        (row.n_turns, row.is_last, row.text[row.loss_start : row.loss_end])
        for row in (first, second)
    ]
    assert loss_spans == [(2, False, "Yes 😀?"), (4, True, "<\\/turn>")]


def test_round_trip_preserves_delimiters_in_texts_and_roles(spark):
    rng = random.Random(1)
    fragments = [
        "<",
        ">",
        "/",
        "\\",
        "turn",
        "role",
        "\n",
        "\r",
        "$1",
        "<turn>",
        "</turn>\n",
        "</role>\n<turn>",
        "<\\role>",
    ]

    def make_fuzz_string():
        return "".join(rng.choices(fragments, k=rng.randrange(9)))

    rows = [
        (
            i // 5,
            i % 5,
            rng.choice(["assistant", make_fuzz_string()]),
            make_fuzz_string(),
        )
        for i in range(1500)
    ]
    assert_rows(
        queries.chat_digests(turns(spark, rows)).drop("formatted_chars"),
        expected_digests(rows),
    )


def test_handles_edge_case_rows(spark):
    rows = [(1, i, "assistant", text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (2, None, None, None),
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        *[(3, 1, "assistant", "again")] * 2,
    ]
    digests_df = queries.chat_digests(
        turns(spark, [*rows, (None, 0, "assistant", "lost")])
    )
    assert_rows(digests_df.drop("formatted_chars"), expected_digests(rows))
    assert queries.chat_digests(turns(spark, [])).isEmpty()


def test_chat_digests_use_single_shuffle_on_sample_data(spark, medium_data):
    turns_df = queries.read_table(spark, medium_data, "conversations")
    digests_df = queries.chat_digests(turns_df)
    plan = get_physical_plan(digests_df)
    assert plan.count("hashpartitioning") == 1 and not uses_python_udf(plan)
    assert_rows(
        digests_df.drop("formatted_chars"), expected_digests(turns_df.collect())
    )
