import hashlib
import re

import xxhash

from gaugeworks.llm import merkle, queries
from gaugeworks.operators.frames import create_local_dataframe
from tests.compare import assert_rows, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    uses_python_udf,
    make_documents_df,
)

LINES = [f"Paragraph {i}.\n" for i in range(200)]
SENTENCES = [f"This is sentence {i} of a single long paragraph. " for i in range(30)]


def reference_split_sentences(paragraph):
    while paragraph:
        boundary = re.compile(r"[.!?]\s+", re.ASCII).search(paragraph, 32)
        end = boundary.end() if boundary else len(paragraph)
        yield paragraph[:end]
        paragraph = paragraph[end:]


def root_of(text):
    def hash_node(level, content):
        return hashlib.sha256(f"{level}:{content}".encode()).hexdigest()

    sections = [[]]
    for paragraph in re.findall(r"[^\n]+\n*|\n+", text or ""):
        sections[-1].append(leaf_hash := hash_node("paragraph", paragraph))
        if paragraph.endswith("\n\n") or leaf_hash[-1] in "01":
            sections.append([])
    return hash_node(
        "document",
        "".join(
            hash_node("section", "".join(section)) for section in sections if section
        ),
    )


def test_root_hashes_match_reference_and_differ_for_distinct_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "\na",
        "a\n",
        "a\nb\n",
        "b\na\n",
        "".join(LINES),
        "x\n" * 50_000,
    ]
    texts += [
        "".join(SENTENCES),
        ". " * 50_000,
        "😀" * 20 + ". " + "漢字。" * 40,
        "😀a" * 100_000,
    ]
    rows = [*enumerate(texts), (3, "Word"), (None, "Word")]
    trees_df = merkle.fingerprint(make_documents_df(spark, rows))
    assert_rows(
        trees_df.select("doc_id", "tree.root"),
        [(doc_id, root_of(text)) for doc_id, text in rows],
    )
    assert len(set(map(root_of, texts))) == len(texts) - 1
    assert "Exchange" not in get_physical_plan(trees_df) and not uses_python_udf(
        get_physical_plan(trees_df)
    )
    assert merkle.fingerprint(documents(spark, [])).isEmpty()


def test_leaves_contain_all_sentence_digests(spark):
    texts = [
        "".join(SENTENCES),
        ". " * 5_000,
        "a.b" * 50_000,
        "😀" * 20 + ". " + "漢字。" * 40,
        "x" * 40 + "?! y.\n",
    ]
    for doc_id, tree in merkle.fingerprint(documents(spark, texts)).collect():
        expected = [
            xxhash.xxh64_intdigest(sentence.encode(), 42)
            for sentence in reference_split_sentences(texts[doc_id])
        ]
        assert [
            digest % 2**64 for digest in tree.sections[0].paragraphs[0].sentences
        ] == expected


def test_locate_edits_reports_added_and_removed_paragraphs(spark):
    edited_lines = ["New.\n", *LINES[:120], "Changed.\n", *LINES[121:]]
    before_df = make_documents_df(
        spark, [(1, "".join(LINES)), (2, "same"), (2, "same"), (3, "gone"), (4, None)]
    )
    after_df = make_documents_df(
        spark, [(1, "".join(edited_lines)), (2, "same"), (4, "filled"), (None, "no id")]
    )
    edits_df = merkle.locate_edits(
        merkle.fingerprint(before_df), merkle.fingerprint(after_df)
    )
    expected = [
        (1, "added", 0),
        (1, "removed", 120),
        (1, "added", 121),
        (3, "removed", 0),
        (4, "added", 0),
    ]
    assert_rows(edits_df.drop("section"), expected)


def edits_between(spark, before_texts, after_texts, **options):
    tree_dfs = (
        merkle.fingerprint(documents(spark, texts))
        for texts in (before_texts, after_texts)
    )
    return merkle.locate_edits(*tree_dfs, **options).drop("section")


def test_locate_edits_detects_changed_count_of_repeated_paragraphs_or_sections(spark):
    edits_df = edits_between(spark, ["a\nb\n", "a\n\n" * 3], ["a\nb\nb\n", "a\n\n" * 2])
    assert_rows(edits_df, [(0, "added", 2), (1, "removed", 2)])


def test_locate_edits_reports_sentence_level_changes(spark):
    edited_sentences = [
        *SENTENCES[:7],
        "A new sentence takes the place of two old ones. ",
        *SENTENCES[9:],
    ]
    edits_df = edits_between(
        spark,
        ["Title\n" + "".join(SENTENCES)],
        ["Title\n" + "".join(edited_sentences)],
        by_sentence=True,
    )
    assert_rows(
        edits_df, [(0, "removed", 1, 7), (0, "removed", 1, 8), (0, "added", 1, 7)]
    )


def test_single_paragraph_remains_similar_after_edit(spark):
    row = (
        1,
        "".join(SENTENCES),
        "".join(SENTENCES[:20]) + "Another end.",
        "Another text.",
    )
    versions_df = create_local_dataframe(
        spark, [row], "doc_id long, text string, edited_text string, next_text string"
    )
    comparison = queries.compare_versions(versions_df).first()
    assert (comparison.near_edited, comparison.near_next) == (2 * 20 / (33 + 24), 0)


def test_similarity_decreases_with_edit_size(spark):
    text = "".join(LINES)
    variants = [text, "New.\n" + text, "".join(LINES[:100]), "Unrelated.", None]
    rows = [(doc_id, text, variant, variant) for doc_id, variant in enumerate(variants)]
    versions_df = create_local_dataframe(
        spark, rows, "doc_id long, text string, edited_text string, next_text string"
    )
    comparisons = queries.compare_versions(versions_df).orderBy("doc_id").collect()
    identical, inserted, halved, unrelated, empty = (
        row.near_edited for row in comparisons
    )
    assert (
        1 == identical > inserted > 0.98
        and 0.6 < halved < 0.7
        and unrelated == empty == 0
    )
    assert [row.edited_fingerprint for row in comparisons] == list(
        map(root_of, variants)
    )
    assert all(row.near_next == row.near_edited for row in comparisons)
