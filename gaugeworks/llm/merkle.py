"""Document fingerprints as Merkle trees, with paragraphs as leaves and sections as internal nodes.

A paragraph is a line plus its trailing newlines, so the leaves cover the text exactly and two roots are equal
only if the texts are. A section ends at a blank line or after any paragraph whose hash ends in 0 or 1. With
this content-defined chunking, inserting a paragraph affects only its own section.

Each leaf also stores a short hash per sentence. These are never used to test document equality. They locate
edits more precisely, and keep similarity high when a text with a few long paragraphs is edited.

Trees are column expressions that run in time linear in the text length. Null text is treated as empty.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    concat,
    count_if,
    flatten,
    get,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    right,
    row_number,
    sequence,
    sha2,
    size,
    struct,
    transform,
    xxhash64,
)

from gaugeworks.llm.batches import select_doc_texts
from gaugeworks.llm.relations import deduplicate_by_id

_PARAGRAPH_PATTERN = r"[^\n]+\n*|\n+"

# A sentence ends at ".", "!" or "?" followed by whitespace. The first 32 characters are exempt, to bound tree size.
_SENTENCE_PATTERN = r"(?s).{1,32}+(?:[^.!?]++|[.!?](?!\s))*+.?\s*"


def _hash_node(level: str, content: Column) -> Column:
    """Hash content with a level prefix for domain separation, so text cannot be mistaken for a list of hashes."""
    return sha2(concat(lit(f"{level}:"), content), 256)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Spark would re-evaluate it for each reference in a lambda."""
    return transform(F.array(value), func)[0]


def _slice_array(array: Column, start: Column, end: Column) -> Column:
    """Return the elements in the zero-based range [`start`, `end`).

    Inside a lambda, Spark's `slice` copies the whole array, which makes splitting a long array quadratic.
    """
    return transform(sequence(start, end - 1), lambda index: get(array, index))


def _build_paragraph_node(text: Column) -> Column:
    sentences = regexp_extract_all(text, lit(_SENTENCE_PATTERN), 0)
    return struct(
        _hash_node("paragraph", text).alias("hash"),
        text.endswith("\n\n").alias("before_blank"),
        transform(sentences, lambda sentence: xxhash64(sentence)).alias("sentences"),
    )


def _build_section_nodes(paragraphs: Column) -> Column:
    def is_boundary(offset: Column) -> Column:
        previous = get(paragraphs, offset - 1)
        is_hash_boundary = right(previous["hash"], lit(1)).isin("0", "1")
        return (
            offset.isin(lit(0), size(paragraphs))
            | previous["before_blank"]
            | is_hash_boundary
        )

    def build_section(start: Column, end: Column) -> Column:
        def build_parent(children: Column) -> Column:
            digest = _hash_node("section", array_join(children["hash"], ""))
            return struct(
                digest.alias("hash"), start.alias("start"), children.alias("paragraphs")
            )

        return _evaluate_once(_slice_array(paragraphs, start, end), build_parent)

    def split_sections(bounds: Column) -> Column:
        return transform(
            F.slice(bounds, 2, size(bounds)),
            lambda end, index: build_section(get(bounds, index), end),
        )

    return _evaluate_once(
        F.filter(sequence(lit(0), size(paragraphs)), is_boundary), split_sections
    )


def build_merkle_tree(text: Column) -> Column:
    """Build a struct of the `root` hash and `sections`, each with a `hash`, `start` paragraph and `paragraphs`.

    Each paragraph has a `hash`, a `before_blank` flag (true if a blank line follows) and hashes of its `sentences`.
    """

    def build_root(sections: Column) -> Column:
        return struct(
            _hash_node("document", array_join(sections["hash"], "")).alias("root"),
            sections.alias("sections"),
        )

    paragraphs = regexp_extract_all(coalesce(text, lit("")), lit(_PARAGRAPH_PATTERN), 0)
    return _evaluate_once(
        _evaluate_once(
            transform(paragraphs, _build_paragraph_node), _build_section_nodes
        ),
        build_root,
    )


def _get_node_hashes(tree: Column) -> Column:
    sections = tree["sections"]
    return concat(
        F.array(tree["root"]), sections["hash"], flatten(sections["paragraphs"])["hash"]
    )


def _get_sentence_hashes(tree: Column) -> Column:
    return flatten(flatten(tree["sections"]["paragraphs"])["sentences"])


def dice_similarity(tree: Column, other: Column) -> Column:
    """Return the Dice coefficient of distinct nodes and sentences: 1 only for equal texts, 0 if no sentence matches."""
    overlap = sum(
        size(array_intersect(get_hashes(tree), get_hashes(other)))
        for get_hashes in (_get_node_hashes, _get_sentence_hashes)
    )
    total = sum(
        size(array_distinct(get_hashes(side)))
        for get_hashes in (_get_node_hashes, _get_sentence_hashes)
        for side in (tree, other)
    )
    return 2 * overlap / total


def fingerprint(docs: DataFrame) -> DataFrame:
    """Return the `doc_id` and Merkle `tree` of each row."""
    return select_doc_texts(docs).select(
        "doc_id", build_merkle_tree(col("text")).alias("tree")
    )


def _find_unmatched_nodes(nodes: DataFrame, *order_cols: str) -> DataFrame:
    """Return nodes with no match in the other document version, pairing equal hashes in `order_cols` order."""
    hash_window = Window.partitionBy("doc_id", "hash")
    is_added = col("change") == "added"
    match_count = least(
        count_if(is_added).over(hash_window), count_if(~is_added).over(hash_window)
    )
    occurrence = row_number().over(
        Window.partitionBy("doc_id", "hash", "change").orderBy(*order_cols)
    )
    return nodes.withColumn("surplus", occurrence > match_count).filter("surplus")


def locate_edits(
    before: DataFrame, after: DataFrame, by_sentence: bool = False
) -> DataFrame:
    """Diff two `fingerprint` results, returning `doc_id`, `change` ("removed" or "added"), `section`, `paragraph`.

    Only changed sections of documents with different roots are expanded. `by_sentence` also expands changed
    paragraphs and returns one row per `sentence`. Indexes are zero-based and refer to the version containing the
    text: paragraphs within the document, and sentences within their paragraph. If identical nodes differ in count,
    the last occurrences are reported. Moved content changes the root but is not reported. A document missing from
    one side is reported in full. Null and duplicate ids are handled by `deduplicate_by_id`.
    """
    old_trees, new_trees = (
        deduplicate_by_id(trees.select("doc_id", col("tree").alias(name)), prefer=name)
        for trees, name in ((before, "removed"), (after, "added"))
    )
    changed_docs = old_trees.join(new_trees, "doc_id", "full").filter(
        "NOT removed.root <=> added.root"
    )
    # Repartition once so that the comparisons at every tree level reuse the same partitioning.
    versions = changed_docs.unpivot(
        "doc_id", ["removed", "added"], "change", "tree"
    ).repartition("doc_id")
    sections = versions.select(
        "doc_id", "change", posexplode("tree.sections").alias("section", "node")
    )
    key_cols = ["doc_id", "change", "section"]
    sections = _find_unmatched_nodes(sections.select(*key_cols, "node.*"), "section")
    paragraphs = sections.select(
        *key_cols, "start", posexplode("paragraphs").alias("offset", "node")
    )
    paragraphs = _find_unmatched_nodes(
        paragraphs.selectExpr(*key_cols, "start + offset AS paragraph", "node.*"),
        "paragraph",
    )
    if not by_sentence:
        return paragraphs.select(*key_cols, "paragraph")
    sentences = paragraphs.select(
        *key_cols, "paragraph", posexplode("sentences").alias("sentence", "hash")
    )
    return _find_unmatched_nodes(sentences, "paragraph", "sentence").select(
        *key_cols, "paragraph", "sentence"
    )
