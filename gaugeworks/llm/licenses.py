"""Find license notices with an exact set-similarity join between text blocks and templates.

Tokens are word bigrams, so scattered common words do not cause false positives. A block matches a template if
it contains at least a given fraction of the template's distinct tokens. Tokens are ordered by corpus
frequency, rarest first. Three filters then prune most candidate pairs with no false negatives (Xiao
et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008):

- Prefix: a match is missing at most `size - needed` of the template's tokens, so it contains one of the first
  `size - needed + 1`. Only these are indexed.
- Length: the block must have at least `needed` template tokens.
- Position: starting at the first shared token, both sides must have enough tokens remaining.

Blocks are sliding windows with 50% overlap, so any passage of up to `stride` words is fully contained in one,
regardless of line breaks. Texts are read once and never shuffled. Only the templates are broadcast.
"""

import math
import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from gaugeworks.functions.text import ascii_lower
from gaugeworks.llm.batches import select_doc_texts
from gaugeworks.llm.license_templates import LICENSE_NAMES, TEMPLATES, Template
from gaugeworks.llm.relations import literal_table
from gaugeworks.storage.scratch import materialize

# Matches runs of digits, letters and non-ASCII characters. Assumes lowercased text.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def extract_words(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def extract_bigrams(text: str) -> set[str]:
    return set(map(" ".join, pairwise(extract_words(text))))


@dataclass(frozen=True)
class TemplateCatalogue:
    """License templates and the minimum fraction of a template's distinct tokens that a block must contain."""

    templates: Sequence[Template] = TEMPLATES
    threshold: float = 0.85

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and self.templates and all(self.token_sets)):
            raise ValueError(
                "a catalogue needs templates of two words or more, and a threshold above 0 and up to 1"
            )

    @property
    def stride(self) -> int:
        """The word count of the longest template, plus a margin for inserted names and dates."""
        return max(len(extract_words(text)) for _, text in self.templates) * 5 // 4

    @property
    def token_sets(self) -> list[set[str]]:
        return [extract_bigrams(text) for _, text in self.templates]

    def needed(self, tokens: Collection[str]) -> int:
        return math.ceil(
            Fraction(self.threshold).limit_denominator(1_000_000) * len(tokens)
        )


def _find_mentions(words: Column, name: Template) -> Column:
    """Return a (start, label) struct for each exact phrase match of the license name."""
    first, *rest = extract_words(name.text)

    def matches_at(start: Column) -> Column:
        is_match = get(words, start) == first
        for offset, word in enumerate(rest, 1):
            is_match &= get(words, start + offset) == word
        return is_match

    has_last_word = array_contains(words, (rest or [first])[-1])
    starts = when(has_last_word, F.filter(sequence(lit(0), size(words)), matches_at))
    return transform(
        coalesce(starts, array()),
        lambda start: struct(start.alias("start"), lit(name.label).alias("label")),
    )


def _extract_doc_features(
    docs: DataFrame, catalogue: TemplateCatalogue, names: Sequence[Template]
) -> DataFrame:
    """Extract features in a single pass over the texts, keeping only template tokens for each stride."""
    words, stride = col("words"), catalogue.stride
    vocabulary = sorted(set().union(*catalogue.token_sets))
    first_words = sorted({token.partition(" ")[0] for token in vocabulary})

    def extract_tokens(start: Column) -> Column:
        positions = F.filter(
            sequence(start, start + stride - 1),
            lambda pos: get(words, pos).isin(first_words),
        )
        tokens = transform(
            positions,
            lambda pos: concat(get(words, pos), lit(" "), get(words, pos + 1)),
        )
        return array_distinct(F.filter(tokens, lambda token: token.isin(vocabulary)))

    strides = transform(
        sequence(lit(0), greatest(size(words) - 1, lit(0)), lit(stride)), extract_tokens
    )
    mentions = flatten(array(*(_find_mentions(words, name) for name in names), array()))
    tokenized = select_doc_texts(docs).select(
        "doc_id",
        regexp_extract_all(ascii_lower("text"), lit(WORD_PATTERN), 0).alias("words"),
    )
    return materialize(
        tokenized.select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            size(words).cast("long").alias("n_words"),
            mentions.cast("array<struct<start: long, label: string>>").alias(
                "mentions"
            ),
            strides.alias("strides"),
        )
    )


def _sort_tokens_by_frequency(
    features: DataFrame, catalogue: TemplateCatalogue
) -> list[str]:
    """Sort template tokens by the number of corpus strides that contain them, rarest first."""
    counts = dict(
        features.select(explode(flatten("strides"))).groupBy("col").count().collect()
    )
    return sorted(
        set().union(*catalogue.token_sets),
        key=lambda token: (counts.get(token, 0), token),
    )


def _build_prefix_index(
    catalogue: TemplateCatalogue, sorted_tokens: Sequence[str]
) -> list[tuple]:
    rank_by_token = {token: rank for rank, token in enumerate(sorted_tokens)}
    entries = []
    for template_id, (template, tokens) in enumerate(
        zip(catalogue.templates, catalogue.token_sets, strict=True)
    ):
        ranks, min_overlap = sorted(
            rank_by_token[token] for token in tokens
        ), catalogue.needed(tokens)
        entries += [
            (rank, template_id, template.label, min_overlap, ranks)
            for rank in ranks[: len(ranks) - min_overlap + 1]
        ]
    return entries


def _build_ranked_blocks(
    spark: SparkSession,
    features: DataFrame,
    sorted_tokens: Sequence[str],
    prefix_tokens: list[str],
) -> DataFrame:
    """Return blocks that contain an indexed prefix token, each with its token `ranks` in ascending order."""
    strides = col("strides")
    blocks = transform(
        sequence(lit(0), greatest(size(strides) - 2, lit(0))),
        lambda index: concat(
            get(strides, index), coalesce(get(strides, index + 1), array())
        ),
    )
    return (
        features.select(
            "row", "doc_id", "n_words", posexplode(blocks).alias("block", "tokens")
        )
        .filter(exists("tokens", lambda token: token.isin(prefix_tokens)))
        .withColumn("token", explode("tokens"))
        .join(
            broadcast(
                literal_table(
                    spark, list(enumerate(sorted_tokens)), "rank int, token string"
                )
            ),
            "token",
        )
        .groupBy("row", "doc_id", "n_words", "block")
        .agg(sort_array(collect_set("rank")).alias("ranks"))
    )


def _match_templates(features: DataFrame, catalogue: TemplateCatalogue) -> DataFrame:
    spark = features.sparkSession
    sorted_tokens = _sort_tokens_by_frequency(features, catalogue)
    entries = _build_prefix_index(catalogue, sorted_tokens)
    prefix_index = literal_table(
        spark,
        entries,
        "rank int, template int, label string, needed int, wanted array<int>",
    )
    blocks = _build_ranked_blocks(
        spark,
        features,
        sorted_tokens,
        sorted({sorted_tokens[entry[0]] for entry in entries}),
    )
    length_filter = size("ranks") >= min(map(catalogue.needed, catalogue.token_sets))
    # A template always has enough tokens remaining from a prefix token, so only check the position in the block.
    position_filter = size("ranks") - col("place") >= col("needed")
    overlap = array_intersect("ranks", "wanted")
    start = col("block").cast("long") * catalogue.stride
    return (
        blocks.filter(length_filter)
        .select("*", posexplode("ranks").alias("place", "rank"))
        .join(broadcast(prefix_index), "rank")
        .filter(
            position_filter
            & (size(overlap) >= col("needed"))
            & (array_min(overlap) == col("rank"))
        )
        .select(
            "row",
            "doc_id",
            start.alias("start_word"),
            least(start + 2 * catalogue.stride + 1, "n_words").alias("end_word"),
            "template",
            "label",
            (size(overlap) / size("wanted")).alias("containment"),
        )
    )


def find_notices(
    docs: DataFrame, catalogue: TemplateCatalogue = TemplateCatalogue()
) -> DataFrame:
    """Return all block-template matches: `doc_id`, `start_word`, `end_word`, `template`, `label`, `containment`.

    Word offsets are zero-based and end-exclusive, and `template` is an index into the catalogue. Null and empty
    texts match nothing, and duplicate input rows produce duplicate matches.
    """
    return _match_templates(_extract_doc_features(docs, catalogue, ()), catalogue).drop(
        "row"
    )


def scan_licenses(
    docs: DataFrame,
    catalogue: TemplateCatalogue = TemplateCatalogue(),
    names: Sequence[Template] = LICENSE_NAMES,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `mentions` of `names`, `notice_labels` and `score` for each input row.

    A mention holds the `start` word offset and `label` of an exact match. `notice_labels` lists the sorted, distinct
    labels of matching templates. `score` is their highest containment, or 0 if none match or the text is null.
    """
    features = _extract_doc_features(docs, catalogue, names)
    matches = _match_templates(features, catalogue).groupBy("row")
    matches = matches.agg(
        sort_array(collect_set("label")).alias("labels"),
        F.max("containment").alias("score"),
    )
    return features.join(matches, "row", "left").select(
        "doc_id",
        "n_words",
        sort_array("mentions").alias("mentions"),
        coalesce("labels", array()).alias("notice_labels"),
        coalesce("score", lit(0.0)).alias("score"),
    )
