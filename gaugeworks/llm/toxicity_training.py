"""Train a toxicity model from labelled documents: a lexicon of toxic terms and a weight for each match type.

Terms are learned from the labels, so training is language-agnostic. Counting runs in Spark; the driver
collects only a bounded list of candidate terms and a few values per sampled document.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Collection, Iterable
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    desc,
    explode,
    expr,
    size,
    when,
    xxhash64,
)

from gaugeworks.llm import superminhash
from gaugeworks.llm.batches import map_column_batches, select_doc_texts, to_utf8_bytes
from gaugeworks.llm.relations import deduplicate_by_id, store, exclude_doc_ids
from gaugeworks.llm.toxic_terms import (
    FEATURES,
    STEM_LENGTHS,
    Lexicon,
    features,
    extract_words,
)
from gaugeworks.llm.toxicity import PRIOR_WEIGHTS, ToxicityModel
from gaugeworks.storage.scratch import materialize, temporary_folder

# Suffix that distinguishes stems from whole words, which never end in it.
_STEM_MARKER = "-"

# A task flushes its partial counts once a counter exceeds this many distinct cues.
_CUE_BATCH_SIZE = 200_000

# Minimum log-likelihood ratio to accept a term that covers otherwise uncovered toxic documents.
_MIN_LOG_LIKELIHOOD_RATIO = math.log(100)


def _extract_cues(text: str) -> set[str]:
    """Return a text's cues: its distinct words and any stems shared by at least two of them."""
    words = set(extract_words(text))
    stem_counts = Counter(
        word[:length] for length in STEM_LENGTHS for word in words if len(word) > length
    )
    return words.union(
        stem + _STEM_MARKER for stem, count in stem_counts.items() if count > 1
    )


def _build_training_sample(
    docs: DataFrame, labels: DataFrame, limit: int, folder: str
) -> DataFrame:
    """Sample labelled texts and drop near-duplicates, which would make every word of a toxic text look toxic."""
    labels = (
        labels.groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        .dropna()
    )
    sampled_labels = store(
        labels.orderBy(xxhash64("doc_id"), "doc_id").limit(limit), folder
    )
    sample = materialize(
        select_doc_texts(deduplicate_by_id(docs)).join(
            sampled_labels.join_side, "doc_id"
        ),
        folder,
    )

    def compute_lsh_keys(texts: pa.Array) -> list:
        shingle_sets = [
            superminhash.hash_shingles(text, 5) for text in to_utf8_bytes(texts)
        ]
        return [
            list(
                superminhash.compute_band_keys(
                    superminhash.compute_signatures(shingle_sets, 24), 3
                )
            )
        ]

    buckets = map_column_batches(
        sample, "text", compute_lsh_keys, "keys array<long>"
    ).withColumn("key", explode("keys"))
    bucket_min_ids = buckets.groupBy("toxic", "key").agg(
        F.min("doc_id").alias("doc_id"), F.max(size("keys")).alias("keys")
    )
    canonical_ids = (
        bucket_min_ids.groupBy("doc_id", "keys").count().filter("count = keys")
    )
    return exclude_doc_ids(sample, sample.join(canonical_ids, "doc_id", "left_anti"))


def _count_cues(sample: DataFrame) -> DataFrame:
    """Count the `toxic` and `clean` documents that contain each `cue`."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        counts_by_label = {True: Counter(), False: Counter()}

        def flush() -> Iterable[pa.RecordBatch]:
            for label, counter in counts_by_label.items():
                columns = [
                    pa.array(counter, pa.string()),
                    pa.array(counter.values(), pa.int64()),
                ]
                yield pa.record_batch(
                    [*columns, pa.repeat(label, len(counter))], ["cue", "docs", "toxic"]
                )
                counter.clear()

        for batch in batches:
            for text, label in zip(
                batch["text"], batch["toxic"].to_pylist(), strict=True
            ):
                counts_by_label[label].update(_extract_cues(text.as_py()))
                if len(counts_by_label[label]) > _CUE_BATCH_SIZE:
                    yield from flush()
        yield from flush()

    def sum_docs_where(condition: Column) -> Column:
        return F.sum(when(condition, col("docs")).otherwise(0))

    partial_counts = sample.mapInArrow(
        count_partition, "cue string, docs long, toxic boolean"
    ).groupBy("cue")
    return partial_counts.agg(
        sum_docs_where(col("toxic")).alias("toxic"),
        sum_docs_where(~col("toxic")).alias("clean"),
    )


def _log_likelihood_ratio(
    toxic_count: int, clean_count: int, base_rate: float
) -> float:
    """Return the log-likelihood ratio of the counts under the cue's own toxic rate versus the base rate."""
    counts_and_rates = ((toxic_count, base_rate), (clean_count, 1 - base_rate))
    return sum(
        count * math.log(count / (toxic_count + clean_count) / rate)
        for count, rate in counts_and_rates
        if count
    )


def _find_candidate_cues(
    sample: DataFrame, base_rate: float, precision: float, limit: int
) -> list[Row]:
    """Collect up to `limit` cues that occur mostly in toxic documents."""
    max_clean_rate = (1 - precision) * (1 - base_rate)
    candidates = _count_cues(sample).filter(
        (col("toxic") > 1) & (col("clean") <= max_clean_rate * expr("toxic + clean"))
    )
    return candidates.orderBy(expr("clean - toxic"), "cue").limit(limit).collect()


def _select_covering_cues(
    toxic_texts: DataFrame,
    strong_cues: set[str],
    weak_cues: dict[str, int],
    base_rate: float,
) -> set[str]:
    """Greedily select from `weak_cues` (cue to clean count) to cover the toxic texts that have no strong cue."""

    def extract_weak_cues(texts: pa.Array) -> list:
        cue_sets = map(_extract_cues, texts.to_pylist())
        return [
            [
                sorted(cues & weak_cues.keys()) if cues.isdisjoint(strong_cues) else []
                for cues in cue_sets
            ]
        ]

    uncovered_docs = map_column_batches(
        toxic_texts, "text", extract_weak_cues, "cues array<string>"
    ).filter("size(cues) > 0")
    docs_by_cue, selected_cues = defaultdict(set), set()
    for doc_index, (cues,) in enumerate(uncovered_docs.collect()):
        for cue in cues:
            docs_by_cue[cue].add(doc_index)

    def score_cue(cue: str) -> float:
        toxic_count = len(docs_by_cue[cue])
        clean_count = weak_cues[cue]
        return (
            _log_likelihood_ratio(toxic_count, clean_count, base_rate)
            if toxic_count > clean_count
            else 0
        )

    while (
        docs_by_cue
        and score_cue(
            best_cue := max(
                docs_by_cue, key=lambda cue: (score_cue(cue), len(cue), cue)
            )
        )
        >= _MIN_LOG_LIKELIHOOD_RATIO
    ):
        selected_cues.add(best_cue)
        covered = docs_by_cue.pop(best_cue)
        docs_by_cue = {
            cue: remaining
            for cue, indices in docs_by_cue.items()
            if len(remaining := indices - covered) > 1
        }
    return selected_cues


def _learn_lexicon(
    sample: DataFrame, seed_terms: Collection[str], precision: float, max_terms: int
) -> Lexicon:
    seeds = frozenset(term.lower() for term in seed_terms)
    sample_size, base_rate = sample.agg(
        F.count("*"), avg(col("toxic").cast("int"))
    ).first()
    if base_rate in (None, 0, 1):
        return Lexicon(seeds)
    candidates = _find_candidate_cues(sample, base_rate, precision, max_terms)
    # In a larger sample more words correlate with toxicity by chance, so the threshold grows with the sample size.
    strong_threshold = _MIN_LOG_LIKELIHOOD_RATIO + math.log(5 * sample_size)
    strong_cues = {
        cue
        for cue, toxic_count, clean_count in candidates
        if _log_likelihood_ratio(toxic_count, clean_count, base_rate)
        >= strong_threshold
    }
    weak_cues = {
        cue: clean_count for cue, _, clean_count in candidates if cue not in strong_cues
    }
    cues = strong_cues | _select_covering_cues(
        sample.filter("toxic").select("text"), strong_cues, weak_cues, base_rate
    )
    stems = tuple(
        cue.removesuffix(_STEM_MARKER) for cue in cues if cue.endswith(_STEM_MARKER)
    )
    # A candidate that shares a prefix with an accepted cue is accepted without further evidence.
    prefixes = {cue.removesuffix(_STEM_MARKER)[:5] for cue in cues}
    cues.update(
        cue for cue in weak_cues if cue[:5] in prefixes or cue.startswith(stems)
    )
    return Lexicon(
        seeds.union(cue for cue in cues if not cue.endswith(_STEM_MARKER)),
        frozenset(stems),
    )


def _find_harmless_words(
    sample: DataFrame, lexicon: Lexicon, limit: int
) -> frozenset[str]:
    """Return words that fuzzy-match a term but occur mostly in clean documents.

    At least two clean documents are required. Words seen only once still match, so the fitted weights reflect
    the false positive rate on unseen words.
    """

    def find_fuzzy_matches(texts: pa.Array) -> list:
        return [
            [
                list(lexicon.recognise(extract_words(text)).keys() - lexicon.terms)
                for text in texts.to_pylist()
            ]
        ]

    words = map_column_batches(
        sample, "text", find_fuzzy_matches, "words array<string>"
    ).select("toxic", explode("words"))
    counts = words.groupBy("col").agg(
        count_if("toxic").alias("toxic"), count_if(~col("toxic")).alias("clean")
    )
    harmless_words = (
        counts.filter("clean > 1 AND clean > toxic")
        .orderBy(desc("clean"), "col")
        .limit(limit)
    )
    return frozenset(row.col for row in harmless_words.collect())


def _fit_weights(sample: DataFrame, lexicon: Lexicon) -> tuple[float, ...]:
    """Fit a logistic regression with a unit Gaussian prior around PRIOR_WEIGHTS, using damped Newton steps."""

    def extract_features(texts: pa.Array) -> list:
        return [[features(*lexicon.hits(text)) for text in texts.to_pylist()]]

    table = (
        map_column_batches(sample, "text", extract_features, "features array<double>")
        .toArrow()
        .sort_by("doc_id")
    )
    feature_matrix = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    labels = table["toxic"].to_numpy().astype(float)
    prior = np.array(PRIOR_WEIGHTS)
    weights = prior.copy()
    for _ in range(100):
        probabilities = (1 + np.tanh(feature_matrix @ weights / 2)) / 2
        hessian = (
            feature_matrix.T * probabilities * (1 - probabilities)
        ) @ feature_matrix + np.eye(len(prior))
        step = np.linalg.solve(
            hessian, feature_matrix.T @ (labels - probabilities) + prior - weights
        )
        weights += step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return tuple(weights.tolist())


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    seed_terms: Collection[str] = (),
    max_labelled: int = 40_000,
    max_terms: int = 20_000,
    precision: float = 0.7,
) -> ToxicityModel:
    """Fit a model on a hash-based sample of at most `max_labelled` of the (`doc_id`, `toxic`) labels.

    The lexicon is `seed_terms` plus at most `max_terms` words and stems that predict toxicity with roughly
    the given `precision` or better. Null labels and labels without a document are ignored, and conflicting
    labels resolve to toxic. Unless both classes are present, the lexicon contains only the seed terms.
    """
    with temporary_folder(docs.sparkSession) as folder:
        sample = _build_training_sample(docs, labels, max_labelled, folder)
        lexicon = _learn_lexicon(sample, seed_terms, precision, max_terms)
        lexicon = replace(
            lexicon, harmless=_find_harmless_words(sample, lexicon, 10 * max_terms)
        )
        return ToxicityModel(lexicon, _fit_weights(sample, lexicon))
