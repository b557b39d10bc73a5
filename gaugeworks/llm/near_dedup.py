"""Near-duplicate detection using SuperMinHash signatures, LSH banding, exact verification and union-find.

Documents with identical shingle sets form an equivalence class, represented by its smallest id. Classes that
share an LSH bucket are candidates. Candidate pairs are never materialized, since one bucket may hold a third of
the corpus. Instead, candidates are assigned to blocks of bounded weight, and each task verifies one *tile*: a
block against itself or one other block. It returns only the edges that merge groups. There are two passes:

1. Candidates are grouped by *anchor*, the smallest id they share a bucket with. Each block is verified
   against itself and the next block with the same anchor. This takes linear time and merges any cluster
   of mutually similar documents.
2. Buckets that still span multiple groups are resolved exactly: their members are reassigned to blocks, and
   all block pairs sharing such a bucket are verified, unless they belong to the same group or their documents
   have too many unique shingles (found in no other member) to reach the threshold. This bound prunes, in
   linear time, clusters that only share a common passage.

Bucket sizes are not capped. The second pass is quadratic only for clusters just below the threshold with very
few unique shingles, and that work is distributed across tiles.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from gaugeworks.llm import superminhash
from gaugeworks.llm.batches import map_column_batches, select_doc_texts, to_utf8_bytes
from gaugeworks.llm.components import connected_components
from gaugeworks.llm.own_shingles import count_unique_shingles
from gaugeworks.llm.relations import (
    Stored,
    skew_aware_join,
    deduplicate_by_id,
    store,
    exclude_doc_ids,
)
from gaugeworks.llm.verification import merge_similar_groups
from gaugeworks.storage.scratch import materialize, temporary_folder

# A document's weight is its shingle count plus DOCUMENT_WEIGHT, so a block holds up to about 8 MB or 1,000 documents.
BLOCK_WEIGHT = 1_000_000
DOCUMENT_WEIGHT = 1_000

# Number of steps used to quantize the maximum distance between two near-duplicates.
_STEPS = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching settings: documents match if the Jaccard similarity of their shingle sets is at least `threshold`.

    `words` is the shingle size. The number of bands, each of `band_slots` slots, is chosen so that a pair exactly at
    the threshold is missed with `miss_probability`. More similar pairs are missed far less often.
    """

    threshold: float = 0.8
    words: int = 5
    band_slots: int = 6
    miss_probability: float = 1e-6

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss_probability < 1
            and min(self.words, self.band_slots) > 0
        ):
            raise ValueError(f"invalid settings: {self}")

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    @property
    def bands(self) -> int:
        return superminhash.compute_num_bands(
            self.threshold, self.band_slots, self.miss_probability
        )

    def sketch(self, texts: pa.Array) -> tuple[list[np.ndarray], pa.ListArray]:
        """Return the shingle set and LSH band keys of each text."""
        shingle_sets = [
            superminhash.hash_shingles(text, self.words)
            for text in to_utf8_bytes(texts)
        ]
        band_keys = superminhash.compute_band_keys(
            superminhash.compute_signatures(shingle_sets, self.bands * self.band_slots),
            self.band_slots,
        )
        return shingle_sets, pa.ListArray.from_arrays(
            np.arange(len(shingle_sets) + 1) * self.bands, band_keys.reshape(-1)
        )


def _build_equivalence_classes(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each document's `n_shingles`, `bands` and `class_id` (smallest id with the same non-empty shingle set)."""

    def compute_sketches(texts: pa.Array) -> list:
        shingle_sets, bands = similarity.sketch(texts)
        return [
            [len(shingles) for shingles in shingle_sets],
            [xxh3_128_digest(shingles) for shingles in shingle_sets],
            bands,
        ]

    sketches = materialize(
        map_column_batches(
            docs,
            "text",
            compute_sketches,
            "n_shingles long, set_digest binary, bands array<long>",
        )
    )
    by_digest = sketches.filter("n_shingles > 0").groupBy("set_digest")
    duplicates = by_digest.agg(
        F.min("doc_id").alias("class_id"), count("*").alias("copies")
    ).filter("copies > 1")
    return skew_aware_join(
        sketches, store(duplicates.drop("copies")), "set_digest", "left"
    ).select(
        "doc_id",
        "n_shingles",
        "bands",
        coalesce("class_id", "doc_id").alias("class_id"),
    )


def _find_candidate_buckets(classes: DataFrame, scratch_dir: str) -> DataFrame:
    """Return one row per class and shared `bucket`, with `doc_id`, `weight` and `anchor` (the bucket's smallest id)."""
    entries = classes.filter("doc_id = class_id AND n_shingles > 0").select(
        "doc_id",
        (col("n_shingles") + DOCUMENT_WEIGHT).alias("weight"),
        explode("bands").alias("bucket"),
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("anchor"), count("*").alias("members")
    )
    return materialize(
        skew_aware_join(
            entries,
            store(buckets.filter("members > 1").drop("members"), scratch_dir),
            "bucket",
        ),
        scratch_dir,
    )


def _assign_blocks(members: DataFrame, scratch_dir: str) -> Stored:
    """Hash-partition each `family` into `parts` blocks based on its total weight, assigning each document a `part`."""
    members = materialize(members, scratch_dir)
    block_counts = members.groupBy("family").agg(
        least(ceil(F.sum("weight") / BLOCK_WEIGHT), count("*")).alias("parts")
    )
    with_counts = skew_aware_join(
        members, store(block_counts.filter("parts > 1"), scratch_dir), "family", "left"
    ).fillna(1, "parts")
    return store(
        with_counts.withColumn("part", pmod(xxhash64("doc_id"), "parts")), scratch_dir
    )


def _build_shingle_sets(
    docs: DataFrame, candidates: Stored, similarity: SimilarityConfig, scratch_dir: str
) -> DataFrame:
    """Recompute full shingle sets for candidates only, since the sets are larger than the texts."""

    def compute_shingles(texts: pa.Array) -> list:
        shingle_sets, bands = similarity.sketch(texts)
        return [[shingles.tobytes() for shingles in shingle_sets], bands]

    candidate_docs = docs.join(
        candidates.select("doc_id").join_side, "doc_id", "left_semi"
    )
    return materialize(
        map_column_batches(
            candidate_docs,
            "text",
            compute_shingles,
            "shingles binary, bands array<long>",
        ),
        scratch_dir,
    )


def _verified(shipments: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Verify documents against their target block (`other_family`, `other_part`) and return edges between groups."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("side")
        sides = tile["side"].to_numpy()
        edges = merge_similar_groups(
            [
                np.frombuffer(shingles, np.uint64)
                for shingles in tile["shingles"].to_pylist()
            ],
            tile["bands"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1),
            tile["group"].to_numpy(),
            similarity.exact_threshold,
            int((sides < 0).sum()) if sides.any() else None,
        )
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["doc_id", "component_id"]
        )

    source_block = struct("family", "part")
    target_block = struct(
        col("other_family").alias("family"), col("other_part").alias("part")
    )
    tiles = shipments.select(
        least(source_block, target_block).alias("first"),
        greatest(source_block, target_block).alias("second"),
        when(source_block < target_block, -1)
        .when(source_block > target_block, 1)
        .otherwise(0)
        .alias("side"),
        "group",
        "shingles",
        "bands",
    )
    return tiles.groupBy("first", "second").applyInArrow(
        verify_tile, "doc_id long, component_id long"
    )


def _explode_part_range(first: Column, last: Column) -> Column:
    return explode(sequence(first, last))


def _replicate_to_adjacent_blocks(shingle_sets: DataFrame, blocks: Stored) -> DataFrame:
    part = col("part")
    return (
        shingle_sets.join(blocks.join_side, "doc_id")
        .withColumns({"group": col("doc_id"), "other_family": col("family")})
        .withColumn(
            "other_part",
            _explode_part_range(
                greatest(part - 1, lit(0)), least(part + 1, col("parts") - 1)
            ),
        )
    )


def _find_unresolved_buckets(
    buckets: DataFrame, blocks: Stored, groups: Stored, scratch_dir: str
) -> Stored:
    """Return the entries of buckets that span multiple groups and blocks, with each bucket's smallest family.

    Regrouping by that family co-locates a cluster with many anchors, so it needs fewer blocks and tiles.
    """
    entries = (
        buckets.select("bucket", "doc_id")
        .join(blocks.join_side, "doc_id")
        .join(groups.join_side, "doc_id", "left")
        .withColumn("group", coalesce("component_id", "doc_id"))
    )
    spans_groups, spans_families, spans_parts = (
        F.min(name) != F.max(name) for name in ("group", "family", "part")
    )
    unresolved = entries.groupBy("bucket").agg(
        (spans_groups & (spans_families | spans_parts)).alias("mixed"),
        F.min("family").alias("family"),
    )
    unresolved = store(unresolved.filter("mixed").drop("mixed"), scratch_dir)
    return store(
        skew_aware_join(
            entries.select("bucket", "doc_id", "weight", "group"), unresolved, "bucket"
        ),
        scratch_dir,
    )


def _prune_by_unique_shingles(
    shingle_sets: DataFrame, members: Stored, similarity: SimilarityConfig
) -> DataFrame:
    """Keep members that can still match, adding `steps`, a quantized lower bound on their distance to any other.

    If r is a document's ratio of unique to shared shingles, a pair's similarity is at most
    1 / (1 + r + r'). The steps of a matching pair therefore sum to less than _STEPS.
    """
    total_weight = members.rows.agg(F.sum("weight")).first()[0]
    counts = count_unique_shingles(
        shingle_sets.join(members.select("doc_id").join_side, "doc_id", "left_semi"),
        total_weight,
    )
    numerator, denominator = similarity.exact_threshold.as_integer_ratio()
    unique_count = coalesce("own", lit(0))
    distance_budget = (col("weight") - DOCUMENT_WEIGHT - unique_count) * (
        denominator - numerator
    )
    steps = sum(
        (unique_count * numerator * _STEPS > distance_budget * step).cast("int")
        for step in range(1, _STEPS + 1)
    )
    return (
        members.rows.join(counts, "doc_id", "left")
        .withColumn("steps", steps)
        .filter(col("steps") < _STEPS)
    )


def _replicate_to_candidate_blocks(
    shingle_sets: DataFrame,
    unresolved: DataFrame,
    similarity: SimilarityConfig,
    scratch_dir: str,
) -> DataFrame:
    """Reassign unresolved documents to blocks and replicate them to each block they must be compared with.

    A group large enough to fill a block becomes its own family, whose blocks need not be compared with each other.
    """
    members = store(
        unresolved.groupBy("doc_id", "weight", "group").agg(
            F.min("family").alias("family")
        ),
        scratch_dir,
    )
    members = materialize(
        _prune_by_unique_shingles(shingle_sets, members, similarity), scratch_dir
    )
    large_groups = (
        members.groupBy("group")
        .agg((F.sum("weight") >= BLOCK_WEIGHT).alias("united"))
        .filter("united")
    )
    members = skew_aware_join(
        members, store(large_groups, scratch_dir), "group", "left"
    ).fillna(False, "united")
    family_id = when(col("united"), col("group")).otherwise(col("family")).alias("id")
    family = struct("united", family_id, "steps").alias("family")
    blocks = _assign_blocks(
        members.select("doc_id", "weight", "group", family), scratch_dir
    )

    bucket_families = unresolved.select("bucket", "doc_id").join(
        blocks.join_side, "doc_id"
    )
    bucket_families = bucket_families.select("bucket", "family", "parts").distinct()
    family_pairs = (
        bucket_families.drop("parts")
        .join(bucket_families.toDF("bucket", "other_family", "other_parts"), "bucket")
        .filter(
            "NOT (family.united AND other_family.united AND family.id = other_family.id)"
        )
        .filter(col("family.steps") + col("other_family.steps") < _STEPS)
    )
    distinct_pairs = store(family_pairs.drop("bucket").distinct(), scratch_dir)
    replicas = skew_aware_join(
        shingle_sets.join(blocks.join_side, "doc_id"), distinct_pairs, "family"
    )
    return replicas.withColumn(
        "other_part", _explode_part_range(lit(0).cast("long"), col("other_parts") - 1)
    )


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles`, `component_id` (smallest id in its component) and `kept`.

    A text shorter than the shingle size has one shingle. A null text or one without words has none and
    never matches. Null and duplicate ids are handled by `deduplicate_by_id`.
    """
    docs = select_doc_texts(deduplicate_by_id(docs))
    classes = _build_equivalence_classes(docs, similarity)
    with temporary_folder(docs.sparkSession) as scratch_dir:
        buckets = _find_candidate_buckets(classes, scratch_dir)
        blocks = _assign_blocks(
            buckets.groupBy("doc_id", "weight").agg(F.min("anchor").alias("family")),
            scratch_dir,
        )
        shingle_sets = _build_shingle_sets(docs, blocks, similarity, scratch_dir)
        groups = connected_components(
            _verified(_replicate_to_adjacent_blocks(shingle_sets, blocks), similarity),
            scratch_dir,
        )
        edges, unresolved = groups.rows, _find_unresolved_buckets(
            buckets, blocks, groups, scratch_dir
        )
        if unresolved.count:
            replicas = _replicate_to_candidate_blocks(
                shingle_sets, unresolved.rows, similarity, scratch_dir
            )
            edges = edges.unionByName(_verified(replicas, similarity))
        groups = connected_components(edges).select(
            col("doc_id").alias("class_id"), "component_id"
        )
    component = coalesce("component_id", "class_id")
    return skew_aware_join(classes.drop("bands"), groups, "class_id", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (component == col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns."""
    return exclude_doc_ids(
        deduplicate_by_id(docs),
        find_near_duplicates(docs, similarity).filter(~col("kept")),
    )
