"""Partition documents into similarly sized shards that co-locate linked documents, using balanced label propagation.

Linked documents are initially distributed evenly. Each round proposes moving them to the shard with the most
of their neighbours, and accepts moves up to each shard's quota. Unlinked documents never affect the edge cut,
so they are assigned last to balance the shards. Only ids and sizes are shuffled, and the driver collects one
number per shard.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    crc32,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log2,
    octet_length,
    pmod,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from gaugeworks.llm.batches import select_doc_texts
from gaugeworks.llm.relations import (
    Stored,
    count_below,
    literal_array,
    skew_aware_join,
    deduplicate_by_id,
    store,
    with_offsets,
)
from gaugeworks.operators.frames import union_all
from gaugeworks.storage.scratch import materialize, temporary_folder

# Storage overhead per document in bytes, in addition to its text.
RECORD_OVERHEAD = 16

# A shard's proposed moves are accepted in this many hash buckets, so no single task has to sort them all.
_QUOTA_BUCKETS = 256

# Propagation stops early once a round moves at most this fraction of the linked documents.
_CONVERGENCE_THRESHOLD = 0.005


def _compute_shard_sizes(assignments: DataFrame, num_shards: int) -> list[int]:
    sizes = dict(assignments.groupBy("shard").sum("size").collect())
    return [sizes.get(shard, 0) for shard in range(num_shards)]


def _get_shard_value(values: Sequence[int], shard_col: str) -> Column:
    return get(literal_array(values, "long"), col(shard_col))


def _fill_smallest_shards(
    rows: DataFrame, total_size: int, shard_sizes: Sequence[int]
) -> DataFrame:
    """Assign rows so that the smallest shards reach a common size. Rows have contiguous offsets spanning `total_size` bytes."""
    target_size = min(
        (total_size + cumulative_size) / count
        for count, cumulative_size in enumerate(accumulate(sorted(shard_sizes)), 1)
    )
    end_offsets = [
        int(end)
        for end in accumulate(max(target_size - size, 0) for size in shard_sizes)
    ]
    return rows.select(
        "doc_id",
        "size",
        count_below(end_offsets[:-1], col("offset") + col("size") / 2).alias("shard"),
    )


def _build_symmetric_edges(links: DataFrame, nodes: Stored) -> DataFrame:
    """Return distinct edges in both directions, dropping self-loops and links to unknown documents."""
    doc_id = col("doc_id").cast("long")
    other_id = col("other_id").cast("long")
    directions = (
        struct(src.alias("doc_id"), dst.alias("other_id"))
        for src, dst in ((doc_id, other_id), (other_id, doc_id))
    )
    edges = links.filter(doc_id != other_id).select(inline(array(*directions)))
    for endpoint_col in edges.columns:
        edges = skew_aware_join(
            edges, nodes.select(col("doc_id").alias(endpoint_col)), endpoint_col
        )
    return edges.distinct()


def _propose_moves(
    edges: DataFrame,
    assignments: Stored,
    inbound_quota: Sequence[int],
    outbound_quota: Sequence[int],
) -> DataFrame:
    """Propose for each document the `target` shard within quota that has the most neighbours, if the `gain` is positive."""
    neighbours = assignments.select(
        col("doc_id").alias("other_id"), col("shard").alias("target")
    )
    neighbour_counts = (
        skew_aware_join(edges, neighbours, "other_id")
        .groupBy("doc_id", "target")
        .count()
        .join(assignments.join_side, "doc_id")
    )
    is_current_shard = col("target") == col("shard")
    fits_quota = col("size") <= least(
        _get_shard_value(inbound_quota, "target"),
        _get_shard_value(outbound_quota, "shard"),
    )
    candidate = struct("count", xxhash64("doc_id", "target").alias("draw"), "target")
    return (
        neighbour_counts.groupBy("doc_id", "size", "shard")
        .agg(
            F.max(when(~is_current_shard & fits_quota, candidate)).alias("best"),
            F.sum(when(is_current_shard, col("count")).otherwise(0)).alias("near"),
            F.sum("count").alias("degree"),
        )
        .selectExpr(
            "doc_id",
            "size",
            "shard",
            "degree",
            "best.target",
            "best.count - near AS gain",
        )
        .filter("gain > 0")
    )


def _resolve_move_conflicts(proposals: Stored, edges: DataFrame) -> DataFrame:
    """When a document targets a shard that its neighbour would leave, drop the move of the one with the higher degree.

    This stops neighbours from swapping shards, so each round reduces the edge cut by at least the total gain of its moves.
    """
    rank = struct("degree", bitwise_not("doc_id").alias("age"))
    move = struct("shard", "target", rank.alias("rank"))
    pairs = skew_aware_join(
        edges, proposals.select("doc_id", move.alias("own")), "doc_id"
    )
    pairs = skew_aware_join(
        pairs,
        proposals.select(col("doc_id").alias("other_id"), move.alias("other")),
        "other_id",
    )
    deferred = pairs.filter(
        "(own.target = other.shard OR own.shard = other.target) AND own.rank > other.rank"
    )
    return proposals.rows.join(
        deferred.select("doc_id").distinct(), "doc_id", "left_anti"
    )


def _apply_move_quota(
    proposals: DataFrame,
    shard_col: str,
    quota: Sequence[int],
    seed: int,
    scratch_dir: str,
) -> Stored:
    """Accept moves within the `quota` of their destination ("target") or source ("shard"), higher gains first."""
    hash_bucket = pmod(xxhash64("doc_id", lit(seed)), lit(_QUOTA_BUCKETS))
    priority = (hash_bucket - _QUOTA_BUCKETS * floor(log2("gain"))).alias("priority")
    proposals = proposals.withColumn("lot", struct(shard_col, priority))
    cumulative_size = F.sum("size").over(
        Window.partitionBy(f"lot.{shard_col}").orderBy("lot.priority")
    )
    buckets = (
        proposals.groupBy("lot")
        .agg(F.sum("size").alias("size"))
        .withColumn("used", cumulative_size)
    )
    accepted_buckets = buckets.filter(
        col("used") <= _get_shard_value(quota, f"lot.{shard_col}")
    )
    return store(
        skew_aware_join(
            proposals, store(accepted_buckets.select("lot"), scratch_dir), "lot"
        ),
        scratch_dir,
    )


def _propagate_labels(
    assignments: Stored,
    edges: DataFrame,
    num_shards: int,
    min_size: float,
    max_size: float,
    rounds: int,
    scratch_dir: str,
) -> DataFrame:
    for iteration in range(rounds):
        shard_sizes = _compute_shard_sizes(assignments.rows, num_shards)
        inbound_quota = [int(max_size - size) for size in shard_sizes]
        outbound_quota = [int(size - min_size) for size in shard_sizes]
        proposals = store(
            _propose_moves(edges, assignments, inbound_quota, outbound_quota),
            scratch_dir,
        )
        if not proposals.count:
            break
        moves = _apply_move_quota(
            materialize(_resolve_move_conflicts(proposals, edges), scratch_dir),
            "target",
            inbound_quota,
            iteration,
            scratch_dir,
        )
        if min_size > 0:
            moves = _apply_move_quota(
                moves.rows, "shard", outbound_quota, iteration, scratch_dir
            )
        with_targets = assignments.rows.join(
            moves.select("doc_id", "target").join_side, "doc_id", "left"
        )
        assignments = store(
            with_targets.select(
                "doc_id", "size", coalesce("target", "shard").alias("shard")
            ),
            scratch_dir,
        )
        if moves.count <= _CONVERGENCE_THRESHOLD * assignments.count:
            break
    return assignments.rows


def assign_shards(
    nodes: DataFrame,
    links: DataFrame,
    num_shards: int,
    slack: float = 0.02,
    rounds: int = 4,
) -> DataFrame:
    """Assign (`doc_id`, `size`) rows a `shard` and a consecutive `slot`, cutting few (`doc_id`, `other_id`) links.

    Shard sizes deviate from the mean by at most the fraction `slack` plus one document, so groups that
    exceed that limit are split. Null and duplicate ids are handled by `deduplicate_by_id`, and sizes that are
    null or below 1 count as 1. Duplicate links, self-loops and links to null or unknown ids are ignored.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    size = greatest(col("size").cast("long"), lit(1)).alias("size")
    with temporary_folder(nodes.sparkSession) as scratch_dir:
        nodes = store(
            deduplicate_by_id(
                nodes.select(col("doc_id").cast("long"), size), prefer="size"
            ),
            scratch_dir,
        )
        edges = materialize(_build_symmetric_edges(links, nodes), scratch_dir)
        linked_nodes = store(
            edges.select("doc_id", lit("linked").alias("tier")).distinct(), scratch_dir
        )
        total_size = nodes.rows.agg(F.sum("size")).first()[0] or 0
        size_tier = when(
            col("size") > total_size / max(nodes.count, 1), "large"
        ).otherwise("small")
        tiered_nodes = nodes.rows.join(
            linked_nodes.join_side, "doc_id", "left"
        ).withColumn("tier", coalesce("tier", size_tier))
        tiered_nodes = materialize(
            with_offsets(tiered_nodes, "tier", col("size"), "offset"), scratch_dir
        )
        tier_totals = {"linked": 0, "large": 0, "small": 0} | dict(
            tiered_nodes.groupBy("tier").sum("size").collect()
        )

        initial_assignments = store(
            _fill_smallest_shards(
                tiered_nodes.filter("tier = 'linked'"),
                tier_totals["linked"],
                [0] * num_shards,
            ),
            scratch_dir,
        )
        # This bound suffices: either most shards are filled to a common size, which is then large enough,
        # or the remaining shards share all the unlinked bytes.
        min_size = (
            (1 - slack) * total_size - 2 * (total_size - tier_totals["linked"])
        ) / num_shards
        tier_assignments = [
            _propagate_labels(
                initial_assignments,
                edges,
                num_shards,
                min_size,
                (1 + slack) * total_size / num_shards,
                rounds,
                scratch_dir,
            )
        ]
        for tier in ("large", "small"):
            rows = tiered_nodes.filter(col("tier") == tier)
            tier_assignments.append(
                _fill_smallest_shards(
                    rows,
                    tier_totals[tier],
                    _compute_shard_sizes(union_all(tier_assignments), num_shards),
                )
            )
        return materialize(
            with_offsets(
                materialize(union_all(tier_assignments), scratch_dir),
                "shard",
                lit(1),
                "slot",
            )
        )


def shard_by_text(docs: DataFrame, num_shards: int) -> DataFrame:
    """Shard documents by byte size, co-locating identical texts.

    Returns `doc_id`, `size`, `text_crc32`, `shard` and `slot`. Each duplicate is linked to the smallest id with
    the same text. Null text is treated as empty. The checksum lets readers verify a shard's records.
    """
    text_stats = materialize(
        select_doc_texts(deduplicate_by_id(docs)).select(
            "doc_id",
            (octet_length("text").cast("long") + RECORD_OVERHEAD).alias("size"),
            crc32("text").alias("text_crc32"),
            unhex(sha2("text", 256)).alias("digest"),
        )
    )
    groups = text_stats.groupBy("digest").agg(
        F.min("doc_id").alias("other_id"), F.count("*").alias("copies")
    )
    links = skew_aware_join(text_stats, store(groups.filter("copies > 1")), "digest")
    assignments = assign_shards(text_stats, links, num_shards).join(
        text_stats.select("doc_id", "text_crc32"), "doc_id"
    )
    return assignments.select("doc_id", "size", "text_crc32", "shard", "slot")
