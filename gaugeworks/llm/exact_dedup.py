"""Exact deduplication using a tree merge of sorted digest runs.

Each partition sorts its document digests into runs. In each round, a node partitions its run among
the nodes whose ids differ from its own in one digit, and each node merges the runs it receives.
Each digest range is therefore reduced along a binomial tree to the node that owns it. Since every range has its
own tree, load is roughly balanced across nodes at every level, and no root processes the whole corpus.

Duplicates are combined at every level, so a text with a billion duplicates takes one entry per run. Texts are read
once and never shuffled.
"""

import hashlib
import heapq
import math
import struct
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    floor,
    lit,
    lower,
    monotonically_increasing_id,
    spark_partition_id,
)

from gaugeworks.llm.batches import map_column_batches, select_doc_texts, to_utf8_bytes
from gaugeworks.llm.relations import (
    Stored,
    skew_aware_join,
    deduplicate_by_id,
    store,
    exclude_doc_ids,
)

# Approximate maximum entries per node, used to choose the number of nodes.
NODE_ENTRIES = 250_000

# (digest, length, SHA-256, minimum id, count). The length and SHA-256 guard against digest collisions.
Entry = tuple[int, int, bytes, int, int]
_ENTRY = struct.Struct("<qq32sqq")
_DIGEST_BITS = 63
_RUNS = "node int, run binary"


def merge_runs(runs: Iterable[Iterable[Entry]]) -> Iterator[Entry]:
    """Merge sorted runs into one, combining entries only if their digest, length and SHA-256 all match."""
    for content_key, duplicates in groupby(heapq.merge(*runs), itemgetter(0, 1, 2)):
        *_, min_id, count = next(duplicates)
        yield *content_key, min_id, count + sum(entry[4] for entry in duplicates)


def _partition_run(
    run: Iterable[Entry], node: int, digit_mask: int, node_bits: int
) -> pa.RecordBatch:
    """Partition a run by destination: `node` with the bits in `digit_mask` replaced by those of the digest's owner."""

    def get_destination(entry: Entry) -> int:
        return node & ~digit_mask | entry[0] >> (_DIGEST_BITS - node_bits) & digit_mask

    packed_runs = {
        destination: b"".join(_ENTRY.pack(*entry) for entry in group)
        for destination, group in groupby(run, get_destination)
    }
    return pa.record_batch(
        [
            pa.array(packed_runs, pa.int32()),
            pa.array(packed_runs.values(), pa.binary()),
        ],
        ["node", "run"],
    )


def _merge_received_runs(runs: pa.Table) -> Iterator[Entry]:
    return merge_runs(map(_ENTRY.iter_unpack, runs["run"].to_pylist()))


def _compute_digests(
    docs: DataFrame, ignore_case: bool, digest: Callable[[bytes], int]
) -> Stored:
    def hash_batch(texts: pa.Array) -> list:
        contents = [
            data.lower() if ignore_case else data for data in to_utf8_bytes(texts)
        ]
        return [
            [digest(data) >> 1 for data in contents],
            [len(data) for data in contents],
            [hashlib.sha256(data).digest() for data in contents],
        ]

    digests = map_column_batches(
        select_doc_texts(docs),
        "text",
        hash_batch,
        "digest long, length long, sha256 binary",
    )
    run_in_partition = floor(monotonically_increasing_id() % 2**33 / NODE_ENTRIES)
    return store(digests.withColumn("leaf", spark_partition_id() + run_in_partition))


def _find_duplicate_hashes(
    entries: DataFrame, num_nodes: int, fan_in: int
) -> DataFrame:
    """Run the tree merge and return `sha256`, minimum id (`smallest`) and count (`copies`) for each duplicated text."""
    node_bits = (num_nodes - 1).bit_length()
    digit_bits = (fan_in - 1).bit_length()
    first_mask, *remaining_masks = [
        2**high_bit - 2 ** max(high_bit - digit_bits, 0)
        for high_bit in range(node_bits, 0, -digit_bits)
    ] or [0]

    def sort_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = sorted(
                zip(*(column.to_pylist() for column in batch.columns), strict=True)
            )
            for leaf, run in groupby(rows, itemgetter(0)):
                yield _partition_run(
                    merge_runs([(row[1:] for row in run)]),
                    leaf % 2**node_bits,
                    first_mask,
                    node_bits,
                )

    def make_exchange_fn(digit_mask: int) -> Callable:
        return lambda key, runs: pa.table(
            _partition_run(
                _merge_received_runs(runs), key[0].as_py(), digit_mask, node_bits
            )
        )

    def extract_duplicates(runs: pa.Table) -> pa.Table:
        schema = pa.schema(
            {"sha256": pa.binary(), "smallest": pa.int64(), "copies": pa.int64()}
        )
        duplicates = [
            dict(zip(schema.names, entry[2:], strict=True))
            for entry in _merge_received_runs(runs)
            if entry[4] > 1
        ]
        return pa.Table.from_pylist(duplicates, schema)

    runs = entries.mapInArrow(sort_leaves, _RUNS)
    for digit_mask in remaining_masks:
        runs = runs.groupBy("node").applyInArrow(make_exchange_fn(digit_mask), _RUNS)
    return runs.groupBy("node").applyInArrow(
        extract_duplicates, "sha256 binary, smallest long, copies long"
    )


def find_exact_duplicates(
    docs: DataFrame,
    ignore_case: bool = False,
    keep_largest: bool = False,
    fan_in: int = 16,
    digest: Callable[[bytes], int] = xxhash.xxh3_64_intdigest,
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` (of the compared text) for each document.

    Each duplicate group keeps its smallest `doc_id`, or its largest with `keep_largest`. `ignore_case` only affects
    ASCII letters. Null and empty texts are equal. Null and duplicate ids are handled by `deduplicate_by_id`.
    `fan_in` is the number of runs per merge, rounded up to a power of two. `digest` may be any 64-bit hash
    function, since matches are verified by length and SHA-256.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    digests = _compute_digests(deduplicate_by_id(docs), ignore_case, digest)
    num_leaves = (digests.rows.agg(F.max("leaf")).first()[0] or 0) + 1
    # Bitwise NOT reverses the sort order of all longs and is its own inverse.
    transform_id = bitwise_not if keep_largest else col
    entries = digests.rows.select(
        "leaf", "digest", "length", "sha256", transform_id("doc_id").alias("id"), lit(1)
    )
    duplicate_hashes = store(
        _find_duplicate_hashes(
            entries, max(num_leaves, math.ceil(digests.count / NODE_ENTRIES)), fan_in
        )
    )
    keep_id = coalesce(transform_id("smallest"), "doc_id")
    return skew_aware_join(digests.rows, duplicate_hashes, "sha256", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("copies", lit(1)).alias("group_size"),
        (keep_id == col("doc_id")).alias("kept"),
        lower(F.hex("sha256")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, ignore_case: bool = False, keep_largest: bool = False
) -> DataFrame:
    """Return the documents kept by `find_exact_duplicates`, preserving all input columns."""
    return exclude_doc_ids(
        deduplicate_by_id(docs),
        find_exact_duplicates(docs, ignore_case, keep_largest).filter(~col("kept")),
    )
