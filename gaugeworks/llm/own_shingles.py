"""Count the shingles unique to each document, which give an upper bound on its similarity to any other."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.llm.batches import slice_by_size

_ENTRY = np.dtype([("shingle", np.uint64), ("owner", np.int64), ("shared", bool)])

# Approximate number of shingles a task processes at a time.
_AT_ONCE = 1_000_000


def _merge_shingle_entries(entries: np.ndarray) -> np.ndarray:
    """Deduplicate and sort entries by shingle, flagging repeated shingles as shared."""
    _, first_indices, counts = np.unique(
        entries["shingle"], return_index=True, return_counts=True
    )
    entries = entries[first_indices]
    entries["shared"] |= counts > 1
    return entries


def count_unique_shingles(shingle_sets: DataFrame, max_shingles: int) -> DataFrame:
    """Return `doc_id` and `own`, the number of shingles found in no other document, omitting zero counts.

    `shingle_sets` has a binary `shingles` column, and `max_shingles` is an upper bound on the total shingle count.
    Duplicate shingles are combined map-side, and the shuffle moves sorted runs of hashes instead of single rows.
    """
    num_ranges = max_shingles // _AT_ONCE + 1

    def partition_by_hash_range(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrays = [
                np.frombuffer(shingles.as_buffer(), np.uint64)
                for shingles in batch["shingles"]
            ]
            sizes = [len(shingles) for shingles in arrays]
            for chunk in slice_by_size(sizes, _AT_ONCE):
                entries = np.zeros(sum(sizes[chunk]), _ENTRY)
                entries["shingle"] = np.concatenate(arrays[chunk])
                entries["owner"] = np.repeat(
                    batch["doc_id"].to_numpy()[chunk], sizes[chunk]
                )
                entries = _merge_shingle_entries(entries)
                range_ids, starts = np.unique(
                    (entries["shingle"] >> 32) * num_ranges >> 32, return_index=True
                )
                runs = [run.tobytes() for run in np.split(entries, starts[1:])]
                yield pa.record_batch(
                    [range_ids.astype(np.int64), runs], ["range", "entries"]
                )

    def count_unique_in_range(runs: pa.Table) -> pa.Table:
        entries = _merge_shingle_entries(
            np.frombuffer(b"".join(runs["entries"].to_pylist()), _ENTRY)
        )
        return pa.table(
            list(np.unique(entries["owner"][~entries["shared"]], return_counts=True)),
            ["doc_id", "own"],
        )

    runs = shingle_sets.select("doc_id", "shingles").mapInArrow(
        partition_by_hash_range, "range long, entries binary"
    )
    partial_counts = runs.groupBy("range").applyInArrow(
        count_unique_in_range, "doc_id long, own long"
    )
    return partial_counts.groupBy("doc_id").agg(F.sum("own").alias("own"))
