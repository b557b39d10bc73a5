"""Pack documents into training sequences using best-fit decreasing bin packing with variable capacities.

Only documents longer than the maximum sequence length are split. Chunks are hash-partitioned into pools of a few
thousand, and each pool is packed independently, longest chunk first. Each pool leaves about one partly filled
sequence, so this wastes little more than packing the whole corpus at once and needs one shuffle of the lengths.
"""

import math
from bisect import bisect_left, bisect_right, insort
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    raise_error,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from gaugeworks.llm import bpe
from gaugeworks.llm.batches import prepare_workers
from gaugeworks.llm.relations import deduplicate_by_id
from gaugeworks.llm.tokenizer import Tokenizer
from gaugeworks.storage.scratch import materialize

_PLACEMENT_SCHEMA = "doc_id long, token_start long, n_tokens long, sequence_id long, position long, capacity long, filled long"


@dataclass(frozen=True)
class SequenceSizes:
    """Allowed sequence lengths and a cost model for a training step on each, in token equivalents.

    The cost is a fixed `overhead`, plus one unit per position, plus a quadratic attention term that equals
    the linear term at `attention_parity` positions.
    """

    capacities: tuple[int, ...] = (512, 1024, 2048, 4096, 8192)
    overhead: float = 128
    attention_parity: float = 32_768

    def __post_init__(self):
        if min(self.capacities, default=0) < 1:
            raise ValueError("there must be capacities, and they must be positive")

    def cost(self, capacity: int) -> float:
        return self.overhead + capacity + capacity**2 / self.attention_parity

    def fitting(self, num_tokens: int) -> list[int]:
        return sorted(
            capacity for capacity in self.capacities if capacity >= num_tokens
        )


def pack_best_fit(
    lengths: Sequence[int], sizes: SequenceSizes
) -> list[tuple[int, int, int, int]]:
    """Return (bin id, position, bin capacity, bin fill) per chunk. `lengths` must be positive and descending.

    Each chunk goes into the bin where it leaves the least free space, regardless of capacity. If it fits in none,
    a new bin is opened with the capacity that has the lowest expected cost per token. Finally, each bin is shrunk
    to the cheapest capacity that holds its contents.
    """
    ascending = lengths[::-1]
    prefix_sums = [0, *accumulate(ascending)]
    open_bins, fills, placements, total_free_space = [], [], [], 0

    def estimate_cost_per_token(capacity: int) -> float:
        """Estimate the cost for a new bin filled with chunks of the current length, then leftover shorter chunks."""
        length = lengths[len(placements)]
        remaining_tokens = prefix_sums[len(lengths) - len(placements)]
        gap = capacity % length
        overflow_tokens = max(
            prefix_sums[bisect_left(ascending, length)] - total_free_space, 0
        )
        filler_tokens = min(
            gap, overflow_tokens, prefix_sums[bisect_right(ascending, gap)]
        )
        return sizes.cost(capacity) / min(
            capacity - gap + filler_tokens, remaining_tokens
        )

    for length in lengths:
        best_fit_index = bisect_left(open_bins, (length, 0))
        if best_fit_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_index)
        else:
            free_space, bin_id = min(
                sizes.fitting(length), key=estimate_cost_per_token
            ), len(fills)
            fills.append(0)
            total_free_space += free_space
        placements.append((bin_id, fills[bin_id]))
        fills[bin_id] += length
        total_free_space -= length
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    capacities = [min(sizes.fitting(fill), key=sizes.cost) for fill in fills]
    return [
        (bin_id, position, capacities[bin_id], fills[bin_id])
        for bin_id, position in placements
    ]


def pack(
    lengths: DataFrame, sizes: SequenceSizes = SequenceSizes(), pool_pieces: int = 2_000
) -> DataFrame:
    """Assign the tokens of (`doc_id`, `n_tokens`) rows to sequences. Returns one row per document chunk.

    A chunk spans `n_tokens` tokens from `token_start` and is placed at `position` in `sequence_id`, which has
    `capacity` positions and `filled` tokens. A document with a zero or null token count gets one row with
    0 tokens and no sequence. Null and duplicate ids are handled by `deduplicate_by_id`. Length ties are broken
    by id, so the result does not depend on partitioning.
    """
    prepare_workers(lengths.sparkSession)
    max_capacity = max(sizes.capacities)
    total_tokens = greatest(col("n_tokens").cast("long"), lit(0)).alias("total")
    lengths = deduplicate_by_id(
        materialize(lengths.select(col("doc_id").cast("long"), total_tokens)),
        prefer="total",
    )
    starts = sequence(
        lit(0).cast("long"), col("total") - 1, lit(max_capacity).cast("long")
    )
    chunks = (
        lengths.filter("total > 0")
        .withColumn("token_start", explode(starts))
        .select(
            "doc_id",
            "token_start",
            least(expr("total - token_start"), lit(max_capacity)).alias("n_tokens"),
        )
    )
    num_pools = max(math.ceil(chunks.count() / pool_pieces), 1)

    def pack_pool(key: tuple, pool: pa.Table) -> pa.Table:
        sort_keys = [
            ("n_tokens", "descending"),
            ("doc_id", "ascending"),
            ("token_start", "ascending"),
        ]
        pool = pool.drop_columns("pool").sort_by(sort_keys)
        bin_ids, *rest = np.array(
            pack_best_fit(pool["n_tokens"].to_pylist(), sizes), np.int64
        ).T
        column_names = [
            *pool.column_names,
            "sequence_id",
            "position",
            "capacity",
            "filled",
        ]
        return pa.table(
            [*pool.columns, bin_ids * num_pools + key[0].as_py(), *rest], column_names
        )

    pooled = chunks.withColumn(
        "pool", pmod(xxhash64("doc_id", "token_start"), lit(num_pools))
    )
    empty_docs = lengths.filter("total = 0").selectExpr(
        "doc_id", "total AS token_start", "total AS n_tokens"
    )
    return (
        pooled.groupBy("pool")
        .applyInArrow(pack_pool, _PLACEMENT_SCHEMA)
        .unionByName(empty_docs, allowMissingColumns=True)
    )


def pack_documents(
    docs: DataFrame, tokenizer: Tokenizer, sizes: SequenceSizes = SequenceSizes()
) -> DataFrame:
    """Run `pack` on each text's tokens plus an end-of-document token. An empty text has only that token."""
    return pack(
        bpe.count_tokens(deduplicate_by_id(docs), tokenizer).withColumn(
            "n_tokens", col("n_tokens") + 1
        ),
        sizes,
    )


def assemble_sequences(
    placements: DataFrame, encoded: DataFrame, end_id: int
) -> DataFrame:
    """Build the sequences planned by `pack_documents` from `encoded` rows of `doc_id` and `ids`.

    Returns `sequence_id`, its `ids`, and the start `positions` of its chunks, for attention masks.
    `end_id` terminates each document and pads each sequence from `filled` to its capacity. Null `ids` are treated
    as empty, and identical rows are deduplicated. Token counts that do not match the plan raise an error instead of
    producing a sequence of the wrong length. This cannot happen when called through `build_sequences`.
    """
    tokens = array_append(coalesce("ids", array()), end_id)
    chunks = placements.filter("sequence_id IS NOT NULL").join(
        encoded.select("doc_id", tokens.alias("ids")), "doc_id"
    )
    chunk = struct(
        "position", F.slice("ids", col("token_start") + 1, "n_tokens").alias("ids")
    )
    padding = array_repeat(lit(end_id), expr("int(capacity - filled)"))
    content = flatten("pieces.ids")
    mismatch_error = raise_error("the encoded documents are not those that were packed")
    content = when(size(content) == col("filled"), content).otherwise(mismatch_error)
    return (
        chunks.groupBy("sequence_id", "capacity", "filled")
        .agg(array_distinct(sort_array(collect_list(chunk))).alias("pieces"))
        .select(
            "sequence_id",
            concat(content, padding).alias("ids"),
            col("pieces.position").alias("positions"),
            "filled",
        )
    )


def build_sequences(
    docs: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    sizes: SequenceSizes = SequenceSizes(),
) -> DataFrame:
    """Pack documents as in `pack_documents` and assemble the sequences, encoding each text only once.

    Null and duplicate ids are handled by `deduplicate_by_id`. Empty input produces no sequences.
    """
    encoded = materialize(bpe.encode(deduplicate_by_id(docs), tokenizer))
    lengths = encoded.select("doc_id", (size("ids") + 1).alias("n_tokens"))
    return assemble_sequences(pack(lengths, sizes), encoded, end_id)
