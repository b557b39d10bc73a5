"""Joins, lookups and cumulative sums that are robust to key skew."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    desc,
    from_json,
    get,
    inline,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from gaugeworks.functions.text import quoted
from gaugeworks.storage.scratch import materialize

# Narrow tables (a few numbers per row) with a known row count are broadcast up to this size, and shuffled above it.
BROADCAST_ROWS = 500_000

# Keys with more rows than this are treated as hot and bypass the shuffle join.
HOT_KEY_ROWS = 100_000


@dataclass(frozen=True)
class Stored:
    """A DataFrame materialized in shared scratch storage, with its row count."""

    rows: DataFrame
    count: int

    def select(self, *columns: Column | str) -> "Stored":
        return Stored(self.rows.select(*columns), self.count)

    @property
    def join_side(self) -> DataFrame:
        """The DataFrame, with a broadcast hint if it is small enough. Only for tables without text or array columns."""
        return broadcast(self.rows) if self.count <= BROADCAST_ROWS else self.rows


def store(rows: DataFrame, scratch_dir: str | None = None) -> Stored:
    materialized = materialize(rows, scratch_dir)
    return Stored(materialized, materialized.count())


def skew_aware_join(
    rows: DataFrame, table: Stored, key: str, how: str = "inner"
) -> DataFrame:
    """Join `rows`, which may be skewed on the join key, to a narrow table with few rows per key.

    If the table is too large to broadcast, only its hot-key rows are broadcast. That path scans `rows` three times.
    """
    if table.count <= BROADCAST_ROWS:
        return rows.join(table.join_side, key, how)
    hot_key_counts = rows.groupBy(key).count().filter(col("count") > HOT_KEY_ROWS)
    hot_keys = broadcast(
        materialize(
            hot_key_counts.orderBy(desc("count"), key).limit(BROADCAST_ROWS).select(key)
        )
    )
    hot_joined = rows.join(hot_keys, key, "left_semi").join(
        broadcast(table.rows.join(hot_keys, key, "left_semi")), key, how
    )
    return hot_joined.unionByName(
        rows.join(hot_keys, key, "left_anti").join(table.rows, key, how)
    )


def deduplicate_by_id(docs: DataFrame, prefer: str = "text") -> DataFrame:
    """Deduplicate by `doc_id`, keeping one row with the greatest `prefer` value. Rows with a null id are dropped.

    Finding duplicates scans only the id column, and only rows with a duplicate id are shuffled.
    """
    docs = docs.filter(col("doc_id").isNotNull())
    duplicate_ids = (
        docs.select("doc_id")
        .groupBy("doc_id")
        .count()
        .filter("count > 1")
        .select("doc_id")
    )
    if duplicate_ids.count() == 0:
        return docs
    duplicate_ids = store(duplicate_ids).join_side
    preferred_row = max_by(struct(*map(quoted, docs.columns)), struct(prefer)).alias(
        "row"
    )
    deduplicated = (
        docs.join(duplicate_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(preferred_row)
        .select("row.*")
    )
    return deduplicated.unionByName(docs.join(duplicate_ids, "doc_id", "left_anti"))


def exclude_doc_ids(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is not in `excluded`, preserving all columns."""
    excluded_ids = store(excluded.select("doc_id")).join_side
    return docs.join(excluded_ids, "doc_id", "left_anti").select(
        *map(quoted, docs.columns)
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def literal_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal that is a single node in the query plan, regardless of its length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def literal_table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.range(1, numPartitions=1).select(
        inline(literal_array(records, struct_type.simpleString()))
    )


def count_below(bounds: Sequence[int], value: Column) -> Column:
    """Count the `bounds` less than `value` using binary search. `bounds` must be sorted in ascending order."""
    bounds_array = literal_array(bounds, "long")
    steps = literal_array(
        [1 << power for power in reversed(range(len(bounds).bit_length()))], "int"
    )

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(bounds_array, index + step - 1) < value, index + step
        ).otherwise(index)

    return aggregate(steps, lit(0), advance)


def with_offsets(rows: DataFrame, group: str, weight: Column, name: str) -> DataFrame:
    """Add column `name` with the exclusive prefix sum of `weight` per group, in an order determined by `doc_id`.

    Sums are computed within hash buckets and then across bucket totals, so no task processes a whole group.
    `rows` is scanned twice.
    """
    bucketed = rows.withColumn(
        "_lot", pmod(xxhash64("doc_id"), lit(4 * get_shuffle_partitions(rows)))
    )

    def exclusive_prefix_sum(amount: Column, window: Window) -> Column:
        return (
            F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, 0))
            - amount
        )

    bucket_totals = bucketed.groupBy(group, "_lot").agg(F.sum(weight).alias("_total"))
    bucket_start = exclusive_prefix_sum(
        col("_total"), Window.partitionBy(group).orderBy("_lot")
    )
    offset_in_bucket = exclusive_prefix_sum(
        weight, Window.partitionBy(group, "_lot").orderBy("doc_id")
    )
    return (
        bucketed.join(
            bucket_totals.select(group, "_lot", bucket_start.alias("_start")),
            [group, "_lot"],
        )
        .withColumn(name, col("_start") + offset_in_bucket)
        .select(*rows.columns, name)
    )
