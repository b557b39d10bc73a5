"""Last-write-wins deduplication, upserts and table snapshot comparison."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, max_by, some, struct, when

from gaugeworks.functions.text import quoted
from gaugeworks.operators.frames import union_all
from gaugeworks.operators.tasks import transform_per_key

# The order in which raw rows were delivered.
DELIVERY_ORDER = ("logical_date", "row_id")


def keep_last(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str] = DELIVERY_ORDER
) -> DataFrame:
    """Deduplicate by `key`, keeping the last row, including any null values. `order_by` must have no ties.

    Uses an aggregate rather than a window so that partial aggregation reduces duplicates before the shuffle.
    """
    order_by = [name for name in order_by if name not in key]
    sort_key = col(order_by[0]) if len(order_by) == 1 else struct(*order_by)
    last_values = [
        max_by(name, sort_key).alias(name) for name in df.columns if name not in key
    ]
    return df.groupBy(*key).agg(*last_values).select(*df.columns)


def union_versions(
    stored: DataFrame, changes: DataFrame, removed: DataFrame | None = None
) -> DataFrame:
    """Union DataFrames with the same columns, tagging each row with its `_origin` for `upsert_versions`."""
    dfs_by_origin = {"stored": stored, "change": changes, "removed": removed}
    return union_all(
        df.withColumn("_origin", lit(origin))
        for origin, df in dfs_by_origin.items()
        if df is not None
    )


def upsert_versions(
    df: DataFrame,
    key: Sequence[str],
    update: Collection[str] | None = None,
    only_if: Column | None = None,
) -> DataFrame:
    """Merge the output of `union_versions` into at most one row per key. Key matching is null-safe.

    Each origin has at most one row per key, so there is no skew. New keys are inserted with all columns. For
    existing keys, the columns in `update` (default: all) are updated when `only_if` holds; this condition can
    reference `stored.<column>` and `change.<column>`. A removed key is treated as having no stored row.

    Uses an aggregate rather than a join so that it can reuse the shuffle that partitions the data for writing.
    """
    columns = [name for name in df.columns if name != "_origin"]
    values = struct(*(name for name in columns if name not in key))
    origin = col("_origin")
    stored, change = (
        F.first(when(origin == name, values), ignorenulls=True)
        for name in ("stored", "change")
    )
    versions = df.groupBy(*key).agg(
        when(~some(origin == "removed"), stored).alias("stored"), change.alias("change")
    )
    is_new = col("stored").isNull()
    has_change = col("change").isNotNull()
    should_update = has_change if only_if is None else has_change & only_if

    def merge_column(name: str) -> Column:
        use_change = (
            is_new | should_update if update is None or name in update else is_new
        )
        return (
            when(use_change, col(f"change.{name}"))
            .otherwise(col(f"stored.{name}"))
            .alias(name)
        )

    return versions.filter(~is_new | has_change).select(
        *(name if name in key else merge_column(name) for name in columns)
    )


def compare_states(
    first: DataFrame, second: DataFrame, ignore: Collection[str] = ()
) -> DataFrame:
    """Return one row with the row counts of two table snapshots and the size of their symmetric difference.

    Duplicate rows count once per occurrence. Counting both snapshots in one aggregate needs a single
    shuffle, whereas `exceptAll` in both directions would need two.
    """
    combined = first.withColumn("_in_first", lit(True)).unionByName(
        second.withColumn("_in_first", lit(False)), allowMissingColumns=True
    )
    compare_cols = [
        quoted(name)
        for name in combined.columns
        if name != "_in_first" and name not in ignore
    ]
    count_exprs = count_if("_in_first").alias("_first"), count_if(
        ~col("_in_first")
    ).alias("_second")
    # Exclude floats from the partition key: Spark normalizes them for grouping, which would add a second shuffle.
    float_cols = {
        quoted(name) for name, dtype in combined.dtypes if dtype in ("float", "double")
    }
    partition_cols = [name for name in compare_cols if name not in float_cols]
    row_counts = transform_per_key(
        combined, partition_cols, lambda df: df.groupBy(*compare_cols).agg(*count_exprs)
    )
    return row_counts.agg(
        F.sum("_first").alias("rows_first"),
        F.sum("_second").alias("rows_second"),
        F.sum(F.abs(col("_first") - col("_second"))).alias("changed_rows"),
    ).fillna(0)
