"""Find strings that would exceed their column's length limit in a relational warehouse.

Parquet has no length limits and loads do not truncate, so violations are only reported.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    greatest,
    inline,
    length,
    lit,
    struct,
    to_json,
)

from gaugeworks.operators.frames import union_all
from gaugeworks.schema import READING_KEY
from gaugeworks.storage.scratch import materialize


@dataclass(frozen=True)
class TableLengthSpec:
    """A table's key columns and the maximum lengths of its string columns, in code points."""

    row_key: Sequence[str]
    lengths: Mapping[str, int]


_READING_LENGTHS = {"device_id": 100, "metric_name": 200}
_DEVICE_LENGTHS = {
    "device_id": 100,
    "device_type": 100,
    "location": 200,
    "owner_id": 100,
}

TABLE_LENGTH_SPECS = {
    "bronze_readings": TableLengthSpec(
        ("logical_date", "row_id"), {**_READING_LENGTHS, "source_file": 500}
    ),
    "silver_readings": TableLengthSpec(READING_KEY, _READING_LENGTHS),
    "device_master": TableLengthSpec(("device_id",), _DEVICE_LENGTHS),
    "device_snapshots": TableLengthSpec(("logical_date", "row_id"), _DEVICE_LENGTHS),
    "run_log": TableLengthSpec(
        ("run_id",), {"dag_id": 200, "task_id": 200, "status": 50}
    ),
}

_COLUMN_SPEC_FIELDS = ["table_name", "column_name", "declared_length"]


def _build_column_structs(
    table: str, value_alias: str, value_fn: Callable[[str], Column]
) -> list[Column]:
    """Build one struct per declared column, with its table, name, length limit and `value_fn(column)`."""
    return [
        struct(
            lit(table).alias("table_name"),
            lit(column).alias("column_name"),
            lit(limit).alias("declared_length"),
            value_fn(column).alias(value_alias),
        )
        for column, limit in TABLE_LENGTH_SPECS[table].lengths.items()
    ]


def find_overlong_fields(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each length violation with its table, column, limit, `text`, `length`, `logical_date` and JSON `row_key`."""

    def find_table_violations(table: str, df: DataFrame) -> DataFrame:
        spec = TABLE_LENGTH_SPECS[table]
        has_violation = greatest(
            lit(False),
            *(length(column) > limit for column, limit in spec.lengths.items())
        )
        fields = inline(array(*_build_column_structs(table, "text", col)))
        return (
            df.filter(has_violation)
            .select(
                fields, "logical_date", to_json(struct(*spec.row_key)).alias("row_key")
            )
            .withColumn("length", length("text"))
            .filter("length > declared_length")
        )

    return union_all(find_table_violations(table, df) for table, df in tables.items())


def build_length_report(tables: Mapping[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Return a summary with one row per declared column, and the materialized `find_overlong_fields` result."""
    violations_df = materialize(find_overlong_fields(tables))
    max_lengths_df = union_all(
        df.agg(
            array(
                *_build_column_structs(
                    table, "max_length", lambda column: F.max(length(column))
                )
            ).alias("columns")
        )
        for table, df in tables.items()
    )
    violation_counts_df = violations_df.groupBy(_COLUMN_SPEC_FIELDS).agg(
        count("*").alias("overlong_rows"),
        count_distinct("text").alias("overlong_values"),
        F.min("logical_date").alias("first_date"),
        F.max("logical_date").alias("last_date"),
    )
    summary_df = max_lengths_df.select(inline("columns")).join(
        violation_counts_df, _COLUMN_SPEC_FIELDS, "left"
    )
    return summary_df.fillna(0, ["overlong_rows", "overlong_values"]), violations_df


def overlong_in_layers(
    raw: DataFrame,
    readings: DataFrame,
    master: DataFrame,
    exports: DataFrame,
    log: DataFrame,
) -> DataFrame:
    """Run `find_overlong_fields` on the warehouse tables."""
    return find_overlong_fields(
        dict(
            zip(TABLE_LENGTH_SPECS, (raw, readings, master, exports, log), strict=True)
        )
    )
