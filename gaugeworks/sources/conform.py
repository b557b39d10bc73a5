"""Conform CSV records to the bronze schema: type parsing, schema evolution and lineage."""

import uuid
from collections.abc import Collection, Iterable
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from gaugeworks.functions.parsing import parse_time, parse_value
from gaugeworks.functions.text import is_blank
from gaugeworks.operators.frames import create_local_dataframe
from gaugeworks.schema import DELIVERED_COLUMNS, LINEAGE_COLUMNS

# Parsers for the source columns that are not stored as strings.
PARSERS = {"event_timestamp": parse_time, "metric_value": parse_value}


def parse_typed_columns(df: DataFrame) -> DataFrame:
    """Parse the timestamp and value columns from strings. Blank and malformed values become null."""
    return df.withColumns({name: parse(col(name)) for name, parse in PARSERS.items()})


def find_malformed_fields(records: DataFrame) -> DataFrame:
    """Return each non-blank timestamp or value that fails to parse, with its source file and line number."""

    def describe_if_malformed(name: str) -> Column:
        raw_text = col("text")[name]
        error_details = struct(
            lit(name).alias("column_name"), raw_text.alias("raw_text")
        )
        return when(
            PARSERS[name](raw_text).isNull() & ~is_blank(raw_text), error_details
        )

    return (
        records.select(
            "object_key",
            "line_no",
            "logical_date",
            inline(array(*map(describe_if_malformed, PARSERS))),
        )
        .filter(col("column_name").isNotNull())
        .select("object_key", "line_no", "column_name", "logical_date", "raw_text")
    )


def get_extra_columns(header_names: Iterable[str]) -> list[str]:
    """Return the header names that bronze stores as additional string columns.

    Names with a leading underscore are private to the producer and are excluded. So are names that collide
    with lineage columns, which take precedence.
    """
    standard_cols = {*DELIVERED_COLUMNS, *LINEAGE_COLUMNS}
    return [
        name
        for name in header_names
        if not name.startswith("_") and name.lower() not in standard_cols
    ]


def bronze_rows(records: DataFrame) -> DataFrame:
    """Convert records to typed bronze rows with source metadata and a `_malformed` flag for parse failures."""
    metadata_exprs = [
        "row_id AS _row_id",
        "record_no AS _record_no",
        "object_key AS source_file",
        "logical_date",
    ]
    typed_records = parse_typed_columns(
        records.selectExpr(
            *metadata_exprs, "text.*", *(f"text.{name} AS _{name}" for name in PARSERS)
        )
    )
    is_malformed = greatest(
        *(col(name).isNull() & ~is_blank(f"_{name}") for name in PARSERS)
    )
    return typed_records.withColumn("_malformed", is_malformed).drop(
        *(f"_{name}" for name in PARSERS)
    )


def add_lineage_columns(
    df: DataFrame, dates: Collection[date], ingested_at: datetime
) -> DataFrame:
    """Filter to `dates`, and add the ingestion timestamp and a new batch ID for each date."""
    batch_rows = [(day, str(uuid.uuid4()), ingested_at) for day in dates]
    batches = create_local_dataframe(
        df.sparkSession,
        batch_rows,
        "logical_date date, batch_id string, ingested_at timestamp_ntz",
    )
    return df.drop("batch_id", "ingested_at").join(broadcast(batches), "logical_date")
