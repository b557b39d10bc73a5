"""Extract typed fields from the JSON payloads of device readings."""

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
)

# JSON allows duplicate object keys, but Spark only parses them with this setting enabled. The last value is kept.
ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

# Randomly generated per process so that senders cannot spoof it.
_END_SENTINEL = uuid.uuid4().hex


def parse_payload(text: Column) -> Column:
    """Parse JSON once into a variant for use with `json_number` and `json_text`.

    Spark ignores trailing content after the first JSON value. To detect it, the text is wrapped in an
    array ending in a sentinel, which is the second element only if the text was exactly one JSON value.
    """
    return try_parse_json(concat(lit("["), text, lit(f',"{_END_SENTINEL}"]')))


def _get_typed_field(
    payload: Column, path: str, type_pattern: str, spark_type: str
) -> Column:
    is_well_formed = try_variant_get(payload, "$[1]", "string") == _END_SENTINEL
    actual_type = schema_of_variant(try_variant_get(payload, f"$[0].{path}", "variant"))
    return when(
        is_well_formed & actual_type.rlike(type_pattern),
        try_variant_get(payload, f"$[0].{path}", spark_type),
    )


def json_number(payload: Column, path: str) -> Column:
    """Return the JSON number at a dotted path, or null for any other type, including numeric strings."""
    return _get_typed_field(payload, path, "^(BIGINT|DECIMAL|DOUBLE)", "double")


def json_text(payload: Column, path: str) -> Column:
    """Return the JSON string at a dotted path, or null for any other type."""
    return _get_typed_field(payload, path, "^STRING", "string")
