"""Read CSV files with differing headers in a single scan, preserving the position of every record.

Spark's CSV reader applies one header to all files by position, so it would silently swap reordered
columns, and it does not expose line numbers. This module reads files as text and joins each line to
the header of its own file. Large files are still split across tasks.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_position,
    col,
    concat,
    count,
    count_if,
    first,
    get,
    left,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    transform,
    url_decode,
    when,
)

from gaugeworks.functions.text import empty_as_null
from gaugeworks.sources.quoted_breaks import join_quoted_lines, has_unclosed_quote
from gaugeworks.storage.scratch import materialize

_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD_AFTER_COMMA = rf",({_QUOTED}(?=,|\z)|[^,]*+)"


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields. Backslashes are not treated as escape characters."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            field.substr(lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(
            field
        )

    unquoted_fields = transform(
        regexp_extract_all(concat(lit(","), line), lit(_FIELD_AFTER_COMMA)), unquote
    )
    return when(line.contains('"'), unquoted_fields).otherwise(split(line, ","))


def map_fields_by_header(
    lines: DataFrame,
    headers: DataFrame,
    on: list[str],
    names: Iterable[str],
    defaults: Mapping[str, str] | None = None,
) -> DataFrame:
    """Join each `line` to its file's `header`, and add a `text` struct with the fields in `names`.

    A field is null if it is empty, absent from the header or missing from a short line. Spark column
    names are case-insensitive, so names that differ only in case share one struct field, named after
    the first. `defaults` supplies values for fields that are absent from a file's header.
    """
    case_variants = defaultdict(list)
    for name in names:
        case_variants[name.lower()].append(name)

    def find_position(variants: list[str]) -> Column:
        return (
            array_max(
                array(*(array_position("header", name) for name in variants))
            ).cast("int")
            - 1
        )

    def extract_field(index: int, name: str) -> Column:
        value = empty_as_null(get("fields", get("positions", index)))
        if defaults and name in defaults:
            value = when(get("positions", index) < 0, defaults[name]).otherwise(value)
        return value.alias(name)

    # Resolve column positions once per header, so each line only needs an array access per field.
    headers = headers.withColumn(
        "positions", array(*map(find_position, case_variants.values()))
    )
    field_cols = [
        extract_field(index, variants[0])
        for index, variants in enumerate(case_variants.values())
    ]
    joined = lines.join(headers, on).withColumn("fields", split_fields(col("line")))
    return joined.withColumn("text", struct(*field_cols))


@dataclass(frozen=True)
class CsvRecords:
    """The lines of a set of CSV files, and an index with one row per input split."""

    lines: DataFrame
    splits: DataFrame

    def bind(
        self, names: Iterable[str], defaults: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Return one row per non-empty data line, with `names` as fields of the `text` struct.

        `record_no` starts at 1 in each file. `row_id` starts at 1 for each date, ordered by file and line.
        """
        position_in_split = col("record_id") - col("first_record_id") + 1
        return (
            map_fields_by_header(
                self.lines, self.splits, ["path", "split_start"], names, defaults
            )
            .filter(position_in_split > 0)
            .select(
                "object_key",
                "logical_date",
                (col("lines_before") + col("line_id") - col("first_line_id") + 1).alias(
                    "line_no"
                ),
                (col("records_before") + position_in_split).alias("record_no"),
                (col("rows_before") + position_in_split).alias("row_id"),
                "text",
            )
        )

    def first_dates(self) -> dict[str, date]:
        """Map each header name to its first-seen date, in order of appearance, ignoring files without records."""
        first_occurrences = (
            self.splits.filter(col("record_count") > 0)
            .select(
                "logical_date",
                "object_key",
                posexplode("header").alias("position", "name"),
            )
            .filter(col("name") != "")
            .groupBy("name")
            .agg(F.min(struct("logical_date", "object_key", "position")).alias("seen"))
        )
        return {
            row.name: row.seen.logical_date
            for row in sorted(first_occurrences.collect(), key=lambda row: row.seen)
        }

    @cached_property
    def counts(self) -> dict[date, Row]:
        """The `files` and `records` counts for each date with at least one file."""
        totals = self.splits.groupBy("logical_date").agg(
            count_if(col("split_start") == 0).alias("files"),
            F.sum("record_count").alias("records"),
        )
        return {row.logical_date: row for row in totals.collect()}

    def by_file(self) -> DataFrame:
        """Return the header, line count and record count of each file."""
        return self.splits.groupBy(
            "object_key", "logical_date", array_join("header", ",").alias("header")
        ).agg(
            F.sum("line_count").alias("line_count"),
            F.sum("record_count").alias("record_count"),
        )

    def as_text(self, names: Sequence[str] | None = None) -> DataFrame:
        """Return each record's object key and the fields in `names` as strings, defaulting to all header names."""
        return self.bind(names or self.first_dates()).select("object_key", "text.*")


def read_records(
    spark: SparkSession,
    paths: Sequence[str],
    locate: Callable[[DataFrame], DataFrame],
    multiline: bool = False,
    scratch: str | None = None,
    pattern: str = "*.csv",
) -> CsvRecords:
    """Recursively read the files that match `pattern` at or under `paths`.

    `locate` adds `object_key` and `logical_date` to a DataFrame whose `file` column holds paths without scheme
    or host. With `multiline`, quoted fields may contain line breaks, and each record counts as one line.

    The files are scanned once and materialized to scratch space, because positions are only comparable within
    one scan. Later passes also see the same rows even if a producer overwrites a file in the meantime.
    """
    lines = _scan_lines(spark, paths, pattern)
    quote_observation = Observation()
    if multiline:
        lines = lines.observe(
            quote_observation, count_if(has_unclosed_quote(col("line"))).alias("open")
        )
    lines = materialize(lines, scratch)
    if multiline and quote_observation.get["open"]:
        lines = materialize(_add_line_ids(join_quoted_lines(lines)), scratch)
    return CsvRecords(
        lines,
        materialize(_index_splits(_summarize_splits(lines, scratch), locate), scratch),
    )


def _scan_lines(spark: SparkSession, paths: Sequence[str], pattern: str) -> DataFrame:
    raw_lines = spark.read.text(
        list(paths), lineSep="\n", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    has_crlf = col("value").endswith("\r")
    lines = raw_lines.select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("split_start"),
        when(has_crlf, left("value", length("value") - 1))
        .otherwise(col("value"))
        .alias("line"),
        when(has_crlf, "\r\n").otherwise("\n").alias("ending"),
    )
    return _add_line_ids(lines)


def _add_line_ids(lines: DataFrame) -> DataFrame:
    """Add IDs that are consecutive within a split: `line_id` for all lines and `record_id` for non-empty lines."""
    record_id = when(col("line") != "", monotonically_increasing_id())
    return lines.withColumns(
        {"line_id": monotonically_increasing_id(), "record_id": record_id}
    )


def _uri_to_path(uri: Column) -> Column:
    # Escape plus signs: they are literal in a URI, but `url_decode` would convert them to spaces.
    return url_decode(
        replace(regexp_replace(uri, r"\A[^/]*:(//[^/]*)?", ""), lit("+"), lit("%2B"))
    )


def _summarize_splits(lines: DataFrame, scratch: str | None) -> DataFrame:
    """Return each split's first line and record IDs, line and record counts, and first line.

    The first line is joined in afterwards, since aggregating a string would make Spark sort all the lines.
    """
    split_stats = lines.groupBy("path", "split_start").agg(
        F.min("line_id").alias("first_line_id"),
        count("*").alias("line_count"),
        F.min("record_id").alias("first_record_id"),
        count("record_id").alias("record_count"),
    )
    line_lookup = lines.selectExpr("line_id AS first_line_id", "line AS first_line")
    return materialize(split_stats, scratch).join(line_lookup, "first_line_id")


def _index_splits(
    splits: DataFrame, locate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Add the file header and the line and record offsets to each split.

    The windows run only over split summaries, so numbering a large file does not shuffle its lines.
    """
    header_line_count = ((col("split_start") == 0) & (col("first_line") != "")).cast(
        "int"
    )
    date_window = Window.partitionBy("logical_date").orderBy(
        "object_key", "split_start"
    )
    file_window = Window.partitionBy("logical_date", "object_key").orderBy(
        "split_start"
    )
    record_count = col("record_count")
    line_count = col("line_count")
    return (
        locate(splits.withColumn("file", _uri_to_path(col("path"))))
        .withColumn("first_record_id", col("first_record_id") + header_line_count)
        .withColumn("record_count", record_count - header_line_count)
        .withColumns(
            {
                "header": split_fields(first("first_line").over(file_window)),
                "rows_before": F.sum(record_count).over(date_window) - record_count,
                "records_before": F.sum(record_count).over(file_window) - record_count,
                "lines_before": F.sum(line_count).over(file_window) - line_count,
            }
        )
        .drop("first_line")
    )
