"""Reassemble multiline CSV records (line breaks inside quoted fields) without reading a whole file in one task.

A line starts either outside or inside quotes, and its end state for each case depends only on that line.
These state transitions are composed across the lines of each split, then across the splits of each file
using only per-split summaries. This gives the correct quote state for every line, regardless of split boundaries.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    desc,
    lag,
    last,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    transform,
    when,
)

_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+'
_ALL_QUOTES_CLOSED = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_SPLIT_KEY = ["path", "split_start"]


def has_unclosed_quote(line: Column) -> Column:
    """Check whether a line that starts outside quotes ends inside them. Quotes open only at the start of a field."""
    return line.contains('"') & ~line.rlike(_ALL_QUOTES_CLOSED)


def _accumulate_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose each row's state transition (`if_outside`, `if_inside`) with those of all preceding rows.

    A transition either resets, preserves or toggles the quote state. The current state is therefore the
    state after the last reset, inverted once for each toggle since.
    """
    running = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    outside = col("if_outside")
    inside = col("if_inside")
    swapped = col("swapped")
    return (
        transitions.withColumn(
            "swapped", count_if(outside & ~inside).over(running) % 2 == 1
        )
        .withColumn(
            "settled",
            last(when(outside == inside, outside != swapped), ignorenulls=True).over(
                running
            ),
        )
        .withColumn("if_outside", coalesce("settled", lit(False)) != swapped)
        .withColumn("if_inside", coalesce("settled", lit(True)) != swapped)
    )


def _flag_open_quotes(lines: DataFrame) -> DataFrame:
    """Add an `open` column that is true when the line ends inside quotes."""
    line = col("line")
    file_window = Window.partitionBy("path").orderBy("split_start")
    end_states = {
        "if_outside": has_unclosed_quote(line),
        "if_inside": has_unclosed_quote(concat(lit('"'), line)),
    }
    line_states = _accumulate_quote_state(
        lines.withColumns(end_states), Window.partitionBy(_SPLIT_KEY).orderBy("line_id")
    )
    splits = line_states.groupBy(_SPLIT_KEY).agg(
        *(max_by(name, "line_id").alias(name) for name in end_states)
    )
    start_states = _accumulate_quote_state(splits, file_window).select(
        *_SPLIT_KEY, lag("if_outside", 1, False).over(file_window).alias("entered")
    )
    is_open = when(col("entered"), col("if_inside")).otherwise(col("if_outside"))
    return line_states.join(start_states, _SPLIT_KEY).select(
        *lines.columns, is_open.alias("open")
    )


def join_quoted_lines(lines: DataFrame) -> DataFrame:
    """Merge lines into one row per CSV record, sorted within each split.

    `lines` must have the columns `path`, `split_start`, `line_id`, `line` and `ending`. Each record keeps the
    `path`, `split_start` and `line_id` of its first line. If a quote is never closed, its lines are not merged.
    """
    lines = _flag_open_quotes(lines)
    position = struct("split_start", "line_id")
    record_end = when(~col("open"), position)
    rest_of_split = Window.partitionBy(_SPLIT_KEY).orderBy(desc("line_id"))
    later_splits = (
        Window.partitionBy("path")
        .orderBy(desc("split_start"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_record_ends = lines.groupBy(_SPLIT_KEY).agg(
        F.min(record_end).alias("closing")
    )
    next_record_ends = first_record_ends.select(
        *_SPLIT_KEY, F.min("closing").over(later_splits).alias("beyond")
    )
    parts = col("parts")
    fragments = transform(
        parts,
        lambda part, i: concat_ws(
            "", part.line, when(i < size(parts) - 1, part.ending)
        ),
    )
    return (
        lines.withColumn("within", F.min(record_end).over(rest_of_split))
        .join(next_record_ends, _SPLIT_KEY)
        .groupBy("path", coalesce("within", "beyond", position))
        .agg(
            sort_array(
                collect_list(struct("split_start", "line_id", "line", "ending"))
            ).alias("parts")
        )
        .withColumns(
            {
                "split_start": parts[0].split_start,
                "line_id": parts[0].line_id,
                "line": array_join(fragments, ""),
            }
        )
        .select(*_SPLIT_KEY, "line_id", "line")
        .repartition(*_SPLIT_KEY)
        .sortWithinPartitions(*_SPLIT_KEY, "line_id")
    )
