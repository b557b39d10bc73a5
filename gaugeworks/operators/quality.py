"""The quality check between bronze and silver.

It has two parts. The gate holds back a whole date if too many of its rows lack a critical field. In the
dates that pass, rows that lack such a field or come from an unknown device are rejected one by one.
"""

import operator
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit, try_divide, when

from gaugeworks.functions.text import is_blank, quoted
from gaugeworks.operators.devices import flag_orphans, filter_known_devices
from gaugeworks.operators.frames import filter_by_dates
from gaugeworks.operators.merge import keep_last
from gaugeworks.schema import READING_COLUMNS, READING_KEY

VALID = "valid"
DATE_FAILED = "date_failed"
BLANK_KEY = "blank_key"
ORPHAN = "orphan"


@dataclass(frozen=True)
class Gate:
    """Passes a batch if the fraction of rows blank in any of `critical_columns` is at most `threshold`."""

    threshold: float = 0.05
    critical_columns: tuple[str, ...] = READING_KEY

    def __post_init__(self):
        if not 0 <= self.threshold <= 1:
            raise ValueError(
                f"the threshold is a share from 0 to 1, not {self.threshold}"
            )

    def is_blank(self, df: DataFrame) -> Column:
        """Return a predicate that is true if any critical column is null, blank or missing from the schema."""
        dtypes = dict(df.dtypes)

        def is_column_blank(name: str) -> Column:
            if name not in dtypes:
                return lit(True)
            return (
                is_blank(quoted(name))
                if dtypes[name] == "string"
                else col(quoted(name)).isNull()
            )

        return reduce(
            operator.or_, map(is_column_blank, self.critical_columns), lit(False)
        )

    def passes(self, blank_rows: Column, total_rows: Column) -> Column:
        return coalesce(
            try_divide(blank_rows, total_rows) <= self.threshold, lit(False)
        )

    def objection(self, blank_rows: int, total_rows: int) -> str | None:
        """Return the failure reason for a batch with these counts, or None if it passes."""
        if total_rows == 0:
            return "the batch has no records"
        if blank_rows / total_rows <= self.threshold:
            return None
        return (
            f"{blank_rows / total_rows:.2%} of rows ({blank_rows} of {total_rows}) are blank in one of "
            f"{', '.join(self.critical_columns)}; the threshold is {self.threshold:.2%}"
        )


DEFAULT_QUALITY_GATE = Gate()


def flag_blanks(df: DataFrame, gate: Gate = DEFAULT_QUALITY_GATE) -> DataFrame:
    return df.withColumn("is_blank", gate.is_blank(df))


def drop_blank_rows(df: DataFrame, gate: Gate = DEFAULT_QUALITY_GATE) -> DataFrame:
    return df.filter(~gate.is_blank(df))


def evaluate_gate_by_date(
    df: DataFrame, gate: Gate = DEFAULT_QUALITY_GATE
) -> DataFrame:
    """Evaluate the quality gate for each logical date. Totals include duplicates and unknown devices."""
    blank_rows = col("blank_rows")
    total_rows = col("total_rows")
    return (
        df.groupBy("logical_date")
        .agg(
            count("*").alias("total_rows"),
            count_if(gate.is_blank(df)).alias("blank_rows"),
        )
        .withColumns(
            {
                "blank_ratio": blank_rows / total_rows,
                "passed": gate.passes(blank_rows, total_rows),
            }
        )
    )


def quality_counts(
    df: DataFrame, master: DataFrame, gate: Gate = DEFAULT_QUALITY_GATE
) -> DataFrame:
    """Count total rows, blank rows and non-blank orphan rows per logical date. Supports streaming DataFrames."""
    return (
        flag_orphans(flag_blanks(df, gate), master)
        .groupBy("logical_date")
        .agg(
            count("*").alias("total_rows"),
            count_if("is_blank").alias("blank_rows"),
            count_if(~col("is_blank") & col("is_orphan")).alias("orphan_rows"),
        )
    )


def get_passing_dates(df: DataFrame, gate: Gate = DEFAULT_QUALITY_GATE) -> list[date]:
    """Eagerly collect the few dates that pass the gate, so later plans can use them as literals to prune scans."""
    return [
        row.logical_date
        for row in evaluate_gate_by_date(df, gate).filter("passed").collect()
    ]


def with_verdict(
    df: DataFrame,
    master: DataFrame,
    passing_dates: Collection[date],
    gate: Gate = DEFAULT_QUALITY_GATE,
) -> DataFrame:
    """Add `verdict`: the row's first rejection reason, or `valid`. `passing_dates` are those that passed the gate."""
    verdict = (
        when(~col("logical_date").isin(list(passing_dates)), DATE_FAILED)
        .when(gate.is_blank(df), BLANK_KEY)
        .when(col("is_orphan"), ORPHAN)
        .otherwise(VALID)
    )
    return flag_orphans(df, master).withColumn("verdict", verdict).drop("is_orphan")


def admitted_rows(df: DataFrame, gate: Gate = DEFAULT_QUALITY_GATE) -> DataFrame:
    """Return non-blank rows for dates that pass the gate, including rows from unknown devices."""
    return drop_blank_rows(filter_by_dates(df, get_passing_dates(df, gate)), gate)


def filter_valid_rows(
    df: DataFrame, master: DataFrame, gate: Gate = DEFAULT_QUALITY_GATE
) -> DataFrame:
    """Return rows that pass the row-level checks, whether or not their date passes the gate."""
    return filter_known_devices(drop_blank_rows(df, gate), master)


def valid_rows(
    df: DataFrame, master: DataFrame, gate: Gate = DEFAULT_QUALITY_GATE
) -> DataFrame:
    """Return rows eligible for the silver layer, including duplicates."""
    return filter_known_devices(admitted_rows(df, gate), master)


def deduplicate_per_date(df: DataFrame) -> DataFrame:
    """Return the latest record for each reading key and logical date."""
    return keep_last(
        df.select(*READING_COLUMNS, "row_id"), [*READING_KEY, "logical_date"]
    ).drop("row_id")
