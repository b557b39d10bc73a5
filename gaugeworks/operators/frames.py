"""General-purpose DataFrame helpers."""

from collections.abc import Collection, Iterable, Sequence
from datetime import date
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, which embeds the rows in the plan without starting a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def build_date_predicate(dates: Collection[date], column: str) -> str:
    """Build a SQL predicate matching `dates`. Literals enable partition and row group pruning at scan time."""
    literals = ", ".join(f"DATE '{day}'" for day in dates)
    return f"{column} IN ({literals})" if dates else "false"


def filter_by_dates(
    df: DataFrame, dates: Collection[date], column: str = "logical_date"
) -> DataFrame:
    return df.where(build_date_predicate(dates, column))


def get_distinct_dates(df: DataFrame, column: str = "logical_date") -> list[date]:
    """Return distinct dates in ascending order. Their low cardinality makes collecting safe at any input size."""
    return sorted(day for (day,) in df.select(column).distinct().collect())


def get_latest_date(df: DataFrame, column: str = "logical_date") -> date | None:
    return df.agg(F.max(column)).first()[0]
