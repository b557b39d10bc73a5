"""Helpers for building small test corpora. All texts in these tests are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gaugeworks.operators.frames import create_local_dataframe

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "score",
    "ids",
    "size",
    "count",
    "row",
    "words",
    "group",
    "bands",
    "tree",
    "spans",
    "kept",
    "a.b",
    "_lot",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "Word",
    "word",
    "Éa ΟΔΟΣ İ ß e\u0301 \x00 \x1c \x85 \xa0 😀 漢字",
    "line one\r\nline two\n\n\nline three\n",
    "a" * 30_000,
    " ".join(f"w{i}" for i in range(40_000)),
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_documents_df(spark, enumerate(texts))


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame with extra columns that collide with internal column names."""
    docs_df = create_local_dataframe(spark, list(rows), "doc_id long, text string")
    return docs_df.select(
        *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS), "doc_id", "text"
    )


def generate_random_words(rng: random.Random, count: int) -> list[str]:
    syllables = ("ba", "ke", "li", "mo", "nu", "ra", "se", "ti", "vo", "zé")
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def collect_by_doc_id(df: DataFrame, column: str) -> dict:
    return dict(df.select("doc_id", column).collect())


def uses_python_udf(plan: str) -> bool:
    return any(marker in plan for marker in ("EvalPython", "InPandas", "InArrow"))
