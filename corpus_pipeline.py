"""Preprocess raw documents into a packing plan for training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the `documents` and
`labels` tables. Every stage except the last preserves its input columns. Null text is treated as empty, so
null and empty texts are deduplicated to a single row. Deduplication also keeps one row per id and drops
rows with a null id.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from gaugeworks.llm import exact_dedup, near_dedup, packing, pii, toxicity
from gaugeworks.llm.queries import read_table, toxicity_model
from gaugeworks.llm.tokenizer import load_tokenizer
from gaugeworks.storage.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the dataset's labels."""
    return toxicity.drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicate texts, ignoring ASCII case and keeping the smallest id."""
    return exact_dedup.drop_exact_duplicates(docs, ignore_case=True)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, linked by 80% similarity on five-word shingles."""
    return near_dedup.drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and recompute `n_chars` if the column is present."""
    redacted_df = pii.redact_documents(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokenized documents into sequences of 512 to 8,192 tokens."""
    return packing.pack_documents(docs, load_tokenizer())


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, materializing each result in shared scratch storage."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
