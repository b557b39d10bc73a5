"""Predefined queries that run the corpus operators on a folder containing `documents` and `labels` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from gaugeworks.llm import (
    bpe,
    chat,
    exact_dedup,
    licenses,
    merkle,
    near_dedup,
    packing,
    pii,
    sharding,
    toxicity,
)
from gaugeworks.llm.tokenizer import load_tokenizer
from gaugeworks.llm.toxicity_training import fit_toxicity

NUM_SHARDS = 40


def read_table(
    spark: SparkSession, folder: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each text, and return checksums of the token ids and the decoded text."""
    return bpe.round_trip(read_table(spark, folder), load_tokenizer()).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout split, whose labels must not be used for training."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    return fit_toxicity(
        read_table(spark, folder),
        read_table(spark, folder, "labels").filter(~is_held_out()),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity and flag whether it was held out from training."""
    return toxicity.score_toxicity(
        read_table(spark, folder), toxicity_model(spark, folder)
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        size("hits").alias("n_hits"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs that share at least 85% of their five-word shingles."""
    return near_dedup.find_near_duplicates(
        read_table(spark, folder), near_dedup.SimilarityConfig(threshold=0.85)
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into sequences of 512 to 8,192 tokens and return each document's placement."""
    return packing.pack_documents(read_table(spark, folder), load_tokenizer())


_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

EXACT_DUPLICATE_GROUPS_SQL = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = keep_id AS kept, sha256(folded) AS text_sha256
FROM (SELECT doc_id, {_LOWERCASE_TEXT_SQL} AS folded FROM documents)
WINDOW copies AS (PARTITION BY folded)
"""


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents with identical text, ignoring ASCII case. The largest id in each group is marked as kept."""
    return exact_dedup.find_exact_duplicates(
        read_table(spark, folder), ignore_case=True, keep_largest=True
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to shards balanced by byte size, co-locating identical texts."""
    return sharding.shard_by_text(read_table(spark, folder), NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Label each document with the licenses it mentions (base labels), plus those whose notices it contains."""

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return licenses.scan_licenses(read_table(spark, folder)).select(
        "doc_id",
        "n_words",
        size("mentions").cast("long").alias("n_base"),
        array_min("mentions.start").alias("first_word"),
        array_max("mentions.start").alias("last_word"),
        format_labels(col("mentions.label")).alias("base_labels"),
        format_labels(concat("mentions.label", "notice_labels")).alias("labels"),
        "score",
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations as training examples, and return checksums of their turns and the text used for the loss."""
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return chat.reconstruct_conversations(
        chat.expand_replies(turns, keep_unanswered=True)
    ).select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return all PII spans per document, with counts by type and a checksum of the unobfuscated ones."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(unobfuscated_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    unobfuscated_spans = F.filter("spans", lambda span: ~span.disguised)
    return pii.find_pii(read_table(spark, folder)).select(
        "doc_id",
        *map(count_spans, pii.PII_TYPES),
        sha2(format_spans(unobfuscated_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def compare_versions(versions: DataFrame) -> DataFrame:
    """Fingerprint `text` and `edited_text`, and compute the Dice similarity of `text` to `edited_text` and `next_text`."""
    trees = versions.select(
        "doc_id",
        length(coalesce("text", lit(""))).cast("long").alias("n_chars"),
        sha2(coalesce("edited_text", lit("")), 256).alias("edited_sha256"),
        merkle.build_merkle_tree(col("text")).alias("own"),
        merkle.build_merkle_tree(col("edited_text")).alias("edited"),
        merkle.build_merkle_tree(col("next_text")).alias("next"),
    )
    return trees.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        col("own.root").alias("fingerprint"),
        col("edited.root").alias("edited_fingerprint"),
        merkle.dice_similarity(col("own"), col("edited")).alias("near_edited"),
        merkle.dice_similarity(col("own"), col("next")).alias("near_next"),
    )
