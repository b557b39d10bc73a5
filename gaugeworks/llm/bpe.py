"""Byte-pair encoding and decoding of a corpus with a tokenization automaton (see `bpe_automaton`).

The automaton is compiled once and broadcast; its size depends only on the vocabulary. No shuffle is needed.
Each input row produces one output row. Null or empty text encodes to no ids, and null or empty ids decode to "".
"""

from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce

from gaugeworks.llm.batches import map_column_batches, select_doc_texts
from gaugeworks.llm.tokenizer import Tokenizer


@lru_cache(maxsize=4)
def _broadcast_tokenizer(spark: SparkSession, tokenizer: Tokenizer) -> Broadcast:
    """Broadcast each tokenizer once, so workers reuse its word cache across tasks."""
    return spark.sparkContext.broadcast(tokenizer)


def _decode_batch(tokenizer: Tokenizer, ids: pa.ListArray) -> pa.Array | list[str]:
    """Decode each list of token ids by looking up and joining their labels."""
    offsets = pc.subtract(ids.offsets, ids.offsets[0])
    labels = pa.ListArray.from_arrays(
        offsets, pa.array(tokenizer.labels, pa.binary()).take(ids.flatten())
    )
    if tokenizer.joins_bytes:
        return [
            data.decode(errors="replace")
            for data in pc.binary_join(labels, b"").to_pylist()
        ]
    return pc.binary_join(labels, b" ").cast(pa.string())


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize each document, returning `doc_id` and its token `ids`."""
    tokenizer_bc = _broadcast_tokenizer(docs.sparkSession, tokenizer)
    return map_column_batches(
        select_doc_texts(docs),
        "text",
        lambda texts: [tokenizer_bc.value.encode(texts.to_pylist())],
        "ids array<int>",
    )


def decode(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode `ids`, including special tokens, and return `doc_id` and `text`. Null and unknown ids are skipped.

    If the tokenizer file defines no decoder, token labels are joined with spaces.
    """
    tokenizer_bc = _broadcast_tokenizer(encoded.sparkSession, tokenizer)
    valid_ids = F.filter(
        coalesce("ids", array()),
        lambda token_id: token_id.between(0, len(tokenizer.labels) - 1),
    )
    ids_df = encoded.select("doc_id", valid_ids.alias("ids"))
    return map_column_batches(
        ids_df,
        "ids",
        lambda ids: [_decode_batch(tokenizer_bc.value, ids)],
        "text string",
    )


def round_trip(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode and decode each document in one pass, returning `doc_id`, `ids` and `decoded`."""
    tokenizer_bc = _broadcast_tokenizer(docs.sparkSession, tokenizer)

    def encode_and_decode(texts: pa.Array) -> list:
        ids = tokenizer_bc.value.encode(texts.to_pylist())
        return [ids, _decode_batch(tokenizer_bc.value, ids)]

    return map_column_batches(
        select_doc_texts(docs),
        "text",
        encode_and_decode,
        "ids array<int>, decoded string",
    )


def count_tokens(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return `doc_id` and `n_tokens` without sending the token ids back to the JVM."""
    tokenizer_bc = _broadcast_tokenizer(docs.sparkSession, tokenizer)

    def count_batch_tokens(texts: pa.Array) -> list:
        return [tokenizer_bc.value.encode(texts.to_pylist()).value_lengths()]

    return map_column_batches(
        select_doc_texts(docs), "text", count_batch_tokens, "n_tokens long"
    )
