"""Score documents for toxicity based on lexicon matches, including misspellings.

The model is a lexicon plus logistic regression weights; `toxicity_training` learns both from labels. Scoring is
a single pass over the full text with no shuffle, and uses no other input. Every row gets a score;
null or empty text is scored as a text with no matches.
"""

import math
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from gaugeworks.llm.batches import map_column_batches, prepare_workers, select_doc_texts
from gaugeworks.llm.toxic_terms import Hit, Lexicon, features

# Weights for FEATURES before training. The score exceeds 0.5 with one direct use of a term, two misspelled
# uses, or one misspelled use that targets a person. Quoting a term is not enough.
PRIOR_WEIGHTS = (-3.0, 5.0, 3.5, 3.5, 2.0, 0.0, 0.0)


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    weights: tuple[float, ...] = PRIOR_WEIGHTS

    def judge(self, text: str) -> tuple[float, list[Hit]]:
        """Return the probability that the text is toxic, and the lexicon hits used to compute it."""
        hits, n_words = self.lexicon.hits(text)
        return (
            1 + math.tanh(math.sumprod(self.weights, features(hits, n_words)) / 2)
        ) / 2, hits


@lru_cache(maxsize=4)
def _broadcast_model(spark: SparkSession, model: ToxicityModel) -> Broadcast:
    """Broadcast each model once, so that workers reuse its automaton across tasks."""
    prepare_workers(spark)
    return spark.sparkContext.broadcast(model)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, a toxicity `score` from 0 to 1 and the contributing `hits` for each row."""
    broadcast_model = _broadcast_model(docs.sparkSession, model)
    hit_schema = "position: long, word: string, term: string, kind: string, quotation: double, aimed: boolean"

    def score_batch(texts: pa.Array) -> list:
        return list(
            zip(*map(broadcast_model.value.judge, texts.to_pylist()), strict=True)
        )

    return map_column_batches(
        select_doc_texts(docs),
        "text",
        score_batch,
        f"score double, hits array<struct<{hit_schema}>>",
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows with a toxicity score below `threshold`, preserving all columns."""
    broadcast_model = _broadcast_model(docs.sparkSession, model)

    @arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            (broadcast_model.value.judge(text.as_py() or "")[0] for text in texts),
            pa.float64(),
        )

    return docs.filter(score_texts("text") < threshold)
