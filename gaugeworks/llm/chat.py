r"""Convert conversations into training examples by prefix-target expansion.

Each assistant turn becomes a separate example, with all previous turns as context and the loss mask covering
only that reply. A turn is rendered as `<role>user</role>\n<turn>Hello</turn>\n`. If a role or text contains
one of these four markers, it is escaped by inserting a backslash after the `<`; already escaped markers get
an additional backslash. Escaping is reversible and leaves all other text unchanged.

Each conversation is rendered once, and its examples are prefixes of that transcript. They are sliced after the
only shuffle, so the repeated context, which grows quadratically with the turn count, is never shuffled. Each example
contains its full context, so a conversation must fit in one row.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_max,
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    inline,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    substr,
    when,
    zip_with,
)

_MARKER_SUFFIX_PATTERN = r"(\\*/?(?:role|turn)>)"
_TURN_PATTERN = r"(?s)<role>(.*?)</role>\n<turn>(.*?)</turn>\n"
_END_OF_TURN = "</turn>\n"


def escape(text: Column) -> Column:
    return regexp_replace(text, "<" + _MARKER_SUFFIX_PATTERN, r"<\\$1")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\" + _MARKER_SUFFIX_PATTERN, "<$1")


def _render_turns(turns: DataFrame) -> DataFrame:
    """Apply the chat template to each turn, adding its 1-based `number` and transcript end offset (`ends`)."""
    turns = turns.select(
        "conv_id",
        "turn",
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    )
    header = concat(lit("<role>"), escape(col("role")), lit("</role>\n<turn>"))
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    return (
        turns.filter(col("conv_id").isNotNull())
        .repartition("conv_id")
        .withColumn("body", escape(col("text")))
        .withColumn("rendered", concat(header, "body", lit(_END_OF_TURN)))
        .select(
            "conv_id",
            "role",
            "rendered",
            length("body").alias("body_chars"),
            row_number().over(turn_window).alias("number"),
            F.sum(length("rendered"))
            .over(turn_window.rowsBetween(Window.unboundedPreceding, 0))
            .alias("ends"),
        )
    )


def expand_replies(
    turns: DataFrame, target_role: str = "assistant", keep_unanswered: bool = False
) -> DataFrame:
    """Build one training example per reply from (`conv_id`, `turn`, `role`, `text`) rows.

    Returns `conv_id`, `n_turns` (turns in the example, including the reply), `is_last`, `text`, and the loss mask
    [`loss_start`, `loss_end`) as 0-based code point offsets. With `keep_unanswered`, a conversation that
    does not end in a reply gets an extra example with all its turns and an empty mask, so no turn is dropped.

    Turns are ordered by `turn` (nulls last), with ties broken by role and text. Duplicate rows are separate turns.
    A null role or text is treated as empty, and rows with a null `conv_id` are dropped.
    """
    is_reply = col("role") == target_role
    boundary = struct(
        "number",
        "ends",
        when(is_reply, col("body_chars")).otherwise(0).alias("trained"),
    )
    conversations = (
        _render_turns(turns)
        .groupBy("conv_id")
        .agg(
            array_join(
                sort_array(collect_list(struct("number", "rendered")))["rendered"], ""
            ).alias("transcript"),
            collect_list(when(is_reply, boundary)).alias("replies"),
            F.max(boundary).alias("whole"),
        )
    )
    boundaries = col("replies")
    if keep_unanswered:
        boundaries = array_append(array_remove(boundaries, col("whole")), col("whole"))
    loss_end = col("ends") - len(_END_OF_TURN)
    return (
        conversations.select("conv_id", "transcript", boundaries.alias("cuts"))
        .withColumn("last", array_max("cuts.number"))
        .select("conv_id", "transcript", "last", inline("cuts"))
        .select(
            "conv_id",
            col("number").cast("long").alias("n_turns"),
            (col("number") == col("last")).alias("is_last"),
            left("transcript", col("ends").cast("int")).alias("text"),
            (loss_end - col("trained")).alias("loss_start"),
            loss_end.alias("loss_end"),
        )
    )


def parse_turns(text: Column) -> Column:
    """Parse an example into an array of unescaped (role, text) turns."""
    roles, texts = (
        regexp_extract_all(text, lit(_TURN_PATTERN), group) for group in (1, 2)
    )
    return zip_with(
        roles,
        texts,
        lambda role, body: struct(
            unescape(role).alias("role"), unescape(body).alias("text")
        ),
    )


def reconstruct_conversations(examples: DataFrame) -> DataFrame:
    """Reconstruct each conversation from its examples, for validation against the source.

    Returns `conv_id`, the `turns` of its last example, all `trained` text in order, and `formatted_chars`.
    """
    target_text = substr(
        "text", (col("loss_start") + 1).cast("int"), expr("int(loss_end - loss_start)")
    )
    parsed_examples = examples.select(
        "conv_id",
        when(col("is_last"), parse_turns(col("text"))).alias("turns"),
        struct("n_turns", unescape(target_text).alias("text")).alias("reply"),
        length("text").alias("chars"),
    )
    return parsed_examples.groupBy("conv_id").agg(
        flatten(collect_list("turns")).alias("turns"),
        array_join(sort_array(collect_list("reply"))["text"], "").alias("trained"),
        F.sum("chars").alias("formatted_chars"),
    )
