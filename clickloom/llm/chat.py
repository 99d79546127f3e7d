"""Convert conversations into training examples, one per assistant turn.

Each example includes all turns before a reply as context, and the loss mask covers only that reply.
A turn is formatted as `<|turn|>ROLE<|text|>TEXT<|end|>`. Control strings in roles and texts are
escaped as entities, so a message cannot inject a turn and the original text can be recovered.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    element_at,
    explode,
    greatest,
    isnull,
    length,
    lit,
    max_by,
    replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from clickloom.llm.corpus import text_or_empty
from clickloom.operators.joins import repartition_for_explode

ASSISTANT = "assistant"
TURN = "<|turn|>"
TEXT = "<|text|>"
END = "<|end|>"

# The escape character, this template's marker prefix, and other chat templates' special tokens.
ESCAPE_ENTITIES = {
    "&": "&amp;",
    "<|": "&marker;",
    "<s>": "&bos;",
    "</s>": "&eos;",
    "[INST]": "&inst;",
    "[/INST]": "&endinst;",
    "<<SYS>>": "&sys;",
    "<</SYS>>": "&endsys;",
}

# Batch size used to distribute a long conversation's examples across tasks.
EXAMPLES_PER_BATCH = 32


def escape(text: Column) -> Column:
    """Replace control strings in the text with their escape entities."""
    for control, entity in ESCAPE_ENTITIES.items():
        text = replace(text, lit(control), lit(entity))
    return text


def unescape(text: Column) -> Column:
    """Reverse `escape`, restoring the original text."""
    for control, entity in reversed(ESCAPE_ENTITIES.items()):
        text = replace(text, lit(entity), lit(control))
    return text


def expand_replies(turns: DataFrame, keep_unanswered: bool = False) -> DataFrame:
    """Build one example per assistant turn: `conv_id`, `n_turns`, `text`, `loss_start`, `loss_length`.

    The loss mask uses zero-based code point offsets into `text`. With `keep_unanswered`, a
    conversation that doesn't end with a reply also yields its full text, with an empty loss mask.

    Rows are ordered by `turn` with nulls last, then by role and text; duplicates are kept. A null
    role or text is treated as empty, rows with a null `conv_id` form one conversation, and extra
    columns are ignored. The last example contains the entire conversation, so each conversation
    must fit in one row.
    """
    turn = struct(
        isnull("turn").alias("unnumbered"),
        "turn",
        text_or_empty("role"),
        text_or_empty(),
    )
    conversations = turns.groupBy(col("conv_id").cast("bigint").alias("conv_id")).agg(
        sort_array(collect_list(turn)).alias("turns")
    )

    def is_example_end(position: Column) -> Column:
        keep_last_turn = (position == size("turns")) & lit(keep_unanswered)
        return keep_last_turn | (element_at("turns", position).role == ASSISTANT)

    formatted = conversations.select(
        "conv_id",
        transform("turns", _format_turn).alias("written"),
        F.filter(sequence(lit(1), size("turns")), is_example_end).alias("cuts"),
    )
    batch_starts = sequence(
        lit(1), greatest(size("cuts"), lit(1)), lit(EXAMPLES_PER_BATCH)
    )
    batches = repartition_for_explode(
        formatted.withColumn("first", explode(batch_starts)), "conv_id", "first"
    )
    example_ends = F.slice("cuts", col("first"), EXAMPLES_PER_BATCH)
    prefixes = batches.withColumn("n_turns", explode(example_ends)).select(
        "conv_id",
        "n_turns",
        array_join(F.slice("written", 1, col("n_turns")), "").alias("text"),
        element_at("written", col("n_turns")).alias("last"),
    )

    assistant_header = f"{TURN}{ASSISTANT}{TEXT}"
    reply_length = length("last") - len(assistant_header) - len(END)
    loss_length = when(
        col("last").startswith(assistant_header), reply_length
    ).otherwise(0)
    return prefixes.select(
        "conv_id",
        "n_turns",
        "text",
        (length("text") - len(END) - loss_length).alias("loss_start"),
        loss_length.alias("loss_length"),
    )


def parse_turns(text: Column) -> Column:
    """Parse formatted text into the original `role` and `text` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role = substring_index(substring_index(turn, TEXT, 1), TURN, -1)
        content = substring_index(turn, TEXT, -1)
        return struct(unescape(role).alias("role"), unescape(content).alias("text"))

    return transform(array_remove(split(text, re.escape(END)), ""), parse_turn)


def digest_examples(examples: DataFrame) -> DataFrame:
    """Compute per-conversation digests of the turns and trainable text in the examples.

    Compare them with the source's to verify that formatting is lossless and masks each reply once.
    """
    loss_text = unescape(substring("text", col("loss_start") + 1, col("loss_length")))
    replies = sort_array(collect_list(struct("n_turns", loss_text.alias("text"))))
    conversations = examples.groupBy("conv_id").agg(
        parse_turns(max_by("text", "n_turns")).alias("turns"),
        array_join(replies.text, "").alias("loss"),
        F.sum(length("text")).alias("formatted_chars"),
        count("*").alias("n_examples"),
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return conversations.select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss").cast("bigint").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )


def _format_turn(turn: Column) -> Column:
    return concat(lit(TURN), escape(turn.role), lit(TEXT), escape(turn.text), lit(END))
