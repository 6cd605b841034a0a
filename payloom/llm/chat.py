"""Chat formatting by prefix-target expansion: one training example per assistant reply.

A turn is serialized as ``<|turn|>role<|text|>text<|end|>`` followed by a newline. Roles and texts
are escaped by doubling backslashes and inserting a backslash after the first character of anything
a tokenizer could read as a control token: ``<|``, ``<s>``, ``</s>``, ``[INST]`` and ``[/INST]``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payloom.llm.columns import null_as_empty

TURN = "<|turn|>"
TEXT = "<|text|>"
END = "<|end|>\n"

_ESCAPE_PATTERN = r"\\|<(?=\||/?s>)|\[(?=/?INST\])"


def escape_control_tokens(text: Column) -> Column:
    """Escape control tokens and backslashes in the text."""
    return F.regexp_replace(text, _ESCAPE_PATTERN, r"$0\\")


def unescape_control_tokens(text: Column) -> Column:
    """Reverse ``escape_control_tokens``."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def parse_turns(example: Column) -> Column:
    """Parse a formatted example into an array of (``role``, ``text``) structs, one per turn."""

    def parse_turn(turn: Column) -> Column:
        role = F.substring_index(F.substring_index(turn, TEXT, 1), TURN, -1)
        text = F.split_part(turn, F.lit(TEXT), F.lit(2))
        return F.struct(
            unescape_control_tokens(role).alias("role"),
            unescape_control_tokens(text).alias("text"),
        )

    return F.transform(F.array_remove(F.split(example, rf"\Q{END}\E"), ""), parse_turn)


def expand_replies(
    turns: DataFrame, *, trained_role: str = "assistant", keep_unanswered: bool = False
) -> DataFrame:
    """Expand rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one example per reply.

    Each example has a ``conv_id``, a zero-based ``example`` index, and a ``text`` with all turns up
    to and including the reply. The loss span covers only the reply text: ``loss_length`` code
    points from the zero-based ``loss_start``. With ``keep_unanswered``, a conversation that does
    not end in a reply gets a final example with all its turns and an empty loss span.

    Null roles and texts are treated as empty, and rows with a null id form one conversation. Null
    turn numbers sort last, ties are broken by role and text, and duplicate rows become duplicate
    turns. Nothing is truncated, so a conversation must fit in one value, as its last example does.
    Other columns are ignored, and empty input returns no rows.
    """
    role = null_as_empty("role")
    text = null_as_empty("text")
    formatted_turns = turns.select(
        "conv_id",
        F.struct(F.isnull("turn"), "turn", role, text).alias("order"),
        (role == trained_role).alias("is_reply"),
        F.concat(F.lit(TURN), escape_control_tokens(role), F.lit(TEXT)).alias("head"),
        escape_control_tokens(text).alias("body"),
    ).withColumn("whole", F.concat("head", "body", F.lit(END)))
    turn_window = Window.partitionBy("conv_id").orderBy("order")
    cumulative_window = turn_window.rowsBetween(Window.unboundedPreceding, 0)
    with_offsets = formatted_turns.withColumn(
        "end", F.sum(F.length("whole")).over(cumulative_window).cast("int")
    )
    target = F.struct("end", F.length("body").alias("loss_length"))
    sorted_turns = F.sort_array(F.collect_list(F.struct("end", "whole")))
    conversations = with_offsets.groupBy("conv_id").agg(
        F.concat_ws("", sorted_turns["whole"]).alias("all"),
        F.sort_array(F.collect_list(F.when(F.col("is_reply"), target))).alias(
            "targets"
        ),
        F.max_by("is_reply", "end").alias("answered"),
    )
    targets = F.col("targets")
    if keep_unanswered:
        empty_target = F.struct(
            F.length("all").alias("end"), F.lit(0).alias("loss_length")
        )
        targets = F.when(F.col("answered"), targets).otherwise(
            F.array_append(targets, empty_target)
        )
    examples = conversations.select(
        "conv_id", "all", F.posexplode(targets).alias("example", "target")
    )
    return examples.selectExpr(
        "conv_id",
        "example",
        "left(`all`, target.end) AS text",
        f"target.end - {len(END)} - target.loss_length AS loss_start",
        "target.loss_length",
    )


def audit_examples(examples: DataFrame) -> DataFrame:
    """Rebuild each conversation from its examples and return checksums to compare with the source.

    ``n_turns`` and ``turns_sha256`` (role, newline, text, newline for each turn) come from the
    last example. ``loss_chars`` and ``loss_sha256`` cover the unescaped loss spans of all
    examples in order, and ``formatted_chars`` is the total length of all examples.
    """
    loss_text = unescape_control_tokens(
        F.substring("text", F.col("loss_start") + 1, F.col("loss_length"))
    )
    sorted_spans = F.sort_array(
        F.collect_list(F.struct("example", loss_text.alias("trained")))
    )
    conversations = examples.groupBy("conv_id").agg(
        parse_turns(F.max_by("text", "example")).alias("turns"),
        F.concat_ws("", sorted_spans["trained"]).alias("trained"),
        F.sum(F.length("text")).alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )
    serialized_turns = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    return conversations.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.concat_ws("", serialized_turns), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )
