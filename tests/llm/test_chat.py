"""Tests for chat example formatting and lossless round trips. All conversations are synthetic."""

import random
from hashlib import sha256

from payloom.llm.chat import audit_examples, expand_replies
from tests.llm.samples import with_conflicting_columns
from tests.support import assert_rows_equal, make_df

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
CONTROL_TOKENS = [
    "<|turn|>",
    "<|text|>",
    "<|end|>\n",
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
]


def test_each_example_has_full_history_and_loss_mask_covers_only_the_reply(spark):
    messages = [
        ("user", "hi 🙂"),
        ("assistant", "a</s>"),
        ("assistant", "b\\"),
        ("user", "bye"),
    ]
    turns_df = make_df(
        spark, [(1, i, *turn) for i, turn in enumerate(messages)][::-1], TURN_SCHEMA
    )
    first_prompt = "<|turn|>user<|text|>hi 🙂<|end|>\n<|turn|>assistant<|text|>"
    second_prompt = first_prompt + "a<\\/s><|end|>\n<|turn|>assistant<|text|>"
    expected = [
        (1, 0, first_prompt + "a<\\/s><|end|>\n", len(first_prompt), 6),
        (1, 1, second_prompt + "b\\\\<|end|>\n", len(second_prompt), 3),
    ]
    assert_rows_equal(expand_replies(turns_df), expected)


def test_conversations_round_trip_losslessly(spark):
    rng = random.Random(0)
    fragments = [*CONTROL_TOKENS, *"<|>[\\\\/\n\r $1é🙂", "INST]", "s>"]
    roles = ["user", "assistant", "assistant", "system", None, "<|text|>\\"]
    rows = [
        (
            rng.choice([None, *range(60)]),
            rng.choice([None, *range(5)]),
            rng.choice(roles),
            text,
        )
        for text in [None] * 20
        + ["".join(rng.choices(fragments, k=i % 7)) for i in range(300)]
    ]
    rows += rows[:40] + [
        (70, 0, "user", "unanswered"),
        (71, 0, "assistant", "\\<s>" * 100_000),
    ]
    examples_df = expand_replies(
        with_conflicting_columns(make_df(spark, rows, TURN_SCHEMA)),
        keep_unanswered=True,
    )

    expected = []
    for conv_id in {row[0] for row in rows}:
        conv_rows = (row for row in rows if row[0] == conv_id)
        turns = sorted(
            (turn is None, turn or 0, role or "", text or "")
            for _, turn, role, text in conv_rows
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        assistant_text = "".join(
            text for *_, role, text in turns if role == "assistant"
        )
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
        ]
        expected.append(
            (conv_id, len(turns), digests[0], len(assistant_text), digests[1])
        )
    assert_rows_equal(
        audit_examples(examples_df).drop("formatted_chars", "n_examples"), expected
    )
    assert not any(
        token in row.text
        for row in examples_df.collect()
        for token in CONTROL_TOKENS[3:]
    )


def test_empty_input_returns_no_examples(spark):
    assert audit_examples(
        expand_replies(make_df(spark, [], TURN_SCHEMA), keep_unanswered=True)
    ).isEmpty()
