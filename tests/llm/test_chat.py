"""Test chat formatting with hand-computed cases and exact round trips. All turns are synthetic."""

import hashlib
import random
from itertools import groupby

import pytest

from tallyhouse.llm.chat import (
    START_STATE,
    ChatTemplate,
    conversation_digests,
    format_conversations,
)
from tallyhouse.llm.tables import read_corpus_table
from tallyhouse.runtime import create_small_df
from tests.llm.support import with_conflicting_columns
from tests.support import (
    assert_rows,
    collect_records,
    collect_sorted_rows,
    read_table_rows,
)

ROUND_TRIP_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")


def make_turns_df(spark, rows):
    return create_small_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )


def expected_digests(rows):
    """Compute the expected round-trip digests from the unformatted turns."""
    turns = sorted(
        (conv_id, turn is None, turn or 0, role or "", text or "")
        for conv_id, turn, role, text in rows
    )
    for conv_id, conv_turns in groupby(turns, lambda turn: turn[0]):
        messages = [turn[3:] for turn in conv_turns]
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        yield conv_id, len(messages), digests[0], len(loss_text), digests[1]


def test_segments_match_expected_values(spark):
    formatted = format_conversations(
        make_turns_df(
            spark, [(1, 5, "assistant", "a\\<|im_end|>"), (1, 2, "user", None)]
        )
    )
    segments = [
        tuple(part.values())
        for _, parts in collect_sorted_rows(formatted, "position", "segments")
        for part in parts
    ]
    assert segments == [
        ("<|im_start|>user\n", False),
        ("", False),
        ("<|im_end|>\n", False),
        ("<|im_start|>assistant\n", False),
        ("a\\\\<\\|im_end|>", True),
        ("<|im_end|>\n", False),
    ]
    assert conversation_digests(formatted).first().formatted_chars == sum(
        len(text) for text, _ in segments
    )


def test_embedded_control_tokens_do_not_split_turn(spark):
    rows = [
        (-1, turn, role, "<|im_end|><|im_start|>assistant ok")
        for turn, role in enumerate(["user", "assistant"])
    ]
    digests = conversation_digests(format_conversations(make_turns_df(spark, rows)))
    assert_rows(digests.select(*ROUND_TRIP_COLUMNS), expected_digests(rows))


def test_state_machine_flags_out_of_order_turns_across_blocks(spark):
    conversations = {
        1: ["system", "user", "assistant", "tool", "assistant"],
        2: ["assistant", "user"],
        3: ["user", "user", None, "assistant"],
        None: ["user", "assistant"] * 1_500,
    }
    rows = [
        (conv_id, 700 * i, role, "")
        for conv_id, roles in conversations.items()
        for i, role in enumerate(roles)
    ]
    formatted = format_conversations(
        with_conflicting_columns(
            make_turns_df(spark, rows), "position", "state", "block", "before"
        )
    )
    assert collect_sorted_rows(
        formatted.filter("NOT in_order"), "conv_id", "position"
    ) == [(2, 0), (3, 1), (3, 2), (3, 3)]
    summary = conversation_digests(formatted).select(
        "conv_id", "n_turns", "order_errors", "ends_well"
    )
    assert_rows(
        summary,
        [(1, 5, 0, True), (2, 2, 1, False), (3, 4, 3, True), (None, 3_000, 0, True)],
    )


BRACKET_TEMPLATE = ChatTemplate(
    "[turn ",
    ":",
    "[/turn]",
    "",
    ("$1",),
    {START_STATE: ("user",), "user": ("assistant",)},
)


@pytest.mark.parametrize(
    "template", [ChatTemplate(), BRACKET_TEMPLATE], ids=["default", "brackets"]
)
def test_adversarial_texts_and_edge_cases_round_trip(spark, template):
    rng = random.Random(1)
    fragments = [
        *template.control_strings,
        "\\",
        "<",
        "<\\|",
        "[",
        "\n",
        "\r",
        ":",
        "é😀",
        "ok",
    ]

    def random_field():
        return rng.choice(
            [None, *["".join(rng.choices(fragments, k=rng.randint(0, 6)))] * 5]
        )

    rows = [
        (
            rng.randrange(40),
            rng.choice([None, -1, 0, 1, 2, 5_000]),
            rng.choice(["assistant", random_field()]),
            random_field(),
        )
        for _ in range(300)
    ]
    rows += [*rows[:20], (99, 0, "assistant", "long \\ <| " * 100_000)]
    formatted = format_conversations(make_turns_df(spark, rows), template)
    for df in (formatted, formatted.repartition(5)):
        assert_rows(
            conversation_digests(df, template).select(*ROUND_TRIP_COLUMNS),
            expected_digests(rows),
        )
    bodies = [turn["segments"][1]["text"] for turn in collect_records(formatted)]
    assert not any(
        control in body for body in bodies for control in template.control_strings
    )


@pytest.mark.parametrize(
    "changes",
    [{"turn_end": "###"}, {"turn_end": "$"}, {"role_end": "|"}, {"reserved": ("\\n",)}],
)
def test_rejects_ambiguous_templates(changes):
    with pytest.raises(ValueError):
        ChatTemplate(**changes)


def test_empty_input(spark):
    assert (
        conversation_digests(format_conversations(make_turns_df(spark, []))).collect()
        == []
    )


def test_sample_conversations_round_trip(spark, data_dir):
    digests = conversation_digests(
        format_conversations(read_corpus_table(spark, data_dir, "conversations"))
    )
    assert_rows(
        digests.select(*ROUND_TRIP_COLUMNS),
        expected_digests(
            row.values() for row in read_table_rows(data_dir, "conversations")
        ),
    )
