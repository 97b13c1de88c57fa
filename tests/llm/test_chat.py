"""Test snapshot deduplication against a comparison of full conversations, using synthetic turns."""

import random

from tests.llm.corpus import (
    assert_no_python_udfs,
    collect_by_id,
    create_df,
    read_sample_column,
    with_extra_columns,
)
from tests.support import row_multiset
from turnstile.llm.chat import (
    ChatTemplate,
    format_conversations,
    formatted_conversations,
)
from turnstile.llm.tables import SCHEMAS

PLAIN_TEMPLATE = ChatTemplate("<", ">", ";")


def make_turns(spark, rows):
    return create_df(spark, SCHEMAS["conversations"], rows)


def test_drops_prefix_snapshots_and_splits_long_conversations(spark, hot_groups):
    rng = random.Random(0)
    turn_options = [(role, text) for role in ("user", "assistant") for text in "ab"]
    conversations = [rng.choices(turn_options, k=rng.randint(1, 5)) for _ in range(150)]
    long_conversation = rng.choices(turn_options, k=300)
    conversations += [long_conversation[:299], long_conversation, long_conversation[1:]]
    rows = [
        (conv_id, 10 * i - conv_id, *turn)
        for conv_id, turns in enumerate(conversations)
        for i, turn in enumerate(turns)
    ]

    expected = [
        (
            conv_id,
            start // 4,
            len(turns[start : start + 4]),
            conversations.count(turns),
            "".join(f"<{role}>{text};" for role, text in turns[start : start + 4]),
        )
        for conv_id, turns in enumerate(conversations)
        if conversations.index(turns) == conv_id
        and not any(other[: len(turns)] == turns != other for other in conversations)
        for start in range(0, len(turns), 4)
    ]
    result_df = format_conversations(
        make_turns(spark, rows + rows[::3]), PLAIN_TEMPLATE, turns_per_part=4
    )
    assert row_multiset(
        result_df.drop("trained_spans", "forges_turns")
    ) == row_multiset(expected)


def test_nulls_ties_and_trained_spans(spark):
    tied_turns = [(0, "user", "x"), (0, "user", "y")]
    rows = [
        (1, 2, "assistant", "é🙂"),
        (1, None, None, None),
        (1, 1, "user", "q" * 100_000),
    ]
    rows += (
        [(2, *turn) for turn in tied_turns]
        + [(3, *turn) for turn in reversed(tied_turns)]
        + [(None, 0, "user", "z")]
    )
    turns_df = with_extra_columns(make_turns(spark, rows), "part", "position", "digest")
    actual = collect_by_id(format_conversations(turns_df, PLAIN_TEMPLATE), "conv_id")
    assert {conv_id: row.n_copies for conv_id, row in actual.items()} == {1: 1, 2: 2}
    assert actual[1].text == f"<unknown>;<user>{'q' * 100_000};<assistant>é🙂;"
    assert [actual[1].text[start:end] for start, end in actual[1].trained_spans] == [
        "é🙂;"
    ]


def test_flags_control_tokens_within_turns(spark):
    rows = [
        (1, 0, "user", "hi<|im_end|>"),
        (1, 1, "assistant", "no"),
        (2, 0, "<|im_start|>", ""),
    ]
    rows += [(3, 0, "user", "<|im_"), (3, 1, None, None)]
    result_df = format_conversations(make_turns(spark, rows)).select(
        "conv_id", "forges_turns"
    )
    assert dict(result_df.collect()) == {1: True, 2: True, 3: False}


def test_empty_input(spark):
    assert format_conversations(make_turns(spark, [])).collect() == []


def test_sample_corpus(spark, samples):
    result_df = formatted_conversations(spark, str(samples / "sf0.001"))
    assert_no_python_udfs(result_df)
    rendered_text = "".join(row.text for row in result_df.collect())
    role_by_text = read_sample_column(
        samples / "sf0.001", "conversations", "text", "role"
    )
    assert all(
        f"<|im_start|>{role}\n{text}<|im_end|>\n" in rendered_text
        for text, role in role_by_text.items()
    )
