"""Test that chat windows fit the token budget without losing or duplicating turns.

All conversations are synthetic.
"""

import hashlib
from collections import defaultdict
from random import Random

import pytest
from pyspark.sql.functions import array_join, col, lit

from stakewatch.llm.chat import (
    TOKENS_PER_TURN,
    ChatTemplate,
    conversation_digests,
    format_conversations,
    parse_windows,
)
from tests.llm import corpus
from tests.support import assert_same_rows, to_tuples

FRAGMENTS = [
    *ChatTemplate().controls,
    "\\",
    "\\\\",
    "<",
    "<|im_",
    "|>",
    "$1",
    "\n",
    " ok ",
    "🎲",
    "é",
]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_digests(rows: list[tuple]) -> list[tuple]:
    conversations = defaultdict(list)
    sorted_rows = sorted(
        rows, key=lambda row: (row[1] is None, row[1] or 0, row[2] or "")
    )
    for conv_id, _, role, text in sorted_rows:
        conversations[conv_id].append((role or "", text or ""))
    result = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        result.append(
            (conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text))
        )
    return result


def make_conversation(
    conv_id: int | None, num_exchanges: int, system: bool = True
) -> list[tuple]:
    rng = Random(num_exchanges)
    roles = ["system"] * system + ["user", "assistant"] * num_exchanges
    texts = ("".join(rng.choices(FRAGMENTS, k=rng.randrange(4))) for _ in roles)
    return [(conv_id, i, *turn) for i, turn in enumerate(zip(roles, texts))]


def test_edge_case_and_long_conversations_round_trip(spark, as_if_large):
    rows = (
        make_conversation(1, 600)
        + make_conversation(2, 200, system=False)
        + make_conversation(None, 30)
    )
    rows += [
        (3, 0, None, None),
        (3, 1, "assistant", None),
        (3, None, "assistant", "last"),
    ]
    rows += [
        (3, 2, "user", "tie"),
        (3, 2, "assistant", "twice"),
        (3, 2, "assistant", "twice"),
    ]
    rows += [
        (4, 0, "<|im_sep|>\n", "odd role"),
        (4, 1, "assistant", corpus.generate_prose(1, 20_000)),
    ]
    rows += [
        (4, 2, "user", "more"),
        (5, 0, "system", corpus.generate_prose(2)),
        (5, 1, "assistant", "yes"),
    ]
    turns = corpus.with_clashing_columns(
        corpus.table(spark, "conversations", Random(0).sample(rows, len(rows))),
        "tokens",
        "end",
    )
    windows = format_conversations(turns, budget=80, history=30)
    digests = conversation_digests(windows)
    assert_same_rows(
        digests.drop("formatted_chars", "n_windows"), reference_digests(rows)
    )
    corpus.assert_efficient_jvm_plan(digests)
    parsed = windows.withColumn("turns", ChatTemplate().parse(col("text"))).collect()
    long_conv_windows = [window for window in parsed if window.conv_id == 1]
    assert (
        len(long_conv_windows) > 100
        and max(window.n_tokens for window in long_conv_windows) == 80
    )
    assert all(window.turns[0].role == "system" for window in long_conv_windows)
    assert all(
        w.text.count("<|im_end|>") == len(w.turns) and "</s>" not in w.text
        for w in parsed
    )


def test_later_windows_repeat_system_turn_and_history_with_loss_masked(spark):
    roles = ["system"] + ["user", "assistant"] * 4
    rows = [(1, i, role, f"{role[0]}{i}") for i, role in enumerate(roles)]
    turns = corpus.table(spark, "conversations", rows)
    windows = format_conversations(
        turns, budget=50, history=20, tokens=lit(10 - TOKENS_PER_TURN)
    )
    window_text = array_join(ChatTemplate().parse(col("text")).text, " ")
    actual = parse_windows(windows).select(
        "first_turn", "n_tokens", window_text, "targets"
    )
    assert sorted(to_tuples(actual)) == [
        (0, 50, "s0 u1 a2 u3 a4", ["a2", "a4"]),
        (5, 50, "s0 u3 a4 u5 a6", ["a6"]),
        (7, 50, "s0 u5 a6 u7 a8", ["a8"]),
    ]


def test_history_spans_segment_boundaries(spark):
    turns = corpus.table(
        spark, "conversations", [(1, i, "user", "") for i in range(300)]
    )
    windows = format_conversations(
        turns, budget=3 * TOKENS_PER_TURN, history=TOKENS_PER_TURN
    )
    assert to_tuples(windows.filter("repeated_turns != 1").select("first_turn")) == [
        (0,)
    ]


def test_custom_template_escapes_its_control_strings(spark):
    template = ChatTemplate("[[", "::", "]]", reserved=())
    rows = [(1, 0, "assistant", "a[[b::c]]d\\")]
    windows = format_conversations(
        corpus.table(spark, "conversations", rows), template=template
    )
    assert windows.first().text == r"[[assistant::a[\[b:\:c]\]d\\]]"
    assert parse_windows(windows, template).first().targets == [rows[0][3]]


def test_rejects_invalid_settings(spark):
    with pytest.raises(ValueError, match="history"):
        format_conversations(
            corpus.table(spark, "conversations", []), budget=10, history=10
        )
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(separator="\n")
