"""Test reply trees against a recursive traversal, and template round trips, on synthetic chats."""

import random

import pytest
from pyspark.sql.functions import lit

from tests.compare import assert_same_rows, collect_rows
from tickloom.llm.chat_template import format_conversations, parse_conversations
from tickloom.llm.corpus import CONVERSATIONS
from tickloom.llm.reply_trees import as_reply_chains, select_best_paths

MESSAGE_SCHEMA = (
    "conv_id INT, message_id INT, parent_id INT, role STRING, text STRING, score DOUBLE"
)
EDGE_CASE_FRAGMENTS = [
    *("<s>", "</s>", "[INST]", "[/INST]", "[REPLY]", "[ROLE]", "[TEXT]", "[/TEXT]"),
    *(
        "<\\/s>",
        "[\\\\INST]",
        "<",
        "[",
        "\\",
        "/s>",
        "INST]",
        "$1",
        "\n",
        " ",
        "é🙂",
        "x" * 700,
    ),
]


def reference_paths(messages, conv_id):
    """Return (mean score, path) for every root-to-leaf path of a conversation, best first."""
    conversation = [message for message in messages if message[0] == conv_id]

    def iter_paths(parent_id):
        for message in (message for message in conversation if message[2] == parent_id):
            yield from (
                [message, *rest] for rest in list(iter_paths(message[1])) or [[]]
            )

    scored = [
        (sum(message[5] for message in path) / len(path), path)
        for path in iter_paths(None)
    ]
    return sorted(
        scored, key=lambda entry: (-entry[0], -len(entry[1]), entry[1][-1][1])
    )


@pytest.mark.parametrize("branches", [2, None])
def test_path_ranking_matches_recursive_traversal(spark, branches):
    rng, messages = random.Random(0), []
    for conv_id, size in [(1, 1), (2, 9), (3, 40), (None, 20)]:
        for n in range(size):
            parent_id = rng.randrange(max(n - 3, 0), n) if n % 25 else None
            messages.append(
                (conv_id, n, parent_id, "user", f"text {n}", float(rng.randrange(3)))
            )
    expected = [
        (conv_id, branch, score, position, "user", message[4])
        for conv_id in (1, 2, 3, None)
        for branch, (score, path) in enumerate(
            reference_paths(messages, conv_id)[:branches], 1
        )
        for position, message in enumerate(path)
    ]
    conflicting_columns = dict.fromkeys(
        ["node", "parent", "above", "branch", "position", "turn"], lit("?")
    )
    df = spark.createDataFrame(messages, MESSAGE_SCHEMA).withColumns(
        conflicting_columns
    )
    assert_same_rows(collect_rows(select_best_paths(df, branches)), expected)


def test_treats_orphans_as_roots_and_drops_duplicates_and_cycles(spark):
    messages = [
        (1, 5, 404, None, None, None),
        (1, 6, 5, "assistant", "worse", 1.0),
        (1, 6, 5, "assistant", "better", 2.0),
        (1, 6, 5, "assistant", "better", 2.0),
        *[
            (2, n, parent_id, "user", "loop", 9.0)
            for n, parent_id in [(1, 2), (2, 1), (3, 2), (4, 4)]
        ],
        (2, None, None, "user", "alone", 0.0),
    ]
    assert sorted(
        collect_rows(
            select_best_paths(spark.createDataFrame(messages, MESSAGE_SCHEMA), None)
        )
    ) == [
        (1, 1, 1.0, 0, "", ""),
        (1, 1, 1.0, 1, "assistant", "better"),
        (2, 1, 0.0, 0, "user", "alone"),
    ]


def test_builds_template_and_loss_mask_without_python_udfs(spark, capsys):
    turns = [
        (1, None, "assistant", None),
        (1, 7, "assistant", "Use </s> or a<b."),
        (1, 2, "user", "Hé?"),
        (1, 2, "user", "Hé?"),
        (1, -1, "system", "Be brief."),
    ]
    formatted = format_conversations(
        as_reply_chains(spark.createDataFrame(turns, CONVERSATIONS))
    )
    [row] = formatted.collect()
    assert row.formatted == (
        "<s>[ROLE]system[TEXT]Be brief.[/TEXT][INST]Hé?[/INST][INST]Hé?[/INST]"
        "[REPLY]Use <\\/s> or a<b.</s>[REPLY]</s>"
    )
    loss_texts = [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ]
    assert loss_texts == ["Use <\\/s> or a<b.", ""]
    parse_conversations(formatted).explain()
    assert not any(
        node in capsys.readouterr().out for node in ("Python", "Arrow", "Pandas")
    )


def test_arbitrary_roles_and_texts_round_trip(spark):
    rng = random.Random(1)

    def sample_text():
        return "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(7)))

    chats = {
        conv_id: [
            (rng.choice(["user", "assistant", sample_text()]), sample_text())
            for _ in range(size)
        ]
        for conv_id, size in enumerate([*range(1, 12), 300])
    }
    chats[-1] = [("user", "a🙂" * 200_000), ("assistant", "<" + "\\" * 50_000 + "s>")]
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in chats.items()
        for n, turn in enumerate(turns)
    ]
    chains = as_reply_chains(spark.createDataFrame(rows, CONVERSATIONS))
    actual = parse_conversations(format_conversations(chains)).collect()
    assert {row.conv_id: list(map(tuple, row.turns)) for row in actual} == chats
    for row in actual:
        assert row.loss_texts == [
            text for role, text in chats[row.conv_id] if role == "assistant"
        ]


def test_empty_input_returns_no_conversations(spark):
    assert parse_conversations(
        format_conversations(spark.createDataFrame([], MESSAGE_SCHEMA))
    ).isEmpty()
