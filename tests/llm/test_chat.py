"""Tests for chat event replay and reversible formatting. All conversations are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from matinee.llm import chat, queries
from tests.helpers import create_df
from tests.llm.corpus import to_multiset, generate_text, sha256

EVENTS_SCHEMA = (
    "conv_id bigint, seq bigint, turn bigint, kind string, role string, text string"
)
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"

EVENT_ROWS = [
    (1, 0, 0, "message", "user", "Helo"),
    (1, 1, 1, "message", "assistant", None),
    (1, 2, 1, "delta", None, "What"),
    (1, 3, 0, "edit", None, "Héllo"),
    (1, 4, 1, "regenerate", None, "Hi"),
    (1, 5, 1, "delta", None, " thé"),
    (1, 5, 1, "delta", None, " thé"),
    (1, 6, 1, "delta", None, "re</"),
    (1, 7, 1, "delta", None, "s>"),
    (1, 8, 2, "message", "user", "Oops"),
    (1, 9, 2, "delete", None, None),
    (1, 10, 3, "message", "tool", "42"),
    (1, 11, 3, "typing", None, "..."),
    (1, 12, 3, None, None, "..."),
    (2, 0, 0, "message", "user", "Gone"),
    (2, 1, 0, "delete", None, None),
    (None, None, None, "delta", None, "b"),
    (None, None, None, "delta", None, "a"),
]
FORMATTED_CHAT = "[INST]Héllo[/INST][ANSWER]Hi thére<␛/s></s>[ROLE]tool[TEXT]42[/ROLE]"


@pytest.fixture(scope="module")
def log(spark):
    events = create_df(
        spark, EVENTS_SCHEMA, random.Random(0).sample(EVENT_ROWS, len(EVENT_ROWS))
    )
    return events.withColumns(
        {name: F.lit(name) for name in ("part", "event", "history", "end", "formatted")}
    )


def test_applies_deltas_edits_regenerations_and_deletions_in_order(log):
    assert {
        row.conv_id: row[2:] for row in chat.format_conversations(log).collect()
    } == {
        1: (
            3,
            FORMATTED_CHAT,
            [
                (
                    len("[INST]Héllo[/INST][ANSWER]".encode()),
                    len("Hi thére<␛/s>".encode()),
                )
            ],
        ),
        None: (1, "[ROLE][TEXT]ab[/ROLE]", []),
    }


def test_concatenated_parts_match_full_conversation(log):
    parts = sorted(
        chat.format_conversations(log, turns_per_part=2).filter("conv_id = 1").collect()
    )
    assert [part.n_turns for part in parts] == [2, 1]
    assert "".join(part.formatted for part in parts) == FORMATTED_CHAT


def test_adversarial_and_edge_case_turns_round_trip(spark, capsys):
    rng = random.Random(3)
    fragments = [
        *chat.CONTROL_STRINGS,
        chat.ESCAPE_CHAR,
        "[",
        "<",
        "/s>",
        "INST]",
        "\n",
        "\\",
        "$1",
        "😀",
        " ",
        "a",
    ]
    roles = ["user", "assistant", "assistant", "system", "[TEXT]", "", None]
    rows = [
        (
            conv_id,
            turn,
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randrange(6))),
        )
        for conv_id in range(150)
        for turn in range(rng.randrange(1, 6))
    ]
    rows += [
        (-1, 0, "assistant", None),
        *[(-1, 1, "assistant", "twice")] * 2,
        (-1, 1, "user", "tie"),
    ]
    rows += [
        (-1, None, "user", ""),
        (-2, 0, "assistant", generate_text("long", 30_000)),
    ]
    rows += [(-3, turn, "assistant", f"é{turn}") for turn in range(3000)]

    expected = []
    for conv_id in {row[0] for row in rows}:
        turns = [
            (role or "", text or "")
            for row_conv_id, _, role, text in rows
            if row_conv_id == conv_id
        ]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        expected.append(
            (conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text))
        )
    df = create_df(spark, TURNS_SCHEMA, rows[::-1]).withColumn("seq", F.lit(0))
    digests = queries.conversation_digests(chat.events_from_turns(df))
    digests.explain()
    assert re.findall("Python|Arrow|Exchange", capsys.readouterr().out) == ["Exchange"]
    assert to_multiset(digests.drop("formatted_chars")) == to_multiset(expected)


def test_partitioned_turn_numbering_produces_same_events(spark):
    rng = random.Random(5)
    rows = [
        (
            rng.choice([1, 2, None]),
            rng.choice([*range(-3, 20), None]),
            "user",
            str(i % 150),
        )
        for i in range(200)
    ]
    turns = create_df(spark, TURNS_SCHEMA, rows).withColumns(
        {"part": F.lit(0), "count": F.lit(0)}
    )
    assert to_multiset(chat.events_from_turns(turns, turns_per_part=4)) == to_multiset(
        chat.events_from_turns(turns)
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        queries.conversation_digests(create_df(spark, EVENTS_SCHEMA, [])).collect()
        == []
    )
