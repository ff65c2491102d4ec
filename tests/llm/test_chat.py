"""Test that conversation formatting round-trips losslessly. All turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest

from logtally.llm.__main__ import main
from logtally.llm.chat import (
    INSTRUCTION_TEMPLATE,
    ChatTemplate,
    audit_formatting,
    format_conversations,
)
from tests.llm.corpora import collect_by_id, with_clashing_columns
from tests.support import create_df, collect_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_markers_escapes_and_loss_spans(spark):
    turns = [
        (1, 2, "assistant", "é </s>"),
        (1, 1, "user", "a\\b"),
        (1, 3, "tool", "[INST]"),
    ]
    row = collect_by_id(format_conversations(create_df(spark, turns, TURNS_SCHEMA)))[1]
    assert (
        row["text"] == r"[INST]a\\b[/INST]<s>é <\/s></s>[ROLE]tool[/ROLE][\INST][/TURN]"
    )
    assert [row["text"][span["start"] : span["end"]] for span in row["loss_spans"]] == [
        r"é <\/s>"
    ]


def test_round_trips_adversarial_and_edge_case_turns(spark, many_small_tasks):
    rng = random.Random(1)
    fragments = [
        *INSTRUCTION_TEMPLATE.controls,
        "\\",
        "<",
        "[",
        "/s>",
        "\n",
        "ü\U0001f600",
        "x",
    ]

    def generate_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    roles = ["user", "assistant", "assistant", "system", None, "", "[/ROLE]\\"]
    turns = [
        (
            rng.randrange(30),
            rng.choice([None, *range(-3, 9)]),
            rng.choice(roles),
            generate_text(),
        )
        for _ in range(400)
    ]
    turns += [
        *turns[:20],
        (3, 1, "assistant", None),
        (4, 0, "assistant", "long " * 600_000),
    ]
    conversations = defaultdict(list)
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))

    input_df = with_clashing_columns(
        create_df(spark, [*turns, (None, 0, "user", "lost")], TURNS_SCHEMA)
    )
    actual = collect_by_id(audit_formatting(format_conversations(input_df)))
    assert actual.keys() == conversations.keys()
    for conv_id, row in actual.items():
        sorted_turns = [turn[2:] for turn in sorted(conversations[conv_id])]
        loss_text = "".join(text for role, text in sorted_turns if role == "assistant")
        assert row["n_turns"] == len(sorted_turns)
        assert row["turns_sha256"] == sha256(
            "".join(f"{role}\n{text}\n" for role, text in sorted_turns)
        )
        assert (row["loss_chars"], row["loss_sha256"]) == (
            len(loss_text),
            sha256(loss_text),
        )


def test_splits_long_conversation_into_bounded_parts(spark, many_small_tasks):
    turns_df = create_df(
        spark,
        [(1, min(n, 300), "assistant", f"turn {n}") for n in range(600)],
        TURNS_SCHEMA,
    )
    parts = sorted(
        collect_rows(format_conversations(turns_df, section_turns=100, part_bytes=1000))
    )
    assert max(len(part[3]) for part in parts) < 1100
    assert "".join(part[3] for part in parts) == "".join(
        f"<s>turn {n}</s>" for n in range(600)
    )


@pytest.mark.parametrize(
    "markers", [("<a>", "<a>b"), ("##a", "a##"), ("<", "</a>"), ("<\\>", "[a]")]
)
def test_rejects_template_with_unescapable_markers(markers):
    with pytest.raises(ValueError):
        ChatTemplate({"user": markers})


def test_empty_input(spark):
    assert audit_formatting(
        format_conversations(create_df(spark, [], TURNS_SCHEMA))
    ).isEmpty()


def test_cli_writes_formatted_conversations(spark, tmp_path):
    create_df(spark, [(1, 0, "user", "hi")], TURNS_SCHEMA).write.parquet(
        f"{tmp_path}/conversations.parquet"
    )
    main(["format-chats", "--data-dir", str(tmp_path), "--output", f"{tmp_path}/out"])
    assert collect_rows(spark.read.parquet(f"{tmp_path}/out")) == [
        (1, 0, 0, "[INST]hi[/INST]", [])
    ]
