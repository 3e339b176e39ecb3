"""Chat processing tests. All conversations, including the adversarial ones, are synthetic."""

import hashlib
import json
import random

from pyspark.sql import functions as F

from dialtone.llm.chat.audit import compute_conversation_digests
from dialtone.llm.chat.layouts import (
    LAYOUTS,
    Layout,
    SingleTurnRule,
    normalise_turns,
    collect_turns,
)
from dialtone.llm.chat.template import format_turns, parse_turns, extract_loss_text
from tests.llm.corpus import assert_clashing_columns_preserved, with_clashing_columns
from tests.support import collect_by_key, frame

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
EXCHANGE = [("user", "Hi"), ("assistant", "Hello")]
ASKED, ANSWERED = ({"role": role, "content": text} for role, text in EXCHANGE)
RECORDS = {
    "messages": {
        "id": 7,
        "messages": [ASKED, {"role": "assistant", "content": [{"text": "Hello"}]}],
    },
    "from_value": {
        "conversations": [
            {"from": "human", "value": "Hi"},
            {"from": "gpt", "value": "Hello"},
        ]
    },
    "message_parts": {
        "contents": [
            {"role": "user", "parts": [{"text": "Hi"}]},
            {"role": "model", "parts": [{"text": "Hello"}]},
        ]
    },
    "instruction_output": {"instruction": "Hi", "input": "", "output": "Hello"},
    "instruction_response": {"instruction": "Hi", "context": None, "response": "Hello"},
    "prompt_completion": {
        "completion": "Hello",
        "prompt": "Hi",
        "meta": {"tags": ["a"]},
    },
    "prompt_completion_messages": {"prompt": [ASKED], "completion": [ANSWERED]},
}


def convert_to_turns(spark, records, **options):
    rows = [(json.dumps(r) if isinstance(r, dict) else r,) for r in records]
    df = with_clashing_columns(frame(spark, rows, "record string"))
    return normalise_turns(df, **options).collect()


def test_all_layouts_normalise_to_same_turns(spark):
    rows = convert_to_turns(spark, RECORDS.values())
    assert (
        [row.layout for row in rows]
        == list(RECORDS)
        == [layout.name for layout in LAYOUTS]
    )
    assert all(row.turns == EXCHANGE for row in rows)
    assert_clashing_columns_preserved(rows)


def test_fingerprint_depends_on_json_paths_not_values_or_key_order(spark):
    same_schema = [
        {"messages": [ASKED]},
        {"messages": [{"content": None, "role": "x"}, ANSWERED]},
    ]
    other_schemas = [{"messages": ASKED}, {"messages": [ASKED | {"name": "n"}]}]
    first, second, *others = [
        row.fingerprint for row in convert_to_turns(spark, same_schema + other_schemas)
    ]
    assert first == second and len({first, *others}) == 3


def test_malformed_records_are_kept_and_parsed_best_effort(spark):
    full_record = {
        "system": "Be brief",
        "instruction": "Add",
        "input": 12,
        "output": None,
    }
    malformed = [
        {"prompt": "\ud800", "completion": True},
        {"q": "?"},
        None,
        "",
        "[1]",
        '{"a":' * 100_000,
    ]
    rows = convert_to_turns(spark, [full_record, *malformed])
    assert rows[0].turns == [
        ("system", "Be brief"),
        ("user", "Add\n\n12"),
        ("assistant", ""),
    ]
    assert rows[1].turns == [("user", "?"), ("assistant", "true")]
    assert rows[2].fingerprint and all(row.fingerprint is None for row in rows[3:])
    assert all(row.layout is None and row.turns is None for row in rows[2:])


def test_custom_layout_supports_new_schema(spark):
    quiz = Layout(
        "quiz",
        ["q", "a.text"],
        [SingleTurnRule("user", ["q"]), SingleTurnRule("assistant", ["a.text"])],
    )
    assert (
        convert_to_turns(spark, [{"q": "Hi", "a": {"text": "Hello"}}], layouts=[quiz])[
            0
        ].turns
        == EXCHANGE
    )


def test_adversarial_text_round_trips_without_turn_injection(spark):
    rng = random.Random(0)
    fragments = [*"<|>\\\n $1%😀", "<|", "<|im_end|>\n", "<|im_start|>", "assistant"]

    def make_random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 12)))

    chats = [
        [
            (rng.choice(["user", "assistant", make_random_text()]), make_random_text())
            for _ in range(n % 6)
        ]
        for n in range(300)
    ] + [[("assistant", "<" + "\\" * 300_000 + "|")], EXCHANGE]
    df = frame(
        spark,
        [(chat,) for chat in chats],
        "turns array<struct<role string, text string>>",
    )
    text = F.col("formatted")
    parsed_columns = {
        "parsed": parse_turns(text),
        "trained": extract_loss_text(text, F.col("loss_spans")),
    }
    rows = format_turns(with_clashing_columns(df)).withColumns(parsed_columns).collect()
    for chat, row in zip(chats, rows, strict=True):
        assert row.parsed == chat and row.formatted.count("<|") == 2 * len(chat)
        assert row.trained == "".join(
            text for role, text in chat if role == "assistant"
        )
    assert (
        rows[-1].formatted
        == "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
    )
    assert rows[-1].loss_spans == [(52, 57)]
    assert_clashing_columns_preserved(rows)


def test_digests_cover_long_and_irregular_conversations_split_into_parts(
    spark, like_a_cluster
):
    chats = {
        1: [(n - 5, ["user", "assistant"][n % 2], f"text {n}") for n in range(500)],
        2: [
            (0, None, "a"),
            (1, "assistant", None),
            *[(1, "user", "again")] * 20,
            (None, "user", "z"),
        ],
        None: [(0, "assistant", "é😀")],
    }
    rows = [(conv_id, *turn) for conv_id, turns in chats.items() for turn in turns]
    random.Random(0).shuffle(rows)
    parts_df = collect_turns(
        with_clashing_columns(frame(spark, rows, TURN_SCHEMA)), part_turns=8
    )
    assert parts_df.agg(F.max(F.size("turns"))).first()[0] == 8
    digests = collect_by_key(
        compute_conversation_digests(format_turns(parts_df)), "conv_id"
    )
    for conv_id, turns in chats.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        assert digests.pop(conv_id) == {
            "conv_id": conv_id,
            "n_turns": len(turns),
            "turns_sha256": hashlib.sha256(transcript.encode()).hexdigest(),
            "loss_chars": len(loss_text),
            "loss_sha256": hashlib.sha256(loss_text.encode()).hexdigest(),
            "formatted_chars": len(transcript) + 22 * len(turns),
        }
    assert not digests


def test_empty_input_returns_empty_output(spark):
    assert convert_to_turns(spark, []) == []
    assert (
        compute_conversation_digests(
            format_turns(collect_turns(frame(spark, [], TURN_SCHEMA)))
        ).collect()
        == []
    )
