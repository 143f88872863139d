"""Test chat layout fingerprints, the chat template and its loss mask. All chat turns are synthetic."""

import json
import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, size

from startgate.llm import chat_layouts
from startgate.llm.chat_layouts import MessageListSpec, TurnSpec
from startgate.llm.chat_template import ChatTemplate, format_chats
from tests.llm.corpora import get_physical_plan, uses_python_worker, make_partitioned_df

CONVERSATION = [("system", "Be brief."), ("user", "Add\n\n1, 2"), ("assistant", "3")]


def create_records_df(spark, values):
    texts = (
        value if value is None or isinstance(value, str) else json.dumps(value)
        for value in values
    )
    return make_partitioned_df(
        spark, enumerate(texts), id=pa.int64(), record=pa.string()
    )


def as_messages(turns):
    return {"messages": [{"role": role, "content": text} for role, text in turns]}


def test_all_layouts_normalize_to_same_turns(spark):
    (_, system), (_, question), (_, answer) = CONVERSATION
    content_parts = [
        {"type": "text", "text": "Add\n"},
        {"type": "image"},
        {"type": "text", "text": "\n1, 2"},
    ]
    examples = [
        (
            "messages",
            as_messages(CONVERSATION)
            | {"meta": {"prompt": "nested, so no field of a layout"}},
        ),
        (
            "messages",
            as_messages([("user", content_parts), ("assistant", answer)])
            | {"system": system},
        ),
        (
            "speakers",
            {
                "conversations": [
                    {"from": "system", "value": system},
                    {"value": question, "from": "human"},
                    {"from": "gpt", "value": answer},
                ]
            },
        ),
        (
            "parts",
            {
                "system_instruction": {"parts": [{"text": system}]},
                "contents": [
                    {"role": "user", "parts": content_parts},
                    {"role": "model", "parts": [{"text": answer}]},
                ],
            },
        ),
        (
            "instruction",
            {"system": system, "instruction": "Add", "input": "1, 2", "output": answer},
        ),
        (
            "instruction",
            {
                "output": 3,
                "input": "",
                "instruction": question,
                "system_prompt": system,
                "id": 7,
            },
        ),
        (
            "context",
            {
                "system": system,
                "instruction": question,
                "context": None,
                "response": answer,
            },
        ),
        ("prompt", {"system": system, "prompt": question, "completion": answer}),
        ("question", {"system": system, "question": question, "answer": answer}),
    ]
    actual = chat_layouts.normalize_turns(
        create_records_df(spark, [record for _, record in examples])
    ).collect()
    assert [(row.layout, list(map(tuple, row.turns))) for row in actual] == [
        (name, CONVERSATION) for name, _ in examples
    ]


def test_unrecognized_and_null_records_are_preserved(spark):
    unrecognized = [
        None,
        "",
        "{broken",
        "[1]",
        {"messages": []},
        {"prompt": "only"},
        {"prompt": {"a": 1}, "completion": ""},
    ]
    with_nulls = [
        as_messages([(None, None)]),
        *[{"system": None, "prompt": None, "completion": "x"}] * 2,
    ]
    input_df = create_records_df(spark, unrecognized + with_nulls).withColumns(
        {name: lit(1) for name in ("layout", "turns", "text", "path")}
    )
    actual = format_chats(input_df).collect()
    assert [row.text for row in actual] == [None] * len(unrecognized) + [
        "[ROLE][SAYS][/ROLE]"
    ] + ["[INST][/INST]<s>x</s>"] * 2
    assert [row.layout for row in actual] == [None] * len(unrecognized) + [
        "messages",
        "prompt",
        "prompt",
    ]
    assert actual[5].fingerprint != actual[6].fingerprint and actual[0].path == 1
    assert format_chats(create_records_df(spark, [])).isEmpty()


def test_supports_custom_layouts_and_rejects_ambiguous_ones(spark):
    layouts = {
        "log": (
            MessageListSpec("log.entries", "who.name", ("said",), {"me": "user"}),
            TurnSpec("assistant", ("end.text",)),
        )
    }
    record = {
        "log": {"entries": [{"who": {"name": "me"}, "said": "hi"}]},
        "end": {"text": "bye"},
    }
    turns = (
        chat_layouts.normalize_turns(create_records_df(spark, [record]), layouts)
        .first()
        .turns
    )
    assert list(map(tuple, turns)) == [("user", "hi"), ("assistant", "bye")]
    with pytest.raises(ValueError, match="both accept"):
        chat_layouts.normalize_turns(
            create_records_df(spark, []), layouts | {"twin": layouts["log"]}
        )


def test_escaping_prevents_turn_injection_and_round_trips(spark):
    rng, template = random.Random(0), ChatTemplate()
    fragments = [
        "</s>",
        "<s>",
        "[INST]",
        "[/INST]",
        "[SAYS]",
        "[ROLE]",
        "\\",
        "[\\INST]",
        "[",
        "INST]",
        "<",
        "$1",
        "\n",
        "😀",
        "\0",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    chats = [
        [
            (rng.choice(["user", "assistant", "system", random_text()]), random_text())
            for _ in range(n)
        ]
        for n in [*range(1, 40), 3_000]
    ]
    chats.append([("assistant", "long é " * 300_000)])
    formatted_df = format_chats(
        create_records_df(spark, map(as_messages, chats)), template
    )
    text, spans = col("text"), col("loss_spans")
    parsed_df = formatted_df.select(
        template.parse(text), template.text_under_loss(text, spans), size(spans)
    )
    for turns, (parsed_turns, loss_text, n_spans) in zip(
        chats, parsed_df.collect(), strict=True
    ):
        answers = [content for role, content in turns if role == "assistant"]
        assert (list(map(tuple, parsed_turns)), loss_text, n_spans) == (
            turns,
            "".join(answers),
            len(answers),
        )
    assert not uses_python_worker(parsed_df) and "Exchange" not in get_physical_plan(
        parsed_df
    )


def test_loss_spans_cover_only_assistant_bytes(spark):
    row = format_chats(
        create_records_df(spark, [{"prompt": "é</s>", "completion": "a\\b"}])
    ).first()
    assert row.text == r"[INST]é<\/s>[/INST]<s>a\\b</s>"
    assert [
        row.text.encode()[start : start + length] for start, length in row.loss_spans
    ] == [rb"a\\b"]


@pytest.mark.parametrize(
    "pair", [("<a>", "<a>b"), ("<a>", "<<b>"), ("<a>", "|"), ("<a>", "<\\b>")]
)
def test_rejects_control_strings_that_cannot_be_escaped(pair):
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate({"user": pair})
