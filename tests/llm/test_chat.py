"""All chat turns, tool calls and tool results in these tests are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import parse_json

from installcast.llm.argument_checks import find_schema_violations
from installcast.llm.chat import CALL, RESULT, format_chats
from installcast.llm.documents import CONVERSATIONS, read_conversations

WEATHER_SCHEMA = {
    "type": "object",
    "properties": {
        "city": {"type": "string"},
        "days": {"type": "integer", "minimum": 1, "maximum": 7},
        "unit": {"enum": ["°C", 1, None]},
        "stops": {
            "type": ["array", "null"],
            "items": {"type": "object", "required": ["name"]},
        },
    },
    "required": ["city"],
    "additionalProperties": False,
}
TOOLS = {"weather": WEATHER_SCHEMA, "any": {}}


def call(turn, call_id, after=None, name="any", conv_id=1):
    return (
        conv_id,
        turn,
        CALL,
        json.dumps({"name": name, "id": call_id, "after": after}),
    )


def result(turn, call_id, content="done", conv_id=1):
    return conv_id, turn, RESULT, json.dumps({"id": call_id, "content": content})


@pytest.fixture
def chats(table):
    """Return a function that formats rows as chats and collects the messages by conversation id."""

    def collect_messages(rows):
        messages_by_conv = {}
        for row in (
            format_chats(table(CONVERSATIONS, rows), TOOLS)
            .sort("conv_id", "part")
            .collect()
        ):
            messages_by_conv.setdefault(row.conv_id, []).extend(
                json.loads(row.chat)["messages"]
            )
        return messages_by_conv

    return collect_messages


def test_serializes_chat_as_canonical_json(table):
    encoded_arguments = json.dumps('{"days": 2.0, "city": "Ulm"}')
    rows = [
        (
            1,
            3,
            RESULT,
            '{ "content": {"z": [1.50, {"b": null, "a": "\\u00e9"}], "a": true}, "id": "c" }',
        ),
        (1, 2, "assistant", "One moment."),
        (
            1,
            1,
            CALL,
            f'{{"name": "weather", "id": "c", "arguments": {encoded_arguments}}}',
        ),
        (1, 0, "user", 'Say "hi"\n'),
    ]
    [chat] = format_chats(table(CONVERSATIONS, rows), TOOLS).collect()
    assert chat[:-1] == (1, 0, 4, 1, 1, [])
    assert chat.chat == (
        '{"messages":[{"content":"Say \\"hi\\"\\n","role":"user"},'
        '{"arguments":{"city":"Ulm","days":2},"id":"c","name":"weather","role":"tool_call"},'
        '{"content":{"a":true,"z":[1.5,{"a":"é","b":null}]},"id":"c","name":"weather","role":"tool_result"},'
        '{"content":"One moment.","role":"assistant"}]}'
    )


def test_conversations_without_tools_round_trip(spark, medium_tables):
    messages = read_conversations(spark, medium_tables)
    expected = {}
    for row in messages.sort("turn").collect():
        expected.setdefault(row.conv_id, []).append(
            {"content": row.text, "role": row.role}
        )
    assert dict(format_chats(messages, {}).select("conv_id", "chat").collect()) == {
        conv_id: json.dumps(
            {"messages": turns}, separators=(",", ":"), ensure_ascii=False
        )
        for conv_id, turns in expected.items()
    }


def test_orders_calls_after_dependencies_and_results_after_calls(chats):
    rng, rows = random.Random(0), []
    for conv_id in range(25):
        for call_index in range(6):
            dependencies = [f"c{i}" for i in range(call_index) if rng.random() < 0.4]
            turn = call_index if conv_id % 5 == 0 else rng.choice([None, *range(6)])
            rows.append(call(turn, f"c{call_index}", dependencies, conv_id=conv_id))
            rows.append(result(2, f"c{call_index}", content=conv_id, conv_id=conv_id))
    actual = chats(rows)
    assert len(actual) == 25
    for conv_id, messages in actual.items():
        completed_ids = []
        for tool_call, tool_result in zip(messages[::2], messages[1::2], strict=True):
            assert (
                set(tool_call.get("after", [])) <= set(completed_ids)
                and "errors" not in tool_call
            )
            assert tool_result == {
                "content": conv_id,
                "id": tool_call["id"],
                "name": "any",
                "role": RESULT,
            }
            completed_ids.append(tool_call["id"])
        assert len(set(completed_ids)) == 6


def test_invalid_messages_keep_turn_order_and_report_errors(chats):
    cases = [
        ((1, None, None, None), ["missing_role"]),
        ((1, 0, CALL, "{not json"), ["malformed"]),
        ((1, 1, RESULT, None), ["malformed"]),
        (call(2, "a", name="nothing"), ["missing_result", "unknown_tool"]),
        (call(3, "a"), ["duplicate_id"]),
        (result(4, "b"), ["orphan_result"]),
        (call(5, "c", ["d"]), ["cyclic_dependency", "missing_result"]),
        (call(6, "d", ["c"]), ["cyclic_dependency", "missing_result"]),
        (call(7, "e", ["gone"], "weather"), ["required $.city", "unknown_dependency"]),
        (result(8, "e"), None),
        (result(9, "e", "again"), ["duplicate_id"]),
        (call(10, "f", after={"not": "a list"}), ["malformed"]),
    ]
    rows = [row for row, _ in cases]
    actual = chats([*rows, *rows, call(0, "b", conv_id=2), (None, 0, "user", "lost")])
    assert actual.keys() == {1, 2}
    assert [message.get("errors") for message in actual[1]] == [
        errors for _, errors in cases
    ]
    assert [message["content"] for message in actual[1][:3]] == ["", "{not json", ""]


@pytest.mark.parametrize("route", ["plain", "hot-unbroadcast"], indirect=True)
def test_splits_oversized_conversations_with_tied_turn_numbers(table, route):
    sizes = [3, 50, 17]
    rows = [
        (conv_id, n // 20, "user", f"{n:03}")
        for conv_id, size in enumerate(sizes)
        for n in range(size)
    ]
    actual = (
        format_chats(table(CONVERSATIONS, rows + rows[:9]), TOOLS, 16)
        .sort("conv_id", "part")
        .collect()
    )
    expected_parts = [
        (0, 0, 3),
        (1, 0, 16),
        (1, 1, 16),
        (1, 2, 16),
        (1, 3, 2),
        (2, 0, 16),
        (2, 1, 1),
    ]
    assert [(row.conv_id, row.part, row.n_messages) for row in actual] == expected_parts
    contents = [
        message["content"]
        for row in actual
        for message in json.loads(row.chat)["messages"]
    ]
    assert contents == [row[3] for row in rows]


def test_validates_arguments_against_schema_recursively(table):
    cases = {
        '{"city": "x", "days": 7, "unit": "\\u00b0C", "stops": [{"name": 1}]}': [],
        '{"city": "", "unit": null, "stops": null}': [],
        '{"city": null, "days": 1.5}': ["type $.city", "type $.days"],
        '{"days": 0, "other": 1}': [
            "additionalProperties $",
            "minimum $.days",
            "required $.city",
        ],
        '{"city": "x", "days": 8, "unit": "1"}': ["enum $.unit", "maximum $.days"],
        '{"city": "x", "days": "9"}': ["type $.days"],
        '{"city": "x", "stops": [{}, 3]}': [
            "required $.stops[].name",
            "type $.stops[]",
        ],
        "[1]": ["type $"],
    }
    df = table("text string", [(text,) for text in cases])
    assert (
        dict(
            df.select(
                "text", find_schema_violations(parse_json("text"), WEATHER_SCHEMA)
            ).collect()
        )
        == cases
    )
    with pytest.raises(ValueError, match="oneOf"):
        find_schema_violations(parse_json("text"), {"oneOf": []})
