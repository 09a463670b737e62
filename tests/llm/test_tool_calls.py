"""Tests for tool call linking, ordering, validation and serialisation on synthetic chat turns."""

import json
import random

import pytest
from pyspark.sql import functions as F

from blogsieve.llm.json_schema import (
    canonical,
    check_schema,
    parse_object,
    find_violations,
)
from blogsieve.llm.tool_calls import format_chats, topological_order
from blogsieve.session import create_small_df

SEARCH_TOOL_SCHEMA = {
    "type": "object",
    "properties": {
        "q": {"type": "string", "minLength": 1},
        "n": {"type": ["integer", "null"], "maximum": 9},
        "in": {"type": "array", "items": {"enum": ["web", 1]}, "maxItems": 2},
    },
    "required": ["q"],
    "additionalProperties": False,
}


def make_tool_call(call_id: str, *depends_on: str, **overrides) -> str:
    body = {
        "id": call_id,
        "name": "search",
        "arguments": {"q": "x"},
        "depends_on": depends_on,
    }
    return f"<tool_call>{json.dumps(body | overrides)}</tool_call>"


def result(call_id: str) -> str:
    return f'<tool_result>{{"id": "{call_id}", "content": "ok"}}</tool_result>'


def formatted(spark, rows: list[tuple], **options) -> list:
    turns_df = create_small_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    colliding_df = turns_df.withColumns(
        dict.fromkeys(["json", "place", "chat", "part"], F.lit("extra"))
    )
    return format_chats(
        colliding_df.repartition(2), {"search": SEARCH_TOOL_SCHEMA}, **options
    ).collect()


def summarize_messages(row) -> list[str]:
    role_suffixes = {"tool_call": "?", "tool_result": "!"}
    messages = json.loads(row.json)["messages"]
    assert row.json == canonical({"messages": messages}) and row.n_messages == len(
        messages
    )
    return [
        m["id"] + role_suffixes[m["role"]] if "id" in m else m["content"]
        for m in messages
    ]


@pytest.mark.parametrize(
    ("arguments", "expected"),
    [
        ('{"q": "x", "n": 9.0, "in": ["web", 1]}', []),
        ('{"n": 10, "z": 1}', ["$.q: required", "$.n: maximum", "$.z: not allowed"]),
        ('{"q": "", "n": true}', ["$.n: type", "$.q: minLength"]),
        ('{"q": "x", "in": [true, 1, 1]}', ["$.in: maxItems", "$.in[0]: enum"]),
    ],
)
def test_reports_schema_violations(arguments, expected):
    assert (
        list(find_violations(parse_object(arguments), SEARCH_TOOL_SCHEMA)) == expected
    )


def test_rejects_invalid_objects_and_unsupported_schemas():
    for text in [
        "[]",
        '{"a": NaN}',
        '{"a": 1e999}',
        r'{"a": "\ud800"}',
        "{} x",
        "[" * 100_000,
    ]:
        assert parse_object(text) is None
    with pytest.raises(ValueError, match="oneOf"):
        check_schema({"properties": {"q": {"oneOf": []}}})


def test_topological_order_respects_random_dependencies():
    rng = random.Random(9)
    call_ids = [str(i) for i in range(60)]
    calls = [
        {"id": call_id, "depends_on": rng.sample(call_ids[:i], i // 8)}
        for i, call_id in enumerate(call_ids)
    ]
    rng.shuffle(calls)
    seen_ids = set()
    for index in topological_order(calls):
        assert seen_ids.issuperset(calls[index]["depends_on"])
        seen_ids.add(calls[index]["id"])
    assert len(seen_ids) == 60


def test_formats_conversations_and_reports_validation_errors(spark):
    chats = {
        1: [
            ("user", "Hé"),
            (
                "assistant",
                " Wait. "
                + make_tool_call("a", arguments='{"q": "\\u00e9",   "n": 2.0}'),
            ),
            ("tool", result("a")),
        ],
        2: [
            ("tool", result("b")),
            ("assistant", make_tool_call("b", "a") + make_tool_call("a")),
            ("assistant", make_tool_call("c", "b")),
            ("tool", result("c") + result("a")),
            ("assistant", "done"),
        ],
        3: [
            (
                "assistant",
                make_tool_call("a", "b")
                + make_tool_call("b", "a")
                + make_tool_call("c"),
            ),
            ("tool", result("c")),
        ],
        4: [
            ("assistant", make_tool_call("a") + make_tool_call("a")),
            ("tool", result("a") + result("z")),
        ],
        5: [
            ("assistant", make_tool_call("a", "b", name=None)),
            ("assistant", make_tool_call("b", arguments={})),
        ],
        6: [
            ("assistant", "<tool_call>{cut"),
            ("assistant", make_tool_call("a")),
            ("user", result("a") * 2),
        ],
    }
    rows = [
        (conv_id, turn, *message)
        for conv_id in chats
        for turn, message in enumerate(chats[conv_id])
    ]
    rows += [
        (None, None, "user", "last"),
        (None, 7, None, None),
        *[(None, 1, "system", "hi")] * 2,
    ]
    actual = {row.conv_id: row for row in formatted(spark, rows)}

    assert actual[1].json == (
        '{"messages":[{"content":"Hé","role":"user"},{"content":"Wait.","role":"assistant"},'
        '{"arguments":{"n":2,"q":"é"},"depends_on":[],"id":"a","name":"search","role":"tool_call"},'
        '{"content":"ok","id":"a","role":"tool_result"}]}'
    )
    assert {conv_id: summarize_messages(row) for conv_id, row in actual.items()} == {
        1: ["Hé", "Wait.", "a?", "a!"],
        2: ["a?", "a!", "b?", "b!", "c?", "c!", "done"],
        3: ["c?", "c!", "a?", "b?"],
        4: ["a?", "a?", "a!", "z!"],
        5: ["a?", "b?"],
        6: ["<tool_call>{cut", "a?", "a!", "a!"],
        None: ["hi", "hi", "", "last"],
    }
    problems = {
        conv_id: set(map(tuple, row.problems))
        for conv_id, row in actual.items()
        if not row.valid
    }
    assert problems == {
        3: {
            (0, call_id, kind)
            for call_id in "ab"
            for kind in ("dependency_cycle", "missing_result")
        },
        4: {(0, "a", "repeated_call_id"), (1, "z", "orphan_result")},
        5: {
            *(
                (0, "a", kind)
                for kind in ("unknown_tool", "unmet_dependency", "missing_result")
            ),
            *(
                (1, "b", kind)
                for kind in ("invalid_argument $.q: required", "missing_result")
            ),
        },
        6: {(0, None, "malformed_tool_call"), (2, "a", "repeated_result")},
        None: {(7, None, "unknown_role")},
    }


def test_splits_long_conversations_into_size_limited_parts(spark, tiny_tasks):
    rows = [
        (conv_id, turn // 2, "user", f"{turn // 2:03}")
        for conv_id in (1, 2)
        for turn in range(200)
    ]
    rows += [(0, 0, "user", "short"), (3, 0, "user", "x" * 50_000)]
    actual = sorted(formatted(spark, rows, max_part_bytes=500))
    for conv_id in range(4):
        expected = [row[3] for row in rows if row[0] == conv_id]
        assert [
            text
            for row in actual
            if row.conv_id == conv_id
            for text in summarize_messages(row)
        ] == expected
    assert [row.part for row in actual if row.conv_id == 2] == list(range(13))
    assert max(len(row.json) for row in actual if row.conv_id < 3) < 560


def test_empty_table(spark):
    assert formatted(spark, []) == []
